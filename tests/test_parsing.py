"""Series and quote parsing on made-up lines, including malformed ones."""

from __future__ import annotations

import datetime as dt

from optmargin.sources.quotes import clean_prices, quote_quality, read_raw_quotes
from optmargin.sources.series import classify_series_lines, read_series, series_rejects

GOOD = "| AAA1 C 20260320  1250 2 0 A XX0000000001 XHEX EUR 2 C 26 1250 1 2 100.0 1.0"


def series_df(spark, lines, file_name="ct20251230.txt"):
    return spark.createDataFrame(
        [(file_name, i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string"
    )


def test_series_kinds(spark):
    lines = [
        "! comment", "", GOOD,
        GOOD.replace("20260320 ", "20260320"),          # 19 fields
        GOOD + " ",                                      # 21 fields
        GOOD.replace("20260320", "20261320"),           # month 13
        GOOD.replace("20260320", "2026-03-20"),         # not yyyyMMdd
        GOOD.replace(" 100.0 ", " 100,0 "),             # decimal comma
        GOOD.replace("| ", "# "),                       # parsed, dropped later
        GOOD.replace(" 2 0 A ", "  0 A "),              # empty int field is null
    ]
    got = {r.line_no: r.line_kind for r in classify_series_lines(series_df(spark, lines)).collect()}
    assert [got[i] for i in range(1, 11)] == [
        "comment", "blank", "data", "malformed", "malformed", "malformed", "malformed", "malformed",
        "data", "data",
    ]
    rows = read_series(series_df(spark, lines), dt.date(2025, 12, 30)).collect()
    assert [r.current_strike_display_decimals for r in rows if r.line_no == 10] == [None]
    first = rows[0]
    assert first.expiry == dt.date(2026, 3, 20) and first.current_strike == 1250.0
    assert first.empty is None and first.current_strike_display_decimals == 2
    assert {r.line_no for r in series_rejects(series_df(spark, lines)).collect()} == {4, 5, 6, 7, 8}


def test_other_day_is_ignored(spark):
    assert read_series(series_df(spark, [GOOD], "ct20251229.txt"), dt.date(2025, 12, 30)).count() == 0


def quotes_df(spark, files):
    rows = []
    for name, lines in files:
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


HEADER = "Date;Bid;Ask;Opening price;High price;Low price;Closing price;Average price;Total volume;Turnover;Trades;"


def test_quotes(spark):
    # Made-up quote files: one with decimal commas, one name containing '-', one delivered twice.
    a = ("AB-C-2025-01-02-2025-12-30.csv", ["sep=;", HEADER,
         "2025-12-30;6,20;6,30;;;;6,25;;;;0;", "2025-12-29;1;2;3;4;5;-;7;8;9;10;",
         "2025-12-28;1;2;3;4;5;n/a;7;8;9;10;", "2025-12-27;1;2;3;4;5;6.5;7;8;9;10;extra;",
         "2025-12-26;;"])
    b = ("XYZ-2025-01-02-2025-12-30.csv", ["sep=;", HEADER, "2025-12-30;1;1;1;1;1;10.5;1;1;1;1;"])
    df = quotes_df(spark, [a, b, b])
    raw = read_raw_quotes(df).collect()
    assert {r.equity for r in raw} == {"AB-C", "XYZ"}
    assert len(raw) == 3 + 2
    prices = sorted((r.equity, r.date, r.price) for r in clean_prices(df).collect())
    assert prices == [("AB-C", dt.date(2025, 12, 30), 6.25), ("XYZ", dt.date(2025, 12, 30), 10.5)]
    q = {r.file_name: r for r in quote_quality(df).collect()}
    qa, qb = q[a[0]], q[b[0]]
    assert (qa.lines, qa.repeated_lines, qa.data_lines, qa.malformed, qa.bad_price, qa.days) == (7, 0, 5, 2, 2, 1)
    assert (qb.lines, qb.repeated_lines, qb.data_lines, qb.days) == (6, 3, 1, 1)


def test_log_return_volatility_keeps_single_observation(spark):
    from optmargin.operators.market import volatility_log_return

    prices = spark.createDataFrame(
        [("ONE", dt.date(2025, 12, 30), 10.0),
         ("TWO", dt.date(2025, 12, 29), 10.0), ("TWO", dt.date(2025, 12, 30), 11.0)],
        "equity string, date date, price double",
    )
    got = {r.equity: (r.volatility, r.returns) for r in volatility_log_return(prices).collect()}
    assert got["ONE"] == (None, 0)
    assert got["TWO"] == (0.0, 1)
