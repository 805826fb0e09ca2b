"""The daily job: any day, text files that keep every value, report lines, currencies and price jumps."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from compare import assert_same_rows
from optmargin.operators.stress import shocked_changes, stress_margins
from optmargin.plans import margining
from optmargin.plans.inputs import RawInputs
from optmargin.sources import files


def test_text_tables_keep_every_value(spark, scratch):
    # Made-up texts that delimited files tend to change.
    rows = [(None, ""), ("", None), (None, "z"), (" a ", "0123"), ('q"x', ";"), ("l\nb", "r\rb"), ("c\r\nd", '"'),
            ("\\", 'a\\"b'), ("ü€", "\t"), ('""', "#x"), ("x\\", "y"), ("a", "a"), ("a", "a")]
    path = os.path.join(scratch, "table")
    files.write_table(spark.createDataFrame(rows, "a string, b string"), path)
    assert_same_rows(files.read_vendor_codes(spark, path).collect(), rows)


def test_line_numbers_over_many_blocks(spark, tmp_path):
    for k in range(2):
        (tmp_path / f"f{k}.txt").write_text("".join(f"{i}\n" for i in range(1, 5001)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines = files.read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(lines) == 10_000
    assert all(row.line == str(row.line_no) for row in lines)


def test_report_format(spark, scratch):
    # Made-up labels with separators, quotes, backslashes and blanks.
    rows = [("CPTY a;b", "1", 1.5), ('CPTY q"x', "2", -0.5), ("CPTY  t ", "3", None), ("CPTY b\\", "4", 1e9),
            ('CPTY c\\";', "5", 0.0)]
    path = os.path.join(scratch, "report")
    files.write_report(spark.createDataFrame(rows, "counterpart string, cpty_id string, margin_call double"), path)
    lines = [row.line for row in files.read_text_lines(spark, path).orderBy("line_no").collect()]
    assert lines == ["COUNTERPART;MARGIN CALL", "CPTY  t ;", '"CPTY a;b";1.50', "CPTY b\\;1000000000.00",
                     '"CPTY c\\\\";";0.00', '"CPTY q\\"x";-0.50']


def test_margins_in_euros_are_the_margin_calls(spark, sf001):
    split = margining.margin_calls_by_currency(spark, sf001).collect()
    assert len({row.currency for row in split}) > 1
    euros = [(row.cpty_id, row.counterpart, row.margin_call) for row in split if row.currency == "EUR"]
    assert_same_rows(euros, margining.margin_calls(spark, sf001).collect(), cents={2})


def test_stress_by_hand(spark):
    # Made-up: options at zero volatility that expire today are worth what exercise pays.
    day = dt.date(2025, 12, 30)
    instruments = spark.createDataFrame(
        [(0, "A", "U", "C", day, 90.0), (1, "B", "U", "P", day, 100.0), (2, "C", "U", "C", dt.date(2025, 12, 1), 90.0)],
        "instrument_id long, isin string, underlying string, call_put string, expiry date, strike double",
    )
    market = spark.createDataFrame(
        [("U", 0.0, 100.0, 100.0)], "equity string, volatility double, price_today double, price_yesterday double"
    )
    changes = shocked_changes(instruments, market, [10, -20])
    assert {r.isin: r.changes for r in changes.collect()} == {
        "A": [-10.0, pytest.approx(10.0)], "B": [20.0, 0.0], "C": [None, None]
    }
    book = spark.createDataFrame(
        [("x", "y", 2, "A", 10.0), ("x", "x", 1, "B", 1.0), ("z", "w", 1, "C", 1.0), ("z", "w", 1, "B", 1.0),
         ("v", "y", 0, "A", 1.0), ("u", "y", 1, "none", 1.0)],
        "buyer_id string, seller_id string, volume int, isin string, lot_size double",
    )
    rows = [tuple(r) for r in stress_margins(book, changes, [10, -20]).collect()]
    assert_same_rows(rows, [
        ("x", -20, -200.0, True), ("x", 10, 200.0, False), ("y", -20, 200.0, False), ("y", 10, -200.0, True),
        ("z", -20, None, False), ("z", 10, None, False), ("w", -20, None, False), ("w", 10, None, False),
        ("v", -20, 0.0, True), ("v", 10, 0.0, False),
    ])


def test_supplied_book_leaves_out_deals_without_a_valuation(spark, sf0001, scratch):
    # A made-up book in one known and one unknown instrument.
    known = spark.createDataFrame([(0, "a", "b", 1, 0, 1.0), (1, "a", "b", 1, -5, 1.0)],
                                  "deal_no long, buyer_id string, seller_id string, volume int, instrument_id long, lot_size double")
    rows = margining.generated_book_margins(spark, sf0001, book=known).collect()
    assert all(row.legs == 1 for row in rows)
