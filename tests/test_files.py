"""File readers and writers round-trip through a fresh folder."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import assert_same_rows
from optmargin.sources import files
from optmargin.sources.series import classify_series_lines
from optmargin.sources.vendor import listed_option_products, product_map_from_pairs


def test_prices_round_trip_and_universe(spark, scratch):
    rows = [("AB-C", dt.date(2025, 12, 30), 6.25), ("AB-C", dt.date(2025, 12, 29), 6.0),
            ("XYZ", dt.date(2025, 12, 30), 10.5)]
    prices = spark.createDataFrame(rows, files.PRICES_SCHEMA)
    path = os.path.join(scratch, "prices")
    files.write_prices(prices, path)
    assert sorted(d for d in os.listdir(path) if d.startswith("equity=")) == ["equity=AB-C", "equity=XYZ"]
    assert_same_rows(files.read_prices(spark, path).collect(), rows)
    assert_same_rows(files.read_prices(spark, path, ["XYZ"]).collect(), rows[2:])


def test_instruments_round_trip(spark, scratch):
    rows = [(0, "XX0000000001", "P1", "U", "C", dt.date(2026, 1, 16), 1.25, "XHEX", "EUR", 100.0)]
    df = spark.createDataFrame(rows, files.INSTRUMENTS_SCHEMA)
    path = os.path.join(scratch, "instruments")
    files.write_parquet(df, path)
    assert_same_rows(files.read_instruments(spark, path).collect(), rows)


def test_vendor_codes_text_file(spark, scratch):
    path = os.path.join(scratch, "codes.csv")
    # Made-up vendor file: a repeated code, another group, and a short row.
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("PRODUCT ID;LEGAL PRODUCT GROUP;NAME\n")
        handle.write("AAA1;SINGLE STOCK OPTIONS;Alpha\nAAA1;SINGLE STOCK OPTIONS;Alpha\n")
        handle.write("AAA2;SINGLE STOCK FUTURES;Alpha future\nAAA3\n")
    codes = files.read_vendor_codes(spark, path).withColumnsRenamed(
        {"PRODUCT ID": "product_id", "LEGAL PRODUCT GROUP": "legal_product_group"}
    )
    assert len(codes.collect()) == 3
    assert [r.product_id for r in listed_option_products(codes).collect()] == ["AAA1"]


def test_series_text_file(spark, scratch):
    path = os.path.join(scratch, "ct20251230.txt")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("! comment\n| AAA1 C 20260320  1250 2 0 A XX0000000001 XHEX EUR 2 C 26 1250 1 2 100.0 1.0\n")
    lines = files.read_text_lines(spark, path).withColumn("line_no", F.lit(None).cast("int"))
    kinds = sorted(r.line_kind for r in classify_series_lines(lines).collect())
    assert kinds == ["comment", "data"]


def test_table_text_round_trip(spark, scratch):
    pm = product_map_from_pairs(spark, [("AAA1", "ALPHA"), ("AAA2", "ALPHA-B")])
    path = os.path.join(scratch, "product_map")
    files.write_table(pm, path, single_file=True)
    back = spark.read.option("header", True).option("sep", ";").csv(path)
    assert_same_rows(back.collect(), pm.collect())
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1


def test_deal_text_file(spark, scratch):
    path = os.path.join(scratch, "deals.csv")
    # Made-up deal file: one good row, one with a bad number, one short row.
    header = ("deal_id;version;action;trade_time;received_time;buyer_id;seller_id;volume;isin;product;"
              "underlying;call_put;expiry;strike;exchange;currency;lot_size")
    good = "1;1;NEW;2025-06-01 10:00:00;2025-06-01 10:00:01;7;0123;5;XX1;P1;U;C;2026-01-16;1.25;XHEX;EUR;100.0"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join([header, good, good.replace(";5;", ";five;"), "2;1;NEW"]) + "\n")
    deals = files.read_deals(spark, path).collect()
    assert len(deals) == 1
    row = deals[0]
    assert (row.buyer_id, row.seller_id, row.volume) == ("7", "0123", 5)


def test_prices_keep_digit_equity_names(spark, scratch):
    # Made-up equity names made of digits, which folder-name type inference would turn into numbers.
    rows = [("0123", dt.date(2025, 12, 30), 1.5), ("45", dt.date(2025, 12, 30), 2.5)]
    path = os.path.join(scratch, "prices")
    files.write_prices(spark.createDataFrame(rows, files.PRICES_SCHEMA), path)
    back = files.read_prices(spark, path)
    assert dict(back.dtypes)["equity"] == "string"
    assert sorted(r.equity for r in back.collect()) == ["0123", "45"]


def test_text_tables_are_dealt_over_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "FILE_ROWS", 10)
    table = spark.range(25).select(F.col("id").cast("string").alias("product_id")).coalesce(1)
    files.write_table(table, f"{scratch}/many")
    files.write_table(table, f"{scratch}/one", single_file=True)
    many, one = (files.read_vendor_codes(spark, f"{scratch}/{name}") for name in ("many", "one"))
    assert (len(many.inputFiles()), len(one.inputFiles())) == (3, 1)
    assert sorted(many.collect()) == sorted(one.collect()) == sorted(table.collect())
