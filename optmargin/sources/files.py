"""File readers and writers for the job's tables and report.

Intermediate tables are Parquet (columnar, pruned, splittable). The vendor
code file, series files, quote files and the final report are delimited text,
read and written with Spark's CSV source.
"""

from __future__ import annotations

import re
from typing import Iterable, Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

INSTRUMENTS_SCHEMA = (
    "instrument_id long, isin string, product string, underlying string, call_put string, "
    "expiry date, strike double, exchange string, currency string, lot_size double"
)
PRICES_SCHEMA = "equity string, date date, price double"


def write_parquet(
    df: DataFrame, path: str, partition_by: Optional[list[str]] = None, mode: str = "errorifexists"
) -> None:
    """Write ``df`` to ``path`` in parallel, one file per task.

    By default the path must not exist yet; ``mode='append'`` adds files to an
    existing table. Nothing already stored is ever removed.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_prices(prices: DataFrame, path: str) -> None:
    """Write prices partitioned by equity: one directory per equity.

    Rows are clustered by equity first, so each equity's directory gets few
    files; readers restricted to a universe prune whole directories.
    """
    prices.repartition("equity").write.mode("errorifexists").partitionBy("equity").parquet(path)


def read_prices(spark: SparkSession, path: str, universe: Optional[Iterable[str]] = None) -> DataFrame:
    """Read prices written by :func:`write_prices`; ``universe`` prunes partitions.

    The schema is given, so the equity taken from folder names stays a string
    (a name such as ``0123`` is not read as a number).
    """
    df = spark.read.schema(PRICES_SCHEMA).parquet(path).select("equity", "date", "price")
    if universe is not None:
        df = df.where(F.col("equity").isin(list(universe)))
    return df


# How text tables are written and read: every value comes back as it was. Null
# is an empty field and an empty text is "", blanks and line breaks are kept,
# and a quote inside a quoted field is doubled.
TEXT_TABLE = {
    "header": True, "sep": ";", "escape": '"', "multiLine": True, "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# Read back in place of an empty field, to tell it from ""; no text holds it.
READ_TEXT_TABLE = TEXT_TABLE | {"nullValue": "\0null", "mode": "DROPMALFORMED", "columnPruning": False}
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
FILE_ROWS = 500_000


def write_table(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a new ``;``-separated text table with a header to ``path``.

    A file is read by one task, as fields may hold line breaks, so no file but a
    ``single_file`` gets more than ``FILE_ROWS`` rows.
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("errorifexists").options(**TEXT_TABLE).option("timestampNTZFormat", MICROSECONDS)
    writer.option("maxRecordsPerFile", 0 if single_file else FILE_ROWS).csv(path)


def read_vendor_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``;``-separated vendor code file with a header, every column a string.

    Malformed rows are dropped; column pruning is off so the same rows count as
    malformed whichever columns a query selects.
    """
    return spark.read.options(**READ_TEXT_TABLE).csv(path)


def read_delivered_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read a vendor code file as it is delivered, every column a string.

    Column names such as ``PRODUCT ID`` become ``product_id``. Lines may end in CRLF,
    which the first line tells.
    """
    first = spark.read.option("lineSep", "\n").text(path).where("value <> ''").first()
    line_end = "\r\n" if first and first["value"].endswith("\r") else "\n"
    codes = spark.read.options(**READ_TEXT_TABLE).option("lineSep", line_end).csv(path)
    return codes.toDF(*(re.sub("[^a-z0-9]+", "_", name.strip().lower()) for name in codes.columns))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name, line_no, line`` rows; ``line_no`` counts from 1 in each file.

    Lines end in LF or CRLF; neither is part of ``line``.

    Large files are read by many tasks. Rows of one block of a file have rising
    ids in file order, so a line's number is its place in its block plus the
    lines of all earlier blocks. Only block counts are sorted.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.regexp_replace("value", "\\r\\z", "").alias("line"),
    )
    blocks = lines.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("_file").orderBy("_block")) - F.col("_n")
    starts = blocks.select("_file", "_block", (earlier - F.col("_first") + 1).alias("_shift"))
    return lines.join(starts, ["_file", "_block"]).select(
        "file_name", (F.col("_id") + F.col("_shift")).cast("int").alias("line_no"), "line"
    )


DEAL_FILE_SCHEMA = (
    "deal_id long, version int, action string, trade_time timestamp_ntz, received_time timestamp_ntz, "
    "buyer_id string, seller_id string, volume int, isin string, product string, underlying string, "
    "call_put string, expiry date, strike double, exchange string, currency string, lot_size double"
)


def read_deals(spark: SparkSession, path: str, schema: str = DEAL_FILE_SCHEMA) -> DataFrame:
    """Read ``;``-separated deal files with a header and a fixed schema, bound by position.

    Malformed rows are dropped when rows are parsed. Spark's CSV source can
    answer a bare ``count()`` without parsing, so count the parsed rows (for
    example after a projection of all columns) when malformed rows matter.
    """
    return spark.read.schema(schema).options(**READ_TEXT_TABLE).csv(path)


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INSTRUMENTS_SCHEMA).parquet(path)


def write_report(report: DataFrame, path: str) -> None:
    """Write the margin report as one sorted ``;`` file with a header.

    Columns ``COUNTERPART;MARGIN CALL``; amounts as plain decimals with two
    places (never exponent notation), null as an empty field. The report has
    one row per counterparty, so a single sorted file is written.
    """
    formatted = report.select(
        F.col("counterpart").alias("COUNTERPART"),
        F.col("margin_call").cast("decimal(38,2)").cast("string").alias("MARGIN CALL"),
        "cpty_id",
    )
    (
        formatted.repartition(1)
        .sortWithinPartitions("COUNTERPART", "cpty_id")
        .drop("cpty_id")
        .write.mode("errorifexists")
        .option("header", True)
        .option("sep", ";")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("charToEscapeQuoteEscaping", "\0")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
