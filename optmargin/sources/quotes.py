"""Parsing of the per-equity daily quote files.

A quote file ``<EQUITY>-<from>-<to>.csv`` starts with a ``sep=;`` line and a
header, then holds one ``;``-separated row per trading day, newest first, each
ending in ``;``. The equity name may itself contain ``-``, so it is taken as
everything before the two ISO dates. Some files use decimal commas, and some
were delivered twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optmargin.sources.series import DECIMAL_PATTERN

# The 11 named fields of a quote data row; a 12th, empty field follows the
# trailing separator.
QUOTE_FIELDS = (
    "date",
    "bid",
    "ask",
    "opening_price",
    "high_price",
    "low_price",
    "closing_price",
    "average_price",
    "total_volume",
    "turnover",
    "trades",
)
QUOTE_FILE_PATTERN = r"^(.+)-[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def equity_of_file(file_name: Column) -> Column:
    """Equity name of a quote file: the name without ``-<date>-<date>.csv``."""
    return F.nullif(F.regexp_extract(file_name, QUOTE_FILE_PATTERN, 1), F.lit(""))


def parse_iso_date(raw: Column) -> Column:
    return F.when(raw.rlike(ISO_DATE_PATTERN), F.try_to_date(raw, "yyyy-MM-dd"))


def parse_price(raw: Column) -> Column:
    """A price with ``.`` or ``,`` as decimal point; ``-``, ``n/a`` or empty give null."""
    dotted = F.regexp_replace(raw, ",", ".")
    return F.when(dotted.rlike(DECIMAL_PATTERN), dotted.try_cast("double"))


def quote_line_kind(line: Column, fields: Column) -> Column:
    """``'separator'``, ``'header'``, ``'data'`` (12 fields, the last empty) or ``'malformed'``."""
    return (
        F.when(line == F.lit("sep=;"), F.lit("separator"))
        .when(line.startswith("Date;"), F.lit("header"))
        .when(
            (F.size(fields) == 12) & (F.try_element_at(fields, F.lit(12)) == F.lit("")),
            F.lit("data"),
        )
        .otherwise(F.lit("malformed"))
    )


def classify_quote_lines(lines: DataFrame) -> DataFrame:
    """Tag each quote line with its kind; adds ``equity`` and the array ``fields``."""
    line = F.col("line")
    fields = F.split(line, ";", -1)
    kind = quote_line_kind(line, fields)
    return lines.select(
        equity_of_file(F.col("file_name")).alias("equity"),
        "file_name",
        "line_no",
        "line",
        kind.alias("line_kind"),
        fields.alias("fields"),
    )


def read_raw_quotes(lines: DataFrame) -> DataFrame:
    """Every well-formed data row of every quote file, all fields as strings.

    Empty fields are null; a file delivered twice gives its rows twice.
    """
    classified = classify_quote_lines(lines).where(F.col("line_kind") == F.lit("data"))
    return classified.select(
        "equity",
        "file_name",
        "line_no",
        *[
            F.nullif(F.try_element_at(F.col("fields"), F.lit(i + 1)), F.lit("")).alias(name)
            for i, name in enumerate(QUOTE_FIELDS)
        ],
    )


def closing_prices(raw_quotes: DataFrame) -> DataFrame:
    """Reduce raw quote rows to ``equity, date, price, file_name, line_no``.

    Rows whose date or closing price is empty or unreadable are dropped.
    """
    return (
        raw_quotes.select(
            "equity",
            parse_iso_date(F.col("date")).alias("date"),
            parse_price(F.col("closing_price")).alias("price"),
            "file_name",
            "line_no",
        )
        .where(F.col("date").isNotNull() & F.col("price").isNotNull())
    )


def clean_prices(lines: DataFrame) -> DataFrame:
    """One closing price per ``(equity, date)``.

    Repeated deliveries count once; if a file gives a date two prices, the
    line with the lowest ``line_no`` wins. One shuffle by equity and date with
    map-side partial aggregation.
    """
    priced = closing_prices(read_raw_quotes(lines))
    return priced.groupBy("equity", "date").agg(
        F.min_by("price", F.struct("line_no", "file_name")).alias("price")
    )


def quote_quality(lines: DataFrame) -> DataFrame:
    """Per quote file: lines, repeated deliveries, data lines, malformed rows,
    unreadable prices, and the dates covered by good rows.

    Copies of a line share ``(file_name, line_no)``, so lines are first
    reduced to distinct ``(file_name, line_no)`` with their copy count (one
    shuffle with map-side combine), then summarised per file.
    """
    distinct = lines.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("line").alias("line")
    )
    classified = _classify_with_copies(distinct)
    is_data = F.col("line_kind").isin("data", "malformed")
    well_formed = F.col("line_kind") == F.lit("data")
    date = parse_iso_date(F.try_element_at(F.col("fields"), F.lit(1)))
    price = parse_price(F.try_element_at(F.col("fields"), F.lit(7)))
    good = well_formed & date.isNotNull() & price.isNotNull()
    staged = classified.select(
        "file_name", "_copies", "line_kind",
        is_data.alias("_data"), well_formed.alias("_ok"),
        F.when(good, date).alias("_good_date"),
    )
    return staged.groupBy("file_name").agg(
        F.sum("_copies").cast("long").alias("lines"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated_lines"),
        F.count(F.when(F.col("_data"), 1)).alias("data_lines"),
        F.count(F.when(F.col("_data") & ~F.col("_ok"), 1)).alias("malformed"),
        F.count(F.when(F.col("_ok") & F.col("_good_date").isNull(), 1)).alias("bad_price"),
        F.min("_good_date").alias("first_date"),
        F.max("_good_date").alias("last_date"),
        F.count_distinct("_good_date").alias("days"),
    )


def _classify_with_copies(distinct: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), ";", -1)
    return distinct.select(
        "file_name", "line_no", "_copies",
        quote_line_kind(F.col("line"), fields).alias("line_kind"), fields.alias("fields"),
    )
