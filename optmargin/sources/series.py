"""Parsing of the exchange's daily series files.

A series file ``ct<yyyyMMdd>.txt`` has no header; ``!`` starts a comment line.
A data line holds exactly 20 fields separated by single spaces, so two blanks
in a row make an empty field (the fifth field is normally empty). Parsing is a
per-row projection: no shuffle, and the file-name filter reaches the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optmargin.config import as_date

# The 20 positional fields of a series data line and their types.
SERIES_FIELDS = (
    ("first_char", "string"),
    ("product", "string"),
    ("call_put_or_future", "string"),
    ("expiry", "date"),
    ("empty", "string"),
    ("current_strike", "double"),
    ("current_strike_display_decimals", "int"),
    ("version_number", "int"),
    ("status", "string"),
    ("isin", "string"),
    ("exchange", "string"),
    ("currency", "string"),
    ("currency_decimal_shift", "int"),
    ("type_month_code", "string"),
    ("expiration_year", "int"),
    ("original_strike", "double"),
    ("generation_number", "int"),
    ("original_strike_decimal_places", "int"),
    ("shares_per_contract", "double"),
    ("delivery_multiplier", "double"),
)
SERIES_COLUMNS = ("line_no",) + tuple(name for name, _ in SERIES_FIELDS)

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
COMPACT_DATE_PATTERN = r"^[0-9]{8}$"


def series_file_name(day) -> str:
    """File name of the series file for a business day: ``ct<yyyyMMdd>.txt``."""
    return f"ct{as_date(day):%Y%m%d}.txt"


def parse_integer(raw: Column) -> Column:
    return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("int"))


def parse_decimal(raw: Column) -> Column:
    """A decimal number with ``.`` as point; no exponent, no thousands marks."""
    return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))


def parse_compact_date(raw: Column) -> Column:
    """A valid calendar date written ``yyyyMMdd``."""
    return F.when(raw.rlike(COMPACT_DATE_PATTERN), F.try_to_date(raw, "yyyyMMdd"))


_PARSERS = {
    "int": parse_integer,
    "double": parse_decimal,
    "date": parse_compact_date,
}


def classify_series_lines(lines: DataFrame) -> DataFrame:
    """Type every line and say what it is.

    Adds ``line_kind``: ``'comment'`` (starts with ``!``), ``'blank'`` (empty),
    ``'malformed'`` (not 20 fields, or a typed field that does not parse) or
    ``'data'``; and the 20 typed fields, which are meaningful for data lines
    only. Empty fields are null. Nothing is filtered or changed: case and blanks inside
    fields are kept.

    The work is staged in projections (split, raw fields, typed fields, kind)
    so each expression is evaluated once per row and generated code stays small.
    """
    split = lines.select(
        "file_name", "line_no", "line", F.split(F.col("line"), " ", -1).alias("_fields")
    )
    raw = split.select(
        "file_name",
        "line_no",
        "line",
        F.size("_fields").alias("_n"),
        *[
            F.nullif(F.try_element_at(F.col("_fields"), F.lit(i + 1)), F.lit("")).alias(f"_raw_{name}")
            for i, (name, _) in enumerate(SERIES_FIELDS)
        ],
    )
    typed = raw.select(
        "file_name",
        "line_no",
        "line",
        "_n",
        *[
            (F.col(f"_raw_{name}") if kind == "string" else _PARSERS[kind](F.col(f"_raw_{name}"))).alias(name)
            for name, kind in SERIES_FIELDS
        ],
        *[
            F.col(f"_raw_{name}").isNull().alias(f"_null_{name}")
            for name, kind in SERIES_FIELDS
            if kind != "string"
        ],
    )
    parses = F.lit(True)
    for name, kind in SERIES_FIELDS:
        if kind != "string":
            parses = parses & (F.col(f"_null_{name}") | F.col(name).isNotNull())
    line = F.col("line")
    kind = (
        F.when(line.startswith("!"), F.lit("comment"))
        .when(line == F.lit(""), F.lit("blank"))
        .when((F.col("_n") != 20) | ~parses, F.lit("malformed"))
        .otherwise(F.lit("data"))
    )
    # The parsed record leaves through a one-element ``inline``: filters on the
    # kind or the fields (``line_kind = 'data'``, listing checks) then stay
    # above it instead of being pushed down and re-evaluating every parse.
    record = F.struct(kind.alias("line_kind"), *[F.col(name) for name, _ in SERIES_FIELDS])
    return typed.select("file_name", "line_no", "line", F.inline(F.array(record)))


def lines_of_file(lines: DataFrame, file_name: str) -> DataFrame:
    return lines.where(F.col("file_name") == F.lit(file_name))


def read_series(lines: DataFrame, day: dt.date | str = dt.date(2025, 12, 30)) -> DataFrame:
    """Well-formed data lines of one day's series file, 20 typed fields each."""
    parsed = classify_series_lines(lines_of_file(lines, series_file_name(day)))
    return parsed.where(F.col("line_kind") == F.lit("data")).select(*SERIES_COLUMNS)


def series_rejects(lines: DataFrame, day: dt.date | str = dt.date(2025, 12, 30)) -> DataFrame:
    """Malformed lines of one day's series file, with file name, number and text."""
    parsed = classify_series_lines(lines_of_file(lines, series_file_name(day)))
    return parsed.where(F.col("line_kind") == F.lit("malformed")).select(
        "file_name", "line_no", "line"
    )
