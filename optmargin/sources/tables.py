"""Raw input tables of a data folder.

A data folder holds one Parquet table per raw input:

- ``series_lines``: lines of the daily exchange series files ``ct<yyyyMMdd>.txt``
- ``quote_lines``: lines of the per-equity closing-price files
- ``vendor_codes``: vendor product classification
- ``product_map``: option product code to underlying equity
- ``deals``: the deal feed with versions, amendments and cancellations
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("series_lines", "quote_lines", "vendor_codes", "product_map", "deals")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one raw table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_lines")


def quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_lines")


def vendor_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vendor_codes")


def product_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_map")


def deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deals")
