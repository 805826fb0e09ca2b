"""Vendor product classification and the product-to-underlying map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SINGLE_STOCK_OPTIONS = "SINGLE STOCK OPTIONS"


def filter_product_group(codes: DataFrame, group: str = SINGLE_STOCK_OPTIONS) -> DataFrame:
    """Vendor rows whose ``legal_product_group`` equals ``group`` exactly.

    Case and trailing blanks matter; a null group never matches.
    """
    return codes.where(F.col("legal_product_group") == F.lit(group))


def listed_option_products(codes: DataFrame, group: str = SINGLE_STOCK_OPTIONS) -> DataFrame:
    """Distinct product ids classed in ``group``: the gate for tradable series."""
    return (
        filter_product_group(codes, group)
        .select("product_id")
        .where(F.col("product_id").isNotNull())
        .distinct()
    )


def product_map_from_pairs(spark, pairs) -> DataFrame:
    """Build a product-to-underlying lookup from ``(product, underlying)`` pairs."""
    return spark.createDataFrame(list(pairs), "product string, underlying string")
