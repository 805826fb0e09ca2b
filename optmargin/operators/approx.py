"""Approximate summaries built on Spark's mergeable sketches.

Each sketch is computed per task, merged after one small shuffle, and never
holds more than a bounded number of entries, whatever the skew of the keys.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Probabilities reported by the distribution summaries.
MARGIN_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
TAIL_QUANTILES = (0.5, 0.9, 0.99)
# Relative rank accuracy of the quantile sketch is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    name: str = "value",
) -> DataFrame:
    """One row per group and probability: ``quantile`` and a value of rank about ``q n``."""
    probs = [float(p) for p in probabilities]
    sketch = F.percentile_approx(
        F.col(value), F.array(*[F.lit(p) for p in probs]), QUANTILE_ACCURACY
    )
    summary = df.where(F.col(value).isNotNull()).groupBy(*by).agg(sketch.alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("quantile"), F.col("_values").alias(name))
    return summary.select(*by, F.inline(pairs))


def approx_distinct_counterparties(book: DataFrame, by: str = "underlying", rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ count of distinct buyer and seller ids per group."""
    ids = book.select(by, F.inline(F.array(
        F.struct(F.col("buyer_id").alias("cpty_id")),
        F.struct(F.col("seller_id").alias("cpty_id")),
    )))
    return ids.groupBy(by).agg(F.approx_count_distinct("cpty_id", rsd).alias("counterparties"))


def heavy_hitters(
    df: DataFrame,
    key: str,
    min_share: float = 0.01,
    max_items_tracked: int = 10_000,
    name: str = "count",
) -> DataFrame:
    """Keys whose share of rows likely exceeds ``min_share``, with estimated counts.

    A frequent-items sketch (``approx_top_k``) tracks at most
    ``max_items_tracked`` keys per task; its count error is a small fraction
    of the row count. Keys are reported when their estimate reaches three
    quarters of ``min_share``, halfway between the share that must be found
    and the half share that must not be.
    """
    k = int(1.0 / (0.75 * min_share)) + 1
    sketch = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k({key}, {k}, {max_items_tracked})").alias("_top"),
    )
    top = sketch.select("_n", F.inline("_top"))
    return top.where(F.col("count") >= F.lit(0.75 * min_share) * F.col("_n")).select(
        F.col("item").alias(key), F.col("count").cast("long").alias(name)
    )
