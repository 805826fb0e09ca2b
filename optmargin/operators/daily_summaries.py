"""Stored daily summaries of who traded what, mergeable over any range of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRECISION = 12  # 2**12 buckets: a standard error of 1.6%


def daily_counterparties(book: DataFrame) -> DataFrame:
    """One sketch of all buyers and sellers per underlying and trade date."""
    parties = F.explode(F.array("buyer_id", "seller_id"))
    return book.select("underlying", F.to_date("trade_time").alias("trade_date"), parties.alias("cpty_id")).groupBy(
        "underlying", "trade_date"
    ).agg(F.hll_sketch_agg("cpty_id", PRECISION).alias("counterparties"))


def rolling_counterparties(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Different counterparties in the ``days`` calendar days up to each trade date of an underlying."""
    number = F.datediff("trade_date", F.lit(dt.date(1970, 1, 1)))
    window = Window.partitionBy("underlying").orderBy(number).rangeBetween(1 - days, 0)
    return summaries.select(
        "underlying", "trade_date", F.hll_sketch_estimate(F.hll_union_agg("counterparties").over(window)).alias("counterparties")
    )


def counterparties_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Different counterparties of each underlying from ``first`` to ``last``, from the summaries alone."""
    chosen = summaries.where(F.col("trade_date").between(F.lit(first), F.lit(last)))
    return chosen.groupBy("underlying").agg(
        F.hll_sketch_estimate(F.hll_union_agg("counterparties")).alias("counterparties")
    )
