"""Trading activity reports over the deal book and the raw feed.

Counterparty-keyed aggregates start from both sides of each deal (two rows
per deal via ``inline``) and rely on map-side partial aggregation, which
absorbs a counterparty on a large share of deals. Distinct counts are planned
by Spark as a two-level aggregate keyed by (group, id) first, so a hot group
is spread over its ids before the final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sides(book: DataFrame, *keep: str) -> DataFrame:
    """One row per deal side: ``cpty_id``, ``is_buyer`` and the kept columns."""
    extra = [F.col(c).alias(c) for c in keep]
    sides = F.array(
        F.struct(F.col("buyer_id").alias("cpty_id"), F.lit(True).alias("is_buyer"), *extra),
        F.struct(F.col("seller_id").alias("cpty_id"), F.lit(False).alias("is_buyer"), *extra),
    )
    return book.select("deal_id", F.inline(sides))


def counterparty_activity(book: DataFrame) -> DataFrame:
    """Per counterparty: deals bought and sold, contracts and gross notional.

    A self-deal counts on both sides; notional ignores rows with a null factor.
    """
    sides = _sides(book, "volume", "lot_size", "strike")
    notional = F.col("volume").cast("double") * F.col("lot_size") * F.col("strike")
    return sides.groupBy("cpty_id").agg(
        F.count(F.when(F.col("is_buyer"), 1)).alias("bought"),
        F.count(F.when(~F.col("is_buyer"), 1)).alias("sold"),
        F.sum(F.col("volume").cast("long")).alias("contracts"),
        F.sum(notional).alias("notional"),
    )


def open_contracts_by_expiry(book: DataFrame) -> DataFrame:
    """Deals and contracts per (underlying, expiry, call_put) as captured on the deal."""
    return book.groupBy("underlying", "expiry", "call_put").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum(F.col("volume").cast("long")).alias("contracts"),
    )


def net_positions(book: DataFrame) -> DataFrame:
    """Net contracts per (counterparty, isin): bought minus sold volume.

    A self-deal counts once and nets 0; null if any volume involved is null.
    """
    self_deal = F.col("buyer_id") == F.col("seller_id")
    # A self-deal keeps only its buyer leg, with quantity 0 (or null).
    first_leg = book.select(
        "isin",
        F.col("buyer_id").alias("cpty_id"),
        F.when(self_deal, F.col("volume") * 0).otherwise(F.col("volume")).cast("long").alias("qty"),
    )
    second_leg = book.where(~F.coalesce(self_deal, F.lit(False))).select(
        "isin",
        F.col("seller_id").alias("cpty_id"),
        (-F.col("volume")).cast("long").alias("qty"),
    )
    both = first_leg.unionByName(second_leg)
    return both.groupBy("cpty_id", "isin").agg(
        F.when(F.count(F.lit(1)) == F.count("qty"), F.sum("qty")).alias("net_contracts"),
        F.count(F.lit(1)).alias("deals"),
    )


def traded_volume_by_series(book: DataFrame) -> DataFrame:
    """Per isin: deals, contracts and distinct counterparties on either side.

    Deal counts and volumes are taken from the buyer side only, so each deal
    counts once while both sides feed the distinct count.
    """
    sides = _sides(book, "isin", "volume")
    buyer = F.col("is_buyer")
    return sides.groupBy("isin").agg(
        F.count(F.when(buyer, 1)).alias("deals"),
        F.sum(F.when(buyer, F.col("volume").cast("long"))).alias("contracts"),
        F.count_distinct("cpty_id").alias("counterparties"),
    )


def daily_deal_activity(book: DataFrame) -> DataFrame:
    """Per (trade date, captured underlying): deals, contracts, distinct counterparties."""
    dated = book.withColumn("trade_date", F.to_date("trade_time"))
    sides = _sides(dated, "trade_date", "underlying", "volume")
    buyer = F.col("is_buyer")
    return sides.groupBy("trade_date", "underlying").agg(
        F.count(F.when(buyer, 1)).alias("deals"),
        F.sum(F.when(buyer, F.col("volume").cast("long"))).alias("contracts"),
        F.count_distinct("cpty_id").alias("counterparties"),
    )


def lateness_micros():
    """Microseconds from ``trade_time`` to ``received_time``, free of time zones."""
    return F.expr("timestampdiff(MICROSECOND, trade_time, received_time)")


def deal_feed_quality(deals: DataFrame) -> DataFrame:
    """Daily feed quality by receipt date: rows, re-sent copies, amends, cancels, late rows.

    Copies are identical, so they share a receipt date; the distinct
    ``(deal_id, version)`` pairs of a day are counted after one aggregate
    keyed by (date, deal_id, version).
    """
    dated = deals.withColumn("received_date", F.to_date("received_time"))
    late = lateness_micros() > F.lit(3_600_000_000)
    versions = dated.groupBy("received_date", "deal_id", "version").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("action") == F.lit("AMEND")).alias("_amend"),
        F.max(F.col("action") == F.lit("CANCEL")).alias("_cancel"),
        F.max(late).alias("_late"),
    )
    return versions.groupBy("received_date").agg(
        F.sum("_copies").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("resent"),
        F.count(F.when(F.col("_amend"), 1)).alias("amends"),
        F.count(F.when(F.col("_cancel"), 1)).alias("cancels"),
        F.count(F.when(F.col("_late"), 1)).alias("late"),
    )
