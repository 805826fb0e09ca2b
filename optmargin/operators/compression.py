"""Trade compression: fewer deals with the same positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["isin", "lot_size"]


def net_by_group(deals: DataFrame) -> DataFrame:
    """Contracts bought minus sold by each counterparty in each group, where that is not 0.

    ``before`` is the number of the group's deals.
    """
    volume = F.col("volume").cast("long")
    legs = deals.select(*GROUP, F.inline(F.array(
        F.struct(F.col("buyer_id").alias("cpty_id"), volume.alias("contracts"), F.lit(1).alias("bought")),
        F.struct(F.col("seller_id").alias("cpty_id"), (-volume).alias("contracts"), F.lit(0).alias("bought")),
    )))
    nets = legs.groupBy(*GROUP, "cpty_id").agg(F.sum("contracts").alias("net"), F.sum("bought").alias("bought"))
    before = F.sum("bought").over(Window.partitionBy(*GROUP))
    return nets.withColumn("before", before).drop("bought").where("net <> 0")


def matched_deals(nets: DataFrame) -> DataFrame:
    """Deals between net buyers and net sellers, both lined up by size.

    Every buyer and seller takes a stretch as long as its net position, and a deal is
    an overlap of two stretches, ``after`` of them in a group. Deals change only where a stretch starts, so the
    starts of both sides in one order give all overlaps without a join.
    """
    size, buys = F.abs("net"), F.col("net") > 0
    in_line = Window.partitionBy(*GROUP, buys).orderBy(size.desc(), "cpty_id").rowsBetween(Window.unboundedPreceding, 0)
    starts = nets.select(
        *GROUP, "before", (F.sum(size).over(in_line) - size).alias("at"), size.alias("size"),
        F.when(buys, F.col("cpty_id")).alias("buyer_id"), F.when(~buys, F.col("cpty_id")).alias("seller_id"),
    )
    points = starts.groupBy(*GROUP, "at").agg(
        F.max("before").alias("before"),
        F.max("buyer_id").alias("buyer_id"), F.max("seller_id").alias("seller_id"),
        F.max(F.col("at") + F.col("size")).alias("end"),
    )
    along = Window.partitionBy(*GROUP).orderBy("at")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    # After the last start, both sides end together.
    until = F.coalesce(F.lead("at").over(along), F.max("end").over(so_far))
    return points.select(
        *GROUP, "before", F.count(F.lit(1)).over(Window.partitionBy(*GROUP)).alias("after"), F.last("buyer_id", ignorenulls=True).over(so_far).alias("buyer_id"),
        F.last("seller_id", ignorenulls=True).over(so_far).alias("seller_id"), (until - F.col("at")).alias("volume"),
    )


def compress_deals(book: DataFrame) -> DataFrame:
    """The book with each group's deals replaced by matched ones (null ``deal_id``) where those are fewer.

    A group is a series and lot size. Deals without volume or lot size stay as they are.
    """
    deals = book.select("deal_id", *GROUP, "buyer_id", "seller_id", F.col("volume").cast("long").alias("volume"))
    grouped = F.expr("isin is not null and volume is not null and lot_size is not null")
    sized = deals.where(grouped)
    matched = matched_deals(net_by_group(sized))
    # A group whose positions are all 0 has no matched deal and loses all of its own.
    staying = matched.where("after >= before").select(*GROUP).distinct()
    kept = sized.join(staying, GROUP, "left_semi").select(*deals.columns)
    new = matched.where("after < before").withColumn("deal_id", F.lit(None).cast("long")).select(*deals.columns)
    return deals.where(~grouped).unionByName(kept).unionByName(new)
