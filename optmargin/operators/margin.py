"""From valued instruments and the deal book to margin calls.

The deal side is the only large input. It is joined to the per-instrument
valuations (a lookup-sized, size-checked broadcast), split into buyer and
seller legs in the same stage, and summed per counterparty with map-side
partial aggregation, so a counterparty on a tenth of all deals costs one
partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optmargin.functions.formatting import counterparty_label, position_change, round_cents
from optmargin.operators.joins import broadcast_if

MARGIN_CALL_COLUMNS = ("cpty_id", "counterpart", "margin_call")
DEAL_VALUATION_COLUMNS = (
    "deal_id", "instrument_id", "buyer_id", "seller_id", "volume", "lot_size",
    "value_change", "position_change",
)
# Book columns the margin path needs; nothing else crosses the deal shuffle.
MARGIN_BOOK_COLUMNS = ("buyer_id", "seller_id", "volume", "isin", "lot_size")


def null_if_any_null(amount: str | Column) -> Column:
    """Sum of ``amount`` over a group, or null if any value in the group is null."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.when(F.count(F.lit(1)) == F.count(amount), F.sum(amount))


def deal_valuations(
    book: DataFrame, valuations: DataFrame, small_lookup: bool = False, terms=(), key: str = "isin"
) -> DataFrame:
    """Each deal with a valued instrument and its ``position_change``.

    Uses the deal's own lot size, even where it differs from the instrument's.
    ``terms`` are instrument columns of the valuation table carried along.
    ``key`` names the column that tells a deal's instrument: ``isin`` or
    ``instrument_id``.
    """
    others = [c for c in ("isin", "instrument_id") if c not in book.columns or c == key]
    lookup = valuations.select(*others, "value_change", *terms)
    joined = book.join(broadcast_if(lookup, small_lookup), key)
    return joined.withColumn(
        "position_change", position_change("volume", "lot_size", "value_change")
    )


def margin_legs(valued: DataFrame, *keep: str) -> DataFrame:
    """Two legs per valued deal: ``'B'`` for the buyer (+), ``'S'`` for the seller (-).

    A deal whose buyer equals its seller still gives both legs; null stays null.
    Extra ``keep`` columns ride along on both legs.
    """
    pc = F.col("position_change")
    extra = [F.col(c).alias(c) for c in keep]
    legs = F.array(
        F.struct(F.lit("B").alias("side"), F.col("buyer_id").alias("cpty_id"), pc.alias("amount"), *extra),
        F.struct(F.lit("S").alias("side"), F.col("seller_id").alias("cpty_id"), (-pc).alias("amount"), *extra),
    )
    return valued.select("deal_id", F.inline(legs))


def buyer_margins(valued: DataFrame) -> DataFrame:
    """Sum of position changes per buyer, unrounded; null if any is null."""
    return valued.groupBy(F.col("buyer_id").alias("cpty_id")).agg(
        null_if_any_null("position_change").alias("margin_call")
    )


def seller_margins(valued: DataFrame) -> DataFrame:
    """Sum of negated position changes per seller, unrounded; null if any is null."""
    return valued.groupBy(F.col("seller_id").alias("cpty_id")).agg(
        null_if_any_null(-F.col("position_change")).alias("margin_call")
    )


def net_margins(legs: DataFrame, *counts: Column) -> DataFrame:
    """Net legs per counterparty, unrounded; null if any leg is null.

    One-sided counterparties are kept; ids with no leg have no row. ``counts``
    are further aggregates over a counterparty's legs.
    """
    return legs.groupBy("cpty_id").agg(null_if_any_null("amount").alias("margin_call"), *counts)


def margin_report(margins: DataFrame, *keep: str) -> DataFrame:
    """Label, round once to cents and sort by label as text, then id."""
    return margins.select(
        "cpty_id",
        counterparty_label("cpty_id").alias("counterpart"),
        *keep,
        round_cents("margin_call").alias("margin_call"),
    ).orderBy("counterpart", "cpty_id")


def margin_calls_from_book(
    book: DataFrame, valuations: DataFrame, small_lookup: bool = False, key: str = "isin"
) -> DataFrame:
    """Valued deals -> legs -> net per counterparty -> labelled, rounded report."""
    legs = margin_legs(deal_valuations(book, valuations, small_lookup, key=key))
    return margin_report(net_margins(legs))


def margin_by_underlying(legs: DataFrame) -> DataFrame:
    """Per (counterparty, underlying): sum of legs, then rounded once to cents."""
    summed = legs.groupBy("cpty_id", "underlying").agg(
        null_if_any_null("amount").alias("margin_call")
    )
    return summed.select("cpty_id", "underlying", round_cents("margin_call").alias("margin_call"))


def margin_by_currency(legs: DataFrame) -> DataFrame:
    """Per (counterparty, currency): sum of legs, then rounded once to cents. Nothing is converted."""
    summed = legs.groupBy("cpty_id", "currency").agg(null_if_any_null("amount").alias("margin_call"))
    return summed.select(
        "cpty_id", "currency", counterparty_label("cpty_id").alias("counterpart"),
        round_cents("margin_call").alias("margin_call"),
    )


def margin_rollup(legs: DataFrame) -> DataFrame:
    """Totals per (counterparty, underlying), counterparty, underlying and overall.

    Legs are summed per (counterparty, underlying) first. Only those sums are
    copied into the four groupings, never the legs themselves.
    """
    sums = legs.groupBy("cpty_id", "underlying").agg(
        F.sum("amount").alias("net"),
        F.sum(F.abs("amount")).alias("gross"),
        F.count(F.lit(1)).alias("legs"),
        F.count("amount").alias("valued"),
    )
    complete = F.sum("legs") == F.sum("valued")
    grouped = sums.groupingSets(
        [["cpty_id", "underlying"], ["cpty_id"], ["underlying"], []],
        "cpty_id",
        "underlying",
    ).agg(
        F.when(complete, F.sum("net")).alias("net"),
        F.when(complete, F.sum("gross")).alias("gross"),
        F.sum("legs").alias("legs"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("cpty_underlying"))
        .when(F.col("_gid") == 1, F.lit("cpty"))
        .when(F.col("_gid") == 2, F.lit("underlying"))
        .otherwise(F.lit("total"))
    )
    return grouped.select(level.alias("level"), "cpty_id", "underlying", "net", "gross", "legs")


def top_margin_calls(report: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` counterparties with the lowest negative margin call, rank 1 lowest.

    A top-k: Spark keeps at most ``k`` rows per task before the final merge.
    """
    owing = report.where(F.col("margin_call").isNotNull() & (F.col("margin_call") < 0))
    top = owing.orderBy(F.col("margin_call").asc(), F.col("cpty_id").asc()).limit(k)
    w = Window.orderBy(F.col("margin_call").asc(), F.col("cpty_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "cpty_id", "counterpart", "margin_call"
    )


def counterparty_product_split(legs: DataFrame, cpty_id: str) -> DataFrame:
    """One counterparty's legs summed per product, with the leg count."""
    mine = legs.where(F.col("cpty_id") == F.lit(cpty_id))
    return mine.groupBy("product").agg(
        null_if_any_null("amount").alias("margin_call"),
        F.count(F.lit(1)).alias("legs"),
    )


def bilateral_margins(valued: DataFrame) -> DataFrame:
    """Net position changes between each pair of different counterparties.

    A positive ``amount`` means that ``cpty_id`` gained and ``other_id`` pays.
    It is null if any deal between the two has no value.
    """
    first = F.least("buyer_id", "seller_id")
    change = F.when(F.col("buyer_id") == first, F.col("position_change")).otherwise(-F.col("position_change"))
    total = F.when(F.count("change") == F.count("*"), F.sum("change"))
    return (
        valued.where("buyer_id <> seller_id")
        .select(first.alias("cpty_id"), F.greatest("buyer_id", "seller_id").alias("other_id"), change.alias("change"))
        .groupBy("cpty_id", "other_id")
        .agg(F.count("*").alias("deals"), round_cents(total).alias("amount"))
    )
