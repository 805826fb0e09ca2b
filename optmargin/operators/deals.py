"""The deal feed: current book, checks, reconciliation and generated books."""

from __future__ import annotations

import datetime as dt
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optmargin.config import DEFAULT_CONFIG, MarginConfig, as_date
from optmargin.operators.instruments import CONTRACT_TERMS
from optmargin.operators.joins import broadcast_if

DEAL_COLUMNS = (
    "deal_id",
    "version",
    "action",
    "trade_time",
    "received_time",
    "buyer_id",
    "seller_id",
    "volume",
    "isin",
    "product",
    "underlying",
    "call_put",
    "expiry",
    "strike",
    "exchange",
    "currency",
    "lot_size",
)
BOOK_COLUMNS = tuple(c for c in DEAL_COLUMNS if c != "action")
CANCEL = "CANCEL"
# As many as Spark deals out without sorting rows in memory first.
DEAL_SHARES = 200


def latest_versions(deals: DataFrame) -> DataFrame:
    """The row with the highest version of every deal.

    Re-sent rows are identical, so any copy of the top version will do. Rows are
    dealt by ``deal_id`` before they are ranked: a task then sorts its share of
    the deals, and not a whole scanned file, which is many times larger in memory.
    There are at least ``DEAL_SHARES`` shares, whatever number the session sets for
    its shuffles; Spark joins small ones up to its advisory size.
    """
    shares = max(DEAL_SHARES, int(deals.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return top_versions(deals.hint("rebalance", shares, "deal_id"))


def top_versions(deals: DataFrame) -> DataFrame:
    """:func:`latest_versions` of rows that are already dealt out by ``deal_id``, which then stay where they are."""
    latest_first = Window.partitionBy("deal_id").orderBy(F.col("version").desc())
    ranked = deals.withColumn("_rank", F.row_number().over(latest_first))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def current_deal_book(deals: DataFrame, columns: Optional[Sequence[str]] = None) -> DataFrame:
    """The live state of every deal: its highest version, unless that is a cancel.

    Row order and arrival time do not matter. One shuffle by ``deal_id``.
    Columns a consumer does not select are pruned down to the scan; pass
    ``columns`` to state them explicitly.
    """
    carried = [c for c in (columns or BOOK_COLUMNS) if c not in ("deal_id", "version")]
    live = latest_versions(deals).where(F.col("action") != F.lit(CANCEL))
    return live.select("deal_id", "version", *carried)


def deal_book_as_of(deals: DataFrame, as_of, columns: Optional[Sequence[str]] = None) -> DataFrame:
    """The book as it stood at ``as_of``, from rows received by then.

    ``as_of`` is a wall-clock time like ``received_time`` (no time zone), so
    the cut does not move with the session time zone.
    """
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    cut = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    received = deals.where(F.col("received_time") <= cut)
    return current_deal_book(received, columns)


def enrich_deals(book: DataFrame, instruments: DataFrame, small_lookup: bool = False) -> DataFrame:
    """Attach ``instrument_id`` to each deal by isin; deals without an instrument drop out."""
    ids = instruments.select("isin", "instrument_id")
    return book.join(broadcast_if(ids, small_lookup), "isin")


def validate_deals(
    book: DataFrame, instruments: DataFrame, cfg: MarginConfig = DEFAULT_CONFIG, small_lookup: bool = False
) -> DataFrame:
    """Every book deal with ``reason`` (null when valid) and the instrument's expiry.

    ``expired`` uses the expiry of the deal's instrument.
    """
    listed = instruments.select("isin", F.col("expiry").alias("_inst_expiry"), F.lit(True).alias("_known"))
    joined = book.join(broadcast_if(listed, small_lookup), "isin", "left")
    reason = (
        F.when(F.col("volume").isNull() | F.col("lot_size").isNull(), F.lit("null_field"))
        .when(F.col("volume") < 1, F.lit("bad_volume"))
        .when(F.col("buyer_id") == F.col("seller_id"), F.lit("same_counterparty"))
        .when(F.col("_known").isNull(), F.lit("unknown_isin"))
        .when(F.col("_inst_expiry") < F.lit(as_date(cfg.today)), F.lit("expired"))
    )
    return joined.withColumn("reason", reason).drop("_known", "_inst_expiry")


def deal_instrument_mismatch(book: DataFrame, instruments: DataFrame, small_lookup: bool = False) -> DataFrame:
    """One row per deal and contract term where the deal disagrees with its instrument.

    Values compare exactly and null-safely (two nulls agree). Each deal is
    matched to at most one instrument through a broadcast of the instrument
    terms, then unpivoted into at most eight rows.
    """
    terms = instruments.select("isin", *[F.col(c).alias(f"_i_{c}") for c in CONTRACT_TERMS])
    joined = book.select("deal_id", "isin", *CONTRACT_TERMS).join(
        broadcast_if(terms, small_lookup), "isin"
    )
    differs = F.array(
        *[
            F.when(~F.col(c).eqNullSafe(F.col(f"_i_{c}")), F.lit(c))
            for c in CONTRACT_TERMS
        ]
    )
    return joined.select(
        "deal_id", F.explode(F.array_compact(differs)).alias("column_name")
    )


# ---------------------------------------------------------------------------
# Generated deal books.


def _uniform(seed: int, field: str, modulus: Column | int) -> Column:
    """A uniform integer in ``[0, modulus)`` from a hash of ``(seed, deal_no, field)``.

    The hash is the first 15 hex digits of an MD5, so the draw depends only on
    the deal number, never on partitioning or task order.
    """
    key = F.concat_ws(":", F.lit(str(seed)), F.col("deal_no").cast("string"), F.lit(field))
    h = F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")
    modulus = F.lit(modulus) if isinstance(modulus, int) else modulus
    return F.pmod(h, modulus.cast("long"))


def instrument_count(instruments: DataFrame) -> int:
    """Number of instruments, which bounds the ids a generated deal may draw."""
    return instruments.agg(F.count(F.lit(1)).alias("n")).first()["n"]


def sample_deals(
    spark: SparkSession,
    instruments: DataFrame,
    n_deals: int = 1_000_000,
    n_cptys: int = 1_000,
    seed: int = 0,
    num_partitions: Optional[int] = None,
    cfg: MarginConfig = DEFAULT_CONFIG,
    number: str = "instrument_id",
) -> DataFrame:
    """Draw a book of ``n_deals`` deals uniformly, with replacement.

    Instrument uniform among all instruments; buyer among ``'0'..'n_cptys-1'``;
    seller uniform among the other ``n_cptys - 1`` ids; volume in 1..99. Deals
    are generated by ``spark.range`` across the cluster, never in the driver.
    The instrument's columns are copied onto each deal with a join on the id.
    ``number`` names the column that numbers the instruments 0..n-1 without
    gaps; give another one where ids have gaps, as after a filter.
    """
    if n_cptys < 2:
        raise ValueError("n_cptys must be at least 2 so a seller differs from the buyer")
    if n_deals < 0:
        raise ValueError("n_deals must not be negative")
    n_instruments = instrument_count(instruments)
    if n_instruments == 0:
        raise ValueError("the instrument table is empty")
    ids = spark.range(0, n_deals, 1, num_partitions).withColumnRenamed("id", "deal_no")
    buyer = _uniform(seed, "buyer", n_cptys)
    drawn = ids.select(
        "deal_no",
        buyer.alias("_buyer"),
        _uniform(seed, "seller", n_cptys - 1).alias("_seller_step"),
        (_uniform(seed, "volume", 99) + 1).cast("int").alias("volume"),
        _uniform(seed, "instrument", n_instruments).alias("_number"),
    )
    drawn = drawn.select(
        "deal_no",
        F.col("_buyer").cast("string").alias("buyer_id"),
        F.pmod(F.col("_buyer") + 1 + F.col("_seller_step"), F.lit(n_cptys)).cast("string").alias("seller_id"),
        "volume",
        "_number",
    )
    terms = instruments.select(
        F.col(number).alias("_number"), "instrument_id", "product", "underlying", "call_put", "expiry", "strike",
        "exchange", "currency", "lot_size",
    )
    if n_instruments <= cfg.broadcast_max_rows:
        terms = F.broadcast(terms)
    return drawn.join(terms, "_number").select(
        "deal_no", "buyer_id", "seller_id", "volume", "instrument_id", "product",
        "underlying", "call_put", "expiry", "strike", "exchange", "currency", "lot_size",
    )
