"""Deal book jobs over a data folder: the live book, its checks and activity reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optmargin.config import DEFAULT_CONFIG
from optmargin.operators import activity, approx, compression, daily_summaries, deal_history, deals
from optmargin.plans.inputs import RawInputs, book_of, instruments_of, materialized_lookup
from optmargin.session import job_dir
from optmargin.sources import files

DEFAULT_AS_OF = dt.datetime(2025, 7, 1)


def current_deal_book(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The live deal book (highest version per deal, cancels removed), stored keyed by deal_id.

    The stored book is rewritten from the whole feed, so a rerun with the same
    input leaves it unchanged. The stream job keeps the same book up to date
    incrementally.
    """
    raw = RawInputs.load(spark, data_dir)
    path = job_dir(spark, "deal_book", out)
    files.write_parquet(book_of(raw), path)
    return spark.read.parquet(path)


def deal_book_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The deal book as it stood at ``as_of``, from rows received by then."""
    return deals.deal_book_as_of(RawInputs.load(spark, data_dir).deals, as_of)


def enrich_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current deal with the id of today's instrument that has its isin."""
    raw = RawInputs.load(spark, data_dir)
    book = book_of(raw, ("buyer_id", "seller_id", "volume", "isin", "lot_size"))
    inst = materialized_lookup(instruments_of(raw))
    enriched = deals.enrich_deals(book, inst.df, inst.small)
    return enriched.select("deal_id", "instrument_id", "buyer_id", "seller_id", "volume", "isin", "lot_size")


def validate_deals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Check every current deal; write the valid deals and the quarantine with reasons."""
    raw = RawInputs.load(spark, data_dir)
    base = job_dir(spark, "validated_deals", out)
    inst = materialized_lookup(instruments_of(raw))
    checked = deals.validate_deals(book_of(raw), inst.df, DEFAULT_CONFIG, inst.small)
    files.write_parquet(checked, f"{base}/checked")
    stored = spark.read.parquet(f"{base}/checked")
    files.write_parquet(stored.where(F.col("reason").isNull()).drop("reason"), f"{base}/valid")
    files.write_parquet(stored.where(F.col("reason").isNotNull()), f"{base}/quarantine")
    return stored.select("deal_id", "reason")


def deal_instrument_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal-captured contract terms that disagree with today's instrument table."""
    raw = RawInputs.load(spark, data_dir)
    inst = materialized_lookup(instruments_of(raw))
    return deals.deal_instrument_mismatch(book_of(raw), inst.df, inst.small)


def counterparty_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.counterparty_activity(book_of(RawInputs.load(spark, data_dir)))


def open_contracts_by_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.open_contracts_by_expiry(book_of(RawInputs.load(spark, data_dir)))


def deal_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.deal_feed_quality(RawInputs.load(spark, data_dir).deals)


def net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.net_positions(book_of(RawInputs.load(spark, data_dir)))


def traded_volume_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.traded_volume_by_series(book_of(RawInputs.load(spark, data_dir)))


def daily_deal_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_deal_activity(book_of(RawInputs.load(spark, data_dir)))


def approx_counterparties_per_underlying(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_counterparties(book_of(RawInputs.load(spark, data_dir)))


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series carrying more than 1% of the current deals, by a frequent-items sketch."""
    book = book_of(RawInputs.load(spark, data_dir), ("isin",))
    return approx.heavy_hitters(book, "isin", min_share=0.01, name="deals")


def reversed_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals that the same two counterparties reverse within an hour, a sign of trades made for show."""
    book = book_of(RawInputs.load(spark, data_dir), ("trade_time", "buyer_id", "seller_id", "volume", "isin"))
    return deal_history.reversed_deals(book)


def compress_deals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The deal book with offsetting deals replaced by fewer ones, written and read back."""
    book = book_of(RawInputs.load(spark, data_dir), ("buyer_id", "seller_id", "volume", "isin", "lot_size"))
    path = job_dir(spark, "compressed_deals", out)
    # Read several times below, so the book is taken from the feed once.
    files.write_parquet(book, f"{path}/book")
    files.write_parquet(compression.compress_deals(spark.read.parquet(f"{path}/book")), f"{path}/compressed")
    return spark.read.parquet(f"{path}/compressed")


def rolling_active_counterparties(spark: SparkSession, data_dir: str, days: int = 30, out: str | None = None) -> DataFrame:
    """Different counterparties of each underlying in the past ``days`` days, from stored daily summaries.

    The summaries answer any other range of days, too: see
    :func:`optmargin.operators.daily_summaries.counterparties_between`.
    """
    book = book_of(RawInputs.load(spark, data_dir), ("underlying", "trade_time", "buyer_id", "seller_id"))
    path = job_dir(spark, "daily_counterparties", out)
    files.write_parquet(daily_summaries.daily_counterparties(book), path)
    return daily_summaries.rolling_counterparties(spark.read.parquet(path), days)
