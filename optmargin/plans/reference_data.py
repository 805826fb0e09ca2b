"""Reference and market data jobs over a data folder.

Each function takes a Spark session and the folder holding the raw tables.
Jobs that publish a table write it below the cluster's shared folder (see
:mod:`optmargin.session`) and return it read back, which also cuts lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optmargin.config import DEFAULT_CONFIG, MarginConfig, as_date
from optmargin.operators import history, market, valuation
from optmargin.operators.instruments import series_drop_reasons
from optmargin.plans.inputs import RawInputs, instruments_of, market_of, prices_of, valuations_of
from optmargin.session import job_base, job_dir, new_run_id, source_key
from optmargin.sources import files
from optmargin.sources.quotes import quote_quality, read_raw_quotes as parse_raw_quotes
from optmargin.sources.series import (
    classify_series_lines,
    read_series as parse_series,
    series_rejects,
)
from optmargin.sources.vendor import listed_option_products as listed_products


def read_series(spark: SparkSession, data_dir: str, day=DEFAULT_CONFIG.today, rejects_path: str | None = None) -> DataFrame:
    """One day's series file as 20 typed fields per well-formed data line.

    Malformed lines are set aside, with file name, line number and text, in a
    rejects table (default: below the shared folder).
    """
    raw = RawInputs.load(spark, data_dir)
    path = f"{job_dir(spark, 'series_rejects', rejects_path)}/{as_date(day):%Y%m%d}"
    files.write_parquet(series_rejects(raw.series_lines, day), path)
    return parse_series(raw.series_lines, day)


def build_instruments(spark: SparkSession, data_dir: str, out: str | None = None,
                      cfg: MarginConfig = DEFAULT_CONFIG) -> DataFrame:
    """Today's numbered table of tradable single-stock options, written and read back.

    Each run writes a new ``run=<id>`` folder inside ``out`` (default: below
    the shared folder); earlier runs are left as they are.
    """
    raw = RawInputs.load(spark, data_dir)
    path = job_dir(spark, "instruments", out)
    files.write_parquet(instruments_of(raw, cfg), path)
    return spark.read.parquet(path)


def clean_prices(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One closing price per equity and date, written partitioned by equity (new run folder)."""
    raw = RawInputs.load(spark, data_dir)
    path = job_dir(spark, "prices", out)
    files.write_prices(prices_of(raw), path)
    return files.read_prices(spark, path)


def read_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote data row as strings, tagged with its equity."""
    return parse_raw_quotes(RawInputs.load(spark, data_dir).quote_lines)


def listed_option_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids the vendor classes as single stock options."""
    return listed_products(RawInputs.load(spark, data_dir).vendor_codes)


def series_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series file and reason, how many lines were skipped, dropped or kept."""
    raw = RawInputs.load(spark, data_dir)
    reasons = series_drop_reasons(classify_series_lines(raw.series_lines), raw.vendor_codes, raw.product_map)
    return reasons.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


def quote_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quote file: lines, repeats, malformed rows, bad prices and dates covered."""
    return quote_quality(RawInputs.load(spark, data_dir).quote_lines)


def latest_observations(spark: SparkSession, data_dir: str, today=DEFAULT_CONFIG.today, n: int = 100) -> DataFrame:
    """Each equity's latest ``n`` closing prices up to ``today``."""
    return market.latest_observations(prices_of(RawInputs.load(spark, data_dir)), today, n)


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-level volatility per equity over the latest 100 observations."""
    return market.volatility(prices_of(RawInputs.load(spark, data_dir)), DEFAULT_CONFIG.today, DEFAULT_CONFIG.vol_obs)


def volatility_log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised log-return volatility per equity over the latest 100 observations."""
    cfg = DEFAULT_CONFIG
    return market.volatility_log_return(
        prices_of(RawInputs.load(spark, data_dir)), cfg.today, cfg.vol_obs, cfg.trading_days
    )


def price_on(spark: SparkSession, data_dir: str, day=DEFAULT_CONFIG.today) -> DataFrame:
    """Each equity's closing price on exactly ``day``."""
    return market.price_on(prices_of(RawInputs.load(spark, data_dir)), day)


def market_snapshot(
    spark: SparkSession,
    data_dir: str,
    today=DEFAULT_CONFIG.today,
    yesterday=DEFAULT_CONFIG.yesterday,
    n: int = DEFAULT_CONFIG.vol_obs,
) -> DataFrame:
    """Per equity: volatility over the latest ``n`` prices, and the closing prices of both days."""
    cfg = DEFAULT_CONFIG.with_(today=today, yesterday=yesterday, vol_obs=n)
    return market_of(RawInputs.load(spark, data_dir), cfg)


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily log returns between consecutive available closing prices."""
    return market.log_returns(prices_of(RawInputs.load(spark, data_dir)))


def price_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business days inside an equity's history on which it has no usable price."""
    return market.price_history_gaps(prices_of(RawInputs.load(spark, data_dir)))


def time_to_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument's year fraction to expiry from today and from yesterday."""
    inst = instruments_of(RawInputs.load(spark, data_dir))
    return valuation.time_to_expiry(inst).select(
        "instrument_id", "expiry", "today_to_expiry", "yesterday_to_expiry"
    )


def instrument_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Black-Scholes values of every instrument today and yesterday, and the change."""
    return valuations_of(RawInputs.load(spark, data_dir))


def valuation_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put-call parity residuals of today's values for every call/put pair."""
    raw = RawInputs.load(spark, data_dir)
    return valuation.parity_residuals(instruments_of(raw), market_of(raw))


def series_changes(spark: SparkSession, data_dir: str,
                   before=DEFAULT_CONFIG.yesterday, after=DEFAULT_CONFIG.today) -> DataFrame:
    """Series listed, delisted or changed between two days' instrument lists."""
    raw = RawInputs.load(spark, data_dir)
    return history.series_changes(instruments_of(raw, day=before), instruments_of(raw, day=after))


def instrument_master_upsert(
    spark: SparkSession,
    data_dir: str,
    days=(DEFAULT_CONFIG.yesterday, DEFAULT_CONFIG.today),
    path: str | None = None,
) -> DataFrame:
    """Merge each day's instruments into a versioned master, one stored snapshot per day.

    The master is an append-only table of snapshots partitioned by the day
    applied and the run that applied it. Applying day D starts from the latest
    snapshot of the latest day before D and adds a new snapshot of D, so
    re-applying a day (or resuming after a stop) yields the same master and
    replaces what readers see for that day only. Returns the master after the
    last day.
    """
    raw = RawInputs.load(spark, data_dir)
    base = path.rstrip("/") if path else f"{job_base(spark, 'instrument_master')}/{source_key(data_dir)}"
    schema = (
        "isin string, valid_from date, valid_to date, product string, underlying string, "
        "call_put string, expiry date, strike double, exchange string, currency string, "
        "lot_size double"
    )
    run = new_run_id()
    for day in sorted(as_date(d) for d in days):
        master = history.latest_snapshot(spark, base, before=day, schema=schema)
        merged = history.apply_instrument_day(master, instruments_of(raw, day=day), day)
        stamped = merged.withColumns({"applied": F.lit(day), "run": F.lit(run)})
        files.write_parquet(stamped, base, partition_by=["applied", "run"], mode="append")
    last = max(as_date(d) for d in days)
    return history.latest_snapshot(spark, base, before=last + dt.timedelta(days=1), schema=schema)
