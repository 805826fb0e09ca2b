"""Risk jobs over a data folder: early exercise, sensitivities, collateral and payments in a default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from optmargin.config import DEFAULT_CONFIG, MarginConfig, as_date
from optmargin.operators import clearing, deal_history, risk
from optmargin.plans.inputs import Lookup, RawInputs, book_of, materialized_lookup, prices_of, valuations_of
from optmargin.plans.margining import bilateral_margins
from optmargin.session import job_dir

POSITION_COLUMNS = ("buyer_id", "seller_id", "volume", "isin", "lot_size")


def _valuations(raw: RawInputs, cfg: MarginConfig) -> Lookup:
    return materialized_lookup(valuations_of(raw, cfg, extra=risk.RISK_TERMS), cfg, "valuations")


def early_exercise_values(spark: SparkSession, data_dir: str, cfg: MarginConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every listed option valued as one that its holder may exercise at any time, and what that right adds."""
    return risk.early_exercise_values(_valuations(RawInputs.load(spark, data_dir), cfg).df, cfg)


def deal_gains(spark: SparkSession, data_dir: str, cfg: MarginConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each deal has gained or lost for its buyer since the day it was traded."""
    raw = RawInputs.load(spark, data_dir)
    values = _valuations(raw, cfg)
    daily = materialized_lookup(deal_history.prices_by_day(prices_of(raw, cfg)), cfg, "daily_prices")
    book = book_of(raw, ("volume", "isin", "lot_size", "trade_time"))
    return deal_history.deal_gains(book, values.df, daily.df, cfg, values.small, daily.small)


def counterparty_risk(spark: SparkSession, data_dir: str, cfg: MarginConfig = DEFAULT_CONFIG) -> DataFrame:
    """How far each counterparty's positions follow prices and volatility, and its usual daily gain or loss."""
    raw = RawInputs.load(spark, data_dir)
    values = _valuations(raw, cfg)
    prices = materialized_lookup(prices_of(raw, cfg), cfg, "prices").df
    returns = risk.returns_by_equity(prices, risk.price_dates(prices, as_date(cfg.today), cfg.vol_obs))
    return risk.counterparty_risk(book_of(raw, POSITION_COLUMNS), risk.sensitivities(values.df, cfg), returns, values.small)


def initial_margin(spark: SparkSession, data_dir: str, cfg: MarginConfig = DEFAULT_CONFIG) -> DataFrame:
    """The collateral each counterparty should post, from every past day's price moves on today's positions."""
    raw = RawInputs.load(spark, data_dir)
    values = _valuations(raw, cfg)
    prices = materialized_lookup(prices_of(raw, cfg), cfg, "prices").df
    dates = risk.price_dates(prices, as_date(cfg.today))[1:]
    changes = risk.scenario_changes(values.df, risk.returns_by_equity(prices, dates), cfg)
    # A row holds many values, so fewer rows may be shipped to every executor.
    lookup = materialized_lookup(changes, cfg.with_(broadcast_max_rows=cfg.broadcast_max_rows // risk.CHUNK), "scenarios")
    return risk.initial_margin(book_of(raw, POSITION_COLUMNS), lookup.df, dates, lookup.small)


def clearing_payments(spark: SparkSession, data_dir: str, funds_share: float = 0.25, out: str | None = None) -> DataFrame:
    """What each counterparty really pays and receives if own funds cover only ``funds_share`` of its debts."""
    base = job_dir(spark, "clearing_payments", out)
    steps = 0

    def keep(table: DataFrame, name: str) -> DataFrame:
        nonlocal steps
        steps += 1
        path = f"{base}/{steps:03d}_{name}"
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    owing = keep(clearing.debts(bilateral_margins(spark, data_dir)), "debts")
    return clearing.clearing_payments(owing, funds_share, keep)
