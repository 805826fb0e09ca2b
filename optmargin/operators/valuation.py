"""Revaluation of instruments for today and yesterday.

Pricing happens once per instrument, never per deal: the number of pricing
calls is independent of the deal count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optmargin.config import DEFAULT_CONFIG, MarginConfig, as_date
from optmargin.functions.pricing import with_black_scholes, with_black_scholes_many

VALUATION_COLUMNS = (
    "instrument_id",
    "isin",
    "product",
    "call_put",
    "strike",
    "expiry",
    "value_today",
    "value_yesterday",
    "value_change",
)


def time_to_expiry(instruments: DataFrame, cfg: MarginConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``today_to_expiry`` and ``yesterday_to_expiry``: calendar days / 365."""
    days = F.lit(365.0)
    return instruments.withColumns(
        {
            "today_to_expiry": F.datediff("expiry", F.lit(as_date(cfg.today))) / days,
            "yesterday_to_expiry": F.datediff("expiry", F.lit(as_date(cfg.yesterday))) / days,
        }
    )


def attach_market_data(
    instruments: DataFrame, market: DataFrame, cfg: MarginConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add volatility and both spots by ``underlying = equity``; unmatched drop out."""
    lookup = market.withColumnRenamed("equity", "underlying")
    return instruments.join(lookup, "underlying")


def price_options(df: DataFrame, spot, strike, rate, vol, t, call_put, name: str) -> DataFrame:
    """Value every row of an option table into column ``name``."""
    return with_black_scholes(df, spot, strike, rate, vol, t, call_put, name)


def revalue_instruments(
    instruments: DataFrame, market: DataFrame, cfg: MarginConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Instruments with market data and ``value_today`` / ``value_yesterday``.

    Both values use today's volatility. Yesterday's value uses today's spot
    unless ``cfg.prior_spot == 'yesterday'``.
    """
    staged = time_to_expiry(attach_market_data(instruments, market, cfg), cfg)
    rate = F.lit(float(cfg.rate))
    prior_spot = "price_today" if cfg.prior_spot == "today" else "price_yesterday"
    return with_black_scholes_many(
        staged, "strike", rate, "volatility", "call_put",
        [("price_today", "today_to_expiry", "value_today"),
         (prior_spot, "yesterday_to_expiry", "value_yesterday")],
    )


def value_change(valued: DataFrame, extra=()) -> DataFrame:
    """``value_today - value_yesterday`` per instrument, with descriptive columns.

    ``extra`` instrument columns (e.g. ``underlying``) ride along for consumers
    that group by them, so they need no second join with the instruments.
    """
    return valued.withColumn(
        "value_change", F.col("value_today") - F.col("value_yesterday")
    ).select(*VALUATION_COLUMNS, *[c for c in extra if c not in VALUATION_COLUMNS])


def instrument_valuations(
    instruments: DataFrame, market: DataFrame, cfg: MarginConfig = DEFAULT_CONFIG, extra=()
) -> DataFrame:
    return value_change(revalue_instruments(instruments, market, cfg), extra)


def parity_residuals(
    instruments: DataFrame, market: DataFrame, cfg: MarginConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Put-call parity check of today's values.

    For each (product, expiry, strike) listed as exactly one call ``'C'`` and
    one put ``'P'``, both valued, ``residual = C - P - (S - K e^(-rt))``.
    """
    valued = time_to_expiry(attach_market_data(instruments, market, cfg), cfg)
    valued = price_options(
        valued, "price_today", "strike", F.lit(float(cfg.rate)), "volatility",
        "today_to_expiry", "call_put", "value_today",
    )
    keys = ["product", "expiry", "strike"]
    paired = valued.groupBy(*keys).agg(
        F.count(F.when(F.col("call_put") == "C", 1)).alias("calls"),
        F.count(F.when(F.col("call_put") == "P", 1)).alias("puts"),
        F.max(F.when(F.col("call_put") == "C", F.col("value_today"))).alias("call_value"),
        F.max(F.when(F.col("call_put") == "P", F.col("value_today"))).alias("put_value"),
        F.first("price_today").alias("spot"),
        F.first("today_to_expiry").alias("t"),
    )
    forward = F.col("spot") - F.col("strike") * F.exp(-F.lit(float(cfg.rate)) * F.col("t"))
    return paired.where(
        (F.col("calls") == 1)
        & (F.col("puts") == 1)
        & F.col("call_value").isNotNull()
        & F.col("put_value").isNotNull()
    ).select(*keys, (F.col("call_value") - F.col("put_value") - forward).alias("residual"))


def attribution_values(
    instruments: DataFrame, market: DataFrame, cfg: MarginConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Split each instrument's day-over-day value change into time decay and price move.

    ``time_decay`` = V(S_today, t_today) - V(S_today, t_yesterday): the change
    with the spot held at today's close (the default margin's change).
    ``price_move`` = V(S_today, t_yesterday) - V(S_yesterday, t_yesterday): the
    change from the spot moving, at yesterday's time to expiry. Their sum is
    the full change V(S_today, t_today) - V(S_yesterday, t_yesterday).
    """
    staged = time_to_expiry(attach_market_data(instruments, market, cfg), cfg)
    rate = F.lit(float(cfg.rate))
    valued = with_black_scholes_many(
        staged, "strike", rate, "volatility", "call_put",
        [("price_today", "today_to_expiry", "_v_now"),
         ("price_today", "yesterday_to_expiry", "_v_held"),
         ("price_yesterday", "yesterday_to_expiry", "_v_then")],
    )
    return valued.select(
        "instrument_id", "isin", "underlying",
        (F.col("_v_now") - F.col("_v_held")).alias("time_decay"),
        (F.col("_v_held") - F.col("_v_then")).alias("price_move"),
    )
