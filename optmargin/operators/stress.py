"""Gains and losses under sudden price jumps.

Options are repriced once per instrument and jump. Each deal then joins one
lookup row that holds the instrument's value changes as an array over the
jumps, and one aggregate per counterparty sums all of them side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optmargin.config import DEFAULT_CONFIG, MarginConfig
from optmargin.functions.formatting import round_cents
from optmargin.functions.pricing import with_black_scholes_many
from optmargin.operators.joins import broadcast_if
from optmargin.operators.margin import null_if_any_null
from optmargin.operators.valuation import attach_market_data, time_to_expiry

DEFAULT_SHOCKS = (-15, -10, -5, 5, 10, 15)


def shocked_changes(
    instruments: DataFrame, market: DataFrame, shocks: Sequence[int] = DEFAULT_SHOCKS, cfg: MarginConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per instrument: value after each jump minus today's value, as an array in the order of the jumps.

    A jump is a whole percentage of today's price. Strike, rate, volatility and
    time to expiry stay. A change is null where either value is.
    """
    shocks = sorted(set(shocks))
    staged = time_to_expiry(attach_market_data(instruments, market, cfg), cfg).select(
        "instrument_id", "isin", "strike", "volatility", "call_put", "price_today", "today_to_expiry",
        F.explode(F.array(*[F.lit(s) for s in shocks])).alias("shock_pct"),
    )
    staged = staged.withColumn("_spot", F.col("price_today") * (1 + F.col("shock_pct") / F.lit(100.0)))
    valued = with_black_scholes_many(
        staged, "strike", F.lit(float(cfg.rate)), "volatility", "call_put",
        [("price_today", "today_to_expiry", "_now"), ("_spot", "today_to_expiry", "_then")],
    )
    change = F.col("_then") - F.col("_now")
    return valued.groupBy("instrument_id", "isin").agg(
        F.array(*[F.max(F.when(F.col("shock_pct") == s, change)) for s in shocks]).alias("changes")
    )


def stress_margins(
    book: DataFrame, changes: DataFrame, shocks: Sequence[int] = DEFAULT_SHOCKS, small_lookup: bool = False
) -> DataFrame:
    """Gain per (counterparty, jump), rounded once to cents, with the counterparty's ``worst`` jump marked.

    Of equal gains the lowest jump is the worst. A gain is null if any of the
    counterparty's deals has no value; then none of its rows is marked.
    """
    shocks = sorted(set(shocks))
    shares = F.col("volume").cast("double") * F.col("lot_size")
    legs = book.join(broadcast_if(changes.select("isin", "changes"), small_lookup), "isin").select(
        "changes",
        F.inline(F.array(
            F.struct(F.col("buyer_id").alias("cpty_id"), shares.alias("shares")),
            F.struct(F.col("seller_id").alias("cpty_id"), (-shares).alias("shares")),
        )),
    )
    gains = legs.groupBy("cpty_id").agg(
        *[null_if_any_null(F.col("shares") * F.col("changes")[k]).alias(f"gain_{k}") for k in range(len(shocks))]
    )
    cases = F.array(*[
        F.struct(round_cents(f"gain_{k}").alias("gain"), F.lit(s).alias("shock_pct")) for k, s in enumerate(shocks)
    ])
    complete = ~F.exists("cases", lambda case: case["gain"].isNull())
    worst = F.when(complete, F.array_min("cases")["shock_pct"])
    return (
        gains.select("cpty_id", cases.alias("cases"))
        .select("cpty_id", worst.alias("_worst"), F.inline("cases"))
        .select("cpty_id", "shock_pct", "gain", F.coalesce(F.col("shock_pct") == F.col("_worst"), F.lit(False)).alias("worst"))
    )
