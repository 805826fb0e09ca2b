"""Risk of whole option books: sensitivities, usual daily gains, and collateral from past price moves.

Instruments are revalued once each. Deals are netted to positions before they meet
anything per day or scenario, so the large side passes one exchange of partial sums.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optmargin.config import DEFAULT_CONFIG, MarginConfig
from optmargin.functions.early_exercise import american_put_column
from optmargin.functions.formatting import round_cents
from optmargin.functions.pricing import normal_tail, with_black_scholes
from optmargin.operators.joins import broadcast_if
from optmargin.operators.margin import null_if_any_null
from optmargin.operators.market import log_returns

# Valuation columns that sensitivities and revaluations start from.
RISK_TERMS = ("underlying", "volatility", "price_today", "today_to_expiry")
CHUNK = 20  # scenarios that one aggregate sums side by side
TAIL = 40  # one scenario in so many counts for the initial margin


def early_exercise_values(valuations: DataFrame, cfg: MarginConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each option's value if its holder may exercise at any time, and what that right adds."""
    value = F.col("value_today")
    is_put = F.coalesce(F.col("call_put") == "P", F.lit(False))
    moving = value.isNotNull() & is_put & (F.col("volatility") * F.sqrt("today_to_expiry") > 0)
    terms = (F.col("price_today"), F.col("strike"), F.lit(float(cfg.rate)), F.col("volatility"), F.col("today_to_expiry"))
    inputs = [F.when(moving, term) for term in terms]
    now = F.when(is_put, F.col("strike") - F.col("price_today")).otherwise(F.col("price_today") - F.col("strike"))
    staged = valuations.withColumn("_lattice", american_put_column(*inputs))
    american = F.when(value.isNotNull(), F.greatest(value, now, F.when(is_put, F.col("_lattice"))))
    return staged.withColumn("american_value", american).select(
        "instrument_id", "isin", "call_put", "american_value", (F.col("american_value") - value).alias("premium")
    )


def sensitivities(valuations: DataFrame, cfg: MarginConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per instrument ``delta`` and ``vega``: how its value today follows the price and the volatility."""
    spread = F.col("volatility") * F.sqrt("today_to_expiry")
    known = F.col("value_today").isNotNull()
    log_price = F.log(F.col("price_today") / F.col("strike"))
    growth = (F.lit(float(cfg.rate)) + F.col("volatility") * F.col("volatility") / 2) * F.col("today_to_expiry")
    staged = valuations.withColumn("_spread", F.when(known, spread))
    staged = staged.withColumn("_d1", F.when(F.col("_spread") > 0, (log_price + growth) / F.col("_spread")))
    staged = staged.withColumn("_far", F.abs("_d1")).withColumn("_tail", normal_tail("_far"))
    staged = staged.withColumn("_n", F.when(F.col("_d1") < 0, F.col("_tail")).otherwise(1 - F.col("_tail")))
    is_put = F.coalesce(F.col("call_put") == "P", F.lit(False))
    still = F.when(F.col("value_today") > 0, F.when(is_put, -1.0).otherwise(1.0)).otherwise(0.0)
    delta = F.when(F.col("_spread") > 0, F.when(is_put, F.col("_n") - 1).otherwise(F.col("_n"))).otherwise(still)
    density = F.exp(-F.col("_d1") * F.col("_d1") / 2) / math.sqrt(2 * math.pi)
    vega = F.when(F.col("_spread") > 0, F.col("price_today") * density * F.sqrt("today_to_expiry")).otherwise(0.0)
    return staged.select(
        "isin", "underlying", "price_today", F.when(known, delta).alias("delta"), F.when(known, vega).alias("vega")
    )


def price_dates(prices: DataFrame, today: dt.date, n: int | None = None) -> list[dt.date]:
    """The latest ``n`` dates (or all) up to ``today`` with a price of any equity, in order."""
    dates = prices.where(F.col("date") <= F.lit(today)).select("date").distinct().orderBy(F.desc("date"))
    return sorted(row["date"] for row in (dates.limit(n) if n else dates).collect())


def returns_by_equity(prices: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Per equity the log returns of ``dates`` as an array; a missing return is 0."""
    own = log_returns(prices).where(F.col("date").isin(list(dates))).groupBy("equity").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "log_return"))).alias("_returns")
    )
    known = prices.select("equity").distinct().join(own, "equity", "left")
    every = F.transform(F.array(*map(F.lit, dates)), lambda day: F.coalesce(F.col("_returns")[day], F.lit(0.0)))
    return known.select(F.col("equity").alias("underlying"), every.alias("returns"))


def _positions(book: DataFrame, *keys: str) -> DataFrame:
    """Shares that each counterparty holds (bought minus sold) per ``keys``; null if any deal lacks its size."""
    shares = F.col("volume").cast("double") * F.col("lot_size")
    legs = book.select(*keys, F.inline(F.array(
        F.struct(F.col("buyer_id").alias("cpty_id"), shares.alias("shares")),
        F.struct(F.col("seller_id").alias("cpty_id"), (-shares).alias("shares")),
    )))
    return legs.groupBy("cpty_id", *keys).agg(null_if_any_null("shares").alias("shares"))


def counterparty_risk(book: DataFrame, sensitivity: DataFrame, returns: DataFrame, small_lookup: bool = False) -> DataFrame:
    """Exposure, vega and usual daily gain or loss of each counterparty, rounded once to cents.

    The daily gains of a date are the exposures times the underlyings' returns; their
    deviation over all dates of ``returns`` is the daily risk.
    """
    held = _positions(book, "isin").join(broadcast_if(sensitivity, small_lookup), "isin")
    exposure = F.col("shares") * F.col("delta") * F.col("price_today")
    parts = held.groupBy("cpty_id", "underlying").agg(
        null_if_any_null(exposure).alias("exposure"), null_if_any_null(F.col("shares") * F.col("vega")).alias("vega")
    )
    totals = parts.groupBy("cpty_id").agg(null_if_any_null("exposure").alias("exposure"), null_if_any_null("vega").alias("vega"))
    days = parts.join(returns, "underlying").select("cpty_id", "exposure", F.posexplode("returns").alias("day", "log_return"))
    gains = days.groupBy("cpty_id", "day").agg(F.sum(F.col("exposure") * F.col("log_return")).alias("gain"))
    risk = gains.groupBy(F.col("cpty_id").alias("_cpty_id")).agg(F.stddev_pop("gain").alias("daily_risk"))
    complete = F.col("exposure").isNotNull() & F.col("vega").isNotNull()

    def cents(name: str) -> Column:
        return round_cents(F.when(complete, F.col(name))).alias(name)

    return totals.join(risk, F.col("cpty_id") == F.col("_cpty_id"), "left").select(
        "cpty_id", cents("exposure"), cents("vega"), cents("daily_risk")
    )


def scenario_changes(valuations: DataFrame, returns: DataFrame, cfg: MarginConfig = DEFAULT_CONFIG) -> DataFrame:
    """Change of each instrument's value if today's price moved as on each past date.

    A row has the changes of :data:`CHUNK` dates as an array; ``chunk`` tells which.
    """
    moves = valuations.join(returns, "underlying").select(
        *valuations.columns, F.posexplode("returns").alias("_k", "_return")
    ).withColumn("_spot", F.col("price_today") * F.exp("_return"))
    valued = with_black_scholes(
        moves, "_spot", "strike", F.lit(float(cfg.rate)), "volatility", "today_to_expiry", "call_put", "_value"
    )
    change = F.col("_value") - F.col("value_today")
    return valued.groupBy("instrument_id", "isin", F.floor(F.col("_k") / CHUNK).cast("int").alias("chunk")).agg(
        F.array(*[F.max(F.when(F.col("_k") % CHUNK == k, change)) for k in range(CHUNK)]).alias("changes")
    )


def initial_margin(book: DataFrame, changes: DataFrame, dates: Sequence[dt.date], small_lookup: bool = False) -> DataFrame:
    """Minus the mean of each counterparty's lowest gains over all scenarios, at least 0, and its worst day.

    ``changes`` is :func:`scenario_changes` over the returns of ``dates``. Both results
    are null if any of the counterparty's deals has no value.
    """
    held = _positions(book, "isin").join(broadcast_if(changes.select("isin", "chunk", "changes"), small_lookup), "isin")
    gains = held.groupBy("cpty_id", "chunk").agg(
        F.array(*[round_cents(null_if_any_null(F.col("shares") * F.col("changes")[k])) for k in range(CHUNK)]).alias("gains")
    )
    days = F.array(*map(F.lit, dates))
    cases = gains.select("cpty_id", "chunk", F.posexplode("gains").alias("_k", "gain")).select(
        "cpty_id", "gain", F.get(days, F.col("chunk") * CHUNK + F.col("_k")).alias("day")
    ).where("day is not null")
    lowest = -(-len(dates) // TAIL)
    by_gain = cases.groupBy("cpty_id").agg(
        F.sort_array(F.collect_list(F.struct("gain", "day"))).alias("cases"), F.max(F.col("gain").isNull()).alias("_open")
    )
    total = F.aggregate(F.slice("cases", 1, max(lowest, 1)), F.lit(0.0), lambda sum_, case: sum_ + case["gain"])
    mean = total / max(lowest, 1)
    return by_gain.select(
        "cpty_id",
        F.when(~F.col("_open"), F.when(mean < 0, -mean).otherwise(0.0)).alias("initial_margin"),
        F.when(~F.col("_open"), F.get("cases", 0)["day"]).alias("worst_day"),
    )
