"""Margin calls for a run of past business days in one plan.

For every day D of the run, instruments are valued against D and its previous
business day P, with volatility from the latest prices up to D, and every
current deal traded on or before D contributes its position change.

Deals are never copied per day. The value changes of an instrument form one
lookup row with an array over the run's days. Each deal joins that row once,
and one aggregate per counterparty sums every day side by side, so the only
shuffle after the deal book carries a partial row per counterparty and task.
Days become rows last, when nothing but counterparties is left.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optmargin.config import DEFAULT_CONFIG, MarginConfig
from optmargin.functions.formatting import counterparty_label, round_cents
from optmargin.operators.joins import broadcast_if
from optmargin.functions.pricing import with_black_scholes_many


def run_days(prices: DataFrame, today: dt.date, n: int) -> list[tuple[dt.date, dt.date]]:
    """The latest ``n`` business days up to ``today``, each with its previous business day.

    Business days are the distinct price dates. Only ``n + 1`` dates reach the
    driver, whatever the size of the price table.
    """
    dates = (
        prices.where(F.col("date") <= F.lit(today)).select("date").distinct()
        .orderBy(F.col("date").desc()).limit(n + 1).collect()
    )
    ordered = sorted(r["date"] for r in dates)
    return [(ordered[i], ordered[i - 1]) for i in range(1, len(ordered))][-n:]


def _days_on_or_after(days: Sequence[dt.date], col: Column) -> Column:
    """The run days on or after ``col``, as an array."""
    return F.filter(F.array(*[F.lit(d) for d in days]), lambda d: d >= col)


def _previous_day(pairs) -> Column:
    return F.create_map(*[x for d, p in pairs for x in (F.lit(d), F.lit(p))])


def market_history(prices: DataFrame, pairs, n_obs: int) -> DataFrame:
    """Per (equity, as_of): volatility of the latest ``n_obs`` prices up to the day,
    and the prices on the day and on its previous business day."""
    days = [d for d, _ in pairs]
    prev = _previous_day(pairs)
    spread = prices.where(F.col("date") <= F.lit(max(days))).select(
        "equity", "date", "price", F.explode(_days_on_or_after(days, F.col("date"))).alias("as_of")
    )
    w = Window.partitionBy("equity", "as_of").orderBy(F.col("date").desc())
    ranked = spread.withColumn("_rank", F.row_number().over(w))
    return ranked.groupBy("equity", "as_of").agg(
        F.stddev_pop(F.when(F.col("_rank") <= n_obs, F.col("price"))).alias("volatility"),
        F.max(F.when(F.col("date") == F.col("as_of"), F.col("price"))).alias("price_today"),
        F.max(F.when(F.col("date") == prev[F.col("as_of")], F.col("price"))).alias("price_yesterday"),
    ).where(F.col("price_today").isNotNull() & F.col("price_yesterday").isNotNull())


def valuation_history(instruments: DataFrame, market: DataFrame, pairs, cfg: MarginConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per instrument: its value change between P and D for each day of the run, as an array.

    ``valued`` says for which days the instrument has market data; a value
    change can be null even then, as for an expired option.
    """
    days = [d for d, _ in pairs]
    prev = _previous_day(pairs)
    spread = instruments.select(
        "instrument_id", "isin", "underlying", "call_put", "expiry", "strike",
        F.explode(F.array(*[F.lit(d) for d in days])).alias("as_of"),
    )
    staged = spread.join(market.withColumnRenamed("equity", "underlying"), ["underlying", "as_of"])
    staged = staged.withColumns(
        {
            "_t_today": F.datediff("expiry", "as_of") / F.lit(365.0),
            "_t_prev": F.datediff("expiry", prev[F.col("as_of")]) / F.lit(365.0),
        }
    )
    rate = F.lit(float(cfg.rate))
    prior_spot = "price_today" if cfg.prior_spot == "today" else "price_yesterday"
    staged = with_black_scholes_many(
        staged, "strike", rate, "volatility", "call_put",
        [("price_today", "_t_today", "_v_today"), (prior_spot, "_t_prev", "_v_prev")],
    )
    change = F.col("_v_today") - F.col("_v_prev")
    on_day = [F.col("as_of") == F.lit(d) for d in days]
    # An isin that is listed twice keeps a row for each instrument.
    return staged.groupBy("instrument_id", "isin").agg(
        F.array(*[F.max(F.when(that_day, change)) for that_day in on_day]).alias("changes"),
        F.array(*[F.max(that_day) for that_day in on_day]).alias("valued"),
    )


def margin_history(book: DataFrame, values: DataFrame, pairs, small_lookup: bool = False) -> DataFrame:
    """Rounded margin call per (as_of, counterparty) for every run day.

    ``values`` is :func:`valuation_history` (one row per instrument). A
    counterparty has a row on each day on which one of its deals counts, with
    a null margin call if any of them has no value.
    """
    days = [d for d, _ in pairs]
    lookup = broadcast_if(values.select("isin", "changes", "valued"), small_lookup)
    shares = F.col("volume").cast("double") * F.col("lot_size")
    legs = book.join(lookup, "isin").select(
        F.to_date("trade_time").alias("trade_date"), "changes", "valued",
        F.inline(F.array(
            F.struct(F.col("buyer_id").alias("cpty_id"), shares.alias("qty")),
            F.struct(F.col("seller_id").alias("cpty_id"), (-shares).alias("qty")),
        )),
    )
    sums = []
    for k, day in enumerate(days):
        counts = (F.col("trade_date") <= F.lit(day)) & F.col("valued")[k]
        amount = F.col("qty") * F.col("changes")[k]
        sums += [
            F.sum(F.when(counts, amount)).alias(f"amount_{k}"),
            F.max(F.when(counts, amount.isNull())).alias(f"incomplete_{k}"),  # null: no deal counts
        ]
    per_day = F.array(*[
        F.struct(
            F.lit(day).alias("as_of"), F.col(f"amount_{k}").alias("amount"), F.col(f"incomplete_{k}").alias("incomplete")
        )
        for k, day in enumerate(days)
    ])
    margins = legs.groupBy("cpty_id").agg(*sums).select("cpty_id", F.inline(per_day)).where("incomplete is not null")
    return margins.select(
        "as_of", "cpty_id", counterparty_label("cpty_id").alias("counterpart"),
        round_cents(F.when(~F.col("incomplete"), F.col("amount"))).alias("margin_call"),
    )
