"""Market data from the clean price history: windows, volatility, spot prices."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optmargin.config import DEFAULT_CONFIG, MarginConfig, as_date


def restrict_universe(prices: DataFrame, universe) -> DataFrame:
    """Keep the equities of ``universe`` (exact names); ``None`` keeps all."""
    if universe is None:
        return prices
    return prices.where(F.col("equity").isin(list(universe)))


def latest_observations(prices: DataFrame, today=DEFAULT_CONFIG.today, n: int = 100) -> DataFrame:
    """Each equity's latest ``n`` prices with ``date <= today``, ``obs_rank`` 1 the newest.

    A rank filter over a window partitioned by equity; Spark plans it as a
    per-group limit, so each task keeps at most ``n`` rows per equity.
    """
    w = Window.partitionBy("equity").orderBy(F.col("date").desc())
    return (
        prices.where(F.col("date") <= F.lit(as_date(today)))
        .withColumn("obs_rank", F.row_number().over(w))
        .where(F.col("obs_rank") <= F.lit(n))
        .select("equity", "date", "price", "obs_rank")
    )


def volatility(prices: DataFrame, today=DEFAULT_CONFIG.today, n: int = 100) -> DataFrame:
    """Population standard deviation of the latest ``n`` price levels per equity.

    Price levels, in currency units, not annualised. One observation gives 0.
    """
    window = latest_observations(prices, today, n)
    return window.groupBy("equity").agg(
        F.stddev_pop("price").alias("volatility"),
        F.count(F.lit(1)).alias("observations"),
    )


def _with_log_returns(prices: DataFrame) -> DataFrame:
    """Each price row with its previous observation's date and the log return to it.

    The first observation of an equity keeps its row with null ``prev_date``;
    a non-positive price makes the return null.
    """
    w = Window.partitionBy("equity").orderBy("date")
    staged = prices.select(
        "equity",
        "date",
        "price",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("price").over(w).alias("prev_price"),
    )
    positive = (F.col("price") > 0) & (F.col("prev_price") > 0)
    return staged.withColumn(
        "log_return", F.when(positive, F.log(F.col("price") / F.col("prev_price")))
    )


def log_returns(prices: DataFrame) -> DataFrame:
    """Per equity, ``ln(price / previous price)`` for each observation after the first.

    Gaps between dates are allowed; a non-positive price makes the return null.
    """
    staged = _with_log_returns(prices)
    return staged.where(F.col("prev_date").isNotNull()).select("equity", "date", "prev_date", "log_return")


def volatility_log_return(
    prices: DataFrame,
    today=DEFAULT_CONFIG.today,
    n: int = 100,
    trading_days: int = 252,
) -> DataFrame:
    """Annualised deviation of daily log returns over the latest ``n`` observations.

    ``returns`` counts the non-null returns; with none (a single observation,
    or only non-positive prices) the equity is still listed, with a null
    volatility.
    """
    window = latest_observations(prices, today, n).select("equity", "date", "price")
    returns = _with_log_returns(window)
    return returns.groupBy("equity").agg(
        (F.stddev_pop("log_return") * F.lit(math.sqrt(trading_days))).alias("volatility"),
        F.count("log_return").alias("returns"),
    )


def price_on(prices: DataFrame, day=DEFAULT_CONFIG.today) -> DataFrame:
    """Each equity's price on exactly ``day``; no fallback to an earlier day."""
    return prices.where(F.col("date") == F.lit(as_date(day))).select("equity", "date", "price")


def market_snapshot(prices: DataFrame, cfg: MarginConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per equity: volatility, today's and yesterday's closing price.

    For price-level volatility one window pass keyed by equity ranks the
    prices up to today, and the aggregate on the same partitioning takes the
    deviation of the latest ``vol_obs`` prices and both spots: one shuffle of
    the price table. An equity without a price on either day has no row.
    """
    today, yesterday = as_date(cfg.today), as_date(cfg.yesterday)
    date, price = F.col("date"), F.col("price")
    if cfg.vol_method == "log_return":
        spots = prices.where(date.isin(today, yesterday)).groupBy("equity").agg(
            F.max(F.when(date == F.lit(today), price)).alias("price_today"),
            F.max(F.when(date == F.lit(yesterday), price)).alias("price_yesterday"),
        )
        vol = volatility_log_return(prices, today, cfg.vol_obs, cfg.trading_days)
        joined = vol.join(spots, "equity")
    else:
        up_to_today = date <= F.lit(today)
        latest_first = Window.partitionBy("equity").orderBy(up_to_today.desc(), date.desc())
        ranked = prices.where(date <= F.lit(max(today, yesterday))).withColumn(
            "_rank", F.row_number().over(latest_first)
        )
        in_window = up_to_today & (F.col("_rank") <= F.lit(cfg.vol_obs))
        joined = ranked.groupBy("equity").agg(
            F.stddev_pop(F.when(in_window, price)).alias("volatility"),
            F.max(F.when(date == F.lit(today), price)).alias("price_today"),
            F.max(F.when(date == F.lit(yesterday), price)).alias("price_yesterday"),
        )
    return joined.where(
        F.col("price_today").isNotNull() & F.col("price_yesterday").isNotNull()
    ).select("equity", "volatility", "price_today", "price_yesterday")


def business_days(prices: DataFrame) -> DataFrame:
    """Distinct dates with a price for any equity."""
    return prices.select("date").distinct()


def price_history_gaps(prices: DataFrame) -> DataFrame:
    """Business days inside an equity's own first-to-last span without a price.

    Each equity's span is expanded into calendar days, kept where some equity
    has a price that day (a semi join against the distinct business days),
    and the days it does have are removed with an anti join. Only equi-joins;
    the output is bounded by equities x business days.
    """
    spans = prices.groupBy("equity").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    calendar = spans.select(
        "equity",
        F.explode(F.sequence("first_date", "last_date", F.expr("INTERVAL 1 DAY"))).alias("date"),
    )
    days = business_days(prices)
    expected = calendar.join(days, "date", "left_semi")
    return expected.join(prices.select("equity", "date"), ["equity", "date"], "left_anti").select(
        "equity", "date"
    )
