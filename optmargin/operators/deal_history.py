"""What became of deals after they were traded: gains since then, and deals that were reversed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optmargin.config import DEFAULT_CONFIG, MarginConfig
from optmargin.functions.formatting import round_cents
from optmargin.functions.pricing import with_black_scholes
from optmargin.operators.joins import broadcast_if

GAIN_TERMS = ("underlying", "volatility")
HOUR_MICROS = 3_600_000_000


def prices_by_day(prices: DataFrame) -> DataFrame:
    """The last known price for every calendar day between an equity's first and last price.

    A price holds until the day before the next one. Prices per day make an as-of
    join an equi-join, which neither sorts deals nor puts a busy equity into one task.
    The last price of an equity has ``latest`` set: it holds on all later days, too.
    """
    following = F.lead("date").over(Window.partitionBy("equity").orderBy("date"))
    spans = prices.select("equity", F.col("date").alias("price_date"), F.col("price").alias("trade_price"), following.alias("_next"))
    until = F.coalesce(F.date_sub("_next", 1), F.col("price_date"))
    return spans.select(
        "equity", "price_date", "trade_price", F.col("_next").isNull().alias("latest"),
        F.explode(F.sequence("price_date", until)).alias("day"),
    )


def deal_gains(
    book: DataFrame, valuations: DataFrame, daily: DataFrame, cfg: MarginConfig = DEFAULT_CONFIG,
    small_valuations: bool = False, small_prices: bool = False,
) -> DataFrame:
    """What each deal has gained for its buyer since its trade date, rounded once to cents.

    The option is valued at the underlying's latest price on or before the trade
    date (``daily`` is :func:`prices_by_day`) and that day's time to expiry, with
    today's volatility. Deals without an instrument in ``valuations`` drop out.
    """
    terms = valuations.select("isin", "call_put", "strike", "expiry", "value_today", *GAIN_TERMS)
    traded = book.withColumn("_day", F.to_date("trade_time")).join(broadcast_if(terms, small_valuations), "isin")
    on_day = daily.select(F.col("equity").alias("underlying"), F.col("day").alias("_day"), "price_date", "trade_price")
    newest = daily.where("latest").select(
        F.col("equity").alias("underlying"), F.col("price_date").alias("_last_date"), F.col("trade_price").alias("_last_price")
    )
    priced = traded.join(broadcast_if(on_day, small_prices), ["underlying", "_day"], "left").join(
        broadcast_if(newest, small_prices), "underlying", "left"
    )
    after = F.col("_day") > F.col("_last_date")
    staged = priced.withColumns({
        "price_date": F.coalesce("price_date", F.when(after, F.col("_last_date"))),
        "trade_price": F.coalesce("trade_price", F.when(after, F.col("_last_price"))),
        "_t": F.datediff("expiry", "_day") / F.lit(365.0),
    })
    valued = with_black_scholes(
        staged, "trade_price", "strike", F.lit(float(cfg.rate)), "volatility", "_t", "call_put", "trade_value"
    )
    gain = F.col("volume").cast("double") * F.col("lot_size") * (F.col("value_today") - F.col("trade_value"))
    return valued.select("deal_id", "price_date", "trade_price", round_cents(gain).alias("gain"))


def _micros(time: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {time})")


def reversed_deals(book: DataFrame) -> DataFrame:
    """Pairs of deals in one series that the same two counterparties trade back within an hour.

    An interval join as an equi-join: every deal is looked up in its own hour and in
    the one after, so a pair across the turn of an hour is found, and found once.
    """
    deals = book.where("buyer_id <> seller_id").select(
        "deal_id", "isin", "buyer_id", "seller_id", "volume", _micros("trade_time").alias("at")
    )
    hour = F.floor(F.col("at") / HOUR_MICROS)
    first = deals.withColumn("_hour", F.explode(F.array(hour, hour + 1)))
    second = deals.select(
        F.col("deal_id").alias("reversal_id"), "isin", F.col("buyer_id").alias("seller_id"),
        F.col("seller_id").alias("buyer_id"), F.col("volume").alias("_volume"), F.col("at").alias("_at"), hour.alias("_hour"),
    )
    later = (F.col("_at") > F.col("at")) | ((F.col("_at") == F.col("at")) & (F.col("reversal_id") > F.col("deal_id")))
    smaller = F.when(F.col("volume").isNotNull() & F.col("_volume").isNotNull(), F.least("volume", "_volume"))
    return (
        first.join(second, ["isin", "buyer_id", "seller_id", "_hour"])
        .where(later & (F.col("_at") - F.col("at") <= HOUR_MICROS))
        .select("deal_id", "reversal_id", "isin", "buyer_id", "seller_id", smaller.alias("reversed_volume"))
    )
