"""From parsed series lines to the numbered instrument table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optmargin.config import DEFAULT_CONFIG, MarginConfig
from optmargin.sources.series import read_series
from optmargin.sources.vendor import filter_product_group, listed_option_products

INSTRUMENT_COLUMNS = (
    "instrument_id",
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
# Columns that describe a listed contract, compared between days and deals.
CONTRACT_TERMS = (
    "product",
    "underlying",
    "call_put",
    "expiry",
    "strike",
    "exchange",
    "currency",
    "lot_size",
)


def active_option_checks(cfg: MarginConfig = DEFAULT_CONFIG) -> list[tuple[str, Column]]:
    """The listing checks in the order they are applied, each with its name.

    Record marker is the pipe, strike is not 0, the type is not a future,
    status active, exchange and currency as configured. Comparisons are
    exact, and a null never passes, not even where every currency does.
    """
    currency = F.col("currency")
    return [
        ("first_char", F.col("first_char") == F.lit(cfg.record_marker)),
        ("zero_strike", F.col("current_strike") != F.lit(0.0)),
        ("future", F.col("call_put_or_future") != F.lit(cfg.future_flag)),
        ("status", F.col("status") == F.lit(cfg.status)),
        ("exchange", F.col("exchange") == F.lit(cfg.exchange)),
        ("currency", currency.isNotNull() if cfg.currency is None else currency == F.lit(cfg.currency)),
    ]


def filter_active_options(series: DataFrame, cfg: MarginConfig = DEFAULT_CONFIG) -> DataFrame:
    cond = F.lit(True)
    for _, check in active_option_checks(cfg):
        cond = cond & check
    return series.where(cond)


def filter_min_strike(series: DataFrame, minimum: float = 1.0) -> DataFrame:
    """Keep rows whose unscaled strike exceeds ``minimum`` (raw 50 at 2 decimals passes)."""
    return series.where(F.col("current_strike") > F.lit(float(minimum)))


def attach_underlying(series: DataFrame, product_map: DataFrame) -> DataFrame:
    """Add the underlying by product; unmapped products drop out.

    Products are unique in the product map, so no series is repeated.
    """
    return series.join(product_map.select("product", "underlying"), "product")


def restrict_to_listed(series: DataFrame, listed: DataFrame) -> DataFrame:
    """Keep series whose product is a listed option product (a semi join).

    Repeated vendor rows never repeat a series.
    """
    keys = listed.select(F.col("product_id").alias("product"))
    return series.join(keys, "product", "left_semi")


def scale_strikes(series: DataFrame) -> DataFrame:
    """``strike = current_strike / 10^current_strike_display_decimals``."""
    return series.withColumn(
        "strike",
        F.col("current_strike") / F.pow(F.lit(10.0), F.col("current_strike_display_decimals")),
    )


ID_ORDER = ("product", "call_put", "expiry", "strike", "isin", "underlying",
            "exchange", "currency", "lot_size", "line_no")


def assign_instrument_ids(instruments: DataFrame) -> DataFrame:
    """Number rows 0..n-1, gap-free, by product, type, expiry, strike, isin, then the rest.

    Rows are ranked within their product, type and expiry, so a product with a
    large share of all series is sorted by many tasks. Ranks are then shifted by
    the number of rows in all earlier groups: those of the same product, and
    those of earlier products. Only the counts per product, at most one for each
    row of the product map, meet in one task. A group's highest rank is its count:
    counts then start from the rows as dealt for ranking, which Spark reuses, so
    the rows are read and dealt once.
    """
    order = [F.col(c).asc_nulls_first() for c in ID_ORDER]
    group = ["product", "call_put", "expiry"]
    ranked = instruments.withColumn("_rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order[3:])))
    counts = ranked.groupBy(*group).agg(F.max("_rank").alias("_n"))
    in_product = F.sum("_n").over(Window.partitionBy("product").orderBy(*order[1:3])) - F.col("_n")
    products = counts.groupBy("product").agg(F.sum("_n").alias("_n"))
    before = F.sum("_n").over(Window.orderBy(order[0])) - F.col("_n")
    offsets = (
        counts.select(*group, in_product.alias("_in_product"))
        .join(products.select("product", before.alias("_before")), "product")
        .select(*[F.col(c).alias(f"_{c}") for c in group], (F.col("_before") + F.col("_in_product")).alias("_offset"))
    )
    same_group = F.lit(True)
    for c in group:
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (
        ranked.join(offsets, same_group)
        .withColumn("instrument_id", (F.col("_offset") + F.col("_rank") - 1).cast("long"))
        .drop("_rank", "_offset", *[f"_{c}" for c in group])
    )


def project_instruments(series: DataFrame) -> DataFrame:
    """Rename joined series into the instrument shape (without the id)."""
    return series.select(
        "line_no",
        "isin",
        "product",
        "underlying",
        F.col("call_put_or_future").alias("call_put"),
        "expiry",
        "strike",
        "exchange",
        "currency",
        F.col("shares_per_contract").alias("lot_size"),
    )


def tradable_series(
    series: DataFrame,
    codes: DataFrame,
    product_map: DataFrame,
    cfg: MarginConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Parsed series that pass every listing rule, with underlying and strike."""
    active = filter_active_options(series, cfg)
    mapped = attach_underlying(active, product_map)
    listed = restrict_to_listed(mapped, filter_product_group(codes, cfg.product_group))
    return scale_strikes(filter_min_strike(listed, cfg.min_raw_strike))


def build_instruments_from_series(
    series: DataFrame,
    codes: DataFrame,
    product_map: DataFrame,
    cfg: MarginConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Filter, map, gate, number and shape parsed series into instruments."""
    shaped = project_instruments(tradable_series(series, codes, product_map, cfg))
    return assign_instrument_ids(shaped).select(*INSTRUMENT_COLUMNS)


def build_instruments(
    lines: DataFrame,
    codes: DataFrame,
    product_map: DataFrame,
    cfg: MarginConfig = DEFAULT_CONFIG,
    day=None,
) -> DataFrame:
    """Instruments of one day's series file (``cfg.today`` unless ``day`` is given)."""
    series = read_series(lines, day or cfg.today)
    return build_instruments_from_series(series, codes, product_map, cfg)


def series_drop_reasons(
    classified: DataFrame,
    codes: DataFrame,
    product_map: DataFrame,
    cfg: MarginConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Give every classified series line the first reason it is skipped or dropped.

    Reasons: ``comment``, ``blank``, ``malformed``, then the listing checks in
    order, ``unmapped_product``, ``no_vendor_code``, ``min_strike``; else
    ``kept``. Lookups are left joins against distinct keys, so every line
    keeps exactly one row.
    """
    mapped = product_map.select(F.col("product").alias("_mapped")).distinct()
    listed = listed_option_products(codes, cfg.product_group).select(
        F.col("product_id").alias("_listed")
    )
    joined = classified.join(
        mapped, F.col("product") == F.col("_mapped"), "left"
    ).join(listed, F.col("product") == F.col("_listed"), "left")
    kind = F.col("line_kind")
    reason = F.when(kind != F.lit("data"), kind)
    for name, check in active_option_checks(cfg):
        reason = reason.when(~F.coalesce(check, F.lit(False)), F.lit(name))
    reason = (
        reason.when(F.col("_mapped").isNull(), F.lit("unmapped_product"))
        .when(F.col("_listed").isNull(), F.lit("no_vendor_code"))
        .when(
            ~F.coalesce(F.col("current_strike") > F.lit(float(cfg.min_raw_strike)), F.lit(False)),
            F.lit("min_strike"),
        )
        .otherwise(F.lit("kept"))
    )
    return joined.withColumn("reason", reason).drop("_mapped", "_listed")
