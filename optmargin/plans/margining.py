"""Margin jobs over a data folder.

Each function takes a Spark session and the folder holding the raw tables and
returns a lazy DataFrame. The default configuration values today's book on
2025-12-30 against 2025-12-29.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optmargin.config import DEFAULT_CONFIG, MarginConfig, as_date
from optmargin.operators import approx, margin
from optmargin.operators.joins import broadcast_if
from optmargin.operators.stress import DEFAULT_SHOCKS, shocked_changes, stress_margins
from optmargin.operators.valuation import instrument_valuations as instrument_valuations_table
from optmargin.plans.inputs import (
    RawInputs, book_of, instruments_of, market_of, materialized_lookup, prices_of, valuations_of,
)
from optmargin.plans.stages import StageLog
from optmargin.session import job_base, new_run_id, source_key


def _valued_deals(raw: RawInputs, cfg: MarginConfig, terms=()) -> DataFrame:
    """Current deals joined to their instrument's value change (and ``terms``)."""
    book = book_of(raw, margin.MARGIN_BOOK_COLUMNS)
    vals = materialized_lookup(valuations_of(raw, cfg, extra=terms), cfg)
    return margin.deal_valuations(book, vals.df, vals.small, terms)


def margin_calls_with(spark: SparkSession, data_dir: str, cfg: MarginConfig = DEFAULT_CONFIG) -> DataFrame:
    """Margin calls per counterparty under any configuration."""
    raw = RawInputs.load(spark, data_dir)
    book = book_of(raw, margin.MARGIN_BOOK_COLUMNS)
    vals = materialized_lookup(valuations_of(raw, cfg), cfg)
    return margin.margin_calls_from_book(book, vals.df, vals.small)


def margin_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counterparty's net day-over-day change in option value, rounded to cents.

    Current deals join their instrument by isin; position change is volume x
    the deal's lot size x the instrument's value change; buyers get +, sellers
    -. Yesterday's value uses today's spot, so the call is pure time decay.
    """
    return margin_calls_with(spark, data_dir, DEFAULT_CONFIG)


def margin_calls_prior_spot_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin calls with yesterday's values at yesterday's close, so price moves count."""
    return margin_calls_with(spark, data_dir, DEFAULT_CONFIG.with_(prior_spot="yesterday"))


def margin_calls_log_return_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin calls valued with annualised log-return volatility."""
    return margin_calls_with(spark, data_dir, DEFAULT_CONFIG.with_(vol_method="log_return"))


def margin_calls_for_universe(spark: SparkSession, data_dir: str, universe=None) -> DataFrame:
    """Margin calls restricted to the underlyings of ``universe`` (default: all)."""
    return margin_calls_with(spark, data_dir, DEFAULT_CONFIG.with_(universe=universe))


def deal_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current deal with a valued instrument and its position change."""
    raw = RawInputs.load(spark, data_dir)
    valued = _valued_deals(raw, DEFAULT_CONFIG)
    return valued.select(*margin.DEAL_VALUATION_COLUMNS)


def margin_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer (+) and seller (-) legs of every valued deal."""
    raw = RawInputs.load(spark, data_dir)
    return margin.margin_legs(_valued_deals(raw, DEFAULT_CONFIG))


def buyer_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawInputs.load(spark, data_dir)
    return margin.buyer_margins(_valued_deals(raw, DEFAULT_CONFIG))


def seller_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawInputs.load(spark, data_dir)
    return margin.seller_margins(_valued_deals(raw, DEFAULT_CONFIG))


def net_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded net of buyer and seller legs per counterparty."""
    raw = RawInputs.load(spark, data_dir)
    return margin.net_margins(margin.margin_legs(_valued_deals(raw, DEFAULT_CONFIG)))


def _legs_with_instrument(raw: RawInputs, cfg: MarginConfig, *terms: str) -> DataFrame:
    """Legs carrying terms of the deal's built instrument (e.g. underlying, product)."""
    return margin.margin_legs(_valued_deals(raw, cfg, terms), *terms)


def margin_by_underlying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counterparty's margin call split by underlying, rounded per part."""
    raw = RawInputs.load(spark, data_dir)
    return margin.margin_by_underlying(_legs_with_instrument(raw, DEFAULT_CONFIG, "underlying"))


def margin_calls_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counterparty's margin call split by its instruments' currency.

    Instruments of every currency take part, where :func:`margin_calls` values
    only those in euros. Amounts in different currencies are never netted.
    """
    cfg = DEFAULT_CONFIG.with_(currency=None)
    return margin.margin_by_currency(_legs_with_instrument(RawInputs.load(spark, data_dir), cfg, "currency"))


def margin_stress_test(
    spark: SparkSession, data_dir: str, shocks: Sequence[int] = DEFAULT_SHOCKS, cfg: MarginConfig = DEFAULT_CONFIG
) -> DataFrame:
    """What each counterparty gains if all prices jump by each of ``shocks`` percent, its worst case marked.

    Positions are revalued today, with only the spot moved. The worst loss
    sizes the collateral that the counterparty should post.
    """
    raw = RawInputs.load(spark, data_dir)
    changes = shocked_changes(instruments_of(raw, cfg), market_of(raw, cfg), shocks, cfg)
    lookup = materialized_lookup(changes, cfg)
    return stress_margins(book_of(raw, margin.MARGIN_BOOK_COLUMNS), lookup.df, shocks, lookup.small)


def margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net and gross margin per counterparty x underlying, counterparty, underlying and total."""
    raw = RawInputs.load(spark, data_dir)
    return margin.margin_rollup(_legs_with_instrument(raw, DEFAULT_CONFIG, "underlying"))


def top_margin_calls(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` counterparties that owe the most."""
    return margin.top_margin_calls(margin_calls(spark, data_dir), k)


def hot_counterparty_margin_split(spark: SparkSession, data_dir: str, cpty_id: str = "7") -> DataFrame:
    """One counterparty's margin split by product of its deals' instruments."""
    raw = RawInputs.load(spark, data_dir)
    legs = _legs_with_instrument(raw, DEFAULT_CONFIG, "product")
    return margin.counterparty_product_split(legs, cpty_id)


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distribution of margin calls across counterparties."""
    report = margin_calls(spark, data_dir)
    return approx.approx_quantiles(report, "margin_call", approx.MARGIN_QUANTILES, name="margin_call")


def approx_position_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail of absolute position changes per underlying."""
    raw = RawInputs.load(spark, data_dir)
    valued = _valued_deals(raw, DEFAULT_CONFIG, ("underlying",))
    rows = valued.select("underlying", F.abs("position_change").alias("abs_change"))
    return approx.approx_quantiles(rows, "abs_change", approx.TAIL_QUANTILES, by=["underlying"], name="abs_change")


def unpriced_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current deals the margin job leaves out or cannot value, with the first reason.

    Reasons in order: ``unknown_instrument``, ``no_market_data``,
    ``null_value`` (value change null, e.g. expired), ``null_input``
    (volume or lot size null).
    """
    cfg = DEFAULT_CONFIG
    raw = RawInputs.load(spark, data_dir)
    book = book_of(raw, ("isin", "volume", "lot_size"))
    inst = instruments_of(raw, cfg)
    vals = instrument_valuations_table(inst, market_of(raw, cfg), cfg)
    lookup = materialized_lookup(
        inst.select("isin", F.lit(True).alias("_known")).join(
            vals.select("isin", F.lit(True).alias("_valued"), "value_change"), "isin", "left"
        ),
        cfg,
    )
    joined = book.join(broadcast_if(lookup.df, lookup.small), "isin", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_instrument"))
        .when(F.col("_valued").isNull(), F.lit("no_market_data"))
        .when(F.col("value_change").isNull(), F.lit("null_value"))
        .when(F.col("volume").isNull() | F.col("lot_size").isNull(), F.lit("null_input"))
    )
    return joined.select("deal_id", "isin", reason.alias("reason")).where(F.col("reason").isNotNull())


def bilateral_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's margin between each two counterparties that traded, seen from the first by name."""
    return margin.bilateral_margins(_valued_deals(RawInputs.load(spark, data_dir), DEFAULT_CONFIG))


def margin_history(
    spark: SparkSession,
    data_dir: str,
    n: int = 20,
    out: str | None = None,
    only_day=None,
) -> DataFrame:
    """Backfill margin calls for the latest ``n`` business days up to today.

    Each day D is valued against its previous business day with prices up to
    D, today's instruments and the current deals traded on or before D. The
    result is appended partitioned by ``as_of`` and run; readers see each
    day's latest run, so rerunning one day (``only_day``) replaces only that
    day and nothing stored is deleted. The days of each run are stored too: a
    day that no longer has any leg loses its earlier rows.
    """
    from optmargin.operators.backfill import (
        margin_history as backfill, market_history, run_days, valuation_history,
    )
    from optmargin.sources import files

    cfg = DEFAULT_CONFIG
    raw = RawInputs.load(spark, data_dir)
    prices = prices_of(raw, cfg)
    pairs = run_days(prices, as_date(cfg.today), n)
    if only_day is not None:
        pairs = [(d, p) for d, p in pairs if d == as_date(only_day)]
    if not pairs:
        return spark.createDataFrame([], "as_of date, cpty_id string, counterpart string, margin_call double")
    book = book_of(raw, ("buyer_id", "seller_id", "volume", "isin", "lot_size", "trade_time"))
    values = materialized_lookup(
        valuation_history(instruments_of(raw, cfg), market_history(prices, pairs, cfg.vol_obs), pairs, cfg), cfg
    )
    result = backfill(book, values.df, pairs, values.small)
    path = out or f"{job_base(spark, 'margin_history')}/{source_key(data_dir)}"
    run, days = new_run_id(), [d for d, _ in pairs]
    # Each task holds all days of its counterparties and adds one file to each day's folder.
    files.write_parquet(result.withColumn("run", F.lit(run)), f"{path}/margins", partition_by=["as_of", "run"], mode="append")
    # Written last: a run that was stopped before has no days and is never read.
    covered = spark.createDataFrame([(day, run) for day in days], "as_of date, run string").coalesce(1)
    files.write_parquet(covered, f"{path}/runs", mode="append")
    return latest_history(spark, path).where(F.col("as_of").isin(days))


def latest_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored backfill as readers see it: for each day, the rows of its latest run."""
    schema = "cpty_id string, counterpart string, margin_call double, as_of date, run string"
    stored = spark.read.schema(schema).parquet(f"{path}/margins")
    latest = spark.read.parquet(f"{path}/runs").groupBy("as_of").agg(F.max("run").alias("run"))
    return stored.join(latest, ["as_of", "run"], "left_semi").select(
        "as_of", "cpty_id", "counterpart", "margin_call"
    )


def build_deals(
    spark: SparkSession,
    data_dir: str,
    n_deals: int = 1_000_000,
    n_cptys: int = 1_000,
    seed: int = 0,
    out: str | None = None,
) -> DataFrame:
    """Generate and write a reproducible random deal book over today's instruments."""
    from optmargin.operators.deals import sample_deals
    from optmargin.plans.reference_data import build_instruments
    from optmargin.session import job_dir
    from optmargin.sources import files

    base = job_dir(spark, "generated_deals", out)
    instruments = build_instruments(spark, data_dir, out=f"{base}/instruments")
    deals = sample_deals(spark, instruments, n_deals, n_cptys, seed)
    files.write_parquet(deals, f"{base}/deals")
    return spark.read.parquet(f"{base}/deals")


def generated_book_margins(
    spark: SparkSession, data_dir: str, n_deals: int = 1_000_000, n_cptys: int = 1_000, seed: int = 0,
    cfg: MarginConfig = DEFAULT_CONFIG, book: DataFrame | None = None, out: str | None = None,
) -> DataFrame:
    """Margin calls over a generated book, whose deals name instruments by ``instrument_id``.

    A load test of the margin job, free of real positions: deals are drawn among
    the instruments that have a lot size and a value change, and written. Every
    gain has a loss on the other side, so the margin calls add up to zero but for
    rounding. Give a ``book`` with the columns of :func:`build_deals` to margin
    that instead; its deals in instruments without a valuation are left out.
    """
    from optmargin.operators.deals import sample_deals
    from optmargin.operators.instruments import assign_instrument_ids
    from optmargin.session import job_dir
    from optmargin.sources import files

    raw = RawInputs.load(spark, data_dir)
    terms = ("underlying", "exchange", "currency", "lot_size")
    values = materialized_lookup(valuations_of(raw, cfg, extra=terms), cfg)
    if book is None:
        valued = values.df.where("lot_size is not null and value_change is not null")
        # Ids have gaps where instruments have no value, so those that have one are numbered anew.
        numbered = assign_instrument_ids(valued.withColumnRenamed("instrument_id", "line_no")).withColumnsRenamed(
            {"instrument_id": "number", "line_no": "instrument_id"}
        )
        path = job_dir(spark, "generated_deals", out)
        files.write_parquet(sample_deals(spark, numbered, n_deals, n_cptys, seed, cfg=cfg, number="number"), path)
        book = spark.read.parquet(path)
    deals = book.select(F.col("deal_no").alias("deal_id"), "buyer_id", "seller_id", "volume", "lot_size", "instrument_id")
    legs = margin.margin_legs(margin.deal_valuations(deals, values.df, values.small, key="instrument_id"))
    return margin.margin_report(margin.net_margins(legs, F.count(F.lit(1)).alias("legs")), "legs")


def run_end_to_end(
    spark: SparkSession, data_dir: str, out: str | None = None,
    cfg: MarginConfig = DEFAULT_CONFIG, run: str | None = None,
) -> DataFrame:
    """Raw tables -> instruments, prices, deal book -> margin calls -> report file.

    ``cfg`` sets the days, universe, spot and volatility rules. Each run has a
    folder ``run=<name>`` inside ``out``. Give a name as ``run`` to be able to
    continue: called again under that name, the job takes over every stage that
    was finished with the same configuration and data, and does the others again
    in new folders, so what a stopped stage left behind is never read.
    """
    stages = stage_log(spark, data_dir, job_base(spark, "end_to_end", out), cfg, run)
    return write_margin_run(RawInputs.load(spark, data_dir), stages, cfg)


def stage_log(spark: SparkSession, source: str, base: str, cfg: MarginConfig, run: str | None = None) -> StageLog:
    """The stages of run ``run`` below ``base`` over the data in ``source``; a new run without a name."""
    return StageLog(spark, f"{base}/run={run or new_run_id()}", f"{source_key(source)} {cfg!r}")


def write_margin_run(raw: RawInputs, stages: StageLog, cfg: MarginConfig) -> DataFrame:
    """Write every stage of the margin job that is not finished yet; returns the margin calls."""
    from optmargin.operators.market import market_snapshot
    from optmargin.operators.valuation import instrument_valuations
    from optmargin.sources import files

    spark = raw.spark
    up_to_today = F.col("date") <= F.lit(as_date(cfg.today))
    instruments = spark.read.schema(files.INSTRUMENTS_SCHEMA).parquet(
        stages.path("instruments", lambda path: files.write_parquet(instruments_of(raw, cfg), path))
    )
    prices = files.read_prices(
        spark, stages.path("prices", lambda path: files.write_prices(prices_of(raw, cfg).where(up_to_today), path))
    )
    book = spark.read.parquet(stages.path("deal_book", lambda path: files.write_parquet(book_of(raw), path)))

    def write_margins(path: str) -> None:
        values = materialized_lookup(instrument_valuations(instruments, market_snapshot(prices, cfg), cfg), cfg)
        deals = book.select("deal_id", *margin.MARGIN_BOOK_COLUMNS)
        files.write_parquet(margin.margin_calls_from_book(deals, values.df, values.small), path)

    margins = spark.read.parquet(stages.path("margin_calls", write_margins))
    stages.path("report", lambda path: files.write_report(margins, path))
    return margins.orderBy("counterpart", "cpty_id")


def sql_margin_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the margin SQL functions and compute the margin calls with them in SQL.

    Instrument valuations for both days are computed with ``blackscholes_udf``,
    position changes with ``position_change_udf``, labels and rounding with
    ``format_cpty_udf`` and ``rounding_udf``, over views of the built tables.
    """
    from optmargin.functions.sql import register_sql_functions
    from optmargin.operators.valuation import time_to_expiry

    cfg = DEFAULT_CONFIG
    register_sql_functions(spark)
    raw = RawInputs.load(spark, data_dir)
    inst = time_to_expiry(instruments_of(raw, cfg), cfg)
    inst.createOrReplaceTempView("om_instruments")
    market_of(raw, cfg).createOrReplaceTempView("om_market")
    book_of(raw, margin.MARGIN_BOOK_COLUMNS).createOrReplaceTempView("om_book")
    return spark.sql(
        f"""
        WITH valued AS (
          SELECT i.isin,
                 blackscholes_udf(m.price_today, i.strike, {cfg.rate!r}e0, m.volatility,
                                  i.today_to_expiry, i.call_put)
               - blackscholes_udf(m.price_today, i.strike, {cfg.rate!r}e0, m.volatility,
                                  i.yesterday_to_expiry, i.call_put) AS value_change
          FROM om_instruments i JOIN om_market m ON i.underlying = m.equity
        ),
        changes AS (
          SELECT b.buyer_id, b.seller_id,
                 position_change_udf(b.volume, b.lot_size, v.value_change) AS position_change
          FROM om_book b JOIN valued v ON b.isin = v.isin
        ),
        legs AS (
          SELECT inline(array(
                   named_struct('cpty_id', buyer_id, 'amount', position_change),
                   named_struct('cpty_id', seller_id, 'amount', -position_change)))
          FROM changes
        )
        SELECT cpty_id, format_cpty_udf(cpty_id) AS counterpart,
               rounding_udf(CASE WHEN count(*) = count(amount) THEN sum(amount) END) AS margin_call
        FROM legs GROUP BY cpty_id
        ORDER BY counterpart, cpty_id
        """
    )


def margin_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counterparty's margin split into time decay and price move.

    ``time_decay`` is the default margin call before rounding (spot held at
    today's close); ``price_move`` is what yesterday-to-today spot moves add;
    ``total`` is their sum, the margin call valued at yesterday's close for
    yesterday. Each is null when any of the counterparty's legs is null.
    Unrounded, so the parts add up.
    """
    from optmargin.functions.formatting import counterparty_label
    from optmargin.operators.valuation import attribution_values

    cfg = DEFAULT_CONFIG
    raw = RawInputs.load(spark, data_dir)
    inst = instruments_of(raw, cfg)
    values = materialized_lookup(attribution_values(inst, market_of(raw, cfg), cfg), cfg)
    book = book_of(raw, margin.MARGIN_BOOK_COLUMNS)
    lookup = broadcast_if(values.df.select("isin", "time_decay", "price_move"), values.small)
    shares = F.col("volume").cast("double") * F.col("lot_size")
    valued = book.join(lookup, "isin").select(
        "deal_id", "buyer_id", "seller_id",
        (shares * F.col("time_decay")).alias("decay"),
        (shares * F.col("price_move")).alias("move"),
    )
    legs = valued.select(F.inline(F.array(
        F.struct(F.col("buyer_id").alias("cpty_id"), F.col("decay").alias("decay"), F.col("move").alias("move")),
        F.struct(F.col("seller_id").alias("cpty_id"), (-F.col("decay")).alias("decay"), (-F.col("move")).alias("move")),
    )))
    sums = legs.groupBy("cpty_id").agg(
        margin.null_if_any_null("decay").alias("time_decay"),
        margin.null_if_any_null("move").alias("price_move"),
    )
    return sums.select(
        "cpty_id", counterparty_label("cpty_id").alias("counterpart"), "time_decay", "price_move",
        (F.col("time_decay") + F.col("price_move")).alias("total"),
    )


def margin_call_changes(spark: SparkSession, data_dir: str, n: int = 20, out: str | None = None) -> DataFrame:
    """Day-over-day movement of each counterparty's margin call over the backfilled days.

    From :func:`margin_history`: per counterparty, days in order, the call
    on each day next to the call on the counterparty's previous backfilled
    day, and their difference. A first day has no previous call; a null call
    on either day gives a null change.
    """
    from pyspark.sql import Window

    history = margin_history(spark, data_dir, n=n, out=out)
    w = Window.partitionBy("cpty_id").orderBy("as_of")
    return history.select(
        "as_of", "cpty_id", "counterpart", "margin_call",
        F.lag("as_of").over(w).alias("previous_as_of"),
        F.lag("margin_call").over(w).alias("previous_call"),
    ).withColumn("change", F.col("margin_call") - F.col("previous_call"))
