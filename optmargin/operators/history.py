"""Day-over-day changes of the instrument list and its versioned master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optmargin.config import as_date
from optmargin.operators.instruments import CONTRACT_TERMS

MASTER_COLUMNS = ("isin", "valid_from", "valid_to") + CONTRACT_TERMS


def _terms_differ(left: str, right: str) -> Column:
    """True when any contract term differs between two prefixed column sets (null-safe)."""
    differs = F.lit(False)
    for c in CONTRACT_TERMS:
        differs = differs | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return differs


def series_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two instrument lists by isin: ``listed``, ``delisted`` or ``changed``.

    Unchanged series have no row. One full outer join on isin.
    """
    old = before.select("isin", *[F.col(c).alias(f"o_{c}") for c in CONTRACT_TERMS], F.lit(True).alias("_old"))
    new = after.select("isin", *[F.col(c).alias(f"n_{c}") for c in CONTRACT_TERMS], F.lit(True).alias("_new"))
    joined = old.join(new, "isin", "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("listed"))
        .when(F.col("_new").isNull(), F.lit("delisted"))
        .when(_terms_differ("o_", "n_"), F.lit("changed"))
    )
    return joined.select("isin", change.alias("change")).where(F.col("change").isNotNull())


def latest_snapshot(spark, base: str, before, schema: str) -> DataFrame:
    """The master as of the latest day applied before ``before``, from its latest run.

    ``base`` holds snapshots partitioned by ``applied`` (day) and ``run``; an
    empty master is returned when there is none yet.
    """
    from optmargin.session import table_exists

    empty = spark.createDataFrame([], schema)
    if not table_exists(spark, base):
        return empty
    stored = spark.read.parquet(base)
    earlier = stored.where(F.col("applied") < F.lit(as_date(before)))
    versions = earlier.select("applied", "run").distinct()
    last = versions.orderBy(F.col("applied").desc(), F.col("run").desc()).limit(1).collect()
    if not last:
        return empty
    applied, run = last[0]["applied"], last[0]["run"]
    snapshot = stored.where((F.col("applied") == F.lit(applied)) & (F.col("run") == F.lit(run)))
    return snapshot.select(*MASTER_COLUMNS)


def apply_instrument_day(master: DataFrame, instruments: DataFrame, day) -> DataFrame:
    """Merge one day's instruments into a versioned (type 2) instrument master.

    A new isin opens a version valid from ``day``; changed terms close the
    open version (``valid_to = day``) and open a new one; an open isin missing
    from the day is closed. Closed versions pass through untouched. Applying
    the same day to its own result changes nothing.
    """
    d = F.lit(as_date(day))
    closed = master.where(F.col("valid_to").isNotNull()).select(*MASTER_COLUMNS)
    open_ = master.where(F.col("valid_to").isNull()).select(
        "isin", "valid_from", *[F.col(c).alias(f"o_{c}") for c in CONTRACT_TERMS], F.lit(True).alias("_open")
    )
    today = instruments.select(
        "isin", *[F.col(c).alias(f"n_{c}") for c in CONTRACT_TERMS], F.lit(True).alias("_listed")
    )
    joined = open_.join(today, "isin", "full_outer")
    was_open = F.col("_open").isNotNull()
    is_listed = F.col("_listed").isNotNull()
    differs = _terms_differ("o_", "n_")
    old_version = F.struct(
        F.col("valid_from").alias("valid_from"),
        F.when(~is_listed | differs, d).cast("date").alias("valid_to"),
        *[F.col(f"o_{c}").alias(c) for c in CONTRACT_TERMS],
    )
    new_version = F.struct(
        d.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        *[F.col(f"n_{c}").alias(c) for c in CONTRACT_TERMS],
    )
    versions = F.filter(
        F.array(
            F.when(was_open, old_version),
            F.when(is_listed & (~was_open | differs), new_version),
        ),
        lambda v: v.isNotNull(),
    )
    merged = joined.select("isin", F.inline(versions))
    return closed.unionByName(merged.select(*MASTER_COLUMNS))
