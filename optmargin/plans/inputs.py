"""The raw inputs of a data folder and the derived tables every job starts from.

Derivations are lazy DataFrames, except the lookup-sized tables that the deal
side joins (instruments, valuations): :func:`materialized_lookup` writes those
once as a Parquet table in a new folder below the shared folder and reads it
back. That cuts their lineage, so filters and joins on the deal side never
re-inline the pricing expressions, computes them once, and gives an exact row
count (from Parquet metadata) to decide whether they may be broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optmargin.config import DEFAULT_CONFIG, MarginConfig
from optmargin.operators.deals import current_deal_book
from optmargin.operators.instruments import build_instruments
from optmargin.operators.joins import within_bound
from optmargin.operators.market import market_snapshot, restrict_universe
from optmargin.operators.valuation import instrument_valuations
from optmargin.session import job_dir
from optmargin.sources import tables
from optmargin.sources.quotes import clean_prices


class RawInputs:
    """The raw tables of a data folder, each opened on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawInputs":
        return cls(spark, data_dir)

    @cached_property
    def series_lines(self) -> DataFrame:
        return tables.series_lines(self.spark, self.data_dir)

    @cached_property
    def quote_lines(self) -> DataFrame:
        return tables.quote_lines(self.spark, self.data_dir)

    @cached_property
    def vendor_codes(self) -> DataFrame:
        return tables.vendor_codes(self.spark, self.data_dir)

    @cached_property
    def product_map(self) -> DataFrame:
        return tables.product_map(self.spark, self.data_dir)

    @cached_property
    def deals(self) -> DataFrame:
        return tables.deals(self.spark, self.data_dir)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and whether it is proven small enough to broadcast."""

    df: DataFrame
    rows: int
    small: bool


def materialized_lookup(df: DataFrame, cfg: MarginConfig = DEFAULT_CONFIG, name: str = "lookups") -> Lookup:
    """Write ``df`` once to a new folder below the shared folder, read it back and size it."""
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    rows = stored.count()
    return Lookup(stored, rows, within_bound(rows, cfg.broadcast_max_rows))


def instruments_of(raw: RawInputs, cfg: MarginConfig = DEFAULT_CONFIG, day=None) -> DataFrame:
    """Instruments of ``day``'s series file (default ``cfg.today``), universe applied."""
    inst = build_instruments(raw.series_lines, raw.vendor_codes, raw.product_map, cfg, day)
    if cfg.universe is not None:
        inst = inst.where(F.col("underlying").isin(list(cfg.universe)))
    return inst


def prices_of(raw: RawInputs, cfg: MarginConfig = DEFAULT_CONFIG) -> DataFrame:
    return restrict_universe(clean_prices(raw.quote_lines), cfg.universe)


def book_of(raw: RawInputs, columns: Optional[Sequence[str]] = None) -> DataFrame:
    return current_deal_book(raw.deals, columns)


def market_of(raw: RawInputs, cfg: MarginConfig = DEFAULT_CONFIG, prices: DataFrame | None = None) -> DataFrame:
    return market_snapshot(prices if prices is not None else prices_of(raw, cfg), cfg)


def valuations_of(
    raw: RawInputs,
    cfg: MarginConfig = DEFAULT_CONFIG,
    instruments: DataFrame | None = None,
    prices: DataFrame | None = None,
    extra=(),
) -> DataFrame:
    inst = instruments if instruments is not None else instruments_of(raw, cfg)
    return instrument_valuations(inst, market_of(raw, cfg, prices), cfg, extra)
