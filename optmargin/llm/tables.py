"""Tables that a text job writes between its steps.

A step whose result is read more than once, or whose order must not change
between reads, is written once to the shared folder. Later steps then start
from files that survive the loss of any executor.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optmargin.session import job_dir

SPACE = "[\\x20\\x09-\\x0D]"
WORD = "[^\\x20\\x09-\\x0D]+"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder below the shared one and return it as read from there."""
    spark = frame.sparkSession
    path = job_dir(spark, f"llm/{name}")
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def give_memory_back() -> None:
    """Return free memory of this Python worker to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def tidy(
    task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``task`` for ``mapInArrow``, followed by giving free memory back to the system.

    Python workers outlive their tasks. What they hold is missing to the steps that come next.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        give_memory_back()

    return run


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and whole ``text`` of each row, a null text being empty; other columns are left out."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document is kept from learning: one in ``parts``, by the CRC-32 of its number as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))
