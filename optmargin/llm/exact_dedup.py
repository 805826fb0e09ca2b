"""Exact duplicates by deterministic naming of text blocks.

A text is cut into blocks of fixed size. Sorting all blocks puts equal ones
side by side, and each distinct block gets an integer name. Then names of
neighbouring blocks are paired, the distinct pairs are named in the same way,
and so on until one name is left for each text. Names are given by comparing
bytes, never by hashing, so two texts have the same name only if they are equal.

Equal blocks of one batch travel as one row, so a text that a third of all
documents share costs one row per batch.

Defined results: upper-case letters A-Z count as lower-case ones and a null
text as an empty one; rows with the same ``doc_id`` and equal texts are one
document; a null ``doc_id`` never stays while another document has the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optmargin.llm.tables import stored, texts

BLOCK_BYTES = 4096
NO_NAME = -1  # stands beside the last name of an odd number of names

PLACES = pa.struct([("doc_id", pa.int64()), ("digest", pa.binary()), ("place", pa.int64()), ("blocks", pa.int64())])
VALUES = "value binary, places array<struct<doc_id: long, digest: binary, place: long, blocks: long>>"
NAMES = "doc_id long, digest binary, place long, blocks long, name long"


def _once(values: pa.Array, places: pa.StructArray) -> pa.RecordBatch:
    """One row per distinct value, with all the places where it stands."""
    coded = values.dictionary_encode()
    index = coded.indices.to_numpy(zero_copy_only=False)
    order = np.argsort(index, kind="stable")
    ends = np.searchsorted(index[order], np.arange(len(coded.dictionary) + 1))
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), places.take(pa.array(order)))
    return pa.RecordBatch.from_arrays([coded.dictionary, lists], ["value", "places"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, doc_ids, digests, places, blocks = [], [], [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = text.as_py().encode().lower()
            count = max(1, -(-len(data) // BLOCK_BYTES))
            values += [data[k * BLOCK_BYTES : (k + 1) * BLOCK_BYTES] for k in range(count)]
            doc_ids += [doc_id] * count
            digests += [hashlib.sha256(data).digest()] * count
            places += range(count)
            blocks += [count] * count
        columns = [
            pa.array(x, field.type) for x, field in zip((doc_ids, digests, places, blocks), PLACES, strict=True)
        ]
        yield _once(pa.array(values, pa.binary()), pa.StructArray.from_arrays(columns, fields=list(PLACES)))


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(field.name)) for field in PLACES]
        yield _once(batch.column(0), pa.StructArray.from_arrays(columns, fields=list(PLACES)))


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the distinct values of sorted rows: each differs from the one before it."""
    from pyspark import TaskContext

    name, last = TaskContext.get().partitionId() << 40, None
    for batch in batches:
        names = []
        for value in batch.column(0).to_pylist():
            name += value != last
            last = value
            names.append(name)
        lists = batch.column(1)
        each = np.repeat(np.array(names, np.int64), lists.value_lengths().to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays(
            [*lists.flatten().flatten(), pa.array(each)], [*(field.name for field in PLACES), "name"]
        )


def _named(values: DataFrame, step: int) -> DataFrame:
    """Names for all values, written once so that later steps see the same ones."""
    dealt = values.repartition("value").sortWithinPartitions("value")
    return stored(dealt.mapInArrow(_number, NAMES), f"block_names_{step}")


def identities(documents: DataFrame) -> DataFrame:
    """One row per document, ``doc_id, digest, step, name``: texts are equal if ``(step, name)`` are.

    ``digest`` is the SHA-256 of the text in lower case.
    """
    names = _named(texts(documents).mapInArrow(_cut, VALUES), 0)
    most = names.agg(F.max("blocks")).first()[0] or 1
    found, step = [names.where("blocks = 1").withColumn("step", F.lit(0))], 0
    while most > 1:
        step, most = step + 1, -(-most // 2)
        even = F.col("place") % 2 == 0
        pairs = (
            names.where("blocks > 1")
            .groupBy("doc_id", "digest", F.floor(F.col("place") / 2).alias("place"), "blocks")
            .agg(
                F.max(F.when(even, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(NO_NAME)).alias("right"),
            )
            .select(
                F.to_binary(F.concat(*(F.lpad(F.hex(name), 16, "0") for name in ("left", "right"))), F.lit("hex")).alias(
                    "value"
                ),
                "doc_id",
                "digest",
                "place",
                F.ceil(F.col("blocks") / 2).alias("blocks"),
            )
        )
        names = _named(pairs.mapInArrow(_gather, VALUES), step)
        found.append(names.where("blocks = 1").withColumn("step", F.lit(step)))
    return reduce(DataFrame.unionByName, found).select("doc_id", "digest", "step", "name").distinct()


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Every document with the one that stays of its group: the one with the largest ``doc_id``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    named = identities(documents)
    groups = named.groupBy("step", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["step", "name"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
