"""Exact search for the vectors with the highest inner product, a block at a time.

Vectors lie in blocks in the order of their ids. A block keeps the greatest and the
least value of each component, so the sum of a query's best possible terms
bounds every score in the block. A query goes through the blocks from the
highest bound down and stops when the next bound is below the k-th best score
found: what is left can't change the result. Scores are whole numbers.

Queries and blocks meet in a grid of cells, each with a bounded number of both:
vectors are dealt by their place in that order, however their ids are spread.

Defined results: components are scaled and rounded down to whole numbers; a
vector that is null, or has a null or non-finite component, takes no part; a
shorter vector counts as zero in the components it lacks; equal scores go to
the smaller id, and rows that repeat are found each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optmargin.llm.tables import stored

SCALE = 256
BLOCK = 256  # vectors
CELL_BLOCKS = 16
CELL_QUERIES = 1024
EXACT = 2**53  # whole numbers up to here are exact in floating point


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def _matrix(lists: pa.Array) -> np.ndarray:
    """Rows of whole numbers, padded with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), max([0, *sizes])), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` in whole numbers, over the components that both have."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0).astype(float) * np.abs(b).max(initial=0) * width < EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _bounds(queries: np.ndarray, blocks: list[np.ndarray]) -> np.ndarray:
    """Per query and block, the sum of the greatest terms that any vector of the block can have."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    return np.stack(
        [_product(up, x.max(0, keepdims=True))[:, 0] + _product(down, x.min(0, keepdims=True))[:, 0] for x in blocks], 1
    )


def best_in_cell(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The ``k`` best vectors for each query: queries, vectors, scores, and how many blocks were scored."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    spans = [slice(start, start + BLOCK) for start in range(0, len(ids), BLOCK)]
    bounds = _bounds(queries, [vectors[span] for span in spans])
    turn = np.argsort(-bounds, axis=1, kind="stable")
    lowest = -np.iinfo(np.int64).max  # its negative is a whole number too
    scores = np.full((len(queries), k), lowest)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    scored, going = 0, np.arange(len(queries))
    for step in range(len(spans)):
        going = going[bounds[going, turn[going, step]] >= scores[going, -1]]
        for block in np.unique(turn[going, step]):
            here = going[turn[going, step] == block]
            own = ids[spans[block]]
            new = _product(queries[here], vectors[spans[block]])
            new[own[None, :] == query_ids[here, None]] = lowest
            every = np.concatenate([scores[here], new], 1)
            names = np.concatenate([found[here], np.broadcast_to(own, new.shape)], 1)
            best = np.lexsort((names, -every), axis=1)[:, :k]
            scores[here], found[here] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
            scored += len(here)
    row, place = np.nonzero(scores > lowest)
    return query_ids[row], found[row, place], scores[row, place], scored


def in_order(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows with their ``place`` in the order of ``vec_id``, from 0 without gaps, and their number.

    Rows that share an id spread over tasks like any others.
    """
    spread = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("vec_id", "row")
    sorted_rows = spread.sortWithinPartitions("vec_id", "row").drop("row")
    own = F.monotonically_increasing_id()  # a task's number, then the row's place in the task
    parts = stored(
        sorted_rows.select("*", F.shiftright(own, 33).alias("part"), own.bitwiseAND(F.lit(2**33 - 1)).alias("place")),
        "vectors_in_order",
    )
    starts, size = [], 0
    for part, count in sorted(parts.groupBy("part").count().collect()):
        starts.append((part, size))
        size += count
    before = F.broadcast(rows.sparkSession.createDataFrame(starts, "part long, start long"))  # a row for each task
    return parts.join(before, "part").withColumn("place", F.col("start") + F.col("place")).drop("part", "start"), size


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = SCALE) -> DataFrame:
    """The ``k`` highest scores of each query among all vectors but its own.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id, score``.
    """

    def whole(table: DataFrame) -> DataFrame:
        rounded = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long"))
        return table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), rounded.alias("values")
        )

    rows, asked = whole(vectors), whole(queries)
    numbered, size = in_order(rows)
    columns = 1 + size // (BLOCK * CELL_BLOCKS)
    lines = 1 + asked.count() // CELL_QUERIES
    column = F.floor(F.col("place") / (BLOCK * CELL_BLOCKS)).cast("int")
    line = F.pmod(F.xxhash64("vec_id"), F.lit(lines)).cast("int")
    placed = numbered.withColumn("column", column).drop("place")
    dealt = placed.withColumn("line", F.explode(F.sequence(F.lit(0), F.lit(lines - 1))))
    spread = asked.withColumn("line", line).withColumn(
        "column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1)))
    )

    def cell(asked: pa.Table, rows: pa.Table) -> pa.Table:
        if not asked.num_rows or not rows.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])
        (own, queries), (ids, values) = (
            (table.column("vec_id").to_numpy(), _matrix(table.column("values").combine_chunks()))
            for table in (asked, rows)
        )
        found = best_in_cell(own, queries, ids, values, k)[:3]
        return pa.table([*map(pa.array, found)], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        spread.groupBy("line", "column")
        .cogroup(dealt.groupBy("line", "column"))
        .applyInArrow(cell, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
