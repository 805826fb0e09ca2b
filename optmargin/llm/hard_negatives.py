"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Anchors of similar direction form clusters. For each cluster all candidates are
sorted once by the highest score that any of its members could give them: with
angles to the cluster's centre known, no member can be closer to a candidate than
the difference of the two angles. Every member then walks that one list, block by
block, and stops as soon as the next bound is below the last score it would still
take. What is left can't change its result, so results are exact.

Anchors and candidates meet in a grid of cells with a bounded number of both.
Clusters with many anchors are dealt over several groups, small ones share one.

Defined results: components are scaled and rounded down to whole numbers; a row
with a null label, a null vector, or a null or non-finite component takes no part;
a shorter vector counts as zero in the components it lacks; equal scores go to the
smaller id; an anchor that repeats counts once; an empty table gives an empty table;
columns beside ``vec_id``, ``embedding`` and ``label`` are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optmargin.llm.tables import stored
from optmargin.llm.vector_search import SCALE, _matrix as matrix, _product as product, usable

CLUSTERS = 32
SAMPLE = 4096  # anchors that cluster centres are fitted on; all anchors are then assigned
GROUP = 4096  # anchors in a cell, on average at most
SLICE = 1 << 16  # candidates in a cell, on average
BLOCK = 512  # candidates scored at once
NONE = -np.iinfo(np.int64).max

MEMBERS = "vec_id long, label int, values array<long>, cluster int, positive_id long, low long, high long"
FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors at length 1 (null vectors stay), and their lengths."""
    lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def centres(vectors: np.ndarray, clusters: int = CLUSTERS, rounds: int = 8) -> np.ndarray:
    """Cluster centres by spherical k-means, started from evenly spaced rows."""
    own, _ = _directions(vectors)
    middle = own[np.linspace(0, len(own) - 1, min(clusters, len(own))).astype(int)]
    for _ in range(rounds):
        nearest = (own @ middle.T).argmax(1)
        sums = np.zeros_like(middle)
        np.add.at(sums, nearest, own)
        middle = np.where(np.bincount(nearest, minlength=len(middle))[:, None] > 0, _directions(sums)[0], middle)
    return middle


def walk(
    anchors: np.ndarray, of: np.ndarray, takes, low: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The ``k`` best candidates of each member of one cluster: members, candidates, scores, pairs scored.

    Member ``m`` asks with vector ``anchors[of[m]]`` and wants scores from ``low[m]``.
    ``takes(members, candidates, scores)`` says which of them it accepts.
    """
    own, lengths = _directions(anchors)
    centre = _directions(own.sum(0, keepdims=True))[0][0]
    angles = np.arccos(np.clip(own[lengths > 0] @ centre, -1, 1))
    shown, sizes = _directions(vectors)
    # A little wider than exact, for rounding.
    apart = np.maximum(np.arccos(np.clip(shown @ centre, -1, 1)) - angles.max(initial=0) - 1e-6, 0)
    bounds = sizes * np.cos(apart)
    order = np.argsort(-bounds, kind="stable")
    scores = np.full((len(of), k), NONE)
    found = np.full((len(of), k), np.iinfo(np.int64).max)
    going, scored = np.arange(len(of)), 0
    for start in range(0, len(order), BLOCK):
        best = lengths[of[going]] * bounds[order[start]]
        going = going[best + 1 >= np.maximum(scores[going, -1], low[going])]
        if not len(going):
            break
        block = order[start : start + BLOCK]
        asked, place = np.unique(of[going], return_inverse=True)
        new = product(anchors[asked], vectors[block])[place]
        scored += len(asked) * len(block)
        new[~takes(going, block, new)] = NONE
        every = np.concatenate([scores[going], new], 1)
        names = np.concatenate([found[going], np.broadcast_to(ids[block], new.shape)], 1)
        top = np.lexsort((names, -every), axis=1)[:, :k]
        scores[going], found[going] = np.take_along_axis(every, top, 1), np.take_along_axis(names, top, 1)
    row, place = np.nonzero(scores > NONE)
    return row, found[row, place], scores[row, place], scored


def _cell(same_label: bool, k: int):
    def best(members: pa.Table, candidates: pa.Table) -> pa.Table:
        results = [[np.zeros(0, np.int64)] * 4]
        if members.num_rows and candidates.num_rows:
            names, ids = (t.column("vec_id").to_numpy() for t in (members, candidates))
            labels, shown = (t.column("label").to_numpy() for t in (members, candidates))
            asked, vectors = (matrix(t.column("values").combine_chunks()) for t in (members, candidates))
            width = max(asked.shape[1], vectors.shape[1])
            asked, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (asked, vectors))
            positive, low, high, cluster = (members.column(c).to_numpy() for c in ("positive_id", "low", "high", "cluster"))
            for one in np.unique(cluster):
                rows = np.flatnonzero(cluster == one)
                _, first, of = np.unique(names[rows], return_index=True, return_inverse=True)

                def takes(going: np.ndarray, block: np.ndarray, scores: np.ndarray) -> np.ndarray:
                    mine = rows[going]
                    fits = (labels[mine][:, None] == shown[block]) == same_label
                    fits &= names[mine][:, None] != ids[block]
                    return fits & (scores >= low[mine][:, None]) & (scores <= high[mine][:, None])

                row, found, score, _ = walk(asked[rows[first]], of, takes, low[rows], ids, vectors, k)
                results.append([names[rows[row]], positive[rows[row]], found, score])
        columns = (pa.array(np.concatenate(x)) for x in zip(*results))
        return pa.table([*columns], ["anchor_id", "positive_id", "vec_id", "score"])

    return best


def _groups(members: DataFrame) -> tuple[DataFrame, int]:
    """Add ``group``: small clusters share one, large ones are dealt over several. Returns the number of groups, too."""
    counts = members.groupBy("cluster").count().orderBy("cluster").collect()  # at most one row for each centre
    dealt, group, room = [], -1, 0
    for cluster, count in counts:
        parts = -(-count // GROUP)
        if parts > 1 or count > room:
            group, room = group + 1, GROUP
        dealt.append((cluster, group, parts))
        group, room = group + parts - 1, room - count if parts == 1 else 0
    table = members.sparkSession.createDataFrame(dealt, "cluster int, first int, parts int")
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    placed = members.join(F.broadcast(table), "cluster").withColumn("group", F.col("first") + part)
    return placed.drop("first", "parts"), group + 1


def _nearest(members: DataFrame, candidates: DataFrame, slices: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best candidates of each member (``anchor_id``, ``positive_id``), ranked from 1."""
    grouped, groups = _groups(members)

    def each(number: int):
        return F.explode(F.sequence(F.lit(0), F.lit(max(number, 1) - 1)))

    found = (
        grouped.withColumn("slice", each(slices)).groupBy("group", "slice")
        .cogroup(candidates.withColumn("group", each(groups)).groupBy("group", "slice"))
        .applyInArrow(_cell(same_label, k), FOUND)
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
    low: int = 50, high: int = 95, scale: int = SCALE,
) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest rows of its label, the hardest ``negatives``.

    A negative has another label and a score from ``low`` to ``high`` percent of the
    positive's. Both tables have ``vec_id, embedding, label``. Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.
    """

    def whole(table: DataFrame) -> DataFrame:
        rounded = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long"))
        return table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), rounded.alias("values")
        )

    rows, asked = whole(vectors), whole(anchors).dropDuplicates(["vec_id"])
    slices = -(-rows.count() // SLICE)
    part = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(max(slices, 1))).cast("int")
    candidates = rows.withColumn("slice", part)
    sample = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("values").toArrow()
    middle = centres(matrix(sample.column(0).combine_chunks())) if sample.num_rows else np.zeros((1, 0))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column(2))
            width = min(values.shape[1], middle.shape[1])
            nearest = (values[:, :width] @ middle[:, :width].T).argmax(1)
            n = batch.num_rows
            every = [np.full(n, -1), np.full(n, NONE + 1), np.full(n, np.iinfo(np.int64).max)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest, pa.int32()), *map(pa.array, every)],
                ["vec_id", "label", "values", "cluster", "positive_id", "low", "high"],
            )

    members = stored(asked.mapInArrow(assign, MEMBERS), "anchors")
    near = _nearest(members, candidates, slices, True, positives).select(
        F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    near = stored(near.distinct(), "positives")
    limits = near.select(
        "vec_id", "positive_id",
        F.expr(f"-((-{low} * positive_score - pmod(-{low} * positive_score, 100)) div 100)").alias("low"),
        F.expr(f"({high} * positive_score - pmod({high} * positive_score, 100)) div 100").alias("high"),
    )
    pairs = members.drop("positive_id", "low", "high").join(limits, "vec_id")
    hardest = _nearest(pairs, candidates, slices, False, negatives)
    return hardest.join(near.withColumnRenamed("vec_id", "anchor_id"), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
