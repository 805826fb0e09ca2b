"""Hard negatives against brute force over small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from optmargin.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, low string"


def brute_force(rows, is_anchor, positives=5, negatives=3):
    usable = {
        k: ([math.floor(256 * float(np.float32(x))) for x in v], label)
        for k, v, label, *_ in rows
        if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for a, (va, la) in usable.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), k, label) for k, (v, label) in usable.items() if k != a)
        for ps, p, _ in [x for x in scored if x[2] == la][:positives]:
            fits = [x for x in scored if x[2] != la and 50 * -ps <= 100 * -x[0] <= 95 * -ps]
            out += [(a, p, rank, n, -ps, -ns) for rank, (ns, n, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def made_up(seed, count):
    draw = np.random.default_rng(seed)
    middle = draw.normal(size=(6, 8))
    rows = []
    for k in range(count):
        vector = (middle[k % 6] + draw.normal(size=8) * 0.5).round(1).tolist()
        rows.append((k, vector, int(draw.integers(3)), "n", "n"))
    same = rows[3][1]
    rows += [(count + k, same, k % 2, "n", "n") for k in range(40)]  # one vector again and again
    rows += [(1000, None, 1, "n", "n"), (1001, [1.0, None] * 4, 1, "n", "n"), (1002, [float("nan")] * 8, 1, "n", "n"),
             (1003, [float("inf")] * 8, 1, "n", "n"), (1004, same, None, "n", "n"), (1005, [0.0] * 8, 1, "n", "n"),
             (1010, [2.0], 1, "n", "n"), (1015, [], 2, "n", "n")]
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # several groups, slices and blocks
        for name, value in {"GROUP": 16, "SLICE": 100, "BLOCK": 8}.items():
            monkeypatch.setattr(hard_negatives, name, value)
    rows = made_up(5, 300)
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine(vectors, vectors.where("vec_id % 5 = 0"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda k: k % 5 == 0)


def test_walk_stops_early_on_clustered_vectors():
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(50, 16)).repeat(400, 0) * 100 + draw.normal(size=(20_000, 16))).astype(np.int64)
    anchors = vectors[:20]
    low = np.full(20, hard_negatives.NONE + 1)
    row, found, scores, scored = hard_negatives.walk(
        anchors, np.arange(20), lambda going, block, new: np.ones(new.shape, bool), low, np.arange(20_000), vectors, 3
    )
    every = anchors @ vectors.T
    assert sorted(scores) == sorted(np.sort(every, 1)[:, -3:].ravel())
    assert scored < every.size / 2


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(vectors, vectors).count() == 0
    one = spark.createDataFrame([(0, [1.0], 1, "n", "n")], SCHEMA)
    assert hard_negatives.mine(one, one).count() == 0
