"""Repeated strings against brute force over small made-up texts."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from optmargin.llm import suffix_repeats


def brute_force(texts, size, keep_first):
    """``doc_id`` and remaining bytes of each text; texts are in the order of the corpus."""
    places = defaultdict(list)
    for row, (_, text) in enumerate(texts):
        data = (text or "").encode()
        for k in range(len(data) - size + 1):
            places[data[k : k + size]].append((row, k))
    gone = defaultdict(set)
    for same in places.values():
        for row, k in same[1:] if keep_first else same if len(same) > 1 else []:
            gone[row].update(range(k, k + size))
    return [(d, bytes(x for k, x in enumerate((t or "").encode()) if k not in gone[row])) for row, (d, t) in enumerate(texts)]


def made_up(seed):
    draw = random.Random(seed)

    def words(n):
        return "".join(draw.choice("abcdé \n") for _ in range(n))

    passages = [words(n) for n in (18, 20, 22, 35, 90)]
    texts = [None, "", "short", "a" * 300, "a" * 150, "ab" * 100, "x" + "ab" * 40, words(200), "q" * 70, "-" + "pqrst" * 9, "uvwxyzUVWXYZ" * 3]
    for _ in range(60):
        texts.append("".join(words(draw.randint(0, 25)) + draw.choice(passages) for _ in range(draw.randint(1, 4))))
    base = words(150)
    for _ in range(40):  # near copies
        k = draw.randrange(150)
        texts.append(base[:k] + draw.choice("abcd") + base[k + 1 :])
    texts += [base, base, texts[7]]
    return list(enumerate(texts))


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("most", [3, 2048])
def test_equals_brute_force(spark, monkeypatch, keep_first, most):
    monkeypatch.setattr(suffix_repeats, "MOST", most)  # few: most windows are dealt anew by longer strings
    monkeypatch.setattr(suffix_repeats, "SHORTEST", 6)
    monkeypatch.setattr(suffix_repeats, "RUN", 50)
    monkeypatch.setattr(suffix_repeats, "BLOCK_BYTES", 2000)
    texts = made_up(most)
    rows = spark.createDataFrame([(k, t, "n", 1) for k, t in texts], "doc_id long, text string, piece string, key int")
    found = suffix_repeats.without_repeats(rows, 20, keep_first).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == brute_force(texts, 20, keep_first)
    sizes = {k: len((t or "").encode()) for k, t in texts}
    assert all(sizes[r.doc_id] - len(r.kept) == sum(x["after"] - x["first"] for x in r.removed) for r in found)


def test_rows_without_number_and_repeated_rows(spark):
    passage = "A passage of some length, twice. "
    texts = [(None, passage + "one"), (3, passage + "two"), (7, "Once more, word for word."), (7, "Once more, word for word.")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = suffix_repeats.without_repeats(rows, 20, keep_first=False).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in found) == [(0, b"one"), (3, b"two"), (7, b""), (7, b"")]
    assert suffix_repeats.without_repeats(rows.limit(0)).count() == 0
