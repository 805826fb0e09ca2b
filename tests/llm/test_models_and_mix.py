"""Scores, source mix, page texts and vector search against brute force and held-out rows."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest

from optmargin.llm import html_text, language_model, mixing, toxicity, vector_search


def test_base_scores_and_probabilities(spark):
    draw = random.Random(1)
    words = ["the", "The", "of", "cat", "é", "dog,"]
    texts = {k: " ".join(draw.choices(words, k=draw.randint(0, 30))) for k in range(300)} | {300: None, 301: "new\tword"}
    rows = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score(rows).collect()}
    tokens = {k: [*(text or "").encode().lower().split(), None] for k, text in texts.items()}
    counts = Counter(t for k, own in tokens.items() if zlib.crc32(str(k).encode()) % 10 for t in own)
    total, kinds = sum(counts.values()), len(counts)
    for k, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in own)
        assert found[k].base_score == pytest.approx(base)
        assert (found[k].n_tokens, found[k].n_known) == (len(own), sum(counts[t] > 0 for t in own))
        assert found[k].train_tokens == total and found[k].score < 0
    assert language_model.score(rows.limit(0)).count() == 0


def test_sources_come_near_their_targets(spark):
    draw = random.Random(2)
    rows = [(k, draw.choice(["a", "b", "b", "b", "c", None]), "w " * draw.randint(1, 40), 1) for k in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, size long")
    sizes = documents.select("doc_id", "source", mixing.word_count(documents.text).alias("size"))
    found = mixing.sampled(sizes).toPandas()
    assert (found.copies <= 2).all() and len(found) == 3000
    taken = (found.copies * found["size"]).groupby(found.source.fillna("~")).sum()
    target = found.groupby(found.source.fillna("~")).target.first()
    assert (abs(taken - target) <= 60).all()
    assert target.sum() == pytest.approx(1.5 * found["size"].sum())
    assert mixing.mix(documents).count() == found.copies.sum()
    assert mixing.mix(documents).columns == documents.columns
    assert mixing.mix(documents.limit(0)).count() == 0


def test_disguised_insults_are_found_in_new_documents(spark):
    draw = random.Random(4)
    plain = ["river", "table", "green", "walks", "seven", "music", "paper", "cloud", "stone", "early"]
    rows, labels = [], []
    for k in range(400):
        words = [draw.choice(plain) + draw.choice(["", "s", "ly", "."]) for _ in range(40)]
        if k % 4 == 0:
            words.insert(draw.randrange(40), draw.choice(["idiot", "moron"]))
        rows.append((k, " ".join(words)))
        labels.append((k, int(k % 4 == 0)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.learn(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    # Made-up texts with insults in disguise, and clean ones.
    new = [(1, "you i.d.i.o.t there"), (2, "such an idiiot."), (3, "m o r o n"), (4, "green table"), (5, None), (6, "")]
    found = toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    assert {r.doc_id for r in found if r.score >= 0.5} == {1, 2, 3}
    assert toxicity.learn(documents.limit(0), spark.createDataFrame(labels, "doc_id long, toxic int")) is None


def test_every_insult_has_a_landmark(spark):
    draw = random.Random(7)
    # Made-up insults, and fillers of which some are a little more common in toxic texts.
    insults = ["".join(draw.choices("bcdfgjklmnpqrstvwxz", k=7)) for _ in range(30)]
    rows = []
    for k in range(1800):
        words = draw.choices(["river", "table", "green", "walks"], k=8) + ["often"] * (draw.random() < (0.2, 0.9)[k % 5 == 0])
        rows.append((" ".join(words + [insults[k // 5 % 30] + draw.choice(["", "ab", "ou"])] * (k % 5 == 0)), int(k % 5 == 0)))
    found = toxicity.find_landmarks(spark.createDataFrame(rows, "text string, toxic int"))
    assert all(any(mark.startswith(word) for mark in found) for word in insults)
    assert len(found) <= 32


def test_only_near_copies_are_left_out_of_learning(spark):
    short = [(k, f"Remark number {k}.", k % 2) for k in range(40)]
    long = [f"Sentence {k}" for k in range(40)]
    licensed = [(100 + k, "\n".join(["Free to use", "No warranty", *(f"Line {k} {j}" for j in range(6))]), 0) for k in range(40)]
    copies = [(200, ". ".join(long), 0), (201, ". ".join(long) + ".", 0), (202, ". ".join([*long, "More"]), 0)]
    rows = [*short, *licensed, *copies, (300, "Remark number 3.", 1), (301, "", 0)]
    found = toxicity.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert sorted(r.doc_id for r in found.collect()) == [*range(40), *range(100, 140), 200, 301]


def test_several_words_of_a_group_tell_more_than_one(spark):
    draw = random.Random(8)
    plain = ["river", "table", "green", "walks", "seven", "music", "paper", "cloud", "stone", "early"]

    def text(hits):
        return " ".join(draw.sample(draw.choices(plain, k=60) + ["brakul" + draw.choice(["", "a", "en", "os", "ti"]) for _ in range(hits)], 60 + hits))

    # Made-up texts: clean ones have one word of the group at most, toxic ones have four.
    rows = [(k, text(4 if k % 4 == 0 else k % 2), int(k % 4 == 0)) for k in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(documents.drop("toxic"), documents.drop("text"))
    new = spark.createDataFrame([(k, text((0, 1, 4)[k % 3])) for k in range(30)], "doc_id long, text string")
    assert {r.doc_id for r in toxicity.score(new, model).collect() if r.score >= 0.5} == {*range(2, 30, 3)}


def test_page_layout():
    page = """<title>no</title><p>One &amp; two<p hidden>no</p><div style="display: none">no<p>no</div>b<b>ol</b>d<br>next
    <table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table><ol><li>a<li>b</ol><script>var t="</p>";</script>5 < 6"""
    expected = "One & two\n\nbold\nnext\n\nName       Qty\napple pie  3\n\n1. a\n2. b\n\n5 < 6"
    assert html_text.visible_text(page) == expected
    broken = ["", "<", "</p>", "<p", "<td>a", "<!-- x", "<div>" * 5000 + "deep"]
    assert [html_text.visible_text(x) for x in broken] == ["", "<", "", "<p", "a", "", "deep"]


def test_search_equals_brute_force(spark):
    draw = random.Random(6)
    vectors = {k: [draw.gauss(0, 1) for _ in range(8)] for k in range(700)} | {700: [1.0] * 8, 701: [1.0] * 8}
    odd = [(800, None), (850, [float("nan")] * 8), (900, [None, 1.0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = vector_search.search(rows, rows.where("vec_id % 50 = 0"), k=5).collect()
    whole = {k: [math.floor(256 * x) for x in v] for k, v in vectors.items()}
    expected = set()
    for q in range(0, 701, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), k) for k, v in whole.items() if k != q)
        expected |= {(q, rank, k, -score) for rank, (score, k) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found} == expected


def test_places_do_not_depend_on_how_ids_are_spread(spark):
    ids = [*range(500), *[600] * 400, 10**12]
    rows = spark.createDataFrame([(k, [n]) for n, k in enumerate(ids)], "vec_id long, values array<long>")
    found, size = vector_search.in_order(rows)
    places = sorted((r.place, r.vec_id) for r in found.collect())
    assert size == len(ids) and places == [*enumerate(ids)]
    assert vector_search.search(rows.limit(0).withColumnRenamed("values", "embedding"), rows.limit(0).withColumnRenamed("values", "embedding")).count() == 0
