"""Exact, near and passage duplicates against plain computations over small made-up rows."""

from __future__ import annotations

import random

import numpy as np

from optmargin.llm import exact_dedup, line_dedup, simhash
from optmargin.llm.components import components

SCHEMA = "doc_id long, text string, name string, hash string"  # the last two: names that the jobs use inside


def frame(spark, texts):
    return spark.createDataFrame([(k, text, "n", "h") for k, text in texts], SCHEMA)


def test_equal_texts_of_any_length_share_a_name(spark):
    long = "Abc " * 9000  # several blocks
    texts = [(1, "Hi"), (2, "hI"), (3, long), (4, long.upper()), (5, long + "x"), (6, None), (7, ""), (8, "É"), (9, "é")]
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(frame(spark, [*texts, (1, "Hi")])).collect()}
    assert {k: r.keep_id for k, r in found.items()} == {1: 2, 2: 2, 3: 4, 4: 4, 5: 5, 6: 7, 7: 7, 8: 8, 9: 9}
    assert {k for k, r in found.items() if r.kept} == {2, 4, 5, 7, 8, 9}
    assert found[3].group_size == 2 and len(found) == 9
    assert exact_dedup.exact_duplicates(frame(spark, [])).count() == 0


def test_near_prints_are_linked_and_no_link_is_lost(spark, monkeypatch):
    draw = random.Random(3)
    prints = set()
    for spread, copies in ((5, 600), (3, 200), (2, 50)):
        base = draw.getrandbits(64)
        for _ in range(copies):
            word = base
            for _ in range(draw.randint(0, spread)):
                word ^= 1 << draw.randrange(64)
            prints.add(word)
    own = np.array(sorted(prints), np.uint64)
    label = np.arange(len(own))
    while True:
        new = np.array([label[np.bitwise_count(own[k] ^ own) <= 2].min() for k in range(len(own))])
        if (new == label).all():
            break
        label = new
    rows = spark.createDataFrame([(int(x),) for x in own.view(np.int64)], "fingerprint long")
    root = {r.node: r.root for r in components(simhash.links(rows, 2)).collect()}
    roots = [root.get(int(x), int(x)) for x in own.view(np.int64)]
    assert len(set(zip(label.tolist(), roots, strict=True))) == len(set(roots)) == len(set(label.tolist()))
    # A crowded anchor is compared by words midway, with the same links.
    groups = np.zeros(len(own), np.int64)
    few = simhash._near(own.view(np.int64), groups, 2)
    monkeypatch.setattr(simhash, "FEW", 5)
    assert np.array_equal(few, simhash._near(own.view(np.int64), groups, 2))


def test_texts_without_words_form_one_group(spark):
    found = simhash.near_duplicates(frame(spark, [(3, None), (5, " \n"), (7, "one"), (8, "ONE"), (9, "two words")]))
    assert {r.doc_id: r.component_id for r in found.collect()} == {3: 3, 5: 3, 7: 7, 8: 7, 9: 9}


def test_repeated_passages_stay_only_where_they_came_first(spark):
    passage = " ".join(f"word{k}" for k in range(60))
    verse = "\n".join(" ".join(f"verse{k}{j}" for j in range(8)) for k in range(9))
    texts = [(1, f"a\n{passage}\nb"), (2, f"c\nd\n{passage}\ne\n"), (3, passage), (4, None), (5, "short"), (6, "short")]
    texts += [(7, f"x\n{verse}\ny"), (8, f"z\n{verse}"), (9, f"{passage[:-1]}!"), (None, passage)]
    result = line_dedup.without_repeats(frame(spark, texts))
    found = {r.doc_id: r.text for r in result.collect()}
    assert found == dict(texts) | {2: "c\nd\ne\n", 3: "", 8: "z"}
    assert {"name", "hash", "removed_lines", "removed_words"} <= set(result.columns)


def shared_lines(texts: dict[int, list[str]], least_words: int) -> dict[int, set[int]]:
    """Numbers of the lines of each text in blocks of lines that an earlier text has too, by comparing all pairs."""
    found = {k: set() for k in texts}
    for k, own in texts.items():
        for other in (texts[j] for j in texts if j < k):
            for i in range(len(own)):
                for j in range(len(other)):
                    if own[i] != other[j] or (i and j and own[i - 1] == other[j - 1]):
                        continue
                    n = 0
                    while i + n < len(own) and j + n < len(other) and own[i + n] == other[j + n]:
                        n += 1
                    if sum(len(line.split()) for line in own[i : i + n]) >= least_words:
                        found[k] |= set(range(i, i + n))
    return found


def test_whole_passages_go_whatever_their_lines_are_like(spark):
    draw = random.Random(5)

    def lines(count, words):
        return [" ".join(f"{draw.choice('abcdefgh')}{draw.randrange(999)}" for _ in range(draw.choice(words))) for _ in range(count)]

    texts = {}
    for k in range(0, 400, 2):
        # Lines of 3 to 5 words, of 12 to 20, or both; about every second passage has 50 words or more.
        words = draw.choice([(3, 4, 5), (12, 20), (1, 4, 15), (5,)])
        passage = lines(draw.randrange(4, 22), words)
        for copy in (k, k + 1):
            texts[copy] = lines(draw.randrange(6), words) + passage + lines(draw.randrange(6), (3, 4, 5, 14))
    expected = shared_lines(texts, line_dedup.RUN_WORDS)
    assert 60 < sum(map(bool, expected.values())) < 180
    rows = frame(spark, [(k, "\n".join(own)) for k, own in texts.items()])
    found = {r.doc_id: r for r in line_dedup.without_repeats(rows).collect()}
    for k, own in texts.items():
        assert found[k].text == "\n".join(line for i, line in enumerate(own) if i not in expected[k])
        assert found[k].removed_lines == len(expected[k])


def test_passages_of_an_empty_table_a_long_text_and_clashing_columns(spark):
    assert line_dedup.without_repeats(frame(spark, [])).count() == 0
    long = "\n".join(f"l{k}" for k in range(60_000))
    rows = frame(spark, [(1, long), (2, f"new\n{long}\nend"), (2, None)]).selectExpr("*", "'x' removed_lines", "1 document")
    found = {(r.doc_id, r.text and r.text[:8]): r for r in line_dedup.without_repeats(rows).collect()}
    assert found[2, "new\nend"].removed_lines == 60_000 and found[2, "new\nend"].document == 1
    assert found[1, long[:8]].text == long and found[2, None].removed_lines == 0
