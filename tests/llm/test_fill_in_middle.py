"""Fill-in-the-middle texts against a plain version over small made-up rows, and an exact round trip."""

from __future__ import annotations

import hashlib
import re

import pytest

from optmargin.llm import fill_in_middle

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def plain_version(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    n = len(tokens)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece_tokens", [3, 1 << 14])
def test_outputs_and_restored_texts(spark, monkeypatch, piece_tokens):
    monkeypatch.setattr(fill_in_middle, "PIECE_TOKENS", piece_tokens)
    # Made-up texts: marks, half marks at the edges of parts, other scripts, a long word.
    odd = [None, "", "a", "<P>", "x <M> y", "<<P<S", "Straße 12, ÉÉ é!\n\t", "日本語 text 😀😀", "w" * 50_000, "<P" * 40, " "]
    rows = [(k, text, "n", 7) for k, text in enumerate(odd * 12)]
    rows += [(None, "no number here", "n", 7), (5, "twice", "n", 7), (5, "twice", "n", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string, row int")
    expected = [(doc_id, *plain_version(doc_id, text), text or "") for doc_id, text, *_ in rows]
    assert {x[2] for x in expected} == {"plain", "psm", "spm"}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    found = [tuple(r) for r in fill_in_middle.digests(documents).collect()]
    assert sorted(map(repr, found)) == sorted(repr((*x[:5], sha(x[5]), sha(x[6]))) for x in expected)
    outputs = [tuple(r) for r in fill_in_middle.assembled(fill_in_middle.transformed(documents)).collect()]
    assert sorted(map(repr, outputs)) == sorted(repr(x[:6]) for x in expected)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.digests(documents).count() == 0
    assert fill_in_middle.assembled(fill_in_middle.transformed(documents)).count() == 0
