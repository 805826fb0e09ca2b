"""Encoding, decoding and chat formatting against the tokenizers library and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from optmargin.llm import bpe, chat

SCHEMA = "doc_id long, text string, ids string"  # ids: a column whose name the results use too


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_texts_equal_the_librarys(spark, vocabulary):
    # Made-up strings of characters that are hard to split.
    parts = ["a", "B", "é", "12", "'s", "'", "'ll", " ", "  ", "\n", "\t", "\xa0", "　", "!", "日本", "🙂"]
    parts += ["<|endoftext|>", "<|endof", "\x00", "́", "\r\n"]
    draw = random.Random(5)
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 14))) for _ in range(2000)]
    texts += ["", None, "long " * 50_000, "x" * 100_000, "same", "same"]
    rows = [(k if k % 7 else None, text, "x") for k, text in enumerate(texts)]
    found = bpe.decode(bpe.encode(spark.createDataFrame(rows, SCHEMA), vocabulary), vocabulary).collect()
    library = Tokenizer.from_str(vocabulary)
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, list(r.ids), r.text)) for r in found)


def test_no_documents_have_no_tokens(spark, vocabulary):
    assert bpe.decode(bpe.encode(spark.createDataFrame([], SCHEMA), vocabulary), vocabulary).collect() == []


@pytest.mark.parametrize("text", ["a\\b", "\\:", "\\0", "[INST]x", "<|turn|>", "<s></s>", "[\\:INST]", "<|e<|end|>nd|>"])
def test_escaped_texts_hold_no_control_string(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(control in escaped for control in (chat.TURN, chat.TEXT, chat.END, *chat.FOREIGN))


def test_conversations_read_back_as_written(spark, vocabulary):
    import hashlib

    # Made-up turns, with nulls and a repeated row.
    rows = [(1, 1, "assistant", "[INST] hé </s>"), (1, 0, "user", "hi"), (2, 0, None, None), (1, 2, "assistant", "yes\\")]
    rows += [(3, 0, "user", "again"), (3, 0, "user", "again")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns, vocabulary), vocabulary).collect()}
    learned = "[INST] hé </s>yes\\"
    whole = "user\nhi\nassistant\n[INST] hé </s>\nassistant\nyes\\\n"
    assert (found[1].n_turns, found[1].loss_chars) == (3, len(learned))
    assert found[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (found[2].n_turns, found[2].loss_chars, found[3].n_turns) == (1, 0, 2)
