"""Byte-level BPE encoding and decoding of whole documents.

Encoding works on a table of distinct words. Documents are split into words,
each distinct word is encoded once, and its ids go back to every place where
the word stands. Decoding joins ids with the pieces of text they stand for.

Ids are the same as the tokenizers library gives for the whole text: with this
family of vocabularies no token reaches from a word into the white space behind
it, so a text's ids are the ids of its words in order.

Defined results: a null or empty text has no ids and decodes to an empty text;
rows that repeat, or that have a null ``doc_id``, are encoded like any other;
columns besides ``doc_id`` and ``text`` are left out. Texts of any length are
encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optmargin.llm.tables import give_memory_back, texts, tidy
from optmargin.llm.word_blocks import blocks_of, pack, pack_words, unpack, unpack_words

OUTPUT_ROWS = 500  # documents that are decoded at a time
BUCKETS = 1024  # groups that the distinct words of each block are dealt into; more tasks share a group by block
KNOWN_WORDS = 100_000  # encoded words that a task remembers at a time
OUTPUT_WORDS = 500_000  # words of the documents that are put together at a time
# The characters with the Unicode property White_Space, by which the tokenizer splits.
WHITE = "\t-\r \x85\xa0  -     　"

TOKENS = "doc_id long, ids array<int>"


def read_vocabulary(path: str) -> str:
    """The JSON text of a byte-level BPE tokenizer, checked to be one that words can be encoded with."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    before = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    if (
        spec["normalizer"]
        or before.get("type") != "ByteLevel"
        or before.get("add_prefix_space")
        or any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text


def word_pattern(vocabulary: str) -> re.Pattern:
    """Splits a text into special tokens and words, each with the white space before it."""
    special = [re.escape(token["content"]) for token in json.loads(vocabulary)["added_tokens"]]
    special = sorted(special, key=len, reverse=True)
    stop = "".join(f"(?!{token})" for token in special)
    return re.compile("|".join([*special, f"(?:{stop}[{WHITE}])*(?:{stop}[^{WHITE}])+", f"[{WHITE}]+"]))


def plain_pattern() -> re.Pattern:
    """The same for a text without special tokens."""
    return re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


@lru_cache(maxsize=2)
def tokenizer_of(vocabulary: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every document: ``doc_id, ids``. ``vocabulary`` comes from :func:`read_vocabulary`."""
    special = [token["content"] for token in json.loads(vocabulary)["added_tokens"]]
    pattern, plain = word_pattern(vocabulary), plain_pattern()

    def split(text: str) -> list[str]:
        return (pattern if any(token in text for token in special) else plain).findall(text)

    def number(batches: Iterator[pa.RecordBatch], of_words: bool) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        for count, (rows, vocab) in enumerate(blocks_of(batches, split)):
            words, places = vocab.finish()
            words = words.to_pylist()
            doc_ids = pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64()))
            # Both readings of a block give it the same name, or the join would find nothing.
            content = repr((TaskContext.get().partitionId(), count, doc_ids.to_pylist(), words[:100])).encode()
            name = xxhash.xxh64_intdigest(content + places.tobytes())
            block = pa.array(np.array([name], np.uint64).view(np.int64))
            buckets = np.fromiter((zlib.crc32(w.encode()) % BUCKETS for w in words), np.uint16, len(words))
            if not of_words:
                packed = [pa.array([pack(x)]) for x in (np.array(vocab.sizes, np.int64), places, buckets)]
                yield pa.RecordBatch.from_arrays(
                    [block, doc_ids, *packed], ["block", "doc_ids", "sizes", "places", "buckets"]
                )
                continue
            order = np.argsort(buckets, kind="stable").tolist()
            used, starts = np.unique(buckets[order], return_index=True)
            ends = [*starts[1:].tolist(), len(order)]
            dealt = [pack_words([words[k] for k in order[i:j]]) for i, j in zip(starts.tolist(), ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(block.to_numpy(), len(used))),
                    pa.array(used.astype(np.int32)),
                    pa.array(dealt, pa.binary()),
                ],
                ["block", "bucket", "words"],
            )

    rows = texts(documents)
    blocks = rows.mapInArrow(
        tidy(partial(number, of_words=False)),
        "block long, doc_ids array<long>, sizes binary, places binary, buckets binary",
    )
    shares = -(-int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")) // BUCKETS)
    words = (
        rows.mapInArrow(tidy(partial(number, of_words=True)), "block long, bucket int, words binary")
        .repartition(F.col("bucket"), F.pmod("block", F.lit(shares)))
        .sortWithinPartitions("bucket")
    )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = tokenizer_of(vocabulary), {}
        for batch in batches:
            ids, counts = [], []
            for data in batch.column(2).to_pylist():
                here = unpack_words(data)
                if len(known) > KNOWN_WORDS:
                    known = {}
                new = [word for word in here if word not in known]
                for word, coded in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
                    known[word] = np.array(coded.ids, np.uint32)
                found = [known[word] for word in here]
                ids.append(pack(np.concatenate(found)))
                counts.append(pack(np.fromiter(map(len, found), np.uint32, len(found))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(ids, pa.binary()), pa.array(counts, pa.binary())],
                ["block", "bucket", "ids", "counts"],
            )

    coded = words.mapInArrow(tidy(encode_words), "block long, bucket int, ids binary, counts binary")

    def place(block: pa.Table, coded: pa.Table) -> pa.Table:
        give_memory_back()  # what the block before took
        (row,) = block.to_pylist()
        places, sizes = unpack(row["places"], np.int32), unpack(row["sizes"], np.int64)
        order = np.argsort(unpack(row["buckets"], np.uint16), kind="stable")
        coded = coded.sort_by("bucket")
        empty = np.zeros(0, np.uint32)
        ids, counted = (
            np.concatenate([empty, *(unpack(data, np.uint32) for data in coded.column(name).to_pylist())])
            for name in ("ids", "counts")
        )
        if len(counted) != len(order):
            raise RuntimeError("the documents changed while they were read; store them before encoding")
        counts, starts = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        counts[order] = counted
        starts[order] = np.cumsum(counted, dtype=np.int64) - counted
        ids = ids.astype(np.int32)
        word_ends = np.concatenate([[0], np.cumsum(sizes)])
        out, first = [], 0
        while first < len(sizes):  # some documents at a time
            last = max(first + 1, int(np.searchsorted(word_ends, word_ends[first] + OUTPUT_WORDS)) - 1)
            last = min(last, len(sizes))
            here = places[word_ends[first] : word_ends[last]]
            length = counts[here]
            ends = np.concatenate([[0], np.cumsum(length)])
            at = np.arange(ends[-1]) + np.repeat(starts[here] - ends[:-1], length)
            lists = pa.ListArray.from_arrays(
                pa.array(ends[word_ends[first : last + 1] - word_ends[first]], pa.int32()), pa.array(ids[at])
            )
            doc_ids = pa.array(row["doc_ids"][first:last], pa.int64())
            out.append(pa.Table.from_arrays([doc_ids, lists], ["doc_id", "ids"]))
            first = last
        return pa.concat_tables(out)

    return blocks.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(place, TOKENS)


def pieces_of(vocabulary: str) -> pa.Array:
    """The bytes that each id stands for, in order of ids; an id that is not in use has none."""
    spec = json.loads(vocabulary)
    # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}
    special = {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    pieces = {
        number: bytes(byte_of[char] for char in piece)
        for piece, number in spec["model"]["vocab"].items()
        if number not in special
    } | special
    return pa.array([pieces.get(number, b"") for number in range(max(pieces) + 1)], pa.binary())


def decoder(vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that adds ``text`` to batches of ``doc_id, ids``.

    The table of pieces has one row per id of the vocabulary, a fixed size, so
    every task holds it and joins by position.
    """
    pieces = pieces_of(vocabulary)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            lists = batch.column(1)
            ids = lists.flatten()
            known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(pieces)))
            text = pc.fill_null(pieces.take(pc.if_else(known, ids, None)), b"")
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
            whole = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), text), b"")
            try:
                decoded = whole.cast(pa.string())
            except pa.ArrowInvalid:
                decoded = pa.array([x.decode("utf-8", "replace") for x in whole.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, decoded], ["doc_id", "ids", "text"])

    def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, batch.num_rows, OUTPUT_ROWS):
            yield batch.slice(start, OUTPUT_ROWS)

    return tidy(join)


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Texts of documents given as ``doc_id, ids``: adds the column ``text``.

    Bytes that are no UTF-8 become U+FFFD, and ids outside the vocabulary are
    passed over.
    """
    return tokens.select("doc_id", "ids").mapInArrow(decoder(vocabulary), f"{TOKENS}, text string")
