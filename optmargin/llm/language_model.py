"""Scoring documents with an interpolated bigram language model trained on the corpus.

A word's probability mixes three estimates: how often it followed the word
before it, how often it occurs at all, and an equal share for every word. The
weights of the mix depend on how often the word before was seen, in classes by
powers of two. They are learned by expectation-maximisation (EM) on a tenth of
the training documents, which are deleted from the counts while learning.

Counting works on blocks of documents. A block sends each distinct word and
word pair once, as a 64-bit hash, with its count, to the task that sums up that
hash, and gets the corpus count back. Two different words share a hash with a
chance of about one in 10^19 per pair.

Defined results: a null or empty text is a single end token; rows that repeat,
or have a null ``doc_id``, are scored and counted each; with an empty table
there is nothing to score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optmargin.llm.tables import held_out, stored, texts
from optmargin.llm.word_blocks import blocks_of, pack, unpack

HELD_OUT = 10  # one document in so many is kept from training
DELETED = 10  # one training document in so many teaches the weights
SMOOTHING = 0.1  # added to each count of the base model
BUCKET_TOKENS = 500_000  # tokens of the corpus for each group of hashes that is summed up together
CLASSES = 65  # of contexts, by the bits of their count
STEPS = 4  # of a probability per power of two, while learning the weights
END, START = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

BLOCKS = "block long, deleted boolean, doc_ids array<long>, train binary, sizes binary, places binary, words binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Corpus(NamedTuple):
    documents: int  # for training
    tokens: int
    words: int


class Tokens(NamedTuple):
    """The tokens of a block, as places in the arrays of its distinct words and word pairs."""

    document: np.ndarray
    word: np.ndarray
    before: np.ndarray  # place of the word before; -1 at the start of a text
    pair: np.ndarray
    words: np.ndarray  # hashes, the last one being that of the end token
    pairs: np.ndarray


def split_words(text: str) -> list[bytes]:
    return text.encode().lower().split()  # bytes: ASCII letters and white space only


def _blocks(documents: DataFrame, deleted: bool) -> DataFrame:
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        from pyspark import TaskContext

        task = 2 * TaskContext.get().partitionId() + deleted
        for count, (rows, vocabulary) in enumerate(blocks_of(batches, split_words)):
            words, places = vocabulary.finish()
            hashes = np.fromiter((xxhash.xxh64_intdigest(w.as_py()) for w in words), np.uint64, len(words))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([(task << 32) + count], pa.int64()),
                    pa.array([deleted]),
                    pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([pack(rows.column("train").to_numpy().astype(np.int64))]),
                    pa.array([pack(np.array(vocabulary.sizes, np.int64))]),
                    pa.array([pack(places)]),
                    pa.array([pack(hashes)]),
                ],
                ["block", "deleted", "doc_ids", "train", "sizes", "places", "words"],
            )

    return documents.mapInArrow(number, BLOCKS)


def _tokens(row: dict) -> Tokens:
    sizes, places, words = (
        unpack(row[name], kind) for name, kind in (("sizes", np.int64), ("places", np.int32), ("words", np.uint64))
    )
    word = np.insert(places, np.cumsum(sizes), len(words))
    ends = np.cumsum(sizes + 1)
    before = np.r_[-1, word[:-1]]
    before[ends[:-1]] = -1
    words = np.r_[words, END]
    mixed = np.r_[words, START][before] * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(29))) + words[word]
    mixed *= np.uint64(0x94D049BB133111EB)
    pairs, pair = np.unique(mixed ^ (mixed >> np.uint64(32)), return_inverse=True)
    return Tokens(np.repeat(np.arange(len(sizes)), sizes + 1), word, before, pair, words, pairs)


def _dealt(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in order of bucket and value, and where each bucket ends."""
    bucket = hashes % np.uint64(buckets)
    order = np.lexsort((hashes, bucket))
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))


def _counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """Corpus counts of the words (``size`` 1) and word pairs (2) of every block, in order of bucket and hash."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                (row,) = batch.slice(k, 1).to_pylist()
                tokens = _tokens(row)
                train = unpack(row["train"], np.int64)[tokens.document]
                for size, hashes, place in ((1, tokens.words, tokens.word), (2, tokens.pairs, tokens.pair)):
                    count = np.bincount(place, train, len(hashes)).astype(np.uint32)
                    order, ends = _dealt(hashes, buckets)
                    some = np.flatnonzero(np.diff(ends))
                    spans = [order[ends[b] : ends[b + 1]] for b in some]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(some), row["block"])),
                            pa.array([row["deleted"]] * len(some), pa.bool_()),
                            pa.array(np.full(len(some), size, np.int32)),
                            pa.array(some.astype(np.int32)),
                            pa.array([pack(hashes[span]) for span in spans], pa.binary()),
                            pa.array([pack(count[span]) for span in spans], pa.binary()),
                        ],
                        ["block", "deleted", "size", "bucket", "hashes", "counts"],
                    )

    def add(group: pa.Table) -> pa.Table:
        hashes = [unpack(data, np.uint64) for data in group.column("hashes").to_pylist()]
        counts = np.concatenate([unpack(data, np.uint32) for data in group.column("counts").to_pylist()])
        ends = np.cumsum([len(x) for x in hashes])[:-1]
        distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
        deleted = np.repeat(group.column("deleted").to_numpy(), [len(x) for x in hashes])
        total = np.bincount(place, counts, len(distinct)).astype(np.int64)
        taken = np.bincount(place, counts * deleted, len(distinct)).astype(np.int64)
        known = np.zeros(len(hashes), np.int64)
        known[0] = np.count_nonzero(total)
        return pa.table(
            {
                "block": group.column("block"),
                "deleted": group.column("deleted"),
                "size": group.column("size"),
                "bucket": group.column("bucket"),
                "total": pa.array([pack(x) for x in np.split(total[place], ends)], pa.binary()),
                "taken": pa.array([pack(x) for x in np.split(taken[place], ends)], pa.binary()),
                "known": pa.array(known),
            }
        )

    sent = blocks.mapInArrow(
        send, "block long, deleted boolean, size int, bucket int, hashes binary, counts binary"
    )
    return sent.groupBy("size", "bucket").applyInArrow(
        add, "block long, deleted boolean, size int, bucket int, total binary, taken binary, known long"
    )


def _returned(tokens: Tokens, counts: pa.Table, column: str, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The corpus counts of a block's words and pairs, in the order of ``tokens``."""
    found = []
    for size, hashes in ((1, tokens.words), (2, tokens.pairs)):
        own = counts.filter(pa.compute.equal(counts.column("size"), size)).sort_by("bucket")
        order, _ = _dealt(hashes, buckets)
        result = np.zeros(len(hashes), np.int64)
        result[order] = np.concatenate([unpack(data, np.int64) for data in own.column(column).to_pylist()])
        found.append(result)
    return found[0], found[1]


def _estimates(
    tokens: Tokens, words: np.ndarray, pairs: np.ndarray, corpus: Corpus
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token, the class of its context and its estimates by the word before and by itself."""
    context = np.r_[words, corpus.documents][tokens.before]
    kind = np.frexp(context.astype(np.float64))[1]  # bits of the count
    return kind, pairs[tokens.pair] / np.maximum(context, 1), words[tokens.word] / max(corpus.tokens, 1)


def learn_weights(cells: np.ndarray, words: int, rounds: int = 100) -> np.ndarray:
    """Weights of the three estimates for each class of contexts.

    ``cells`` has rows of class, estimate by the word before, estimate by the
    word itself, and number of tokens.
    """
    weights = np.full((CLASSES, 3), 1 / 3)
    kind, count = cells[:, 0].astype(int), cells[:, 3]
    each = np.c_[cells[:, 1:3], np.full(len(cells), 1 / (words + 1))]
    for _ in range(rounds):
        part = weights[kind] * each
        part *= (count / part.sum(1))[:, None]
        total = np.full((CLASSES, 3), 1e-3)  # keeps every weight above zero
        np.add.at(total, kind, part)
        weights = total / total.sum(1, keepdims=True)
    return weights


def score(documents: DataFrame) -> DataFrame:
    """Log10 probability of every text under the model, and under smoothed word counts alone.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Words are told apart by white space, in lower case; each text ends
    with one more token.
    """
    rows = texts(documents).withColumn("train", (~held_out(F.col("doc_id"), HELD_OUT)).cast("int"))
    teaches = (F.col("train") == 1) & (F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(DELETED)), F.lit(1)) == 0)
    blocks = stored(_blocks(rows.where(~teaches), False).union(_blocks(rows.where(teaches), True)), "lm_blocks")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for deleted, train, size in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                use, tokens = unpack(train, np.int64), unpack(size, np.int64) + 1
                found.append((deleted, use.sum(), (use * tokens).sum(), tokens.sum()))
            columns = [pa.array(np.array(x)) for x in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["deleted", "documents", "tokens", "all_tokens"])

    totals = {
        row.deleted: row
        for row in blocks.select("deleted", "train", "sizes")
        .mapInArrow(sizes, "deleted boolean, documents long, tokens long, all_tokens long")
        .groupBy("deleted")
        .agg(*(F.sum(name).alias(name) for name in ("documents", "tokens", "all_tokens")))
        .collect()
    }
    buckets = 1 + sum(row.all_tokens for row in totals.values()) // BUCKET_TOKENS
    counts = stored(_counts(blocks, buckets), "lm_counts")
    words = counts.where("size = 1").agg(F.sum("known")).first()[0] or 0
    corpus = Corpus(sum(row.documents for row in totals.values()), sum(row.tokens for row in totals.values()), words)
    rest = Corpus(totals[False].documents, totals[False].tokens, words) if False in totals else Corpus(0, 0, words)

    def cells(block: pa.Table, counts: pa.Table) -> pa.Table:
        tokens = _tokens(block.to_pylist()[0])
        (w, p), (dw, dp) = (_returned(tokens, counts, name, buckets) for name in ("total", "taken"))
        kind, by_pair, by_word = _estimates(tokens, w - dw, p - dp, rest)
        with np.errstate(divide="ignore"):
            steps = [np.maximum(np.round(STEPS * np.log2(x)), -999).astype(np.int64) for x in (by_pair, by_word)]
        cell, count = np.unique(np.stack([kind, *steps]), axis=1, return_counts=True)
        return pa.table([*map(pa.array, cell.astype(np.int64)), pa.array(count)], ["kind", "by_pair", "by_word", "n"])

    def of_blocks(deleted_only: bool) -> tuple[DataFrame, DataFrame]:
        return tuple(table.where("deleted") if deleted_only else table for table in (blocks, counts))

    taught, known = of_blocks(True)
    learned = (
        taught.groupBy("block")
        .cogroup(known.groupBy("block"))
        .applyInArrow(cells, "kind long, by_pair long, by_word long, n long")
        .groupBy("kind", "by_pair", "by_word")
        .agg(F.sum("n"))
        .toPandas()  # one row per class and step of both probabilities, however large the corpus
        .to_numpy(np.float64)
        .reshape(-1, 4)
    )
    learned[:, 1:3] = np.where(learned[:, 1:3] == -999, 0, 2 ** (learned[:, 1:3] / STEPS))
    weights = learn_weights(learned, words)

    def total(block: pa.Table, counts: pa.Table) -> pa.Table:
        (row,) = block.to_pylist()
        tokens = _tokens(row)
        w, p = _returned(tokens, counts, "total", buckets)
        kind, by_pair, by_word = _estimates(tokens, w, p, corpus)
        mix = weights[kind]
        chance = mix[:, 0] * by_pair + mix[:, 1] * by_word + mix[:, 2] / (corpus.words + 1)
        base = (w[tokens.word] + SMOOTHING) / (corpus.tokens + SMOOTHING * (corpus.words + 1))
        documents = len(row["doc_ids"])
        per_document = [
            np.bincount(tokens.document, values, documents)
            for values in (np.ones(len(base)), w[tokens.word] > 0, np.log10(base), np.log10(chance))
        ]
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "held_out": pa.array(unpack(row["train"], np.int64) == 0),
                "n_tokens": pa.array(per_document[0].astype(np.int64)),
                "n_known": pa.array(per_document[1].astype(np.int64)),
                "train_tokens": pa.array(np.full(documents, corpus.tokens, np.int64)),
                "base_score": pa.array(per_document[2]),
                "score": pa.array(per_document[3]),
            }
        )

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(total, SCORES)
