"""Near-duplicate documents by SimHash fingerprints that meet at anchor points.

A covering code is a set of words, here called anchors, such that every 64-bit
word lies within a fixed distance of one of them, the covering radius. The code
is made of three perfect codes side by side: two Golay codes of length 23
(radius 3) and a Hamming code of length 15 (radius 1); the last three bits may
have any value.

Two fingerprints that differ in at most ``d`` bits have a word midway between
them, at most ``d / 2`` bits from each. That word has an anchor within the
covering radius, so both fingerprints lie within the radius plus half of ``d``
of the same anchor. Each fingerprint is copied to all anchors that near (16 on
average for ``d = 2``), which shares the threshold between the two, and only
fingerprints at the same anchor are compared. No pair within ``d`` is lost.

Defined results: a null or empty text has the fingerprint zero and is linked
like any other; rows that repeat are fingerprinted each; null ``doc_id``s take
part, but do not name a component unless it has no other document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optmargin.llm.components import components
from optmargin.llm.tables import stored, texts, tidy

SEED = 42
HASHES = 65_536  # shingles whose bits are counted at a time
FEW = 1_000  # fingerprints at an anchor up to which all pairs are compared
MIDWAY_WORDS = 10_000_000  # words between fingerprints that are held at a time
# Length, generator polynomial and covering radius of each part of the code.
PARTS = ((23, 0b101011100011, 3), (23, 0b101011100011, 3), (15, 0b10011, 1))


def fingerprint(text: str, words_per_shingle: int) -> int:
    """Majority of each bit over the XXH64 hashes of a text's word shingles."""
    import xxhash

    words = text.encode().lower().split()  # bytes split at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    last = ends[words_per_shingle - 1 :] if len(words) > words_per_shingle else ends[-1:]
    first = (ends - sizes)[: len(last)]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(last), HASHES):
        spans = zip(first[k : k + HASHES].tolist(), last[k : k + HASHES].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big")


def fingerprints(documents: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint``, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), words_per_shingle) for text in batch.column(1)]
            column = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["doc_id", "fingerprint"])

    return texts(documents).mapInArrow(tidy(run), "doc_id long, fingerprint long")


def _syndrome(words: np.ndarray, length: int, generator: int) -> np.ndarray:
    """Remainders of binary polynomials by the code's generator: zero for code words."""
    degree = generator.bit_length() - 1
    rest = words.copy()
    for bit in range(length - 1, degree - 1, -1):
        rest ^= ((rest >> bit) & 1) * (generator << (bit - degree))
    return rest


@lru_cache(maxsize=8)
def _differences(length: int, generator: int, radius: int, beyond: int) -> tuple[np.ndarray, np.ndarray]:
    """By syndrome, the differences between a word and the code words ``beyond`` bits outside the radius.

    With ``beyond`` zero, those within the radius. Returns the differences in
    order of syndrome, and where each syndrome's begin.
    """
    weights = range(radius + 1) if beyond == 0 else [radius + beyond]
    words = np.array([sum(1 << k for k in bits) for w in weights for bits in combinations(range(length), w)], np.int64)
    syndromes = _syndrome(words, length, generator)
    order = np.argsort(syndromes, kind="stable")
    starts = np.searchsorted(syndromes[order], np.arange((1 << (generator.bit_length() - 1)) + 1))
    return words[order], starts


def anchors(prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors at most ``reach`` bits outside the covering radius: index of the fingerprint, anchor."""
    owners, found = [], []
    for beyond in product(range(reach + 1), repeat=len(PARTS)):
        if sum(beyond) > reach:
            continue
        owner, anchor, at = np.arange(len(prints)), np.zeros(len(prints), np.int64), 0
        for (length, generator, radius), outside in zip(PARTS, beyond, strict=True):
            part = (prints[owner] >> at) & ((1 << length) - 1)
            differences, starts = _differences(length, generator, radius, outside)
            syndromes = _syndrome(part, length, generator)
            counts = starts[syndromes + 1] - starts[syndromes]
            ends = np.cumsum(counts)
            inner = np.arange(counts.sum()) + np.repeat(starts[syndromes] - (ends - counts), counts)
            codeword = np.repeat(part, counts) ^ differences[inner]
            owner, anchor = np.repeat(owner, counts), (np.repeat(anchor, counts) << length) | codeword
            at += length
        owners.append(owner)
        found.append(anchor)
    return np.concatenate(owners), np.concatenate(found)


def _joined(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``count`` items reaches over the links between ``a`` and ``b``."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _near(prints: np.ndarray, groups: np.ndarray, distance: int) -> np.ndarray:
    """Of fingerprints sorted by group, the index of one that each is linked to within its group."""
    a, b = [], []
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    row = np.flatnonzero(np.repeat(sizes <= FEW, sizes))
    for step in range(1, FEW):
        row = row[row + step < len(groups)]
        row = row[groups[row + step] == groups[row]]
        if not len(row):
            break
        close = row[np.bitwise_count((prints[row] ^ prints[row + step]).view(np.uint64)) <= distance]
        a.append(close)
        b.append(close + step)
    masks = [sum(1 << k for k in bits) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)]
    for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW], strict=True):
        # Many fingerprints: those that reach the same word in half the distance are linked.
        own = prints[start : start + size].view(np.uint64)
        parts = np.uint64(1 + size * len(masks) // MIDWAY_WORDS)
        for part in range(int(parts)):
            words, owners = [], []
            for mask in np.array(masks, np.uint64):
                midway = own ^ mask
                here = np.flatnonzero(midway % parts == part)
                words.append(midway[here])
                owners.append(here)
            order = np.argsort(np.concatenate(words), kind="stable")
            word, owner = np.concatenate(words)[order], np.concatenate(owners)[order]
            same = word[1:] == word[:-1]
            a.append(start + owner[:-1][same])
            b.append(start + owner[1:][same])
    return _joined(len(prints), np.concatenate([*a, [0]]).astype(int), np.concatenate([*b, [0]]).astype(int))


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that join all fingerprints reachable over steps of at most ``distance`` bits: ``a, b``.

    Each anchor gives at most one link per fingerprint, not all pairs.
    """
    if distance not in (0, 2, 4):
        raise ValueError("the distance must be 0, 2 or 4: two fingerprints share it evenly")

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            owner, anchor = anchors(own, distance // 2)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(own[owner])], ["anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, own = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            groups = np.concatenate([groups, batch.column(0).to_numpy()])
            own = np.concatenate([own, batch.column(1).to_numpy()])
            end = np.searchsorted(groups, groups[-1])  # the last anchor may go on in the next batch
            yield star(groups[:end], own[:end])
            groups, own = groups[end:], own[end:]
        yield star(groups, own)

    def star(groups: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        root = _near(own, groups, distance) if len(own) else np.zeros(0, int)
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[root[linked]])], ["a", "b"])

    return (
        prints.select("fingerprint")
        .distinct()
        .mapInArrow(tidy(copy), "anchor long, fingerprint long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(tidy(compare), "a long, b long")
    )


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, distance: int = 2) -> DataFrame:
    """Every document with its fingerprint and the smallest ``doc_id`` of its group.

    Returns ``doc_id, fingerprint, component_id``, the fingerprint as 16 hex digits.
    """
    prints = stored(fingerprints(documents, words_per_shingle), "fingerprints")
    roots = components(links(prints, distance)).toDF("fingerprint", "root")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(roots, "fingerprint", "left")
    groups = groups.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    first = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(first, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
