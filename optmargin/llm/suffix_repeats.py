"""Removing long strings that occur more than once, to the byte, by suffix order.

A window is any ``min_bytes`` bytes of a text. Windows that are equal share their
least short string (by hash), so windows are dealt by that string: neighbours that
share it travel together as one piece of text. Equal pieces count as one with its
number of places. Where pieces with a common string differ, as at the ends of a
copied passage, or where one repeats itself, their suffixes are sorted. In suffix order, the nearest entries with
an earlier position in the corpus, before and after each suffix, hold its longest
earlier match. A match of at least ``min_bytes`` is a repeat.

A string that very many different pieces share is too much for one task. Their
windows are dealt anew by a longer string, in the end by the whole window, until no
group is large. Nothing is capped or left out.

Defined results: matches never cross documents, but repeats within one count; a
null text is an empty one; texts shorter than ``min_bytes`` stay whole; rows that
repeat are copies of each other, and where first occurrences stay, so do all rows
with the ``doc_id`` and text of the first; a null ``doc_id`` comes before all others; an
empty table gives an empty table; columns beside ``doc_id`` and ``text`` are left out. Pieces are compared by 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optmargin.llm.tables import stored

SHORTEST = 128  # bytes of the strings that windows are first dealt by
MOST = 2048  # different pieces that are compared in one task
RUN = 2048  # windows in a piece
BLOCK_BYTES = 1 << 20

# A text is a document or, where windows are dealt anew, a part of one that begins at ``base``.
TEXT = ["doc_id", "text_hash", "base"]
PIECES = "doc_id long, text_hash long, base long, key long, piece binary, start long, windows long, within boolean"
TEXTS = "key long, piece binary, crowded boolean, doc_id long, text_hash long, start long, windows long, data binary"
RANGES = "doc_id long, text_hash long, first long, after long"
SPANS = "array<struct<first: long, after: long>>"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def string_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each position, put together from strings of half the length."""
    half = _mixed(data.astype(np.uint64) + np.uint64(width))
    found, covered, span = None, 0, 1
    while True:
        if width & span:
            if found is None:
                found = half
            else:
                size = len(data) - covered - span + 1
                found = _mixed(found[:size] * np.uint64(0x9E3779B97F4A7C15) + half[covered : covered + size])
            covered += span
        if covered == width:
            return found
        half = _mixed(half[:-span] * np.uint64(0xC2B2AE3D27D4EB4F) + half[span:])
        span *= 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each position."""
    size, span = len(values) - width + 1, 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:size], values[width - span : width - span + size])


def cut(texts: list[bytes], min_bytes: int, width: int) -> tuple[np.ndarray, ...]:
    """Pieces of the texts: number of the text, key, first window and number of windows of each.

    The last column says whether a piece has its shared string more than once, and so may repeat itself.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(x) for x in texts])
    begins = ends - [len(x) for x in texts]
    if len(data) < min_bytes:
        return (*(np.zeros(0, np.int64),) * 4, np.zeros(0, bool))
    hashes, places = string_hashes(data, width), min_bytes - width + 1
    keys = _least(hashes, places)
    after = np.maximum(ends - min_bytes + 1, begins)  # the end of each text's windows
    edges = np.unique(np.concatenate([np.flatnonzero(keys[1:] != keys[:-1]) + 1, begins, after]))
    edges = edges[edges < len(keys)]
    sizes = np.diff(np.append(edges, len(keys)))
    parts = -(-sizes // RUN)
    if (parts > 1).any():
        inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        edges = np.repeat(edges, parts) + inner * RUN
        sizes = np.diff(np.append(edges, len(keys)))
    text = np.searchsorted(ends, edges, side="right")
    inside = edges < after[text]
    text, edges, sizes = text[inside], edges[inside], sizes[inside]
    own = keys[edges]
    return text, own.view(np.int64), edges - begins[text], sizes, _several(hashes, keys, places, own, edges, edges + sizes + places - 1)


def _several(hashes: np.ndarray, keys: np.ndarray, places: int, own: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Whether each hash in ``own`` stands more than once from ``first`` to ``after``."""
    # Only strings that are the least of some window can be meant: the highest key of all windows around is theirs.
    edge = np.full(places - 1, ~np.uint64(0))
    chosen = np.flatnonzero(hashes == ~_least(np.concatenate([edge, ~keys, edge]), places))
    place, end = np.searchsorted(chosen, first), np.searchsorted(chosen, after)
    count, going = np.zeros(len(own), np.int64), np.arange(len(own))
    while len(going := going[(place[going] < end[going]) & (count[going] < 2)]):
        count[going] += hashes[chosen[place[going]]] == own[going]
        place[going] += 1
    return count > 1


def earlier_matches(order: np.ndarray, position: np.ndarray, same: np.ndarray) -> np.ndarray:
    """For each suffix, an earlier position that starts with the same window, or -1.

    ``order`` is the suffix order, ``position`` tells which suffix comes first in the
    corpus, and suffixes of one window have one number in ``same``.
    """
    found = np.full(len(order), -1)
    for turned in (order, order[::-1]):
        placed = position[turned]
        # The nearest entry before each with an earlier position: larger ones on the way are jumped over.
        smaller = np.arange(-1, len(turned) - 1)
        going = np.arange(1, len(turned))
        while len(going):
            going = going[(smaller[going] >= 0) & (placed[smaller[going]] > placed[going])]
            smaller[going] = smaller[smaller[going]]
        rows = np.flatnonzero(smaller >= 0)
        before = turned[smaller[rows]]
        match = same[before] == same[turned[rows]]
        found[turned[rows[match]]] = before[match]
    return found


def repeats(pieces: list[tuple], min_bytes: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Which windows of each piece have an earlier match, and which a later one, among all pieces.

    Pieces are ``doc_id, text_hash, start, windows, data``; their order in the corpus is that of the first three.
    """
    data = np.frombuffer(b"".join(x[-1] for x in pieces) + bytes(8), np.uint8)
    size = len(data) - 8
    rank = np.zeros(size, np.uint64)
    for k in range(8):
        rank = (rank << np.uint64(8)) | data[k : k + size]
    span = min(8, min_bytes)
    rank >>= np.uint64(8 * (8 - span))
    rank = np.unique(rank, return_inverse=True)[1]
    while span < min_bytes:
        step = min(span, min_bytes - span)
        later = np.zeros(size, np.int64)
        later[: max(size - step, 0)] = rank[step:]
        rank = np.unique((rank << 32) | later, return_inverse=True)[1]
        span += step
    lengths = np.array([len(x[-1]) for x in pieces])
    windows = np.array([x[3] for x in pieces])
    begins = np.cumsum(lengths) - lengths
    turn = sorted(range(len(pieces)), key=lambda k: (pieces[k][0] is not None, pieces[k][0] or 0, *pieces[k][1:3]))
    base = np.zeros(len(pieces), np.int64)
    base[turn] = np.cumsum(windows[turn]) - windows[turn]
    first = np.cumsum(windows) - windows
    inner = np.arange(windows.sum()) - np.repeat(first, windows)
    same = rank[np.repeat(begins, windows) + inner]
    matched = earlier_matches(np.argsort(same, kind="stable"), np.repeat(base, windows) + inner, same)
    later = np.zeros(len(same), bool)
    later[matched[matched >= 0]] = True
    return [(matched[a : a + n] >= 0, later[a : a + n]) for a, n in zip(first, windows)]


def _cutter(min_bytes: int, width: int):
    """Cuts texts into pieces."""

    def block(held: list[tuple]) -> pa.RecordBatch:
        text, keys, starts, windows, within = cut([x[3] for x in held], min_bytes, width)
        pieces = [
            xxhash.xxh3_128_digest(held[t][3][a : a + n + min_bytes - 1])
            for t, a, n in zip(text.tolist(), starts.tolist(), windows.tolist())
        ]
        doc_ids, hashes, bases = (pa.array([x[k] for x in held], pa.int64()).take(pa.array(text)) for k in range(3))
        return pa.RecordBatch.from_arrays(
            [doc_ids, hashes, bases, pa.array(keys, pa.int64()), pa.array(pieces, pa.binary()),
             pa.array(bases.to_numpy() + starts, pa.int64()), pa.array(windows, pa.int64()), pa.array(within)],
            [column.split()[0] for column in PIECES.split(", ")],
        )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for k in range(batch.num_rows):
                row = tuple(column[k].as_py() for column in batch.columns)
                if len(row[3]) >= min_bytes:
                    held.append(row)
                    size += len(row[3])
                if size >= BLOCK_BYTES:
                    yield block(held)
                    held, size = [], 0
        if held:
            yield block(held)

    return pieces


def _reader(min_bytes: int):
    """Reads pieces from the texts that they were cut from."""
    names = [column.split()[0] for column in TEXTS.split(", ")]
    kinds = [pa.int64(), pa.binary(), pa.bool_(), *[pa.int64()] * 4, pa.binary()]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                doc_id, text_hash, base, data, own = (column[k].as_py() for column in batch.columns)
                keys, hashes, crowded, starts, windows = zip(*(x.values() for x in own))
                cuts = [data[a - base : a - base + n + min_bytes - 1] for a, n in zip(starts, windows)]
                rows = [keys, hashes, crowded, [doc_id] * len(own), [text_hash] * len(own), starts, windows, cuts]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(rows, kinds)], names)

    return pieces


def _comparer(min_bytes: int, keep_first: bool):
    """Finds the repeated windows among the pieces of each key; rows are sorted by key and piece."""

    def block(held: list[tuple]) -> pa.RecordBatch:
        rows, firsts, afters = [], [], []
        for k, (earlier, later) in enumerate(repeats([x[3:] for x in held], min_bytes)):
            marked = earlier if keep_first else earlier | later
            edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))) + held[k][5]
            rows += [k] * (len(edges) // 2)
            firsts += edges[::2].tolist()
            afters += edges[1::2].tolist()
        own = ([held[k][c] for k in rows] for c in (3, 4))
        return pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (*own, firsts, afters)], ["doc_id", "text_hash", "first", "after"]
        )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for k in range(batch.num_rows):
                row = tuple(column[k].as_py() for column in batch.columns)
                if held and row[:2] == held[-1][:2]:  # a row of the table that repeats
                    continue
                if size >= BLOCK_BYTES and row[0] != held[-1][0]:
                    yield block(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[-1])
        if held:
            yield block(held)

    return compared


def _beside(texts: DataFrame, found: DataFrame, how: str, *columns: str) -> DataFrame:
    """Texts with all that was found in them, as an array ``found``."""
    keys = [c for c in TEXT if c in found.columns]
    own = found.groupBy(*(F.col(c).alias(f"own_{c}") for c in keys)).agg(F.collect_list(F.struct(*columns)).alias("found"))
    same = [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in keys]
    return texts.join(own, reduce(lambda a, b: a & b, same), how).select(*texts.columns, "found")


def _widths(min_bytes: int) -> Iterator[int]:
    """Lengths of the shared strings: what is missing to the whole window is halved each time."""
    width = min(SHORTEST, min_bytes)
    while width < min_bytes:
        yield width
        width += -(-(min_bytes - width) // 2)
    yield min_bytes


def repeated_windows(texts: DataFrame, min_bytes: int, keep_first: bool) -> DataFrame:
    """Ranges of windows to remove: ``doc_id, text_hash, first, after``. ``texts`` has ``doc_id, text_hash, base, data``."""
    found = []
    for level, width in enumerate(_widths(min_bytes)):
        pieces = stored(texts.mapInArrow(_cutter(min_bytes, width), PIECES), f"pieces_{level}")
        different = stored(
            pieces.groupBy("key", "piece", "windows", "within").agg(
                F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash", "start", "base")).alias("place")
            ),
            f"different_pieces_{level}",
        )
        # Every place of a piece with copies, or every one but the first.
        copied = different.where("copies > 1").select("key", "piece", "place")
        again = pieces.join(copied, ["key", "piece"])
        if keep_first:
            again = again.where(~F.struct("doc_id", "text_hash", "start", "base").eqNullSafe(F.col("place")))
        found.append(again.select("doc_id", "text_hash", F.col("start").alias("first"), (F.col("start") + F.col("windows")).alias("after")))
        groups = different.groupBy("key").agg(F.count("*").alias("size"), F.max("within").alias("repeating"))
        crowded = F.lit(False) if width == min_bytes else F.col("size") > MOST
        groups = stored(
            groups.where("size > 1 or repeating").select("key", crowded.alias("crowded")), f"piece_groups_{level}"
        )
        wanted = different.join(groups, "key").select("place.*", "key", "piece", "crowded", "windows")
        read = _beside(texts, wanted, "inner", "key", "piece", "crowded", "start", "windows").mapInArrow(_reader(min_bytes), TEXTS)
        more = not groups.where("crowded").isEmpty()
        if more:
            read = stored(read, f"piece_texts_{level}")
        found.append(
            read.where("not crowded").repartition("key").sortWithinPartitions("key", "piece")
            .mapInArrow(_comparer(min_bytes, keep_first), RANGES)
        )
        if not more:
            break
        texts = read.where("crowded").select("doc_id", "text_hash", F.col("start").alias("base"), "data")
    return reduce(DataFrame.unionByName, found)


def _remover(min_bytes: int):
    """Takes ranges of windows out of texts."""
    span = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts, spans = [], []
                for k in range(part.num_rows):
                    data, own = part.column(1)[k].as_py(), []
                    for place in sorted(part.column(2)[k].as_py() or [], key=lambda x: x["first"]):
                        after = place["after"] + min_bytes - 1
                        if own and place["first"] <= own[-1]["after"]:
                            own[-1]["after"] = max(own[-1]["after"], after)
                        else:
                            own.append({"first": place["first"], "after": after})
                    edges = [0, *(x for one in own for x in (one["first"], one["after"])), len(data)]
                    texts.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])) if own else data)
                    spans.append(own)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.binary()), pa.array(spans, span)], ["doc_id", "kept", "removed"]
                )

    return kept


def without_repeats(documents: DataFrame, min_bytes: int = 400, keep_first: bool = True) -> DataFrame:
    """Every document without the bytes of repeated windows: ``doc_id, kept, removed``.

    ``kept`` is what is left, in UTF-8; a cut may fall within a character. ``removed``
    has the spans of bytes taken out. The first occurrence in order of ``doc_id`` and
    position stays, or none with ``keep_first=False``.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("data")
    ).select("doc_id", F.xxhash64("data").alias("text_hash"), F.lit(0).cast("long").alias("base"), "data")
    ranges = repeated_windows(rows, min_bytes, keep_first)
    return _beside(rows.drop("base"), ranges, "left", "first", "after").select("doc_id", "data", "found").mapInArrow(
        _remover(min_bytes), f"doc_id long, kept binary, removed {SPANS}"
    )
