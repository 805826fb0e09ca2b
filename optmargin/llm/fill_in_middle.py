"""Fill-in-the-middle training texts: a prefix and a suffix are shown, the middle is to be written.

A text is cut in three at random places between its tokens, which follow from
``doc_id`` alone. The parts travel as pieces of a bounded number of tokens, keyed
by their row and their place in the output. One exchange brings a row's pieces
together, sorted, so tasks go through texts piece by piece without ever joining
them. Sorted again by their place in the original, the same pieces give the text back.

Forms of output: ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix,
middle, each part after its mark; ``plain`` is the text as it was. Texts that
are empty or hold a mark are plain, so the output can always be taken apart.

Defined results: a null text is an empty one; a null ``doc_id`` is drawn for like
an empty number; rows that repeat are each transformed, alike; an empty table
gives an empty table; columns beside ``doc_id`` and ``text`` are left out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optmargin.llm.tables import texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = re.compile("(<[PSM]>)")
ORIGINAL_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
TRANSFORMED = 90  # percent of the texts
SUFFIX_FIRST = 20  # percent of the transformed ones
PIECE_TOKENS = 1 << 14
BATCH_CHARS = 1 << 22

ABOUT = "row long, doc_id long, n long, form string, prefix_chars long, middle_chars long"
PIECES = f"{ABOUT}, place long, piece string"
RESTORED = f"{ABOUT}, part int, place long, piece string, output_sha256 string"
DIGESTS = f"{ABOUT}, output_sha256 string, restored_sha256 string"


def token_starts(text: str) -> np.ndarray:
    """Where tokens begin, in code points: runs of the letters A-Z and a-z, and each other character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) | 32
    letter = (points >= ord("a")) & (points <= ord("z"))
    inside = letter[1:] & letter[:-1]
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(points)), bool), ~inside]))


def _draws(doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]


def _parts(doc_id: int | None, text: str) -> tuple[tuple, list[tuple[str, int, int]], np.ndarray]:
    """What is known of the output, its parts in order (mark, first and last token), and where tokens end."""
    starts = token_starts(text)
    n = len(starts)
    edges = np.append(starts, len(text))
    first, second, transform, order = _draws(doc_id)
    if not text or MARK.search(text) or transform % 100 >= TRANSFORMED:
        return (n, "plain", None, None), [("", 0, n)], edges
    low, high = sorted((first % (n + 1), second % (n + 1)))
    prefix, middle, suffix = (PREFIX, 0, low), (MIDDLE, low, high), (SUFFIX, high, n)
    form, parts = ("spm", [suffix, prefix, middle]) if order % 100 < SUFFIX_FIRST else ("psm", [prefix, suffix, middle])
    return (n, form, int(edges[low]), int(edges[high] - edges[low])), parts, edges


def _batched(rows: Iterable[tuple], schema: pa.Schema, piece: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; ``piece`` is the column with the text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[piece] or "")
        if size >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of sorted batches one by one, texts being read a few at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 256).columns))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pieces() -> Iterator[tuple]:
        for row, doc_id, text in _rows(batches):
            about, parts, edges = _parts(doc_id, text)
            place = 0
            for mark, first, last in parts:
                for start in range(first, max(last, first + 1), PIECE_TOKENS):
                    piece = text[edges[start] : edges[min(last, start + PIECE_TOKENS)]]
                    yield (row, doc_id, *about, place, mark + piece if start == first else piece)
                    place += 1

    return _batched(pieces(), _schema(PIECES), -1)


def transformed(documents: DataFrame) -> DataFrame:
    """The output of every document as pieces, each row's in order of ``place`` within one partition."""
    rows = texts(documents).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(_cut, PIECES).repartition("row").sortWithinPartitions("row", "place")


def _take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the parts of each output by its marks; digest the output on the way."""

    def pieces() -> Iterator[tuple]:
        about, digest, part, place = None, None, 0, 0
        for *now, _, piece in _rows(batches):
            if about is None or now[0] != about[0]:
                if about:
                    yield (*about, 3, 0, "", digest.hexdigest())
                about, digest, part, place = now, hashlib.sha256(), 0, 0
            digest.update(piece.encode())
            for found in [piece] if now[3] == "plain" else MARK.split(piece):
                if now[3] != "plain" and found in ORIGINAL_ORDER:
                    part = ORIGINAL_ORDER[found]
                elif found:
                    yield (*now, part, place, found, None)
                    place += 1
        if about:
            yield (*about, 3, 0, "", digest.hexdigest())

    return _batched(pieces(), _schema(RESTORED), -2)


def restored(outputs: DataFrame) -> DataFrame:
    """The original texts, rebuilt from outputs and their form, as pieces in order of ``part`` and ``place``.

    ``outputs`` is sorted as :func:`transformed` returns it. A row's last piece, of
    part 3, is empty and has the SHA-256 of its output.
    """
    return outputs.mapInArrow(_take_apart, RESTORED).sortWithinPartitions("row", "part", "place")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def texts() -> Iterator[tuple]:
        digest = hashlib.sha256()
        for *about, part, _, piece, output in _rows(batches):
            digest.update(piece.encode())
            if part == 3:
                yield (*about, output, digest.hexdigest())
                digest = hashlib.sha256()

    return _batched(texts(), _schema(DIGESTS), -1)


def digests(documents: DataFrame) -> DataFrame:
    """Per document the form and SHA-256 of its output, and that of the text rebuilt from it."""
    return restored(transformed(documents)).mapInArrow(_digest, DIGESTS).drop("row")


def assembled(outputs: DataFrame) -> DataFrame:
    """Whole outputs, one row per document, for writers that need a text in one field."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def whole() -> Iterator[tuple]:
            about, held = None, []
            for *now, _, piece in _rows(batches):
                if about and now[0] != about[0]:
                    yield (*about, "".join(held))
                    held = []
                about = now
                held.append(piece)
            if about:
                yield (*about, "".join(held))

        return _batched(whole(), _schema(f"{ABOUT}, text string"), -1)

    return outputs.mapInArrow(join, f"{ABOUT}, text string").drop("row")
