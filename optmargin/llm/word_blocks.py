"""Blocks of documents that share a vocabulary of their own.

A block holds some megabytes of text as numbers: each word is the place it has
in the block's vocabulary. Steps that need something for every word of a corpus
(its token ids, its count) then move each distinct word of a block once,
instead of every occurrence. A very common word costs one row per block, so no
key grows with the number of its occurrences.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_CHARS = 16_000_000  # text of one block; bounds the memory of a task
SLICE_CHARS = 2_000_000  # text that is held as separate Python strings at a time
INDEX = pa.Codec("zstd", compression_level=3)


class Vocabulary:
    """Words of one block, in order of first appearance, and each document's words as places in it."""

    def __init__(self) -> None:
        self.parts: list[pa.DictionaryArray] = []
        self.sizes: list[int] = []
        self.chars = 0

    def add(self, documents: list[list]) -> None:
        flat = [word for words in documents for word in words]
        self.sizes += map(len, documents)
        if flat:
            self.parts.append(pa.array(flat).dictionary_encode())

    def add_texts(self, texts: Iterable[str], split: Callable[[str], list]) -> None:
        """Split texts into words and add them, some at a time."""
        some, chars = [], 0
        for text in texts:
            some.append(split(text))
            chars += len(text)
            if chars >= SLICE_CHARS:
                self.add(some)
                self.chars += chars
                some, chars = [], 0
        self.add(some)
        self.chars += chars

    def finish(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and the place of every word of the block's documents."""
        if not self.parts:
            return pa.array([], pa.string()), np.zeros(0, np.int32)
        chunks = pa.chunked_array(self.parts).unify_dictionaries().chunks
        places = np.concatenate([chunk.indices.to_numpy(zero_copy_only=False) for chunk in chunks])
        return chunks[-1].dictionary, places.astype(np.int32, copy=False)


def blocks_of(
    batches: Iterator[pa.RecordBatch], split: Callable[[str], list]
) -> Iterator[tuple[pa.Table, Vocabulary]]:
    """Group a task's documents into blocks: their rows without the text, and their vocabulary."""
    rows: list[pa.RecordBatch] = []
    words = Vocabulary()
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = batch.column(at)
        others = batch.select([name for name in batch.schema.names if name != "text"])
        start = 0
        while start < len(texts):
            end, chars = start, words.chars
            while end < len(texts) and chars < BLOCK_CHARS:
                chars += len(texts[end].as_buffer())
                end += 1
            words.add_texts((text.as_py() for text in texts[start:end]), split)
            rows.append(others.slice(start, end - start))
            start = end
            if chars >= BLOCK_CHARS:
                yield pa.Table.from_batches(rows), words
                rows, words = [], Vocabulary()
    if rows:
        yield pa.Table.from_batches(rows), words


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, headed by their raw length."""
    raw = np.ascontiguousarray(numbers)
    # Bytes of equal weight lie together: the high ones are nearly all zero.
    planes = raw.view(np.uint8).reshape(-1, raw.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + INDEX.compress(planes, asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The numbers that :func:`pack` made into ``data``."""
    size = int.from_bytes(data[:8], "little")
    width = np.dtype(kind).itemsize
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(INDEX.decompress(data[8:], size), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def pack_words(words: list[str]) -> bytes:
    """Words as compressed bytes."""
    raw = json.dumps(words, ensure_ascii=False, separators=(",", ":")).encode()
    return len(raw).to_bytes(8, "little") + INDEX.compress(raw, asbytes=True)


def unpack_words(data: bytes) -> list[str]:
    """The words that :func:`pack_words` made into ``data``."""
    return json.loads(INDEX.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True))
