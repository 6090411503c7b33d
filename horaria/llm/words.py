"""Helpers for Arrow tasks that work on words and their hashes.

A word is a run of bytes other than ASCII white space, which is what ``bytes.split``
gives. Hashes of words are kept between batches in a bounded table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash


class Remembered(dict):
    """A dictionary that computes missing values and starts anew at ``limit`` entries."""

    def __init__(self, function: Callable, limit: int = 400_000):
        super().__init__()
        self._function = function
        self._limit = limit

    def __missing__(self, key):
        value = self._function(key)
        if len(self) >= self._limit:
            self.clear()
        self[key] = value
        return value


_hash_of = Remembered(xxhash.xxh64_intdigest)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The strings of an Arrow column as UTF-8, nulls as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def chunks(batches: Iterable[pa.RecordBatch], text: str, limit: int) -> Iterator[tuple[pa.Table, list[bytes]]]:
    """Rows in groups of about ``limit`` bytes of text, whole documents each, with their texts."""
    rows: list[pa.RecordBatch] = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        start = 0
        for at, value in enumerate(as_bytes(batch.column(text))):
            texts.append(value)
            size += len(value) + 16
            if size >= limit:
                rows.append(batch.slice(start, at + 1 - start))
                yield pa.Table.from_batches(rows), texts
                rows, texts, size, start = [], [], 0, at + 1
        if start < batch.num_rows:
            rows.append(batch.slice(start))
    if rows:
        yield pa.Table.from_batches(rows), texts


def hash_words(lists: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each list begins among them (with the end)."""
    starts = np.zeros(len(lists) + 1, np.int64)
    np.cumsum([len(words) for words in lists], out=starts[1:])
    flat = map(_hash_of.__getitem__, chain.from_iterable(lists))
    return np.fromiter(flat, np.uint64, count=int(starts[-1])), starts


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def runs(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours begin in an ordered array."""
    if not len(ordered):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
