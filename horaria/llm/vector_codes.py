"""Compression of vectors to short codes, exact in whole numbers.

Components become integers, and each vector is cut into parts. Each part position has a codebook of a few
entries, and a vector's code names the nearest entry for each of its parts.

Distances are taken between Walsh-Hadamard transforms, which only add and subtract. They keep squared distances
up to a factor, the padded length of a part, and gather most of a difference in the first coefficients by sequency
(the number of sign changes). So squared differences are summed in that order, and an entry is out once its
sum is above the whole distance of another one.

Learning sends the sums and counts of each task to the driver as one total for each entry, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.llm.tables import saved
from horaria.llm.words import runs

LARGEST = 2.0 ** 50  # larger components would not fit 64 bits as integers
BLOCK = 2048  # vectors compared together, so that their sums stay in the processor's cache


def transform(parts: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, padded with zeros to a power of two; coefficients by sequency, then rows."""
    width = 1 << max(0, parts.shape[1] - 1).bit_length()
    found = np.zeros((width, len(parts)), parts.dtype)
    found[:parts.shape[1]] = parts.T
    signs = np.ones((1, 1), np.int8)
    half = 1
    while half < width:
        pairs = found.reshape(-1, 2, half, len(parts))
        found = np.stack([pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1).reshape(width, len(parts))
        signs = np.block([[signs, signs], [signs, -signs]])
        half *= 2
    return found[np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))]


def _closest(x: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each column of ``x`` the index of the nearest column of ``known``, the lowest of several, and the squared distance."""
    width, n = x.shape
    so_far = np.zeros((known.shape[1], n), x.dtype)
    for at in range(width):
        apart = known[at][:, None] - x[at]
        apart *= apart
        so_far += apart
        if at + 1 in (width // 4, width // 2):
            likely = known[:, so_far.argmin(axis=0)] - x
            left = so_far <= (likely * likely).sum(axis=0)
            if 4 * np.count_nonzero(left) <= left.size:
                break
    else:
        chosen = so_far.argmin(axis=0)
        return chosen, so_far[chosen, np.arange(n)]
    # Few entries are left for each vector: from here on only those are followed.
    row, entry = np.nonzero(left.T)
    rest = known[at + 1:, entry] - x[at + 1:, row]
    whole = so_far[entry, row] + (rest * rest).sum(axis=0)
    begins = runs(row)
    least = np.minimum.reduceat(whole, begins)
    ties = np.flatnonzero(whole == np.repeat(least, np.diff(np.append(begins, len(row)))))
    first = ties[runs(row[ties])]
    return entry[first], whole[first]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the index of the nearest entry, the lowest of several, and its squared distance."""
    peak = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    width = 1 << max(0, parts.shape[1] - 1).bit_length()
    if 4 * width ** 3 * peak ** 2 >= 2 ** 63:
        parts, entries = parts.astype(object), entries.astype(object)  # Python's integers have no limit
    known = transform(entries)
    found = [_closest(transform(parts[at:at + BLOCK]), known) for at in range(0, len(parts), BLOCK)]
    return np.concatenate([chosen for chosen, _ in found]), np.concatenate([error for _, error in found]) // width


@dataclass(frozen=True)
class Codebooks:
    """``entries[part][entry]`` has integer components."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """SHA-256 of all components as decimal text, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def parts(self, column: pa.Array) -> np.ndarray:
        """The vectors of an Arrow list column as integers: part position, vector, component."""
        count, _, width = self.entries.shape
        starts = np.asarray(column.offsets)
        vectors = np.asarray(column.values)[starts[0]:starts[-1]].astype(np.float64)
        if len(vectors) < len(column) * count * width:
            filled = np.zeros((len(column), count * width))
            filled[np.arange(count * width) < np.diff(starts)[:, None]] = vectors
            vectors = filled
        whole = np.floor(vectors * self.scale).astype(np.int64)
        return whole.reshape(len(column), count, width).transpose(1, 0, 2)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has a number in every component, written once for the passes that follow."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return saved(vectors.where(fits), "usable-vectors")


def _totals(vectors: DataFrame, books: Codebooks, vector: str) -> dict[tuple[int, int, int], tuple[int, int]]:
    """Count and sum of what is nearest to each entry, by part, entry and component."""
    count, size, width = books.entries.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros((count, size), np.int64)
        sums = np.zeros((count, size, width), object)
        for batch in batches:
            for part, rows in enumerate(books.parts(batch.column(0))):
                chosen = nearest(rows, books.entries[part])[0]
                for entry in np.unique(chosen).tolist():
                    own = rows[chosen == entry]
                    exact = np.int64 if int(np.abs(own).max()) * len(own) < 2 ** 62 else object
                    times[part, entry] += len(own)
                    sums[part, entry] += own.astype(exact).sum(axis=0).astype(object)
        part, entry = np.nonzero(times)
        places = [np.repeat(part, width), np.repeat(entry, width), np.tile(np.arange(width), len(part))]
        yield pa.RecordBatch.from_arrays([*map(pa.array, places), pa.array(np.repeat(times[part, entry], width)),
                                          pa.array(map(str, sums[part, entry].ravel().tolist()), pa.string())],
                                         ["part", "entry", "at", "n", "total"])

    found = vectors.select(vector).mapInArrow(run, "part long, entry long, at long, n long, total string")
    totals = found.groupBy("part", "entry", "at").agg(F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)")))
    return {(part, entry, at): (n, int(total)) for part, entry, at, n, total in totals.collect()}


def learn(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16,
          rounds: int = 6, scale: int = 4096) -> Codebooks:
    """Codebooks of ``usable`` vectors.

    They begin as the parts of the ``entries`` vectors with the smallest keys. In each round every entry moves to the
    mean, rounded down, of the parts nearest to it; one without parts stays. Fewer vectors give fewer entries.
    Vectors shorter than the longest, or than a multiple of ``parts``, count as filled up with zeros.
    """
    width = -(-(vectors.agg(F.max(F.size(vector))).first()[0] or 0) // parts)
    first = vectors.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).select(vector).toArrow()
    books = Codebooks(np.zeros((parts, 0, width), np.int64), scale)
    if width and first.num_rows:
        books = Codebooks(books.parts(first.column(0).combine_chunks()), scale)
        for _ in range(rounds):
            moved = books.entries.copy()
            for place, (n, total) in _totals(vectors, books, vector).items():
                moved[place] = total // n
            books = Codebooks(moved, scale)
    return books


def encode(vectors: DataFrame, books: Codebooks, key: str = "vec_id", vector: str = "embedding",
           label: str = "label") -> DataFrame:
    """``key``, ``label``, ``code`` (two hex digits for each part) and ``error`` of ``usable`` vectors.

    ``error`` is the squared distance between the vector and its entries, null if too large for a long. Repeated
    rows are coded each. Without a component, vectors have an empty code and no error.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = np.zeros((batch.num_rows, 0), np.uint8), np.zeros(batch.num_rows, object)
            if books.entries.size and batch.num_rows:
                found = [nearest(rows, known) for rows, known in zip(books.parts(batch.column(2)), books.entries)]
                codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
                errors = sum(error.astype(object) for _, error in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                 pa.array([error if error < 2 ** 63 else None for error in errors.tolist()], pa.int64())],
                ["key", "label", "code", "error"])

    kinds = [vectors.schema[name].dataType.simpleString() for name in (key, label)]
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    return rows.mapInArrow(run, f"key {kinds[0]}, label {kinds[1]}, code string, error long") \
               .withColumnsRenamed({"key": key, "label": label})
