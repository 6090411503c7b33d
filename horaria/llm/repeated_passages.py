"""Removal of passages that an earlier document already has, by Rabin-Karp hashes.

Every window of a fixed number of words gets a rolling hash. Spark deals the hashes out to buckets,
finds for each the smallest document key, and hands the windows that repeat back to the
later documents, where overlapping windows merge into maximal intervals.

A window's bucket follows from the smallest hash among the short runs of words in it. So equal windows meet, and most
neighbours share a bucket and come back as one row.

A task first combines its own documents: of equal windows only that of the smallest key is sent to
the window's bucket, and the others are known to repeat. So a passage that a third of all
documents share reaches its bucket once for each chunk of text, not once for each document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.llm.words import as_bytes, chunks, hash_words, mixed, runs

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
CHUNK_BYTES = 4_000_000
BUCKET_CHARS = 15_000_000
RUN_WORDS = 4  # short enough to lie in several windows, long enough to be rare
LONGEST = 250  # neighbours in one row
WORD = re.compile(rb"[^\x20\x09-\x0D]+")

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(n, base, np.uint64)
        steps[:1] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rolling hashes of all windows of ``width`` neighbours, in one pass over the word hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(BASE, len(hashes)), out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * _power(INVERSE, n))


def _lowest_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` words, the smallest hash of the runs of ``RUN_WORDS`` words in it."""
    run = min(RUN_WORDS, width)
    lowest, span, wanted = window_hashes(hashes, run), 1, width - run + 1
    while span < wanted:
        step = min(span, wanted - span)
        lowest, span = np.minimum(lowest[:-step], lowest[step:]), span + step
    return lowest


def _packed(bucket: int, known: bool, keys: np.ndarray, hashes: np.ndarray, near: np.ndarray) -> tuple:
    """One row with the hashes of several documents; ``keys`` are ordered. Neighbours have the same ``near``."""
    begins = runs(keys)
    counts = np.diff(np.append(begins, len(keys))).astype(np.int32)
    parts = np.union1d(np.union1d(begins, runs(near)), np.arange(0, len(keys), LONGEST))
    parts = np.diff(np.append(parts, len(keys))).astype(np.uint8)
    return bucket, known, keys[begins].tobytes(), counts.tobytes(), parts.tobytes(), hashes.tobytes()


def _send(width: int, buckets: int) -> Callable:
    """Hashes of all windows, packed by bucket."""
    schema = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), ("keys", pa.binary()),
                        ("counts", pa.binary()), ("parts", pa.binary()), ("hashes", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, (rows, texts) in enumerate(chunks(batches, "text", CHUNK_BYTES)):
            keys = rows.column("key").to_numpy()
            order = np.argsort(keys, kind="stable")
            hashes, starts = hash_words([texts[i].split() for i in order])
            windows, near = window_hashes(hashes, width), _lowest_runs(hashes, width)
            lengths = np.diff(starts)
            keys = np.repeat(keys[order], lengths)[:len(windows)]
            # A window that runs over the end of its document isn't one.
            whole = np.arange(len(windows)) + width <= np.repeat(starts[1:], lengths)[:len(windows)]
            windows, keys, near = windows[whole], keys[whole], near[whole]
            # Keys ascend, so the first of equal windows has the smallest.
            order = np.argsort(windows, kind="stable")
            first = order[runs(windows[order])]
            lowest = np.empty_like(keys)
            lowest[order] = np.repeat(keys[first], np.diff(np.append(runs(windows[order]), len(order))))
            chosen = np.zeros(len(keys), bool)
            chosen[first] = True
            out = []
            for known, mask in ((False, chosen), (True, keys > lowest)):
                some, own = windows[mask], keys[mask]
                # What is known to repeat goes anywhere, by document.
                by = mixed(own.view(np.uint64) + np.uint64(turn)) if known else near[mask]
                to = by >> np.uint64(20)
                to = (to % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
                order = np.argsort(to, kind="stable")
                to, some, own, by = to[order], some[order], own[order], by[order]
                edges = runs(to)
                for a, b in zip(edges, np.append(edges[1:], len(to))):
                    out.append(_packed(int(to[a]), known, own[a:b], some[a:b], by[a:b]))
            for at in range(0, len(out), 16):
                columns = [pa.array(x, field.type) for x, field in zip(zip(*out[at:at + 16]), schema)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return run


def _find(table: pa.Table) -> pa.Table:
    """The hashes of windows that a smaller key has too, one row for each run of neighbours in a document."""
    names = {"keys": np.int64, "counts": np.int32, "parts": np.uint8, "hashes": np.uint64}
    keys, counts, parts, hashes = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in names.items())
    keys, parts = np.repeat(keys, counts), np.repeat(np.arange(len(parts)), parts)
    sizes = [len(x) // 8 for x in table.column("hashes").to_pylist()]
    repeated = np.repeat(table.column("known").to_numpy(), sizes)
    sent = np.flatnonzero(~repeated)
    order = sent[np.argsort(hashes[sent])]
    begins = runs(hashes[order])
    if len(begins):
        lowest = np.repeat(np.minimum.reduceat(keys[order], begins), np.diff(np.append(begins, len(order))))
        repeated[order] = keys[order] > lowest
    keys, parts, hashes = keys[repeated], parts[repeated], hashes[repeated]
    begins = runs(parts)
    ends = np.append(begins[1:], len(parts))
    return pa.table({"key": keys[begins], "repeated": pa.array([hashes[a:b].tobytes() for a, b in zip(begins, ends)],
                                                               pa.binary())})


def repeated_windows(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """``of`` (the key) and ``repeated`` (packed hashes) of documents with windows that a smaller key has."""
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    sent = rows.mapInArrow(_send(width, chars // BUCKET_CHARS + 1),
                           "bucket int, known boolean, keys binary, counts binary, parts binary, hashes binary")
    found = sent.groupBy("bucket").applyInArrow(_find, "key long, repeated binary")
    return found.groupBy(F.col("key").alias("of")).agg(F.collect_list("repeated").alias("repeated"))


def covered(words: list[bytes], repeated: list[bytes] | None, width: int) -> np.ndarray:
    """Which words lie in a window whose hash is among ``repeated``."""
    marks = np.zeros(len(words) + 1, np.int64)
    if repeated:
        windows = window_hashes(hash_words([words])[0], width)
        found = np.flatnonzero(np.isin(windows, np.frombuffer(b"".join(repeated), np.uint64)))
        np.add.at(marks, found, 1)
        np.subtract.at(marks, found + width, 1)
    return np.cumsum(marks[:-1]) > 0


def _joined(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Each row as a struct ``doc`` with its ``text`` and the hashes that repeat."""
    found = repeated_windows(docs, key, text, width)
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"))
    return rows.join(found, F.col("doc")[key].cast("long") == F.col("of"), "left").select("doc", "repeated")


def removal_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 13) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words, joined by a space).

    A word is removed if a window of ``width`` words covers it that also starts in a document with a
    smaller key; windows are judged on the input. Null texts count as empty. Rows with a null key lose
    nothing and cause no removal; rows with equal keys don't remove each other's words.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, repeated in zip(as_bytes(batch.column("text")), batch.column("repeated").to_pylist()):
                words = body.split()
                drop = covered(words, repeated, width)
                kept = [word for word, gone in zip(words, drop.tolist()) if not gone] if drop.any() else words
                out.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.string()))]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("key"), *columns],
                                                 ["key", "n_words", "n_removed", "kept_sha256"])

    rows = _joined(docs.select(key, text), key, text, width)
    kind = docs.schema[key].dataType.simpleString()
    rows = rows.select(F.col("doc")[key].alias("key"), F.col("doc")[text].alias("text"), "repeated")
    return rows.mapInArrow(run, f"key {kind}, n_words long, n_removed long, kept_sha256 string") \
               .withColumnRenamed("key", key)


def _cut(body: bytes, repeated: list[bytes], width: int) -> bytes:
    """The text without its repeated passages; white space between the words that stay is kept."""
    spans = [match.span() for match in WORD.finditer(body)]
    drop = covered([body[a:b] for a, b in spans], repeated, width)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], drop, [False])).astype(np.int8))).tolist()
    at, kept = 0, []
    for first, end in zip(edges[::2], edges[1::2]):
        kept.append(body[at:spans[first][0]])
        at = spans[end][0] if end < len(spans) else len(body)
    return b"".join([*kept, body[at:]])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: str = "n_chars",
                    width: int = 13) -> DataFrame:
    """The documents with repeated passages cut out of their texts; rows and other columns stay.

    Texts without repeats are unchanged. A column named ``length``, if there is one, is set to the new
    number of characters where a text changed. A document of which nothing is left stays, empty.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [body if not body or not repeated else _cut(body, repeated, width) for body, repeated in
                     zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("repeated").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc", "text"])

    rows = _joined(docs, key, text, width)
    rest = [name for name in docs.columns if name != text]
    rows = rows.select(F.struct(*[F.col("doc")[name].alias(f"c{at}") for at, name in enumerate(rest)]).alias("doc"),
                       F.col("doc")[text].alias("text"), "repeated")
    out = rows.mapInArrow(run, rows.select("doc", "text").schema)
    value = {name: F.col("doc")[f"c{at}"] for at, name in enumerate(rest)} | {text: F.col("text")}
    if length in rest:
        value[length] = F.when(F.col("text").isNull(), value[length]).otherwise(F.length("text")) \
                         .cast(docs.schema[length].dataType)
    return out.select(*[value[name].alias(name) for name in docs.columns])
