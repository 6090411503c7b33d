"""Near-duplicate documents by SimHash, found with balls that meet in the middle.

Two fingerprints that differ in at most ``2 * half`` bits have a common variant within ``half``
bits of both. So each distinct fingerprint stands for all its variants within ``half`` bits,
and variants that collide link their fingerprints; no pair of documents is ever listed. Variants
with the same leading bits meet in one task: a fingerprint travels there once, with the number of
bits it may still change, and its variants are written out on arrival.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.llm.components import components
from horaria.llm.tables import saved
from horaria.llm.words import as_bytes, runs

BITS = 64
VARIANTS_AT_ONCE = 3_000_000


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of one UTF-8 text, with A-Z in lower case; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(line, seed=42)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(word) + 1 for word in words], out=starts[1:])
    ends = (starts[shingle:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts.tolist(), ends)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``key`` and ``fingerprint`` (long, the 64 bits) of each whole text; null counts as empty.

    Shingles of ``shingle`` words are hashed with XXH64, seed 42, repeats included; a bit is 1 if it
    is set in over half of them. A shorter text is one shingle.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(x, shingle) for x in as_bytes(batch.column(1))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")) \
               .mapInArrow(run, f"key {kind}, fingerprint long")


def _masks(width: int, flips: int) -> np.ndarray:
    """All numbers of ``width`` bits with at most ``flips`` bits set."""
    return np.array([sum(1 << bit for bit in chosen) for n in range(flips + 1)
                     for chosen in combinations(range(width), n)], np.uint64)


def _collisions(values: np.ndarray, left: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Pairs of indices whose variants in the lowest ``width`` bits meet.

    Each value may change ``left`` bits. Where a variant has several sources, each is paired with the
    first. Too many variants for one array are divided by the next bit, as often as needed.
    """
    waiting = [(np.arange(len(values)), left, width)]
    while waiting:
        index, may, bits = waiting.pop()
        if len(index) < 2:
            continue
        sizes = np.array([sum(comb(bits, k) for k in range(n + 1)) for n in range(int(may.max()) + 1)])
        if bits and sizes[may].sum() > VARIANTS_AT_ONCE:
            top = (values[index] >> np.uint64(bits - 1)) & np.uint64(1)
            for side in (0, 1):
                still = may - (top != side)
                waiting.append((index[still >= 0], still[still >= 0], bits - 1))
            continue
        low = np.uint64((1 << bits) - 1)
        variants, owners = [], []
        for n in range(len(sizes)):
            own = index[may == n]
            masks = _masks(bits, n)
            variants.append(((values[own] & low)[:, None] ^ masks[None, :]).ravel())
            owners.append(np.repeat(own, len(masks)))
        variants, owners = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(variants)
        begins = runs(variants[order])
        lengths = np.diff(np.append(begins, len(order)))
        shared = np.repeat(lengths > 1, lengths)
        first = np.repeat(owners[order[begins]], lengths)[shared]
        other = owners[order][shared]
        pairs = np.stack([first, other], axis=1)[first != other]
        yield np.unique(pairs, axis=0)


def _forest(pairs: Iterable[np.ndarray], n: int) -> list[tuple[int, int]]:
    """As many of the pairs as connect the same ``n`` nodes."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for some in pairs:
        for a, b in some.tolist():
            x, y = root(a), root(b)
            if x != y:
                parent[max(x, y)] = min(x, y)
                kept.append((a, b))
    return kept


def links(distinct: DataFrame, distance: int = 4, count: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprint`` values, enough to connect all within ``distance`` bits.

    ``distance`` must be even. The number of leading bits by which variants are dealt out
    grows with the number of fingerprints, so that a task's share stays the same.
    """
    if distance % 2:
        raise ValueError("the distance must be even, so that two balls of half of it meet exactly")
    half = distance // 2
    count = distinct.count() if count is None else count
    ball = sum(comb(BITS, k) for k in range(half + 1))
    lead = min(32, max(4, ceil(log2(max(1, count * ball / VARIANTS_AT_ONCE)))))
    turns = [(int(mask), int(mask).bit_count()) for mask in _masks(lead, half)]
    reach = F.explode(F.array(*[F.struct(F.lit(mask).cast("long").alias("mask"), F.lit(half - n).alias("left"))
                                for mask, n in turns]))
    routed = distinct.select("fingerprint", reach.alias("turn")).select(
        F.shiftrightunsigned("fingerprint", BITS - lead).bitwiseXOR(F.col("turn.mask")).alias("lead"),
        "fingerprint", F.col("turn.left").alias("left"))

    def meet(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        left = table.column("left").to_numpy().astype(np.int64)
        found = np.array(_forest(_collisions(values, left, BITS - lead), len(values)), np.int64).reshape(-1, 2)
        ends = values.view(np.int64)[found]
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    met = routed.groupBy("lead").applyInArrow(meet, "a long, b long")
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component`` of each document.

    ``component`` is the smallest key among the documents reachable over links of at most ``distance``
    differing bits, itself included. Texts without words share fingerprint 0 and link like others. A row
    with a null key keeps its row; its component is that of the others, or null if there are none.
    """
    marked = saved(fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    groups = components(links(distinct, distance))
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component"))
    labels = saved(rooted.join(firsts, "root").select("fingerprint", "component"), "near-duplicate-groups")
    return marked.join(labels, "fingerprint", "left").select(F.col("key").alias(key), "fingerprint", "component")


def one_of_each(docs: DataFrame, text: str = "text", shingle: int = 4, distance: int = 4,
                order: str = "doc_id", stored: bool = False) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``order``, with all its columns.

    Repeated rows are one group, so one of them stays. Rows whose ``order`` is null come last.
    Rows are told apart by their place in a file. So ``docs`` are saved first, unless they are ``stored``: a table of
    Parquet files, read as it is.

    The texts stay where they are: what leaves is noted as one bit of a number for each 64 neighbours in a file, and
    only these numbers are joined.
    """
    docs = docs if stored else saved(docs, "documents", "zstd")
    file, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    # A key that sorts like the wanted order and is different for each row.
    keyed = docs.select(F.struct(F.col(order).isNull().alias("last"), F.col(order).alias("first"),
                                 file.alias("file"), place.alias("place")).alias("key"), F.col(text).alias("text"))
    groups = near_duplicates(keyed, "key", "text", shingle, distance)
    block, bit = F.shiftright("key.place", 6), F.expr("shiftleft(1L, cast(key.place & 63 as int))")
    gone = groups.where(F.col("key") != F.col("component")).groupBy(
        F.col("key.file").alias("of_file"), block.alias("of_block")).agg(F.bit_or(bit).alias("bits"))
    gone = saved(gone, "near-duplicates")
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"), file.alias("file"),
                       place.alias("place"))
    found = rows.join(gone, (F.col("file") == F.col("of_file")) & (F.shiftright("place", 6) == F.col("of_block")), "left")
    return found.where("bits is null or shiftrightunsigned(bits, cast(place & 63 as int)) & 1 = 0").select("doc.*")
