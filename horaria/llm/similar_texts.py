"""Near-duplicate documents by the Jaccard similarity of their word shingles, found with MinHash.

Each text is a set of hashed shingles. Its signature holds, for each of many universal hash functions, the
smallest value in the set; texts that agree in a whole band of minima are candidates. At the given similarity two
sets share no band with a probability of ``(1 - similarity ** ROWS) ** BANDS``, 2.5e-7 for 0.8.

Texts with equal sets are one node. What matters is which nodes hang together, not every pair, so no list of pairs is
made. First each node is compared with the most similar of the nodes that stand for its bands, judged by a few bits of their
signatures. After that, most bands hold a single component and are done. In the others, each node outside the
band's largest component is compared with the whole band where the band's sets lie together, and only links that join two components
are returned. Large bands are divided, so that each pair of their parts meets in one task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horaria.llm.components import components
from horaria.llm.repeated_passages import window_hashes
from horaria.llm.tables import saved
from horaria.llm.words import chunks, hash_words, mixed, runs

ROWS = 6
BANDS = 50
BIT_WORDS = 4  # 64 bits each, one for each of the first minima
CHUNK_BYTES = 2_000_000
AT_ONCE = 1 << 17  # hash values computed together
TASK_BYTES = 4_000_000

_random = np.random.default_rng(20_240_501)
_FACTORS = _random.integers(0, 2**32, BANDS * ROWS, np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, BANDS * ROWS, np.uint32)
_WEIGHTS = _random.integers(0, 2**64, (BANDS, ROWS), np.uint64) | np.uint64(1)


def shingle_set(hashes: np.ndarray, shingle: int) -> np.ndarray:
    """The distinct shingles of a text, given the hashes of its words; fewer words than ``shingle`` are one shingle."""
    return np.unique(window_hashes(hashes, min(shingle, len(hashes)))) if len(hashes) else hashes


def minima(values: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that isn't empty."""
    values = (values >> np.uint64(32)).astype(np.uint32)
    found = np.empty(len(_FACTORS), np.uint32)
    step = max(1, AT_ONCE // len(values))
    for at in range(0, len(found), step):
        block = _FACTORS[at:at + step, None] * values
        block += _SHIFTS[at:at + step, None]
        found[at:at + step] = block.min(axis=1)
    return found


def _sets(texts: list[bytes], shingle: int) -> Iterator[np.ndarray]:
    hashes, starts = hash_words([text.lower().split() for text in texts])
    for a, b in zip(starts, starts[1:]):
        yield shingle_set(hashes[a:b], shingle)


def signatures(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key``, ``n`` (size of the set), ``digest`` of the set, ``bits`` and ``bands`` of the signature.

    The last three are null for a text without words.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "text", CHUNK_BYTES):
            sizes, digests, lowest = [], [], []
            for values in _sets(texts, shingle):
                sizes.append(len(values))
                digests.append(xxhash.xxh3_128_digest(values.tobytes()) if len(values) else None)
                if len(values):
                    lowest.append(minima(values))
            lowest = np.array(lowest, np.uint32).reshape(-1, BANDS, ROWS)
            bands = mixed((lowest * _WEIGHTS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            some = lowest.reshape(len(lowest), -1)[:, :64 * BIT_WORDS] * np.uint32(0x9E3779B1) >> np.uint32(31)
            bits = np.packbits(some.astype(np.uint8), axis=1).view(np.int64)
            filled = np.array(sizes) > 0
            ends = np.concatenate(([0], np.cumsum(filled)))
            lists = [pa.ListArray.from_arrays(pa.array((ends * width).astype(np.int32)), pa.array(values.view(np.int64).ravel()))
                     for width, values in ((BIT_WORDS, bits), (BANDS, bands))]
            yield from pa.table([rows.column("key"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *lists],
                                names=["key", "n", "digest", "bits", "bands"]).to_batches()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")) \
               .mapInArrow(run, f"key {kind}, n long, digest binary, bits array<long>, bands array<long>")


def _full_sets(docs: DataFrame, nodes: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``node`` and ``values`` (its whole set, packed) of ``nodes``, read from the documents again."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "text", CHUNK_BYTES):
            packed = [values.tobytes() for values in _sets(texts, shingle)]
            # Another text can have the same key.
            own = [xxhash.xxh3_128_digest(x) == digest for x, digest in zip(packed, rows.column("digest").to_pylist())]
            yield from pa.table([rows.column("node"), pa.array(packed, pa.binary())], names=["node", "values"]) \
                         .filter(pa.array(own, pa.bool_())).to_batches()

    texts = docs.select(F.col(key).alias("first"), F.col(text).alias("text")).join(nodes, "first")
    found = texts.select("node", "digest", "text").mapInArrow(run, "node long, values binary")
    return found.groupBy("node").agg(F.first("values").alias("values"))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    percent = round(similarity * 100)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist()):
                both = np.concatenate((np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)))
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("values").alias("of_a")), "a") \
                  .join(sets.select(F.col("node").alias("b"), F.col("values").alias("of_b")), "b")
    return joined.select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long")


def _differing(one: str, other: str) -> Column:
    """In how many bits two signatures differ."""
    return sum((F.bit_count(F.col(one)[at].bitwiseXOR(F.col(other)[at])) for at in range(1, BIT_WORDS)),
               F.bit_count(F.col(one)[0].bitwiseXOR(F.col(other)[0])))


def _most_differing(similarity: float) -> int:
    """More bits differ between sets of this similarity once in a hundred million times."""
    bits, share = 64 * BIT_WORDS, (1 - similarity) / 2
    return int(bits * share + 6 * (bits * share * (1 - share)) ** 0.5) + 1


def _nearest(members: DataFrame, most: int) -> DataFrame:
    """For each node, the most similar of the nodes that stand for its bands."""
    chosen = members.groupBy("band").agg(F.min(F.struct(F.xxhash64("node").alias("order"), "node", "bits")).alias("by"))
    met = members.join(chosen, "band").where("node <> by.node").select(
        "node", F.struct(_differing("bits", "by.bits").alias("differing"), F.col("by.node").alias("node")).alias("other"))
    return met.where(F.col("other.differing") <= most).groupBy("node").agg(F.min("other").alias("other")) \
              .select(F.col("node").alias("a"), F.col("other.node").alias("b"))


def joining_links(roots: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all components, named by ``roots``, between which there are any."""
    names, own = np.unique(roots, return_inverse=True)
    parent = list(range(len(names)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    sizes = np.array([len(values) for values in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(distinct), bool)
    found = []
    for one in np.flatnonzero(own != np.bincount(own).argmax()).tolist():
        mine = codes[starts[one]:starts[one + 1]]
        marked[mine] = True
        shared = np.add.reduceat(marked[codes], starts[:-1], dtype=np.int64)
        marked[mine] = False
        for other in np.flatnonzero((100 * shared >= percent * (sizes[one] + sizes - shared)) & (own != own[one])).tolist():
            x, y = root(own[one]), root(own[other])
            if x != y:
                parent[x] = y
                found.append((one, other))
    return found


def _between_components(members: DataFrame, roots: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that join the components of each band, as far as any of its nodes are similar."""
    percent = round(similarity * 100)
    placed = members.select("band", "node", "n").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    bands = saved(placed.groupBy("band").agg((F.sum("n") * 8).alias("size"), (F.min("root") < F.max("root")).alias("mixed"))
                  .where("mixed").select("band", "size", F.ceil(F.col("size") / TASK_BYTES).alias("parts")), "mixed-bands")
    tasks = (bands.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES + 1
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    there = placed.join(bands, "band").select("band", "node", "root", "parts", part.alias("part"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    task = F.when(F.col("parts") == 1, F.pmod("band", F.lit(tasks))).otherwise(
        F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")))

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by("band")
        nodes, roots = table.column("node").to_numpy(), table.column("root").to_numpy()
        begins = runs(table.column("band").to_numpy()).tolist()
        links = []
        for a, b in zip(begins, [*begins[1:], len(nodes)]):
            some = [np.frombuffer(values, np.uint64) for values in table.column("values")[a:b].to_pylist()]
            links += [(nodes[a + x], nodes[a + y]) for x, y in joining_links(roots[a:b], some, percent)]
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return there.select(task.alias("task"), "band", "node", "root").join(sets, "node").groupBy("task").applyInArrow(
        meet, "a long, b long").distinct()


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5,
                   similarity: float = 0.8) -> DataFrame:
    """``key``, ``n_shingles`` and ``component`` of each document.

    ``component`` is the smallest key reachable over links between texts whose sets of shingles have at least the given
    Jaccard similarity, itself included. A-Z are compared in lower case. A text with fewer words than a shingle
    is one shingle. Null texts and texts without words have no shingle and no links. A row with a null key
    makes no links; its component is that of equal texts, or null. Repeated rows stay.
    """
    marked = saved(signatures(docs, key, text, shingle), "signatures")
    nodes = marked.where("n > 0 and key is not null").groupBy("digest").agg(
        F.min("key").alias("first"), F.first("n").alias("n"), F.first("bits").alias("bits"), F.first("bands").alias("bands"))
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    bands = nodes.select("node", "n", "bits", F.explode("bands").alias("band"))
    shared = saved(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "shared-bands")
    members = saved(bands.join(shared, "band"), "band-members")
    candidates = members.select("node").distinct().join(nodes.select("node", "first", "digest"), "node")
    sets = saved(_full_sets(docs, candidates, key, text, shingle), "candidate-sets")

    near = saved(_nearest(members, _most_differing(similarity)), "candidate-pairs")
    links = saved(_confirmed(near, sets, similarity), "similar-pairs")
    more = _between_components(members, saved(components(links), "similar-groups"), sets, similarity)
    roots = saved(components(links.union(more)), "joined-groups")

    rooted = nodes.join(roots, "node", "left").select("digest", "first", F.coalesce("root", "node").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    labels = saved(rooted.join(lowest, "root").select("digest", "component"), "similar-labels")
    return marked.join(labels, "digest", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.coalesce("component", F.when(F.col("n") == 0, F.col("key"))).alias("component"))
