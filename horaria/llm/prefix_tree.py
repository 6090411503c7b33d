"""The tree of shared beginnings of conversations, and how many words it saves.

Every sequence of first turns that some conversation has is a node; the conversations that begin with it are its members.
Turns are hashed before the shuffle, so only digests and word counts travel. Each conversation is then cut into blocks of
a fixed number of turns, and a block's digest covers everything up to its end. Conversations are grouped by these
digests first. Where a beginning goes on in one way only, the turns of that block have the block's own members; only
where several blocks follow one beginning are the turns inside them told apart, once for each distinct block.

What a node saves below it comes from sums over its members: a conversation owns the nodes of which it is the smallest
member, which are the last ones on its path, and its words before those are told by others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.llm.tables import saved
from horaria.llm.words import as_bytes

BLOCK = 4
ROWS_AT_ONCE = 4000
PIECE_BYTES = 1_000_000
ROOT = xxhash.xxh3_128_digest(b"")
NO_IDS = hashlib.sha256(b"").hexdigest()

_STEP = pa.struct([("node", pa.binary()), ("words", pa.int64()), ("before", pa.int64())])
_BLOCKS = pa.schema([("conv", pa.int64()), ("start", pa.int64()), ("parent", pa.binary()), ("block", pa.binary()),
                     ("steps", pa.list_(_STEP)), ("last", pa.bool_())])
_BLOCKS_SQL = ("conv long, start long, parent binary, block binary, "
               "steps array<struct<node: binary, words: long, before: long>>, last boolean")


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest and number of words of each turn."""
    for batch in batches:
        turns = list(zip(as_bytes(batch.column("role")), as_bytes(batch.column("text"))))
        digests = [xxhash.xxh3_128_digest(b"%d:%b%b" % (len(role), role, text)) for role, text in turns]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv"), batch.column("turn"), pa.array(digests, pa.binary()),
             pa.array([len(text.split()) for _, text in turns], pa.int64())], ["conv", "turn", "digest", "words"])


def _in_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each conversation, whose turns come in order."""
    out: list[tuple] = []
    conv, steps, start, parent, node, before = None, [], 0, ROOT, ROOT, 0
    for batch in batches:
        for own, digest, words in zip(*(batch.column(name).to_pylist() for name in ("conv", "digest", "words"))):
            if own != conv:
                if steps:
                    out.append((conv, start, parent, node, steps, True))
                conv, steps, start, parent, node, before = own, [], 0, ROOT, ROOT, 0
            elif len(steps) == BLOCK:
                out.append((conv, start, parent, node, steps, False))
                steps, start, parent = [], start + BLOCK, node
            node = xxhash.xxh3_128_digest(node + digest)
            steps.append({"node": node, "words": words, "before": before})
            before += words
            if len(out) >= ROWS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), _BLOCKS.types)], schema=_BLOCKS)
                out = []
    if steps:
        out.append((conv, start, parent, node, steps, True))
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), _BLOCKS.types)], schema=_BLOCKS)


def blocks_of(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The blocks of every conversation, and for each one more that holds the root."""
    hashed = turns.where("conv is not null").mapInArrow(_hashed, "conv long, turn long, digest binary, words long")
    cut = hashed.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "digest").mapInArrow(
        _in_blocks, _BLOCKS_SQL)
    cut = saved(cut, "conversation-blocks")
    with_turns = cut.where("last").select("conv", F.lit(True).alias("has_turns"))
    root = F.array(F.struct(F.lit(ROOT).alias("node"), F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("before")))
    tops = conversations.where("conv is not null").distinct().join(with_turns, "conv", "left").select(
        "conv", F.lit(-1).cast("long").alias("start"), F.lit(b"").alias("parent"), F.lit(ROOT).alias("block"), root.alias("steps"),
        F.col("has_turns").isNull().alias("last"))
    return cut.union(saved(tops, "conversation-roots"))


def _by_node(blocks: DataFrame, *totals) -> DataFrame:
    """Turns of distinct blocks as nodes: those of a block that is ``alone`` as they are, others added up."""
    steps = blocks.select("*", F.posexplode("steps").alias("at", "step")).select(
        "*", F.col("step.node").alias("node"), F.struct(
            F.when(F.col("at") == 0, F.col("parent")).otherwise(F.try_element_at("steps", F.col("at")).node).alias("parent"),
            (F.col("start") + F.col("at") + 1).alias("depth"), "step.words", "step.before").alias("place"))
    names = ["n", "first", "leaves"]
    return steps.where("alone").select("node", "place", *names).union(
        steps.where("not alone").groupBy("node").agg(F.first("place").alias("place"), *totals).select("node", "place", *names))


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ordered ids of each node as text, in pieces of bounded size."""
    node, first, ids, size = None, None, [], 0
    for batch in batches:
        out = []
        for own, conv in zip(batch.column("node").to_pylist(), batch.column("conv").to_pylist()):
            if own != node or size >= PIECE_BYTES:
                if ids:
                    out.append((node, first, ",".join(ids)))
                node, first, ids, size = own, conv, [], 0
            ids.append(str(conv))
            size += len(ids[-1]) + 1
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["node", "first", "ids"])
    if ids:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (node, first, ",".join(ids))], ["node", "first", "ids"])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the ordered pieces of each node."""
    node, state = None, hashlib.sha256()
    for batch in batches:
        out = []
        for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if own == node:
                state.update(b",")
            else:
                if node is not None:
                    out.append((node, state.hexdigest()))
                node, state = own, hashlib.sha256()
            state.update(ids.encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


def _ends(blocks: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in order, joined by commas.

    The ids of a node become long pieces wherever they lie; only these come together in one task, which reads them as a stream.
    """
    ends = blocks.where("last").select(F.col("block").alias("node"), "conv")
    pieces = ends.repartitionByRange("node", "conv").sortWithinPartitions("node", "conv").mapInArrow(
        _joined_ids, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row for each node of the tree, from the root, which has no turn.

    ``conv_id`` (smallest member), ``depth`` (turns), ``parent_conv_id`` (the parent's smallest member, null at the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes from here down), ``saved_tokens`` (for all nodes from
    here down, the words of the last turn times the members but one) and ``ends_sha256`` (digest of the ids of the
    conversations that end here, in order, joined by commas).

    Turns are ordered by ``turn``, nulls first; equal ones by their digest. A null role or text counts as empty. Rows without
    a conversation id are left out. ``conversations`` may name more conversations, which then have no turns. Without
    any conversation there is no node.
    """
    turns = turns.select(F.col(conv).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"),
                         F.col(role).alias("role"), F.col(text).alias("text"))
    members = turns.select("conv")
    if conversations is not None:
        members = members.union(conversations.select(F.col(conv).cast("long")))
    blocks = blocks_of(turns, members)

    distinct = saved(blocks.groupBy("parent", "block").agg(
        F.count("*").alias("n"), F.min("conv").alias("first"), F.first("start").alias("start"), F.first("steps").alias("steps")),
        "distinct-blocks")
    ways = distinct.groupBy("parent").agg((F.count("*") == 1).alias("alone"))
    distinct = saved(distinct.join(ways, "parent"), "placed-blocks")
    nodes = saved(_by_node(distinct.withColumn("leaves", F.lit(0)), F.sum("n").alias("n"), F.min("first").alias("first"),
                           F.lit(0).alias("leaves")).select("node", "place.*", "n", "first"), "prefixes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "prefixes-with-children")

    # What others tell of each conversation: its words before the first node that it owns, or all of them.
    owners = nodes.groupBy(F.col("first").alias("conv")).agg(
        F.min("before").alias("told"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    final = F.element_at("steps", -1)
    every = blocks.where("last").select("conv", (final.before + final.words).alias("all"))
    told = saved(every.join(owners, "conv", "left").select(
        "conv", F.coalesce("told", "all").alias("told"), F.coalesce("leaf", F.lit(0)).alias("leaf")), "told-words")
    sums = blocks.select("conv", "block").join(told, "conv").groupBy("block").agg(
        F.sum("told").alias("n"), F.min(F.struct("conv", "told")).alias("first"), F.sum("leaf").alias("leaves"))
    below = _by_node(distinct.drop("n", "first").join(sums, "block"), F.sum("n").alias("n"), F.min("first").alias("first"),
                     F.sum("leaves").alias("leaves"))
    below = below.select("node", F.col("leaves").alias("n_leaves"), (F.col("n") - F.col("first.told")).alias("told"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"))
    return nodes.join(below, "node").join(parents, "parent", "left").join(_ends(blocks), "node", "left").select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", F.col("n").alias("n_convs"), "n_children", "n_leaves",
        (F.col("told") - (F.col("n") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
