"""The prefix tree against brute force on made-up conversations."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa

from horaria.llm import prefix_tree


def brute_force(conversations):
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[conversations[conv][:depth]].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].split()) if path else 0
    return {(own[0], len(path)): (
        members[path[:-1]][0] if path else None, len(own), children[path], leaves[path], saved[path], hashlib.sha256(
            ",".join(str(conv) for conv in own if len(conversations[conv]) == len(path)).encode()).hexdigest())
        for path, own in members.items()}


def found(turns, conversations=None):
    rows = prefix_tree.prefix_tree(turns, conversations).collect()
    nodes = {(row.conv_id, row.depth): tuple(row)[2:] for row in rows}
    assert len(nodes) == len(rows)
    return nodes


def test_tree_equals_brute_force(spark):
    """Conversations of few different turns, so that many part inside a block, at its end, or not at all."""
    rng = random.Random(11)
    conversations = {conv: tuple((rng.choice(["user", ""]), rng.choice(["hello", "how are you", ""]))
                                 for _ in range(rng.choice([0, 1, 3, 4, 5, 8, 11]))) for conv in range(-3, 150)}
    for conv in range(200, 230):
        conversations[conv] = conversations[5] + (("user", "one more"),) * 9
    rows = [(conv, at, role or None, text or None, 1) for conv, turns in conversations.items()
            for at, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int")
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    assert found(turns, ids) == brute_force(conversations)


def test_ids_that_fill_several_pieces(monkeypatch):
    monkeypatch.setattr(prefix_tree, "PIECE_BYTES", 50)
    ids = {b"a": range(300), b"b": range(7, 9), b"c": range(1000, 1100)}
    rows = [(node, conv) for node, own in ids.items() for conv in own]
    batches = [pa.table({"node": [x for x, _ in some], "conv": [x for _, x in some]}).to_batches()[0]
               for some in (rows[:123], rows[123:])]
    pieces = list(prefix_tree._joined_ids(batches))
    assert sum(piece.num_rows for piece in pieces) > 20
    digests = {row["node"]: row["ends_sha256"] for batch in prefix_tree._digests(pieces) for row in batch.to_pylist()}
    assert digests == {node: hashlib.sha256(",".join(map(str, own)).encode()).hexdigest() for node, own in ids.items()}


def test_no_conversation_and_no_turn(spark):
    turns = spark.createDataFrame([(None, 0, "user", "hi")], "conv_id long, turn int, role string, text string")
    assert found(turns) == {}
    assert found(turns, spark.range(2).withColumnRenamed("id", "conv_id")) == brute_force({0: (), 1: ()})
