"""The tree of shared beginnings against a direct version over all prefixes."""

import hashlib
import random

import pytest

from geocurate.llm.prefix_tree import shared_turns, with_end_digests


def direct_tree(conversations):
    """Rows of every node from {conv_id: [(role, text)]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        childless = [o for o in below if not any(len(x) == len(o) + 1 and x[: len(o)] == o for x in below)]
        ended = sorted(i for i in ids if len(conversations[i]) == len(node))
        rows.append(
            (
                min(ids),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(ids),
                sum(len(o) == len(node) + 1 for o in below),
                len(childless),
                sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o),
                hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=lambda r: (r[1], r[0]))


def made_up_conversations():
    """Invented chat turns with many shared beginnings; some conversations have no turns."""
    rng = random.Random(3)
    turns = [("user", "hé"), ("user", ""), ("assistant", "hello there"), ("", "x"), ("user", "hello there")]
    found = {i * 7 % 501: [rng.choice(turns) for _ in range(rng.randrange(6))] for i in range(150)}
    return found | {600: [turns[0]] * 40, 601: [turns[0]] * 40, 602: [turns[0]] * 39, 603: []}


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]


@pytest.mark.parametrize("shard_turns", [25, 100_000])
def test_tree_equals_a_direct_one(spark, shard_turns):
    conversations = made_up_conversations()
    rows = [(c, n, role or None, text or None, 0) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([(c, n or None, *rest) for c, n, *rest in rows], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = shared_turns(turns, ids, shard_turns)
    found = with_end_digests(nodes, ends).select(COLUMNS).collect()
    assert sorted(map(tuple, found), key=lambda r: (r[1], r[0])) == direct_tree(conversations)
    assert {(r["ends"], r["depth"]) for r in ends.collect()} == {(c, len(t)) for c, t in conversations.items()}


def test_no_conversations(spark):
    nodes, ends = shared_turns(spark.createDataFrame([(None, 1, "user", "x")], "conv_id long, turn int, role string, text string"))
    assert with_end_digests(nodes, ends).isEmpty()
