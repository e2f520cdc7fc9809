"""The tree of turns that conversations have in common, from their first turn on.

Conversations are sorted by their turns and cut into shards. Each shard is a ternary search tree of its own.
Only nodes on the path of a shard's first or last conversation can go on in a neighbouring shard; these seams
are merged afterwards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.llm.storage import stored

# Turns in one shard; a single longer conversation is a shard of its own.
SHARD_TURNS = 200_000
_ROOT_KEY = bytes(16)


class TurnTree:
    """A ternary search tree over sequences of turn ids.

    Entry i of each list is for node i; the root is 0. ``lower`` and ``higher`` lead to siblings with a smaller and a
    larger turn id, ``below`` to the children. Parents always come before their children.
    """

    def __init__(self):
        self.lower, self.higher, self.below = [0], [0], [0]
        self.turn, self.parent, self.depth, self.weight = [-1], [-1], [0], [0]
        self.least: list[int | None] = [None]
        self.members, self.children = [0], [0]

    def _new(self, parent: int, turn: int, weight: int) -> int:
        for links in (self.lower, self.higher, self.below, self.members, self.children):
            links.append(0)
        self.turn.append(turn)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.weight.append(weight)
        self.least.append(None)
        self.children[parent] += 1
        return len(self.turn) - 1

    def _child(self, parent: int, turn: int, weight: int) -> int:
        node, links, at = self.below[parent], self.below, parent
        while node and self.turn[node] != turn:
            links = self.lower if turn < self.turn[node] else self.higher
            node, at = links[node], node
        if not node:
            node = links[at] = self._new(parent, turn, weight)
        return node

    def insert(self, turns: list[int], weights: list[int], least: int, members: int) -> int:
        """Adds ``members`` conversations with the same turns, and returns the node where they end."""
        node = 0
        self._count(node, least, members)
        for turn, weight in zip(turns, weights):
            node = self._child(node, turn, weight)
            self._count(node, least, members)
        return node

    def _count(self, node: int, least: int, members: int) -> None:
        self.members[node] += members
        if self.least[node] is None or least < self.least[node]:
            self.least[node] = least


def _median_first(n: int) -> Iterator[int]:
    """The numbers below ``n``, each before those of the halves that it parts."""
    spans = [(0, n)]
    while spans:
        first, end = spans.pop()
        if first < end:
            middle = (first + end) // 2
            yield middle
            spans += [(first, middle), (middle + 1, end)]


def _shard(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard, whose conversations come sorted by turns and id.

    A seam gets a key made of its turns. Its sums count only what lies below it in no seam.
    """
    ids, turns, weights = (rows.column(c).to_pylist() for c in ("conv_id", "turns", "weights"))
    starts = [i for i in range(len(turns)) if i == 0 or turns[i] != turns[i - 1]]
    ends = [*starts[1:], len(turns)]
    tree, end_of = TurnTree(), [0] * len(turns)
    for i in _median_first(len(starts)):
        a, b = starts[i], ends[i]
        end_of[a:b] = [tree.insert(turns[a], weights[a], ids[a], b - a)] * (b - a)

    keys: dict[int, bytes] = {}
    for node in (end_of[0], end_of[-1]):
        path = []
        while node not in keys and node >= 0:
            path.append(node)
            node = tree.parent[node]
        for node in reversed(path):
            above = keys.get(tree.parent[node])
            keys[node] = _ROOT_KEY if above is None else hashlib.blake2b(above + tree.turn[node].to_bytes(8, "big"), digest_size=16).digest()

    n = len(tree.turn)
    leaves, saved, inner_children = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, 0, -1):
        if node not in keys:
            parent = tree.parent[node]
            leaves[node] += tree.children[node] == 0
            saved[node] += (tree.members[node] - 1) * tree.weight[node]
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            inner_children[parent] += 1
    parents = [keys.get(p) for p in tree.parent]
    parent_ids = [None if p < 0 or p in keys else tree.least[p] for p in tree.parent]
    found = [[keys.get(i) for i in range(n)], parents, tree.depth, tree.least, parent_ids, tree.weight, tree.members, inner_children, leaves, saved]
    none = [None] * len(ids)
    end_keys = [keys.get(node) for node in end_of]
    end_ids = [tree.least[node] for node in end_of]
    depths = [tree.depth[node] for node in end_of]
    # Where each conversation ends goes into the same table, marked by its id in ``ends``.
    found = [a + b for a, b in zip(found, [end_keys, none, depths, end_ids, *[none] * 6])] + [[None] * n + ids]
    table = pa.Table.from_arrays([pa.array(c, t) for c, t in zip(found, _SHARD_TYPES.values())], list(_SHARD_TYPES))
    yield from table.to_batches(max_chunksize=50_000)


_SHARD_TYPES = {
    "key": pa.binary(),
    "parent_key": pa.binary(),
    **dict.fromkeys(("depth", "conv_id", "parent_conv_id", "weight", "n_convs", "n_children", "n_leaves", "saved", "ends"), pa.int64()),
}
_SHARD_SCHEMA = ", ".join(f"{name} {'binary' if kind == pa.binary() else 'long'}" for name, kind in _SHARD_TYPES.items())


def _shards() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            yield from _shard(pa.Table.from_batches(rows))

    return run


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns as ids of a dictionary of all distinct turns, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    keys = [F.xxhash64(role, text).alias("key"), F.xxhash64(F.lit(1), role, text).alias("second_key")]
    keyed = stored(turns.select("conv_id", "turn", *keys, F.octet_length(text).cast("long").alias("weight")), "turns")
    dictionary = keyed.select("key", "second_key").distinct().withColumn("id", F.monotonically_increasing_id())
    known = keyed.join(stored(dictionary, "turn-dictionary").hint("merge"), ["key", "second_key"])
    places = known.select("conv_id", F.struct("turn", "id", "weight").alias("place"))
    if conversations is not None:
        places = places.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows = places.groupBy("conv_id").agg(F.array_sort(F.collect_list("place")).alias("places"))
    return stored(rows.select("conv_id", F.col("places.id").alias("turns"), F.col("places.weight").alias("weights")), "turn-sequences")


def _summed_up(seams: DataFrame, deepest: int) -> DataFrame:
    """Adds what lies in the seams below each seam to its n_leaves and saved.

    Each step adds what twice as many levels below have, so the steps grow with the logarithm of the depth.
    """
    state = seams.select("key", F.col("parent_key").alias("above"), "n_leaves", "saved")
    for _ in range(math.ceil(math.log2(deepest + 1))):
        lower = state.where("above is not null").groupBy(F.col("above").alias("key")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = state.select(F.col("key").alias("above"), F.col("above").alias("next"))
        leaves, saved = (F.col(c) + F.coalesce(more, F.lit(0)) for c, more in (("n_leaves", "more_leaves"), ("saved", "more_saved")))
        joined = state.join(lower, "key", "left").join(further, "above", "left")
        state = stored(joined.select("key", F.col("next").alias("above"), leaves.alias("n_leaves"), saved.alias("saved")), "seam-sums")
    return seams.drop("n_leaves", "saved").join(state.drop("above"), "key")


def shared_turns(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> tuple[DataFrame, DataFrame]:
    """Builds the tree of all beginnings of conversations.

    ``turns`` has conv_id (an integer), turn, role and text. Turns are ordered by turn, nulls first; the order of turns
    that tie is fixed but arbitrary. Two turns are the same if role and text are; null counts as empty.
    ``conversations`` may add conv_ids without turns. Other columns are ignored, as are rows with a null conv_id.

    Returns two tables. The first has a row for each distinct beginning of ``depth`` turns, from the root
    with none: conv_id (the smallest of the conversations with this beginning; it names the node together
    with depth), depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes without children
    in its subtree, itself included) and saved (bytes of text that a cache of the subtree saves: each node's last text
    for all of its conversations but one). The second has a row per conversation: ends, conv_id and depth of the
    node where it ends.

    The turns of one conversation are held together, as numbers.
    """
    if conversations is not None:
        conversations = conversations.where("conv_id is not null")
    sequences = _sequences(turns.where("conv_id is not null"), conversations)
    total = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    dealt = sequences.repartitionByRange(math.ceil(total / shard_turns) or 1, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    found = stored(dealt.mapInArrow(_shards(), _SHARD_SCHEMA), "turn-trees")

    parts = found.where("key is not null and ends is null").groupBy("key").agg(
        *[F.min(c).alias(c) for c in ("parent_key", "depth", "conv_id", "weight")], *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    )
    parts = stored(parts, "seam-parts")
    below = parts.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("seams_below"))
    children = F.col("n_children") + F.coalesce("seams_below", F.lit(0))
    seams = parts.join(below, "key", "left").withColumn("n_children", children).drop("seams_below")
    seams = seams.withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
    seams = seams.withColumn("saved", F.col("saved") + (F.col("n_convs") - 1) * F.col("weight"))
    seams = stored(_summed_up(stored(seams, "seams"), parts.agg(F.max("depth")).first()[0] or 0), "whole-seams")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    names = seams.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("seam_id"))
    inner = found.where("key is null and ends is null").unionByName(seams, allowMissingColumns=True).join(names, "parent_key", "left")
    nodes = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "seam_id")).select(*columns)
    ended = found.where("ends is not null").select("ends", "key", "conv_id", "depth")
    ended = ended.join(seams.select("key", F.col("conv_id").alias("seam_id")), "key", "left")
    return nodes, ended.select("ends", F.coalesce("seam_id", "conv_id").alias("conv_id"), "depth")


def _digests() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done: list[tuple[int, int, str]] = []
            for conv_id, depth, ends in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ends"))):
                if (conv_id, depth) == node:
                    digest.update(b",%d" % ends)
                else:
                    if node is not None:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (conv_id, depth), hashlib.sha256(b"%d" % ends)
            if done:
                yield _digest_rows(done)
        if node is not None:
            yield _digest_rows([(*node, digest.hexdigest())])

    return run


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["conv_id", "depth", "ends_sha256"])


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Adds ends_sha256 to the nodes: the digest of the ids that end there, in rising order, with commas.

    The ids of a node are read one after the other, so they need no memory however many there are.
    """
    in_order = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "ends")
    digests = stored(in_order.mapInArrow(_digests(), "conv_id long, depth long, ends_sha256 string"), "end-digests")
    found = nodes.join(digests, ["conv_id", "depth"], "left")
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
