"""Alignment of two tokenizers: which tokens of one stand for the same text as which of the other.

Both encodings of a text are lists of byte offsets at which tokens end. Merging the two lists shows the
ends that they share, and these cut the text into groups of tokens. The merge is cut into pieces of equal
work by binary searches along its diagonals, so that a text of any length is merged in bounded steps.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.llm.pieces import SPACE
from geocurate.llm.storage import BROADCAST_ROWS, stored
from geocurate.llm.text_arrays import slices
from geocurate.llm.token_counts import SPLIT_PATTERN

# Token ends merged in one piece, and links expanded at once.
PIECE = 1 << 16
EXPANDED = 1 << 21
# A pair of token ids is one number: the first tokenizer's id in the bits above these.
PAIR_BITS = 20


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts the merge of two rising lists after the given numbers of values.

    Returns how many values of ``a`` and of ``b`` lie before each cut. Equal values are never parted, so a
    cut may come one value late.
    """
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_cuts = low < high
        before = np.zeros(len(low), dtype=bool)
        before[open_cuts] = a[middle[open_cuts]] <= b[(diagonals - 1 - middle)[open_cuts]]
        low, high = np.where(open_cuts & before, middle + 1, low), np.where(open_cuts & ~before, middle, high)
    of_b = diagonals - low
    inside = np.flatnonzero((low > 0) & (of_b < len(b)))
    of_b[inside] += a[low[inside] - 1] == b[of_b[inside]]
    return low, of_b


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side end up to each end that both share.

    Each piece of the merge finds its own shared ends; a group that runs over a cut begins at the last
    shared end of an earlier piece.
    """
    cuts = np.arange(0, len(a) + len(b) + piece, piece)
    cuts[-1] = len(a) + len(b)
    of_a, of_b = merge_path(a, b, cuts)
    found = []
    for a0, a1, b0, b1 in zip(of_a[:-1], of_a[1:], of_b[:-1], of_b[1:]):
        _, left, right = np.intersect1d(a[a0:a1], b[b0:b1], assume_unique=True, return_indices=True)
        found.append((left + a0 + 1, right + b0 + 1))
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *(f[0] for f in found)]), np.concatenate([none, *(f[1] for f in found)])


class Tokenizers:
    """Both vocabularies, and the bytes of their tokens."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        with open(byte_vocabulary, encoding="utf-8") as file:
            model = json.load(file)
        # Byte-level vocabularies write printable Latin-1 bytes as themselves, the others as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"] for token in model["added_tokens"]}
        # Ids follow the order of merges, so they serve as ranks.
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.bytewise = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.byte_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.byte_sizes[rank] = len(token)
        self.piecewise = sentencepiece.SentencePieceProcessor(model_file=piece_vocabulary)
        names = [(i, self.piecewise.id_to_piece(i)) for i in range(self.piecewise.get_piece_size())]
        pieces = [bytes([int(p[3:-1], 16)]) if self.piecewise.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in names]
        self.pieces = pa.array(pieces, pa.large_binary())
        self.piece_sizes = np.array([len(p) for p in pieces])
        if max(len(self.byte_sizes), len(pieces)) > 1 << PAIR_BITS:
            raise ValueError(f"a vocabulary has more than {1 << PAIR_BITS} tokens")
        # Every id as text before each of the signs that can follow it.
        self.n_ids = max(len(self.byte_sizes), len(pieces))
        self.written = pa.array([f"{i}{sign}".encode() for sign in ",|;" for i in range(self.n_ids)], pa.large_binary())

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers for each text with a space in front; none if its bytes don't come back."""
        none = np.zeros(0, dtype=np.int64)
        texts = [t or "" for t in texts]
        left = [self.bytewise.encode_to_numpy(" " + t, allowed_special=set(), disallowed_special=()).astype(np.int64) if t else none for t in texts]
        right = [np.array(ids, dtype=np.int64) for ids in self.piecewise.encode(texts, num_threads=1)]
        for i, text in enumerate(texts):
            if not text or joined(self.pieces, right[i]) != b" " + text.encode() or self.byte_sizes[left[i]].sum() != self.piece_sizes[right[i]].sum():
                left[i] = right[i] = none
        return left, right


def joined(parts: pa.Array, which: np.ndarray) -> bytes:
    """The chosen byte strings one after the other."""
    _, offsets, data = parts.take(pa.array(which)).buffers()
    return (data or b"")[: np.frombuffer(offsets, np.int64)[len(which)]] if len(which) else b""


@lru_cache(maxsize=2)
def _tokenizers(byte_vocabulary: str, piece_vocabulary: str) -> Tokenizers:
    return Tokenizers(byte_vocabulary, piece_vocabulary)


def group_digest(written: pa.Array, n_ids: int, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> str:
    """SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``."""
    which = np.empty(len(a) + len(b), dtype=np.int64)
    sizes_a, sizes_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    place_a = np.arange(len(a)) + np.repeat(ends_b - sizes_b, sizes_a)
    place_b = np.arange(len(b)) + np.repeat(ends_a, sizes_b)
    which[place_a], which[place_b] = a, b
    which[place_a[ends_a - 1]] += n_ids
    which[place_b[ends_b - 1]] += 2 * n_ids
    return hashlib.sha256(joined(written, which)[:-1]).hexdigest()


def linked_pairs(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of ids whose tokens share a group, and how often each occurs."""
    sizes_a, sizes_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    products = sizes_a * sizes_b
    pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = 0
    while first < len(products):
        last = first + max(1, int(np.searchsorted(np.cumsum(products[first : first + EXPANDED]), EXPANDED, side="right")))
        if products[first] > EXPANDED:
            # Few distinct ids stand for many tokens of a long group.
            own_a = np.unique(a[ends_a[first] - sizes_a[first] : ends_a[first]], return_counts=True)
            own_b = np.unique(b[ends_b[first] - sizes_b[first] : ends_b[first]], return_counts=True)
            found, n = ((own_a[0] << PAIR_BITS)[:, None] | own_b[0]).ravel(), np.outer(own_a[1], own_b[1]).ravel()
        else:
            group = np.repeat(np.arange(first, last), products[first:last])
            within = np.arange(len(group)) - np.repeat(np.cumsum(products[first:last]) - products[first:last], products[first:last])
            left = a[(ends_a - sizes_a)[group] + within // sizes_b[group]]
            found, n = (left << PAIR_BITS) | b[(ends_b - sizes_b)[group] + within % sizes_b[group]], np.ones(len(group), np.int64)
        found, n = np.concatenate([pairs, found]), np.concatenate([times, n])
        order = np.argsort(found)
        found, n = found[order], n[order]
        starts = np.flatnonzero(np.diff(found, prepend=-1))
        pairs, times = found[starts], np.add.reduceat(n, starts)
        first = last
    return pairs, times


def _aligned(byte_vocabulary: str, piece_vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(byte_vocabulary, piece_vocabulary)
        for batch in batches:
            for first, last, _ in slices(batch.column("text")):
                left, right = both.encode(batch.column("text").slice(first, last - first).to_pylist())
                # A text ends where both its last tokens end, so texts can be merged side by side.
                a, b = np.concatenate(left), np.concatenate(right)
                ends_a, ends_b = shared_ends(np.cumsum(both.byte_sizes[a]), np.cumsum(both.piece_sizes[b]))
                counts, digests, pairs, times = [], [], [], []
                at_a = at_b = at_group = 0
                for own_a, own_b in zip(left, right):
                    stop = int(np.searchsorted(ends_a, at_a + len(own_a), side="right"))
                    groups = ends_a[at_group:stop] - at_a, ends_b[at_group:stop] - at_b
                    found, n = linked_pairs(own_a, own_b, *groups)
                    counts.append((len(own_a), len(own_b), stop - at_group, int(n.sum())))
                    digests.append(group_digest(both.written, both.n_ids, own_a, own_b, *groups) if len(own_a) else "")
                    pairs.append(found)
                    times.append(n)
                    at_a, at_b, at_group = at_a + len(own_a), at_b + len(own_b), stop
                bounds = pa.array(np.cumsum([0, *map(len, pairs)]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(part))) for part in (pairs, times)]
                numbers = [pa.array(column, pa.int64()) for column in zip(*counts)]
                ids = batch.column("id").slice(first, last - first)
                yield pa.RecordBatch.from_arrays([ids, *numbers, pa.array(digests), *lists], ["id", *_COUNTS, "groups_sha256", "pairs", "times"])

    return run


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Aligns the tokens of a byte-level and a piece vocabulary over all texts.

    Each text is encoded with a space in front. The ends that tokens of both share cut it into groups, and
    every token of a group is linked to each of the other side. Null and empty texts, and texts that the
    pieces don't give back byte for byte, have no tokens. Both files must be readable on every executor.

    Returns two tables. The first has a row per input row: the id, n_a and n_b (tokens), n_groups, n_links,
    groups_sha256 (digest of the groups written as ``a1,a2|b1;a3|b2,b3``, empty without tokens), n_best (links whose pair
    of ids is the most widespread of its first id) and count_sum (over all links, the documents that have such a
    link). The second has a row per pair of ids: a_id, b_id, n_documents and best. Rows that repeat an id
    count as documents of their own.

    Most links are of few, frequent pairs. BROADCAST_ROWS of these are broadcast, and only links of other
    pairs are shuffled.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, groups_sha256 string, pairs array<bigint>, times array<bigint>"
    aligned = source.mapInArrow(_aligned(byte_vocabulary, piece_vocabulary), schema)
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")

    found = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "token-pairs")
    a_id = F.shiftright("pair", PAIR_BITS)
    # At most one row for each token of the first vocabulary.
    highest = F.broadcast(found.groupBy(a_id.alias("a_id")).agg(F.max("n").alias("highest")))
    counts = stored(found.join(highest, a_id == F.col("a_id")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pair-counts")

    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.times", F.col("link.pairs").alias("pair"))
    if counts.count() <= BROADCAST_ROWS:
        scored = links.join(F.broadcast(counts), "pair")
    else:
        frequent = stored(counts.orderBy(F.desc("n"), "pair").limit(BROADCAST_ROWS), "frequent-pairs")
        known = links.join(F.broadcast(frequent), "pair")
        scored = known.unionByName(links.join(F.broadcast(frequent), "pair", "left_anti").join(counts.hint("merge"), "pair"))
    sums = scored.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    )
    zero = F.lit(0).cast("long")
    rows = aligned.drop("pairs", "times").join(sums, "row", "left").select(
        F.col("id").alias(id_column), *_COUNTS, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"
    )
    b_id = F.col("pair").bitwiseAND(F.lit((1 << PAIR_BITS) - 1))
    return rows, counts.select(a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id"), F.col("n").alias("n_documents"), "best")
