"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is cut into BLOCKS blocks of bits. Two fingerprints that differ in two bits differ in at
most two blocks, so they agree in the others: only fingerprints with BLOCKS - 2 equal blocks are
compared. With three blocks one would have to be equal, which happens by chance far too often in a large
corpus; with five, three have to be.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocurate.llm.components import connected_components
from geocurate.llm.storage import stored

BITS = 64
MOST_DIFFERENT = 2
BLOCKS = 5
SEED = 42
# Bytes of a text whose words are held at once.
STRETCH = 1 << 20
# Fingerprints with equal blocks up to which all pairs are compared; more are grouped bit by bit.
COMPARED = 200
_SPACE = re.compile(rb"[ \t-\r]")


def _word_runs(text: bytes, size: int) -> Iterator[list[bytes]]:
    """The shingles of a text, a stretch at a time; fewer words than ``size`` are one shingle."""
    start, last, found = 0, [], False
    while start < len(text):
        space = _SPACE.search(text, start + STRETCH)
        end = space.start() if space else len(text)
        last += text[start:end].lower().split()
        start = end
        if len(last) >= size:
            found = True
            yield list(map(b" ".join, zip(*(last[i:] for i in range(size)))))
            last = last[len(last) - size + 1 :]
    if last and not found:
        yield [b" ".join(last)]


def fingerprint(text: bytes | None, size: int = 3) -> int:
    """The bits that more than half of the shingles' hashes have; 0 for a text without words."""
    ones, total = np.zeros(BITS, dtype=np.int64), 0
    for shingles in _word_runs(text or b"", size):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles))
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        total += len(shingles)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _fingerprints(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = pa.array((fingerprint(t.as_py(), size) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])

    return run


def _tables() -> list[tuple[int, list[int]]]:
    """For each choice of blocks that may differ: the mask of all other bits, and the chosen bits."""
    blocks = np.array_split(np.arange(BITS), BLOCKS)
    chosen = [[int(bit) for block in free for bit in block] for free in combinations(blocks, MOST_DIFFERENT)]
    return [(_signed(sum(1 << bit for bit in range(BITS) if bit not in free)), free) for free in chosen]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(prints: DataFrame, compared: int = COMPARED) -> DataFrame:
    """Links (a, b) between the class_ids of all distinct fingerprints that differ in at most two bits,
    directly or through fingerprints that do.

    Up to ``compared`` fingerprints with equal blocks are joined and compared. Larger crowds would give
    too many pairs; there, fingerprints meet that are equal but for two given bits, which are four at
    most, and each is linked to one of them. Both ways find the same groups.
    """
    tables = _tables()
    parts = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask, _ in tables])
    keyed = prints.select("class_id", "fingerprint", F.posexplode(parts).alias("table", "part"))
    crowds = stored(keyed.groupBy("table", "part").agg(F.count("*").alias("n")).where("n > 1"), "crowds")
    members = stored(keyed.join(crowds, ["table", "part"]), "crowd-members")

    few = members.where(F.col("n") <= compared)
    other = few.select("table", "part", F.col("class_id").alias("b"), F.col("fingerprint").alias("other"))
    differing = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    near = few.join(other, ["table", "part"]).where((F.col("fingerprint") < F.col("other")) & (differing <= MOST_DIFFERENT))

    masks = [F.array(*[F.lit(_signed((1 << BITS) - 1 - sum(1 << b for b in bits))) for bits in combinations(free, MOST_DIFFERENT)]) for _, free in tables]
    rest: Column = F.explode(F.get(F.array(*masks), F.col("table")))
    many = members.where(F.col("n") > compared).select("class_id", "fingerprint", rest.alias("mask"))
    alike = many.groupBy("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("same")).agg(F.collect_set("class_id").alias("ids"))
    starred = alike.where(F.size("ids") > 1).select(F.array_min("ids").alias("a"), F.explode("ids").alias("b")).where("a < b")
    return near.select(F.col("class_id").alias("a"), "b").unionByName(starred)


def simhash_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, compared: int = COMPARED
) -> DataFrame:
    """Groups documents whose fingerprints differ in at most two of 64 bits.

    Ids are integers. Words are separated by white space, with A-Z in lower case; a shingle counts as
    often as it occurs. Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest id that it reaches over links, its own included.

    A text of fewer words than a shingle is one shingle. Null texts and texts without words have the
    fingerprint zero and are linked like any other. Rows that repeat an id count as texts of one
    document. A row with a null id has the group of its fingerprint, but links nobody; its component_id is null
    if no other row has its fingerprint.

    Equal fingerprints are merged first, so any number of copies costs one comparison.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    prints = stored(source.mapInArrow(_fingerprints(shingle_words), "doc_id long, fingerprint long"), "fingerprints")
    known = prints.where("doc_id is not null")
    classes = stored(known.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id")), "fingerprint-classes")
    # An id with several texts ties their fingerprints together.
    several = known.groupBy("doc_id").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most")).where("least < most")
    tied = known.join(several, "doc_id").join(classes, "fingerprint").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    links = close_pairs(classes, compared).unionByName(tied)
    components = connected_components(links, "a", "b").withColumnRenamed("node", "class_id")
    labels = classes.join(components, "class_id", "left").select("fingerprint", F.coalesce("component", "class_id").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0")
    return prints.join(stored(labels, "fingerprint-groups"), "fingerprint", "left").select("doc_id", digits.alias("fingerprint"), "component_id")
