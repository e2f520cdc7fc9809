"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Each permutation of a document's shingle hashes gives two signature values, its minimum and its
maximum, so half as many permutations fill the bands. Documents that share a band are candidates;
their whole shingle sets decide.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.llm.components import connected_components
from geocurate.llm.storage import stored
from geocurate.llm.text_arrays import mixed, shingle_hashes, slices

BAND_VALUES = 6
MISSED = 1e-5
# Shingles and documents in one block of a group of candidates; two blocks meet in one task, which
# holds tables of documents x documents.
BLOCK_SHINGLES = 250_000
BLOCK_DOCUMENTS = 1_000


def band_count(percent: int) -> int:
    """Bands of BAND_VALUES values so that a pair at the threshold shares none with chance MISSED."""
    alike = (percent / 100) ** BAND_VALUES
    return 1 if alike >= 1 else math.ceil(math.log(MISSED) / math.log1p(-alike))


def min_max_bands(hashes: np.ndarray, firsts: np.ndarray, bands: int) -> np.ndarray:
    """Band keys (rows x bands) of the sets that start at ``firsts`` in ``hashes``."""
    multipliers = mixed(np.arange(1, bands * BAND_VALUES // 2 + 1, dtype=np.uint64)) | np.uint64(1)
    factors = mixed(np.arange(1001, 1001 + BAND_VALUES, dtype=np.uint64)) | np.uint64(1)
    keys = np.empty((len(firsts), bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(firsts), band, dtype=np.uint64)
        for j in range(BAND_VALUES // 2):
            order = hashes * multipliers[band * BAND_VALUES // 2 + j]
            key += np.minimum.reduceat(order, firsts) * factors[2 * j]
            key += np.maximum.reduceat(order, firsts) * factors[2 * j + 1]
        keys[:, band] = mixed(key)
    return keys


def _signatures(size: int, bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in slices(batch.column("text")):
                hashes, rows = shingle_hashes(texts, size)
                counts, prints = np.zeros(last - first, dtype=np.int64), []
                for i, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
                    own = np.unique(hashes[a:b])
                    counts[i] = len(own)
                    prints.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                filled = np.flatnonzero(counts)
                keys = min_max_bands(hashes, rows[:-1][filled], bands) if len(filled) else np.zeros((0, bands), np.uint64)
                ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        batch.column("text_hash").slice(first, last - first),
                        pa.array(counts),
                        pa.array(prints, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                    ],
                    ["doc_id", "text_hash", "n_shingles", "fingerprint", "bands"],
                )

    return run


def links_within(hashes: np.ndarray, rows: np.ndarray, percent: int) -> np.ndarray:
    """Compares all sets of a group and gives each the index of the first set it is linked to,
    directly or through others of the group."""
    m = len(rows) - 1
    owner = np.repeat(np.arange(m), np.diff(rows))
    values = hashes[rows[0] : rows[-1]]
    order = np.lexsort((owner, values))
    values, owner = values[order], owner[order]
    new_value = np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    once = new_value | np.concatenate([[True], owner[1:] != owner[:-1]])[: len(values)]
    owner, column = owner[once], np.cumsum(new_value)[once] - 1
    sizes = np.bincount(owner, minlength=m)
    shared = np.bincount(column) > 1 if len(column) else np.zeros(0, dtype=bool)
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    common = np.zeros((m, m), dtype=np.float32)
    width = max(1, 4_000_000 // max(m, 1))
    for left in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(column, [left, left + width])
        part = np.zeros((m, width), dtype=np.float32)
        part[owner[a:b], column[a:b] - left] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    linked = (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)) & (sizes > 0)
    linked[np.arange(m), np.arange(m)] = True
    label = np.arange(m)
    while True:
        lower = np.where(linked, label[None, :], m).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def _confirmed(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of each tile; rows come sorted by tile, and a tile may run over several batches."""

    def links(table: pa.Table) -> pa.RecordBatch:
        ids, tiles = (table.column(c).to_numpy() for c in ("class_id", "tile"))
        parts, total, ends = [], 0, [0]
        for _, _, texts in slices(table.column("text").combine_chunks()):
            hashes, rows = shingle_hashes(texts, size)
            parts.append(hashes)
            ends.extend(rows[1:] + total)
            total += len(hashes)
        hashes, ends = np.concatenate(parts), np.array(ends)
        cuts = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1), len(tiles)]
        left, right = [], []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                label = links_within(hashes, ends[a : b + 1], percent)
                moved = np.flatnonzero(label != np.arange(b - a))
                left.append(ids[a + moved])
                right.append(ids[a + label[moved]])
        none = np.zeros(0, dtype=np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([none, *left])), pa.array(np.concatenate([none, *right]))], ["a", "b"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            tiles = batch.column("tile").to_numpy()
            others = np.flatnonzero(tiles != tiles[-1])
            open_at = int(others[-1]) + 1 if len(others) else 0
            if waiting and (open_at or waiting[-1].column("tile")[-1].as_py() != tiles[0]):
                yield links(pa.Table.from_batches([*waiting, batch.slice(0, open_at)]))
                waiting = []
            elif open_at:
                yield links(pa.Table.from_batches([batch.slice(0, open_at)]))
            waiting.append(batch.slice(open_at))
        if waiting:
            yield links(pa.Table.from_batches(waiting))

    return run


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Links documents whose word-shingle sets have a Jaccard similarity of at least ``percent``/100.

    Words are separated by white space and compared with A-Z in lower case. Returns one row per
    input row: doc_id, n_shingles (distinct shingles), component_id (the smallest id reachable over
    links, its own included) and kept (doc_id = component_id).

    A text of fewer words than a shingle is one shingle; a null text or one without words has no
    shingles and no links. Rows that repeat an id count as texts of one document. A row with a null
    id can be linked to others but represents none of them.

    Equal sets are first merged, so a group of copies, however large, costs one document. Each
    candidate then joins the group of the smallest id in each of its bands. Groups are cut into
    blocks of about BLOCK_SHINGLES shingles or BLOCK_DOCUMENTS documents, and each pair of blocks is compared in full in one task,
    which returns at most one link per document. Two documents at the threshold share no band with
    a chance of MISSED.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    source = source.withColumn("text_hash", F.xxhash64("text"))
    signatures = stored(
        source.mapInArrow(
            _signatures(shingle_words, band_count(percent)),
            "doc_id long, text_hash long, n_shingles long, fingerprint binary, bands array<long>",
        ),
        "signatures",
    )
    classes = stored(
        signatures.where("fingerprint is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("class_id")), "classes"
    )
    texts = signatures.join(classes, "fingerprint").where("doc_id = class_id")
    keys = texts.select("class_id", "text_hash", "n_shingles", F.explode("bands").alias("band"))
    buckets = stored(
        keys.groupBy("band").agg(F.min("class_id").alias("hub"), F.max("class_id").alias("last")).where("hub < last").drop("last"),
        "buckets",
    )
    members = stored(keys.join(buckets, "band").drop("band").distinct(), "members")
    needed = F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)
    blocks = stored(members.groupBy("hub").agg(F.ceil(needed).cast("int").alias("blocks")), "blocks")
    block = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    tiles = stored(
        members.join(blocks, "hub")
        .select("class_id", "text_hash", "hub", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("class_id", "text_hash", F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other")).alias("tile")),
        "tiles",
    )
    # The tiles grow with the corpus, so they are never broadcast, however small they are now.
    links = (
        source.withColumnRenamed("doc_id", "class_id")
        .join(tiles.hint("merge"), ["class_id", "text_hash"])
        .select("tile", "class_id", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "class_id")
        .mapInArrow(_confirmed(shingle_words, percent), "a long, b long")
    )
    components = stored(connected_components(links, "a", "b").withColumnRenamed("node", "class_id"), "components")
    component = F.coalesce("component", "class_id", "doc_id")
    return (
        signatures.select("doc_id", "n_shingles", "fingerprint")
        .join(classes, "fingerprint", "left")
        .join(components, "class_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )
