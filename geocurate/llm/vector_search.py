"""Exact nearest vectors by integer inner product.

Queries and candidates are packed into blocks. Each pair of blocks is one matrix product, from which
a query keeps only its best few, and these short lists are merged level by level.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocurate.llm.storage import stored

QUERY_BLOCK = 2_000
CANDIDATE_BLOCK = 20_000
TILE_COLUMNS = 4_096
# Lists of one query that meet in one merge.
MERGED_LISTS = 16
# Products whose sums stay below this are exact in doubles, with room for a tie-breaking index.
_EXACT = 2.0**50


def _packed(table: pa.Table) -> pa.Table:
    """One row with the ids and the matrix of a block, in the order of the ids; short vectors are
    filled up with zeros."""
    table = table.sort_by("id")
    vectors = table.column("vector").combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(table), max(1, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return pa.table(
        {
            "block": table.column("block")[:1],
            "ids": pa.array([table.column("id").to_numpy().tobytes()]),
            "matrix": pa.array([np.floor(matrix * 256.0).tobytes()], pa.binary()),
        }
    )


def inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, as 64-bit integers; larger ones are cut off
    at the ends of that range."""
    limit = math.sqrt(_EXACT / max(1, queries.shape[1]))
    large_q, large_c = (np.flatnonzero(np.abs(m).max(axis=1, initial=0) >= limit) for m in (queries, candidates))
    plain_q, plain_c = queries, candidates
    if len(large_q) or len(large_c):
        plain_q, plain_c = queries.copy(), candidates.copy()
        plain_q[large_q], plain_c[large_c] = 0, 0
    found = (plain_q @ plain_c.T).astype(np.int64)

    def exact(a: np.ndarray, b: np.ndarray) -> list[int]:
        whole = [int(x) for x in a]
        return [min(max(sum(x * int(y) for x, y in zip(whole, row)), -(1 << 63)), (1 << 63) - 1) for row in b]

    for i in large_q:
        found[i] = exact(queries[i], candidates)
    for j in large_c:
        found[:, j] = exact(candidates[j], queries)
    return found


def best_of_tile(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's k highest scores; of equal ones, the first columns."""
    k, width = min(k, scores.shape[1]), scores.shape[1]
    if np.abs(scores.astype(float)).max(initial=0) < _EXACT:
        ranked = scores * width + np.arange(width - 1, -1, -1)
        return np.argpartition(-ranked, k - 1, axis=1)[:, :k] if k < width else np.tile(np.arange(width), (len(scores), 1))
    return np.argsort(~scores, axis=1, kind="stable")[:, :k]


def _searched(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids, query_ids = np.frombuffer(value["ids"], np.int64), np.frombuffer(value["query_ids"], np.int64)
                candidates = np.frombuffer(value["matrix"]).reshape(len(ids), -1)
                queries = np.frombuffer(value["query_matrix"]).reshape(len(query_ids), -1)
                width = min(candidates.shape[1], queries.shape[1])
                for left in range(0, len(ids), TILE_COLUMNS):
                    tile = ids[left : left + TILE_COLUMNS]
                    scores = inner_products(queries[:, :width], candidates[left : left + TILE_COLUMNS, :width])
                    # More places, for a query that meets itself.
                    own = np.searchsorted(tile, query_ids, "right") - np.searchsorted(tile, query_ids, "left")
                    best = best_of_tile(scores, k + int(own.max(initial=0)))
                    query = np.repeat(query_ids, best.shape[1])
                    found, score = tile[best].ravel(), np.take_along_axis(scores, best, axis=1).ravel()
                    other = found != query
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query[other]), pa.array(found[other]), pa.array(score[other]), pa.array(np.full(other.sum(), value["block"]))],
                        ["query_id", "vec_id", "score", "block"],
                    )

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, id_column: str, vector_column: str, k: int = 5) -> DataFrame:
    """For each query row, the k other rows of the highest inner product.

    Components x count as floor(256 * x). ``is_query`` picks the queries among the rows of
    ``vectors``; every other row is a candidate. Returns query_id, rank (from 1), vec_id and score;
    equal scores rank by smaller vec_id, and a query with fewer than k candidates gets all. Rows
    with a null id, a null vector, or a null or non-finite component take no part. Of vectors of
    different lengths, the missing components count as zero. Rows that repeat an id are candidates
    each, but never of their own id.
    """
    usable = F.forall(F.col(vector_column), lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, tiles = max(1, math.ceil(total / CANDIDATE_BLOCK)), max(1, math.ceil(asking / QUERY_BLOCK))

    def packed(part: DataFrame, blocks: int) -> DataFrame:
        dealt = part.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
        return dealt.groupBy("block").applyInArrow(_packed, "block long, ids binary, matrix binary")

    candidates = packed(rows, shards)
    queries = packed(rows.where("asks"), tiles).select(
        F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("block")
    )
    lists = stored(
        candidates.join(queries, "block").mapInArrow(_searched(k), "query_id long, vec_id long, score long, block long"), "top-lists"
    )
    order = F.col("score").desc(), F.col("vec_id")
    while True:
        lists = lists.withColumn("block", F.floor(F.col("block") / MERGED_LISTS))
        shards = math.ceil(shards / MERGED_LISTS)
        best = F.row_number().over(Window.partitionBy("query_id", "block").orderBy(*order))
        lists = lists.withColumn("rank", best).where(F.col("rank") <= k)
        if shards <= 1:
            return lists.select("query_id", "rank", "vec_id", "score")
        lists = lists.drop("rank")
