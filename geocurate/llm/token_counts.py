"""Token counts of the parts of a document, from one encoding of the whole."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Splits text into the stretches within which byte pairs are merged.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FIRST_BYTE, LAST_BYTE = "first", "last"


@lru_cache(maxsize=2)
def _encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and the bytes in each token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def tokens_by_part(path: str, text: bytes, part_ends: np.ndarray, rule: str) -> np.ndarray:
    """Encodes ``text`` once and counts the tokens of each part; parts end at the given bytes."""
    encoding, sizes = _encoding(path)
    tokens = np.asarray(encoding.encode_ordinary(text.decode("utf-8", "replace")), dtype=np.int64)
    ends = np.cumsum(sizes[tokens])
    place = ends - sizes[tokens] if rule == FIRST_BYTE else ends - 1
    owner = np.minimum(np.searchsorted(part_ends, place, side="right"), len(part_ends) - 1)
    return np.bincount(owner, minlength=len(part_ends))


def _counted(path: str, rule: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("parts")
            bounds = parts.offsets.to_numpy()
            flat = parts.values.cast(pa.large_string()).fill_null("")
            _, offsets, data = flat.buffers()
            offsets = np.frombuffer(offsets, np.int64)[flat.offset :]
            # The parts of a row lie side by side, so the whole text needs no joining.
            data = memoryview(data) if data is not None else memoryview(b"")
            found = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                text = bytes(data[offsets[a] : offsets[b]])
                found.append(tokens_by_part(path, text, offsets[a + 1 : b + 1] - offsets[a], rule) if b > a else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "part_tokens"]
            )

    return run


def count_tokens(docs: DataFrame, id_column: str, parts: Column, rank_file: str, rule: str = FIRST_BYTE) -> DataFrame:
    """Counts the tokens of each part of each document.

    ``parts`` is an array of strings (fields, sections or lines, separators included) that make up
    the document when joined. The joined text is encoded once, so the counts add up to its true
    length in tokens. A token that crosses a boundary belongs to the part with its first byte, or
    with ``rule="last"`` to the part with its last byte.

    Returns one row per input row: the id column, n_tokens and part_tokens (one count per part).
    Null parts are empty. A null array has no parts and no tokens. ``rank_file`` must be readable
    on every executor.
    """
    if rule not in (FIRST_BYTE, LAST_BYTE):
        raise ValueError(f"unknown rule for tokens across boundaries: {rule}")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(parts, F.array().cast("array<string>")).alias("parts"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(_counted(rank_file, rule), f"id {kind}, part_tokens array<bigint>")
    total = F.aggregate("part_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    return counted.select(F.col("id").alias(id_column), total.alias("n_tokens"), "part_tokens")


def lines_with_breaks(text: Column) -> Column:
    """The lines of a text, each with its line feed, as parts for :func:`count_tokens`."""
    return F.split(text, "(?<=\n)")
