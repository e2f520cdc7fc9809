"""An archive of successive snapshots that stores each distinct row once.

A snapshot of a layer is a table of references: the SHA-256 of each distinct row, and how often the
row occurs. The rows themselves are kept beside them, only those that no earlier snapshot held. So a
snapshot with few new rows adds little more than its references, and earlier snapshots never change.

The tables lie in a :class:`~geocurate.plans.publish.Warehouse` of their own. All layers of a snapshot become
visible with one commit, and an attempt that stops before it leaves nothing that a reader opens.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.operators.snapshots import columns_text, row_bytes
from geocurate.plans.publish import Warehouse

# A row that occurs more often is written back by several tasks, each so many copies at a time.
COPIES_AT_ONCE = 10_000
# So many digests, some 20 MB in memory, are sent to all tasks instead of shuffling the rows to them.
FEW_DIGESTS = 200_000


def _references_name(layer: str, snapshot: int) -> str:
    return f"{layer}-references-{snapshot}"


def _stored_rows(archive: Warehouse, tables: dict[str, str], layer: str, columns: str) -> DataFrame | None:
    """All rows kept for a layer with these columns: ``digest`` and the row as ``content``."""
    parts = [archive.read(name, tables) for name in sorted(tables) if name.startswith(f"{layer}-rows-{columns}-")]
    return reduce(DataFrame.unionByName, parts) if parts else None


def _rows_to_add(rows: DataFrame, references: DataFrame) -> DataFrame:
    """One of the ``rows`` for each digest that is new in ``references``.

    Rows are only shuffled where many are new beside known ones, or many are repeated.
    """
    new = references.where("is_new")
    repeated = new.where("n_copies > 1").select("digest")
    n_new, n_repeated = new.agg(F.count("*"), F.count_if(F.col("n_copies") > 1)).first()
    shuffled = False
    if n_new < references.count():
        shuffled = n_new > FEW_DIGESTS
        wanted = new.select("digest")
        rows = rows.join(wanted if shuffled else F.broadcast(wanted), "digest", "left_semi")
    if n_repeated == 0:
        return rows
    if shuffled or n_repeated > FEW_DIGESTS:
        return rows.dropDuplicates(["digest"])
    single = rows.join(F.broadcast(repeated), "digest", "left_anti")
    return single.unionByName(rows.join(F.broadcast(repeated), "digest", "left_semi").dropDuplicates(["digest"]))


def archive_rows(archive: Warehouse, snapshot: int, layers: dict[str, DataFrame]) -> dict[str, int]:
    """Archives the layers of one snapshot and returns how many rows of each were added to storage.

    Two rows are the same when all columns are equal: text and bytes exactly, NULL equal to NULL, 0.0
    and -0.0 different. A layer whose columns have changed starts a store of its own. Archiving a
    snapshot again replaces its references; rows already stored are not stored again.

    Digests are counted together with those already stored, so one shuffle of digests finds the new rows.
    """
    tables = archive.current_tables()
    added = {}
    with archive.begin() as version:
        for layer, df in layers.items():
            columns = hashlib.sha256(columns_text(df).encode()).hexdigest()[:16]
            rows = df.select(F.unhex(F.sha2(row_bytes(df), 256)).alias("digest"), F.struct("*").alias("content"))
            known = _stored_rows(archive, tables, layer, columns)
            digests = rows.select("digest", F.lit(1).alias("copy"))
            if known is not None:
                digests = digests.unionByName(known.select("digest", F.lit(0).alias("copy")))
            counted = digests.groupBy("digest").agg(F.sum("copy").alias("n_copies"), (F.min("copy") == 1).alias("is_new")).where("n_copies > 0")
            # Readers learn from the column's metadata in which store the rows are.
            labelled = counted.select(F.col("digest").alias("digest", metadata={"columns": columns}), "n_copies", "is_new")
            references = version.write(_references_name(layer, snapshot), labelled)
            if known is not None and references.where("is_new").isEmpty():
                added[layer] = 0
                continue
            added[layer] = version.write(f"{layer}-rows-{columns}-{version.version_id}", _rows_to_add(rows, references)).count()
        version.commit()
    return added


def read_archived_rows(archive: Warehouse, snapshot: int, layer: str) -> DataFrame:
    """A layer as it was archived: the same columns and rows, each as often as before, in any order."""
    tables = archive.current_tables()
    references = archive.read(_references_name(layer, snapshot), tables)
    rows = _stored_rows(archive, tables, layer, references.schema["digest"].metadata["columns"])

    few = references.where(F.col("n_copies") <= COPIES_AT_ONCE).join(rows, "digest").select("content", F.explode(F.sequence(F.lit(1), "n_copies")))
    often = references.where(F.col("n_copies") > COPIES_AT_ONCE)
    if often.isEmpty():
        return few.select("content.*")
    last_copy = F.col("n_copies") - 1
    firsts = F.explode(F.sequence(F.lit(0), last_copy, F.lit(COPIES_AT_ONCE)))
    batches = often.join(rows, "digest").withColumn("first", firsts).repartition("digest", "first")
    many = batches.select("content", F.explode(F.sequence("first", F.least(last_copy, F.col("first") + COPIES_AT_ONCE - 1))))
    return few.unionByName(many).select("content.*")
