"""Publishing several tables as one version.

Tables are written into a fresh version folder and become visible only with one commit row that maps
their names to their folders. Each commit is a file in a folder of its own, so commits at the same
time neither meet nor overwrite each other. Readers resolve each table to its newest commit: the
tables of one commit change together, and an attempt that stops before committing leaves folders
that no reader opens. Of several commits of one run and mode, only the first counts.

An attempt holds a lease from its start until it commits or fails: a file that it writes anew before and
after each table. :meth:`Warehouse.clean_up` tells by it which folders a stopped attempt has left.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocurate.session import file_system, new_version_id, path_exists

_COMMIT_SCHEMA = (
    "version_id string, committed_at timestamp, run_id long, mode string, tables map<string,string>"
)


# How long an attempt may be silent, that is, write one table, before it counts as stopped.
LEASE = dt.timedelta(days=1)
# Version folders made by this process; only these does it ever remove.
_made: set[str] = set()


class Warehouse:
    """A folder of versioned tables with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commit_log = f"{self.root}/_commits"
        self.leases = f"{self.root}/_leases"

    def _log(self) -> DataFrame | None:
        if not path_exists(self.spark, self.commit_log):
            return None
        return self.spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(self.commit_log)

    def _commits(self) -> DataFrame | None:
        """The commits that count, each with the tables it published."""
        log = self._log()
        if log is None:
            return None
        attempt = F.coalesce(F.concat(F.col("run_id").cast("string"), F.lit("/"), F.col("mode")), F.col("version_id"))
        first = F.min_by(F.struct("*"), F.struct("committed_at", "version_id")).alias("c")
        return log.groupBy(attempt.alias("attempt")).agg(first).select("c.*")

    def latest_commit(self):
        """The latest commit row, or None before the first commit."""
        commits = self._commits()
        if commits is None:
            return None
        return commits.agg(F.max_by(F.struct("*"), F.struct("committed_at", "version_id")).alias("c")).first()["c"]

    def current_tables(self) -> dict[str, str]:
        """The folder of each published table, as of one moment; pass it to :meth:`read` to read
        several tables of one version."""
        commits = self._commits()
        if commits is None:
            return {}
        tables = commits.select("committed_at", "version_id", F.explode("tables").alias("name", "path"))
        newest = F.max_by("path", F.struct("committed_at", "version_id")).alias("path")
        return {r["name"]: r["path"] for r in tables.groupBy("name").agg(newest).collect()}

    def tables_published_together(self, names: Iterable[str]) -> dict[str, str]:
        """The folders of the newest commit that published all of ``names``, so that they come from
        one run even while another one publishes."""
        commits = self._commits()
        wanted = F.array(*[F.lit(n) for n in names])
        found = None
        if commits is not None:
            whole = commits.where(F.size(F.array_except(wanted, F.map_keys("tables"))) == 0)
            found = whole.agg(F.max_by("tables", F.struct("committed_at", "version_id")).alias("tables")).first()["tables"]
        if found is None:
            raise KeyError(f"no run has published {sorted(names)} together in {self.root}")
        return dict(found)

    def find_commit(self, run_id: int, mode: str):
        """The commit of a run in one mode, or None."""
        commits = self._commits()
        return None if commits is None else commits.where((F.col("run_id") == run_id) & (F.col("mode") == mode)).first()

    def read(self, name: str, tables: dict[str, str] | None = None) -> DataFrame:
        """Reads a table of the latest commit (or of the given table map)."""
        tables = self.current_tables() if tables is None else tables
        if name not in tables:
            raise KeyError(f"table {name} has not been published in {self.root}")
        return self.spark.read.parquet(tables[name])

    def begin(self) -> "Version":
        """Starts a version; as a context manager, it gives up its lease when the block fails."""
        return Version(self, new_version_id())

    def _entries(self, folder: str) -> list:
        fs, path = file_system(self.spark, folder)
        return list(fs.listStatus(path)) if fs.exists(path) else []

    def clean_up(self, lease: dt.timedelta = LEASE) -> dict[str, bool]:
        """Removes the folders that stopped attempts left, and returns whether each of them is gone.

        Left behind is what no commit names and no attempt holds a lease for that it renewed within
        ``lease``. Published tables stay, also those of earlier runs, and so does everything of an attempt
        at work. A process removes only folders that it made itself; those of other processes are
        returned with False, for whoever looks after the storage.
        """
        # In this order, so that an attempt that commits meanwhile is seen as at work or as committed.
        found = [str(e.getPath().getName()) for e in self._entries(f"{self.root}/versions")]
        oldest = (dt.datetime.now() - lease).timestamp() * 1000
        at_work = {str(e.getPath().getName()) for e in self._entries(self.leases) if e.getModificationTime() >= oldest}
        log = self._log()
        committed = set() if log is None else {row[0] for row in log.select("version_id").collect()}
        left = {f"{self.root}/versions/{v}": False for v in found if v not in at_work and v not in committed}
        for folder in left.keys() & _made:
            fs, path = file_system(self.spark, folder)
            left[folder] = fs.delete(path, True)
        return left


class Version:
    """Tables staged for one commit."""

    def __init__(self, warehouse: Warehouse, version_id: str):
        self.warehouse = warehouse
        self.version_id = version_id
        self.folder = f"{warehouse.root}/versions/{version_id}"
        self.tables: dict[str, str] = {}
        _made.add(self.folder)
        self._renew_lease()

    def __enter__(self) -> "Version":
        return self

    def __exit__(self, failure, *details) -> None:
        if failure is not None:
            self._end_lease()

    def _renew_lease(self) -> None:
        fs, path = file_system(self.warehouse.spark, f"{self.warehouse.leases}/{self.version_id}")
        fs.create(path, True).close()

    def _end_lease(self) -> None:
        fs, path = file_system(self.warehouse.spark, f"{self.warehouse.leases}/{self.version_id}")
        fs.delete(path, False)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Writes a table in full into this version and returns it read back from storage."""
        path = f"{self.folder}/{name}"
        self._renew_lease()
        df.write.mode("overwrite").parquet(path)
        self._renew_lease()
        self.tables[name] = path
        return self.warehouse.spark.read.parquet(path)

    def include(self, name: str, path: str) -> None:
        """Publishes under ``name`` a table that an earlier commit has stored, without writing it again."""
        self.tables[name] = path

    def write_many(self, tables: dict[str, DataFrame], parallelism: int = 4) -> dict[str, DataFrame]:
        """Writes independent tables as concurrent Spark jobs; fails if any write fails.

        Small tables leave most of a cluster idle while one job runs, so independent writes share
        it; nothing is published until :meth:`commit`.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
            futures = {name: pool.submit(self.write, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def commit(self, run_id: int | None = None, mode: str = "full") -> dict[str, str]:
        """Publishes the staged tables together.

        Returns the tables that readers now see for this commit: those of an earlier attempt if the
        same run has already committed in this mode.
        """
        row = [(self.version_id, dt.datetime.now(), run_id, mode, self.tables)]
        spark = self.warehouse.spark
        folder = f"{self.warehouse.commit_log}/commit={self.version_id}"
        spark.createDataFrame(row, _COMMIT_SCHEMA).coalesce(1).write.parquet(folder)
        self._end_lease()
        return dict(self.tables) if run_id is None else dict(self.warehouse.find_commit(run_id, mode)["tables"])
