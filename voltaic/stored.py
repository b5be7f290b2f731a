"""Tables that jobs keep current, stored as whole versions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic import session


class VersionedTable:
    """A table kept as one complete version per micro-batch id.

    A batch replayed after a failure rewrites its own version from the previous one,
    so applying a batch twice leaves the table unchanged, and a restarted query picks
    up the last version its checkpoint committed.  Of the versions written by this object,
    the last two stay: the newest, and the one that a replay of it starts from.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[int] = []

    def _versions(self) -> list[int]:
        """Committed versions: folders ``v=<batch id>`` holding a ``_SUCCESS`` marker."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if name.startswith("v=") and fs.exists(marker):
                out.append(int(name[2:]))
        return sorted(out)

    def has_versions(self) -> bool:
        return bool(self._versions())

    def before(self, batch_id: int) -> DataFrame | None:
        older = [v for v in self._versions() if v < batch_id]
        if not older:
            return None
        return self.spark.read.parquet(f"{self.root}/v={older[-1]}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")
        if batch_id not in self._written:
            self._written.append(batch_id)
        while len(self._written) > 2:
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/v={self._written.pop(0)}")
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    def version(self) -> int | None:
        """The batch that wrote the newest version."""
        return max(self._versions(), default=None)

    def newest(self) -> DataFrame | None:
        version = self.version()
        return None if version is None else self.spark.read.parquet(f"{self.root}/v={version}")

    def latest(self, ddl: str) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.parquet(f"{self.root}/v={versions[-1]}")


class CommittedTables:
    """Outputs of a stream that appear together, batch by batch.

    Each batch writes its rows of every table to a folder of its own and then the next version of
    ``commit``.  Readers see only batches up to that version.  A batch that was broken off is
    repeated with the same input and overwrites what it had left.
    """

    def __init__(self, spark: SparkSession, root: str, commit: VersionedTable):
        self.spark, self.root, self.commit = spark, root, commit

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")

    def read(self, name: str, until: int | None = None, since: int = 0) -> DataFrame | None:
        """A table's rows from some batches, by default all committed ones; None without any."""
        until = self.commit.version() if until is None else until
        if until is None or until < since or not session.path_exists(self.spark, f"{self.root}/{name}"):
            return None
        return self.spark.read.parquet(f"{self.root}/{name}").where(F.col("batch").between(since, until)).drop("batch")


def merge_into_stored(spark: SparkSession, job: str, initial: DataFrame, updates: DataFrame,
                      changed: Callable[[DataFrame, DataFrame], DataFrame],
                      merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Merge ``updates`` into the table that ``job`` keeps in its folder, and return that table.

    It begins as ``initial``.  Only the updates that ``changed`` finds are merged, and without any
    nothing is written.  Readers see the old version until the new one is complete, so a failure
    in the middle of a write leaves the table as it was, and the next run merges again.
    """
    store = VersionedTable(spark, f"{session.stream_dir(spark, job)}/store")
    version = store.version()
    if version is None:
        version = 0
        store.write(initial, version)
    before = store.newest()
    changes = session.materialize(changed(before, updates))
    if not changes.isEmpty():
        store.write(merge(before, changes), version + 1)
    return store.newest()
