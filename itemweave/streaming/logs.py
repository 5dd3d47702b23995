"""Batch logs: the sink tables of the streaming jobs.

Every micro-batch writes its rows to a fresh folder ``<path>/batch-<id>-<uuid>``,
which counts once Spark has committed it (``_SUCCESS``).  A batch replayed after a restart finds its
committed folder and writes nothing, so replays never double-count.

A log with a ``merge`` function regularly brings its batches together in one
table, ``<path>/table-<last batch>-<uuid>``, so its size follows its keys and not
the number of batches.  Such a table is plain Parquet that any reader can
use.  Folders that a table replaces are removed one merge later, as readers may
still be at work on them, and only by the log object that wrote them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches that are merged into one table at a time.
MERGE_EVERY = 20

#: Makes one table of all rows of a log; it is also given the last batch's id.
Merge = Callable[[DataFrame, int], DataFrame]


def latest_by(*keys: str) -> Merge:
    """Merge rows by keeping the one of the latest batch for every key."""

    def merge(rows: DataFrame, last: int) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != "batch"]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
        return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])

    return merge


def sums_by(*keys: str) -> Merge:
    """Merge rows by adding up all other columns for every key."""

    def merge(rows: DataFrame, last: int) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != "batch"]
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])

    return merge


def last_batch(rows: DataFrame, last: int) -> DataFrame:
    """Merge rows by keeping those of the last batch only."""
    return rows.where(F.col("batch") == last).drop("batch")


def all_rows(rows: DataFrame, last: int) -> DataFrame:
    """Merge files only; every row is kept."""
    return rows.drop("batch")


class BatchLog:
    def __init__(self, spark: SparkSession, path: str, merge: Merge = all_rows):
        self.spark, self.path, self.merge = spark, path.rstrip("/"), merge
        self._written: list[str] = []
        self._replaced: list[str] = []

    def _hadoop_path(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _committed(self) -> tuple[int, dict[int, str]]:
        """The last merged batch (-1 without a table), and the folders to read by batch."""
        fs, root = self._hadoop_path(self.path)
        found: dict[str, dict[int, str]] = {"batch": {}, "table": {}}
        for folder in sorted(f.getPath().toString() for f in fs.listStatus(root)) if fs.exists(root) else []:
            kind, _, rest = folder.rsplit("/", 1)[1].partition("-")
            if kind in found and fs.exists(self._hadoop_path(f"{folder}/_SUCCESS")[1]):
                found[kind].setdefault(int(rest.split("-")[0]), folder)
        merged = max(found["table"], default=-1)
        folders = {b: p for b, p in found["batch"].items() if b > merged}
        return merged, folders | ({merged: found["table"][merged]} if merged >= 0 else {})

    def has(self, batch_id: int) -> bool:
        """Whether a micro-batch is in the log."""
        merged, folders = self._committed()
        return batch_id <= merged or batch_id in folders

    def _save(self, rows: DataFrame, kind: str, batch_id: int) -> str:
        target = f"{self.path}/{kind}-{batch_id:012d}-{uuid.uuid4().hex}"
        rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("error").parquet(target)
        self._written.append(target)
        return target

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows unless that batch is already committed."""
        if self.has(batch_id):
            return
        self._save(rows, "batch", batch_id)
        if len(self._committed()[1]) > MERGE_EVERY:
            self.merge_batches()

    def merge_batches(self) -> str | None:
        """Bring all batches together in one table and return its folder; None before the first batch."""
        merged, folders = self._committed()
        if not folders:
            return None
        if list(folders) == [merged]:
            return folders[merged]
        covered, self._written = self._written, []
        table = self._save(self.current(), "table", max(folders))
        for path in self._replaced:
            fs, p = self._hadoop_path(path)
            fs.delete(p, True)
        self._replaced = covered
        return table

    def read(self) -> DataFrame | None:
        """All rows with their ``batch`` id, or None before the first batch.

        Rows of a merged table have the id of the last batch in it.
        """
        paths = [p for _, p in sorted(self._committed()[1].items())]
        return self.spark.read.parquet(*paths) if paths else None

    def current(self) -> DataFrame | None:
        """The merged rows of all batches: for keyed logs, the upserted table."""
        folders = self._committed()[1]
        return self.merge(self.spark.read.parquet(*folders.values()), max(folders)) if folders else None
