"""Jobs that keep state in tables: an upserted index and a resumable Apriori run."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.operators.candidates import count_support, generate_candidates, prune_candidates
from itemweave.operators.indexes import index_words, merge_words
from itemweave.operators.support import frequent_items, in_basket_pairs, resolve_min_count, restrict_baskets
from itemweave.operators.vertical import tids_from_words
from itemweave.plans import inputs, miners
from itemweave.session import work_path

log = logging.getLogger("itemweave")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def _is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the write of a folder came to its end; a stopped one leaves a folder as well."""
    fs, p = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


def _write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a marker, beside one of this name that an earlier run could not finish."""
    fs, p = _fs(spark, path)
    free = f"{path}-{uuid.uuid4().hex[:8]}" if fs.exists(p) else path
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("error").text(free)


def _read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a finished marker, or nothing."""
    folder, name = path.rsplit("/", 1)
    for found in _names(spark, folder):
        if (found == name or found.startswith(f"{name}-")) and _is_complete(spark, f"{folder}/{found}"):
            return spark.read.text(f"{folder}/{found}").first()["value"]
    return None


class IndexTable:
    """An item-to-transactions index kept as versioned Parquet under one folder.

    It is stored as words of 64 transactions (``items, w, bits``), so the many
    transactions of a popular item are spread over rows, and :meth:`read` makes
    the lists.  ``upsert`` adds the words of new rows to those of known and new
    items.  Each version is a new folder and a pointer file names the current
    one, so a failed upsert leaves the previous version in place; tid lists
    are sets, so applying the same rows twice changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _pointer(self, version: int) -> str:
        return f"{self.path}/_current-{version:06d}"

    def current_version(self) -> int:
        pointers = [n for n in _names(self.spark, self.path) if n.startswith("_current-")]
        return max((int(n.split("-")[1]) for n in pointers if _is_complete(self.spark, f"{self.path}/{n}")), default=0)

    def read_words(self) -> DataFrame:
        version = self.current_version()
        if version == 0:
            raise FileNotFoundError(f"no index at {self.path}")
        return self.spark.read.parquet(_read_marker(self.spark, self._pointer(version)))

    def read(self) -> DataFrame:
        """``items, tids, freq`` of every item."""
        return tids_from_words(self.read_words()).select("items", "tids", "freq")

    def _commit(self, words: DataFrame) -> DataFrame:
        version = self.current_version() + 1
        data = f"{self.path}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        words.write.mode("error").parquet(data)
        _write_marker(self.spark, self._pointer(version), data)
        return self.read()

    def write_initial(self, rows: DataFrame) -> DataFrame:
        return self._commit(index_words(rows))

    def upsert(self, rows: DataFrame) -> DataFrame:
        return self._commit(merge_words(self.read_words(), index_words(rows)))


def incremental_index_update(
    spark: SparkSession, tables_dir: str, split_at: str = "2026-03-01 00:00:00Z", output: str | None = None
) -> DataFrame:
    """Index the rows before ``split_at``, then upsert all other rows into it."""
    rows = inputs.item_rows(spark, tables_dir)
    cut_time = F.to_timestamp(F.lit(split_at))
    early = rows.where(F.col("event_time") < cut_time)
    late = rows.where(~(F.col("event_time") < cut_time) | F.col("event_time").isNull())
    table = IndexTable(spark, output or work_path(spark, "item-index"))
    table.write_initial(early)
    return table.upsert(late)


class ResumableApriori:
    """Apriori that persists each finished level and resumes after a stop.

    Level ``k`` is written to a folder ``level-k-...`` and then marked done by
    ``level-k.done``, which names it; a restarted run reads the finished levels and
    continues from the last one without recomputing it.
    """

    def __init__(self, spark: SparkSession, folder: str, min_support):
        self.spark, self.folder, self.min_support = spark, folder.rstrip("/"), min_support

    def _level_path(self, k: int) -> str:
        return f"{self.folder}/level-{k}"

    def finished_levels(self) -> int:
        k = 0
        while _read_marker(self.spark, self._level_path(k + 1) + ".done"):
            k += 1
        return k

    def _finish(self, k: int, level: DataFrame) -> DataFrame:
        # A run stopped before its marker may have left this level; it is made again beside that.
        path = f"{self._level_path(k)}-{uuid.uuid4().hex[:8]}"
        level.write.mode("error").parquet(path)
        _write_marker(self.spark, self._level_path(k) + ".done", path)
        return self.spark.read.parquet(path)

    def _read_level(self, k: int) -> DataFrame:
        return self.spark.read.parquet(_read_marker(self.spark, self._level_path(k) + ".done"))

    def _check_settings(self, baskets: DataFrame, n: int, min_count: int) -> None:
        """Refuse to go on from levels that another threshold or other baskets gave."""
        content = baskets.agg(F.bit_xor(F.xxhash64("tid", "items"))).first()[0]
        settings = f"transactions {n}, threshold {min_count}, content {content}"
        marker = f"{self.folder}/settings"
        before = _read_marker(self.spark, marker)
        if before is None:
            _write_marker(self.spark, marker, settings)
        elif before != settings:
            raise ValueError(f"{self.folder} holds levels of another run ({before}), not of this one ({settings})")

    def run(self, baskets: DataFrame, stop_after: int | None = None) -> DataFrame:
        n, min_count = resolve_min_count(baskets, self.min_support)
        self._check_settings(baskets, n, min_count)
        done = self.finished_levels()
        levels = [self._read_level(k) for k in range(1, done + 1)]
        if done == 0:
            single = frequent_items(baskets, self.min_support, min_count=min_count)
            levels.append(self._finish(1, single.select(F.array("item").alias("items"), "freq")))
            done = 1
        single = levels[0].select(F.element_at("items", 1).alias("item"))
        kept = restrict_baskets(baskets, single)
        k = done
        while levels[-1].count() > 0 and (stop_after is None or k < stop_after):
            if k == 1:
                counted = in_basket_pairs(kept).groupBy("items").agg(F.count(F.lit(1)).alias("freq"))
            else:
                cands = prune_candidates(generate_candidates(levels[-1]), levels[-1])
                counted = count_support(kept, cands)
            k += 1
            levels.append(self._finish(k, counted.where(F.col("freq") >= F.lit(min_count))))
            log.info("resumable apriori: level %d done", k)
        return miners.union_all(levels)


def resumable_apriori(spark: SparkSession, tables_dir: str, min_support: float = 0.005, output: str | None = None) -> DataFrame:
    """Apriori over the bare baskets that keeps every finished level on disk."""
    job = ResumableApriori(spark, output or work_path(spark, "resumable-apriori"), min_support)
    return job.run(inputs.bare_baskets(spark, tables_dir))
