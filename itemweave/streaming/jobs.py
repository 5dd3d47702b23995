"""Structured Streaming jobs over arriving purchase rows and tid-led lines.

Each job has a ``start_*`` function that starts the streaming query (or
queries) on a streaming DataFrame and returns them, and a function of
``(spark, tables_dir)`` that streams a stored table through the job until
it is drained (``availableNow``) and returns the final table.  Checkpoint
and sink folders are named by the caller or made below the shared work
area; starting again with the same folders resumes where the last run
stopped, without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itemweave.functions.days import utc_day
from itemweave.functions.threshold import as_threshold, exact_fraction
from itemweave.functions.tokens import parse_tid, tokens
from itemweave.operators.support import in_basket_pairs
from itemweave.plans import miners
from itemweave.session import cut, scratch_scope, work_path
from itemweave.streaming.logs import BatchLog, last_batch, latest_by, sums_by


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name``, a single file or a folder of them, from ``tables_dir``."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return reader.parquet(path)
    # A stream reads folders only.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


class Folders:
    """Sink and checkpoint folders of one streaming job."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.root = (root or work_path(spark, name)).rstrip("/")

    def sink(self, part: str = "sink") -> str:
        return f"{self.root}/{part}"

    def checkpoint(self, part: str = "sink") -> str:
        return f"{self.root}/_checkpoints/{part}"


def _start(frame: DataFrame, folders: Folders, part: str, handler, mode: str = "update", available_now: bool = True) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(handler).option(
        "checkpointLocation", folders.checkpoint(part)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _drain(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


# ---------------------------------------------------------------- item support


def start_item_support(spark: SparkSession, rows: DataFrame, folders: Folders, available_now: bool = True):
    """Running support per item: distinct tids, so a re-sent row never raises a count."""
    log = BatchLog(spark, folders.sink(), latest_by("item"))
    pairs = rows.where(F.col("item").isNotNull()).select("tid", "item").dropDuplicates(["tid", "item"])
    counts = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    return [_start(counts, folders, "sink", lambda df, b: log.write(df, b), available_now=available_now)]


def item_support_table(spark: SparkSession, folders: Folders) -> DataFrame:
    table = BatchLog(spark, folders.sink(), latest_by("item")).current()
    return table if table is not None else spark.createDataFrame([], "item string, freq bigint")


def streaming_item_support(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folders = Folders(spark, "item-support", folder)
    _drain(start_item_support(spark, table_stream(spark, tables_dir, "basket_items"), folders))
    return item_support_table(spark, folders)


# ---------------------------------------------------------------- basket assembly


def assembled_baskets(rows: DataFrame) -> DataFrame:
    """Streaming aggregation: each tid's distinct items and earliest event time."""
    return rows.groupBy("tid").agg(
        F.array_sort(F.collect_set("item")).alias("items"), F.min("event_time").alias("event_time")
    )


def start_basket_assembly(spark: SparkSession, rows: DataFrame, folders: Folders, available_now: bool = True):
    log = BatchLog(spark, folders.sink(), latest_by("tid"))
    return [_start(assembled_baskets(rows), folders, "sink", lambda df, b: log.write(df, b), available_now=available_now)]


def basket_table(spark: SparkSession, folders: Folders) -> DataFrame:
    """One row per basket, merged into a table of its own that other readers can use too."""
    log = BatchLog(spark, folders.sink(), latest_by("tid"))
    if log.merge_batches() is None:
        return spark.createDataFrame([], "tid bigint, items array<string>, event_time timestamp")
    return log.read().select("tid", "items", "event_time")


def streaming_basket_assembly(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folders = Folders(spark, "basket-assembly", folder)
    _drain(start_basket_assembly(spark, table_stream(spark, tables_dir, "basket_items"), folders))
    return basket_table(spark, folders)


# ---------------------------------------------------------------- daily frequent items


def _daily_logs(spark: SparkSession, folders: Folders) -> tuple[BatchLog, BatchLog]:
    return BatchLog(spark, folders.sink("items"), latest_by("day", "item")), BatchLog(spark, folders.sink("days"), latest_by("day"))


def start_daily_items(spark: SparkSession, rows: DataFrame, folders: Folders, available_now: bool = True):
    """Two aggregations without a watermark, so every day stays open for late rows."""
    timed = rows.where(F.col("event_time").isNotNull()).select(
        "tid", "item", utc_day(F.col("event_time")).alias("day")
    )
    per_item = (
        timed.where(F.col("item").isNotNull())
        .dropDuplicates(["day", "tid", "item"])
        .groupBy("day", "item")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    per_day = timed.select("day", "tid").dropDuplicates(["day", "tid"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_transactions")
    )
    items_log, days_log = _daily_logs(spark, folders)
    return [
        _start(per_item, folders, "items", lambda df, b: items_log.write(df, b), available_now=available_now),
        _start(per_day, folders, "days", lambda df, b: days_log.write(df, b), available_now=available_now),
    ]


def daily_items_table(spark: SparkSession, folders: Folders, min_support: float = 0.05) -> DataFrame:
    items, days = [log.current() for log in _daily_logs(spark, folders)]
    if items is None or days is None:
        return spark.createDataFrame([], "day date, item string, freq bigint, n_transactions bigint")
    s = exact_fraction(min_support)
    joined = items.join(days, "day")
    # freq >= ceil(s * N) is freq >= s * N for whole freq, i.e. freq * q >= p * N in integers.
    keep = F.col("freq") * F.lit(s.denominator) >= F.col("n_transactions") * F.lit(s.numerator)
    return joined.where(keep).select("day", "item", "freq", "n_transactions")


def streaming_daily_frequent_items(spark: SparkSession, tables_dir: str, min_support: float = 0.05, folder: str | None = None) -> DataFrame:
    folders = Folders(spark, "daily-items", folder)
    _drain(start_daily_items(spark, table_stream(spark, tables_dir, "basket_items"), folders))
    return daily_items_table(spark, folders, min_support)


# ---------------------------------------------------------------- pair counts


def _pair_logs(spark: SparkSession, folders: Folders) -> tuple[BatchLog, BatchLog]:
    """What each basket is known to hold, and how many baskets hold each pair."""
    return BatchLog(spark, folders.sink("items")), BatchLog(spark, folders.sink("pairs"), sums_by("items"))


def completed_pairs(fresh: DataFrame, known: DataFrame | None) -> DataFrame:
    """``items, freq``: pairs that ``fresh`` items complete, alone or with ``known`` items of their baskets.

    Both have distinct rows ``tid, item`` and share none.
    """
    rows = fresh.select("tid", "item", F.lit(True).alias("new"))
    if known is not None:
        rows = rows.unionByName(known.join(fresh, "tid", "left_semi").select("tid", "item", F.lit(False).alias("new")))
    baskets = rows.where(F.col("item").isNotNull()).groupBy("tid").agg(
        F.array_sort(F.collect_list(F.struct("item", "new"))).alias("items")
    )
    pairs = in_basket_pairs(baskets).where(F.col("items")[0]["new"] | F.col("items")[1]["new"])
    return pairs.groupBy(F.col("items.item").alias("items")).agg(F.count(F.lit(1)).alias("freq"))


def start_pair_counts(spark: SparkSession, rows: DataFrame, folders: Folders, available_now: bool = True):
    """Each micro-batch adds the counts of the pairs that its new items complete."""
    items_log, pairs_log = _pair_logs(spark, folders)

    def add(batch: DataFrame, batch_id: int) -> None:
        # The items are logged last: while they are missing, a replay finds the same new ones.
        if items_log.has(batch_id):
            return
        with scratch_scope(spark):
            known, fresh = items_log.read(), batch.select("tid", "item").distinct()
            if known is not None:
                same = F.expr("new.tid = old.tid AND new.item <=> old.item")
                fresh = fresh.alias("new").join(known.alias("old"), same, "left_anti")
            fresh = cut(fresh)
            pairs_log.write(completed_pairs(fresh, known), batch_id)
            items_log.write(fresh, batch_id)

    return [_start(rows.select("tid", "item"), folders, "sink", add, mode="append", available_now=available_now)]


def pair_table(spark: SparkSession, folders: Folders, min_support: float = 0.01) -> DataFrame:
    items, pairs = [log.current() for log in _pair_logs(spark, folders)]
    if items is None:
        return spark.createDataFrame([], "items array<string>, freq bigint")
    min_count = as_threshold(min_support).count_for(items.select("tid").distinct().count())
    return pairs.where(F.col("freq") >= F.lit(min_count))


def streaming_pair_counts(spark: SparkSession, tables_dir: str, min_support: float = 0.01, folder: str | None = None) -> DataFrame:
    folders = Folders(spark, "pair-counts", folder)
    _drain(start_pair_counts(spark, table_stream(spark, tables_dir, "basket_items"), folders))
    return pair_table(spark, folders, min_support)


# ---------------------------------------------------------------- frequent itemsets


def start_frequent_itemsets(spark: SparkSession, rows: DataFrame, folders: Folders, min_support: float = 0.01, available_now: bool = True):
    """Upsert baskets per micro-batch, then re-mine the current baskets into a result version."""
    baskets_log = BatchLog(spark, folders.sink("baskets"), latest_by("tid"))
    results_log = BatchLog(spark, folders.sink("itemsets"), last_batch)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if results_log.has(batch_id):
            return
        baskets_log.write(batch, batch_id)
        current = baskets_log.current().select("tid", "items")
        with scratch_scope(spark):
            results_log.write(miners.vertical_itemsets(current, min_support), batch_id)

    return [_start(assembled_baskets(rows), folders, "baskets", refresh, available_now=available_now)]


def itemsets_table(spark: SparkSession, folders: Folders) -> DataFrame:
    rows = BatchLog(spark, folders.sink("itemsets"), last_batch).current()
    return rows if rows is not None else spark.createDataFrame([], "items array<string>, freq bigint")


def streaming_frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.01, folder: str | None = None) -> DataFrame:
    folders = Folders(spark, "frequent-itemsets", folder)
    _drain(start_frequent_itemsets(spark, table_stream(spark, tables_dir, "basket_items"), folders, min_support))
    return itemsets_table(spark, folders)


# ---------------------------------------------------------------- tid-line ingest


def parse_lines(lines: DataFrame) -> DataFrame:
    toks = tokens("value")
    return lines.select("line_id", "value", toks.alias("_t")).select(
        "line_id", "value", "_t", parse_tid(F.get(F.col("_t"), 0)).alias("tid")
    )


def start_tid_lines_ingest(spark: SparkSession, lines: DataFrame, folders: Folders, available_now: bool = True):
    """Bad lines go to a quarantine log; valid lines are merged into baskets by tid."""
    parsed = parse_lines(lines)
    bad = parsed.where(F.col("tid").isNull()).select(
        "line_id", "value", F.when(F.size("_t") == 0, F.lit("blank")).otherwise(F.lit("bad_tid")).alias("reason")
    )
    items = parsed.where(F.col("tid").isNotNull()).select(
        "tid", F.explode_outer(F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0)))).alias("item")
    )
    baskets = items.groupBy("tid").agg(F.array_sort(F.collect_set("item")).alias("items"))
    quarantine, basket_log = BatchLog(spark, folders.sink("quarantine")), BatchLog(spark, folders.sink("baskets"), latest_by("tid"))
    return [
        _start(bad, folders, "quarantine", lambda df, b: quarantine.write(df, b), mode="append", available_now=available_now),
        _start(baskets, folders, "baskets", lambda df, b: basket_log.write(df, b), available_now=available_now),
    ]


def ingested_baskets(spark: SparkSession, folders: Folders) -> DataFrame:
    """One row per basket, merged into a table of its own that other readers can use too."""
    log = BatchLog(spark, folders.sink("baskets"), latest_by("tid"))
    if log.merge_batches() is None:
        return spark.createDataFrame([], "tid bigint, items array<string>")
    return log.read().select("tid", "items")


def streaming_tid_lines_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folders = Folders(spark, "tid-lines-ingest", folder)
    _drain(start_tid_lines_ingest(spark, table_stream(spark, tables_dir, "tid_lines"), folders))
    return ingested_baskets(spark, folders)


# ---------------------------------------------------------------- late rows

# Rows per arrival chunk: running maxima are taken inside a chunk and carried across chunks.
ARRIVAL_CHUNK_BITS = 20


def flag_late_rows(batch: DataFrame, before, delay_seconds: int) -> DataFrame:
    """``event_time, late`` for timed rows of one micro-batch, in arrival order.

    A row is late when its event time is older than the watermark at its
    arrival: the largest event time seen before it (in earlier batches, or
    earlier in this batch by file position) minus ``delay_seconds``.  The
    running maximum is computed per chunk of rows and carried across chunks
    through a small table of chunk maxima, so no window spans the batch.
    """
    from pyspark.sql import Window

    timed = batch.where(F.col("event_time").isNotNull()).select(
        "event_time", "_file", "_row", F.shiftright("_row", ARRIVAL_CHUNK_BITS).alias("_chunk")
    )
    chunk_max = timed.groupBy("_file", "_chunk").agg(F.max("event_time").alias("_cmax"))
    # One row per chunk of 2^20 rows: small enough for a single ordered window.
    earlier_chunks = Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select("_file", "_chunk", F.max("_cmax").over(earlier_chunks).alias("_pmax"))
    earlier_rows = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = timed.join(carried, ["_file", "_chunk"]).withColumn(
        "_seen", F.greatest(F.col("_pmax"), F.max("event_time").over(earlier_rows), F.lit(before).cast("timestamp"))
    )
    watermark = F.col("_seen") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    late = F.coalesce(F.col("event_time") < watermark, F.lit(False))
    return with_prev.select("event_time", late.alias("late"))


def with_arrival(rows: DataFrame) -> DataFrame:
    """Attach each row's file and position, its arrival order within a batch."""
    return rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def start_late_rows(spark: SparkSession, rows: DataFrame, folders: Folders, delay_seconds: int = 3600, available_now: bool = True):
    """Flag rows older than the event-time watermark at their arrival and count them per day.

    Each batch logs per-day counts of its timed rows and late rows, and its
    largest event time, which carries the watermark into the next batch.
    """
    counts_log, marks_log = BatchLog(spark, folders.sink("days"), sums_by("day")), BatchLog(spark, folders.sink("marks"))

    def flag(batch: DataFrame, batch_id: int) -> None:
        marks = marks_log.read()
        before = marks.where(F.col("batch") < batch_id).agg(F.max("max_time")).first()[0] if marks is not None else None
        flagged = flag_late_rows(batch, before, delay_seconds)
        per_day = flagged.groupBy(utc_day(F.col("event_time")).alias("day")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if("late").alias("n_late")
        )
        counts_log.write(per_day, batch_id)
        marks_log.write(batch.agg(F.max("event_time").alias("max_time")), batch_id)

    return [_start(with_arrival(rows), folders, "days", flag, mode="append", available_now=available_now)]


def late_rows_table(spark: SparkSession, folders: Folders) -> DataFrame:
    rows = BatchLog(spark, folders.sink("days"), sums_by("day")).current()
    return rows if rows is not None else spark.createDataFrame([], "day date, n_rows bigint, n_late bigint")


def streaming_late_row_report(spark: SparkSession, tables_dir: str, folder: str | None = None, delay_seconds: int = 3600) -> DataFrame:
    """Per UTC day: rows with an event time, and how many arrived behind the watermark."""
    folders = Folders(spark, "late-rows", folder)
    _drain(start_late_rows(spark, table_stream(spark, tables_dir, "basket_items"), folders, delay_seconds))
    return late_rows_table(spark, folders)
