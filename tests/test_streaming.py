"""Streaming jobs: micro-batches, restarts from the checkpoint and replays."""

import os

import pytest
from pyspark.sql import functions as F

from itemweave.plans import inputs, miners
from itemweave.session import checkpoint_dir
from itemweave.streaming import jobs as st
from itemweave.streaming import logs
from tests.helpers import as_rows


def split_table(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files, rows spread round-robin so baskets straddle files."""
    numbered = df.withColumn("_k", F.monotonically_increasing_id() % parts)
    for k in range(parts):
        numbered.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(os.path.join(folder, f"part{k}"))
    return [os.path.join(folder, f"part{k}") for k in range(parts)]


def stream_of(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


@pytest.fixture(scope="module")
def purchase_parts(spark, small_tables, tmp_path_factory):
    rows = inputs.item_rows(spark, small_tables)
    staging = str(tmp_path_factory.mktemp("staging"))
    return rows, split_table(spark, rows, staging, 4)


def run_in_two_sessions(spark, rows, parts, tmp, start, table, **kw):
    """Stream the first half of the files, stop, add the rest, restart, then replay."""
    src = tmp / "src"
    src.mkdir()
    folders = st.Folders(spark, "test", str(tmp / "job"))
    for p in parts[:2]:
        os.symlink(p, src / os.path.basename(p))
    for q in start(spark, stream_of(spark, rows.schema, str(src)), folders, **kw):
        q.awaitTermination()
    first = table(spark, folders)
    for p in parts[2:]:
        os.symlink(p, src / os.path.basename(p))
    for q in start(spark, stream_of(spark, rows.schema, str(src)), folders, **kw):
        q.awaitTermination()
    for q in start(spark, stream_of(spark, rows.schema, str(src)), folders, **kw):
        q.awaitTermination()
    return first, table(spark, folders)


@pytest.mark.parametrize("as_folder", [False, True])
def test_stored_tables_stream_whole_as_file_or_folder(spark, small_tables, tmp_path, as_folder):
    rows = spark.read.parquet(os.path.join(small_tables, "basket_items.parquet"))
    if as_folder:
        rows.repartition(3).write.parquet(str(tmp_path / "basket_items.parquet"))
    else:
        os.symlink(os.path.join(small_tables, "basket_items.parquet"), tmp_path / "basket_items.parquet")
    spark.range(3).write.parquet(str(tmp_path / "other.parquet"))
    found = st.streaming_item_support(spark, str(tmp_path), str(tmp_path / "job"))
    want = rows.where("item is not null").groupBy("item").agg(F.countDistinct("tid").alias("freq"))
    assert as_rows(found, "item", "freq") == as_rows(want, "item", "freq") != []


def test_item_support_restart(spark, purchase_parts, tmp_path):
    rows, parts = purchase_parts
    _, final = run_in_two_sessions(spark, rows, parts, tmp_path, st.start_item_support, st.item_support_table)
    want = rows.where("item is not null").groupBy("item").agg(F.countDistinct("tid").alias("freq"))
    assert as_rows(final, "item", "freq") == as_rows(want, "item", "freq")


def test_basket_assembly_restart(spark, purchase_parts, tmp_path):
    rows, parts = purchase_parts
    first, final = run_in_two_sessions(spark, rows, parts, tmp_path, st.start_basket_assembly, st.basket_table)
    want = st.assembled_baskets(rows)
    assert as_rows(final, "tid", "items", "event_time") == as_rows(want, "tid", "items", "event_time")
    assert first.count() <= final.count()


@pytest.mark.parametrize("merge_every", [1, logs.MERGE_EVERY])
def test_pair_counts_restart(spark, purchase_parts, tmp_path, monkeypatch, merge_every):
    monkeypatch.setattr(logs, "MERGE_EVERY", merge_every)
    rows, parts = purchase_parts
    _, final = run_in_two_sessions(
        spark, rows, parts, tmp_path, st.start_pair_counts, lambda s, f: st.pair_table(s, f, 0.01)
    )
    from itemweave.operators.support import frequent_pairs
    from itemweave.sources.tables import baskets_from_items

    want = frequent_pairs(baskets_from_items(rows), 0.01)
    assert as_rows(final, "items", "freq") == as_rows(want, "items", "freq")


def test_frequent_itemsets_refresh(spark, purchase_parts, tmp_path):
    rows, parts = purchase_parts
    _, final = run_in_two_sessions(
        spark, rows, parts, tmp_path, st.start_frequent_itemsets, st.itemsets_table, min_support=0.02
    )
    from itemweave.sources.tables import baskets_from_items

    want = miners.fpgrowth(baskets_from_items(rows), 0.02)
    assert as_rows(final, "items", "freq") == as_rows(want, "items", "freq")


def test_daily_items_restart(spark, purchase_parts, tmp_path):
    rows, parts = purchase_parts
    _, final = run_in_two_sessions(
        spark, rows, parts, tmp_path, st.start_daily_items, lambda s, f: st.daily_items_table(s, f, 0.05)
    )
    timed = rows.where("event_time is not null").withColumn("day", F.to_date("event_time"))
    n_day = timed.groupBy("day").agg(F.countDistinct("tid").alias("n_transactions"))
    per = timed.where("item is not null").groupBy("day", "item").agg(F.countDistinct("tid").alias("freq"))
    want = per.join(n_day, "day").where(F.col("freq") * 20 >= F.col("n_transactions"))
    assert as_rows(final, "day", "item", "freq", "n_transactions") == as_rows(want, "day", "item", "freq", "n_transactions")


def test_tid_lines_ingest_restart(spark, small_tables, tmp_path):
    lines = inputs.tid_lines(spark, small_tables)
    parts = split_table(spark, lines, str(tmp_path / "staging"), 3)
    _, final = run_in_two_sessions(spark, lines, parts, tmp_path, st.start_tid_lines_ingest, st.ingested_baskets)
    want = inputs.tid_baskets(spark, small_tables)
    assert as_rows(final, "tid", "items") == as_rows(want, "tid", "items")
    from itemweave.streaming.logs import BatchLog
    from itemweave.sources.text import bad_tid_lines

    folders = st.Folders(spark, "test", str(tmp_path / "job"))
    quarantined = BatchLog(spark, folders.sink("quarantine")).read()
    assert as_rows(quarantined, "line_id", "reason") == as_rows(bad_tid_lines(lines), "line_id", "reason")


def test_late_rows_are_counted_per_day(spark, purchase_parts, tmp_path):
    rows, parts = purchase_parts
    _, final = run_in_two_sessions(spark, rows, parts, tmp_path, st.start_late_rows, st.late_rows_table)
    total = final.agg(F.sum("n_rows"), F.sum("n_late")).first()
    assert total[0] == rows.where("event_time is not null").count()
    assert 0 <= total[1] <= total[0]


def test_merged_log_keeps_one_row_per_key_and_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "MERGE_EVERY", 3)
    log = logs.BatchLog(spark, str(tmp_path / "log"), logs.latest_by("k"))
    assert log.current() is None and log.merge_batches() is None
    for batch in range(14):
        log.write(spark.createDataFrame([(batch % 2, batch), (9, batch)], "k long, v long"), batch)
        log.write(spark.createDataFrame([(7, 7)], "k long, v long"), batch)  # a replay adds nothing
    want = {(0, 12), (1, 13), (9, 13)}
    assert {tuple(r) for r in log.current().collect()} == want
    assert len(os.listdir(tmp_path / "log")) <= 9
    table = spark.read.parquet(log.merge_batches())
    assert sorted(tuple(r) for r in table.select("k", "v").collect()) == sorted(want)
    assert logs.BatchLog(spark, log.path, log.merge).has(13)


def test_refreshes_leave_no_intermediate_tables(spark, purchase_parts, tmp_path):
    rows, parts = purchase_parts
    folder = checkpoint_dir(spark).replace("file:", "")
    before = set(os.listdir(folder))
    run_in_two_sessions(spark, rows, parts[:3], tmp_path, st.start_pair_counts, lambda s, f: st.pair_table(s, f, 0.01))
    assert set(os.listdir(folder)) == before
