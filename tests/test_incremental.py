"""Upserted index and resumable level-wise mining."""

import pytest
from pyspark.sql import functions as F

from itemweave.operators.indexes import index_rows
from itemweave.plans import incremental, inputs, miners
from tests.helpers import as_rows


def test_upsert_equals_full_index_and_is_idempotent(spark, small_tables, tmp_path):
    rows = inputs.item_rows(spark, small_tables)
    early = rows.where(F.col("event_time") < F.lit("2026-02-01").cast("timestamp"))
    late = rows.subtract(early)
    table = incremental.IndexTable(spark, str(tmp_path / "index"))
    table.write_initial(early)
    once = as_rows(table.upsert(late), "items", "tids", "freq")
    twice = as_rows(table.upsert(late), "items", "tids", "freq")
    assert once == twice == as_rows(index_rows(rows), "items", "tids", "freq")
    assert table.current_version() == 3


def test_resume_after_stop_gives_same_rows(spark, small_tables, tmp_path):
    baskets = inputs.bare_baskets(spark, small_tables)
    folder = str(tmp_path / "levels")
    job = incremental.ResumableApriori(spark, folder, 0.02)
    partial = job.run(baskets, stop_after=2)
    assert job.finished_levels() == 2
    assert partial.agg(F.max(F.size("items"))).first()[0] <= 2
    resumed = incremental.ResumableApriori(spark, folder, 0.02).run(baskets)
    want = miners.fpgrowth(baskets, 0.02)
    assert as_rows(resumed, "items", "freq") == as_rows(want, "items", "freq")


def test_resume_refuses_levels_of_another_threshold(spark, tmp_path):
    baskets = spark.createDataFrame([(1, ["a", "b"]), (2, ["a"])], "tid long, items array<string>")
    incremental.ResumableApriori(spark, str(tmp_path / "run"), 0.9).run(baskets)
    with pytest.raises(ValueError, match="another run"):
        incremental.ResumableApriori(spark, str(tmp_path / "run"), 0.1).run(baskets)


def test_markers_that_a_stopped_run_left_unfinished_are_written_again(spark, tmp_path):
    baskets = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "b"]), (3, ["b"])], "tid long, items array<string>")
    folder = tmp_path / "run"
    whole = as_rows(incremental.ResumableApriori(spark, str(folder), 0.5).run(baskets), "items", "freq")
    # As if the runs had stopped while they wrote the marker.
    for name in ("settings", "level-2.done"):
        (folder / name / "_SUCCESS").unlink()
    job = incremental.ResumableApriori(spark, str(folder), 0.5)
    assert job.finished_levels() == 1
    assert as_rows(job.run(baskets), "items", "freq") == whole and job.finished_levels() >= 2
    table = incremental.IndexTable(spark, str(tmp_path / "index"))
    rows = spark.createDataFrame([(1, "a"), (2, None)], "tid long, item string")
    table.write_initial(rows)
    table.upsert(rows)
    (tmp_path / "index" / "_current-000002" / "_SUCCESS").unlink()
    assert table.current_version() == 1 and as_rows(table.upsert(rows), "tids") == [((1,),)]
