"""Lineage cuts and their cleanup."""

import os

from itemweave.plans import jobs, queries
from itemweave.session import checkpoint_dir, cut, scratch_scope


def _cuts(spark):
    folder = checkpoint_dir(spark).replace("file:", "")
    return {n for n in os.listdir(folder) if n.startswith("cut-")} if os.path.isdir(folder) else set()


def test_cut_reads_back_the_same_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    assert sorted(cut(df).collect()) == sorted(df.collect())


def test_scope_removes_only_its_own_cuts(spark):
    kept = cut(spark.range(5))
    before = _cuts(spark)
    with scratch_scope(spark):
        cut(spark.range(3))
        assert len(_cuts(spark)) == len(before) + 1
    assert _cuts(spark) == before
    assert kept.count() == 5


def test_jobs_leave_no_cuts_behind(spark, small_tables):
    before = _cuts(spark)
    result = jobs.run_apriori_job(spark, small_tables)
    assert _cuts(spark) == before
    assert result.frame.count() == result.report["n_itemsets"] > 0


def test_queries_leave_only_their_result(spark, small_tables):
    before = _cuts(spark)
    rows = queries.sort_itemsets(spark, small_tables)
    assert len(_cuts(spark) - before) == 1 and rows.count() > 0
    with scratch_scope(spark):
        kept = _cuts(spark)
        queries.recommend_items(spark, small_tables).count()
    assert _cuts(spark) == kept
