"""Plan shape: pruned scans, no row-at-a-time Python, no cartesian products."""

import pytest

from itemweave.functions.threshold import Threshold
from itemweave.operators.support import frequent_pairs
from itemweave.plans import inputs
from itemweave.plans import queries as q


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_baskets_read_only_needed_columns(spark, small_tables):
    text = plan_of(inputs.order_baskets(spark, small_tables, "p_brand"))
    assert "ReadSchema: struct<l_orderkey:bigint,l_partkey:bigint>" in text
    assert "ReadSchema: struct<p_partkey:bigint,p_brand:string>" in text


def test_pairs_have_no_cartesian_product(spark, small_tables):
    text = plan_of(frequent_pairs(inputs.bare_baskets(spark, small_tables), Threshold(min_count=3)))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("query", [q.brand_cooccurrence, q.type_cooccurrence, q.part_pairs, q.to_vertical])
def test_no_row_python_udf(spark, small_tables, query):
    # The plan behind the saved result, not the one that reads it back.
    text = plan_of(query.__wrapped__(spark, small_tables))
    assert "BatchEvalPython" not in text


def test_filters_reach_the_scan(spark, small_tables):
    text = plan_of(q.merge_tidsets(spark, small_tables))
    assert "PushedFilters: [" in text and "event_time" in text
