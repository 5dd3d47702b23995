"""Reports on the stored tables against their SQL statements, run in DuckDB."""

import datetime
import os

import duckdb
import pytest

from itemweave.plans import incremental, jobs
from itemweave.plans import queries as q
from itemweave.plans import sql
from itemweave.streaming import jobs as stream

TABLES = ["basket_text", "tid_lines", "matrix_rows", "basket_items", "basket_arrays", "lineitem", "part", "orders", "customer"]

CASES = [
    (q.normalize_baskets, sql.NORMALIZED_ARRAY_BASKETS_SQL),
    (q.baskets_from_items, sql.PURCHASE_BASKETS_SQL),
    (q.duplicate_items, sql.REPEATED_ARRAY_ITEMS_SQL),
    (q.to_occurrences, sql.ARRAY_OCCURRENCES_SQL),
    (q.basket_items_quality_report, sql.PURCHASE_QUALITY_SQL),
    (q.basket_size_histogram, sql.PURCHASE_SIZE_HISTOGRAM_SQL),
    (q.distinct_items, sql.TID_LINE_ITEMS_SQL),
    (q.frequent_items, sql.FREQUENT_PURCHASE_ITEMS_SQL),
    (q.rank_items, sql.RANKED_BARE_ITEMS_SQL),
    (q.rank_encode_baskets, sql.RANK_ENCODED_BARE_BASKETS_SQL),
    (q.compress_baskets, sql.WEIGHTED_BARE_BASKETS_SQL),
    (q.conditional_pattern_base, sql.BARE_PATTERN_BASE_SQL),
    (q.generate_candidates_query, sql.BARE_TRIPLE_CANDIDATES_SQL),
    (q.prune_candidates_query, sql.PRUNED_BARE_TRIPLES_SQL),
    (q.count_support_query, sql.PURCHASE_TRIPLE_SUPPORT_SQL),
    (q.frequent_pairs, sql.FREQUENT_BARE_PAIRS_SQL),
    (q.filter_support_query, sql.STRICT_BARE_SINGLES_SQL),
    (q.mining_summary, sql.BARE_MINING_SUMMARY_SQL),
    (q.equivalence_classes, sql.TID_PAIR_CLASSES_SQL),
    (q.sort_itemsets, sql.PURCHASE_ITEMSETS_IN_ORDER_SQL),
    (jobs.fpgrowth_job, sql.BARE_ITEMSETS_SQL),
    (jobs.apriori_job, sql.BARE_ITEMSETS_IN_ORDER_SQL),
    (jobs.eclat_job, sql.BARE_ITEMSET_TIDS_SQL),
    (jobs.write_tidsets, sql.BARE_TIDSET_LINES_SQL),
    (jobs.support_sweep, sql.TID_SUPPORT_SWEEP_SQL),
    (jobs.dense_support_sweep, sql.MATRIX_SUPPORT_SWEEP_SQL),
    (jobs.peclat_job, sql.TID_ITEMSETS_MID_SQL),
    (jobs.svt_job, sql.TID_ITEMSETS_SQL),
    (jobs.matrix_apriori_job, sql.MATRIX_ITEMSETS_SQL),
    (q.brand_cooccurrence, sql.BRAND_ITEMSETS_SQL),
    (q.type_cooccurrence, sql.TYPE_ITEMSETS_SQL),
    (q.part_pairs, sql.PART_PAIRS_SQL),
    (q.read_baskets, sql.BARE_BASKET_ITEMS_SQL),
    (q.read_numbered_baskets, sql.NUMBERED_BARE_BASKETS_SQL),
    (q.read_tid_baskets, sql.TID_BASKETS_SQL),
    (q.bad_tid_lines, sql.BAD_TID_LINES_SQL),
    (q.read_binary_matrix, sql.MATRIX_BASKETS_SQL),
    (jobs.write_itemsets, sql.BRACKET_BARE_ITEMSET_LINES_SQL),
    (q.write_padded_baskets, sql.PADDED_MATRIX_LINES_SQL),
    (q.tid_lines_quality_report, sql.TID_LINES_QUALITY_SQL),
    (q.longest_itemsets, sql.LONGEST_TID_ITEMSETS_SQL),
    (q.to_vertical, sql.FREQUENT_TID_ITEM_INDEX_SQL),
    (q.merge_tidsets, sql.PURCHASE_ITEM_INDEX_SQL),
    (q.supporting_transactions, sql.TID_TRIPLE_TIDS_SQL),
    (q.extend_tidsets, sql.FREQUENT_TID_TRIPLES_SQL),
    (q.complement_tidsets, sql.MATRIX_DIFFSETS_SQL),
    (q.to_mixsets, sql.MATRIX_MIXSETS_SQL),
    (q.extend_diffsets, sql.MATRIX_PAIR_MIXSETS_SQL),
    (q.mine_classes, sql.MATRIX_CLASS_ITEMSETS_SQL),
    (q.basket_items_itemsets, sql.PURCHASE_ITEMSETS_SQL),
    (q.weekly_frequent_itemsets, sql.WEEKLY_ITEMSETS_SQL),
    (q.association_rules, sql.PURCHASE_RULES_SQL),
    (q.maximal_itemsets, sql.MAXIMAL_TID_ITEMSETS_SQL),
    (q.closed_itemsets, sql.CLOSED_TID_ITEMSETS_SQL),
    (q.recommend_items, sql.RECOMMENDED_ITEMS_SQL),
    (q.rule_holdout_check, sql.HELD_OUT_RULES_SQL),
    (q.top_itemsets, sql.TOP_PURCHASE_ITEMSETS_SQL),
    (q.attribute_itemsets, sql.ORDER_LINE_VALUE_ITEMSETS_SQL),
    (q.unify_baskets, sql.UNIFIED_BASKETS_SQL),
    (incremental.incremental_index_update, sql.PURCHASE_ITEM_INDEX_SQL),
    (incremental.resumable_apriori, sql.BARE_ITEMSETS_LOW_SQL),
    (stream.streaming_item_support, sql.PURCHASE_ITEM_SUPPORT_SQL),
    (stream.streaming_basket_assembly, sql.ASSEMBLED_PURCHASE_BASKETS_SQL),
    (stream.streaming_daily_frequent_items, sql.DAILY_FREQUENT_ITEMS_SQL),
    (stream.streaming_pair_counts, sql.PURCHASE_PAIRS_SQL),
    (stream.streaming_tid_lines_ingest, sql.TID_BASKETS_SQL),
]


def canon(v):
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def con(small_tables):
    c = duckdb.connect()
    c.sql("SET TimeZone='UTC'")
    for t in TABLES:
        c.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_tables, t)}.parquet')")
    return c


@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, small_tables, con, query, statement):
    want = sorted(canon(r) for r in con.sql(statement).fetchall())
    got = sorted(canon(tuple(r)) for r in query(spark, small_tables).collect())
    assert got == want


def test_distinct_estimate_within_two_percent(spark, small_tables, con):
    exact = con.sql(f"WITH {sql.BARE_BASKETS} SELECT count(DISTINCT item) FROM (SELECT unnest(items) AS item FROM bare)").fetchall()[0][0]
    estimate = q.approx_distinct_items(spark, small_tables).first()["n_items"]
    assert abs(estimate - exact) <= 0.02 * exact


def test_late_rows_follow_arrival_order(spark, small_tables):
    """Lateness by file position, computed independently in DuckDB over the one stored file."""
    path = os.path.join(small_tables, "basket_items.parquet")
    want = sorted(duckdb.sql(sql.LATE_ROWS_BY_DAY_SQL.format(path=path, delay=3600)).fetchall())
    got = sorted(tuple(r) for r in stream.streaming_late_row_report(spark, small_tables).collect())
    assert got == want and sum(r[2] for r in want) > 0
