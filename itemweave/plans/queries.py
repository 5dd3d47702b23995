"""Reports over the stored tables, one function of ``(spark, tables_dir)`` each.

Each function builds its baskets from the raw tables (see
:mod:`itemweave.plans.inputs`), applies the operators and returns a
DataFrame: a lazy one, or for those that mine a saved table, so that no
intermediate tables are left behind.  Parameters default to the values the reports are published
with; callers may pass others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.functions.threshold import as_threshold
from itemweave.operators import baskets as bk
from itemweave.operators import indexes, patterns, quality
from itemweave.operators.candidates import count_support, generate_candidates, prune_candidates, supporting_words
from itemweave.operators.support import (
    equivalence_classes as classes_of,
    filter_support as filter_rows,
    frequent_items as frequent_singles,
    frequent_pairs as pairs_in_baskets,
    item_supports,
    longest_itemsets as deepest,
    rank_items as ranks_of,
    resolve_min_count,
    sort_itemsets as in_report_order,
    transaction_count,
)
from itemweave.operators.vertical import decode_items, grow, tids_from_words
from itemweave.plans import inputs
from itemweave.plans import miners
from itemweave.functions.days import utc_week
from itemweave.operators.records import value_itemsets
from itemweave.operators.sequences import frequent_sequences, histories
from itemweave.session import cut, saved, scratch_scope, work_path
from itemweave.sources.sinks import padded_lines, write_table
from itemweave.sources.tables import load_table, one_spelling
from itemweave.sources.text import bad_tid_lines as quarantine_of
from itemweave.sources.text import read_baskets as bare_items
from itemweave.sources.text import read_binary_matrix as decode_matrix
from itemweave.sources.text import read_numbered_baskets as numbered
from itemweave.sources.text import read_tid_baskets as tid_led
from itemweave.sources.text import tid_line_items


# ---------------------------------------------------------------- cleaning


def normalize_baskets(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Raw array baskets as one sorted set per tid, written as a table."""
    path = write_table(inputs.array_baskets(spark, tables_dir), output or work_path(spark, "baskets"))
    return spark.read.parquet(path)


def baskets_from_items(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Purchase rows assembled into one sorted basket per tid, written as a table."""
    path = write_table(inputs.purchase_baskets(spark, tables_dir), output or work_path(spark, "baskets"))
    return spark.read.parquet(path)


def unify_baskets(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Purchase records and array baskets as one table, with one spelling for each product.

    Purchase records without a usable item are also written, as they are, to a
    quarantine folder beside the table.
    """
    folder = output or work_path(spark, "unified")
    bought = inputs.item_rows(spark, tables_dir)
    write_table(bought.filter(one_spelling(F.col("item")).isNull()), f"{folder}/quarantine")
    listed = load_table(spark, tables_dir, "basket_arrays").select("tid", F.explode_outer("items").alias("item"))
    rows = bought.select(F.lit("basket_items").alias("source"), "tid", "item").unionByName(
        listed.select(F.lit("basket_arrays").alias("source"), "tid", "item")
    )
    cleaned = rows.withColumn("item", one_spelling(F.col("item")))
    baskets = cleaned.groupBy("source", "tid").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return spark.read.parquet(write_table(baskets, f"{folder}/baskets"))


def duplicate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items a raw array row lists more than once, with the count."""
    return bk.duplicate_items(load_table(spark, tables_dir, "basket_arrays"))


def to_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (tid, item) of the array baskets."""
    raw = load_table(spark, tables_dir, "basket_arrays")
    return raw.select("tid", F.explode("items").alias("item")).where(F.col("item").isNotNull()).distinct()


def basket_items_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.basket_items_quality_report(inputs.item_rows(spark, tables_dir))


def basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.basket_size_histogram(inputs.purchase_baskets(spark, tables_dir))


def tid_lines_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.tid_lines_quality_report(inputs.tid_lines(spark, tables_dir))


# ---------------------------------------------------------------- readers


def read_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bare_items(inputs.bare_lines(spark, tables_dir))


def read_numbered_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numbered(inputs.bare_lines(spark, tables_dir))


def read_tid_baskets(spark: SparkSession, tables_dir: str, on_bad: str = "drop") -> DataFrame:
    return tid_led(inputs.tid_lines(spark, tables_dir), on_bad=on_bad)


def bad_tid_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Blank and malformed tid-led lines, written to a quarantine folder."""
    path = write_table(quarantine_of(inputs.tid_lines(spark, tables_dir)), output or work_path(spark, "quarantine"))
    return spark.read.parquet(path)


def read_binary_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_matrix(inputs.matrix_lines(spark, tables_dir))


def write_padded_baskets(spark: SparkSession, tables_dir: str, width: int = 64, output: str | None = None) -> DataFrame:
    """Matrix baskets as zero-padded fixed-width lines, written in tid order."""
    lines = padded_lines(inputs.matrix_baskets(spark, tables_dir), width)
    path = output or work_path(spark, "padded")
    lines.orderBy("tid").write.mode("error").parquet(path)
    lines.orderBy("tid").select("value").write.mode("error").text(path + "-text")
    return spark.read.parquet(path)


def distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct item token of a valid tid-led line."""
    return tid_line_items(inputs.tid_lines(spark, tables_dir)).distinct()


# ---------------------------------------------------------------- support


def frequent_items(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    return frequent_singles(inputs.purchase_baskets(spark, tables_dir), min_support)


def rank_items(spark: SparkSession, tables_dir: str, min_support: float = 0.01, order: str = "desc") -> DataFrame:
    baskets = inputs.bare_baskets(spark, tables_dir)
    return ranks_of(frequent_singles(baskets, min_support), order)


def _ranked_bare(spark, tables_dir, min_support):
    baskets = inputs.numbered_bare_baskets(spark, tables_dir)
    ranked = ranks_of(frequent_singles(baskets, min_support), "desc")
    return baskets, ranked


def rank_encode_baskets(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    baskets, ranked = _ranked_bare(spark, tables_dir, min_support)
    return bk.rank_encode_baskets(baskets, ranked)


def compress_baskets(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    baskets = inputs.bare_baskets(spark, tables_dir)
    ranked = ranks_of(frequent_singles(baskets, min_support), "desc")
    return bk.compress_baskets(bk.rank_encode_baskets(baskets, ranked))


def conditional_pattern_base(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    baskets = inputs.bare_baskets(spark, tables_dir)
    ranked = ranks_of(frequent_singles(baskets, min_support), "desc")
    weighted = bk.compress_baskets(bk.rank_encode_baskets(baskets, ranked))
    return bk.conditional_pattern_base(weighted)


@saved
def frequent_pairs(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    return pairs_in_baskets(inputs.bare_baskets(spark, tables_dir), min_support)


@saved
def generate_candidates_query(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """3-item candidates from the frequent pairs of the bare baskets."""
    return generate_candidates(cut(pairs_in_baskets(inputs.bare_baskets(spark, tables_dir), min_support)))


@saved
def prune_candidates_query(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """3-item candidates whose every pair is frequent."""
    level = cut(pairs_in_baskets(inputs.bare_baskets(spark, tables_dir), min_support))
    return prune_candidates(generate_candidates(level), level)


@saved
def count_support_query(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Support of every pruned 3-item candidate of the purchase baskets, zeros included."""
    baskets = cut(inputs.purchase_baskets(spark, tables_dir))
    level = cut(pairs_in_baskets(baskets, min_support))
    return count_support(baskets, prune_candidates(generate_candidates(level), level))


def filter_support_query(
    spark: SparkSession, tables_dir: str, min_support: float = 0.01, strict: bool = True
) -> DataFrame:
    """Single items of the bare baskets strictly above the share."""
    baskets = inputs.bare_baskets(spark, tables_dir)
    n = transaction_count(baskets)
    singles = item_supports(baskets).select(F.array("item").alias("items"), "freq")
    return filter_rows(singles, min_support, n, strict=strict)


@saved
def mining_summary(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """N, the absolute threshold, frequent single items and all frequent itemsets."""
    from itemweave.operators.support import mining_summary as summary_of

    baskets = inputs.bare_baskets(spark, tables_dir)
    return summary_of(baskets, min_support, miners.vertical_itemsets(baskets, min_support))


@saved
def equivalence_classes(spark: SparkSession, tables_dir: str, min_support: float = 0.002) -> DataFrame:
    return classes_of(pairs_in_baskets(inputs.tid_baskets(spark, tables_dir), min_support))


@saved
def sort_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    baskets = inputs.purchase_baskets(spark, tables_dir)
    return in_report_order(miners.vertical_itemsets(baskets, min_support)).select("items", "freq", "pos")


@saved
def longest_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.002) -> DataFrame:
    return deepest(miners.vertical_itemsets(inputs.tid_baskets(spark, tables_dir), min_support))


# ---------------------------------------------------------------- vertical


@saved
def to_vertical(spark: SparkSession, tables_dir: str, min_support: float = 0.002) -> DataFrame:
    return indexes.to_vertical(inputs.tid_baskets(spark, tables_dir), min_support)


def merge_tidsets(spark: SparkSession, tables_dir: str, split_at: str = "2026-02-15 00:00:00Z") -> DataFrame:
    """Index of rows before ``split_at`` merged with the index of the rest."""
    rows = inputs.item_rows(spark, tables_dir)
    cut_time = F.to_timestamp(F.lit(split_at))
    before = rows.where(F.col("event_time") < cut_time)
    rest = rows.where(~(F.col("event_time") < cut_time) | F.col("event_time").isNull())
    n_rows = rows.count()
    merged = indexes.merge_words(indexes.index_words(before, n_rows), indexes.index_words(rest, n_rows))
    return tids_from_words(merged, n_rows=n_rows).select("items", "tids", "freq")


def _pair_level(baskets: DataFrame, min_support):
    """Encoded level-2 tidsets of the frequent pairs (and the run that made them)."""
    run = miners.vertical_levels(baskets, min_support, mode="tidset", max_len=2, pairs="inside")
    return run


@saved
def supporting_transactions(spark: SparkSession, tables_dir: str, min_support: float = 0.002) -> DataFrame:
    """Tids of every unpruned 3-item candidate, from its two prefix parents."""
    baskets = inputs.tid_baskets(spark, tables_dir)
    run = _pair_level(baskets, min_support)
    if len(run.levels) < 2:
        return miners.empty_vertical(baskets)
    level, words, _ = run.levels[1]
    cands = generate_candidates(level.select("items"))
    found = tids_from_words(supporting_words(words, cands)).select("items", "tids")
    empty = F.array().cast("array<bigint>")
    full = cands.join(found, "items", "left").select("items", F.coalesce("tids", empty).alias("tids"))
    out = full.select("items", "tids", F.size("tids").cast("long").alias("freq"))
    return decode_items(out, run.encoded).select("items", "tids", "freq")


@saved
def extend_tidsets(spark: SparkSession, tables_dir: str, min_support: float = 0.002) -> DataFrame:
    """One Eclat step: frequent 3-itemsets with tids from the frequent pairs' tids."""
    baskets = inputs.tid_baskets(spark, tables_dir)
    run = _pair_level(baskets, min_support)
    if len(run.levels) < 2:
        return miners.empty_vertical(baskets)
    level, words, _ = run.levels[1]
    nxt, nxt_words, size = grow(level, words, mode="tidset")
    if size == 0:
        return miners.empty_vertical(baskets)
    return decode_items(tids_from_words(nxt_words), run.encoded).select("items", "tids", "freq")


@saved
def complement_tidsets(spark: SparkSession, tables_dir: str, min_support: float = 0.5) -> DataFrame:
    return indexes.complement_tidsets(inputs.matrix_baskets(spark, tables_dir), min_support)


@saved
def to_mixsets(spark: SparkSession, tables_dir: str, min_support: float = 0.5) -> DataFrame:
    return indexes.to_mixsets(inputs.matrix_baskets(spark, tables_dir), min_support)


@saved
def extend_diffsets(spark: SparkSession, tables_dir: str, min_support: float = 0.5) -> DataFrame:
    return indexes.extend_diffsets_pairs(inputs.matrix_baskets(spark, tables_dir), min_support)


@saved
def frequent_k_itemsets(spark: SparkSession, tables_dir: str, k: int = 3, min_support: float = 0.002) -> DataFrame:
    return miners.frequent_k_itemsets(inputs.tid_baskets(spark, tables_dir), k, min_support)


@saved
def mine_classes(spark: SparkSession, tables_dir: str, min_support: float = 0.6) -> DataFrame:
    """Itemsets of three or more columns of the matrix, mined class by class from the pairs."""
    from itemweave.operators.classes import mine_classes as by_class

    baskets = inputs.matrix_baskets(spark, tables_dir)
    run = miners.vertical_levels(baskets, min_support, mode="tidset", max_len=2)
    if len(run.levels) < 2:
        return miners.empty_itemsets(baskets)
    level, words, _ = run.levels[1]
    return decode_items(by_class(level, words, mode="mixed"), run.encoded)


# ---------------------------------------------------------------- whole miners on tables


@saved
def brand_cooccurrence(spark: SparkSession, tables_dir: str, min_support: float = 0.004) -> DataFrame:
    """Brands ordered together in at least ``min_support`` of orders with line items."""
    return miners.fpgrowth(inputs.order_baskets(spark, tables_dir, "p_brand"), min_support)


@saved
def type_cooccurrence(spark: SparkSession, tables_dir: str, min_support: float = 0.02) -> DataFrame:
    """Part types ordered together; dense, so diffsets keep the sets small."""
    return miners.vertical_itemsets(inputs.order_baskets(spark, tables_dir, "p_type"), min_support, mode="mixed")


@saved
def part_pairs(spark: SparkSession, tables_dir: str, min_count: int = 3) -> DataFrame:
    """Pairs of parts in at least ``min_count`` orders, counted inside orders only."""
    pairs = pairs_in_baskets(inputs.part_baskets(spark, tables_dir), as_threshold(int(min_count)))
    return pairs.select(
        F.element_at("items", 1).alias("item_a"), F.element_at("items", 2).alias("item_b"), "freq"
    )


def basket_items_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.01, output: str | None = None) -> DataFrame:
    """Every frequent itemset of the purchase records, written as a table."""
    with scratch_scope(spark):
        itemsets = miners.vertical_itemsets(inputs.purchase_baskets(spark, tables_dir), min_support)
        path = write_table(itemsets, output or work_path(spark, "itemsets"))
    return spark.read.parquet(path)


@saved
def association_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.5
) -> DataFrame:
    baskets = inputs.purchase_baskets(spark, tables_dir)
    n = transaction_count(baskets)
    itemsets = miners.vertical_itemsets(baskets, min_support)
    return patterns.association_rules(itemsets, n, min_confidence)


@saved
def rule_holdout_check(
    spark: SparkSession, tables_dir: str, split_at: str = "2026-03-01 00:00:00Z", min_support: float = 0.01,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Rules mined from purchases before ``split_at``, and how they hold in those after it."""
    baskets = cut(inputs.timed_purchase_baskets(spark, tables_dir))
    is_earlier = F.col("time") < F.to_timestamp(F.lit(split_at))
    earlier = baskets.filter(is_earlier)
    rules = patterns.association_rules(miners.vertical_itemsets(earlier, min_support), earlier.count(), min_confidence)
    return patterns.check_rules(rules.select("antecedent", "consequent", "confidence"), baskets.filter(~is_earlier))


@saved
def recommend_items(
    spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.5
) -> DataFrame:
    """Items for each array basket that rules of the purchase records suggest."""
    return patterns.recommend_items(
        inputs.array_baskets(spark, tables_dir), association_rules(spark, tables_dir, min_support, min_confidence)
    )


@saved
def top_itemsets(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The best supported combinations of the purchase records, whatever their support."""
    return miners.top_itemsets(inputs.purchase_baskets(spark, tables_dir), k)


@saved
def attribute_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Values of line, order, customer and part that often occur together on order lines."""
    return value_itemsets(inputs.order_line_attributes(spark, tables_dir), inputs.ORDER_LINE_ATTRIBUTES, min_support)


@saved
def brand_sequences(spark: SparkSession, tables_dir: str, min_support: float = 0.2) -> DataFrame:
    """Brands that many customers order after others."""
    return frequent_sequences(histories(inputs.brand_purchases(spark, tables_dir)), min_support)


@saved
def maximal_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.002) -> DataFrame:
    return patterns.maximal_itemsets(miners.vertical_itemsets(inputs.tid_baskets(spark, tables_dir), min_support))


@saved
def closed_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.002) -> DataFrame:
    return patterns.closed_itemsets(miners.vertical_itemsets(inputs.tid_baskets(spark, tables_dir), min_support))


@saved
def weekly_frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.02) -> DataFrame:
    """Frequent itemsets of each calendar week (Monday to Monday, UTC) of purchase time.

    A transaction's time is the earliest event time of its rows; every week
    is mined against its own transaction count, all weeks in one run.
    """
    rows = inputs.item_rows(spark, tables_dir)
    baskets = rows.groupBy("tid").agg(
        F.array_sort(F.collect_set("item")).alias("items"), F.min("event_time").alias("_t")
    )
    timed = baskets.where(F.col("_t").isNotNull()).select(
        "tid", "items", utc_week(F.col("_t")).alias("grp")
    )
    found = miners.grouped_itemsets(timed, min_support)
    return found.select(F.col("grp").alias("week_start"), "items", "freq")


# ---------------------------------------------------------------- approximate


def approx_item_support(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Supports of the popular items in one pass over the data.

    Counting with a map-side combine is as cheap as an estimate, so the supports
    are exact; items are reported from the threshold ``ceil(min_support * N)``.
    """
    baskets = inputs.purchase_baskets(spark, tables_dir)
    return frequent_singles(baskets, min_support)


def approx_distinct_items(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct item tokens of the bare baskets (HyperLogLog++, ~0.5% standard error)."""
    baskets = inputs.bare_baskets(spark, tables_dir)
    return baskets.select(F.explode("items").alias("item")).agg(
        F.approx_count_distinct("item", rsd).cast("double").alias("n_items")
    )


@saved
def approx_frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.005) -> DataFrame:
    """Frequent itemsets of the tid-led baskets, mined at the reporting threshold with exact supports."""
    return miners.svt(inputs.tid_baskets(spark, tables_dir), min_support)

