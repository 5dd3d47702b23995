"""Baskets from the stored tables, one builder per source layout.

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``:

* ``basket_text``   bare item lines (``line_id, value``)
* ``tid_lines``     tid-led item lines (``line_id, value``)
* ``matrix_rows``   0/1 matrix lines (``line_id, value``)
* ``basket_items``  one row per item bought (``tid, item, event_time``)
* ``basket_arrays`` one array of items per row (``tid, items``)
* ``lineitem`` and ``part``, whose orders are baskets of parts, brands or types
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.functions.tokens import sorted_set, tokens
from itemweave.sources.tables import baskets_from_items, load_table, normalize_baskets
from itemweave.sources.text import read_binary_matrix, read_numbered_baskets, read_tid_baskets


def bare_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "basket_text").select("line_id", "value")


def tid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "tid_lines").select("line_id", "value")


def matrix_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "matrix_rows").select("line_id", "value")


def item_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "basket_items")


def bare_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bare baskets keyed by their unique ``line_id`` (enough wherever positions are not asked for)."""
    return bare_lines(spark, tables_dir).select(
        F.col("line_id").alias("tid"), sorted_set(tokens("value")).alias("items")
    )


def numbered_bare_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bare baskets whose tid is the 1-based line position."""
    return read_numbered_baskets(bare_lines(spark, tables_dir))


def tid_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tid-led baskets, invalid lines skipped, lines of one tid merged."""
    return read_tid_baskets(tid_lines(spark, tables_dir), on_bad="drop")


def matrix_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matrix baskets of 1-based column numbers, tid = line position."""
    return read_binary_matrix(matrix_lines(spark, tables_dir))


def purchase_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets of the purchase records: distinct non-null items per tid."""
    return baskets_from_items(item_rows(spark, tables_dir))


def array_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets of the array table, rows of one tid merged."""
    return normalize_baskets(load_table(spark, tables_dir, "basket_arrays"))


def order_baskets(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    """Orders with line items as baskets of a part column (``p_brand``, ``p_type``, ...).

    Only line items whose part exists count; an order whose parts all have a
    null value is an empty basket.
    """
    lineitem = load_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_partkey")
    part = load_table(spark, tables_dir, "part").select(F.col("p_partkey"), F.col(column).alias("_item"))
    joined = lineitem.join(part, lineitem.l_partkey == part.p_partkey)
    return baskets_from_items(joined.select(F.col("l_orderkey").alias("tid"), F.col("_item").alias("item")))


def part_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders as baskets of their part keys (parts that exist in ``part``)."""
    lineitem = load_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_partkey")
    part = load_table(spark, tables_dir, "part").select("p_partkey")
    kept = lineitem.join(part, lineitem.l_partkey == part.p_partkey, "left_semi")
    return baskets_from_items(kept.select(F.col("l_orderkey").alias("tid"), F.col("l_partkey").alias("item")))


ORDER_LINE_ATTRIBUTES = [
    "l_returnflag", "l_linestatus", "o_orderstatus", "o_orderpriority", "c_mktsegment", "p_brand", "p_type"
]


def order_line_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each line item, with values of its order, customer and part where they exist."""
    orders = load_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_orderstatus", "o_orderpriority")
    customers = load_table(spark, tables_dir, "customer").select("c_custkey", "c_mktsegment")
    parts = load_table(spark, tables_dir, "part").select("p_partkey", "p_brand", "p_type")
    lines = load_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_partkey", "l_returnflag", "l_linestatus")
    return (
        lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
        .join(parts, F.col("l_partkey") == F.col("p_partkey"), "left")
        .select(*ORDER_LINE_ATTRIBUTES)
    )


def brand_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``owner, time, item``: the brands that customers ordered, by order date."""
    orders = load_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    parts = load_table(spark, tables_dir, "part").select("p_partkey", "p_brand")
    lines = load_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_partkey")
    return (
        lines.join(parts, F.col("l_partkey") == F.col("p_partkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .select(F.col("o_custkey").alias("owner"), F.col("o_orderdate").alias("time"), F.col("p_brand").alias("item"))
    )


def timed_purchase_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase baskets with ``time``, the earliest event time of their rows; those without any are left out."""
    baskets = item_rows(spark, tables_dir).groupBy("tid").agg(
        F.array_sort(F.collect_set("item")).alias("items"), F.min("event_time").alias("time")
    )
    return baskets.filter(F.col("time").isNotNull())
