"""Frequent combinations of column values in ordinary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemweave.operators.support import resolve_min_count
from itemweave.session import broadcast_if_small, cut


def value_itemsets(rows: DataFrame, columns: list[str], thr) -> DataFrame:
    """``items, freq`` of value combinations held by enough rows.

    Every row is a transaction with one item ``column=value`` for each non-null
    value.  Equal records are counted once, before and after infrequent values
    are dropped, so few are left, and each gives all subsets of its items.  A
    record of ``k`` frequent values has ``2 ** k`` subsets: for tables of many
    columns make baskets and use a miner.
    """
    named = F.array_compact(F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in columns]))
    records = cut(rows.groupBy(F.array_sort(named).alias("items")).agg(F.count("*").alias("weight")))
    n, min_count = resolve_min_count(records, thr, records.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0])

    occurrences = records.select(F.col("items").alias("record"), "weight", F.explode("items").alias("item"))
    frequent = occurrences.groupBy("item").agg(F.sum("weight").alias("freq")).filter(F.col("freq") >= min_count)
    # A row holds one value for each column, which bounds the frequent values.
    kept = occurrences.join(broadcast_if_small(frequent.select("item"), len(columns) * n // min_count), "item")
    shorter = kept.groupBy("record", "weight").agg(F.array_sort(F.collect_list("item")).alias("items"))
    weighted = shorter.groupBy("items").agg(F.sum("weight").alias("weight"))

    # Each row grows to all its subsets, so the few rows are spread over all cores first.
    spread = weighted.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, 1))
    subsets = spread.select("items", "weight", F.explode(F.sequence(F.lit(1), (F.pow(F.lit(2), F.size("items")) - 1).cast("int"))).alias("chosen"))
    chosen = F.filter("items", lambda _, i: F.getbit("chosen", i) == 1)
    counted = subsets.groupBy(chosen.alias("items")).agg(F.sum("weight").alias("freq"))
    return counted.filter(F.col("freq") >= min_count)
