"""Basket-level operators: repeated items, rank encoding and prefix-tree content.

The prefix-tree (FP-tree) of a dataset is fully described by its distinct
rank-encoded baskets and their weights (:func:`compress_baskets`), and an
item's conditional pattern base by the weighted prefixes that precede it
(:func:`conditional_pattern_base`).  Both are plain aggregations here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemweave.operators.support import to_occurrences
from itemweave.session import broadcast_if_small


def duplicate_items(raw: DataFrame) -> DataFrame:
    """``tid, item, n``: items a single raw row names more than once.

    ``n`` is the largest count of the item within one row of that tid; an
    item split over two rows of one tid, once in each, is not reported.
    """
    clean = F.array_compact(F.coalesce(F.col("items"), F.array()))
    rows = raw.select("tid", clean.alias("_items")).where(F.size("_items") != F.size(F.array_distinct("_items")))
    counts = F.transform(
        F.array_distinct("_items"),
        lambda x: F.struct(x.alias("item"), F.size(F.filter("_items", lambda y: y == x)).cast("long").alias("n")),
    )
    per_row = rows.select("tid", F.explode(counts).alias("_c")).select("tid", "_c.item", "_c.n").where(F.col("n") > 1)
    return per_row.groupBy("tid", "item").agg(F.max("n").alias("n"))


def rank_encode_baskets(baskets: DataFrame, ranked: DataFrame, n_ranked: int | None = None) -> DataFrame:
    """``tid, ranks``: each basket's frequent items replaced by their ranks, ascending.

    Baskets left with no frequent item, and empty ones, keep an empty array.
    The inverse mapping is ``ranked`` itself (``item, rank``).
    """
    n_ranked = ranked.count() if n_ranked is None else n_ranked
    lookup = broadcast_if_small(ranked.select("item", "rank"), n_ranked)
    encoded = to_occurrences(baskets).join(lookup, "item").groupBy("tid").agg(
        F.array_sort(F.collect_list("rank")).alias("ranks")
    )
    return (
        baskets.select("tid")
        .join(encoded, "tid", "left")
        .select("tid", F.coalesce("ranks", F.array().cast("array<int>")).alias("ranks"))
    )


def compress_baskets(encoded: DataFrame) -> DataFrame:
    """``ranks, weight``: identical encoded baskets collapsed into one weighted row.

    Also merges weighted tables that share a ranking (their union is summed).
    """
    if "weight" in encoded.columns:
        return encoded.groupBy("ranks").agg(F.sum("weight").cast("long").alias("weight"))
    return encoded.groupBy("ranks").agg(F.count(F.lit(1)).alias("weight"))


def merge_weighted(*tables: DataFrame) -> DataFrame:
    """Sum several weighted tables built with the same ranking."""
    out = tables[0].select("ranks", "weight")
    for t in tables[1:]:
        out = out.unionByName(t.select("ranks", "weight"))
    return compress_baskets(out)


def conditional_pattern_base(weighted: DataFrame) -> DataFrame:
    """``suffix, prefix, weight``: for each rank, the weighted sets of ranks before it.

    Empty prefixes stay, so an item's weights sum to its support.
    """
    exploded = weighted.select("weight", "ranks", F.posexplode("ranks").alias("_pos", "suffix"))
    prefixed = exploded.select("suffix", F.slice("ranks", 1, F.col("_pos")).alias("prefix"), "weight")
    return prefixed.groupBy("suffix", "prefix").agg(F.sum("weight").cast("long").alias("weight"))
