"""Candidate generation, pruning and support counting (the Apriori steps).

Candidates are joined on their shared prefix (an equi-join on the prefix
array) rather than by comparing all pairs, pruned with anti-joins, and
counted by a containment join that is anchored on each candidate's rarest
item, so the work per candidate is bounded by the support of that item and
a hot item never fans out to every basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemweave.operators.class_words import combined_words
from itemweave.operators.support import item_supports, join_members, prefix_of, to_occurrences


def generate_candidates(level: DataFrame) -> DataFrame:
    """``items``: (k+1)-candidates from k-itemsets sharing their first k-1 items.

    For k = 1 the shared prefix is empty, so every pair of items is formed.
    """
    a = level.select(prefix_of().alias("_p"), F.col("items").alias("_a"), F.element_at("items", -1).alias("_la"))
    b = level.select(prefix_of().alias("_p"), F.element_at("items", -1).alias("_lb"))
    joined = join_members(a, b, ["_p"]).where(F.col("_la") < F.col("_lb"))
    return joined.select(F.concat("_a", F.array("_lb")).alias("items"))


def k_subsets(items: str = "items"):
    """The subsets of a distinct array that drop exactly one element."""
    return F.transform(F.col(items), lambda x: F.array_remove(F.col(items), x))


def prune_candidates(candidates: DataFrame, level: DataFrame) -> DataFrame:
    """Drop candidates with an infrequent k-subset (the Apriori property)."""
    subsets = candidates.select("items", F.explode(k_subsets()).alias("_sub"))
    known = level.select(F.col("items").alias("_sub"))
    missing = subsets.join(known, "_sub", "left_anti").select("items")
    return candidates.join(missing, "items", "left_anti")


def count_support(baskets: DataFrame, candidates: DataFrame, supports: DataFrame | None = None) -> DataFrame:
    """``items, freq``: baskets holding every item of each candidate, zeros included.

    Each candidate meets only the baskets that hold its rarest item (ties by
    item); those baskets are then checked for the remaining items.
    """
    cand = candidates.select("items").distinct()
    supports = item_supports(baskets) if supports is None else supports
    per_item = cand.select("items", F.explode("items").alias("item"))
    rated = per_item.join(supports.select("item", "freq"), "item", "left").select(
        "items", F.struct(F.coalesce(F.col("freq"), F.lit(0)).alias("f"), F.col("item").alias("i")).alias("_r")
    )
    anchored = rated.groupBy("items").agg(F.min("_r").getField("i").alias("item"))
    hits = to_occurrences(baskets).join(anchored, "item").select("tid", "items")
    held = baskets.select("tid", F.col("items").alias("_basket"))
    contained = hits.join(held, "tid").where(
        F.forall("items", lambda x: F.array_contains(F.col("_basket"), x))
    )
    counts = contained.groupBy("items").agg(F.count(F.lit(1)).alias("freq"))
    return cand.join(counts, "items", "left").select("items", F.coalesce("freq", F.lit(0)).cast("long").alias("freq"))


def supporting_words(words: DataFrame, candidates: DataFrame) -> DataFrame:
    """``items, w, bits``: tid words of each candidate from its two prefix parents.

    ``words`` are tidset words of the k-itemsets; a candidate whose parent is
    missing gets no words.
    """
    parents = candidates.select(
        F.slice("items", 1, F.size("items") - 1).alias("A"),
        F.concat(F.slice("items", 1, F.size("items") - 2), F.slice("items", -1, 1)).alias("B"),
        F.lit("and").alias("op"),
    )
    return combined_words(parents, words).withColumnRenamed("cand", "items")
