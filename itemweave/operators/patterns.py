"""Summaries of a complete set of frequent itemsets: maximal, closed, rules.

By downward closure it is enough to compare each itemset with its
immediate supersets: if any frequent proper superset exists, one with a
single extra item does, and if a superset matches the support, an
immediate one does too.  So every test is one join from the (k+1)-itemsets
to their k-subsets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemweave.operators.candidates import count_support, k_subsets
from itemweave.session import broadcast_if_small, cut


def _subsets_of_supersets(itemsets: DataFrame) -> DataFrame:
    """``items, sup_freq``: each k-subset of every itemset of two or more items."""
    return itemsets.where(F.size("items") >= 2).select(
        F.explode(k_subsets()).alias("items"), F.col("freq").alias("sup_freq")
    )


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets that no longer frequent itemset contains."""
    covered = _subsets_of_supersets(itemsets).select("items")
    return itemsets.join(covered, "items", "left_anti")


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets that no proper superset matches in support."""
    subs = _subsets_of_supersets(itemsets)
    matched = subs.join(itemsets.select("items", "freq"), "items").where(F.col("freq") == F.col("sup_freq"))
    return itemsets.join(matched.select("items"), "items", "left_anti")


def association_rules(itemsets: DataFrame, n: int, min_confidence: float) -> DataFrame:
    """``antecedent, consequent, support, confidence, lift`` for one-item consequents.

    For each frequent Z of two or more items and each y in Z, X = Z - {y};
    the rule X -> y is kept when freq(Z) / freq(X) >= ``min_confidence``.
    ``itemsets`` must be complete (every subset of a frequent itemset present).
    """
    z = itemsets.where(F.size("items") >= 2).select(
        F.col("items").alias("_z"), F.col("freq").alias("_fz"), F.explode("items").alias("consequent")
    )
    z = z.select("_z", "_fz", "consequent", F.array_remove("_z", F.col("consequent")).alias("antecedent"))
    with_x = z.join(itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_fx")), "antecedent")
    singles = itemsets.where(F.size("items") == 1).select(
        F.element_at("items", 1).alias("consequent"), F.col("freq").alias("_fy")
    )
    rules = with_x.join(singles, "consequent")
    conf = F.col("_fz") / F.col("_fx")
    need = Fraction(str(min_confidence))  # compared exactly, in integers
    return rules.select(
        "antecedent",
        "consequent",
        (F.col("_fz") / F.lit(n)).alias("support"),
        conf.alias("confidence"),
        (conf * F.lit(n) / F.col("_fy")).alias("lift"),
    ).where(F.col("_fz") * F.lit(need.denominator) >= F.col("_fx") * F.lit(need.numerator))


def recommend_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """``tid, item, confidence``: items that rules suggest for baskets which lack them.

    A rule (``antecedent, consequent, confidence``) applies to a basket that holds
    all of its antecedent but not its consequent; an item gets the confidence of
    its best rule.  Every antecedent meets only baskets with its first item.
    """
    suggested = F.collect_list(F.struct(F.col("consequent").alias("item"), "confidence")).alias("_suggested")
    grouped = cut(rules.groupBy("antecedent").agg(suggested).withColumn("_first", F.element_at("antecedent", 1)))
    held = baskets.select("tid", "items", F.explode("items").alias("_first"))
    applying = held.join(broadcast_if_small(grouped, grouped.count()), "_first").filter(
        F.forall("antecedent", lambda x: F.array_contains("items", x))
    )
    missing = F.filter("_suggested", lambda s: ~F.array_contains("items", s["item"]))
    return applying.select("tid", F.explode(missing).alias("_s")).groupBy("tid", "_s.item").agg(
        F.max("_s.confidence").alias("confidence")
    )


def check_rules(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add to each rule how it does on other ``baskets`` than those it was mined from.

    ``later_n`` baskets hold the antecedent, ``later_hits`` of them also the
    consequent; ``later_confidence`` is their ratio, null without any basket.
    """
    both = F.array_sort(F.concat("antecedent", F.array("consequent"))).alias("_both")
    rules = cut(rules.select("*", both))
    asked = rules.select(F.col("antecedent").alias("items")).union(rules.select("_both")).distinct()
    counts = cut(count_support(baskets, asked))
    return (
        rules.join(counts.select(F.col("items").alias("antecedent"), F.col("freq").alias("later_n")), "antecedent")
        .join(counts.select(F.col("items").alias("_both"), F.col("freq").alias("later_hits")), "_both")
        .drop("_both")
        .withColumn("later_confidence", F.try_divide("later_hits", "later_n"))
    )
