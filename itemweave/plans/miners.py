"""Frequent-itemset miners.  All return the same ``items, freq`` rows.

* :func:`fpgrowth`   pattern growth without candidates (Spark MLlib's parallel FP-Growth)
* :func:`apriori`    level-wise: generate, prune, count against the baskets
* :func:`eclat`      vertical: grow tid bitmaps level by level, tids returned
* :func:`peclat`     vertical with tidsets or diffsets per itemset, global to
                     level ``k``, then each prefix class mined on its own
* :func:`svt`        items by rising support, pairs from inside baskets,
                     then classes of 3-itemsets

Items come back ascending in their natural order.  Every level is cut with
a reliable checkpoint, so the plan stays one level deep.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemweave.functions.threshold import Threshold
from itemweave.operators.candidates import count_support, generate_candidates, prune_candidates
from itemweave.operators.classes import mine_classes
from itemweave.operators.support import (
    frequent_items,
    in_basket_pairs,
    item_supports,
    resolve_min_count,
    restrict_baskets,
)
from itemweave.operators.vertical import (
    TIDSET,
    Encoded,
    decode_items,
    decoded_tidsets,
    encode_baskets,
    encode_items,
    grow,
    singleton_level,
    tids_from_words,
)
from itemweave.session import broadcast_if_small, cut, cut_once

log = logging.getLogger("itemweave")

# Frequent items filling at least this share of the basket-by-item grid make the data dense.
DENSE_SHARE = 0.1


def item_type(baskets: DataFrame) -> T.DataType:
    return baskets.schema["items"].dataType.elementType


def empty_itemsets(baskets: DataFrame) -> DataFrame:
    schema = T.StructType(
        [T.StructField("items", T.ArrayType(item_type(baskets))), T.StructField("freq", T.LongType())]
    )
    return baskets.sparkSession.createDataFrame([], schema)


def empty_vertical(baskets: DataFrame) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("items", T.ArrayType(item_type(baskets))),
            T.StructField("tids", T.ArrayType(T.LongType())),
            T.StructField("freq", T.LongType()),
        ]
    )
    return baskets.sparkSession.createDataFrame([], schema)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fpgrowth(baskets: DataFrame, thr=0.3, num_partitions: int | None = None) -> DataFrame:
    """All frequent itemsets by MLlib's parallel FP-Growth.

    MLlib rounds ``minSupport * N`` in floating point; passing
    ``(min_count - 0.5) / N`` makes its ceiling land exactly on the exact
    ``min_count``.  Baskets must already be sets (MLlib rejects repeats).
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = cut(baskets.select("items"))
    n, min_count = resolve_min_count(baskets, thr)
    if min_count > n:
        return empty_itemsets(baskets)
    model = FPGrowth(
        itemsCol="items",
        minSupport=(min_count - 0.5) / n,
        numPartitions=num_partitions or baskets.rdd.getNumPartitions(),
    ).fit(baskets.select("items"))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def trimmed_baskets(baskets: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    """Baskets without the items that no candidate has, if they still can hold one of this length."""
    used = candidates.select(F.explode("items").alias("item")).distinct()
    return cut(restrict_baskets(baskets, used).filter(F.size("items") >= length))


def apriori(baskets: DataFrame, thr, max_len: int | None = None, counting: str = "auto") -> DataFrame:
    """All frequent itemsets, level by level: generate, prune, count, filter.

    Level 2 is counted from pairs formed inside baskets; from level 3 on the
    candidates are the prefix join of the previous level, pruned by their
    subsets, and counted either against the baskets, which are cut down to the
    candidates' items at each level (``counting='baskets'``, for sparse data), or by intersecting the
    tid bitmaps of each candidate's two parents (``'tidsets'``, for dense
    data, where every candidate would meet most baskets).  ``'auto'`` picks
    by the density of frequent items.
    """
    baskets = cut(baskets)
    n, min_count = resolve_min_count(baskets, thr)
    single = cut(frequent_items(baskets, thr, min_count=min_count))
    levels = [single.select(F.array("item").alias("items"), "freq")]
    n_level = single.count()
    if n_level == 0:
        return empty_itemsets(baskets)
    if counting == "auto":
        occurrences = single.agg(F.sum("freq")).first()[0]
        counting = "tidsets" if occurrences >= DENSE_SHARE * n * n_level else "baskets"
    if counting == "tidsets":
        run = vertical_levels(baskets, Threshold(min_count=min_count), mode=TIDSET, max_len=max_len, n=n)
        return _decoded_itemsets(run, baskets)
    kept = cut(restrict_baskets(baskets, single, n_level))
    supports = single
    k = 1
    while n_level > 0 and (max_len is None or k < max_len):
        if k == 1:
            pairs = in_basket_pairs(kept)
            counted = pairs.groupBy("items").agg(F.count(F.lit(1)).alias("freq"))
        else:
            cands = cut(prune_candidates(generate_candidates(levels[-1]), levels[-1]))
            kept = trimmed_baskets(kept, cands, k + 1)
            counted = count_support(kept, cands, supports)
        nxt = cut(counted.where(F.col("freq") >= F.lit(min_count)))
        n_level = nxt.count()
        k += 1
        log.info("apriori level %d: %d itemsets", k, n_level)
        if n_level:
            levels.append(nxt)
    return union_all(levels)


@dataclass
class VerticalRun:
    """The levels of one vertical mining run, in codes."""

    encoded: Encoded | None
    n_transactions: int
    min_count: int
    levels: list = field(default_factory=list)  # (level, words, size) per length
    extra: DataFrame | None = None  # itemsets found by class mining (codes)


def _encoded_pairs(enc: Encoded, baskets: DataFrame | None = None) -> DataFrame:
    """Frequent pairs of codes, counted inside (encoded) baskets, each against its group's threshold."""
    if baskets is None:
        baskets = enc.occurrences.groupBy("tid").agg(F.array_sort(F.collect_list("code")).alias("items"))
    counted = in_basket_pairs(baskets).groupBy("items").agg(F.count(F.lit(1)).alias("freq"))
    limits = broadcast_if_small(enc.dictionary.select(F.col("code").alias("_first"), "mc"), enc.n_items)
    keyed = counted.withColumn("_first", F.element_at("items", 1)).join(limits, "_first")
    return keyed.where(F.col("freq") >= F.col("mc")).select("items", "freq")


def _pairs_inside_baskets(pair_bound: float, n_items: int, n_words: int) -> bool:
    """Count level 2 inside baskets when that emits fewer rows than pairing words.

    ``pair_bound`` bounds the in-basket pairs from above (all items, not only
    the frequent ones); pairing every two items' words touches about
    ``n_items * n_words / 2`` word pairs.
    """
    return pair_bound <= n_items * n_words / 2


def vertical_levels(
    baskets: DataFrame,
    thr,
    mode: str = TIDSET,
    order: str = "item",
    max_len: int | None = None,
    pairs: str = "auto",
    n: int | None = None,
    on_items: Callable[[int], None] | None = None,
) -> VerticalRun:
    """Grow vertical levels from single items until a level is empty or ``max_len``.

    ``on_items`` is told the number of frequent items before any level is grown.
    """
    baskets = cut_once(baskets)
    sizes = baskets.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.size("items") * (F.size("items") - 1) / 2).alias("pairs"),
        F.approx_count_distinct(F.shiftright("tid", 6)).alias("words"),
    ).first()
    n = sizes["n"] if n is None else n
    pair_bound = sizes["pairs"] or 0
    n, min_count = resolve_min_count(baskets, thr, n)
    single = cut(frequent_items(baskets, thr, min_count=min_count))
    # Each item's words are at most its support and at most the words of all tids.
    stats = single.agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(F.least("freq", F.lit(max(1, sizes["words"] or 1)))).alias("w")
    ).first()
    if on_items is not None:
        on_items(stats["n_items"])
    enc = encode_items(baskets, single, order, min_count=min_count, n_items=stats["n_items"])
    run = VerticalRun(enc, n, min_count)
    inside = cut(encode_baskets(baskets, enc)) if pairs == "inside" and enc.n_items else None
    return _grow_levels(run, pair_bound, mode, max_len, pairs, stats["w"] or 0, inside)


def _grow_levels(
    run: VerticalRun, pair_bound: float, mode: str, max_len: int | None, pairs: str, n_words: int | None = None,
    baskets: DataFrame | None = None,
) -> VerticalRun:
    """Grow the levels of ``run``; with its encoded ``baskets``, pairs need no words of single items."""
    enc = run.encoded
    if enc.n_items == 0:
        return run
    level, words = singleton_level(enc)
    if baskets is None:
        words = cut(words)
    run.levels.append((level, words, enc.n_items))
    k = 1
    size = enc.n_items
    while size > 0 and (max_len is None or k < max_len):
        known = None
        if k == 1:
            inside = pairs == "inside" or (
                pairs == "auto"
                and _pairs_inside_baskets(pair_bound, enc.n_items, words.count() if n_words is None else n_words)
            )
            if inside:
                known = cut(_encoded_pairs(enc, baskets))
        level, words, size = grow(level, words, mode=mode, known=known, baskets=baskets if k == 1 else None)
        k += 1
        log.info("vertical level %d: %d itemsets", k, size)
        if size:
            run.levels.append((level, words, size))
    return run


def _decoded_itemsets(run: VerticalRun, baskets: DataFrame) -> DataFrame:
    frames = [lvl.select("items", "freq") for lvl, _, _ in run.levels]
    if run.extra is not None:
        frames.append(run.extra)
    if not frames:
        return empty_itemsets(baskets)
    return decode_items(union_all(frames), run.encoded)


def eclat(baskets: DataFrame, thr, max_len: int | None = None) -> DataFrame:
    """``items, tids, freq`` of every frequent itemset, by tidset intersection."""
    if max_len is not None:
        run = vertical_levels(baskets, thr, mode=TIDSET, max_len=max_len)
        if not run.levels:
            return empty_vertical(baskets)
        words = union_all([w for _, w, _ in run.levels])
        return decode_items(tids_from_words(words), run.encoded).select("items", "tids", "freq")
    run = vertical_levels(baskets, thr, mode=TIDSET, max_len=2)
    if not run.levels:
        return empty_vertical(baskets)
    words = union_all([w for _, w, _ in run.levels])
    found = [tids_from_words(words).select("items", "tids", "freq")]
    if len(run.levels) == 2:
        level, words2, _ = run.levels[-1]
        found.append(mine_classes(level, words2, with_tids=True).select("items", "tids", "freq"))
    return decode_items(union_all(found), run.encoded).select("items", "tids", "freq")


def vertical_itemsets(baskets: DataFrame, thr, mode: str = "mixed", max_len: int | None = None) -> DataFrame:
    """``items, freq`` of every frequent itemset, or of those with up to ``max_len`` items (no tids kept).

    Levels 1 and 2 are global; every class of frequent pairs (pairs sharing
    their first item) is then mined on its own, oversized classes first
    taking further global steps.
    """
    run = vertical_levels(baskets, thr, mode=mode, max_len=max_len or 2)
    if max_len is None and len(run.levels) == 2:
        level, words, _ = run.levels[-1]
        run.extra = mine_classes(level, words, mode=mode)
    return _decoded_itemsets(run, baskets)


def frequent_k_itemsets(baskets: DataFrame, k: int, thr) -> DataFrame:
    """``items, tids, freq`` of level ``k``, or of the deepest non-empty level below it."""
    run = vertical_levels(baskets, thr, mode=TIDSET, max_len=k)
    if not run.levels:
        return empty_vertical(baskets)
    level, words, size = run.levels[-1]
    return decoded_tidsets(level, words, size, run.encoded).select("items", "tids", "freq")


def top_threshold(baskets: DataFrame, k: int) -> int:
    """The support of the ``k``-th best pair, below which none of the ``k`` best itemsets can fall.

    Pairs of the most popular items give a first bound.  A pair that reaches it has
    no rarer items, so the search widens to all items that do.  With fewer than
    ``k`` pairs it is 1, as every itemset competes.
    """
    supports = cut(item_supports(baskets))
    n_items, popular, lowest = supports.count(), k, 1
    while True:
        best = supports.filter(F.col("freq") >= lowest).orderBy(F.desc("freq"), "item").limit(popular)
        pairs = in_basket_pairs(restrict_baskets(baskets, best, popular)).groupBy("items").agg(F.count("*").alias("freq"))
        found, least = pairs.orderBy(F.desc("freq")).limit(k).agg(F.count("*"), F.min("freq")).first()
        lowest = max(lowest, least) if found == k else lowest
        if popular >= n_items or supports.filter(F.col("freq") >= lowest).count() <= popular:
            return lowest
        popular *= 4


def top_itemsets(baskets: DataFrame, k: int) -> DataFrame:
    """``items, freq, rank`` of the ``k`` best supported itemsets of two or more items.

    Itemsets tied with the last one are returned too.  No threshold is needed:
    see :func:`top_threshold`.
    """
    baskets = cut(baskets)
    lowest = top_threshold(baskets, k)
    mined = cut(vertical_itemsets(baskets, Threshold(min_count=lowest)).filter(F.size("items") >= 2))
    greater = Window.orderBy(F.desc("freq")).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each support value, not for each itemset.
    ranks = mined.groupBy("freq").agg(F.count("*").alias("_n")).withColumn("rank", F.coalesce(F.sum("_n").over(greater), F.lit(0)) + 1)
    return mined.join(ranks.filter(F.col("rank") <= k), "freq").select("items", "freq", "rank")


@dataclass
class MiningReport:
    """Figures a run reports besides its rows."""

    n_transactions: int = 0
    min_count: int = 0
    n_frequent_items: int = 0
    level_k: int = 0
    n_level_k: int = 0


def peclat(baskets: DataFrame, thr, k: int = 3, report: MiningReport | None = None) -> DataFrame:
    """All frequent itemsets in three stages.

    1. index the frequent items as tidsets;
    2. grow globally to level ``k``, each itemset kept as a tidset or a
       diffset, whichever is smaller;
    3. mine every class of level-``k`` itemsets on its own.
    """
    run = vertical_levels(baskets, thr, mode="mixed", max_len=k)
    if report is not None:
        report.n_transactions, report.min_count = run.n_transactions, run.min_count
        report.n_frequent_items = run.encoded.n_items if run.encoded else 0
        report.level_k = k
        report.n_level_k = run.levels[-1][2] if len(run.levels) == k else 0
    if len(run.levels) == k:
        level, words, _ = run.levels[-1]
        run.extra = mine_classes(level, words, mode="mixed")
    return _decoded_itemsets(run, baskets)


def svt(
    baskets: DataFrame, thr, report: MiningReport | None = None, on_items: Callable[[int], None] | None = None
) -> DataFrame:
    """All frequent itemsets: rising-support item codes, in-basket pairs, then classes.

    Items are coded by rising support, so the early tidsets of each class are
    the small ones.  Pairs are counted inside baskets, triples by one global
    step, and each class of 3-itemsets is then mined on its own.  A whole class
    switches to diffsets once these are smaller than its tidsets.
    """
    run = vertical_levels(baskets, thr, mode="class", order="asc", max_len=3, pairs="inside", on_items=on_items)
    if report is not None:
        report.n_transactions, report.min_count = run.n_transactions, run.min_count
        report.n_frequent_items = run.encoded.n_items if run.encoded else 0
    if len(run.levels) == 3:
        level, words, _ = run.levels[-1]
        run.extra = mine_classes(level, words, mode="class")
    return _decoded_itemsets(run, baskets)


def grouped_itemsets(baskets: DataFrame, min_support, mode: str = "mixed") -> DataFrame:
    """``grp, items, freq``: every group's frequent itemsets, all groups in one run.

    ``baskets`` carries a ``grp`` column; each group has its own transaction
    count ``N_g`` and threshold ``ceil(min_support * N_g)`` (exact decimal
    arithmetic).  Items are coded per group, so classes never span groups and
    each class is mined against its own group's threshold.
    """
    from itemweave.functions.threshold import exact_fraction

    frac = exact_fraction(min_support)
    # ceil(n * p / q) in whole numbers
    least = F.expr(f"cast((n_g * cast({frac.numerator} as decimal(19,0)) + {frac.denominator - 1}) div {frac.denominator} as bigint)")
    baskets = cut(baskets.select("tid", "grp", "items"))
    sizes = baskets.agg(F.sum(F.size("items") * (F.size("items") - 1) / 2).alias("pairs")).first()
    per_group = baskets.groupBy("grp").agg(F.count(F.lit(1)).alias("n_g"))
    limits = per_group.select("grp", F.greatest(F.lit(1).cast("long"), least).alias("mc"))
    supports = baskets.select("grp", F.explode("items").alias("item")).groupBy("grp", "item").agg(
        F.count(F.lit(1)).alias("freq")
    )
    limits = cut(limits)
    single = cut(supports.join(broadcast_if_small(limits, limits.count()), "grp").where(F.col("freq") >= F.col("mc")))
    enc = encode_items(baskets, single, "item")
    run = VerticalRun(enc, 0, 0)
    if enc.n_items == 0:
        empty = empty_itemsets(baskets)
        return empty.select(F.lit(None).cast(baskets.schema["grp"].dataType).alias("grp"), "items", "freq")
    run = _grow_levels(run, sizes["pairs"] or 0, mode, 2, "auto")
    if len(run.levels) == 2:
        level, words, _ = run.levels[-1]
        run.extra = mine_classes(level, words, mode=mode)
    frames = [lvl.select("items", "freq") for lvl, _, _ in run.levels]
    if run.extra is not None:
        frames.append(run.extra)
    found = union_all(frames)
    groups = broadcast_if_small(enc.dictionary.select(F.col("code").alias("_first"), F.col("label").alias("grp")), enc.n_items)
    tagged = found.withColumn("_first", F.element_at("items", 1)).join(groups, "_first").drop("_first")
    return decode_items(tagged, enc).select("grp", "items", "freq")


MINERS = {
    "fpgrowth": fpgrowth,
    "apriori": apriori,
    "eclat": eclat,
    "vertical": vertical_itemsets,
    "peclat": peclat,
    "svt": svt,
}
