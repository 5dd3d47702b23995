"""Inverted indexes with tid lists, their merge, complements and mixsets.

These operators return the ``vertical`` shape (``items, tids, freq``) or
``mixed`` (plus ``kind``).  Internally tid sets travel as packed words (see
:mod:`itemweave.operators.vertical`); arrays are assembled only for output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemweave.operators.support import frequent_items, resolve_min_count, to_occurrences
from itemweave.operators.vertical import (
    DIFFSET,
    TIDSET,
    all_tid_words,
    decode_items,
    decoded_tidsets,
    encode_itemsets,
    grow,
    item_codes,
    tids_from_words,
    words_from_tids,
)
from itemweave.session import broadcast_if_small, cut

# Parts that the words of all transactions are dealt into when items are set against them.
WORD_PARTS = 64


def to_vertical(baskets: DataFrame, thr=None, min_count: int | None = None) -> DataFrame:
    """``items, tids, freq``: each item (or each frequent item) with its sorted tids."""
    occ = to_occurrences(baskets)
    if thr is not None or min_count is not None:
        if min_count is None:
            _, min_count = resolve_min_count(baskets, thr)
        keep = frequent_items(baskets, thr, min_count=min_count)
        occ = occ.join(keep.select("item"), "item", "left_semi")
    words = words_from_tids(occ.select(F.array("item").alias("items"), "tid"))
    return tids_from_words(words).select("items", "tids", "freq")


def index_words(rows: DataFrame, n_rows: int = 0) -> DataFrame:
    """``items, w, bits`` over ``tid, item`` rows, null items skipped, no threshold."""
    held = rows.where(F.col("item").isNotNull()).select(F.array("item").alias("items"), "tid")
    return words_from_tids(held, n_rows=n_rows)


def index_rows(rows: DataFrame) -> DataFrame:
    """``items, tids, freq`` over ``tid, item`` rows, null items skipped, no threshold."""
    return tids_from_words(index_words(rows)).select("items", "tids", "freq")


def merge_words(*indexes: DataFrame) -> DataFrame:
    """Union of indexes stored as ``items, w, bits``.

    A row stands for 64 transactions, so a popular item is merged by many tasks.
    """
    return reduce(DataFrame.unionByName, indexes).groupBy("items", "w").agg(F.bit_or("bits").alias("bits"))


def merge_tidsets(*verticals: DataFrame) -> DataFrame:
    """Union of partial indexes: tids merged per itemset, support recounted.

    Inputs must not be thresholded.  Tids found in two inputs count once.  Indexes
    that are stored as words are merged by :func:`merge_words`, without their lists.
    """
    merged = merge_words(*(_words_of(v) for v in verticals))
    return tids_from_words(merged).select("items", "tids", "freq")


def complement_tidsets(baskets: DataFrame, thr, min_count: int | None = None, frequent: DataFrame | None = None) -> DataFrame:
    """``items, tids, freq, kind='diffset'``: for each frequent item, the tids lacking it.

    An item's words are taken out of the words of all transactions, so the work
    is that of the result's packed form.  ``frequent`` (``item, freq``) may name
    the items to complement.  An item in every basket has an empty diffset.
    """
    if frequent is None:
        frequent = frequent_items(baskets, thr, min_count=min_count)
    frequent = cut(frequent.select("item", "freq"))
    n_items = frequent.count()
    held = to_occurrences(baskets).join(broadcast_if_small(frequent.select("item"), n_items), "item", "left_semi")
    held_words = words_from_tids(held, key="item").select("item", "w", F.col("bits").alias("_held"))
    # Every item meets every word; both sides are dealt into parts, so tasks share the pairs.
    every = all_tid_words(baskets).withColumn("_part", F.pmod(F.xxhash64("w"), F.lit(WORD_PARTS)))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(WORD_PARTS - 1).cast("long")))
    pairs = frequent.select("item", parts.alias("_part")).join(every, "_part").join(held_words, ["item", "w"], "left")
    lacking = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("_held", F.lit(0).cast("long"))))
    words = pairs.select("item", "w", lacking.alias("bits")).where("bits <> 0")
    out = frequent.join(tids_from_words(words, key="item").select("item", "tids"), "item", "left")
    tids = F.coalesce("tids", F.array().cast("array<bigint>"))
    return out.select(F.array("item").alias("items"), tids.alias("tids"), "freq", F.lit(DIFFSET).alias("kind"))


def _empty_mixed(baskets: DataFrame) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("items", T.ArrayType(baskets.schema["items"].dataType.elementType)),
            T.StructField("tids", T.ArrayType(T.LongType())),
            T.StructField("freq", T.LongType()),
            T.StructField("kind", T.StringType()),
        ]
    )
    return baskets.sparkSession.createDataFrame([], schema)


def to_mixsets(baskets: DataFrame, thr) -> DataFrame:
    """``items, tids, freq, kind``: the tidset when ``2*freq < N``, otherwise the diffset."""
    n, min_count = resolve_min_count(baskets, thr)
    freq = frequent_items(baskets, thr, min_count=min_count)
    small = freq.where(F.lit(2) * F.col("freq") < F.lit(n))
    occ = to_occurrences(baskets).join(small.select("item"), "item", "left_semi")
    tidsets = tids_from_words(words_from_tids(occ.select(F.array("item").alias("items"), "tid"))).select(
        "items", "tids", "freq", F.lit(TIDSET).alias("kind")
    )
    diffs = complement_tidsets(baskets, thr, frequent=freq.where(F.lit(2) * F.col("freq") >= F.lit(n)))
    return tidsets.unionByName(diffs)


def extend_diffsets_pairs(baskets: DataFrame, thr) -> DataFrame:
    """``items, tids, freq, kind`` for frequent pairs {x, y}, relative to their first item x.

    A pair keeps its tidset when ``2*freq < freq({x})``, otherwise its diffset
    ``t(x) - t(y)``, so that ``freq({x}) - |tids| = freq``.
    """
    from itemweave.plans.miners import vertical_levels

    run = vertical_levels(baskets, thr, mode="mixed", max_len=2)
    if len(run.levels) < 2:
        return _empty_mixed(baskets)
    level, words, size = run.levels[1]
    return decoded_tidsets(level, words, size, run.encoded).select("items", "tids", "freq", "kind")


def _words_of(vertical: DataFrame) -> DataFrame:
    return words_from_tids(vertical.select("items", F.explode("tids").alias("tid")))


def _level_of(vertical: DataFrame, min_count: int) -> DataFrame:
    kind = F.col("kind") if "kind" in vertical.columns else F.lit(TIDSET)
    return vertical.select(
        "items", F.col("freq").cast("long"), kind.alias("kind"), F.lit(0).cast("long").alias("grp"),
        F.lit(int(min_count)).cast("long").alias("mc"),
    )


def _as_arrays(level: DataFrame, words: DataFrame) -> DataFrame:
    tids = tids_from_words(words).select("items", "tids")
    empty = F.array().cast("array<bigint>")
    return level.join(tids, "items", "left").select("items", F.coalesce("tids", empty).alias("tids"), "freq", "kind")


def supporting_transactions(vertical: DataFrame, candidates: DataFrame) -> DataFrame:
    """``items, tids, freq``: each candidate's tids, intersected from its two prefix parents.

    ``vertical`` holds tidsets of the k-itemsets; a candidate with a missing
    parent is dropped, one whose parents share no tid gets an empty list.
    """
    from itemweave.operators.candidates import supporting_words

    k1 = candidates.select("items").distinct()
    parents = vertical.select(F.col("items").alias("_p"))
    px = F.slice("items", 1, F.size("items") - 1)
    py = F.concat(F.slice("items", 1, F.size("items") - 2), F.slice("items", -1, 1))
    kept = k1.join(parents, px == F.col("_p"), "left_semi").join(parents, py == F.col("_p"), "left_semi")
    codes = item_codes(vertical)
    kept = cut(encode_itemsets(kept, codes))
    found = tids_from_words(supporting_words(_words_of(encode_itemsets(vertical, codes)), kept)).select("items", "tids")
    empty = F.array().cast("array<bigint>")
    out = kept.join(found, "items", "left").select("items", F.coalesce("tids", empty).alias("tids"))
    return decode_items(out.select("items", "tids", F.size("tids").cast("long").alias("freq")), codes)


def _extended(vertical: DataFrame, min_count: int, mode: str) -> DataFrame:
    codes = item_codes(vertical)
    coded = cut(encode_itemsets(vertical, codes))
    level, words, _ = grow(_level_of(coded, min_count), _words_of(coded), mode=mode)
    return decode_items(_as_arrays(level, words), codes)


def extend_tidsets(vertical: DataFrame, min_count: int) -> DataFrame:
    """One Eclat step: members of each class paired, tids intersected, frequent ones kept."""
    return _extended(vertical, min_count, TIDSET).drop("kind")


def extend_diffsets(mixed: DataFrame, min_count: int) -> DataFrame:
    """One dEclat step on ``mixed`` rows: each result kept as a tidset or a diffset.

    Diffsets are relative to the itemset's prefix (``freq(P) - |d| = freq``);
    the four combination rules are those of :mod:`itemweave.operators.vertical`.
    """
    return _extended(mixed, min_count, "mixed")
