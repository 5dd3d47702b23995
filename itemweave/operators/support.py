"""Support counting, thresholds, ranks and result ordering.

Every operator takes normalised baskets (``tid, items``: one row per
transaction, items distinct), so an item's support is a plain count of its
occurrences.  Counts are hash aggregates; Spark combines them on the map side
before the shuffle, which also absorbs hot items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemweave.functions.threshold import as_threshold
from itemweave.operators.ordering import rank_by
from itemweave.session import broadcast_if_small, cut

ITEMSET_COLUMNS = ["items", "freq"]
# Rankings of at most this many rows are numbered in a single sorted window.
SMALL_RANKING = 1_000_000
# Members of a class that one join key pairs with the rest of the class.
CLASS_BLOCK = 500

def transaction_count(baskets: DataFrame) -> int:
    """N: the number of transactions, empty ones included."""
    return baskets.count()

def absolute_min_count(baskets: DataFrame, thr, n: int | None = None) -> int:
    """The threshold as a count; transactions are only counted for a share."""
    t = as_threshold(thr)
    return int(t.min_count) if t.min_count is not None else resolve_min_count(baskets, thr, n)[1]

def resolve_min_count(baskets: DataFrame, thr, n: int | None = None) -> tuple[int, int]:
    """``(N, min_count)`` for a share or a count."""
    n = transaction_count(baskets) if n is None else n
    return n, as_threshold(thr).count_for(n)

def to_occurrences(baskets: DataFrame) -> DataFrame:
    """``tid, item``: one row per item per transaction (empty baskets give none)."""
    return baskets.select("tid", F.explode("items").alias("item"))

def item_supports(baskets: DataFrame) -> DataFrame:
    """``item, freq`` for every item that occurs."""
    return baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))

def distinct_items(baskets: DataFrame) -> DataFrame:
    """``item``: the item universe, which is the level-1 candidate list."""
    return baskets.select(F.explode("items").alias("item")).distinct()

def frequent_items(baskets: DataFrame, thr, n: int | None = None, min_count: int | None = None) -> DataFrame:
    """``item, freq`` of single items with ``freq >= min_count``."""
    if min_count is None:
        min_count = absolute_min_count(baskets, thr, n)
    return item_supports(baskets).where(F.col("freq") >= F.lit(min_count))

def restrict_baskets(baskets: DataFrame, keep: DataFrame, n_keep: int | None = None) -> DataFrame:
    """``tid, items`` with only the items listed in ``keep.item``; emptied baskets vanish.

    ``keep`` is broadcast when its counted size is small; otherwise the
    semi-join shuffles, and AQE splits a hot item's partition.
    """
    n_keep = keep.count() if n_keep is None else n_keep
    occ = to_occurrences(baskets).join(broadcast_if_small(keep.select("item"), n_keep), "item", "left_semi")
    return occ.groupBy("tid").agg(F.array_sort(F.collect_list("item")).alias("items"))

def in_basket_pairs(baskets: DataFrame, *kept: str) -> DataFrame:
    """``items``: every pair ``[x, y]`` with x before y of each sorted basket, after its ``kept`` columns.

    Each item is paired with those after it in a row of its own, so no row
    holds all pairs of a long basket.
    """
    first = baskets.where(F.size("items") >= 2).select(*kept, "items", F.posexplode("items").alias("_i", "_x"))
    after = F.slice("items", F.col("_i") + 2, F.size("items"))
    return first.select(*kept, F.explode(F.transform(after, lambda y: F.array(F.col("_x"), y))).alias("items"))

def frequent_pairs(
    baskets: DataFrame,
    thr,
    n: int | None = None,
    min_count: int | None = None,
    frequent: DataFrame | None = None,
) -> DataFrame:
    """``items, freq`` of frequent 2-itemsets, formed only inside baskets.

    Pairs that never occur together are never generated: each basket is cut
    down to its frequent items and paired inside the row, then the pairs are
    counted with a partial (map-side) aggregate.
    """
    # Read for the threshold, for single items and for pairs, but built once.
    baskets = cut(baskets.select("tid", "items"))
    if min_count is None:
        min_count = absolute_min_count(baskets, thr, n)
    if frequent is None:
        frequent = frequent_items(baskets, thr, min_count=min_count)
    pairs = in_basket_pairs(restrict_baskets(baskets, frequent))
    return pairs.groupBy("items").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= F.lit(min_count))

def filter_support(itemsets: DataFrame, thr, n: int, strict: bool = False) -> DataFrame:
    """Rows at or above the threshold; ``strict`` keeps only ``freq > s*N``, compared exactly.

    ``freq > s*N`` with ``s = p/q`` is ``freq*q > p*N``, done in integers.
    """
    t = as_threshold(thr)
    if not strict:
        return itemsets.where(F.col("freq") >= F.lit(t.count_for(n)))
    if t.min_count is not None:
        return itemsets.where(F.col("freq") > F.lit(t.min_count))
    from itemweave.functions.threshold import exact_fraction

    frac = exact_fraction(t.min_support)
    lhs = F.col("freq").cast("decimal(38,0)") * F.lit(frac.denominator).cast("decimal(38,0)")
    rhs = F.lit(frac.numerator * n).cast("decimal(38,0)")
    return itemsets.where(lhs > rhs)

def rank_items(frequent: DataFrame, order: str = "desc", n: int | None = None) -> DataFrame:
    """``item, freq, rank``: 0-based rank by falling support, rising support or item.

    Ties are broken by item, ascending.
    """
    if order == "desc":
        keys = [F.col("freq").desc(), F.col("item").asc()]
    elif order == "asc":
        keys = [F.col("freq").asc(), F.col("item").asc()]
    elif order == "item":
        keys = [F.col("item").asc()]
    else:
        raise ValueError("order must be 'desc', 'asc' or 'item'")
    n = frequent.count() if n is None else n
    if n <= SMALL_RANKING:
        # Few rows: one sorted window is cheaper than a distributed numbering.
        ranked = frequent.select("item", "freq", (F.row_number().over(Window.orderBy(*keys)) - 1).alias("rank"))
    else:
        ranked = rank_by(frequent.select("item", "freq"), keys, out_col="rank", start=0)
    return ranked.select("item", "freq", F.col("rank").cast("int").alias("rank"))

def prefix_of(items: str = "items"):
    """All but the last element: the equivalence-class key."""
    return F.slice(F.col(items), 1, F.size(F.col(items)) - 1)

def join_members(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """All pairs of left and right rows within each class of ``keys``.

    A large class, such as that of all single items, is spread over as many join
    keys as it has blocks of :data:`CLASS_BLOCK` left rows, so no task forms all
    of its pairs.
    """
    blocks = left.groupBy(*keys).agg(F.ceil(F.count("*") / CLASS_BLOCK).alias("_blocks"))
    dealt = left.join(blocks, keys).withColumn("_block", F.pmod(F.xxhash64(*left.columns), "_blocks")).drop("_blocks")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    return dealt.join(right.join(blocks, keys).withColumn("_block", every).drop("_blocks"), [*keys, "_block"]).drop("_block")

def equivalence_classes(level: DataFrame) -> DataFrame:
    """``prefix, n_members``: itemsets grouped by all but their last item."""
    return level.groupBy(prefix_of().alias("prefix")).agg(F.count(F.lit(1)).alias("n_members"))

def sort_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets with ``pos``: 1-based report order by length, then items."""
    keyed = itemsets.withColumn("_k", F.size("items"))
    return rank_by(keyed, ["_k", "items"], out_col="pos").drop("_k")

def longest_itemsets(itemsets: DataFrame) -> DataFrame:
    """All itemsets of the greatest length found (the deepest level)."""
    keyed = itemsets.withColumn("_k", F.size("items"))
    deepest = keyed.agg(F.max("_k").alias("_k"))
    # A one-row table: broadcasting it is always safe.
    return keyed.join(F.broadcast(deepest), "_k", "left_semi").drop("_k")

def with_length(itemsets: DataFrame) -> DataFrame:
    return itemsets.withColumn("k", F.size("items").cast("int"))

def level_counts(itemsets: DataFrame) -> dict[int, int]:
    """Number of itemsets per length (a small action)."""
    return {r["k"]: r["n"] for r in with_length(itemsets).groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}


def mining_summary(baskets: DataFrame, thr, itemsets: DataFrame | None = None) -> DataFrame:
    """One row: ``n_transactions, min_count, n_frequent_items, n_itemsets``.

    ``itemsets`` (all frequent itemsets) may be given; otherwise only the
    single items are counted and ``n_itemsets`` is null.
    """
    n, min_count = resolve_min_count(baskets, thr)
    singles = frequent_items(baskets, thr, min_count=min_count).count()
    total = itemsets.count() if itemsets is not None else None
    return baskets.sparkSession.createDataFrame(
        [(n, min_count, singles, total)],
        "n_transactions bigint, min_count bigint, n_frequent_items bigint, n_itemsets bigint",
    )
