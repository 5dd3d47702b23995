"""Vertical (inverted-index) mining on packed transaction-id bitmaps.

A tid set is stored as rows ``(items, w, bits)``: word ``w = tid >> 6`` and a
64-bit mask of the tids ``w*64 .. w*64+63`` it holds; all-zero words are not
stored.  Every row has a fixed, small size whatever the support of the item,
so a hot item spreads over many rows instead of forming one huge array, and
intersection, difference and counting work on 64 tids at a time, where the words
of a class lie (see :mod:`itemweave.operators.class_words`).

Diffsets follow Zaki and Gouda: for ``PX`` with prefix ``P``,
``d(PX) = t(P) - t(PX)`` and ``freq(PX) = freq(P) - |d(PX)|``.  A growth
step joins two members ``PX``, ``PY`` (X before Y) of one class:

======== ======== =================================== ======================
PX       PY       result                              freq(PXY)
======== ======== =================================== ======================
tidset   tidset   t = tx & ty   or  d = tx & ~ty      \\|t\\|
tidset   diffset  t = tx & ~dy  or  d = tx & dy       \\|t\\|
diffset  tidset   t = ty & ~dx                        \\|t\\|
diffset  diffset  d = dy & ~dx                        freq(PX) - \\|d\\|
======== ======== =================================== ======================

Where both forms are possible the smaller is kept: a tidset when
``2 * freq(PXY) < freq(PX)``, else a diffset.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemweave.operators.class_words import DIFFSET, TIDSET, combined_words, pair_counts
from itemweave.operators.support import in_basket_pairs, rank_items, to_occurrences
from itemweave.session import BROADCAST_ROWS, broadcast_if_small, cut, in_small_parts

WORD_SHIFT = 6  # 64 tids per word
# Words that are opened into tids at once.
WORDS_TOGETHER = 100_000


def word_of(tid: str = "tid"):
    return F.shiftright(F.col(tid), WORD_SHIFT)


def bit_of(tid: str = "tid"):
    # The shift amount is a column, which only the SQL form of shiftleft accepts.
    return F.expr(f"shiftleft(1L, cast(`{tid}` & 63 as int))")


def words_from_tids(rows: DataFrame, key: str = "items", tid: str = "tid", n_rows: int = 0) -> DataFrame:
    """``key, w, bits`` from rows ``key, tid`` (repeats are harmless); ``n_rows``, if known, shares them among enough tasks."""
    placed = rows.select(key, word_of(tid).alias("w"), bit_of(tid).alias("bits"))
    return in_small_parts(placed, n_rows, key, "w").groupBy(key, "w").agg(F.bit_or("bits").alias("bits"))


def tids_from_words(words: DataFrame, key: str = "items", n_rows: int = 0) -> DataFrame:
    """``key, tids, freq``: the sorted tids of each key, decoded from its words.

    Each word of a key comes once.  Words are brought together still packed, and
    opened a few at a time, as they can hold 64 times as many tids.  ``n_rows``, if
    known, shares the words among enough tasks.
    """
    packed = in_small_parts(words, n_rows, key).groupBy(key).agg(F.sort_array(F.collect_list(F.struct("w", "bits"))).alias("_words"))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch.column("_words")).to_numpy())
            start = 0
            while start < len(ends):
                # As many keys as fit, one at least.
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + WORDS_TOGETHER, side="right")))
                some = batch.slice(start, stop - start)
                rows = some.column("_words").flatten()
                w, bits = (rows.field(c).to_numpy() for c in ("w", "bits"))
                held = np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
                counts = np.append(0, np.cumsum(np.bitwise_count(bits.view(np.uint64)), dtype=np.int64))
                offsets = counts[np.append(0, ends[start:stop] - before)]
                tids = pa.ListArray.from_arrays(offsets.astype(np.int32), w[held >> WORD_SHIFT] * 64 + (held & 63))
                yield pa.RecordBatch.from_arrays([some.column(key), tids, pa.array(np.diff(offsets))], [key, "tids", "freq"])
                start = stop

    return packed.mapInArrow(opened, T.StructType([packed.schema[key], *T.StructType.fromDDL("tids array<long>, freq long")]))


def all_tid_words(baskets: DataFrame) -> DataFrame:
    """``w, bits`` covering every transaction id, empty baskets included."""
    return baskets.groupBy(word_of("tid").alias("w")).agg(F.bit_or(bit_of("tid")).alias("bits"))


@dataclass
class Encoded:
    """Frequent items under integer codes whose order is the mining order."""

    dictionary: DataFrame  # item, freq, code (int), grp (long), mc (long), and for groups their label
    occurrences: DataFrame | None  # tid, code
    n_items: int


def encode_items(
    baskets: DataFrame, frequent: DataFrame, order: str = "item", min_count: int | None = None, n_items: int | None = None
) -> Encoded:
    """Give each frequent item a 0-based code in ``order`` and encode its occurrences.

    With ``order='item'`` code order equals item order, so sorted code arrays
    decode to sorted item arrays.  ``frequent`` holds ``item, freq`` and either
    ``min_count`` is given or it carries per-group ``grp, mc`` columns
    (baskets then carry ``grp`` too, and codes are ordered by group, then item).
    """
    n_items = frequent.count() if n_items is None else n_items
    if "grp" in frequent.columns:
        keys = ["grp", "item"] if order == "item" else ["grp", F.col("freq").asc() if order == "asc" else F.col("freq").desc(), "item"]
        # Frequent items per group are few (counted above); one sorted window numbers them.
        ranked = frequent.select("grp", "item", "freq", "mc", (F.row_number().over(Window.orderBy(*keys)) - 1).cast("int").alias("code"))
        lookup = broadcast_if_small(ranked.select("grp", "item", "code"), n_items)
        occ = baskets.select("tid", "grp", F.explode("items").alias("item")).join(lookup, ["grp", "item"])
        # A group may be a date or a name; the levels know it by its first code.
        first_code = F.min("code").over(Window.partitionBy("grp")).cast("long")
        ranked = ranked.select("item", "freq", "code", first_code.alias("grp"), "mc", F.col("grp").alias("label"))
        return Encoded(ranked, occ.select("tid", "code"), n_items)
    # Ranks follow a total order (support, then item), so recomputing them is deterministic.
    ranked = rank_items(frequent, order, n_items).select(
        "item", "freq", F.col("rank").alias("code"), F.lit(0).cast("long").alias("grp"),
        F.lit(int(min_count)).cast("long").alias("mc"),
    )
    occ = to_occurrences(baskets).join(broadcast_if_small(ranked.select("item", "code"), n_items), "item")
    return Encoded(ranked.select("item", "freq", "code", "grp", "mc"), occ.select("tid", "code"), n_items)


def encode_baskets(baskets: DataFrame, enc: Encoded) -> DataFrame:
    """``tid, items``: the ascending codes of each basket's frequent items, if it has two or more.

    Baskets are encoded where they lie.  Only a dictionary that is too large to be
    sent to every task needs a shuffle.
    """
    if enc.n_items > BROADCAST_ROWS:
        gathered = enc.occurrences.groupBy("tid").agg(F.array_sort(F.collect_list("code")).alias("items"))
        return gathered.where(F.size("items") >= 2)
    known = enc.dictionary.select("item", "code").toArrow()
    names, codes = known.column("item").combine_chunks(), known.column("code").to_numpy().astype(np.int64)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("items")
            place = pc.index_in(lists.flatten(), value_set=names.cast(lists.type.value_type))
            row = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            row, code = row[place.is_valid().to_numpy(zero_copy_only=False)], codes[place.drop_null().to_numpy()]
            counts = np.bincount(row, minlength=len(lists))
            several = counts >= 2
            order = np.lexsort((code, row))
            code = code[order][several[row[order]]].astype(np.int32)
            items = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts[several])).astype(np.int32), code)
            yield pa.RecordBatch.from_arrays([batch.column("tid").filter(pa.array(several)), items], ["tid", "items"])

    schema = T.StructType([baskets.schema["tid"], T.StructField("items", T.ArrayType(T.IntegerType()))])
    return baskets.select("tid", "items").mapInArrow(encoded, schema)


def _translated(df: DataFrame, enc: Encoded, source: str, target: str) -> DataFrame:
    keyed = df.withColumn("_key", F.col("items"))
    exploded = keyed.select("_key", F.explode("items").alias(source))
    looked_up = exploded.join(broadcast_if_small(enc.dictionary.select("code", "item"), enc.n_items), source)
    translated = looked_up.groupBy("_key").agg(F.array_sort(F.collect_list(target)).alias("items"))
    return keyed.drop("items").join(translated, "_key").select("items", *(c for c in df.columns if c != "items"))


def decode_items(df: DataFrame, enc: Encoded) -> DataFrame:
    """Replace the codes in ``items`` by their items, ascending in item order."""
    return _translated(df, enc, "code", "item")


def encode_itemsets(df: DataFrame, enc: Encoded) -> DataFrame:
    """Replace the items in ``items`` by their codes, ascending; every item has a code."""
    return _translated(df, enc, "item", "code")


def item_codes(itemsets: DataFrame) -> Encoded:
    """Codes in item order for all items that occur in ``itemsets``."""
    items = cut(itemsets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("freq")))
    n_items = items.count()
    return Encoded(cut(rank_items(items, "item", n_items).withColumnRenamed("rank", "code")), None, n_items)


def decoded_tidsets(level: DataFrame, words: DataFrame, size: int, enc: Encoded) -> DataFrame:
    """A level of ``size`` itemsets with their ``tids`` (an empty list without words), codes replaced by items.

    The items are looked up apart from the tid lists and join these where they are
    made, as lists may be long.
    """
    none = F.lit(0).cast("long")
    held = tids_from_words(words.unionByName(level.select("items", none.alias("w"), none.alias("bits"))), n_rows=words.count())
    named = decode_items(level.withColumn("_codes", F.col("items")), enc)
    return held.select(F.col("items").alias("_codes"), "tids").join(broadcast_if_small(named, size), "_codes").drop("_codes")


LEVEL_COLUMNS = ["items", "freq", "kind", "grp", "mc"]


def singleton_level(enc: Encoded) -> tuple[DataFrame, DataFrame]:
    """Level 1 as tidsets: ``(items, freq, kind, grp, mc)`` and its words."""
    level = enc.dictionary.select(F.array("code").alias("items"), "freq", F.lit(TIDSET).alias("kind"), "grp", "mc")
    words = words_from_tids(enc.occurrences.select(F.array("code").alias("items"), "tid"))
    return level, words


def pairs_for(known: DataFrame, level: DataFrame) -> DataFrame:
    """Parent pairs of known (k+1)-itemsets: ``px`` drops the last item, ``py`` the one before."""
    base = known.select(
        F.col("items").alias("cand"),
        F.slice("items", 1, F.size("items") - 1).alias("px"),
        F.concat(F.slice("items", 1, F.size("items") - 2), F.slice("items", -1, 1)).alias("py"),
    )
    lx = level.select(F.col("items").alias("px"), F.col("freq").alias("fx"), F.col("kind").alias("kx"), "grp", "mc")
    ly = level.select(F.col("items").alias("py"), F.col("kind").alias("ky"))
    return base.join(lx, "px").join(ly, "py").select("px", "py", "fx", "kx", "ky", "grp", "mc", "cand")


def _store_plan(counted: DataFrame, mode: str) -> DataFrame:
    """The stored form of each frequent candidate, and how to build its words."""
    px = F.slice("cand", 1, F.size("cand") - 1)
    py = F.concat(F.slice("cand", 1, F.size("cand") - 2), F.slice("cand", -1, 1))
    tt = (F.col("kx") == TIDSET) & (F.col("ky") == TIDSET)
    td = (F.col("kx") == TIDSET) & (F.col("ky") == DIFFSET)
    dt = (F.col("kx") == DIFFSET) & (F.col("ky") == TIDSET)
    freq, prefix_freq = F.col("freq"), F.col("fx")
    if mode == "class":
        # All results with one parent x take the same form.
        same_class = Window.partitionBy(px)
        freq, prefix_freq = F.sum("freq").over(same_class), F.sum("fx").over(same_class)
    smaller_tidset = F.lit(2) * freq < prefix_freq
    if mode == TIDSET:
        kind = F.lit(TIDSET)
    elif mode == DIFFSET:
        kind = F.when(dt, F.lit(TIDSET)).otherwise(F.lit(DIFFSET))
    else:
        kind = F.when(dt, F.lit(TIDSET)).when(tt | td, F.when(smaller_tidset, F.lit(TIDSET)).otherwise(F.lit(DIFFSET))).otherwise(F.lit(DIFFSET))
    staged = counted.select("cand", "freq", "kx", "ky", "grp", "mc", kind.alias("kind"), px.alias("px"), py.alias("py"))
    first = F.when(F.col("kx") == TIDSET, F.col("px")).otherwise(F.col("py"))
    second = F.when(F.col("kx") == TIDSET, F.col("py")).otherwise(F.col("px"))
    # tt: t = x & y, d = x & ~y;  td: t = x & ~dy, d = x & dy;  dt: t = y & ~dx;  dd: d = dy & ~dx
    is_and = (tt & (F.col("kind") == TIDSET)) | (td & (F.col("kind") == DIFFSET))
    op = F.when(is_and, F.lit("and")).otherwise(F.lit("andnot"))
    return staged.select("cand", "freq", "kind", "grp", "mc", first.alias("A"), second.alias("B"), op.alias("op"))


def _pair_words(stored: DataFrame, words: DataFrame, baskets: DataFrame, n_pairs: int) -> DataFrame:
    """``items, w, bits`` of planned pairs: tidsets from inside ``baskets``, diffsets from the words of their items."""
    together = F.col("kind") == TIDSET
    wanted = broadcast_if_small(stored.where(together).select(F.col("cand").alias("items")), n_pairs)
    found = words_from_tids(in_basket_pairs(baskets, "tid").join(wanted, "items"))
    apart = stored.where(~together)
    if apart.isEmpty():
        return found
    used = apart.select(F.explode(F.array("A", "B")).alias("items")).distinct()
    return found.unionByName(combined_words(apart, cut(words.join(used, "items"))).withColumnRenamed("cand", "items"))


def grow(
    level: DataFrame, words: DataFrame, mode: str = TIDSET, known: DataFrame | None = None, baskets: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, int]:
    """One vertical step: frequent (k+1)-itemsets with their stored words.

    ``level`` is ``items, freq, kind, grp, mc`` for the frequent k-itemsets
    (``mc`` is the threshold of the itemset's group) and ``words`` their
    stored words.  ``mode`` says how results are stored: as ``tidset`` or
    ``diffset`` where possible, or as the smaller of both, chosen for each itemset
    (``mixed``) or for all that grow from one parent (``class``).  ``known``
    (``items, freq``), when given, already holds the frequent (k+1)-itemsets, as
    from in-basket pair counting, so only their words are built.  Those of pairs
    come from inside the encoded ``baskets``, if given.  Returns the new
    level, its words and its size; both tables are checkpointed.
    """
    if known is not None:
        pairs = pairs_for(known.select("items"), level)
        counted = pairs.join(known.select(F.col("items").alias("cand"), "freq"), "cand")
    else:
        counted = pair_counts(level, words).where(F.col("freq") >= F.col("mc"))
    stored = cut(_store_plan(counted, mode))
    n_next = stored.count()
    new_level = stored.select(F.col("cand").alias("items"), "freq", "kind", "grp", "mc")
    if n_next == 0:
        return new_level, level.sparkSession.createDataFrame([], words.schema), 0
    if baskets is not None:
        return new_level, cut(_pair_words(stored, words, baskets, n_next)), n_next
    return new_level, cut(combined_words(stored, words).withColumnRenamed("cand", "items")), n_next
