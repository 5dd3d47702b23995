"""Pairing the members of prefix classes where their tid words lie.

Itemsets that share all but their last item form a class, and only they are
paired.  Spark brings the words of a class together once, and numpy combines
them there, so candidates never multiply the words that are moved:
:func:`pair_counts` returns one partial count for a pair, :func:`combined_words`
the words of the results asked for.

Counts add up over words, so a large class is dealt into parts by word, and each
part fits a task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemweave.operators.support import prefix_of
from itemweave.session import broadcast_if_small

# The per-class functions travel to the Python workers by value, so executors
# need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIDSET, DIFFSET = "tidset", "diffset"

# Members x distinct words (8 bytes each) of a part of a class.
PART_CELLS = 2_000_000
# Words that are combined at once.
CELLS_TOGETHER = 500_000
# Words that are counted at once, few enough for a processor's cache.
COUNTED_CELLS = 32_000


def class_sizes(words: DataFrame) -> DataFrame:
    """``_prefix, m, w``: members and distinct words of every class, by the words' own count."""
    return words.groupBy(prefix_of().alias("_prefix")).agg(
        F.approx_count_distinct(F.element_at("items", -1)).alias("m"), F.approx_count_distinct("w").alias("w")
    )


def member_rows(level: DataFrame) -> DataFrame:
    """``_prefix, last, freq, diff, grp, mc`` of the itemsets of a level."""
    diff = (F.col("kind") == DIFFSET).alias("diff")
    return level.select(prefix_of().alias("_prefix"), F.element_at("items", -1).alias("last"), "freq", diff, "grp", "mc")


def word_rows(words: DataFrame) -> DataFrame:
    return words.select(prefix_of().alias("_prefix"), F.element_at("items", -1).alias("last"), "w", "bits")


def every_part() -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)


def part_of_word() -> Column:
    return F.array(F.pmod(F.xxhash64("w"), F.col("parts")))


def in_parts(rows: DataFrame, large: DataFrame, n_large: int, places: Column) -> DataFrame:
    """Add ``parts`` and ``part``: the ``places`` of a large class (``_prefix, parts``), and part 0 of 1 for others.

    Only classes beyond a limit are large, so they are few.
    """
    dealt = rows.join(broadcast_if_small(large, n_large), "_prefix", "left").fillna(1, ["parts"])
    return dealt.withColumn("part", F.explode(places))


def read_class(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
    """A part of a class: its lasts, its distinct words, the bits of each last (rows) in each word, and its other rows."""
    held, others = [], []
    for batch in batches:
        has_word = batch.column("w").is_valid()
        held.append(batch.select(["last", "w", "bits"]).filter(has_word))
        # The prefix is known from the key and would fill most of the memory.
        others.append(batch.drop_columns(["_prefix", "w", "bits"]).filter(pc.invert(has_word)))
    rows, other = pa.Table.from_batches(held), pa.Table.from_batches(others)
    last, w, bits = (rows.column(c).to_numpy() for c in ("last", "w", "bits"))
    lasts = np.unique(np.concatenate([last, *(other.column(c).to_numpy() for c in ("last", "second") if c in other.column_names)]))
    words, place = np.unique(w, return_inverse=True)
    dense = np.zeros((len(lasts), len(words)), dtype=np.uint64)
    dense[np.searchsorted(lasts, last), place] = bits.astype(np.int64).view(np.uint64)
    return lasts, words, dense, other


def members_of(lasts: np.ndarray, other: pa.Table) -> tuple[np.ndarray, ...]:
    """``freq, diff, grp, mc`` of the members, in the order of ``lasts``."""
    order = np.argsort(other.column("last").to_numpy())
    return tuple(other.column(c).to_numpy()[order] for c in ("freq", "diff", "grp", "mc"))


def count_with_others(x: np.ndarray, x_diff: bool, others: np.ndarray, diff: np.ndarray) -> np.ndarray:
    """Tids that x and each of the others give together: in the result's tidset, or for two diffsets in its diffset.

    The words go through one small buffer, as fresh memory costs more than the counting.
    """
    mask = ~x if x_diff else x
    counts = np.empty(len(others), dtype=np.int64)
    step = max(1, COUNTED_CELLS // max(1, len(x)))
    buffer = np.empty((min(step, len(others)), len(x)), dtype=np.uint64)
    for k in range(0, len(others), step):
        some = others[k : k + step]
        both = np.bitwise_and(some, mask, out=buffer[: len(some)])
        counts[k : k + step] = np.bitwise_count(both).sum(axis=1, dtype=np.int64)
    # The tids of a diffset are those that x loses.
    return counts if x_diff else np.where(diff, np.bitwise_count(x).sum(dtype=np.int64) - counts, counts)


def itemsets(prefix: list[int], *lasts: np.ndarray) -> pa.Array:
    """Arrays of ``prefix`` and one item of each of ``lasts``."""
    flat = np.empty((len(lasts[-1]), len(prefix) + len(lasts)), dtype=np.int32)
    flat[:, : len(prefix)] = prefix
    for k, last in enumerate(lasts, len(prefix)):
        flat[:, k] = last
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], flat.ravel())


def _in_word_parts(others: DataFrame, words: DataFrame) -> DataFrame:
    """Words and other rows of each class, dealt into parts by word; the other rows go to every part."""
    parts = F.ceil(F.col("m") * F.col("w") / PART_CELLS).alias("parts")
    large = class_sizes(words).select("_prefix", parts).filter("parts > 1")
    n_large = large.count()
    return in_parts(others, large, n_large, every_part()).unionByName(
        in_parts(word_rows(words), large, n_large, part_of_word()), allowMissingColumns=True
    )


def pair_counts(level: DataFrame, words: DataFrame) -> DataFrame:
    """``cand, fx, kx, ky, grp, mc, freq`` of all pairs within a class that share a transaction."""

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, part = key[0].as_py(), key[1].as_py()
        lasts, _, bits, other = read_class(batches)
        freq, diff, grp, mc = members_of(lasts, other)
        # Codes are ordered by group, so those that a member can be paired with end with its group.
        ends = np.searchsorted(grp, grp, side="right")
        for i in range(len(lasts) - 1):
            later = slice(i + 1, ends[i])
            counts = count_with_others(bits[i], diff[i], bits[later], diff[later])
            # Two diffsets that don't differ are a result as well, which one part reports.
            told = (counts > 0) | (diff[i] & diff[later] & (part == 0))
            j = np.flatnonzero(told) + i + 1
            if len(j):
                columns = {
                    "cand": itemsets(prefix, lasts[i], lasts[j]), "n": counts[j - i - 1], "dy": diff[j],
                    **{name: np.full(len(j), of[i]) for name, of in (("fx", freq), ("dx", diff), ("grp", grp), ("mc", mc))},
                }
                yield pa.RecordBatch.from_pydict({name: pa.array(c) for name, c in columns.items()})

    found = _in_word_parts(member_rows(level), words).groupBy("_prefix", "part").applyInArrow(
        count, "cand array<int>, n long, dy boolean, fx long, dx boolean, grp long, mc long"
    )
    kind = {k: F.when(F.col(d), F.lit(DIFFSET)).otherwise(F.lit(TIDSET)).alias(k) for k, d in (("kx", "dx"), ("ky", "dy"))}
    freq = F.when(F.col("dx") & F.col("dy"), F.col("fx") - F.col("n")).otherwise(F.col("n"))
    summed = found.groupBy("cand", "fx", "dx", "dy", "grp", "mc").agg(F.sum("n").alias("n"))
    return summed.select("cand", "fx", kind["kx"], kind["ky"], "grp", "mc", freq.alias("freq"))


def combined_words(plan: DataFrame, words: DataFrame) -> DataFrame:
    """``cand, w, bits``: the non-zero words of planned results.

    A row of ``plan`` (``A, B, op``) combines two members of one class, in the
    order of their last items or the other way round: the words of both (``and``)
    or those of A without those of B (``andnot``).
    """
    wanted = plan.select(
        prefix_of("A").alias("_prefix"), F.element_at("A", -1).alias("last"), F.element_at("B", -1).alias("second"),
        (F.col("op") == "andnot").alias("without"),
    )

    def build(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = key[0].as_py()
        lasts, words, bits, other = read_class(batches)
        a, b, without = (other.column(c).to_numpy() for c in ("last", "second", "without"))
        step = max(1, CELLS_TOGETHER // max(1, len(words)))
        for k in range(0, len(a), step):
            first, second, flip = a[k : k + step], b[k : k + step], without[k : k + step, None]
            y = bits[np.searchsorted(lasts, second)]
            found = bits[np.searchsorted(lasts, first)] & np.where(flip, ~y, y)
            row, place = np.nonzero(found)
            items = itemsets(prefix, np.minimum(first, second)[row], np.maximum(first, second)[row])
            columns = {"cand": items, "w": pa.array(words[place]), "bits": pa.array(found[row, place].view(np.int64))}
            yield pa.RecordBatch.from_pydict(columns)

    return _in_word_parts(wanted, words).groupBy("_prefix", "part").applyInArrow(build, "cand array<int>, w long, bits long")
