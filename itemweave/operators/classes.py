"""Mining each prefix class on its own (the final, local stage of Eclat-style miners).

After a few global levels every class (itemsets sharing all but their last
item) is independent: its longer itemsets only need the words of its own
members.  Spark brings a class together with one shuffle, and it is mined
depth-first on packed numpy words.

A class whose words are too many for one task takes another global growth step
first, which splits it into smaller classes.  One that fits but has a great many
pairs is shared: several tasks hold it, and each grows some of its members, as a
member needs only those after it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemweave.operators.class_words import (
    TIDSET,
    class_sizes,
    count_with_others,
    every_part,
    in_parts,
    member_rows,
    members_of,
    read_class,
    word_rows,
)
from itemweave.operators.support import prefix_of
from itemweave.operators.vertical import grow, tids_from_words
from itemweave.session import broadcast_if_small, cut

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Members x distinct words of one class mined inside a single task: each member
# is held as a dense array over the class's words (8 bytes a word).
LOCAL_CLASS_CELLS = 8_000_000
# Members^2 x words that one task goes through; a class with more is shared by several.
TASK_WORK = 20_000_000_000
# Bytes of itemsets and tid lists that leave a task together.
BYTES_TOGETHER = 16_000_000


def _tid_list(words: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Sorted tids held by packed words (``words[i]`` is the word index of ``bits[i]``)."""
    held = np.flatnonzero(bits)
    flags = np.unpackbits(bits[held].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    rows, places = np.nonzero(flags)
    return words[held][rows] * 64 + places


class _Miner:
    """Grows the members of a class depth-first and hands over what it finds in batches."""

    def __init__(self, min_count: int, mode: str, with_tids: bool):
        self.min_count, self.mode, self.with_tids = min_count, mode, with_tids
        self.room: dict[int, np.ndarray] = {}  # memory for the words of each length, used again
        self._start()

    def _start(self) -> None:
        self.found: dict[str, list[np.ndarray]] = {"items": [], "length": [], "freq": [], "tids": [], "n_tids": []}
        self.size = 0

    def batch(self) -> pa.RecordBatch:
        """What was found since the last batch."""
        flat = {name: np.concatenate([*parts, np.zeros(0, np.int64)]) for name, parts in self.found.items()}
        lists = lambda sizes, values: pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), values)
        columns = {"items": lists(flat["length"], flat["items"].astype(np.int32)), "freq": pa.array(flat["freq"].astype(np.int64))}
        if self.with_tids:
            columns["tids"] = lists(flat["n_tids"], flat["tids"].astype(np.int64))
        self._start()
        return pa.RecordBatch.from_pydict(columns)

    def _report(self, prefix: list[int], lasts: np.ndarray, freq: np.ndarray, words: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        # Tid lists are made one at a time, so that only a batch of them is ever held.
        for k in [slice(j, j + 1) for j in range(len(lasts))] if self.with_tids else [slice(None)]:
            items = np.empty((len(lasts[k]), len(prefix) + 1), dtype=np.int32)
            items[:, :-1], items[:, -1] = prefix, lasts[k]
            rows = {"items": items.ravel(), "length": np.full(len(items), items.shape[1]), "freq": freq[k]}
            if self.with_tids:
                tids = _tid_list(words, bits[k][0])
                rows |= {"tids": tids, "n_tids": np.array([len(tids)])}
            for name, values in rows.items():
                self.found[name].append(values)
                self.size += values.nbytes
            if self.size >= BYTES_TOGETHER:
                yield self.batch()

    def _words_of(self, x, x_diff, others, kept, flipped, length) -> np.ndarray:
        """Words of what x gives with the ``kept`` others, whose bits are first turned round where ``flipped``."""
        size = len(kept) * len(x)
        if length not in self.room or len(self.room[length]) < size:
            self.room[length] = np.empty(size, dtype=np.uint64)
        found = self.room[length][:size].reshape(len(kept), len(x))
        np.take(others, kept, axis=0, out=found, mode="clip")
        if flipped.any():
            found ^= np.where(flipped, ~np.uint64(0), np.uint64(0))[:, None]
        found &= ~x if x_diff else x
        return found

    def grow(self, prefix, lasts, freq, diff, words, bits, firsts) -> Iterator[pa.RecordBatch]:
        """Find what grows from the members at the places ``firsts``, each with those after it."""
        for i in firsts:
            x, later = bits[i], slice(i + 1, None)
            counts = count_with_others(x, diff[i], bits[later], diff[later])
            supports = np.where(diff[i] & diff[later], freq[i] - counts, counts)
            kept = np.flatnonzero(supports >= self.min_count) + i + 1
            if not len(kept):
                continue
            f, items = supports[kept - i - 1], [*prefix, int(lasts[i])]
            child, child_diff = None, diff[i] & diff[kept]
            if not diff[i] and self.mode != TIDSET:
                # Both forms are possible: the smaller one, of each itemset or of the whole class.
                child_diff = 2 * f >= freq[i] if self.mode == "mixed" else np.full(len(f), 2 * f.sum() >= freq[i] * len(f))
            if self.with_tids or len(kept) > 1:
                flipped = np.zeros(len(f), dtype=bool) if diff[i] else diff[kept] != child_diff
                child = self._words_of(x, diff[i], bits, kept, flipped, len(items))
            yield from self._report(items, lasts[kept], f, words, child)
            if len(kept) > 1:
                held = np.bitwise_or.reduce(child, axis=0) != 0
                # Leaving out empty words is worth a copy only if there are many.
                few = 2 * np.count_nonzero(held) < len(held)
                inner, child = (words[held], child[:, held]) if few else (words, child)
                yield from self.grow(items, lasts[kept], f, child_diff, inner, child, range(len(kept) - 1))


def mine_classes(level: DataFrame, words: DataFrame, mode: str = "mixed", with_tids: bool = False) -> DataFrame:
    """``items, freq`` of every frequent itemset longer than the seeds.

    ``level`` (``items, freq, kind, grp, mc``) holds the seeds, all of one
    length, and ``words`` their stored words.  Classes within
    :data:`LOCAL_CLASS_CELLS` are mined in place, larger ones grow one level
    globally and are split again.  ``mode`` is that of :func:`grow`.
    ``with_tids`` (tidset seeds only) also returns each itemset's sorted tids.
    """
    mode = TIDSET if with_tids else mode

    def mine(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, part = key[0].as_py(), key[1].as_py()
        lasts, held, bits, members = read_class(batches)
        freq, diff, _, mc = members_of(lasts, members)
        miner = _Miner(int(mc[0]), mode, with_tids)
        own = range(part, len(lasts) - 1, members.column("parts")[0].as_py())
        yield from miner.grow(prefix, lasts, freq, diff, held, bits, own)
        yield miner.batch()

    schema = "items array<int>, freq long" + (", tids array<long>" if with_tids else "")
    results = []
    while True:
        sizes = cut(class_sizes(words).withColumn("cells", F.col("m") * F.col("w")).filter(
            (F.col("cells") > LOCAL_CLASS_CELLS) | (F.col("cells") * F.col("m") > TASK_WORK)
        ))
        # There are few classes beyond these limits.
        too_large = sizes.filter(F.col("cells") > LOCAL_CLASS_CELLS).select("_prefix")
        n_large, n_too_large = sizes.count(), too_large.count()
        shared = sizes.select("_prefix", F.ceil(F.col("cells") * F.col("m") / TASK_WORK).alias("parts"))
        rows = member_rows(level).unionByName(word_rows(words), allowMissingColumns=True)
        if n_too_large:
            rows = rows.join(broadcast_if_small(too_large, n_too_large), "_prefix", "left_anti")
        dealt = in_parts(rows, shared, n_large, every_part())
        results.append(dealt.groupBy("_prefix", "part").applyInArrow(mine, schema))
        if not n_too_large:
            break
        split = broadcast_if_small(too_large, n_too_large)
        level, words = (t.withColumn("_prefix", prefix_of()).join(split, "_prefix", "left_semi").drop("_prefix") for t in (level, words))
        level, words, n_next = grow(level, words, mode=mode)
        if n_next == 0:
            break
        found = level.select("items", "freq")
        results.append(found.join(tids_from_words(words).select("items", "tids"), "items") if with_tids else found)
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    # Saved, because decoding reads it more than once and would mine every class again.
    return cut(out)
