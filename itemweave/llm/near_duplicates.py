"""Near-duplicate documents by min-max hashing of their word shingles.

Each permutation of the shingle hashes gives two signature values, the smallest
and the largest hash, so half as many permutations are evaluated.  Signatures
are cut into bands; texts that share a band may be alike.  Such texts are
gathered into clusters, and the full shingle sets within each cluster are
compared exactly.

Copies are one set from the start.  A cluster that is too large for one task is
split into blocks.  Each block is first compared within itself and with a few
sets that stand for the whole cluster, which joins most near copies.  What is
left are bands whose texts are in different groups by then: their rarer groups
are compared with all others, again by blocks.  So the work on near copies of
one text grows with their number, and no task holds more than two blocks.
"""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemweave.llm.common import table, vectorized
from itemweave.llm.components import components
from itemweave.session import broadcast_if_small, cut, saved

WORDS = 5
#: Signature values in a band.
BAND_ROWS = 8
#: Chance of missing a pair that is exactly as alike as the threshold.
MISS = 1e-4
#: Shingles in one block of a cluster.
BLOCK_SHINGLES = 500_000
#: Sets that stand for a cluster of several blocks.
REPRESENTATIVES = 8
_STEP = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mixed(code: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes."""
    code = (code ^ (code >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    code = (code ^ (code >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return code ^ (code >> np.uint64(31))


_BYTE_CODES = np.where(_SPACE, np.uint64(0), _mixed(np.arange(1, 257, dtype=np.uint64)))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _WordHasher:
    """Hashes the words of texts; the tables of powers grow with the longest text."""

    def __init__(self):
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def hashes(self, text: str | None) -> np.ndarray:
        """One code for each word, in order.  Only A-Z are lower-cased."""
        data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), dtype=np.uint8)
        if len(data) > len(self.up):
            n = 2 * len(data)
            self.up, self.down = _powers(_STEP, n), _powers(pow(_STEP, -1, 2**64), n)
        letter = ~_SPACE[data]
        starts = np.flatnonzero(letter & np.concatenate(([True], ~letter[:-1]))[: len(data)])
        if not len(starts):
            return np.empty(0, dtype=np.uint64)
        # A word's code is a polynomial of its bytes, wherever it stands in the text.
        sums = np.add.reduceat(_BYTE_CODES[data] * self.up[: len(data)], starts)
        return _mixed(sums * self.down[starts])


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The distinct codes of five words in a row; fewer words are one shingle, none are none."""
    if not len(words):
        return words
    n = max(1, len(words) - WORDS + 1)
    code = np.full(n, min(len(words), WORDS), dtype=np.uint64)
    for k in range(min(len(words), WORDS)):
        code = _mixed(code * np.uint64(_STEP) + words[k : k + n])
    return np.unique(code)


def min_max_signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest hashes under each permutation, then the largest."""
    codes = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(len(factors), 2**32 - 1, dtype=np.uint32), np.zeros(len(factors), dtype=np.uint32)
    for i in range(0, len(codes), 2048):
        hashed = factors[:, None] * codes[i : i + 2048]
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_count(percent: int) -> int:
    """Bands needed so that a pair of that likeness is missed with the chance ``MISS``."""
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))
    return bands + bands % 2


def _signer(percent: int):
    bands = band_count(percent)
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2**31, bands * BAND_ROWS // 2, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    within = rng.integers(0, 2**63, (bands, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    @F.pandas_udf("n_shingles long, key_a long, key_b long, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        hasher, rows = _WordHasher(), []
        for text in texts:
            shingles = shingle_set(hasher.hashes(text))
            if not len(shingles):
                rows.append((0, None, None, None))
                continue
            signature = min_max_signature(shingles, factors).astype(np.uint64).reshape(bands, BAND_ROWS)
            codes = _mixed((signature * within).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
            keys = np.frombuffer(blake2b(shingles.tobytes(), digest_size=16).digest(), dtype=np.int64)
            rows.append((len(shingles), *keys.tolist(), codes.view(np.int64)))
        frame = pd.DataFrame(rows, columns=["n_shingles", "key_a", "key_b", "bands"])
        return frame.astype({"key_a": "Int64", "key_b": "Int64"})

    return sign


@vectorized("array<long>")
def _shingles(texts: pd.Series) -> pd.Series:
    hasher = _WordHasher()
    return texts.map(lambda t: shingle_set(hasher.hashes(t)).view(np.int64))


def linked_sets(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is alike between the ``first`` and the ``second`` sets.

    Both are flags over ``sets``.  Each set is compared with all others at once; of
    the links found, those that join nothing new are left out.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(codes), dtype=np.int32)
    group = np.arange(len(sets))
    links = []
    for x in np.flatnonzero(first):
        own = codes[starts[x] : starts[x] + sizes[x]]
        mark[own] = 1
        shared = np.add.reduceat(mark[codes], starts)
        mark[own] = 0
        alike = second & (100 * shared >= percent * (sizes + sizes[x] - shared))
        for y in np.flatnonzero(alike & (group != group[x])):
            if group[y] != group[x]:
                links.append((int(x), int(y)))
                group[group == group[y]] = group[x]
        if (group == group[x]).all():
            break
    return links


def _part_links(percent: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("leads", ascending=False)
        nodes = frame["node"].to_numpy()
        sets = [np.asarray(s) for s in frame["shingles"]]
        links = linked_sets(sets, frame["first"].to_numpy(), frame["second"].to_numpy(), percent)
        return pd.DataFrame([(nodes[x], nodes[y]) for x, y in links], columns=["a", "b"], dtype="int64")

    return run


def band_links(bands: DataFrame) -> DataFrame:
    """``a, b``: each set (``a``) of a shared band and the first set there."""
    # A window moves the bands once; a join with the first sets could open and move them again.
    band = Window.partitionBy("band")
    return bands.select("a", F.min("a").over(band).alias("b"), F.max("a").over(band).alias("last")).filter("b < last").drop("last")


def open_bands(sets: DataFrame) -> DataFrame:
    """``a, band`` of those ``bands`` whose sets are in different parts (``part``)."""
    band = Window.partitionBy("band")
    rows = sets.select(F.col("node").alias("a"), "part", F.explode("bands").alias("band"))
    ends = {"low": F.min("part").over(band), "high": F.max("part").over(band)}
    return rows.withColumns(ends).filter("low < high").select("a", "band")


def _compared(texts: DataFrame, dealt: DataFrame, percent: int) -> DataFrame:
    """Links (``a, b``) between the sets of each part.

    ``dealt`` has each ``node`` once, with the ``parts`` that it belongs to: a
    ``cluster`` and two numbers ``i`` and ``j``, whether it is among the ``first``
    or the ``second`` sets there, and whether it ``leads``, so is compared early.
    """
    dealt = cut(dealt)
    parts = (
        texts.join(broadcast_if_small(dealt, dealt.count()), "node")
        .select("node", "parts", _shingles("text").alias("shingles"))
        .select("node", "shingles", F.explode("parts").alias("part"))
        .select("node", "shingles", "part.*")
    )
    return cut(parts.groupBy("cluster", "i", "j").applyInPandas(_part_links(percent), "a long, b long"))


def _part(i: Column, j: Column, first: bool, second: bool, leads: Column | None = None) -> Column:
    return F.struct(
        F.col("component").alias("cluster"), i.cast("long").alias("i"), j.cast("long").alias("j"),
        F.lit(first).alias("first"), F.lit(second).alias("second"), (F.lit(False) if leads is None else leads).alias("leads"),
    )


def _numbers(n: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def cluster_links(texts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all sets with at least ``percent`` in common.

    ``texts`` has ``node, text``, and ``sets`` the number of shingles ``n`` and the
    ``bands`` of each ``node``.
    """
    bands = sets.select(F.col("node").alias("a"), F.explode("bands").alias("band"))
    blocks = F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks")
    known = sets.select("node", "n").join(components(band_links(bands)), "node")
    chosen = F.array(*(F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(REPRESENTATIVES)))
    large = cut(known.groupBy("component").agg(blocks, chosen.alias("chosen")).filter("blocks > 1"))
    n_large = large.count()
    # Only clusters of several blocks are looked up, so a hot one needs no shuffle.
    placed = known.join(broadcast_if_small(large, n_large), "component", "left")
    everywhere = F.transform(_numbers("blocks"), lambda b: _part(b, F.lit(0), True, True, F.lit(True)))
    own = F.array(_part(F.coalesce(_block("blocks"), F.lit(0)), F.lit(0), True, True))
    parts = F.when(F.array_contains("chosen", F.col("node")), everywhere).otherwise(own)
    links = _compared(texts, placed.select("node", parts.alias("parts")), percent)
    if not n_large:
        return links

    # Bands whose texts are all in one group by now are done.
    split = placed.filter("blocks > 1").select("node", "n")
    grouped = cut(split.join(components(links), "node", "left").select("node", "n", F.coalesce("component", "node").alias("part")))
    # Only the sets of large clusters open their bands again.
    inside = sets.select("node", "bands").join(broadcast_if_small(grouped.select("node", "part"), grouped.count()), "node")
    tied = cut(grouped.join(components(band_links(open_bands(inside))), "node"))
    # The largest group of a cluster is not compared with itself.
    parts = tied.groupBy("component", "part").agg(F.sum("n").alias("n"))
    largest = parts.groupBy("component").agg(F.max(F.struct("n", "part"))["part"].alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    counts = cut(largest.select(
        "component", "main", F.ceil(F.col("all") / BLOCK_SHINGLES).alias("blocks"),
        F.ceil((F.col("all") - F.col("most")) / BLOCK_SHINGLES).alias("rest"),
    ))
    as_second = F.transform(_numbers("rest"), lambda i: _part(i, _block("blocks"), False, True))
    as_first = F.transform(_numbers("blocks"), lambda j: _part(_block("rest"), j, True, False))
    dealt = tied.join(broadcast_if_small(counts, counts.count()), "component").select(
        "node", F.when(F.col("part") == F.col("main"), as_second).otherwise(F.concat(as_second, as_first)).alias("parts")
    )
    return links.unionByName(_compared(texts, dealt, percent))


def with_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Add the group of each document to all its columns.

    Documents are linked when their shingle sets share at least ``percent`` of
    their union.  Added are ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` that links lead to) and ``is_first``, true for one row of each
    group: the one with that id, and only one of repeated rows.  A text without
    words, or null, links with nothing.  A null ``doc_id`` counts as the largest.
    Input columns with these names are replaced.
    """
    added = ["n_shingles", "component_id", "is_first"]
    marked = documents.drop(*added).withColumn("_sign", _signer(percent)("text"))
    rows = cut(marked.withColumn("_row", F.monotonically_increasing_id()))
    # A text without words is a set of its own.
    keys = [F.coalesce("_sign.key_a", "_row").alias("key_a"), F.coalesce("_sign.key_b", F.lit(0)).alias("key_b")]
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.col("_row").alias("row"))
    # Equal sets have the same size and bands.
    same = [F.first(f"_sign.{c}").alias(c) for c in ("n_shingles", "bands")]
    sets = cut(rows.groupBy(*keys).agg(F.min(order).alias("first"), *same).withColumn("node", F.col("first.row")))

    signed = sets.select("node", F.col("n_shingles").alias("n"), "bands")
    links = cluster_links(rows.select(F.col("_row").alias("node"), "text"), signed, percent)

    joined = sets.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = joined.groupBy("component").agg(F.min("first").alias("chosen"))
    groups = joined.join(firsts, "component").select("key_a", "key_b", "chosen")
    return (
        rows.withColumns({"_a": F.coalesce("_sign.key_a", "_row"), "_b": F.coalesce("_sign.key_b", F.lit(0))})
        .join(groups.withColumnsRenamed({"key_a": "_a", "key_b": "_b", "chosen": "_chosen"}), ["_a", "_b"])
        .withColumns({
            "n_shingles": F.col("_sign.n_shingles"),
            "component_id": F.col("_chosen.doc_id"),
            "is_first": F.col("_row") == F.col("_chosen.row"),
        })
        .select(*documents.drop(*added).columns, *added)
    )


@saved
def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_near_duplicates(documents, 85).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
