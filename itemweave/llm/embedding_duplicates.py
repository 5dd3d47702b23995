"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random
projection.  Vectors close to a split go to both sides, so neighbours are rarely
parted, and several trees make up for the splits that do part them.  Vectors are
compared within leaves only, exactly, and links are united into groups.

The upper levels of the trees are fitted on a bounded sample, and all vectors are
sent through them.  Where more vectors need more levels, these are split at the
medians of all vectors in a leaf, so leaves don't grow with the table.  Vectors of
each size have trees of their own, as only they can be compared.  A leaf of
vectors too close to be parted is compared by pairs of blocks.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.common import table, vectorized
from itemweave.llm.components import components
from itemweave.session import cut, saved

TREES = 6
#: Vectors that the trees are fitted on at most.
SAMPLE = 20_000
#: Vectors of a leaf, and fitted vectors below which a node is not split.
LEAF, LEAST_FITTED = 1000, 40
#: A leaf with so many times ``LEAF`` vectors is split once more, unless most of them lie at the split.
MOST_LEAVES = 4
#: Vectors in one block of a large leaf.
BLOCK = 1000
#: Width of the overlap at a split, in usual projected distances of two linked vectors.
OVERLAP = 0.5

Split = tuple[np.ndarray, float]


@vectorized("unit array<double>, key_a long, key_b long")
def _unit(vectors: pd.Series) -> pd.DataFrame:
    """Vectors of length 1, and keys that copies share; null where there is no direction."""
    rows = []
    for vector in vectors:
        values = np.zeros(0) if vector is None else np.asarray(vector, dtype=np.float64)
        largest = np.abs(values).max(initial=0.0)
        if not (np.isfinite(values).all() and largest > 0):
            rows.append((None, None, None))
            continue
        values = values / largest + 0.0  # neither huge nor tiny components spoil the length
        values /= np.linalg.norm(values)
        rows.append((values, *np.frombuffer(blake2b(values.tobytes(), digest_size=16).digest(), np.int64).tolist()))
    return pd.DataFrame(rows, columns=["unit", "key_a", "key_b"]).astype({"key_a": "Int64", "key_b": "Int64"})


def fit_forest(sample: np.ndarray, depth: int, seed: int = 5) -> list[dict[int, Split]]:
    """``TREES`` trees over the rows of ``sample``: a split for each inner node.

    Node 1 is the root; the sides of node ``n`` are ``2n`` and ``2n + 1``.
    """
    rng = np.random.default_rng(seed)
    forest = []
    for _ in range(TREES):
        splits: dict[int, Split] = {}
        waiting = [(1, np.arange(len(sample)))]
        while waiting:
            node, rows = waiting.pop()
            if node >= 2**depth or len(rows) < 2 * LEAST_FITTED:
                continue
            direction = rng.standard_normal(sample.shape[1])
            direction /= np.linalg.norm(direction)
            along = sample[rows] @ direction
            middle = float(np.median(along))
            splits[node] = direction, middle
            waiting += [(2 * node, rows[along < middle]), (2 * node + 1, rows[along >= middle])]
        forest.append(splits)
    return forest


def leaves_of(vectors: np.ndarray, forest: list[dict[int, Split]], overlap: float) -> list[list[int]]:
    """The numbers of all leaves, over all trees, that each vector falls into.

    Vectors of another size never share a number.
    """
    size = vectors.shape[1]
    found: list[list[int]] = [[] for _ in vectors]
    for tree, splits in enumerate(forest):
        waiting = [(1, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if node not in splits:
                for row in rows:
                    found[row].append(size << 35 | tree << 32 | node)
                continue
            direction, middle = splits[node]
            along = vectors[rows] @ direction - middle
            waiting += [(2 * node, rows[along < overlap]), (2 * node + 1, rows[along >= -overlap])]
    return found


@vectorized("double")
def _along(units: pd.Series, leaves: pd.Series) -> pd.Series:
    """The projection of each vector on the direction at which its leaf is split."""
    found = np.empty(len(units))
    for leaf, places in leaves.groupby(leaves).indices.items():
        vectors = np.stack(units.iloc[places].to_numpy())
        direction = np.random.default_rng(int(leaf)).standard_normal(vectors.shape[1])
        found[places] = vectors @ (direction / np.linalg.norm(direction))
    return pd.Series(found)


def split_large_leaves(placed: DataFrame, overlap: Column, levels: int) -> DataFrame:
    """Replace large leaves in ``leaves`` of ``node, unit, copies`` by their sides, up to ``levels`` times.

    As above a leaf, vectors within ``overlap`` of the median go to both sides.
    """
    closed = None  # leaves that a split would not part
    for _ in range(levels):
        places = placed.select("node", F.explode("leaves").alias("leaf"))
        large = places.groupBy("leaf").count().filter(F.col("count") > MOST_LEAVES * LEAF).select("leaf")
        large = cut(large if closed is None else large.join(closed, "leaf", "left_anti"))
        if not large.count():
            break
        in_large = placed.select("node", "unit", F.explode("leaves").alias("leaf")).join(large, "leaf")
        along = cut(in_large.select("node", "leaf", _along("unit", "leaf").alias("along"), overlap.alias("overlap")))
        middles = along.groupBy("leaf").agg(F.percentile_approx("along", 0.5).alias("middle"))
        from_middle = F.col("along") - F.col("middle")
        sided = along.join(middles, "leaf").select("node", "leaf", from_middle.alias("away"), "overlap")
        parted = cut(sided.groupBy("leaf").agg((F.avg((F.abs("away") < F.col("overlap")).cast("int")) < 0.5).alias("parted")))
        stuck = parted.filter("NOT parted").select("leaf")
        closed = stuck if closed is None else closed.unionByName(stuck)
        # The sides of node n are 2n and 2n + 1; the node fills the low 32 bits.
        left = F.col("leaf") + F.col("leaf").bitwiseAND(F.lit(2**32 - 1))
        sides = F.array(
            F.when(F.col("away") < F.col("overlap"), left), F.when(F.col("away") >= -F.col("overlap"), left + 1)
        )
        moved = sided.join(parted.filter("parted"), "leaf").select("node", F.explode(F.array_compact(sides)).alias("leaf"))
        stay = places.join(parted.filter("parted"), "leaf", "left_anti")
        leaves = stay.unionByName(moved).groupBy("node").agg(F.collect_list("leaf").alias("leaves"))
        placed = cut(placed.drop("leaves").join(leaves, "node"))
    return placed


def _leaf_links(min_cosine: float):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        nodes, copies, block = (frame[c].to_numpy() for c in ("node", "copies", "block"))
        units = np.stack(frame["unit"].to_numpy())
        low, high = block == frame["low"].iloc[0], block == frame["high"].iloc[0]
        linked = (units @ units.T >= min_cosine) & (low[:, None] & high | high[:, None] & low)
        np.fill_diagonal(linked, False)
        # A pair that shares an earlier leaf has been counted there.
        this = frame["leaf"].iloc[0]
        earlier = [(row, leaf) for row, own in enumerate(frame["leaves"]) for leaf in own if leaf < this]
        fresh = linked
        if earlier and linked.any():
            rows, leaves = np.array(earlier).T
            _, column = np.unique(leaves, return_inverse=True)
            member = np.zeros((len(nodes), column.max() + 1), dtype=np.float32)
            member[rows, column] = 1
            fresh = linked & (member @ member.T == 0)
        return pd.DataFrame({"a": nodes, "b": nodes[_groups(linked)], "n": fresh @ copies})

    return run


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a matrix of links, the first row of its connected group."""
    group = np.full(len(linked), -1)
    for first in range(len(linked)):
        new = np.array([first]) if group[first] < 0 else np.array([], dtype=int)
        while len(new):
            group[new] = first
            new = np.flatnonzero(linked[new].any(axis=0) & (group < 0))
    return group


def with_similar_vectors(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``vec_id, embedding``.

    Two vectors are linked when their cosine is at least ``min_cosine``.
    ``n_links`` counts the other rows linked directly, copies included;
    ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept``
    marks it.  Vectors link within their size only; one that is null, empty, zero
    or holds null or non-finite components links with nothing.
    Input columns with these names are replaced.
    """
    spark = vectors.sparkSession
    added = ["n_links", "component_id", "kept"]
    rows = cut(vectors.drop(*added).withColumn("_u", _unit("embedding")).withColumn("_row", F.monotonically_increasing_id()))
    valid = rows.filter("_u.unit IS NOT NULL")
    order = F.struct(F.col("vec_id").isNull().alias("none"), "vec_id", F.col("_row").alias("row"))
    copies = valid.groupBy("_u.key_a", "_u.key_b").agg(F.min(order).alias("first"), F.count("*").alias("copies"))
    sets = cut(copies.withColumn("node", F.col("first.row")))
    distinct = cut(valid.select(F.col("_row").alias("node"), "_u.unit").join(sets.select("node", "copies"), "node"))

    forests = {}
    # Vectors of a size that fit one leaf need no splits.
    sizes = distinct.groupBy(F.size("unit").alias("size")).count().filter(F.col("count") > LEAF).collect()
    for size, count in sizes:
        of_size = distinct.filter(F.size("unit") == size)
        sample = of_size.orderBy(F.xxhash64("node")).limit(SAMPLE).select("unit").toPandas()["unit"]
        forests[size] = fit_forest(np.stack(sample.to_numpy()), int(np.ceil(np.log2(count / LEAF))))
    shared = spark.sparkContext.broadcast(forests)

    @F.pandas_udf("array<long>")
    def leaves(units: pd.Series) -> pd.Series:
        found = pd.Series([None] * len(units), index=units.index, dtype=object)
        for size, same in units.groupby(units.map(len)):
            overlap = OVERLAP * np.sqrt((2 - 2 * min_cosine) / size)
            numbers = leaves_of(np.stack(same.to_numpy()), shared.value.get(size, [{}]), overlap)
            found[same.index] = pd.Series(numbers, index=same.index)
        return found

    placed = cut(distinct.withColumn("leaves", leaves("unit")))
    # The sample fills leaves down to this level; larger tables need more.
    fitted = int(np.log2(SAMPLE / LEAST_FITTED)) - 1
    levels = max([int(np.ceil(np.log2(count / LEAF))) - fitted for _, count in sizes], default=0)
    placed = split_large_leaves(placed, OVERLAP * F.sqrt((2 - 2 * min_cosine) / F.size("unit")), levels)
    in_leaf = placed.withColumn("leaf", F.explode("leaves"))
    blocks = in_leaf.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    pairs = (
        in_leaf.join(blocks, "leaf")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    compared = cut(
        pairs.groupBy("leaf", "low", "high").applyInPandas(_leaf_links(min_cosine), "a long, b long, n long")
    )
    links = compared.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    joined = sets.join(components(compared.select("a", "b")), "node", "left").join(links, "node", "left")
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    firsts = joined.groupBy("component").agg(F.min("first").alias("chosen"))
    groups = joined.join(firsts, "component").select(
        F.col("key_a").alias("_a"),
        F.col("key_b").alias("_b"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.col("chosen.vec_id").alias("component_id"),
        F.lit(True).alias("_linked"),
    )
    found = rows.withColumns({"_a": F.col("_u.key_a"), "_b": F.col("_u.key_b")}).join(groups, ["_a", "_b"], "left")
    return (
        found.withColumn("n_links", F.coalesce("n_links", F.lit(0)).cast("long"))
        .withColumn("component_id", F.when(F.col("_linked"), F.col("component_id")).otherwise(F.col("vec_id")))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        .select(*vectors.drop(*added).columns, *added)
    )


@saved
def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.9, over the whole table."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return with_similar_vectors(vectors, 0.9).drop("embedding")
