"""Hard negatives: rows of other labels that score nearly as well as an anchor's positives.

An anchor's positives are the rows of its own label with the highest inner
products.  The negatives of a positive lie in a window of scores below its own,
and the windows of one anchor overlap.  They are answered together: the
positives' scores, as upper limits, split all scores into disjoint slots, the
best rows of every slot are kept, and a positive takes the first of them from
its own slot and those below that still lie in its window.

Anchors meet rows in blocks of bounded size.  Each pair of blocks passes on a
few rows for a slot, so neither many anchors nor a common label fill a task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemweave.llm.common import join_groups
from itemweave.session import cut

#: Vector components in a block of rows or anchors.
BLOCK_CELLS = 1 << 19
#: Scores that a task holds at once.
SCORES_TOGETHER = 1 << 21

_BLOCK = ["size", "pool", "row_block", "anchor_block"]


def usable_vectors(vectors: DataFrame, anchors: str) -> DataFrame:
    """``vec_id, label, vector, size, is_anchor`` of the rows that can take part.

    Rows with a null id or label, a null vector, or a null or non-finite
    component can't.  Of several rows with one id, the one with the least label
    and vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.struct(
            "label",
            F.col("embedding").cast("array<double>").alias("vector"),
            F.coalesce(F.expr(anchors), F.lit(False)).alias("is_anchor"),
        ).alias("row"),
    )
    one = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    return one.withColumn("size", F.size("vector"))


def _dealt(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add the ``pool`` of rows that meet, and how many blocks its rows and its anchors fill.

    Rows with the same ``keys`` share a pool.  Those that fill several blocks have
    one of their own; there are fewer of them than blocks.  The others share
    pools, so that rare labels don't make many small blocks.
    """
    room = F.floor(BLOCK_CELLS / F.greatest("size", F.lit(16)))
    counts = {"rows_in": F.count("*"), "anchors_in": F.count_if("is_anchor")}
    filled = [F.ceil(n / F.first(room)).alias(name) for name, n in counts.items()]
    large = rows.groupBy(*keys).agg(F.count("*").alias("n_rows"), *filled).filter("rows_in > 1")
    cells = rows.agg(F.sum(F.greatest("size", F.lit(16)))).first()[0] or 0
    key = F.xxhash64(*keys)
    return join_groups(rows, large, keys).withColumns(
        {
            "pool": F.when(F.col("rows_in").isNull(), F.pmod(key, F.lit(cells // BLOCK_CELLS + 1))).otherwise(key),
            "rows_in": F.coalesce("rows_in", F.lit(1)),
            "anchors_in": F.coalesce("anchors_in", F.lit(1)),
        }
    )


def _highest(scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, best first and ties in order of place."""
    places = np.arange(len(scores))
    if len(scores) > most:
        places = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return places[np.argsort(-scores[places], kind="stable")[:most]]


def _block_comparison(most: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each anchor of a block, the ``most`` best rows of every slot among a block of rows."""

    def matrix(side: pa.Table) -> np.ndarray:
        flat = side.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(side.num_rows, -1) if side.num_rows and len(flat) else np.zeros((side.num_rows, 0))

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        anchors = anchors.rename_columns([c.removeprefix("asked_") for c in anchors.column_names])
        found: dict[str, list[np.ndarray]] = {"anchor_id": [], "slot": [], "vec_id": [], "score": []}
        if rows.num_rows and anchors.num_rows:
            rows = rows.sort_by("vec_id")  # ties go to the smaller id
            ids, vectors = rows.column("vec_id").to_numpy(), matrix(rows)
            known = pc.unique(rows.column("label"))
            labels = pc.index_in(rows.column("label"), value_set=known).to_numpy()
            own = pc.fill_null(pc.index_in(anchors.column("label"), value_set=known), -1).to_numpy()
            asked, anchor_ids = matrix(anchors), anchors.column("vec_id").to_numpy()
            limits, least = anchors.column("limits").to_pylist(), anchors.column("least").to_numpy()
            step = max(1, SCORES_TOGETHER // len(ids))
            for first in range(0, len(asked), step):
                for k, scores in enumerate(asked[first : first + step] @ vectors.T, first):
                    fits = (labels == own[k]) & (ids != anchor_ids[k]) if same_label else labels != own[k]
                    upper = np.array(limits[k])
                    inside = np.flatnonzero(fits & (scores <= upper[0]) & (100 * scores >= least[k]))
                    slots = np.searchsorted(-upper, -scores[inside], side="right") - 1
                    for slot in np.unique(slots):
                        there = inside[slots == slot]
                        best = there[_highest(scores[there], most)]
                        found["anchor_id"].append(np.full(len(best), anchor_ids[k]))
                        found["slot"].append(np.full(len(best), slot, dtype=np.int32))
                        found["vec_id"].append(ids[best])
                        found["score"].append(scores[best])
        types = {"anchor_id": np.int64, "slot": np.int32, "vec_id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([*parts, np.zeros(0, types[name])]) for name, parts in found.items()})

    return run


def _best_in_slots(dealt: DataFrame, limits: DataFrame | None, most: int) -> DataFrame:
    """``anchor_id, slot, vec_id, score`` of the ``most`` best rows in every slot of every anchor.

    Without ``limits`` there is one slot for all scores, and only other rows of
    the anchor's label count; with them, only rows of other labels.
    """
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    place = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.col(blocks))
    rows = dealt.filter("anchors_in > 0").withColumn("row_block", place("rows_in")).withColumn("anchor_block", every("anchors_in"))
    anchors = dealt.filter("is_anchor")
    if limits is None:
        infinite = F.lit(float("inf"))
        anchors = anchors.withColumns({"limits": F.array(infinite), "least": -infinite})
    else:
        anchors = anchors.join(limits, "vec_id")
    anchors = anchors.withColumn("anchor_block", place("anchors_in")).withColumn("row_block", every("rows_in"))
    # Spark wants other column names on the other side of tables with a common origin.
    asked = anchors.select(*(F.col(c).alias(f"asked_{c}") for c in [*_BLOCK, "vec_id", "label", "vector", "limits", "least"]))
    best = (
        rows.select(*_BLOCK, "vec_id", "label", "vector")
        .groupBy(*_BLOCK)
        .cogroup(asked.groupBy(*(f"asked_{c}" for c in _BLOCK)))
        .applyInArrow(_block_comparison(most, limits is None), "anchor_id long, slot int, vec_id long, score double")
    )
    # Spark keeps the first rows of each slot before it moves them, so few blocks' rows travel.
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most).drop("place")


def hard_negatives(
    vectors: DataFrame, anchors: str, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``anchors`` is a condition on
    its columns.  Scores are inner products, with ties going to the smaller id.
    A negative scores at most as much as its positive and at least
    ``least_percent`` of that.  Whole numbers are exact below 2**53.  Only vectors
    of the same length are compared; see :func:`usable_vectors` for rows that take
    no part.  Anchors without positives, and positives without negatives, have no rows.
    """
    rows = cut(usable_vectors(vectors, anchors))
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "slot")))
    found = _best_in_slots(_dealt(rows, ["size", "label"]), None, n_positives)
    positives = cut(
        found.groupBy("anchor_id")
        .agg(ordered.alias("positives"))
        .withColumn("limits", F.array_distinct(F.transform("positives", lambda p: -p["order"])))
    )
    limits = positives.select(
        F.col("anchor_id").alias("vec_id"), "limits", (F.element_at("limits", -1) * least_percent).alias("least")
    )
    kept = _best_in_slots(_dealt(rows, ["size"]), limits, n_negatives).groupBy("anchor_id").agg(ordered.alias("negatives"))
    each = positives.join(kept, "anchor_id").withColumn("positive", F.explode("positives")).withColumns(
        {"positive_score": -F.col("positive.order"), "slot": F.array_position("limits", -F.col("positive.order")) - 1}
    )
    within = F.filter(
        "negatives",
        lambda n: (n["slot"] >= F.col("slot")) & (-n["order"] * 100 >= F.col("positive_score") * least_percent),
    )
    return each.select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), "positive_score",
        F.posexplode(F.slice(within, 1, n_negatives)).alias("place", "negative"),
    ).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        "positive_score", (-F.col("negative.order")).alias("negative_score"),
    )
