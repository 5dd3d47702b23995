"""Mixing sources to target sizes by systematic sampling.

A source's target, divided by its size, is the number of copies expected of each
of its documents.  With the documents in a fixed order, these expected copies
are summed up from a random start, and a document is taken once for every whole
number that the sum passes at it.  Ordered by size, documents of every size
contribute their share, so the words taken come close to the target.

Everything is DataFrame functions.  Documents get their place in the order by a
distributed sort, so a source may hold any share of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.common import join_groups, table
from itemweave.operators.ordering import rank_by
from itemweave.session import cut, saved

#: A word is a run of other characters than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights that sources take in turn, in the order of their names.
WEIGHTS = (3, 1, 2)
#: Expected copies are counted in parts of this size, so that sums of them are exact.
PARTS = 1 << 24
#: Random starts tried for each source; the one whose words come nearest to the target is used.
STARTS = 16


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to ``source, source_size``: ``share`` of all sizes, dealt by weight.

    No target is above ``most`` times its source's size; what is cut off goes to
    the other sources by weight.  With targets of ``min(most * size, weight *
    level)`` their sum grows with the level, which is raised until the sum is
    right.  ``share`` is at most ``most``.
    """
    ranked = rank_by(sources, [F.col("source").isNull(), "source"], "_place", start=0)
    weighed = cut(ranked.withColumn("_weight", F.get(F.array(*map(F.lit, weights)), (F.col("_place") % len(weights)).cast("int"))))
    highest, level = F.col("source_size") * F.lit(float(most)), 0.0
    while True:
        full = highest <= F.col("_weight") * F.lit(level)
        wanted, weight = weighed.agg(
            F.sum("source_size") * F.lit(float(share)) - F.coalesce(F.sum(F.when(full, highest)), F.lit(0.0)),
            F.sum(F.when(~full, F.col("_weight"))),
        ).first()
        # Each turn finds more sources that are full, or none and the level stays.
        if not weight or wanted / weight <= level:
            break
        level = wanted / weight
    return weighed.withColumn("target", F.least(highest, F.col("_weight") * F.lit(level))).drop("_place", "_weight")


def mix(documents: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``documents``.

    ``size`` is the number of words, ``copies`` how often the mix takes the
    document, at most ``most`` times rounded up.  Documents without a source are
    one source, the last.  Null and empty texts have size 0 and count as
    documents; repeated rows are documents of their own.  The same documents and
    ``seed`` give the same mix.
    """
    sized = cut(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    targets = cut(source_targets(sources, share, most, weights))
    # Chance decides among documents of one size.
    placed = rank_by(sized, ["source", "size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id"], "_place")
    step = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * PARTS)
    stepped = join_groups(placed, targets, ["source"]).withColumn("_step", step)

    def copies(start: Column) -> Column:
        upto = lambda place: F.floor((start + place * F.col("_step")) / PARTS)
        return upto(F.col("_place")) - upto(F.col("_place") - 1)

    starts = [F.pmod(F.xxhash64(F.lit(seed), F.lit(k), "source"), F.lit(PARTS)) for k in range(STARTS)]
    misses = [F.abs(F.sum(copies(s) * F.col("size")) - F.max("target")) for s in starts]
    nearest = stepped.groupBy("source").agg(
        F.count("*").alias("n_rows"),
        F.array_min(F.array(*(F.struct(m.alias("miss"), F.lit(k).alias("start")) for k, m in enumerate(misses)))).alias("_best"),
    )
    chosen = join_groups(stepped, cut(nearest), ["source"])
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("_best.start"), "source"), F.lit(PARTS))
    return chosen.withColumn("copies", copies(start)).select("doc_id", "source", "size", "source_size", "target", "copies")


@saved
def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: how many words of each are taken, and its source's size and target."""
    mixed = mix(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
