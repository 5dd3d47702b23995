"""Dense 1-based positions by a sort order, computed without a global window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Instead the rows are range-partitioned and sorted by Spark, each sorted
partition is numbered locally, and the per-partition row counts (one small
row per partition) give each partition its starting offset.  The sorted
data is checkpointed first, so partition ids and local order are fixed
before they are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemweave.session import cut

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def rank_by(df: DataFrame, order: list, out_col: str = "pos", start: int = 1) -> DataFrame:
    """Add ``out_col`` = position of each row in ``order`` (ties broken arbitrarily)."""
    sorted_df = cut(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted data, so broadcasting it is always small.
    numbered = sorted_df.join(F.broadcast(offsets), "_part")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _LOCAL_BITS)
    return numbered.withColumn(out_col, (F.col("_offset") + local + F.lit(start)).cast("long")).drop(
        "_part", "_mono", "_offset"
    )
