"""Sequential patterns: sets of items that follow one another in many histories."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemweave.operators.support import resolve_min_count
from itemweave.session import cut

_NO_LIMIT = 2**31 - 1


def histories(rows: DataFrame) -> DataFrame:
    """``owner, sequence``: each owner's sets of distinct items, in time order.

    ``rows`` has ``owner, time, item``; rows with a null are left out, and so are
    owners without any other row.
    """
    sets = rows.dropna(subset=["owner", "time", "item"]).groupBy("owner", "time").agg(F.array_sort(F.collect_set("item")).alias("items"))
    in_order = F.array_sort(F.collect_list(F.struct("time", "items")))
    return sets.groupBy("owner").agg(F.transform(in_order, lambda s: s["items"]).alias("sequence"))


def frequent_sequences(found: DataFrame, thr) -> DataFrame:
    """``pattern, freq`` of all patterns, of any length, that enough histories hold.

    A history holds a pattern if the pattern's sets are contained, in order, in
    sets of the history at increasing times.  Mined by MLlib's PrefixSpan.
    """
    found = cut(found.select("sequence"))
    n, min_count = resolve_min_count(found, thr)
    if min_count > n:
        return found.select(F.col("sequence").alias("pattern"), F.lit(0).cast("long").alias("freq")).limit(0)
    # Half a history less than the exact count: MLlib's rounding then ends on it.
    span = PrefixSpan(minSupport=(min_count - 0.5) / n, maxPatternLength=_NO_LIMIT)
    return span.findFrequentSequentialPatterns(found).select(
        F.transform("sequence", lambda s: F.array_sort(s)).alias("pattern"), "freq"
    )
