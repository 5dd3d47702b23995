"""Writers: itemset and tid-list reports as text lines, padded baskets, tables.

Every writer takes a folder path that must not exist yet and returns it.
Text is written by Spark in parallel (one file per task); reading the folder
back with ``spark.read.text`` gives exactly the written lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemweave.functions.formats import itemset_line, tidset_line


def itemset_lines(itemsets: DataFrame, style: str = "bracket", sep: str | None = None) -> DataFrame:
    return itemsets.select(itemset_line(F.col("items"), F.col("freq"), style, sep).alias("value"))


def tidset_lines(vertical: DataFrame, style: str = "set", sep: str | None = None) -> DataFrame:
    return vertical.select(tidset_line(F.col("items"), F.col("tids"), style, sep).alias("value"))


def write_lines(lines: DataFrame, path: str, ordered_by: list | None = None) -> str:
    """Write a ``value`` column as text; ``ordered_by`` sorts the files' lines globally."""
    out = lines
    if ordered_by:
        # A range-partitioned sort: part files follow one another in order.
        out = out.orderBy(*ordered_by)
    out.select("value").write.mode("error").text(path)
    return path


def write_itemsets(itemsets: DataFrame, path: str, style: str = "bracket", sep: str | None = None) -> str:
    """One line per itemset with its count (styles in :mod:`itemweave.functions.formats`)."""
    return write_lines(itemset_lines(itemsets, style, sep), path)


def write_tidsets(vertical: DataFrame, path: str, style: str = "set", sep: str | None = None) -> str:
    """One line per itemset with its sorted tids."""
    return write_lines(tidset_lines(vertical, style, sep), path)


def padded_lines(baskets: DataFrame, width: int) -> DataFrame:
    """``tid, value``: positive item ids followed by zeros up to ``width``; longer fails."""
    items = F.col("items")
    too_long = F.size(items) > F.lit(width)
    padded = F.concat(items, F.array_repeat(F.lit(0), F.greatest(F.lit(width) - F.size(items), F.lit(0))))
    value = F.array_join(F.transform(padded, lambda x: x.cast("string")), " ")
    checked = F.when(
        too_long,
        F.raise_error(F.concat(F.lit("basket wider than the line: tid "), F.col("tid").cast("string"))),
    ).otherwise(value)
    return baskets.select("tid", checked.alias("value"))


def write_padded_baskets(baskets: DataFrame, path: str, width: int) -> str:
    """Fixed-width lines of item ids padded with 0, in tid order."""
    return write_lines(padded_lines(baskets, width), path, ordered_by=["tid"])


def write_table(df: DataFrame, path: str) -> str:
    """Write a result table as Parquet."""
    df.write.mode("error").parquet(path)
    return path
