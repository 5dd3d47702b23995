"""Baskets from ordinary tables: one row per item bought, or one array per row."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Workers may not have this package on their path, so its function travels with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def baskets_from_items(rows: DataFrame, tid: str = "tid", item: str = "item") -> DataFrame:
    """``tid, items``: each tid's distinct non-null items ascending; all-null tids give [].

    One shuffle by tid.  ``collect_set`` is aggregated partially on the map
    side, so re-sent rows are dropped before they cross the network.
    """
    return rows.groupBy(F.col(tid).alias("tid")).agg(F.array_sort(F.collect_set(F.col(item))).alias("items"))


def normalize_baskets(df: DataFrame, on_duplicate: str = "drop") -> DataFrame:
    """Make each transaction a sorted set of non-null items, one row per tid.

    Takes raw baskets (``tid, items``, a tid possibly on several rows, null
    arrays and null elements allowed) or occurrences (``tid, item``).  With
    ``on_duplicate='error'`` a row naming an item twice fails the job.
    """
    if on_duplicate not in ("drop", "error"):
        raise ValueError("on_duplicate must be 'drop' or 'error'")
    if "items" not in df.columns:
        return baskets_from_items(df)
    src = df
    if on_duplicate == "error":
        clean = F.array_compact(F.coalesce(F.col("items"), F.array()))
        src = df.withColumn(
            "items",
            F.when(
                F.size(clean) != F.size(F.array_distinct(clean)),
                F.raise_error(F.concat(F.lit("repeated item in basket "), F.col("tid").cast("string"))),
            ).otherwise(F.col("items")),
        )
    return baskets_from_items(src.select("tid", F.explode_outer("items").alias("item")))


def _composed(items: pd.Series) -> pd.Series:
    return items.map(lambda x: None if x is None else unicodedata.normalize("NFC", x))


def one_spelling(item: Column) -> Column:
    """An item in lower case, composed Unicode form and with single spaces only.

    White space around it goes; null and items of white space only become null.
    """
    spaced = F.lower(F.trim(F.regexp_replace(item, r"\s+", " ")))
    # Spark has no function for Unicode forms; only items beyond ASCII need one.
    beyond = F.when(spaced.rlike(r"[^\x00-\x7F]"), spaced)
    return F.nullif(F.coalesce(F.pandas_udf(_composed, "string")(beyond), spaced), F.lit(""))


def load_table(spark, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
