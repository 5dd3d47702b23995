"""Small helpers that several operators of this package share."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemweave.session import BROADCAST_ROWS


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def per_process(key: Any, make: Callable[[], Any]) -> Any:
    """``make()``, built once for the life of a worker process.

    Functions of this package reach workers by value, with module globals that
    are new in every task, so costly tables are kept in a module of their own.
    """
    store = sys.modules.setdefault("_itemweave_worker", ModuleType("_itemweave_worker")).__dict__
    if key not in store:
        store[key] = make()
    return store[key]


def vectorized(schema: str) -> Callable[[Callable], Callable[..., Column]]:
    """As ``pandas_udf``, for functions of a module: a schema can only be read once there is a session."""
    return lambda function: lambda *columns: F.pandas_udf(function, schema)(*columns)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id, written as text, falls into ``fold`` of ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """At most ``most`` rows of every label: those whose ``key`` has the lowest hashes.

    Rows that can hardly be among them are left out before any moves, by the
    share of its label's rows that is needed.  The few that are left are ranked,
    so neither a common label nor many partitions bring one task more rows.
    """
    counted = rows.groupBy(label).agg(F.count("*").alias("_count"))
    place = F.xxhash64(key)
    # Three times the rows needed lie below this bound; small labels are taken whole.
    low = place / F.lit(2.0**64) + 0.5 < F.lit(3.0 * most) / F.col("_count")
    ranked = (
        rows.join(F.broadcast(counted), label)
        .filter(low)
        .withColumn("_rank", F.row_number().over(Window.partitionBy(label).orderBy(place)))
    )
    return ranked.filter(F.col("_rank") <= most).drop("_rank", "_count")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], most: int = BROADCAST_ROWS) -> DataFrame:
    """Add the columns of ``groups``, one row for each group, to its rows; null keys are a group as well.

    ``groups`` also has ``n_rows``, the size of each group.  Up to ``most`` groups
    are broadcast.  Of more, those that hold a larger share of the rows than one
    in ``most`` are, as they can't be more than that; a shuffle joins the rest,
    where no group is left that could fill a task.
    """

    def join(some: DataFrame, known: DataFrame, how: str) -> DataFrame:
        right = known.withColumnsRenamed({k: f"_of_{k}" for k in keys})
        same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
        return some.join(right, same, how).drop(*(f"_of_{k}" for k in keys))

    found = groups.agg(F.count("*"), F.sum("n_rows")).first()
    if found[0] <= most:
        return join(rows, F.broadcast(groups.drop("n_rows")), "left")
    large = F.col("n_rows") * most > found[1]
    common, others = groups.filter(large).drop("n_rows"), groups.filter(~large).drop("n_rows")
    left = join(rows, F.broadcast(common), "left_anti")
    return join(rows, F.broadcast(common), "inner").unionByName(join(left, others, "left"))


def fit_in_task(sample: DataFrame, fit: Callable[[pd.DataFrame], Any]) -> dict[str, Any]:
    """Run ``fit`` on a bounded sample inside one task and return its model's fields.

    Fields, not the model itself, travel between processes: workers may not be
    able to import the model's class.
    """

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"fields": [pickle.dumps(vars(fit(frame)))]})

    row = sample.groupBy().applyInPandas(run, "fields binary").first()
    return vars(fit(sample.limit(0).toPandas())) if row is None else pickle.loads(row["fields"])
