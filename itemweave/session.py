"""Session helpers: shared work folders and lineage cuts.

Iterative miners cut their plan at every level.  The cut is a reliable
checkpoint (``Dataset.checkpoint``) in the folder the cluster names in
``spark.checkpoint.dir``, so a lost executor never loses a finished level.
Job outputs (text reports, quarantines, result tables) go below the same
shared folder unless the caller passes an explicit path.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's current setting).
    Only a local-mode session without one gets a fresh private folder, since
    its executors share the driver's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not conf:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a shared "
                "folder that survives executor loss"
            )
        conf = tempfile.mkdtemp(prefix="itemweave-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared work area for one output."""
    base = checkpoint_dir(spark)
    root = base.rstrip("/")
    parent = os.path.dirname(root) if "/" in root else root
    # Outputs sit beside the checkpoint data, in a folder of their own.
    return f"{parent}/itemweave-out/{name}-{uuid.uuid4().hex[:12]}"


# The tables of the innermost scope; work in other threads, such as a stream, has its own.
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


# The frames that :func:`cut` returned, as long as they are in use.
_cuts: WeakSet[DataFrame] = WeakSet()


@contextmanager
def scratch_scope(spark: SparkSession):
    """Remove the lineage cuts made inside the block once it ends.

    Use it around work whose results are saved elsewhere before the block
    ends; only tables written by :func:`cut` within the block are removed.
    """
    made: list[str] = []
    outer = _scope.set(made)
    try:
        yield made
    finally:
        _scope.reset(outer)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint but in one job (an RDD
    checkpoint recomputes its input to write it), and the written Parquet
    gives Spark exact sizes for its join planning.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/cut-{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path)
    if (made := _scope.get()) is not None:
        made.append(path)
    rows = spark.read.schema(df.schema).parquet(path)
    _cuts.add(rows)
    return rows


def cut_once(df: DataFrame) -> DataFrame:
    """``df`` as it is if :func:`cut` returned it, else its cut, so tables that are saved are not copied."""
    return df if df in _cuts else cut(df)


def saved(query):
    """Make ``query(spark, ...)`` leave its rows as one table and none of its lineage cuts.

    The table belongs to the scope that the call is made in, if there is one.
    """

    @wraps(query)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark) as made:
            rows = cut(query(spark, *args, **kwargs))
            path = made.pop()
        if (outer := _scope.get()) is not None:
            outer.append(path)
        return rows

    return run


# Rows that a task is given at most where their number is known.
PART_ROWS = 1_000_000


def in_small_parts(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Deal ``df`` by ``keys`` into parts of some :data:`PART_ROWS`, if its ``n_rows`` rows are more than that.

    Grouping by the keys then needs no further shuffle, and no task groups a whole
    input split or a share that grows with the table.
    """
    if n_rows <= PART_ROWS:
        return df
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-n_rows // PART_ROWS)), *keys)


# Row bound for explicit broadcasts: the sides broadcast here are short rows
# (an item and a code, or a candidate and its two parents), so this keeps a
# broadcast to some tens of megabytes.  Larger sides take a shuffle join.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, n_rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its counted row count is at most ``limit``."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if n_rows <= limit else df
