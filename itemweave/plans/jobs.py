"""End-to-end mining jobs: read, mine, write the report, record the figures.

Each job returns a :class:`JobResult` with the result rows (read back from
what was written, so later use does not recompute the mining), the figures
it reports and the folders it wrote.  Output folders are new folders below
the session's shared work area unless the caller names one.
"""

from __future__ import annotations

import json
import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.functions.formats import itemset_line, tidset_line
from itemweave.operators.support import resolve_min_count, sort_itemsets, with_length
from itemweave.plans import inputs, miners
from itemweave.session import scratch_scope, work_path
from itemweave.sources.sinks import itemset_lines, write_lines, write_table
from itemweave.sources.text import bad_tid_lines, read_basket_files

log = logging.getLogger("itemweave")


def _cleans_up(job):
    """Run ``job`` in a scratch scope: its lineage cuts go once its rows are saved."""
    import functools

    @functools.wraps(job)
    def run(spark, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return run


@dataclass
class JobResult:
    frame: DataFrame
    report: dict = field(default_factory=dict)
    outputs: dict = field(default_factory=dict)


def _save(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    write_table(rows, f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _write_report(spark: SparkSession, folder: str, report: dict) -> None:
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "error"
    ).text(f"{folder}/report")


@_cleans_up
def run_fpgrowth_job(spark: SparkSession, tables_dir: str, min_support: float = 0.01, output: str | None = None) -> JobResult:
    """FP-Growth over the bare baskets; reports N first, writes ``[a,b], freq`` lines."""
    folder = output or work_path(spark, "fpgrowth")
    baskets = inputs.bare_baskets(spark, tables_dir)
    n, min_count = resolve_min_count(baskets, min_support)
    log.info("fpgrowth: %d transactions, min_count %d", n, min_count)
    rows = _save(spark, miners.fpgrowth(baskets, min_support), folder)
    rows.select(itemset_line(F.col("items"), F.col("freq"), "bracket").alias("value")).write.text(f"{folder}/lines")
    report = {"n_transactions": n, "min_count": min_count, "n_itemsets": rows.count()}
    _write_report(spark, folder, report)
    return JobResult(rows, report, {"lines": f"{folder}/lines", "rows": f"{folder}/rows"})


@_cleans_up
def run_apriori_job(spark: SparkSession, tables_dir: str, min_support: float = 0.01, output: str | None = None) -> JobResult:
    """Apriori over the bare baskets; writes ``['a', 'b'] : freq`` lines in report order."""
    folder = output or work_path(spark, "apriori")
    start = time.time()
    baskets = inputs.bare_baskets(spark, tables_dir)
    found = miners.apriori(baskets, min_support)
    ordered = with_length(sort_itemsets(found)).select("items", "freq", "k", "pos")
    rows = _save(spark, ordered, folder)
    lines = rows.orderBy("pos").select(itemset_line(F.col("items"), F.col("freq"), "list").alias("value"))
    lines.write.text(f"{folder}/lines")
    report = {"elapsed_sec": round(time.time() - start, 3), "n_itemsets": rows.count()}
    log.info("apriori: %s", report)
    _write_report(spark, folder, report)
    return JobResult(rows, report, {"lines": f"{folder}/lines", "rows": f"{folder}/rows"})


@_cleans_up
def run_eclat_job(spark: SparkSession, tables_dir: str, min_support: float = 0.01, output: str | None = None) -> JobResult:
    """Eclat over the line-numbered bare baskets; writes ``items:{tids}`` lines."""
    folder = output or work_path(spark, "eclat")
    baskets = inputs.numbered_bare_baskets(spark, tables_dir)
    rows = _save(spark, miners.eclat(baskets, min_support).select("items", "freq", "tids"), folder)
    rows.select(tidset_line(F.col("items"), F.col("tids"), "set").alias("value")).write.text(f"{folder}/lines")
    report = {"n_itemsets": rows.count()}
    _write_report(spark, folder, report)
    return JobResult(rows, report, {"lines": f"{folder}/lines", "rows": f"{folder}/rows"})


@_cleans_up
def run_peclat_job(spark: SparkSession, tables_dir: str, min_support: float = 0.005, k: int = 3, output: str | None = None) -> JobResult:
    """Peclat over the tid-led baskets; quarantines bad lines, reports level-k and total counts."""
    folder = output or work_path(spark, "peclat")
    lines = inputs.tid_lines(spark, tables_dir)
    write_table(bad_tid_lines(lines), f"{folder}/quarantine")
    baskets = inputs.tid_baskets(spark, tables_dir)
    figures = miners.MiningReport()
    rows = _save(spark, miners.peclat(baskets, min_support, k=k, report=figures), folder)
    report = {
        "n_transactions": figures.n_transactions,
        "min_count": figures.min_count,
        "n_level_k": figures.n_level_k,
        "k": k,
        "n_itemsets": rows.count(),
    }
    log.info("peclat: %s", report)
    _write_report(spark, folder, report)
    return JobResult(rows, report, {"quarantine": f"{folder}/quarantine", "rows": f"{folder}/rows"})


@_cleans_up
def run_svt_job(spark: SparkSession, tables_dir: str, min_support: float = 0.002, output: str | None = None) -> JobResult:
    """SVT over the tid-led baskets; reports the frequent single items before deeper levels."""
    folder = output or work_path(spark, "svt")
    baskets = inputs.tid_baskets(spark, tables_dir)
    figures = miners.MiningReport()

    def report_items(n_items: int) -> None:
        log.info("svt: %d frequent single items", n_items)
        _write_report(spark, f"{folder}/items", {"n_frequent_items": n_items})

    found = miners.svt(baskets, min_support, report=figures, on_items=report_items)
    rows = _save(spark, found, folder)
    report = {"n_frequent_items": figures.n_frequent_items, "n_itemsets": rows.count()}
    _write_report(spark, folder, report)
    return JobResult(rows, report, {"rows": f"{folder}/rows"})


@_cleans_up
def run_matrix_apriori_job(spark: SparkSession, tables_dir: str, min_support: float = 0.6, output: str | None = None) -> JobResult:
    """Apriori over the decoded 0/1 matrix; writes ``item: 1 3 count: 2`` lines."""
    folder = output or work_path(spark, "matrix-apriori")
    baskets = inputs.matrix_baskets(spark, tables_dir)
    rows = _save(spark, miners.apriori(baskets, min_support), folder)
    rows.select(itemset_line(F.col("items"), F.col("freq"), "labelled", " ").alias("value")).write.text(
        f"{folder}/lines"
    )
    report = {"n_itemsets": rows.count()}
    _write_report(spark, folder, report)
    return JobResult(rows, report, {"lines": f"{folder}/lines", "rows": f"{folder}/rows"})


@_cleans_up
def mine_text_files(
    spark: SparkSession, path: str, layout: str, min_support: float, method: str = "vertical",
    max_len: int | None = None, output: str | None = None,
) -> JobResult:
    """Frequent itemsets of text files (see :func:`read_basket_files`), also written as text lines.

    With ``method='eclat'`` they come with the transactions that hold them.  A low
    support on long lines gives very many itemsets; ``max_len`` (for ``vertical``,
    ``apriori`` and ``eclat``) limits their length.  Lines without a transaction
    id, which the ``tid`` layout skips, are written to a quarantine folder.
    """
    folder = output or work_path(spark, "text-files")
    outputs = {"lines": f"{folder}/lines", "rows": f"{folder}/rows"}
    report = {"path": path, "min_support": min_support}
    if layout == "tid":
        outputs["quarantine"] = f"{folder}/quarantine"
        bad = bad_tid_lines(spark.read.text(path).withColumn("line_id", F.lit(0)))
        write_lines(bad.select("value"), outputs["quarantine"])
        report["n_skipped_lines"] = spark.read.text(outputs["quarantine"]).count()
    limit = {} if max_len is None else {"max_len": max_len}
    found = miners.MINERS[method](read_basket_files(spark, path, layout), min_support, **limit)
    rows = _save(spark, found.select("items", "freq", *(c for c in found.columns if c == "tids")), folder)
    lines = itemset_lines(rows)
    if "tids" in rows.columns:
        lines = rows.select(tidset_line(F.col("items"), F.col("tids"), "set", " ").alias("value"))
    write_lines(lines, outputs["lines"])
    report["n_itemsets"] = rows.count()
    _write_report(spark, folder, report)
    return JobResult(rows, report, outputs)


@_cleans_up
def run_write_itemsets_job(spark: SparkSession, tables_dir: str, min_support: float = 0.01, style: str = "bracket", output: str | None = None) -> JobResult:
    """FP-Growth itemsets of the bare baskets written as text; the folder read back."""
    folder = output or work_path(spark, "itemset-lines")
    found = miners.fpgrowth(inputs.bare_baskets(spark, tables_dir), min_support)
    found.select(itemset_line(F.col("items"), F.col("freq"), style).alias("value")).write.text(folder)
    return JobResult(spark.read.text(folder), {}, {"lines": folder})


@_cleans_up
def run_write_tidsets_job(spark: SparkSession, tables_dir: str, min_support: float = 0.01, style: str = "set", sep: str = "", output: str | None = None) -> JobResult:
    """Eclat itemsets of the numbered bare baskets with their tids, as text; the folder read back."""
    folder = output or work_path(spark, "tidset-lines")
    found = miners.eclat(inputs.numbered_bare_baskets(spark, tables_dir), min_support)
    found.select(tidset_line(F.col("items"), F.col("tids"), style, sep).alias("value")).write.text(folder)
    return JobResult(spark.read.text(folder), {}, {"lines": folder})


def _sweep(spark, baskets: DataFrame, supports, method: str, output: str | None) -> JobResult:
    from itemweave.session import cut

    baskets = cut(baskets)
    n = baskets.count()
    rows, timings = [], {}
    for s in supports:
        start = time.time()
        _, min_count = resolve_min_count(baskets, s, n)
        found = miners.MINERS[method](baskets, s)
        stats = found.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("items")).alias("m")).first()
        timings[str(s)] = round(time.time() - start, 3)
        rows.append((float(s), n, min_count, int(stats["n"]), int(stats["m"] or 0)))
    frame = spark.createDataFrame(
        rows, "min_support double, n_transactions bigint, min_count bigint, n_itemsets bigint, max_length int"
    )
    log.info("sweep wall times: %s", timings)
    folder = output or work_path(spark, "sweep")
    _write_report(spark, folder, {"wall_sec": timings})
    return JobResult(frame, {"wall_sec": timings}, {"report": f"{folder}/report"})


SWEEP_SUPPORTS = (0.005, 0.002, 0.001, 0.0009)  # the sparse levels of the published timing chart
DENSE_SWEEP_SUPPORTS = (0.60, 0.55, 0.50, 0.45, 0.40, 0.35)  # the dense levels of the same chart


@_cleans_up
def run_support_sweep(spark: SparkSession, tables_dir: str, supports=SWEEP_SUPPORTS, method: str = "svt", output: str | None = None) -> JobResult:
    """One mining run of the tid-led baskets per support level, with sizes and wall times."""
    return _sweep(spark, inputs.tid_baskets(spark, tables_dir), supports, method, output)


@_cleans_up
def run_dense_support_sweep(spark: SparkSession, tables_dir: str, supports=DENSE_SWEEP_SUPPORTS, method: str = "vertical", output: str | None = None) -> JobResult:
    """One mining run of the 0/1 matrix per high support level, with sizes and wall times."""
    return _sweep(spark, inputs.matrix_baskets(spark, tables_dir), supports, method, output)


# The same jobs as functions of (spark, tables_dir) that return the result rows.


def fpgrowth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_fpgrowth_job(spark, tables_dir).frame


def apriori_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_apriori_job(spark, tables_dir).frame


def eclat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_eclat_job(spark, tables_dir).frame


def peclat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_peclat_job(spark, tables_dir).frame


def svt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_svt_job(spark, tables_dir).frame


def matrix_apriori_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_matrix_apriori_job(spark, tables_dir).frame


def write_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_write_itemsets_job(spark, tables_dir).frame


def write_tidsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_write_tidsets_job(spark, tables_dir).frame


def support_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_support_sweep(spark, tables_dir).frame


def dense_support_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_dense_support_sweep(spark, tables_dir).frame
