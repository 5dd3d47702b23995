"""Readers for the three text layouts of basket data.

Each reader takes a DataFrame of lines (``value string`` and, where order
matters, ``line_id long`` that sorts in file order) so the same code serves
text files (see :func:`read_text_lines`) and line tables stored as Parquet.

* bare baskets: items separated by white space, one basket per line
* tid-led baskets: the first token is the transaction id
* binary matrix: one 0/1 cell per item column
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.functions.tokens import is_blank, parse_tid, present_columns, sorted_set, tokens
from itemweave.operators.ordering import rank_by


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``line_id, value``; ``line_id`` follows file order.

    Order is file path, then split start, then position inside the split, so
    numbering holds however the files are split across tasks.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        "value",
    )
    return rank_by(raw, ["_file", "_block", "_seq"], out_col="line_id").select("line_id", "value")


def number_lines(lines: DataFrame, out_col: str = "tid") -> DataFrame:
    """Add the 1-based position of each line when ordered by ``line_id``."""
    return rank_by(lines, ["line_id"], out_col=out_col)


def read_baskets(lines: DataFrame) -> DataFrame:
    """``items``: one basket per line, distinct items ascending; blank lines give []."""
    return lines.select(sorted_set(tokens("value")).alias("items"))


def read_numbered_baskets(lines: DataFrame) -> DataFrame:
    """``tid, items`` with tid = 1-based line position by ``line_id``."""
    numbered = number_lines(lines.select("line_id", "value"))
    return numbered.select("tid", sorted_set(tokens("value")).alias("items"))


def _parse_tid_lines(lines: DataFrame) -> DataFrame:
    toks = tokens("value")
    return lines.select(
        *[c for c in ("line_id",) if c in lines.columns],
        "value",
        toks.alias("_toks"),
    ).select(
        "*",
        parse_tid(F.get(F.col("_toks"), 0)).alias("tid"),
    )


def bad_tid_lines(lines: DataFrame) -> DataFrame:
    """``line_id, value, reason`` for blank lines and lines without a 64-bit tid first."""
    parsed = _parse_tid_lines(lines)
    reason = F.when(F.size("_toks") == 0, F.lit("blank")).when(F.col("tid").isNull(), F.lit("bad_tid"))
    return parsed.select("line_id", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def tid_line_items(lines: DataFrame) -> DataFrame:
    """``item``: every item token of the valid tid-led lines, without gathering baskets."""
    valid = _parse_tid_lines(lines).where(F.col("tid").isNotNull())
    return valid.select(F.explode(F.slice("_toks", 2, F.greatest(F.size("_toks") - 1, F.lit(0)))).alias("item"))


def read_tid_baskets(lines: DataFrame, on_bad: str = "error") -> DataFrame:
    """``tid, items``: the first token is the tid; lines sharing a tid merge.

    ``on_bad='error'`` fails the job on the first invalid line it meets and
    names it; ``on_bad='drop'`` skips invalid lines (see :func:`bad_tid_lines`).
    """
    if on_bad not in ("error", "drop"):
        raise ValueError("on_bad must be 'error' or 'drop'")
    parsed = _parse_tid_lines(lines)
    if on_bad == "error":
        where = F.col("line_id").cast("string") if "line_id" in lines.columns else F.lit("?")
        checked = parsed.withColumn(
            "tid",
            F.when(
                F.col("tid").isNull(),
                F.raise_error(F.concat(F.lit("invalid tid line "), where, F.lit(": "), F.col("value"))),
            ).otherwise(F.col("tid")),
        )
    else:
        checked = parsed.where(F.col("tid").isNotNull())
    per_line = checked.select("tid", F.slice("_toks", 2, F.greatest(F.size("_toks") - 1, F.lit(0))).alias("rest"))
    # One shuffle by tid; collect_set removes repeats on the map side already.
    return per_line.select("tid", F.explode_outer("rest").alias("item")).groupBy("tid").agg(
        F.array_sort(F.collect_set("item")).alias("items")
    )


def read_basket_files(spark: SparkSession, path: str, layout: str = "bare", width: int = 64) -> DataFrame:
    """``tid, items`` of text files: a file, a folder or a pattern.

    ``layout`` is ``bare`` (items only), ``tid`` (the transaction id first;
    invalid lines are skipped) or ``matrix`` (0/1 cells; items are the column
    numbers, as text).  Without ids of their own, lines are numbered from 1.
    """
    if layout == "tid":
        return read_tid_baskets(spark.read.text(path), on_bad="drop")
    if layout == "bare":
        items = sorted_set(tokens("value"))
    elif layout == "matrix":
        items = F.array_sort(present_columns(tokens("value"), width).cast("array<string>"))
    else:
        raise ValueError("layout must be 'bare', 'tid' or 'matrix'")
    return read_text_lines(spark, path).select(F.col("line_id").alias("tid"), items.alias("items"))


def read_binary_matrix(lines: DataFrame, width: int = 64) -> DataFrame:
    """``tid, items array<int>``: the 1-based columns whose cell is a non-zero integer."""
    numbered = number_lines(lines.select("line_id", "value"))
    return numbered.select("tid", present_columns(tokens("value"), width).alias("items"))


__all__ = [
    "read_text_lines",
    "number_lines",
    "read_baskets",
    "read_numbered_baskets",
    "read_tid_baskets",
    "bad_tid_lines",
    "read_binary_matrix",
    "read_basket_files",
    "is_blank",
]
