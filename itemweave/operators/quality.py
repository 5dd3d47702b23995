"""Validation summaries of raw basket sources, computed before mining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemweave.functions.tokens import parse_tid, tokens

# Leading or trailing white space: space, tab, CR, LF, VT, FF.
PADDED_PATTERN = r"^[ \t\r\n\x0B\f]|[ \t\r\n\x0B\f]$"


def _one_row(spark, values: dict) -> DataFrame:
    cols = ", ".join(f"CAST({int(v)} AS BIGINT) AS {k}" for k, v in values.items())
    return spark.sql(f"SELECT {cols}")


def basket_items_quality_report(rows: DataFrame) -> DataFrame:
    """One row of counts over purchase records: nulls, re-sent rows, odd codes, time conflicts."""
    spark = rows.sparkSession
    item = F.col("item")
    per_row = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(item.isNull()).alias("n_null_item"),
        F.count_if(F.col("event_time").isNull()).alias("n_null_time"),
        F.count_distinct(item).alias("n_items"),
        F.count_if(item.rlike(PADDED_PATTERN)).alias("n_padded"),
        F.count_if(item.startswith("sku-")).alias("n_lower"),
    ).first()
    n_distinct_rows = rows.select("tid", "item", "event_time").distinct().count()
    per_tid = rows.groupBy("tid").agg(F.count_distinct("event_time").alias("_t"))
    tids = per_tid.agg(F.count(F.lit(1)).alias("n_tids"), F.count_if(F.col("_t") >= 2).alias("c")).first()
    return _one_row(
        spark,
        {
            "n_rows": per_row["n_rows"],
            "n_null_item": per_row["n_null_item"],
            "n_null_time": per_row["n_null_time"],
            "n_repeat_rows": per_row["n_rows"] - n_distinct_rows,
            "n_tids": tids["n_tids"],
            "n_items": per_row["n_items"],
            "n_padded": per_row["n_padded"],
            "n_lower": per_row["n_lower"],
            "n_time_conflicts": tids["c"],
        },
    )


def basket_size_histogram(baskets: DataFrame) -> DataFrame:
    """``size, n_transactions``: how many baskets hold each number of items."""
    return baskets.groupBy(F.size("items").cast("int").alias("size")).agg(F.count(F.lit(1)).alias("n_transactions"))


def tid_lines_quality_report(lines: DataFrame) -> DataFrame:
    """One row of counts over tid-led lines: blank, malformed, split, repeated, repeated items."""
    spark = lines.sparkSession
    toks = tokens("value")
    parsed = lines.select(
        "value",
        toks.alias("_t"),
    ).select("value", "_t", parse_tid(F.get(F.col("_t"), 0)).alias("tid"))
    parsed = parsed.select(
        "value",
        "tid",
        (F.size("_t") == 0).alias("_blank"),
        F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0))).alias("_items"),
    )
    counts = parsed.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("_blank").alias("n_blank"),
        F.count_if(~F.col("_blank") & F.col("tid").isNull()).alias("n_bad_tid"),
        F.count_if(F.col("tid").isNotNull()).alias("n_valid"),
        F.count_if(
            F.col("tid").isNotNull() & (F.size("_items") != F.size(F.array_distinct("_items")))
        ).alias("n_repeated_item_lines"),
    ).first()
    valid = parsed.where(F.col("tid").isNotNull())
    n_distinct_values = valid.select("value").distinct().count()
    per_tid = valid.groupBy("tid").agg(
        F.count(F.lit(1)).alias("_lines"), F.max(F.size("_items")).alias("_most")
    )
    tids = per_tid.agg(
        F.count(F.lit(1)).alias("n_tids"),
        F.count_if(F.col("_lines") >= 2).alias("n_split"),
        F.count_if(F.col("_most") == 0).alias("n_empty"),
    ).first()
    return _one_row(
        spark,
        {
            "n_lines": counts["n_lines"],
            "n_blank": counts["n_blank"],
            "n_bad_tid": counts["n_bad_tid"],
            "n_valid": counts["n_valid"],
            "n_tids": tids["n_tids"],
            "n_split_tids": tids["n_split"],
            "n_repeated_lines": counts["n_valid"] - n_distinct_values,
            "n_repeated_item_lines": counts["n_repeated_item_lines"],
            "n_empty": tids["n_empty"],
        },
    )
