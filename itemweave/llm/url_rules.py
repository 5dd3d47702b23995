"""Allow and block rules for URLs, matched by hashed expressions.

Each URL is expanded into the suffixes of its host and the leading folders of
its path.  Every combination is hashed, and short prefixes of the hashes are
joined with those of the rules.  What the join brings is confirmed by full
digests, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.common import table
from itemweave.session import broadcast_if_small

#: Hex digits of a digest that the join uses.
PREFIX_DIGITS = 8
DEFAULT_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _folder(path: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A
    rule fits its host and all subdomains if the URL's path starts with the
    rule's.  The longest one wins, then the one with the longer host; of equal
    rules, ``block`` wins.  Rules with a null are left out.  URLs without a rule
    get a null ``rule`` and the verdict ``otherwise``.  Input columns with these
    names are replaced.
    """
    known = (
        rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .select(
            F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length"),
            F.length("path").alias("path_length"), F.sha2(F.concat("host", "path"), 256).alias("digest"),
            F.left(F.sha2(F.concat("host", _folder(F.col("path"))), 256), F.lit(PREFIX_DIGITS)).alias("prefix"),
            F.size(F.split("host", r"\.")).alias("labels"),
            (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).alias("slashes"),
        )
    )
    # Longer suffixes and deeper folders than any rule has can't match one.
    most = known.agg(F.count("*"), F.max("labels"), F.max("slashes")).first()
    n_rules, labels, slashes = most[0], most[1] or 0, most[2] or 0

    host, path = url_parts(F.col("url"))
    added = ["host", "path", "rule", "verdict"]
    parted = pages.drop(*added).withColumns({"host": host, "path": path})
    parts, depth = F.split("host", r"\."), F.size(F.split("path", "/")) - 1
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(1, labels)))),
        lambda i: F.array_join(F.slice(parts, -i, i), "."),
    )
    folders = F.transform(
        F.sequence(F.lit(0), F.least(depth, F.lit(slashes))),
        lambda i: F.when(i == 0, "").otherwise(F.concat(F.call_function("substring_index", "path", F.lit("/"), i), F.lit("/"))),
    )
    expressions = (
        parted.select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("folder", F.explode(folders))
        .withColumn("prefix", F.left(F.sha2(F.concat("suffix", "folder"), 256), F.lit(PREFIX_DIGITS)))
    )
    whole = F.sha2(F.concat("suffix", F.substring("path", F.lit(1), F.col("path_length"))), 256)
    hits = expressions.join(broadcast_if_small(known, n_rules), "prefix").filter(whole == F.col("digest"))
    strongest = F.max(F.struct(F.length("rule"), "host_length", "rule", "verdict")).alias("best")
    decided = hits.groupBy("host", "path").agg(strongest).select("host", "path", "best.rule", "best.verdict")
    return (
        parted.join(decided, ["host", "path"], "left")
        .withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
        .select(*pages.drop(*added).columns, *added)
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")
