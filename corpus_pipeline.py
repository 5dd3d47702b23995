"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)``; its result is written as Parquet
and read again as the next one's ``docs``.  All but the last return the columns
of ``documents``.  ``tables_dir`` also holds ``labels``, which the quality model
learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemweave.llm import languages, near_duplicates, packing, quality
from itemweave.llm.bpe import read_vocabulary
from itemweave.llm.common import table
from itemweave.session import saved


#: Least share of a text's trigrams that labelled texts must have, compared with what these have
#: in common.  Clean documents had 0.43 or more, with five labelled texts or thousands, sentences
#: in Polish, Russian and Chinese 0.29 or less.  Finnish ones had up to 0.62 and can stay.
LEAST_KNOWN = 0.4


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in the languages that ``docs`` are labelled with.

    Null and empty texts, and others without letters, go.  Without any label all go.
    """
    found = languages.with_language(docs, languages.train(docs), LEAST_KNOWN)
    return found.filter(found["lang_pred"] != languages.UNKNOWN).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality model predicts to be good, whatever their form; repeated rows share their fate."""
    model = quality.train(docs, table(spark, tables_dir, "labels"))
    return quality.with_quality(docs, model).filter("predicted = 1").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% or more of its shingles.

    Of repeated rows one stays; documents without words are in no group and stay.
    """
    return near_duplicates.with_near_duplicates(docs, 80).filter("is_first").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences; one row for each piece.  Null and empty texts have one token."""
    return packing.pack(packing.token_pieces(docs, read_vocabulary()))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near-duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage)(spark, docs, tables_dir)
    return docs
