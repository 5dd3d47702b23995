"""Text quality by naive Bayes support vectors.

The features of a text are indicators of its n-grams: does it hold the n-gram
or not.  Each indicator is scaled by the log ratio of the n-gram's frequency in
good and in bad texts, and a linear hinge-loss model is fitted on the scaled
indicators by dual coordinate descent.  A sigmoid fitted to the margins turns
them into probabilities.

Two kinds of n-grams are used: runs of three bytes, and runs of one word
repeated several times, whichever word it is.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.common import bounded_sample, fit_in_task, held_out, table, vectorized
from itemweave.llm.ngrams import hashed_ngrams, text_bytes
from itemweave.llm.svm import fit_hinge, fit_sigmoid

BITS = 16
REPEATS = (2, 4, 8, 16)
N_FEATURES = 2**BITS + len(REPEATS)
#: Training texts taken of each class at most.
ROWS_PER_CLASS = 3000
#: A text is kept when its probability of being good reaches this.
KEEP_FROM = 0.3


def ngram_indicators(text: str | None) -> np.ndarray:
    """The distinct feature numbers of a whole text, ascending."""
    seen = np.zeros(N_FEATURES, dtype=bool)
    seen[hashed_ngrams(text_bytes(text), 3, BITS)] = True
    words = (text or "").split()
    same = bytes(map(operator.eq, words[1:], words))
    for k, times in enumerate(REPEATS):
        seen[2**BITS + k] = b"\x01" * (times - 1) in same
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class QualityModel:
    """Weights of the scaled indicators and the sigmoid over the margins.

    ``damping`` is added to the length of every scaled text, so a text of a few
    words, which has little evidence, stays near the bias.
    """

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    damping: float
    slope: float = 1.0
    shift: float = 0.0

    def scaled(self, index: np.ndarray) -> np.ndarray:
        value = self.ratio[index]
        return value / np.sqrt(value @ value + self.damping**2)

    def margin(self, index: np.ndarray) -> float:
        return float(self.scaled(index) @ self.weight[index]) + self.bias

    def probability(self, index: np.ndarray) -> float:
        z = self.slope * self.margin(index) + self.shift
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit_model(sample: pd.DataFrame) -> QualityModel:
    """Fit on rows of ``features`` (see :func:`ngram_indicators`) and ``label`` 0 or 1."""
    rows = [np.asarray(x) for x in sample["features"]]
    good = sample["label"].to_numpy(dtype=float) > 0
    counts = np.ones((2, N_FEATURES))
    for index, is_good in zip(rows, good):
        counts[int(is_good)][index] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    lengths = [float(np.linalg.norm(ratio[i])) for i in rows]
    model = QualityModel(ratio, np.zeros(N_FEATURES), 0.0, max(float(np.median(lengths)) / 2 if rows else 0.0, 1e-6))
    if good.all() or not good.any():
        # One class only, or no row at all: every text gets that class, or an even score.
        model.shift = 0.0 if not rows else 5.0 if good.all() else -5.0
        return model
    labels = np.where(good, 1.0, -1.0)
    model.weight, model.bias = fit_hinge([(i, model.scaled(i)) for i in rows], labels, N_FEATURES)
    model.slope, model.shift = fit_sigmoid(np.array([model.margin(i) for i in rows]), labels)
    return model


@vectorized("array<int>")
def _indicators(texts: pd.Series) -> pd.Series:
    return texts.map(ngram_indicators)


def train(documents: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> QualityModel:
    """Fit on the texts of labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are left
    out).  At most ``rows_per_class`` labels of each class are used, chosen by a
    hash of the id; the model is fitted in one task on their features.
    """
    chosen = bounded_sample(
        labels.select("doc_id", F.col("quality").cast("int").alias("label")).dropna().filter("label in (0, 1)"),
        "label",
        "doc_id",
        rows_per_class,
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return QualityModel(**fit_in_task(texts.select(_indicators("text").alias("features"), "label"), fit_model))


def quality_score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """The probability that a text is good.  Null and empty texts get the score of no evidence."""
    shared = spark.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = QualityModel(**shared.value)
        return pd.Series([known.probability(ngram_indicators(t)) for t in texts], dtype="float64")

    return score(text)


def with_quality(documents: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 when the score reaches ``keep_from``) to every row.

    Input columns of those names are replaced; all others, and repeated rows, stay.
    """
    scored = documents.withColumn("score", quality_score(documents.sparkSession, F.col("text"), model))
    return scored.withColumn("predicted", (F.col("score") >= keep_from).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from four fifths of the labels.

    Labels of documents in the held-out fifth are never read for training, so
    ``held_out`` rows show how well the scores hold on unseen texts.
    """
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    outside = held_out(F.col("doc_id"), 5, 0)
    model = train(documents, table(spark, tables_dir, "labels").filter(~outside))
    return with_quality(documents, model).select("doc_id", outside.alias("held_out"), "score", "predicted")
