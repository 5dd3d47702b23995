"""Language identification in two steps: the family first, then its languages.

Texts are described by the shares of their byte trigrams.  One linear
classifier per language family picks the family.  Within it, a linear support
vector machine for every pair of its languages separates the close relatives,
and the language that wins most of the pairwise probability is taken.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.common import bounded_sample, fit_in_task, held_out, table, vectorized
from itemweave.llm.ngrams import hashed_ngrams, text_bytes
from itemweave.llm.svm import fit_hinge, fit_sigmoid

BITS = 16
#: Brings the length of a usual text's trigram shares near 1.
SCALE = 16.0
#: Training texts taken of each language at most.
ROWS_PER_LANGUAGE = 1500
UNKNOWN = "und"
#: Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no"),
    "romance": ("fr", "es", "it", "pt", "ca", "ro"),
    "slavic": ("pl", "cs", "sk", "ru", "uk", "bg"),
}


def trigrams(text: str | None) -> np.ndarray:
    """The trigram buckets of a whole text in lower case, one for each position."""
    return hashed_ngrams(text_bytes((text or "").lower()), 3, BITS)


@dataclass
class LanguageModel:
    """``groups`` holds the languages of each family.

    Column ``k`` of ``weights`` is the classifier that tells ``sides[k][0]`` from
    ``sides[k][1]``; ``None`` there means everything else.
    """

    groups: dict[str, list[str]]
    sides: list[tuple[str, str | None]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((2**BITS, 0)))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0))
    slope: np.ndarray = field(default_factory=lambda: np.ones(0))
    shift: np.ndarray = field(default_factory=lambda: np.zeros(0))
    #: Trigram buckets of the training texts, and the share of them that these usually have in common.
    seen: np.ndarray = field(default_factory=lambda: np.zeros(2**BITS, dtype=bool))
    usual: float = 0.0

    def predict(self, text: str | None, least_known: float = 0.0) -> tuple[str, float]:
        """The language of a text and its probability.

        A text is in none of the languages if the share of its trigrams that were
        seen in training is below ``least_known`` of what is usual among training texts.
        """
        if not self.groups:
            return UNKNOWN, 0.0
        places = trigrams(text)
        if least_known and len(places) and self.seen[places].mean() < least_known * self.usual:
            return UNKNOWN, 0.0
        margins = self.weights[places].sum(axis=0) * (SCALE / max(1, len(places))) + self.bias
        chance = 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))
        by_side = dict(zip(self.sides, chance))
        family, share = self._best({f: by_side.get((f, None), 1.0) for f in self.groups})
        members = self.groups[family]
        won = dict.fromkeys(members, 0.0)
        for a, b in combinations(members, 2):
            won[a] += by_side[a, b]
            won[b] += 1 - by_side[a, b]
        language, wins = self._best(won)
        return language, float(share * (wins / (len(members) - 1) if len(members) > 1 else 1.0))

    @staticmethod
    def _best(shares: dict[str, float]) -> tuple[str, float]:
        total = sum(shares.values())
        name = max(shares, key=lambda k: (shares[k], k))
        # Family chances come from separate classifiers, so they are brought to a sum of at most 1.
        return name, shares[name] / max(total, 1.0) if len(shares) > 2 else shares[name]


def fit_model(sample: pd.DataFrame) -> LanguageModel:
    """Fit on rows of ``features`` (distinct buckets), ``shares`` and ``lang``."""
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
    langs = sample["lang"].to_numpy(dtype=object)
    groups: dict[str, list[str]] = {}
    for code in sorted(set(langs)):
        groups.setdefault(family_of.get(code, code), []).append(code)
    model = LanguageModel(groups)
    rows = [(np.asarray(i), np.asarray(v, dtype=float)) for i, v in zip(sample["features"], sample["shares"])]
    if rows:
        texts_with = np.bincount(np.concatenate([i for i, _ in rows]), minlength=2**BITS)
        model.seen = texts_with > 0
        # What a text shares with the others, as a new text will; few training texts share less.
        model.usual = float(np.median([v[texts_with[i] > 1].sum() / max(v.sum(), 1e-9) for i, v in rows]))
    families = np.array([family_of.get(code, code) for code in langs], dtype=object)
    tasks = [((f, None), np.ones(len(rows), dtype=bool), families == f) for f in groups if len(groups) > 1]
    for members in groups.values():
        for a, b in combinations(members, 2):
            tasks.append(((a, b), (langs == a) | (langs == b), langs == a))
    fitted = []
    for _, used, first in tasks:
        part = [rows[i] for i in np.flatnonzero(used)]
        labels = np.where(first[used], 1.0, -1.0)
        weight, bias = fit_hinge(part, labels, 2**BITS)
        margins = np.array([weight[i] @ v + bias for i, v in part])
        fitted.append((weight, bias, *fit_sigmoid(margins, labels)))
    if fitted:
        weights, bias, slope, shift = zip(*fitted)
        model.sides = [sides for sides, _, _ in tasks]
        model.weights = np.column_stack(weights)
        model.bias, model.slope, model.shift = np.array(bias), np.array(slope), np.array(shift)
    return model


@vectorized("features array<int>, shares array<float>")
def _trigram_shares(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        index, count = np.unique(trigrams(text), return_counts=True)
        rows.append((index.astype(np.int32), (count * (SCALE / max(1, count.sum()))).astype(np.float32)))
    return pd.DataFrame(rows, columns=["features", "shares"])


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train(documents: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on documents with a language in ``lang``.

    At most ``rows_per_language`` texts of each language are used, chosen by a
    hash of the id.  Texts without letters teach nothing and are left out.
    """
    chosen = bounded_sample(
        documents.select("doc_id", "lang").dropna(), "lang", "doc_id", rows_per_language
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter(has_letter(F.col("text")))
    return LanguageModel(**fit_in_task(texts.select(_trigram_shares("text").alias("x"), "lang").select("x.*", "lang"), fit_model))


def with_language(documents: DataFrame, model: LanguageModel, least_known: float = 0.0) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole text.

    Texts that are null or hold no letter get ``und`` and 0, and so do those that
    ``least_known`` rules out, see :meth:`LanguageModel.predict`.  Input columns of
    those names are replaced; all others, and repeated rows, stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = LanguageModel(**shared.value)
        return pd.DataFrame([known.predict(t, least_known) for t in texts], columns=["lang_pred", "score"])

    found, known = F.col("_found"), has_letter(F.col("text"))
    return (
        documents.withColumn("_found", predict("text"))
        .withColumn("lang_pred", F.when(known, found["lang_pred"]).otherwise(UNKNOWN))
        .withColumn("score", F.when(known, found["score"]).otherwise(0.0))
        .drop("_found")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of them."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    outside = held_out(F.col("doc_id"), 4, 2)
    model = train(documents.filter(~outside))
    return with_language(documents.select("doc_id", "text"), model).select(
        "doc_id", outside.alias("held_out"), "lang_pred", "score"
    )
