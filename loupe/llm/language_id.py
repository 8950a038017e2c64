"""Language identification in two steps: first the family, then the language.

Both steps are linear support vector machines, one for each pair of classes,
over hashed byte trigrams of the whole text. Languages of one family share
spelling habits, so their pairs get machines trained on nothing else.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.tables import read_corpus

#: A language that is not listed is a family of its own.
FAMILIES = {"da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "sv": "germanic",
            "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance"}
UNDETERMINED = "und"
BINS = 2048

_KEEP = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def trigram_vector(text: str, step: int = 1 << 20) -> np.ndarray:
    """Unit vector of hashed trigram counts; long texts are counted in steps."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BINS)
    for at in range(0, max(1, len(data) - 2), step):
        a = _KEEP[data[at:at + step + 2]]
        if len(a) > 2:
            mixed = (a[:-2] * np.uint32(0x9E3779B1) + a[1:-1] * np.uint32(0x85EBCA6B)
                     + a[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
            counts += np.bincount(mixed >> np.uint32(21), minlength=BINS)
    root = np.sqrt(counts)
    return (root / max(1.0, np.linalg.norm(root))).astype(np.float32)


def _machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, rounds: int = 300) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss, both classes weighing the same."""
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ w))
        w -= 0.5 * (penalty * w - 2 * x.T @ (share * slack * y))
    return w


class Pairwise:
    """One machine for each pair of classes; the class with most votes, then margin, wins."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        machines = []
        for a, b in self.pairs:
            rows = np.isin(labels, [self.classes[a], self.classes[b]])
            machines.append(_machine(x[rows], labels[rows] == self.classes[a]))
        self.weights = np.array(machines).reshape(-1, x.shape[1]).T

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class index and confidence (0.5 to 1) of each row."""
        margins = x @ self.weights
        votes, least = np.zeros((len(x), len(self.classes))), np.full((len(x), len(self.classes)), 9.0)
        for j, (a, b) in enumerate(self.pairs):
            for c, m in ((a, margins[:, j]), (b, -margins[:, j])):
                votes[:, c] += (m > 0) + 0.01 * np.tanh(m)
                least[:, c] = np.minimum(least[:, c], m)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * np.maximum(0, least[np.arange(len(x)), best])))


class LanguageModel:
    def __init__(self, x: np.ndarray, labels: np.ndarray, families: dict[str, str]):
        family = np.array([families.get(label, label) for label in labels], object)
        self.family = Pairwise(x, family)
        self.within = [Pairwise(x[family == f], labels[family == f]) for f in self.family.classes]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.family.choose(x)
        language = np.empty(len(x), object)
        for f, machines in enumerate(self.within):
            rows = np.flatnonzero(family == f)
            if len(rows):
                best, sure = machines.choose(x[rows])
                language[rows] = np.array(machines.classes, object)[best]
                if machines.pairs:
                    score[rows] *= sure
        return language, score


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", per_language: int = 400,
                  families: dict[str, str] = FAMILIES) -> LanguageModel | None:
    """Fit on about ``per_language`` documents of each language, picked by a hash of the id.

    At most ``per_language`` times the number of languages are used. Rows
    without text or language are ignored; None if nothing is left.
    """
    rows = labelled.select(F.pmod(F.xxhash64(F.col(f"`{id_col}`")), F.lit(1 << 30)).alias("_h"),
                           F.col(f"`{text_col}`").alias("_t"),
                           F.col(f"`{lang_col}`").alias("_lang")).where("_t is not null and _lang is not null")
    counts = rows.groupBy("_lang").count().collect()
    if not counts:
        return None
    chosen = F.lit(False)
    for lang, n in counts:
        chosen = chosen | ((F.col("_lang") == lang) & (F.col("_h") < int((1 << 30) * per_language / n)))

    @F.pandas_udf("binary")
    def vectors(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: trigram_vector(t).tobytes())

    sample = rows.where(chosen).select("_lang", vectors("_t").alias("v")).limit(per_language * len(counts)).toPandas()
    x = np.frombuffer(b"".join(sample["v"]), np.float32).reshape(-1, BINS).astype(float)
    return LanguageModel(x, sample["_lang"].to_numpy(object), families)


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """Struct of the predicted language and a score from 0 to 1 for a text column.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text where there was nothing to learn from.
    """
    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model else []
        for at in range(0, len(known), 512):
            rows = known[at:at + 512]
            lang, score = model.predict(np.array([trigram_vector(texts.iloc[i]) for i in rows], float))
            out.iloc[rows, 0], out.iloc[rows, 1] = lang, score
        return out

    return predicted(text)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, chosen by id, that no model may learn from."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = read_corpus(spark, data_dir)
    model = fit_languages(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), model).alias("_p"))
            .select("doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), "_p.score"))
