"""Predict the language of texts: first the family, then the language within it.

A text is described by its letter sequences of one to three bytes, hashed to a fixed number of
features. Languages whose average texts resemble each other form a family. A linear support
vector machine for each pair of families votes for the family, and one for each pair of
languages within the family votes for the language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.llm.texts import map_texts

FEATURES = 4096
NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"
#: Bytes of a text counted at once; longer texts are counted piece by piece.
PIECE = 1 << 20


def features(text: str) -> np.ndarray:
    """Unit vector of the square roots of hashed letter-sequence counts; words are set apart by spaces."""
    raw = np.frombuffer(f" {NOT_LETTERS.sub(' ', text.lower())} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    counts = np.zeros(FEATURES)
    for at in range(0, len(raw), PIECE):
        b = raw[at : at + PIECE + 2]
        two = b[:-1] << 8 | b[1:]
        three = two[:-1] << 8 | b[2:]
        for codes, size in ((b, 1), (two, 2), (three, 3)):
            mixed = (codes + np.uint32(size << 24)) * np.uint32(2654435761)
            counts += np.bincount(mixed >> np.uint32(20), minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, steps: int = 300) -> np.ndarray:
    """Weights (last one the bias) of a linear support vector machine with squared hinge loss."""
    x = np.c_[x, np.ones(len(x), np.float32)]
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    each = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (1 / cost + 4)  # rows have squared norm 2 and weigh 1 together
    for k in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead / cost - 2 * x.T @ (each * y * short))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


@dataclass
class Duels:
    """One machine for each pair of classes; the class with the most votes wins."""

    names: list
    weights: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Duels:
        names = sorted({*y.tolist()})
        pairs = combinations(range(len(names)), 2)
        picked = ((i, j, (y == names[i]) | (y == names[j])) for i, j in pairs)
        return cls(names, {(i, j): fit_svm(x[rows], y[rows] == names[i]) for i, j, rows in picked})

    def predict(self, x: np.ndarray):
        """The winning class and how sure it is, from 0 to 1: its lowest chance in a duel."""
        chances = np.full((len(self.names),) * 2, 1.0)
        for (i, j), w in self.weights.items():
            chances[i, j] = 1 / (1 + np.exp(-4 * float(x @ w[:-1] + w[-1])))
            chances[j, i] = 1 - chances[i, j]
        won = (chances > 0.5).sum(axis=1) + chances.mean(axis=1) / 2
        best = int(np.argmax(won))
        return self.names[best], float(chances[best].min())


def families(x: np.ndarray, y: np.ndarray) -> dict[str, int]:
    """Family number of each language: languages more alike than the average pair belong together."""
    names = sorted({*y.tolist()})
    centre = np.array([x[y == n].mean(axis=0) for n in names])
    centre /= np.linalg.norm(centre, axis=1, keepdims=True)
    alike = centre @ centre.T
    usual = alike[np.triu_indices(len(names), 1)].mean() if len(names) > 1 else 0
    family = {n: i for i, n in enumerate(names)}
    for i, j in combinations(range(len(names)), 2):
        if alike[i, j] > usual and family[names[i]] != family[names[j]]:
            old, new = family[names[j]], family[names[i]]
            family = {n: new if f == old else f for n, f in family.items()}
    return family


@dataclass
class LanguageModel:
    """The machines between families and those within each family."""

    between: Duels
    within: dict[int, Duels]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> LanguageModel | None:
        if not len(y):
            return None
        family = families(x, y)
        of = np.array([family[n] for n in y.tolist()])
        return cls(Duels.fit(x, of), {f: Duels.fit(x[of == f], y[of == f]) for f in {*of.tolist()}})

    def predict(self, text: str) -> tuple[str, float]:
        x = features(text)
        family, sure = self.between.predict(x)
        name, within = self.within[family].predict(x)
        return name, min(sure, within)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", examples: int = 4000) -> LanguageModel | None:
    """Learn from labelled texts; None if there are none.

    At most about ``examples`` different texts are used, the same number of each language, chosen by
    a hash of the text; copies count once. Only their feature vectors reach Spark's driver.
    """
    known = docs.where(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull())
    different = F.approx_count_distinct(F.xxhash64(text_col), 0.02).alias("size")
    sizes = {r[lang_col]: r["size"] for r in docs.where(F.col(lang_col).isNotNull()).groupBy(lang_col).agg(different).collect()}
    if not sizes:
        return None
    share: Column = F.lit(0)
    for lang, size in sizes.items():
        share = F.when(F.col(lang_col) == lang, F.lit(min(1.0, examples / len(sizes) / size))).otherwise(share)
    place = F.pmod(F.xxhash64(F.lit("example"), text_col), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rows = map_texts(
        known.where(place < share).select(lang_col, text_col).distinct(), text_col, [lang_col], [("x", "binary")],
        lambda: lambda texts: [[features(t).astype(np.float16).tobytes() for t in texts]],
    ).toPandas()
    x = np.frombuffer(b"".join(map(bytes, rows["x"])), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return LanguageModel.fit(x, rows[lang_col].to_numpy(object))


def identified(docs: DataFrame, model: LanguageModel | None, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep``, lang_pred and score (0 to 1) for every whole text.

    A null text and one without a letter are ``und`` with score 0, and so is everything without a
    model.
    """
    def predict(text: str) -> tuple[str, float]:
        return model.predict(text) if model and any(map(str.isalpha, text)) else (UNKNOWN, 0.0)

    return map_texts(
        docs, text_col, keep, [("lang_pred", "string"), ("score", "double")],
        lambda: lambda texts: [*zip(*map(predict, texts))],
    )
