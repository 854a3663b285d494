"""Text quality scores from a factorisation machine.

Features are the hashed words of the whole text, statistics of its structure and
its length.  Besides a weight, every feature has a short vector, and the score
adds the product of the vectors of every two features present.  All pairs are
summed in linear time: half of (the squared sum less the sum of squares).

Defined results: null and empty texts score by their (zero) structure and length
alone; equal texts score equally.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from domus.llm.labelled import LabelledTexts, best_cutoff, labelled_texts
from domus.llm.words import hashed_words

BUCKETS = 1 << 18
RANK = 6
#: Most labelled texts of each class to learn from.
SAMPLE_PER_CLASS = 3000

#: Character classes whose share of all bytes is a feature.
CHARACTER_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "symbol": b"#*$%&|<>", "stop": b".!?",
    "bang": b"!", "comma": b",;:", "line": b"\n", "space": b" \t", "bar": b"|", "quote": b"\"'()[]{}=",
}
_CLASSES = np.zeros((256, len(CHARACTER_CLASSES)), np.float64)
for _k, _members in enumerate(CHARACTER_CLASSES.values()):
    _CLASSES[list(_members), _k] = 1
STATISTICS = len(CHARACTER_CLASSES) + 5


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features; statistics come after the word buckets."""
    raw = (text or "").encode("utf-8", "replace")
    size = max(len(raw), 1)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES / size
    words = hashed_words(text, BUCKETS)
    found, counts = np.unique(words, return_counts=True)
    lines = raw.split(b"\n")
    statistics = np.concatenate([np.sqrt(shares), [
        1.0, np.log1p(len(raw)) / 10, len(found) / max(len(words), 1), len(words) * 6 / size,
        1 - len(set(lines)) / len(lines)]])
    values = np.log1p(counts)
    values /= max(np.sqrt((values ** 2).sum()), 1e-9)
    return np.concatenate([found, BUCKETS + np.arange(STATISTICS)]), np.concatenate([values, statistics])


@dataclass
class QualityModel:
    weights: np.ndarray
    vectors: np.ndarray
    cutoff: float = 0.0

    def logit(self, index: np.ndarray, values: np.ndarray) -> float:
        terms = self.vectors[index] * values[:, None]
        return float(self.weights[index] @ values
                     + 0.5 * ((terms.sum(axis=0) ** 2).sum() - (terms ** 2).sum()))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.logit(*features(text)) - self.cutoff, -30, 30))))


def fit_quality(sample: LabelledTexts, epochs: int = 6, rate: float = 0.1, decay: float = 1e-5,
                seed: int = 7) -> QualityModel:
    """Fit weights and vectors with adaptive gradient steps; a quarter of the sample sets the threshold.

    A sample without both classes gives a model that scores everything 0.5.
    """
    rng = np.random.default_rng(seed)
    size = BUCKETS + STATISTICS
    model = QualityModel(np.zeros(size), rng.normal(0, 0.02, (size, RANK)))
    if len(set(sample.labels.tolist())) < 2:
        return QualityModel(np.zeros(size), np.zeros((size, RANK)))
    rows = [features(t) for t in sample.texts]
    held = np.arange(len(rows)) % 4 == 3 if len(rows) >= 80 else np.zeros(len(rows), bool)
    learn = np.flatnonzero(~held)
    of_weights, of_vectors = np.full(size, 1e-2), np.full((size, RANK), 1e-2)  # summed squared gradients
    for _ in range(epochs):
        for i in rng.permutation(learn):
            index, values = rows[i]
            error = 1 / (1 + np.exp(-np.clip(model.logit(index, values), -30, 30))) - sample.labels[i]
            vectors = model.vectors[index]
            together = values @ vectors
            step = error * values + decay * model.weights[index]
            of_weights[index] += step ** 2
            model.weights[index] -= rate * step / np.sqrt(of_weights[index])
            step = error * values[:, None] * (together - vectors * values[:, None]) + decay * vectors
            of_vectors[index] += step ** 2
            model.vectors[index] -= rate / 2 * step / np.sqrt(of_vectors[index])
    judged = np.flatnonzero(held) if held.any() else learn
    labels = sample.labels[judged]
    if 0 < labels.sum() < len(labels):
        # Low quality is the rarer class that must be told apart, so it is what the threshold is set for.
        logits = np.array([model.logit(*rows[i]) for i in judged])
        model.cutoff = -best_cutoff(-logits, 1 - labels, sample.weights[judged])
    return model


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """A column with the quality of ``text`` from 0 to 1; 0.5 is the calibrated threshold."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype("float64")

    return score(text)


def train_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                  per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on up to ``per_class`` good and as many bad labelled documents."""
    return fit_quality(labelled_texts(documents, labels, "quality", per_class, usable))
