"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings; filters over one, two and three neighbouring
words slide over the whole text, and the strongest answer of each filter anywhere
in the text feeds a logistic output.  A single insult in a very long text
therefore counts as much as in a short one.  The model is fitted in numpy on a
bounded sample; scoring runs in Arrow batches on the executors.

Defined results: a null or empty text, or one without a word, scores as an empty
text (the model's answer to padding alone); equal texts score equally.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from domus.llm.labelled import LabelledTexts, best_cutoff, known_labels
from domus.llm.words import hashed_words
from domus.session import stage

BUCKETS = 1 << 19
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Words scored at once; longer texts are scored in overlapping blocks.
BLOCK_WORDS = 50_000
#: Changes are summed as whole numbers of this fineness, so that their order doesn't matter.
FINENESS = 1 << 20

#: Frequent function words, by which a text's language is guessed for its threshold.
FUNCTION_WORDS = {
    "en": "the and of to in is that it for was on are with as this be from by",
    "de": "der die und das ist nicht mit von ein eine zu den für auf im dem als auch",
    "fr": "le les des et un une est du que qui dans pour pas sur au par il elle",
    "es": "el los las y una por con para es que del se lo su al más como",
}


def _language_table() -> np.ndarray:
    """For every bucket the language whose function word it holds, or 0."""
    table = np.zeros(BUCKETS, np.int8)
    for number, words in enumerate(FUNCTION_WORDS.values(), 1):
        table[hashed_words(words, BUCKETS)] = number
    return table


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]  # by width: width x dimensions x filters
    offsets: dict[int, np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    cutoffs: dict[int, float] = field(default_factory=lambda: {0: 0.0})  # by language, 0 for all others
    languages: np.ndarray = field(default_factory=_language_table)

    def _strongest(self, words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's greatest answer over the words, and where it starts."""
        vectors = self.embeddings[words]
        tops, places = [], []
        for width, weights in self.filters.items():
            span = len(words) - width + 1
            answer = vectors[:span] @ weights[0]
            for k in range(1, width):
                answer += vectors[k:k + span] @ weights[k]
            at = answer.argmax(axis=0)
            tops.append(answer[at, np.arange(FILTERS)] + self.offsets[width])
            places.append(at)
        return np.concatenate(tops), places

    @staticmethod
    def _padded(words: np.ndarray) -> np.ndarray:
        return words if len(words) >= max(WIDTHS) else np.concatenate([words, np.zeros(max(WIDTHS), np.int64)])

    def logit(self, words: np.ndarray) -> float:
        words = self._padded(words)
        top = self._strongest(words[:BLOCK_WORDS])[0]
        for start in range(BLOCK_WORDS, len(words), BLOCK_WORDS):
            block = words[start - max(WIDTHS) + 1:start + BLOCK_WORDS]
            top = np.maximum(top, self._strongest(block)[0])
        return float(np.maximum(top, 0) @ self.output + self.bias)

    def language(self, words: np.ndarray) -> int:
        counts = np.bincount(self.languages[words], minlength=len(FUNCTION_WORDS) + 1)
        return int(counts[1:].argmax()) + 1 if counts[1:].any() else 0

    def score(self, text: str | None) -> float:
        words = hashed_words(text, BUCKETS)
        cutoff = self.cutoffs.get(self.language(words), self.cutoffs[0])
        return float(1 / (1 + np.exp(-np.clip(self.logit(words) - cutoff, -30, 30))))

    def parameters(self) -> np.ndarray:
        """All learned numbers in rows of DIMENSIONS: the embeddings, then everything else."""
        rest = np.concatenate([*(f.ravel() for f in self.filters.values()), *self.offsets.values(), self.output, [self.bias]])
        return np.concatenate([self.embeddings, np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)])

    def with_parameters(self, rows: np.ndarray) -> ToxicityModel:
        """A model of its own with these numbers."""
        rest = rows[BUCKETS:].astype(np.float32).ravel()
        shapes = [f.shape for f in self.filters.values()] + [(FILTERS,)] * len(WIDTHS) + [self.output.shape]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        parts = [p.reshape(shape).copy() for p, shape in zip(np.split(rest, ends), shapes)]
        return ToxicityModel(rows[:BUCKETS].astype(np.float32), dict(zip(WIDTHS, parts)), dict(zip(WIDTHS, parts[len(WIDTHS):])),
                             parts[-1], float(rest[ends[-1]]), dict(self.cutoffs), self.languages)

    def step(self, words: np.ndarray, label: float, rate: float) -> None:
        """One gradient step on one text; only the winning positions of the filters learn."""
        words = self._padded(words)
        top, places = self._strongest(words)
        active = np.maximum(top, 0)
        error = 1 / (1 + np.exp(-np.clip(active @ self.output + self.bias, -30, 30))) - label
        back = error * self.output * (top > 0)
        self.output -= rate * error * active
        self.bias -= rate * error
        for (width, weights), at, grad in zip(self.filters.items(), places, np.split(back, len(WIDTHS))):
            touched = words[at[:, None] + np.arange(width)]  # filters x width
            vectors = self.embeddings[touched]
            np.subtract.at(self.embeddings, touched, rate * grad[:, None, None] * weights.transpose(2, 0, 1))
            weights -= rate * (grad[:, None, None] * vectors).transpose(1, 2, 0)
            self.offsets[width] -= rate * grad


def _untaught(rng: np.random.Generator) -> ToxicityModel:
    """A model that answers 'not toxic' for everything."""
    return ToxicityModel(
        np.zeros((BUCKETS, DIMENSIONS), np.float32),
        {w: rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS},
        {w: np.zeros(FILTERS, np.float32) for w in WIDTHS},
        np.full(FILTERS * len(WIDTHS), 0.05, np.float32), -1.0)


def _start_from_counts(model: ToxicityModel, seen: np.ndarray, texts: list[int], rng: np.random.Generator) -> None:
    """Start from in how many of the ``texts`` of each class every word was ``seen``.

    The first embedding dimension starts at each word's log odds of occurring in
    toxic texts, which the first filter of each width passes on.
    """
    share = [(seen[c] + 0.5) / (texts[c] + 1) for c in (0, 1)]
    model.embeddings[:] = rng.normal(0, 0.05, model.embeddings.shape) * (seen.sum(axis=0) > 0)[:, None]
    model.embeddings[:, 0] = np.where(seen.sum(axis=0) > 0, np.log(share[1] / share[0]) / 2, 0)
    for k, width in enumerate(WIDTHS):
        model.filters[width][:, 0, 0] = 1 / width
        model.output[k * FILTERS] = 1.0


def _set_cutoffs(model: ToxicityModel, logits: np.ndarray, spoken: np.ndarray, labels: np.ndarray, weights: np.ndarray,
                 texts: np.ndarray) -> None:
    """Set the thresholds by language; each logit stands for so many ``texts``."""
    if len(set(labels.tolist())) == 2:
        model.cutoffs[0] = best_cutoff(logits, labels, weights)
    for language in set(spoken.tolist()) - {0}:
        own = spoken == language
        if min((labels * texts)[own].sum(), ((1 - labels) * texts)[own].sum()) >= 20:
            model.cutoffs[language] = best_cutoff(logits[own], labels[own], weights[own])


def fit_toxicity(sample: LabelledTexts, epochs: int = 4, rate: float = 0.02, seed: int = 7) -> ToxicityModel:
    """Fit the classifier to texts in memory, keeping a quarter of them to set the thresholds by language.

    Texts without both classes give a model that answers 'not toxic' for everything.
    """
    rng = np.random.default_rng(seed)
    words = [hashed_words(t, BUCKETS) for t in sample.texts]
    model = _untaught(rng)
    if len(set(sample.labels.tolist())) < 2:
        return model
    held = np.arange(len(words)) % 4 == 3 if len(words) >= 80 else np.zeros(len(words), bool)
    learn = np.flatnonzero(~held)
    seen = np.zeros((2, BUCKETS), np.float32)
    for i in learn:
        seen[int(sample.labels[i]), np.unique(words[i])] += 1
    _start_from_counts(model, seen, [(sample.labels[learn] == c).sum() for c in (0, 1)], rng)
    for epoch in range(epochs):
        for i in rng.permutation(learn):
            model.step(words[i], sample.labels[i], rate / (1 + epoch))
    judged = np.flatnonzero(held) if held.any() else learn
    _set_cutoffs(model, np.array([model.logit(words[i]) for i in judged]), np.array([model.language(words[i]) for i in judged]),
                 sample.labels[judged], sample.weights[judged], np.ones(len(judged)))
    return model


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """A column with the toxicity of ``text`` from 0 to 1; 0.5 is the calibrated threshold."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype("float64")

    return score(text)


def _hashed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        yield pd.DataFrame({"held": part["held"], "label": part["label"],
                            "words": [hashed_words(t, BUCKETS).astype(np.int32) for t in part["text"]]})


def _count_words(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts of each class every word occurs."""
    seen = np.zeros((2, BUCKETS), np.int64)
    for part in parts:
        for words, label in zip(part["words"], part["label"]):
            seen[label, np.unique(words)] += 1
    slots = np.flatnonzero(seen.any(axis=0))
    yield pd.DataFrame({"slot": slots.astype(np.int32), "fine": seen[0, slots], "toxic": seen[1, slots]})


def _changes(model: ToxicityModel, rates: list[float], seed: int):
    """One pass over a task's texts: what it changes in the model, by row of its parameters."""
    def learn(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, rng = model.parameters(), np.random.default_rng(seed)
        own = model.with_parameters(before)
        for part in parts:
            words, labels = part["words"].to_numpy(), part["label"].to_numpy()
            for i in rng.permutation(len(words)):
                own.step(words[i].astype(np.int64), labels[i], rates[labels[i]])
        change = np.rint((own.parameters() - before) * FINENESS).astype(np.int32)
        slots = np.flatnonzero(change.any(axis=1))
        yield pd.DataFrame({"slot": slots.astype(np.int32)} | {f"d{k}": change[slots, k] for k in range(DIMENSIONS)})
    return learn


def _judgements(model: ToxicityModel):
    """Language, label and logit, to a thousandth, of each text."""
    def judge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            words = [w.astype(np.int64) for w in part["words"]]
            yield pd.DataFrame({"language": np.array([model.language(w) for w in words], np.int32), "label": part["label"],
                                "logit": np.array([round(1000 * model.logit(w)) for w in words], np.int64)})
    return judge


def train_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                   epochs: int = 4, rate: float = 0.02, seed: int = 7) -> ToxicityModel:
    """Fit the classifier to all labelled documents, or those whose ids are ``usable``.

    A quarter of them, chosen by id, sets the thresholds by language.  Both classes have the
    same weight in learning.  Another split of the texts between tasks gives a slightly different model.
    """
    rng = np.random.default_rng(seed)
    model = _untaught(rng)
    known = known_labels(labels, "toxic", usable)
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 3
    # Texts meet their labels once, sorted by id, so that the model does not depend on how the documents lie in
    # files.  Every pass then reads their words only.
    texts = stage(documents.select("doc_id", "text").join(known.hint("merge"), "doc_id").select(held.alias("held"), "label", "text")
                  .mapInPandas(_hashed, "held boolean, label int, words array<int>"), "labelled-words")
    totals = {(r["held"], r["label"]): r["count"] for r in texts.groupBy("held", "label").count().collect()}
    learn, judged = texts.where("not held"), texts.where("held")
    count = [totals.get((False, c), 0) for c in (0, 1)]
    if sum(totals.values()) < 80 or 0 in count:
        learn = judged = texts
        count = [sum(n for (_, label), n in totals.items() if label == c) for c in (0, 1)]
    if 0 in count:
        return model

    counted = learn.mapInPandas(_count_words, "slot int, fine long, toxic long").groupBy("slot").agg(
        F.sum("fine").alias("fine"), F.sum("toxic").alias("toxic")).toArrow()  # one row for each bucket at most
    seen = np.zeros((2, BUCKETS))
    seen[:, counted["slot"].to_numpy()] = counted["fine"].to_numpy(), counted["toxic"].to_numpy()
    _start_from_counts(model, seen, count, rng)

    sums = [F.sum(f"d{k}").alias(f"d{k}") for k in range(DIMENSIONS)]
    for epoch in range(epochs):
        rates = [rate / (1 + epoch) * min(count) / n for n in count]
        changed = (learn.mapInPandas(_changes(model, rates, seed + epoch), "slot int, " + ", ".join(
            f"d{k} int" for k in range(DIMENSIONS))).groupBy("slot").agg(F.count(F.lit(1)).alias("tasks"), *sums).toArrow())
        rows = model.parameters()
        change = np.stack([changed[f"d{k}"].to_numpy() for k in range(DIMENSIONS)], axis=1)
        rows[changed["slot"].to_numpy()] += change / FINENESS / changed["tasks"].to_numpy()[:, None]
        model = model.with_parameters(rows)

    found = judged.mapInPandas(_judgements(model), "language int, label int, logit long").groupBy(
        "language", "label", "logit").count().toArrow()
    stands_for = found["count"].to_numpy().astype(np.float64)
    _set_cutoffs(model, found["logit"].to_numpy() / 1000, found["language"].to_numpy(),
                 found["label"].to_numpy().astype(np.float64), stands_for, stands_for)
    return model
