"""A bounded, reproducible sample of labelled texts for fitting classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LabelledTexts:
    """Sampled texts with their 0/1 labels, and how common each class is among all usable labels."""

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray  # what each text stands for, so that weighted classes are as common as in the table


def known_labels(labels: DataFrame, label: str, usable: Column | None = None) -> DataFrame:
    """The 0/1 label of each document (doc_id, label) that may be learned from; of repeated ids the greatest."""
    known = (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    return known if usable is None else known.filter(usable)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                   usable: Column | None = None) -> LabelledTexts:
    """Take up to ``per_class`` labelled texts of each class, whole, to the driver.

    The rows with the smallest hash of their id are taken, so a rerun takes the
    same ones.  ``usable`` says which ids may be learned from.  Null labels and
    ids are left out; of repeated ids the greatest label and the smallest text count.
    """
    known = known_labels(labels, label, usable)
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    rank = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = known.filter("label = 0").orderBy(*rank).limit(per_class).unionAll(
        known.filter("label = 1").orderBy(*rank).limit(per_class))
    # The picked side has at most 2 * per_class rows.
    rows = (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label"))
            .orderBy(*rank).collect())
    classes = np.array([r["label"] for r in rows], np.float64)
    found = {c: max(1, int((classes == c).sum())) for c in (0, 1)}
    weights = np.array([totals[int(c)] / found[int(c)] for c in classes])
    return LabelledTexts([r["text"] or "" for r in rows], classes, weights)


def best_cutoff(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The logit above which calling a text positive gives the best weighted F1 score."""
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum((labels * weights)[order])
    f1 = 2 * hits / (np.cumsum(weights[order]) + (labels * weights).sum())
    ranked = logits[order]
    f1[:-1][ranked[:-1] == ranked[1:]] = -1  # a cutoff can't part equal logits
    at = int(np.argmax(f1))
    return float((ranked[at] + ranked[at + 1]) / 2 if at + 1 < len(ranked) else ranked[at] - 1)
