"""Bounded labelled samples and score calibration for the text classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLICES = 1 << 20


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept for testing; rows without an id do too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> pd.DataFrame:
    """About ``per_label`` documents of each label, or all where there are fewer.

    ``labels`` has ``doc_id`` and ``label``; rows where either is null are left
    out. Returns ``doc_id``, ``text`` (null: empty), ``label`` and ``weight``,
    the number of labelled documents each row stands for. Ids are chosen by
    their hash, so the same rows come back whatever the partitioning. Only the
    chosen ids, a bounded number, are broadcast to the scan of the texts.
    """
    known = labels.select("doc_id", "label").dropna()
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if not sizes:
        return pd.DataFrame({"doc_id": [], "text": [], "label": [], "weight": []})
    weights = {k: max(1.0, n / per_label) for k, n in sizes.items()}
    weight = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col("label")]
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(_SLICES)) * weight < _SLICES)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id").toPandas()
    rows = rows.assign(text=rows["text"].fillna(""), weight=rows["label"].map(weights))
    return rows.sort_values(["doc_id", "text"], ignore_index=True)


def fit_calibration(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into log-odds of label 1, by weighted logistic regression."""
    scale = max(float(np.abs(scores).max(initial=0)), 1e-9)
    inputs = np.stack([scores / scale, np.ones_like(scores)], axis=1)
    ridge = 1e-6 * weights.mean() * np.eye(2)

    def loss(found: np.ndarray) -> float:
        odds = inputs @ found
        return float(weights @ (np.logaddexp(0, odds) - labels * odds) + found @ ridge @ found / 2)

    found = np.zeros(2)
    for _ in range(30):
        chance = probability(inputs @ found)
        gradient = inputs.T @ (weights * (labels - chance)) - ridge @ found
        step = np.linalg.solve((inputs * (weights * chance * (1 - chance))[:, None]).T @ inputs + ridge, gradient)
        while loss(found + step) > loss(found) and np.abs(step).max() > 1e-6:
            step /= 2
        found = found + step
    return float(found[0] / scale), float(found[1])


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
