"""Toxic documents by a factorization machine over hashed terms.

Terms are words and the beginnings of words, which cover inflected and compound
forms. Each distinct term of a text has a weight of its own and a short vector;
the dot product of two terms' vectors adds to the score when both occur. So a
pair such as an insult and the mention of a group counts for more than the two
words do on their own, including pairs that were rare in training.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.learning import fit_calibration, held_out, labelled_sample, probability
from orderlens.llm.words import LETTERS, LOWER, find_words, joined_texts, mixed, text_blocks
from orderlens.sources.tables import read_table

#: Term rows as a power of two, and the length of a term's vector.
TERM_BITS, FACTORS = 20, 4
#: Beginnings of words that are terms too, in bytes.
STEM_BYTES = (4, 5, 6)
#: Documents per label in the training sample.
DOCUMENTS_PER_LABEL = 1000
#: Standard errors by which a term's frequency must differ between the labels. Others have no weight: the
#: countless terms that say nothing would add up to noise in a long text.
TELLING = 3.0
#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7


def distinct_terms(
    data: np.ndarray, offsets: np.ndarray, used: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Rows of each text's distinct terms, and the range of each text; only rows flagged in ``used``, if given."""
    words = find_words(data, offsets, LETTERS)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
    codes, text, stem = [words.ids], [owner], np.zeros(len(owner), np.uint64)
    for k in range(max(STEM_BYTES)):
        longer = words.ends - words.starts > k
        stem[longer] = stem[longer] << np.uint64(8) | LOWER[data[words.starts[longer] + k]]
        if k + 1 in STEM_BYTES:
            codes.append(mixed(stem[longer] + np.uint64(k << 56)))
            text.append(owner[longer])
    rows, text = (np.concatenate(codes) >> np.uint64(64 - TERM_BITS)).astype(np.int64), np.concatenate(text)
    if used is not None:
        kept = used[rows]
        rows, text = rows[kept], text[kept]
    both = np.unique(text << TERM_BITS | rows)
    return both & (1 << TERM_BITS) - 1, np.searchsorted(both >> TERM_BITS, np.arange(len(offsets)))


@dataclass
class TermPairModel:
    """``place`` maps a term row to its weights (-1: none); ``slope`` and ``offset`` calibrate the sums."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def sums(self, terms: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each text before calibration, and the sum of its terms' vectors."""
        vectors = self.vectors[terms]
        values = np.hstack([self.weights[terms, None], vectors, vectors**2])
        totals = np.zeros((len(bounds) - 1, values.shape[1]))
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            totals[filled] = np.add.reduceat(values, bounds[filled], axis=0)
        single, joint, squares = totals[:, 0], totals[:, 1 : 1 + FACTORS], totals[:, 1 + FACTORS :]
        return self.bias + single + 0.5 * (joint**2 - squares).sum(axis=1), joint

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows, bounds = distinct_terms(data, offsets, self.place >= 0)
        return probability(self.slope * self.sums(self.place[rows], bounds)[0] + self.offset)


def telling_terms(terms: np.ndarray, labels: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Flags the term rows that are clearly more frequent with one label than with the other."""
    sizes = [max(1, int((truth == label).sum())) for label in (0, 1)]
    seen = [np.bincount(terms[labels == label], minlength=1 << TERM_BITS) for label in (0, 1)]
    overall = (seen[0] + seen[1] + 1) / (sum(sizes) + 2)
    error = np.sqrt(overall * (1 - overall) * (1 / sizes[0] + 1 / sizes[1]))
    return np.abs(seen[1] / sizes[1] - seen[0] / sizes[0]) >= TELLING * error


def fit_term_pairs(
    terms: np.ndarray,
    bounds: np.ndarray,
    truth: np.ndarray,
    epochs: int = 15,
    texts_per_step: int = 100,
    rate: float = 0.05,
    decay: float = 2e-4,
) -> TermPairModel:
    """Minimises the logistic loss of 0/1 ``truth`` by adaptive gradient steps over groups of texts."""
    telling = telling_terms(terms, np.repeat(truth, np.diff(bounds)), truth)
    place = np.where(telling, np.cumsum(telling) - 1, -1)
    kept = telling[terms]
    bounds = np.concatenate(([0], np.cumsum(kept)))[bounds]
    terms = place[terms[kept]]
    rng = np.random.default_rng(1)
    count = int(telling.sum())
    model = TermPairModel(place, 0.0, np.zeros(count), rng.normal(0, 0.01, (count, FACTORS)))
    squares = [np.full(x.shape, 1e-6) for x in (model.weights, model.vectors)]
    steps = np.arange(0, len(truth), texts_per_step)
    order = rng.permutation(len(truth))
    for _ in range(epochs):
        for low in rng.permutation(steps):
            group = order[low : low + texts_per_step]
            widths = np.diff(bounds)[group]
            own = np.repeat(np.arange(len(group)), widths)
            used = terms[np.arange(len(own)) + np.repeat(bounds[group] - np.cumsum(widths) + widths, widths)]
            score, joint = model.sums(used, np.concatenate(([0], np.cumsum(widths))))
            missed = (truth[group] - probability(score)) / len(group)
            model.bias += rate * missed.sum()
            single = np.bincount(used, missed[own], count) - decay * model.weights
            pulls = missed[own, None] * (joint[own] - model.vectors[used])
            paired = np.stack([np.bincount(used, pulls[:, k], count) for k in range(FACTORS)], axis=1)
            paired = paired - decay * model.vectors
            for value, gradient, square in zip((model.weights, model.vectors), (single, paired), squares):
                square += gradient**2
                value += rate * gradient / np.sqrt(square)
    return model


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> TermPairModel | None:
    """Learns from ``labels`` (``doc_id``, ``label`` 0 or 1) of ``docs``; None without labelled documents."""
    sample = labelled_sample(docs, labels, DOCUMENTS_PER_LABEL)
    if sample.empty:
        return None
    data, offsets = joined_texts(list(sample["text"]))
    terms, bounds = distinct_terms(data, offsets)
    truth = sample["label"].to_numpy(np.float64)
    model = fit_term_pairs(terms, bounds, truth)
    rows, bounds = distinct_terms(data, offsets, model.place >= 0)
    sums = model.sums(model.place[rows], bounds)[0]
    model.slope, model.offset = fit_calibration(sums, truth, sample["weight"].to_numpy())
    return model


def _scorer(model: TermPairModel | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            found = np.zeros(len(rows)) if model is None else model.scores(data, offsets)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more likely toxic) for every row of ``docs``.

    A null or empty text gets the score of a text without known terms; all score 0 when
    ``labels`` is empty. Repeated rows are each scored; other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_scorer(fit_toxicity_model(docs, labels)), "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every stored document, learned without the test fold."""
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id", 3, 1))
    labels = labels.select("doc_id", F.col("toxic").alias("label"))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    found = score_toxicity(read_table(spark, folder, "documents"), labels)
    return found.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", predicted)
