"""Document quality from the quality of its lines.

A linear-chain conditional random field labels every line good or bad. A line is
described by its length, word lengths, shares of capitals, digits and kinds of
punctuation, how many words repeat the one before, and whether the text repeats the line; the same facts about the lines
before and after it count as well. The length-weighted share of good lines,
calibrated on labelled documents, is the document's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.chain_crf import ChainModel, Items, fit_chain_model
from orderlens.llm.learning import fit_calibration, held_out, labelled_sample, probability
from orderlens.llm.words import BYTES, LETTERS_AND_DIGITS, find_words, joined_texts, text_blocks
from orderlens.sources.tables import read_table

#: Documents per label in the training sample.
DOCUMENTS_PER_LABEL = 1500
#: Score from which a document counts as good.
GOOD_FROM = 0.3

LINE_BYTES = (BYTES != 10) & (BYTES != 13)
_IN = [np.isin(BYTES, [ord(c) for c in kinds]) for kinds in ("!?", ".,;:", "|", "#$%&*@^~+=_<>{}[]\\/", "\"'()-`")]
#: Kinds of bytes whose share of a line is a feature: capitals, digits, spaces and groups of punctuation.
KINDS = [(BYTES >= 65) & (BYTES <= 90), (BYTES >= 48) & (BYTES <= 57), BYTES == 32, *_IN]
#: Upper ends of the bins of a share, and of the mean word length.
SHARE_BINS = np.array([1e-9, 0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.5, 0.8])
WORD_BINS = np.array([2, 3, 4, 5, 6, 7, 8, 10, 12, 16, 24])
BINS = 24
FACTS = len(KINDS) + 5
FEATURES = 3 * FACTS * BINS


def line_items(data: np.ndarray, offsets: np.ndarray) -> tuple[Items, np.ndarray]:
    """The non-empty lines of each text as chains of items, and the length of each line in bytes."""
    lines = find_words(data, offsets, LINE_BYTES)
    lengths = lines.ends - lines.starts
    facts = np.zeros((len(lengths), FACTS), np.int64)
    for k, kind in enumerate(KINDS):
        facts[:, k] = np.searchsorted(SHARE_BINS, _counts(kind[data], lines.starts, lines.ends) / lengths)
    words = find_words(data, offsets)
    first, last = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    count = np.maximum(last - first, 1)
    facts[:, -4] = np.searchsorted(WORD_BINS, _counts(LETTERS_AND_DIGITS[data], lines.starts, lines.ends) / count)
    echoes = np.concatenate((words.ids[:1] != words.ids[:1], words.ids[1:] == words.ids[:-1]))
    facts[:, -5] = np.searchsorted(SHARE_BINS, _counts(echoes, first, last) / count)
    facts[:, -3] = np.minimum(np.log2(lengths + 1), BINS - 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(lines.bounds))
    order = np.lexsort((lines.ids, text))
    same = (np.diff(text[order]) == 0) & (np.diff(lines.ids[order]) == 0)
    facts[order[1:][same], -2] = 1
    facts[order[:-1][same], -2] = 1
    own = facts + np.arange(FACTS) * BINS
    # Bin 23 of the last, otherwise constant fact stands for "no line there".
    edge = np.full(FACTS, FACTS * BINS - 1)
    before, after = np.vstack([edge, own[:-1]])[: len(own)], np.vstack([own[1:], edge])[: len(own)]
    held = np.diff(lines.bounds) > 0
    before[lines.bounds[:-1][held]] = edge
    after[lines.bounds[1:][held] - 1] = edge
    rows = np.hstack([own, before + FACTS * BINS, after + 2 * FACTS * BINS])
    return Items(rows.ravel(), np.arange(len(rows)) * rows.shape[1], lines.bounds), lengths


def _counts(marked: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(marked) + 1, np.int64)
    np.cumsum(marked, out=sums[1:])
    return sums[ends] - sums[starts]


@dataclass
class QualityModel:
    """Line labels by ``lines``; ``slope`` and ``offset`` calibrate a document's share of good lines."""

    lines: ChainModel
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log-odds of the length-weighted share of good lines in each text; NaN for a text without lines."""
        items, lengths = line_items(data, offsets)
        sums = np.zeros((len(lengths) + 1, 2))
        np.cumsum(np.stack([self.lines.marginals(items)[:, 1] * lengths, lengths], axis=1), axis=0, out=sums[1:])
        good, total = (sums[items.bounds[1:]] - sums[items.bounds[:-1]]).T
        share = np.where(total > 0, np.clip(good / np.maximum(total, 1), 1e-4, 1 - 1e-4), np.nan)
        return np.log(share / (1 - share))

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The chance that each text is good; 0 for a text without lines."""
        return np.nan_to_num(probability(self.slope * self.evidence(data, offsets) + self.offset))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learns from ``labels`` (``doc_id``, ``label`` 0 or 1) of ``docs``; None without labelled documents."""
    sample = labelled_sample(docs, labels, DOCUMENTS_PER_LABEL)
    if sample.empty:
        return None
    data, offsets = joined_texts(list(sample["text"]))
    items, _ = line_items(data, offsets)
    truth = sample["label"].to_numpy(np.int64)
    lines = fit_chain_model(items, np.repeat(truth, np.diff(items.bounds)), FEATURES, 2, epochs=12, chains_per_step=100)
    model = QualityModel(lines)
    evidence = model.evidence(data, offsets)
    known = ~np.isnan(evidence)
    if known.any():
        model.slope, model.offset = fit_calibration(evidence[known], truth[known], sample["weight"].to_numpy()[known])
    return model


def _scorer(model: QualityModel | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            found = np.zeros(len(rows)) if model is None else model.scores(data, offsets)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    return score


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row of ``docs``.

    Null, empty and blank-line texts score 0, as do all texts when ``labels`` is empty. Repeated
    rows are each scored; other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_scorer(fit_quality_model(docs, labels)), "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every stored document, learned without the test fold."""
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id", 5, 0))
    found = score_quality(read_table(spark, folder, "documents"), labels.select("doc_id", F.col("quality").alias("label")))
    return found.select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
