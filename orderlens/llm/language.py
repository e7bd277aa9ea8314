"""Language identification that labels every word and allows for switches within a text.

A linear-chain conditional random field scores each word by its byte trigrams,
its first and last three bytes and the word itself, and learns how rarely the
language changes from one word to the next. Forward-backward gives each word's
language probabilities; a document's language is the one with the largest share
of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.chain_crf import ChainModel, Items, fit_chain_model
from orderlens.llm.learning import held_out, labelled_sample
from orderlens.sinks.scratch import saved
from orderlens.llm.words import LETTERS, LOWER, find_words, joined_texts, text_blocks
from orderlens.sources.tables import read_table

UNKNOWN = "und"
#: Rows of the feature table, as a power of two.
FEATURE_BITS = 17
#: Training documents per language, lines taken from them, and lines joined into one code-switched chain.
DOCUMENTS_PER_LANGUAGE, TRAINING_LINES, LINES_PER_CHAIN = 400, 12_000, 4
#: A word is clear if one language has this probability; so must be this share of the words for a document to stay in a corpus.
CLEAR_WORD, CLEAR_SHARE = 0.8, 0.5
BOUNDARY = np.uint32(32)
#: Bytes of text labelled at once. The label probabilities of a block take over a hundred times its size.
LABEL_BYTES = 1 << 18


def word_items(data: np.ndarray, offsets: np.ndarray) -> tuple[Items, np.ndarray]:
    """The words of each text with their feature rows, and the text range of words per text as chains."""
    words = find_words(data, offsets, LETTERS)
    lengths = words.ends - words.starts
    at = np.repeat(words.starts, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters = LOWER[data[at]].astype(np.uint32)
    last = np.cumsum(lengths) - 1
    first = last - lengths + 1
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    before[first], after[last] = BOUNDARY, BOUNDARY

    def affix(edge: np.ndarray, step: int) -> np.ndarray:
        code = letters[edge]
        for k in (1, 2):
            there = np.clip(edge + k * step, 0, max(len(letters) - 1, 0))
            code = code << np.uint32(8) | np.where(lengths > k, letters[there], BOUNDARY)
        return code

    trigrams = before << np.uint32(16) | letters << np.uint32(8) | after
    starts = first + 3 * np.arange(len(lengths))
    rows = np.empty(len(letters) + 3 * len(lengths), np.int64)
    rows[np.arange(len(letters)) + 3 * np.repeat(np.arange(len(lengths)), lengths)] = _rows(trigrams, 1)
    rows[starts + lengths] = _rows(affix(first, 1), 2)
    rows[starts + lengths + 1] = _rows(affix(last, -1), 3)
    rows[starts + lengths + 2] = (words.ids >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return Items(rows, starts, words.bounds), words.bounds


def _rows(codes: np.ndarray, kind: int) -> np.ndarray:
    return (codes + np.uint32(kind << 24)) * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)


def fit_language_model(docs: DataFrame, labels: DataFrame) -> tuple[list[str], ChainModel | None]:
    """The languages and the model learned from ``labels`` (``doc_id``, ``label``) of some ``docs``.

    Lines of different documents are joined in random order, so the chains switch
    language the way mixed texts do. The sample is bounded by the module's constants.
    """
    sample = labelled_sample(docs, labels, DOCUMENTS_PER_LANGUAGE)
    languages = sorted(sample["label"].unique())
    if not languages:
        return [], None
    lines = [(line, languages.index(r.label)) for r in sample.itertuples() for line in r.text.splitlines() if line]
    order = np.random.default_rng(1).permutation(len(lines))[:TRAINING_LINES]
    items, bounds = word_items(*joined_texts([lines[k][0] for k in order]))
    labels_of = np.repeat([lines[k][1] for k in order], np.diff(bounds)).astype(np.int64)
    chains = np.append(bounds[:-1:LINES_PER_CHAIN], bounds[-1])
    model = fit_chain_model(items._replace(bounds=chains), labels_of, 1 << FEATURE_BITS, len(languages), epochs=3)
    return languages, model


def _has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _labeller(languages: list[str], model: ChainModel | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*languages, UNKNOWN], dtype=object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, block_bytes=LABEL_BYTES):
            best, score, clear = np.full(len(rows), len(languages)), np.zeros(len(rows)), np.zeros(len(rows))
            if model is not None:
                items, bounds = word_items(data, offsets)
                totals = np.zeros((len(items.starts) + 1, len(languages)))
                marginals = model.marginals(items)
                np.cumsum(marginals, axis=0, out=totals[1:])
                sure = np.concatenate(([0], np.cumsum(marginals.max(axis=1, initial=0) >= CLEAR_WORD)))
                clear = np.diff(sure[bounds]) / np.maximum(np.diff(bounds), 1)
                shares = (totals[bounds[1:]] - totals[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)[:, None]
                best, score = shares.argmax(axis=1), np.clip(shares.max(axis=1), 0, 1)
                # A-Z settles it for nearly all texts; the others are looked at letter by letter.
                latin = np.concatenate(([0], np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122))))
                for k in np.flatnonzero(latin[offsets[1:]] == latin[offsets[:-1]]):
                    if not _has_letters(rows.column("text")[int(k)].as_py()):
                        best[k], score[k] = len(languages), 0.0
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(clear)],
                names=["doc_id", "lang_pred", "score", "clear"],
            )

    return label


def identify_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the share of words in that language) and ``clear`` for every row of ``docs``.

    ``clear`` is the share of words that are surely in some language, whichever.

    Texts that are null or have no letters are ``und`` with score 0, as are all texts when
    ``labels`` is empty. Ties go to the language first in the alphabet. Repeated rows are each
    labelled; other columns are not read.
    """
    languages, model = fit_language_model(docs, labels)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_labeller(languages, model), "doc_id long, lang_pred string, score double, clear double")


def known_languages(docs: DataFrame) -> DataFrame:
    """The stated languages that may be learned from: those of documents outside the test fold."""
    return docs.where(~held_out("doc_id", 4, 2)).select("doc_id", F.col("lang").alias("label"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every stored document, learned without the test fold."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, known_languages(docs))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that have no letters or no clear language for at least half of their words.

    The words of a text may be in several languages. Rows without a doc_id stay. What goes is the short list, so texts are normally filtered where they lie.
    """
    found = identify_languages(docs, known_languages(docs))
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("clear") < CLEAR_SHARE)).select("doc_id").distinct()
    return docs.join(saved(rejected, "unknown-language"), "doc_id", "left_anti").select(docs.columns)
