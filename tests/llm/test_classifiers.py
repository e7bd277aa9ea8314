"""Language, quality and toxicity: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import language, quality, toxicity
from orderlens.llm.language import UNKNOWN

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def labels(spark):
    return {r.doc_id: r for r in spark.read.parquet(f"{FOLDER}/labels.parquet").collect()}


def test_held_out_documents_get_their_language(spark):
    stated = {r.doc_id: r.lang for r in spark.read.parquet(f"{FOLDER}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in language.document_languages(spark, FOLDER).collect() if r.held_out]
    assert len(rows) > 200 and sum(r.lang_pred == stated[r.doc_id] for r in rows) > 0.98 * len(rows)


def test_quality_tells_held_out_documents_apart(spark, labels):
    rows = [r for r in quality.document_quality(spark, FOLDER).collect() if r.held_out and r.doc_id in labels]
    right = sum(r.predicted == labels[r.doc_id].quality for r in rows)
    assert len(rows) > 50 and right > 0.9 * len(rows)


def test_toxicity_leaves_clean_held_out_documents_alone(spark, labels):
    rows = [r for r in toxicity.document_toxicity(spark, FOLDER).collect() if r.held_out and r.doc_id in labels]
    toxic = [r.score for r in rows if labels[r.doc_id].toxic]
    clean = [r for r in rows if not labels[r.doc_id].toxic]
    assert sum(r.predicted for r in clean) <= 0.02 * len(clean)
    assert sorted(toxic)[len(toxic) // 2] > sorted(r.score for r in clean)[int(0.9 * len(clean))]


def test_words_that_are_harmless_alone_can_be_toxic_together(make_docs):
    # Made-up words: "blorp" and "zunk" are harmful only in company of each other.
    filler = ["alpha beta", "gamma delta", "epsilon zeta", "eta theta"]
    kinds = [("blorp zunk", 1), ("blorp", 0), ("zunk", 0), ("", 0)]
    rows = [(f"{filler[k // 4 % 4]} {kinds[k % 4][0]}", kinds[k % 4][1]) for k in range(800)]
    docs = make_docs([text for text, _ in rows])
    known = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, known).collect()}
    assert all((scores[k] >= toxicity.TOXIC_FROM) == bool(rows[k][1]) for k in range(600, 800))


def test_each_word_of_a_mixed_text_counts(make_docs):
    texts = ["the house and the garden of the king", "das haus und der garten von dem könig"] * 60
    langs = ["en", "de"] * 60
    mixed = "the house and the garden of the king das haus und"
    docs = make_docs([*texts, mixed, "123 — 456", "ß"], langs=[*langs, None, None, None])
    known = docs.where("lang is not null").select("doc_id", F.col("lang").alias("label"))
    rows = {r.doc_id: r for r in language.identify_languages(docs, known).collect()}
    assert rows[120].lang_pred == "en" and 0.6 < rows[120].score < 0.85
    assert rows[121].lang_pred == UNKNOWN and rows[122].lang_pred in ("de", "en")


@pytest.mark.parametrize("score", [quality.score_quality, toxicity.score_toxicity, language.identify_languages])
def test_odd_documents(odd_docs, no_docs, score):
    known = odd_docs.where("doc_id in (4, 5, 6, 7)").select("doc_id", (F.col("doc_id") % 2).alias("label"))
    if score is language.identify_languages:
        known = known.withColumn("label", F.col("label").cast("string"))
    rows = score(odd_docs, known).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in score(odd_docs, known.where("false")).collect()} == {0.0}
    assert score(no_docs, known).count() == 0


def test_only_texts_without_a_clear_language_are_rejected(make_docs):
    docs = make_docs(["the house and the garden", "12 34", None] * 10)
    kept = language.in_known_language(docs)
    assert {r.text for r in kept.collect()} == {"the house and the garden"} and kept.count() == 10


def test_texts_in_several_known_languages_stay(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    parts = [docs.where(f"lang = '{code}' and length(text) > 2000").orderBy("doc_id").first().text[:1500] for code in ("en", "de", "fr")]
    mixed = spark.createDataFrame([(10**6, "\n".join(parts), None), (10**6 + 1, "\n".join(parts[:2]), None)], "doc_id long, text string, lang string")
    kept = language.in_known_language(docs.select("doc_id", "text", "lang").union(mixed))
    assert kept.where(f"doc_id >= {10**6}").count() == 2
    assert kept.count() > 0.98 * docs.count()


def test_pair_scores_equal_a_loop_over_all_pairs():
    rng = np.random.default_rng(2)
    model = toxicity.TermPairModel(np.arange(30), 0.3, rng.normal(size=30), rng.normal(size=(30, toxicity.FACTORS)))
    texts = [rng.choice(30, n, replace=False) for n in (0, 1, 2, 9, 0)]
    got, _ = model.sums(np.concatenate(texts).astype(int), np.concatenate(([0], np.cumsum([len(t) for t in texts]))))
    for score, terms in zip(got, texts):
        pairs = sum(model.vectors[a] @ model.vectors[b] for k, a in enumerate(terms) for b in terms[:k])
        assert np.isclose(score, 0.3 + model.weights[terms].sum() + pairs)
