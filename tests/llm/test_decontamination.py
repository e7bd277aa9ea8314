"""Benchmark items found in documents, exact and edited."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderlens.llm import decontamination as dc


def plain_alignment(passage: list[int], item: list[int]) -> int:
    table = [[0] * (len(item) + 1) for _ in range(len(passage) + 1)]
    for i, a in enumerate(passage, 1):
        for j, b in enumerate(item, 1):
            step = dc.MATCH if a == b else dc.MISMATCH
            table[i][j] = max(0, table[i - 1][j - 1] + step, table[i - 1][j] + dc.GAP, table[i][j - 1] + dc.GAP)
    return max(map(max, table))


def test_alignment_scores_equal_the_full_table():
    draw = random.Random(1)
    pairs = [([draw.randint(2, 6) for _ in range(draw.randint(1, 30))], [draw.randint(2, 6) for _ in range(draw.randint(1, 12))]) for _ in range(200)]
    passages = dc._padded([np.array(p) for p, _ in pairs], 0)
    items = dc._padded([np.array(i) for _, i in pairs], 1)
    scores, _ = dc.align(passages, items)
    assert list(scores) == [plain_alignment(p, i) for p, i in pairs]


@pytest.fixture()
def corpus():
    """Made-up sentences: 300 documents, 20 items, and copies of items with more and more words changed."""
    draw = random.Random(2)
    vocabulary = ["".join(draw.choice("abcdeilnorst") for _ in range(draw.randint(2, 8))) for _ in range(3000)]
    word = lambda: draw.choice(vocabulary[:20] if draw.random() < 0.4 else vocabulary)
    texts = [" ".join(word() for _ in range(draw.randint(20, 300))) for _ in range(300)]
    items = [[word() for _ in range(30)] for _ in range(20)]
    for k, item in enumerate(items[:15]):
        copy = list(item)
        for place in range(3, 30, 6) if k % 3 == 1 else range(0, 30, 2) if k % 3 == 2 else []:
            copy[place] = f"changed{place}"
        half = len(texts[k]) // 2
        texts[k] = texts[k][:half] + " " + ",\n".join(copy).upper() + " " + texts[k][half:]
    return texts, [" ".join(i) for i in items]


def test_exact_and_lightly_edited_copies_are_found_and_others_left_alone(spark, make_docs, corpus):
    texts, items = corpus
    items = spark.createDataFrame([*enumerate(items), (98, ""), (99, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in dc.benchmark_leaks(make_docs(texts), items).collect()}
    assert set(found) == {(k, k) for k in range(15) if k % 3 != 2}
    assert all(r.score == 1.0 for (k, _), r in found.items() if k % 3 == 0)
    kept = dc.without_leaks(make_docs([*texts, (None, texts[0])]), items)
    assert kept.count() == 301 - len(found) and "taken" in kept.columns


def test_odd_documents_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "a few words of a test item")], "item_id long, text string")
    assert dc.benchmark_leaks(odd_docs, items).count() == 0
    assert dc.benchmark_leaks(no_docs, items).count() == 0
    assert dc.without_leaks(odd_docs, items.where("false")).count() == odd_docs.count()


def test_items_without_rare_words_are_found(spark, make_docs):
    # Made-up texts of few different words: every triple of them is frequent.
    draw = random.Random(6)
    common = "the of and to in is that it was for on are as with his they".split()
    text = lambda n: " ".join(draw.choice(common) for _ in range(n))
    item = text(40)
    items = spark.createDataFrame([(1, item), (2, " ".join(common))], "item_id long, text string")
    long = [text(400) for _ in range(300)]
    found = dc.benchmark_leaks(make_docs([*long, f"{text(50)} {item} {text(50)}"]), items).where("score = 1")
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(300, 1)]
    short = [text(12) for _ in range(20)]
    found = dc.benchmark_leaks(make_docs([*short, " ".join(common)]), items).where("score = 1")
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(20, 2)]


def test_items_that_share_a_way_to_ask_are_told_apart(spark, make_docs, monkeypatch):
    monkeypatch.setattr(dc, "ITEMS_PER_SEED", 5)
    words = [f"w{k}" for k in range(400)]
    texts = [f"choose the one right answer to this question {' '.join(words[8 * k : 8 * k + 8])}" for k in range(40)]
    items = spark.createDataFrame([*enumerate(texts)], "item_id long, text string")
    found = dc.benchmark_leaks(make_docs(texts[:10]), items, 0.9).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(10)}
