"""Exact top-k search against the full product of all pairs."""

from __future__ import annotations

import math

import pytest

from orderlens.llm import top_products


def plain_top(queries: dict, candidates: list, top: int) -> set:
    rows = set()
    for q, a in queries.items():
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in candidates if i != q)
        rows |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scored[:top])}
    return rows


@pytest.mark.parametrize("block", [2048, 4])
def test_results_equal_all_pairs_with_ties(spark, monkeypatch, block):
    monkeypatch.setattr(top_products, "QUERY_BLOCK", block)
    monkeypatch.setattr(top_products, "CANDIDATE_BLOCK", 16)
    rows = [(i, [(i * 7 + d * i) % 5 - 2 if (i + d) % 3 else 0 for d in range(6)]) for i in range(90)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_products.highest_products(table.where("vec_id % 10 = 0"), table, 4)
    assert {tuple(r) for r in got.collect()} == plain_top({i: v for i, v in rows if i % 10 == 0}, rows, 4)


def test_odd_vectors(spark):
    rows = [
        (0, [1.0, 0.5], 1),
        (1, [0.9999, 0.0], 1),
        (2, None, 1),
        (3, [float("nan"), 1.0], 1),
        (4, [float("inf"), 1.0], 1),
        (5, [None, 1.0], 1),
        (6, [1.0], 1),
        (7, [-0.0001, 0.0], 1),
        (8, [1e300, 0.0], 1),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    vectors = table.select("vec_id", top_products.whole_components("embedding").alias("vector"), "score")
    got = top_products.highest_products(vectors.where("vec_id = 0"), vectors).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(8, 2**63 - 1), (6, 1024**2), (1, 1024 * math.floor(1024 * 0.9999)), (7, -1024)]
    assert top_products.highest_products(vectors.where("false"), vectors).count() == 0
    assert top_products.highest_products(vectors, vectors.where("false")).count() == 0
