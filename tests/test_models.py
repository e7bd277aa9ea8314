"""Statistical and learned queries checked against brute force or stated error bounds."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlens.operators import models, payments as payment_ops, summaries
from orderlens.plans import queries as q
from orderlens.sources.tables import read_orders, read_payments


def pav(points: list[tuple[float, float, float]]) -> dict[float, float]:
    """Brute-force pool-adjacent-violators on (x, y, weight), sorted by x."""
    blocks = []
    for x, y, w in sorted(points):
        blocks.append([y * w, w, [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s, wt, xs = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += wt
            blocks[-1][2] += xs
    return {x: s / wt for s, wt, xs in blocks for x in xs}


def test_isotonic_fit_matches_brute_force(spark, small_dir):
    out = q.score_isotonic_calibration(spark, small_dir).toPandas()
    rows = read_payments(spark, small_dir).distinct().where(
        "avaliacao_fraude.score IS NOT NULL AND avaliacao_fraude.fraude IS NOT NULL"
    ).select(F.col("avaliacao_fraude.score").alias("s"), F.col("avaliacao_fraude.fraude").cast("double").alias("y"))
    per = rows.groupBy("s").agg(F.avg("y").alias("y"), F.count(F.lit(1)).alias("w")).toPandas()
    expected = pav([(r.s, r.y, float(r.w)) for r in per.itertuples()])
    for r in out.itertuples():
        assert math.isclose(r.calibrated, expected[r.score], abs_tol=1e-9)
    ordered = out.sort_values("score")["calibrated"].tolist()
    assert all(a <= b + 1e-12 for a, b in zip(ordered, ordered[1:]))


def test_classifier_beats_required_auc(spark, small_dir):
    scored = q.fraud_classifier(spark, small_dir)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="y")
    auc = evaluator.evaluate(scored.withColumn("y", F.col("fraude").cast("double")))
    assert auc >= 0.85
    cutoff = scored.agg(F.min("data_processamento")).first()[0]
    assert cutoff.year == 2025 and cutoff.month >= 10


def key(df) -> list[str]:
    return sorted(map(repr, df.collect()))


def test_stratified_sample_is_a_sub_multiset_within_bounds(spark, small_dir):
    report = q._unsorted_report(spark, small_dir)
    a = summaries.stratified_sample(report, 0.1, seed=3)
    b = summaries.stratified_sample(report, 0.1, seed=3)
    assert key(a) == key(b)
    full = pd.Series(key(report)).value_counts()
    sample = pd.Series(key(a)).value_counts()
    assert all(sample[k] <= full[k] for k in sample.index)
    n = report.count()
    assert abs(a.count() - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_heavy_hitters_are_exact_for_found_ids(spark, small_dir):
    pays = read_payments(spark, small_dir).where(F.col("id_pedido").isNotNull())
    n = pays.count()
    exact = {r.id_pedido: r.c for r in pays.groupBy("id_pedido").agg(F.count(F.lit(1)).alias("c")).collect()}
    found = {r.id_pedido: r.est_rows for r in payment_ops.heavy_hitter_ids(read_payments(spark, small_dir)).collect()}
    must = {k for k, c in exact.items() if c >= 0.01 * n}
    assert must <= set(found)
    assert all(exact[k] >= 0.005 * n and found[k] == exact[k] for k in found)


def test_approximate_distinct_within_bound(spark, small_dir):
    approx = {r.UF: r.customers for r in q.approx_distinct_customers_by_state(spark, small_dir).collect()}
    exact = {
        r.UF: r.c
        for r in read_orders(spark, small_dir).groupBy("UF").agg(F.countDistinct("ID_CLIENTE").alias("c")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] + 2 for k in exact)


def test_approximate_quantiles_within_rank_error(spark, small_dir):
    lat = payment_ops.order_payment_latencies(read_orders(spark, small_dir), read_payments(spark, small_dir)).toPandas()
    out = q.approx_latency_quantiles(spark, small_dir).collect()
    for r in out:
        group = lat[lat.forma_pagamento.isna()] if r.forma_pagamento is None else lat[lat.forma_pagamento == r.forma_pagamento]
        values = group.latency
        assert r.pairs == len(values)
        for p, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            below = (values < v).sum()
            assert abs(below - p * len(values)) <= 0.01 * len(values) + 1


def test_threshold_search_matches_brute_force(spark, small_dir):
    rows = read_payments(spark, small_dir).distinct().where(
        "avaliacao_fraude.score IS NOT NULL AND avaliacao_fraude.fraude IS NOT NULL"
    ).select(F.col("avaliacao_fraude.score").alias("s"), F.col("avaliacao_fraude.fraude").alias("f")).toPandas()
    best = None
    for t in sorted(rows.s.unique()):
        pred = rows.s >= t
        tp, fp, fn = int((pred & rows.f).sum()), int((pred & ~rows.f).sum()), int((~pred & rows.f).sum())
        f1 = 2 * tp / (2 * tp + fp + fn)
        if best is None or f1 > best[0]:
            best = (f1, t, tp, fp, fn)
    got = models.fraud_threshold_search(read_payments(spark, small_dir)).first()
    assert (got.tp, got.fp, got.fn) == best[2:] and math.isclose(got.f1, best[0])


def test_segments_cover_every_customer(spark, small_dir):
    seg = q.customer_segments_kmeans(spark, small_dir)
    customers = read_orders(spark, small_dir).where("ID_CLIENTE IS NOT NULL").select("ID_CLIENTE").distinct().count()
    assert seg.count() == customers
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_exact_percentiles_with_ties_and_a_null_group(spark):
    import random

    rng = random.Random(4)
    rows = [("a", float(rng.choice([1, 2, 2, 3, 50]))) for _ in range(3000)]
    rows += [(None, float(rng.randint(-100, 100))) for _ in range(1001)]
    rows += [("b", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p95) for r in payment_ops.nearest_rank_percentiles(df, "g", "v", {"p50": 50, "p95": 95}).collect()}
    for g in ("a", None, "b"):
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        assert got[g] == (n, values[math.ceil(0.5 * n) - 1], values[math.ceil(0.95 * n) - 1])


def test_stratified_sample_of_a_row_repeated_many_times(spark):
    # One made-up report row repeated 10,000 times (a stuck checkout) and a few ordinary rows.
    row = ("stuck", "SP", "PIX", 10.0, None)
    rows = [row] * 10_000 + [(f"o{i}", "RJ", "PIX", 1.0, None) for i in range(50)]
    df = spark.createDataFrame(rows, "id_pedido string, UF string, forma_pagamento string, valor_total double, data_pedido timestamp")
    sample = summaries.stratified_sample(df, 0.1, seed=11, chunk=4096)
    hot = sample.where("id_pedido = 'stuck'").count()
    assert abs(hot - 1000) <= 4 * math.sqrt(900)
    again = summaries.stratified_sample(df, 0.1, seed=11, chunk=4096).where("id_pedido = 'stuck'").count()
    assert hot == again
    # Chunk size does not matter for the count bound, only for how the copies are spread.
    other = summaries.stratified_sample(df, 0.1, seed=11, chunk=1000).where("id_pedido = 'stuck'").count()
    assert abs(other - 1000) <= 4 * math.sqrt(900)
