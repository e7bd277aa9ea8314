"""Laws the queries promise, checked by perturbing input rows."""

from __future__ import annotations

import unicodedata
from datetime import datetime, timezone

from pyspark.sql import functions as F

from orderlens.operators import orders as order_ops
from orderlens.operators import report, summaries
from orderlens.plans import queries as q
from orderlens.schemas import ORDER_SCHEMA, PAYMENT_SCHEMA
from orderlens.sources.tables import read_orders, read_payments, read_states

T = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)


def test_product_names_are_compared_normalised(spark):
    # Made-up spellings of the same product: case, outer spaces, decomposed accents.
    names = ["RELÓGIO", " relógio ", unicodedata.normalize("NFD", "Relógio"), "RELÓGIO  "]
    rows = [(f"id{i}", n, 10.0, 1, T, "SP", i) for i, n in enumerate(names)]
    out = order_ops.product_revenue_by_month(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()
    assert [(r.mes, r.produto, r.row_count, r.units, r.revenue) for r in out] == [("2025-03", "RELÓGIO", 4, 4, 40.0)]


def test_normalized_report_ignores_spelling(spark):
    orders = spark.createDataFrame([("AbC-1", "P", 2.0, 3, T, " sp ", 1)], ORDER_SCHEMA)
    pays = spark.createDataFrame(
        [(" abc-1 ", " cartão_crédito ", 6.0, False, T, (False, 0.1)), ("ABC-1", "PIX", 6.0, False, T, (False, 0.2))],
        PAYMENT_SCHEMA,
    )
    out = [tuple(r) for r in report.report_with_normalized_keys(orders, pays, 2025).collect()]
    expected_time = T.replace(tzinfo=None)
    assert out == [("abc-1", "SP", "CARTAO_CREDITO", 6.0, expected_time), ("abc-1", "SP", "PIX", 6.0, expected_time)]


def test_pivot_counts_add_up_to_the_state_rows(spark, odd_dir):
    rep = q._unsorted_report(spark, odd_dir)
    pivot = summaries.declined_legitimate_pivot_by_state(rep)
    rows = rep.groupBy("UF").agg(F.count(F.lit(1)).alias("n"))
    joined = pivot.join(rows, pivot["UF"].eqNullSafe(rows["UF"]))
    bad = joined.where(F.col("CARTAO_CREDITO") + F.col("PIX") + F.col("BOLETO") + F.col("other") != F.col("n"))
    assert bad.count() == 0 and joined.count() == pivot.count() == rows.count()


def test_curated_orders_have_no_equal_rows(spark, odd_dir):
    curated = order_ops.curated_orders(read_orders(spark, odd_dir), read_states(spark, odd_dir))
    assert curated.count() == curated.distinct().count()
    assert curated.where(F.col("ID_PEDIDO").isNull() | F.col("DATA_CRIACAO").isNull()).count() == 0


def test_report_is_sorted_and_complete_on_odd_rows(spark, odd_dir):
    sorted_rows = q.declined_legitimate_report(spark, odd_dir).collect()
    keys = [(r.UF is not None, r.UF or "", r.forma_pagamento is not None, r.forma_pagamento or "",
             r.data_pedido is not None, r.data_pedido or datetime.min) for r in sorted_rows]
    assert keys == sorted(keys)
    unsorted = q._unsorted_report(spark, odd_dir)
    assert len(sorted_rows) == unsorted.count()
    assert read_payments(spark, odd_dir).count() > 0


def test_curated_write_replaces_only_the_months_present(spark, small_dir, tmp_path):
    curated = order_ops.curated_orders(read_orders(spark, small_dir), read_states(spark, small_dir))
    target = str(tmp_path / "curated")
    q.write_by_month(curated, target)
    months = [r.mes for r in curated.select("mes").distinct().orderBy("mes").collect()]
    one = months[-1]
    # A refreshed slice holding only the last month, with one column changed.
    q.write_by_month(curated.where(F.col("mes") == one).withColumn("PRODUTO", F.lit("X")), target)
    back = spark.read.schema(curated.schema).parquet(target)
    assert back.where(F.col("mes") != one).exceptAll(curated.where(F.col("mes") != one)).count() == 0
    assert curated.where(F.col("mes") != one).exceptAll(back.where(F.col("mes") != one)).count() == 0
    assert {r.PRODUTO for r in back.where(F.col("mes") == one).collect()} == {"X"}
