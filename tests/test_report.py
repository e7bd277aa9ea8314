"""The declined-but-legitimate report and its operators on small hand-built rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from orderlens.operators import report
from orderlens.schemas import ORDER_SCHEMA, PAYMENT_SCHEMA, REPORT_COLUMNS


def formatted_plan(df) -> str:
    """The formatted physical plan, untruncated."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def ts(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


@pytest.fixture()
def orders(spark):
    """Made-up orders: one id on two rows, one spelled in upper case, one created just before midnight UTC."""
    rows = [
        ("c0ffee01", "CAFÉ EM GRÃOS", 31.9, 4, ts(2025, 8, 2, 7, 30), "PE", 501),
        ("c0ffee01", "FILTRO DE PAPEL", 6.25, 2, ts(2025, 8, 2, 7, 30), "PE", 501),
        ("BA9E1002", "PÃO DE QUEIJO", 18.0, 1, ts(2025, 11, 20, 16), "GO", 77),
        ("7ea00003", "CHÁ MATE", 9.5, 6, ts(2024, 12, 31, 23, 59), "RS", 12),
    ]
    return spark.createDataFrame(rows, ORDER_SCHEMA)


@pytest.fixture()
def payments(spark):
    """Made-up attempts: every combination of declined and legitimate for one id, and one attempt for each other id."""
    at = ts(2025, 8, 2, 8)
    rows = [
        ("c0ffee01", "PIX", 140.1, False, at, (False, 0.02)),
        ("c0ffee01", "BOLETO", 140.1, True, at, (False, 0.02)),
        ("c0ffee01", "CARTAO_CREDITO", 140.1, False, at, (True, 0.97)),
        ("c0ffee01", "CARTAO_CREDITO", 140.1, True, at, (True, 0.91)),
        ("ba9e1002", "PIX", 18.0, False, ts(2025, 11, 20, 17), (False, 0.4)),
        ("7ea00003", "PIX", 57.0, False, ts(2025, 1, 1, 0, 5), (False, 0.1)),
    ]
    return spark.createDataFrame(rows, PAYMENT_SCHEMA)


def test_only_the_declined_and_legitimate_combination_passes(payments):
    kept = report.filter_declined_legitimate(payments).where("id_pedido = 'c0ffee01'").collect()
    assert [(r.forma_pagamento, r.status, r.avaliacao_fraude.fraude) for r in kept] == [("PIX", False, False)]


@pytest.mark.parametrize(("year", "states"), [(2024, ["RS"]), (2025, ["GO", "PE", "PE"]), (2026, [])])
def test_the_year_is_that_of_the_creation_time_in_utc(orders, year, states):
    assert sorted(r.UF for r in report.filter_order_year(orders, year).collect()) == states


def test_every_row_of_an_id_pairs_with_every_attempt_and_case_matters(orders, payments):
    joined = report.join_orders_payments(orders, payments)
    assert joined.columns.count("ID_PEDIDO") == 1 and "id_pedido" not in joined.columns
    pairs = [(r.ID_PEDIDO, r.PRODUTO) for r in joined.collect()]
    assert pairs.count(("c0ffee01", "CAFÉ EM GRÃOS")) == pairs.count(("c0ffee01", "FILTRO DE PAPEL")) == 4
    assert len(pairs) == 9 and "BA9E1002" not in {i for i, _ in pairs}


def test_a_report_has_one_row_per_pair_with_the_orders_own_total(orders, payments):
    out = report.declined_legitimate_report(orders, payments, 2025)
    assert out.columns == REPORT_COLUMNS
    created = datetime(2025, 8, 2, 7, 30)
    rows = sorted(map(tuple, out.collect()), key=lambda r: r[3])
    assert rows == [("c0ffee01", "PE", "PIX", 6.25 * 2, created), ("c0ffee01", "PE", "PIX", 31.9 * 4, created)]


def test_sort_uses_every_key_in_order(spark):
    later, sooner = ts(2025, 9, 9, 12), ts(2025, 9, 9, 11, 59)
    rows = [
        ("r8", "TO", "BOLETO", 2.0, sooner),
        ("r7", "AM", "pix", 2.0, sooner),
        ("r6", "AM", "PIX", 2.0, later),
        ("r5", "AM", "PIX", 2.0, sooner),
        ("r4", "AM", "PIX", 2.0, None),
        ("r3", "AM", None, 2.0, later),
        ("r2", None, "PIX", 2.0, later),
        ("r1", None, None, 2.0, later),
    ]
    df = spark.createDataFrame(rows, "id_pedido string, UF string, forma_pagamento string, valor_total double, data_pedido timestamp")
    ordered = [r.id_pedido for r in report.sort_report(df).collect()]
    # Nulls first; upper-case sorts before lower-case (binary order).
    assert ordered == ["r1", "r2", "r3", "r4", "r5", "r6", "r7", "r8"]


def test_report_edge_rules(spark):
    # Made-up rows exercising the year bounds, nulls, retries and duplicates.
    orders = spark.createDataFrame(
        [
            ("first", "A", 10.0, 1, ts(2025, 1, 1), "BA", 1),
            ("last", "A", 10.0, 2, datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc), "BA", 1),
            ("before", "A", 10.0, 1, ts(2024, 12, 31, 23, 59, 59), "BA", 1),
            ("after", "A", 10.0, 1, ts(2026, 1, 1), "BA", 1),
            ("comma", "A", None, 2, ts(2025, 2, 1), "CE", 1),
            ("nostate", "A", 0.1, 3, ts(2025, 3, 1), None, 1),
            ("retry", "A", 7.0, 1, ts(2025, 4, 1), "DF", 1),
            ("unassessed", "A", 1.0, 1, ts(2025, 5, 1), "ES", 1),
            ("upper", "A", 1.0, 1, ts(2025, 5, 1), "ES", 1),
            (None, "A", 1.0, 1, ts(2025, 5, 1), "ES", 1),
            ("nodate", "A", 1.0, 1, None, "ES", 1),
        ],
        ORDER_SCHEMA,
    )
    ok = (False, 0.99)
    payments = spark.createDataFrame(
        [
            ("first", "PIX", None, False, None, ok),
            ("last", "PIX", None, False, ts(2026, 1, 2), (False, None)),
            ("before", "PIX", None, False, None, ok),
            ("after", "PIX", None, False, None, ok),
            ("comma", "PIX", None, False, None, ok),
            ("nostate", "PIX", None, False, None, ok),
            ("retry", "BOLETO", None, False, None, ok),
            ("retry", "BOLETO", None, False, None, ok),
            ("retry", "PIX", None, True, None, ok),
            ("unassessed", "PIX", None, False, None, None),
            ("UPPER", "PIX", None, False, None, ok),
            ("orphan", "PIX", None, False, None, ok),
            (None, "PIX", None, False, None, ok),
            ("nodate", "PIX", None, False, None, ok),
            ("first", "PIX", None, None, None, ok),
        ],
        PAYMENT_SCHEMA,
    )
    out = [tuple(r) for r in report.declined_legitimate_report(orders, payments, 2025).collect()]
    assert [(r[0], r[1], r[2]) for r in out] == [
        ("nostate", None, "PIX"),
        ("first", "BA", "PIX"),
        ("last", "BA", "PIX"),
        ("comma", "CE", "PIX"),
        ("retry", "DF", "BOLETO"),
        ("retry", "DF", "BOLETO"),
    ]
    assert out[0][3] == 0.1 * 3  # unrounded
    assert out[3][3] is None  # a null operand nulls the total and keeps the row


def test_report_plan_pushes_year_range_and_stays_in_the_jvm(spark, small_dir):
    from orderlens.plans import queries as q

    plan = formatted_plan(q.declined_legitimate_report(spark, small_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    orders_filters, payment_filters = pushed[0], pushed[1]
    assert "GreaterThanOrEqual(DATA_CRIACAO" in orders_filters and "LessThan(DATA_CRIACAO" in orders_filters
    assert "Not(EqualTo(status,true))" in payment_filters
    assert "Not(EqualTo(avaliacao_fraude.fraude,true))" in payment_filters
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_preview_is_a_top_k(spark, small_dir):
    from orderlens.plans import queries as q

    df = q.report_preview(spark, small_dir)
    plan = formatted_plan(df)
    assert "TakeOrderedAndProject" in plan
    assert df.count() == 20


def test_a_stuck_checkout_does_not_fill_one_sort_partition(spark):
    # Made-up data: one order with 4,000 identical-looking declined attempts, plus 1,000 ordinary orders.
    from pyspark.sql import functions as F

    hot = spark.range(4000).select(
        F.lit("stuck").alias("id_pedido"),
        F.lit("PIX").alias("forma_pagamento"),
        F.lit(10.0).alias("valor_pagamento"),
        F.lit(False).alias("status"),
        (F.lit(ts(2025, 6, 14)) + F.make_interval(secs=F.col("id"))).alias("data_processamento"),
        F.struct(F.lit(False).alias("fraude"), F.lit(0.1).cast("float").alias("score")).alias("avaliacao_fraude"),
    )
    normal = spark.range(1000).select(
        F.concat(F.lit("o"), F.col("id").cast("string")).alias("id_pedido"),
        F.lit("BOLETO").alias("forma_pagamento"),
        F.lit(5.0).alias("valor_pagamento"),
        F.lit(False).alias("status"),
        F.lit(ts(2025, 7, 1)).alias("data_processamento"),
        F.struct(F.lit(False).alias("fraude"), F.lit(0.2).cast("float").alias("score")).alias("avaliacao_fraude"),
    )
    payments = spark.createDataFrame(hot.unionByName(normal).rdd, PAYMENT_SCHEMA)
    orders = spark.range(1000).select(
        F.concat(F.lit("o"), F.col("id").cast("string")).alias("ID_PEDIDO"),
        F.lit("P").alias("PRODUTO"),
        F.lit(1.0).alias("VALOR_UNITARIO"),
        F.lit(1).cast("bigint").alias("QUANTIDADE"),
        (F.lit(ts(2025, 3, 1)) + F.make_interval(secs=F.col("id"))).alias("DATA_CRIACAO"),
        F.lit("SP").alias("UF"),
        F.col("id").alias("ID_CLIENTE"),
    ).unionByName(
        spark.createDataFrame([("stuck", "P", 1.0, 1, ts(2025, 6, 14), "SP", 9)], ORDER_SCHEMA)
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = report.declined_legitimate_report(orders, payments, 2025)
        sizes = [r.n for r in out.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 5000
    assert max(sizes) < 0.5 * 5000
