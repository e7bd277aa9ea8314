"""Outcomes and drivers of wrong declines on random made-up rows, against SQL that compares all pairs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import duckdb
import pytest

from orderlens.operators import outcomes
from orderlens.operators.report import declined_legitimate_report
from orderlens.operators.summaries import declined_legitimate_orders
from orderlens.schemas import ORDER_SCHEMA, PAYMENT_SCHEMA, STATE_SCHEMA

from .conftest import assert_same_rows

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def connect(**tables) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, table in tables.items():
        con.register(name, table.toArrow())
    return con


def random_tables(spark, seed: int):
    """Few customers, products and times, so that ties, copies and other spellings of an id are common."""
    draw = random.Random(seed)
    ids = [f"{spelling}{n}" for n in range(30) for spelling in ("o", "O", " o")] + [None]
    time = lambda: draw.choice([None] + [START + timedelta(days=draw.randrange(25), hours=draw.randrange(3))] * 20)
    orders = [
        (draw.choice(ids), draw.choice(["Café", " café", "mesa", "", None]), 2.0, 3, time(), draw.choice(["SP", " rj", "XX", None]),
         draw.choice([1, 1, 1, 2, None]))
        for _ in range(150)
    ]
    payments = [
        (draw.choice(ids), draw.choice(["PIX", "pix ", "Cartão", "", None]), 6.0, draw.choice([True, False, False, None]), time(),
         draw.choice([None, (None, 0.5), (True, 0.9)] + [(False, 0.1)] * 6))
        for _ in range(120)
    ]
    return spark.createDataFrame(orders * 2, ORDER_SCHEMA), spark.createDataFrame(payments + payments[:40], PAYMENT_SCHEMA)


@pytest.mark.parametrize("seed", range(4))
def test_outcomes_equal_a_look_at_all_pairs(spark, seed):
    orders, payments = random_tables(spark, seed)
    affected = declined_legitimate_orders(declined_legitimate_report(orders, payments))
    got = outcomes.decline_outcomes(affected, orders, payments)
    assert_same_rows(got, connect(pedidos=orders, pagamentos=payments), outcomes.DECLINED_LEGITIMATE_OUTCOME_SQL)
    assert {r.outcome for r in got.select("outcome").distinct().collect()} >= {"paid", "reordered"}


def test_the_order_itself_in_another_spelling_is_no_reorder(spark):
    day = lambda n: START + timedelta(days=n)
    order = lambda id, n, customer=1: (id, "mesa", 1.0, 1, day(n), "SP", customer)
    pay = lambda id, status, n: (id, "PIX", 1.0, status, day(n), (False, 0.1))
    orders = [order("a", 0), order("A", 2), order(" a", 3), order("b", 4), order("c", 0, 2), order("d", 9, 2)]
    payments = [pay("a", False, 1), pay("A", True, 2), pay(" a", True, 3), pay("b", True, 4), pay("c", False, 1), pay("d", True, 9)]
    orders, payments = spark.createDataFrame(orders, ORDER_SCHEMA), spark.createDataFrame(payments, PAYMENT_SCHEMA)
    affected = declined_legitimate_orders(declined_legitimate_report(orders, payments))
    got = {r.id_pedido: (r.outcome, r.reorder_id) for r in outcomes.decline_outcomes(affected, orders, payments).collect()}
    assert got == {"a": ("reordered", "b"), "c": ("lost", None)}


@pytest.mark.parametrize("share", [0.01, 0.2])
def test_drivers_equal_the_cube_of_all_attributes(spark, share):
    orders, payments = random_tables(spark, 9)
    states = spark.createDataFrame([("SP", "Sudeste"), ("RJ", "Sudeste")], STATE_SCHEMA)
    sql = outcomes.LEGITIMATE_DECLINE_DRIVERS_SQL.replace("0.01", str(share))
    con = connect(pedidos=orders, pagamentos=payments, estados=states)
    assert_same_rows(outcomes.decline_drivers(orders, payments, states, share), con, sql)


def test_empty_tables_have_no_outcomes_and_no_drivers(spark):
    orders, payments = spark.createDataFrame([], ORDER_SCHEMA), spark.createDataFrame([], PAYMENT_SCHEMA)
    affected = declined_legitimate_orders(declined_legitimate_report(orders, payments))
    assert outcomes.decline_outcomes(affected, orders, payments).isEmpty()
    assert outcomes.decline_drivers(orders, payments, spark.createDataFrame([], STATE_SCHEMA)).isEmpty()
