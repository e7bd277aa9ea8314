"""Customer operators, order history and line drift on small made-up rows, against plain versions."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from orderlens.operators.customers import payment_velocity, products_bought_together
from orderlens.schemas import ORDER_SCHEMA, PAYMENT_SCHEMA

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def test_velocity_equals_a_look_at_every_earlier_payment(spark):
    rng = random.Random(7)
    # Customer 1 is busy; steps of hours make payments exactly 24 hours apart and at the same time.
    orders = {f"o{k}": [1, 1, 1, 2, None][k % 5] for k in range(25)}
    times = [START + timedelta(hours=rng.randrange(200), microseconds=rng.choice([0, 0, 1])) for _ in range(400)]
    rows = {(f"o{rng.randrange(27)}", None, float(k % 3), rng.choice([True, False, None]), t, None) for k, t in enumerate(times)}
    payments = spark.createDataFrame([*rows, *list(rows)[:20]], PAYMENT_SCHEMA)
    held = [(o, "P", 1.0, 1, START, "SP", c) for o, c in orders.items()] + [("o3", "P", 1.0, 1, START, "SP", 9)]
    orders["o3"] = None
    got = payment_velocity(payments, spark.createDataFrame(held, ORDER_SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        customer, at = orders.get(r.id_pedido), r.data_processamento.replace(tzinfo=timezone.utc)
        mine = [x for x in rows if customer and orders.get(x[0]) == customer and timedelta(0) < at - x[4] <= timedelta(days=1)]
        want = (len(mine), sum(x[3] is False for x in mine), len({x[0] for x in mine})) if customer else (None,) * 3
        assert (r.ID_CLIENTE, r.attempts_24h, r.declined_24h, r.orders_24h) == (customer, *want)


def test_pairs_reach_exactly_the_support(spark):
    rows = [(str(k), p, 1.0, 1, START, "SP", c) for k, (c, p) in enumerate(
        [(1, "café "), (1, "PÃO"), (2, "café"), (2, "pão"), (3, "CAFÉ"), (4, "chá"), (4, " "), (5, None), (None, "PÃO")]
    )]
    got = products_bought_together(spark.createDataFrame(rows + rows, ORDER_SCHEMA), 0.5).collect()
    assert {(r.produto_a, r.produto_b, r.customers_both, r.support) for r in got} == {("CAFÉ", "PÃO", 2, 0.5), ("PÃO", "CAFÉ", 2, 0.5)}
    assert {r.produto_a: (r.confidence, r.lift) for r in got} == {"CAFÉ": (2 / 3, 2 / 3 / 0.5), "PÃO": (1.0, 1.0 / 0.75)}
