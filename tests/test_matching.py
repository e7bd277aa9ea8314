"""Orphan payments matched to orders, on small made-up rows, against a look at every order."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from orderlens.operators.matching import latest_of_equal_amount, match_orphan_payments, one_character_off
from orderlens.schemas import ORDER_SCHEMA, PAYMENT_SCHEMA

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def _one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_one_character_off_equals_a_look_at_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randrange(7)))
    keys, known = {word() for _ in range(80)}, {word() for _ in range(150)}
    got = one_character_off(
        spark.createDataFrame([(k,) for k in keys], "_key string"),
        spark.createDataFrame([(k, f"{k}!") for k in known], "_known string, _order string"),
    )
    near = {k: [f"{o}!" for o in known if _one_apart(k, o)] for k in keys}
    assert {tuple(r) for r in got.collect()} == {(k, min(found, key=str.encode)) for k, found in near.items() if found}


def test_latest_order_of_an_amount_equals_a_look_at_all_orders(spark):
    rng = random.Random(4)
    # One amount is frequent; 0.1 * 3 is not exactly 0.3, and the last ones are odd but must do no harm.
    amounts = [0.3, 0.1 * 3, 0.304, 0.306, 7.0, 7.0, 7.0, 1e300, float("inf"), float("nan"), -0.004, 0.0]
    at = lambda: START + timedelta(hours=rng.randrange(0, 400, 5))
    offers = [(f"o{k}", rng.choice(amounts), at()) for k in range(120)]
    wanted = {(rng.choice(amounts), at()) for _ in range(200)}
    got = latest_of_equal_amount(
        spark.createDataFrame(list(wanted), "_amount double, _time timestamp").distinct(),
        spark.createDataFrame(offers, "ID_PEDIDO string, total double, at timestamp"),
    )
    want = set()
    for amount, time in wanted:
        found = [(-(t - START), o) for o, total, t in offers if t <= time and (abs(total - amount) < 0.005 or total == amount < 1e308)]
        if found:
            want.add((amount, time.replace(tzinfo=None), min(found)[1]))
    assert {tuple(r) for r in got.collect()} == want


def test_the_first_rule_that_finds_an_order_counts(spark):
    order = lambda id, price, days=0: (id, "P", price, 2, START + timedelta(days=days), "SP", 1)
    paid = lambda id, amount, days=1, status=True: (id, "PIX", amount, status, START + timedelta(days=days), None)
    orders = [order("Abc", 5.0), order("xyz1", 5.0), order("late", 5.0, 3), order("done", 8.0), order(None, 9.0)]
    payments = [
        paid(" aBC", 10.0), paid("xyz", 10.0), paid("unknown", 10.0), paid("unknown", 10.0), paid("unknown", 10.0, 4),
        paid("unknown", 10.0, -1), paid("unknown", None), paid("done", 16.0), paid("other", 16.0), paid("other", 18.0), paid(None, 10.0),
    ]
    frames = spark.createDataFrame(orders + orders, ORDER_SCHEMA), spark.createDataFrame(payments, PAYMENT_SCHEMA)
    got = sorted(((r.id_pedido, r.matched_by, r.matched_id) for r in match_orphan_payments(*frames).collect()), key=repr)
    want = [
        (" aBC", "spelling", "Abc"), ("xyz", "typo", "xyz1"), ("unknown", "amount", "Abc"), ("unknown", "amount", "Abc"),
        ("unknown", "amount", "late"), ("unknown", None, None), ("unknown", None, None), ("other", None, None), ("other", None, None),
    ]
    assert got == sorted(want, key=repr)
    assert match_orphan_payments(frames[0].limit(0), frames[1].limit(0)).count() == 0
