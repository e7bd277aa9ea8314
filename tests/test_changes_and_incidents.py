"""Report changes and decline incidents on small made-up rows."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

from orderlens.operators.changes import report_changes
from orderlens.operators.incidents import decline_incidents
from orderlens.plans.report_job import replace_report
from orderlens.schemas import PAYMENT_SCHEMA, REPORT_SCHEMA

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def test_the_old_report_with_its_changes_is_the_new_one(spark, tmp_path):
    row = lambda id, uf="SP", total=1.0: (id, uf, "PIX", total, START)
    old = [row("same"), row("same"), row("fewer"), row("fewer"), row("gone"), row("moved"), row("null", None, None)]
    new = [row("same"), row("same"), row("fewer"), row("new"), row("new"), row("moved", "RJ"), row("null", None, None)]
    frames = [spark.createDataFrame(rows, REPORT_SCHEMA) for rows in (old, new)]
    target = str(tmp_path / "report")
    frames[0].write.parquet(target)
    changes = replace_report(frames[1], target).collect()
    assert {(r.id_pedido, r.UF, r.rows_before, r.rows_after, r.order_change) for r in changes} == {
        ("fewer", "SP", 2, 1, "changed"), ("gone", "SP", 1, 0, "gone"), ("new", "SP", 0, 2, "new"),
        ("moved", "SP", 1, 0, "changed"), ("moved", "RJ", 0, 1, "changed"),
    }
    counts = Counter(tuple(r) for r in frames[0].collect())
    for r in changes:
        counts[tuple(r)[:5]] += r.rows_after - r.rows_before
    published = spark.read.parquet(target)
    assert +counts == Counter(tuple(r) for r in published.collect()) == Counter(tuple(r) for r in frames[1].collect())
    assert report_changes(published, frames[1]).isEmpty()


def test_an_outage_is_one_incident_and_later_payments_leave_it_alone(spark):
    # 40 quiet hours with one decline in ten; hours 40, 41 and 43 decline all.
    rows = []
    for hour in range(45):
        for k in range(10):
            approved = k > 0 and hour not in (40, 41, 43)
            at = START + timedelta(hours=hour, minutes=k)
            rows.append((f"{hour}-{k}", " pix", 1.0, approved, at, (False, 0.1)))
    rows += [("0-0", "PIX", 1.0, True, START, (False, 0.1)), ("x", "PIX", 1.0, False, START, (True, 0.9)), ("y", None, 1.0, False, START, (False, 0.1))]
    everything = decline_incidents(spark.createDataFrame(rows * 2, PAYMENT_SCHEMA)).orderBy("hora").collect()
    hour = lambda time: None if time is None else (time - START.replace(tzinfo=None)) // timedelta(hours=1)
    assert [(hour(r.hora), hour(r.incident_start)) for r in everything if r.alarm] == [(40, 40), (41, 40), (43, 43)]
    assert (everything[0].orders, everything[0].declined_orders, everything[0].usual_rate, everything[0].alarm) == (10, 0, None, False)
    assert everything[1].usual_rate == 1 / 12
    early = [r for r in rows if r[4] < START + timedelta(hours=42)]
    assert decline_incidents(spark.createDataFrame(early, PAYMENT_SCHEMA)).orderBy("hora").collect() == everything[:42]
