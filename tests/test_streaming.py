"""Streaming jobs resume from their checkpoint without loss or duplicates."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from orderlens.plans import stream_queries
from orderlens.schemas import ORDER_SCHEMA, PAYMENT_SCHEMA
from orderlens.sources.tables import read_orders, read_payments
from orderlens.streaming import payments as payment_streams
from orderlens.streaming.core import STATE_STORE, file_stream, run_complete_table, run_to_files


def _stage(payments, folder, parts: int, part: int) -> None:
    """Writes one slice of the payment table into a landing folder, as a newly arrived file."""
    piece = payments.where(F.pmod(F.xxhash64(*payments.columns), F.lit(parts)) == part)
    piece.coalesce(1).write.mode("append").parquet(folder)


def test_alerts_survive_restart(spark, small_dir, tmp_path):
    payments, orders = read_payments(spark, small_dir), read_orders(spark, small_dir)
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part in range(2):
        _stage(payments, landing, 4, part)
    stream = payment_streams.declined_legitimate_alerts(file_stream(spark, landing, PAYMENT_SCHEMA), orders, 2025)
    run_to_files(stream, out, ckpt)
    first = spark.read.parquet(out).count()
    for part in range(2, 4):
        _stage(payments, landing, 4, part)
    stream = payment_streams.declined_legitimate_alerts(
        file_stream(spark, landing, PAYMENT_SCHEMA, max_files_per_trigger=1), orders, 2025
    )
    run_to_files(stream, out, ckpt)
    from orderlens.plans import queries as q

    expected = sorted(map(tuple, q.declined_legitimate_report(spark, small_dir).collect()), key=repr)
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    assert 0 < first < len(got)
    assert got == expected


def test_running_totals_complete_after_each_trigger(spark, small_dir, tmp_path):
    payments = read_payments(spark, small_dir)
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part in range(3):
        _stage(payments, landing, 3, part)
    stream = payment_streams.method_running_totals(
        file_stream(spark, landing, PAYMENT_SCHEMA, max_files_per_trigger=1)
    )
    run_complete_table(stream, out, ckpt)
    got = {(r.forma_pagamento, r.status): r.attempts for r in spark.read.parquet(out).collect()}
    expected = {
        (r.forma_pagamento, r.status): r.n
        for r in payments.groupBy("forma_pagamento", "status").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert got == expected


def test_dedup_never_re_emits_after_restart(spark, small_dir, tmp_path):
    payments = read_payments(spark, small_dir)
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    payments.write.parquet(landing)
    run_to_files(payment_streams.deduplicated_payments(file_stream(spark, landing, PAYMENT_SCHEMA)), out, ckpt)
    # The same rows delivered again in a new file.
    payments.write.mode("append").parquet(landing)
    run_to_files(payment_streams.deduplicated_payments(file_stream(spark, landing, PAYMENT_SCHEMA)), out, ckpt)
    assert spark.read.parquet(out).count() == payments.distinct().count()


def test_report_from_two_streams_matches_whatever_arrives_first(spark, small_dir, tmp_path):
    from orderlens.plans import queries as q
    from orderlens.schemas import ORDER_SCHEMA

    payments, orders = read_payments(spark, small_dir), read_orders(spark, small_dir)
    pay_in, ord_in = str(tmp_path / "pay"), str(tmp_path / "ord")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run() -> None:
        stream = payment_streams.report_from_streams(
            file_stream(spark, ord_in, ORDER_SCHEMA), file_stream(spark, pay_in, PAYMENT_SCHEMA), 2025
        )
        run_to_files(stream, out, ckpt)

    # Payments arrive first, orders only later; a restart comes between them.
    payments.write.parquet(pay_in)
    orders.limit(1).write.parquet(ord_in)
    run()
    orders.write.mode("append").parquet(ord_in)
    run()
    expected = q.declined_legitimate_report(spark, small_dir)
    dup = orders.limit(1)
    expected_rows = sorted(map(tuple, expected.collect()), key=repr)
    extra = payment_streams.report_from_streams(dup, payments, 2025)
    extra_rows = sorted(map(tuple, extra.collect()), key=repr)
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    # The first order row was delivered twice, so its pairs appear twice.
    assert sorted(expected_rows + extra_rows, key=repr) == got


def test_daily_counts_emit_closed_days_and_drop_late_rows(spark, tmp_path):
    from datetime import datetime, timezone

    def payment(day: int, hour: int = 12):
        when = datetime(2025, 7, day, hour, tzinfo=timezone.utc)
        return ("11111111-2222-3333-4444-555555555555", "PIX", 1.0, True, when, (False, 0.1))

    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def deliver(rows) -> None:
        spark.createDataFrame(rows, PAYMENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = payment_streams.daily_counts_with_watermark(file_stream(spark, landing, PAYMENT_SCHEMA), "1 day")
        run_to_files(stream, out, ckpt)

    # Made-up payments: days 1-3, then day 10 moves the watermark, then a late row for day 2.
    deliver([payment(1), payment(1, 20), payment(2), payment(3)])
    deliver([payment(10)])
    deliver([payment(2, 5), payment(11)])
    got = {(r.window_start.day, r.payments) for r in spark.read.parquet(out).collect()}
    # Days 1-3 close once day 10 arrives (watermark = day 9); the late day-2 row is dropped;
    # days 10 and 11 are still open.
    assert got == {(1, 2), (2, 1), (3, 1)}


def test_streaming_scores_equal_batch_scores(spark, small_dir, tmp_path):
    from orderlens.operators import models

    payments, orders = read_payments(spark, small_dir), read_orders(spark, small_dir)
    model = models.train_fraud_model(payments, orders)
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part in range(2):
        _stage(payments, landing, 2, part)
    stream = models.flag_payments(model, file_stream(spark, landing, PAYMENT_SCHEMA, max_files_per_trigger=1), orders)
    run_to_files(stream, out, ckpt)
    streamed = spark.read.parquet(out)
    batch = models.flag_payments(model, payments, orders)
    cols = ["id_pedido", "forma_pagamento", "valor_pagamento", "data_processamento", "probability", "flagged"]
    assert streamed.count() == payments.count()
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert streamed.where("probability < 0 OR probability > 1").count() == 0
    assert streamed.where("flagged <> (probability > 0.5)").count() == 0


def test_sessions_in_append_mode_with_a_watermark_are_final(spark, small_dir, tmp_path):
    payments = read_payments(spark, small_dir)
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    payments.write.parquet(landing)
    stream = payment_streams.retry_sessions(file_stream(spark, landing, PAYMENT_SCHEMA), 30, watermark="2 hours")
    run_to_files(stream, out, ckpt)
    emitted = spark.read.parquet(out)
    batch = payment_streams.retry_sessions(payments, 30)
    # Every emitted session is a final session of the whole table.
    assert emitted.count() > 0
    assert emitted.exceptAll(batch).count() == 0


@pytest.mark.parametrize("first_store", ["RocksDBStateStoreProvider", "HDFSBackedStateStoreProvider"])
def test_session_state_is_kept_on_disk_unless_the_stream_began_with_another_store(spark, small_dir, tmp_path, first_store):
    payments = read_payments(spark, small_dir)
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    if first_store.startswith("HDFS"):
        spark.conf.set(STATE_STORE, f"org.apache.spark.sql.execution.streaming.state.{first_store}")
    try:
        for part in range(2):
            _stage(payments, landing, 2, part)
            run_complete_table(payment_streams.retry_sessions(file_stream(spark, landing, PAYMENT_SCHEMA)), out, ckpt)
            assert first_store in (tmp_path / "ckpt" / "offsets" / str(part)).read_text()
            spark.conf.unset(STATE_STORE)
    finally:
        spark.conf.unset(STATE_STORE)
    got, expected = spark.read.parquet(out), payment_streams.retry_sessions(payments)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_an_attempt_after_exactly_the_gap_continues_the_session(spark):
    start = datetime(2025, 7, 1, 12, tzinfo=timezone.utc)
    times = [start, start + timedelta(minutes=30), start + timedelta(minutes=60, microseconds=1)]
    rows = [("a", "PIX", 1.0, False, t, None) for t in times]
    sessions = payment_streams.retry_sessions(spark.createDataFrame(rows, PAYMENT_SCHEMA), 30).orderBy("session_start").collect()
    assert [r.attempts for r in sessions] == [2, 1]
    assert (sessions[0].session_end - sessions[0].session_start) == timedelta(minutes=60)


def test_seven_days_are_as_long_across_a_clock_change(spark):
    created = datetime(2025, 3, 5, 12, tzinfo=timezone.utc)  # clocks in New York change on 9 March
    orders = spark.createDataFrame([("a", "P", 1.0, 1, created, "SP", 1)], ORDER_SCHEMA)
    times = [created + timedelta(days=7), created + timedelta(days=7, microseconds=1)]
    payments = spark.createDataFrame([("a", "PIX", 1.0, True, t, None) for t in times], PAYMENT_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert payment_streams.orders_payments_within(orders, payments, 7).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize(
    "query",
    [
        "stream_fraud_rate_sliding",
        "stream_landing_payments_ingest",
        "stream_method_running_totals",
        "stream_payment_counts_hourly",
        "stream_retry_sessions",
    ],
)
def test_a_table_stored_as_a_folder_of_files_is_streamed_whole(spark, small_dir, tmp_path, query):
    for name in ("pagamentos", "pagamentos_linhas"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    run = getattr(stream_queries, query)
    rows = [
        sorted(repr([round(v, 6) if isinstance(v, float) else v for v in row]) for row in run(spark, folder).collect())
        for folder in (small_dir, str(tmp_path))
    ]
    assert rows[0] and rows[0] == rows[1]
