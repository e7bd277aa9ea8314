"""Named streaming queries over a folder of stored tables.

Each function treats a stored table (``pagamentos.parquet``,
``pedidos.parquet`` or a delivered-line table) as a file stream source,
runs the streaming job until it has caught up, with its checkpoint and sink
under the session's checkpoint folder, and returns the sink's content.
Pointing the same jobs at a landing folder that keeps receiving files turns
them into continuous jobs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.operators import models
from orderlens.schemas import LINE_SCHEMA, ORDER_SCHEMA, PAYMENT_SCHEMA
from orderlens.session import new_work_dir
from orderlens.sinks.publish import is_folder
from orderlens.sources.tables import read_orders, read_payments, read_states, table_path
from orderlens.streaming import landing as landing_streams
from orderlens.streaming import payments as payment_streams
from orderlens.streaming.core import file_stream, run_complete_table, run_to_files


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: StructType) -> DataFrame:
    """A stored table as a stream, whether it is a folder of Parquet files or a single one.

    A file stream watches folders, so a single file is picked by its name from the folder it lies in.
    """
    path = table_path(base_dir, name)
    if is_folder(spark, path):
        return file_stream(spark, path, schema)
    return file_stream(spark, base_dir, schema, f"{name}.parquet")


def payments_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_stream(spark, base_dir, "pagamentos", PAYMENT_SCHEMA)


def orders_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_stream(spark, base_dir, "pedidos", ORDER_SCHEMA)


def _lines_stream(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return table_stream(spark, base_dir, table, LINE_SCHEMA)


def _to_files(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    work = new_work_dir(spark, purpose)
    run_to_files(stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{work}/out")


def _to_table(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    work = new_work_dir(spark, purpose)
    run_complete_table(stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_declined_legitimate_alerts(spark: SparkSession, base_dir: str, year: int = 2025) -> DataFrame:
    """Arriving payments against the static order table, appended as report rows."""
    stream = payment_streams.declined_legitimate_alerts(payments_stream(spark, base_dir), read_orders(spark, base_dir), year)
    return _to_files(spark, stream, "stream-alerts")


def stream_report_both_streams(spark: SparkSession, base_dir: str, year: int = 2025) -> DataFrame:
    """The report from an order stream and a payment stream, with no time bound on matching."""
    stream = payment_streams.report_from_streams(orders_stream(spark, base_dir), payments_stream(spark, base_dir), year)
    return _to_files(spark, stream, "stream-report")


def stream_payment_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts per processing hour and status, kept complete after each trigger."""
    stream = payment_streams.hourly_payment_counts(payments_stream(spark, base_dir))
    return _to_table(spark, stream, "stream-hourly")


def stream_dedup_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct payment row emitted once."""
    stream = payment_streams.deduplicated_payments(payments_stream(spark, base_dir))
    return _to_files(spark, stream, "stream-dedup")


def stream_orders_payments_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and payments matched when the payment comes within seven days after the order."""
    stream = payment_streams.orders_payments_within(orders_stream(spark, base_dir), payments_stream(spark, base_dir), 7)
    return _to_files(spark, stream, "stream-interval")


def stream_retry_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retry sessions per order id, separated by 30 idle minutes."""
    stream = payment_streams.retry_sessions(payments_stream(spark, base_dir))
    return _to_table(spark, stream, "stream-sessions")


def stream_fraud_rate_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate per method over 24-hour windows sliding every 6 hours."""
    stream = payment_streams.sliding_fraud_rate(payments_stream(spark, base_dir))
    return _to_table(spark, stream, "stream-fraud-rate")


def stream_method_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running attempts and amounts per method and status."""
    stream = payment_streams.method_running_totals(payments_stream(spark, base_dir))
    return _to_table(spark, stream, "stream-totals")


def stream_watermark_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily payment counts with a one-day watermark; days are emitted once closed, so the newest ones are missing."""
    stream = payment_streams.daily_counts_with_watermark(payments_stream(spark, base_dir), "1 day")
    return _to_files(spark, stream, "stream-daily")


def stream_landing_payments_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered payment lines ingested as a stream into a clean table (and a quarantine)."""
    work = new_work_dir(spark, "stream-ingest")
    lines = _lines_stream(spark, base_dir, "pagamentos_linhas")
    landing_streams.ingest_payment_lines(lines, f"{work}/pagamentos", f"{work}/quarentena", f"{work}/checkpoint")
    return landing_streams.ingested_payments(spark, f"{work}/pagamentos")


def stream_orders_landing_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered order lines merged into the order table as a stream."""
    work = new_work_dir(spark, "stream-upsert")
    lines = _lines_stream(spark, base_dir, "pedidos_linhas")
    landing_streams.upsert_order_lines(
        lines,
        read_orders(spark, base_dir),
        read_states(spark, base_dir),
        f"{work}/pedidos",
        f"{work}/quarentena",
        f"{work}/checkpoint",
    )
    return landing_streams.upserted_orders(spark, f"{work}/pedidos")


def stream_fraud_scoring(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Trains and saves the fraud model, then scores arriving payments and flags likely fraud."""
    work = new_work_dir(spark, "stream-fraud-scoring")
    orders = read_orders(spark, base_dir)
    models.train_fraud_model(read_payments(spark, base_dir), orders).write().save(f"{work}/model")
    model = PipelineModel.load(f"{work}/model")
    stream = models.flag_payments(model, payments_stream(spark, base_dir), orders, threshold)
    run_to_files(stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{work}/out")
