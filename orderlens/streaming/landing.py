"""Streaming ingestion of delivered landing lines.

Lines arrive as a stream of (arquivo, linha, texto) rows, each file whole.
Every micro-batch is validated; its writes are keyed by the micro-batch id,
so when a stopped stream restarts and replays its last uncommitted batch, the
replay overwrites that batch's output instead of adding it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.landing import PAYMENTS_LANDING_VALIDATE_SQL, validate_order_lines, validate_payment_lines
from orderlens.plans.landing_job import add_order_run, order_table, start_order_table
from orderlens.schemas import PAYMENT_COLUMNS
from orderlens.streaming.core import run_batches

_QUARANTINE_COLUMNS = ["arquivo", "linha", "texto", "reason"]


# Reference SQL (DuckDB): the clean payment table once every delivered file was ingested.
INGESTED_PAYMENTS_SQL = f"""
SELECT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento, avaliacao_fraude
FROM ({PAYMENTS_LANDING_VALIDATE_SQL}) WHERE reason IS NULL
"""


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch")
        .parquet(path)
    )


def ingest_payment_lines(lines: DataFrame, table_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Validates arriving payment lines into a clean payment table and a quarantine table.

    Valid rows (six payment columns plus their source file) go to
    ``table_path``; failing rows with their raw text and reason go to
    ``quarantine_path``. Both are partitioned by micro-batch id.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = validate_payment_lines(batch).persist()
        try:
            _write_batch_partition(
                validated.where(F.col("reason").isNull()).select(*PAYMENT_COLUMNS, "arquivo"), table_path, batch_id
            )
            _write_batch_partition(
                validated.where(F.col("reason").isNotNull()).select(*_QUARANTINE_COLUMNS), quarantine_path, batch_id
            )
        finally:
            validated.unpersist()

    run_batches(lines, handle, checkpoint)


def ingested_payments(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean payment table written by ``ingest_payment_lines`` (six columns)."""
    return spark.read.parquet(table_path).select(*PAYMENT_COLUMNS)


def upsert_order_lines(
    lines: DataFrame,
    base_orders: DataFrame,
    states: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
) -> None:
    """Merges arriving order lines into the order table, one run per micro-batch.

    The table starts as ``base_orders`` and is read as its snapshot merged
    with the latest version of every changed id (see
    ``orderlens.plans.landing_job``). Each micro-batch publishes only its own
    changes, under a folder named by the batch id, so a replayed batch
    republishes the same folder; versions carry their rank (file month, file,
    line), so arrival order does not matter. Invalid lines go to quarantine.
    """
    spark = lines.sparkSession
    start_order_table(spark, base_orders, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = validate_order_lines(batch, states).persist()
        try:
            files = validated.select("arquivo").distinct()
            add_order_run(
                spark, table_path, validated.where(F.col("reason").isNull()), files, f"run-batch-{batch_id:012d}"
            )
            _write_batch_partition(
                validated.where(F.col("reason").isNotNull()).select(*_QUARANTINE_COLUMNS), quarantine_path, batch_id
            )
        finally:
            validated.unpersist()

    run_batches(lines, handle, checkpoint)


def upserted_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The order table written by ``upsert_order_lines`` (seven columns)."""
    return order_table(spark, table_path)
