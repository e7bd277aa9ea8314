"""The report job: raw files in, an audited Parquet report out.

``run_report_job`` reads raw order and payment files with fixed schemas,
builds the declined-but-legitimate report for a year, publishes it with a
staged swap, reads the published table back and audits it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import in_calendar_year
from orderlens.operators.changes import report_changes
from orderlens.operators.report import REPORT_SORT_KEYS, declined_legitimate_report, sort_report
from orderlens.sinks.publish import publish_parquet
from orderlens.sinks.scratch import saved
from orderlens.sources.text import ORDER_SEPARATOR, list_files, read_order_files, read_payment_files

log = logging.getLogger(__name__)

# Reference SQL (DuckDB): the audit of a correct 2025 report.
REPORT_AUDIT_SQL = """
WITH r AS (
  SELECT o.ID_PEDIDO AS id_pedido, o.DATA_CRIACAO AS data_pedido
  FROM pedidos o JOIN pagamentos p ON o.ID_PEDIDO = p.id_pedido
  WHERE o.DATA_CRIACAO >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND o.DATA_CRIACAO < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND NOT p.status AND NOT p.avaliacao_fraude.fraude)
SELECT count(*) AS row_count, CAST(5 AS INTEGER) AS column_count,
       'id_pedido,UF,forma_pagamento,valor_total,data_pedido' AS column_names,
       CAST(0 AS BIGINT) AS wrong_year_rows, CAST(0 AS BIGINT) AS sort_inversions,
       count(DISTINCT id_pedido) AS distinct_orders
FROM r
"""


def report_key(prefix: str = "") -> Column:
    """The report order as one comparable value (struct fields sort nulls first)."""
    return F.struct(*[F.col(f"{prefix}{k}") for k in REPORT_SORT_KEYS])


def audit_report(published: DataFrame, year: int) -> DataFrame:
    """One row of checks over a published report, as it was written.

    ``sort_inversions`` counts adjacent rows, in written order, where the
    later row sorts strictly before the earlier one. Written order is part
    file name, then row index inside the file. Neighbours are compared inside
    each file (a window per file, which one task wrote) and across file
    boundaries through one small row per file, so no step gathers the whole
    table in one task.
    """
    names = published.columns
    rows = published.select(
        *names,
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_idx"),
    )
    key = report_key()
    within = Window.partitionBy("_file").orderBy("_idx")
    inside = rows.select(key.alias("_k"), F.lag(key).over(within).alias("_prev")).where(
        F.col("_prev").isNotNull() & (F.col("_k") < F.col("_prev"))
    )
    per_file = rows.groupBy("_file").agg(
        F.min_by(key, F.col("_idx")).alias("_head"), F.max_by(key, F.col("_idx")).alias("_tail")
    )
    files = Window.orderBy("_file")
    across = per_file.select(F.col("_head"), F.lag("_tail").over(files).alias("_prev")).where(
        F.col("_prev").isNotNull() & (F.col("_head") < F.col("_prev"))
    )
    wrong_year = F.col("data_pedido").isNull() | ~F.coalesce(in_calendar_year("data_pedido", year), F.lit(False))
    facts = published.select(
        F.lit(1).alias("_row"), wrong_year.alias("_wrong"), "id_pedido", F.lit(0).alias("_inv")
    ).unionByName(
        inside.select(F.lit(0).alias("_row"), F.lit(False).alias("_wrong"),
                      F.lit(None).cast("string").alias("id_pedido"), F.lit(1).alias("_inv"))
    ).unionByName(
        across.select(F.lit(0).alias("_row"), F.lit(False).alias("_wrong"),
                      F.lit(None).cast("string").alias("id_pedido"), F.lit(1).alias("_inv"))
    )
    return facts.agg(
        F.coalesce(F.sum("_row"), F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(len(names)).cast("int").alias("column_count"),
        F.lit(",".join(names)).alias("column_names"),
        F.count_if("_wrong").alias("wrong_year_rows"),
        F.coalesce(F.sum("_inv"), F.lit(0)).cast("bigint").alias("sort_inversions"),
        F.countDistinct("id_pedido").alias("distinct_orders"),
    )


@dataclass
class ReportJobResult:
    report: DataFrame
    audit: Row


def publish_report(report: DataFrame, output_path: str, year: int) -> tuple[DataFrame, Row]:
    """Publishes a sorted report, reads it back and audits it."""
    publish_parquet(report, output_path)
    spark = report.sparkSession
    published = spark.read.parquet(output_path)
    audit = audit_report(published, year).first()
    log.info("published report %s: %s", output_path, audit.asDict())
    return published, audit


def publish_sorted(rows: DataFrame, output_path: str) -> None:
    """Publishes report rows in report order."""
    # Rows of one stuck checkout have equal sort keys; the hidden number spreads them over several tasks.
    spread = rows.withColumn("_spread", F.monotonically_increasing_id())
    publish_parquet(sort_report(spread, "_spread").drop("_spread"), output_path)


def replace_report(report: DataFrame, output_path: str) -> DataFrame:
    """Replaces the report published at ``output_path`` and returns what that changed in it.

    The changes are written down before the old report goes, so a failure loses neither.
    """
    rows = saved(report, "new-report")
    changes = saved(report_changes(report.sparkSession.read.parquet(output_path), rows), "report-changes")
    publish_sorted(rows, output_path)
    return changes


class MissingInput(RuntimeError):
    """Raised when an input folder holds no file to read."""


def run_report_job(
    spark: SparkSession,
    orders_path: str,
    payments_path: str,
    output_path: str,
    year: int = 2025,
    separator: str = ORDER_SEPARATOR,
    header: bool = True,
    order_files: str | None = None,
) -> ReportJobResult:
    """Raw order CSV and payment JSON Lines files to a published, audited Parquet report.

    ``order_files`` is a file-name pattern that keeps other order files unopened.
    A folder without matching files raises ``MissingInput`` and leaves the published
    report as it is.
    """
    for path, pattern in ((orders_path, order_files), (payments_path, None)):
        if list_files(spark, path, pattern).isEmpty():
            raise MissingInput(f"no files to read in {path}" + (f" named {pattern}" if pattern else ""))
    orders = read_order_files(spark, orders_path, separator, header, order_files)
    payments = read_payment_files(spark, payments_path)
    report = declined_legitimate_report(orders, payments, year)
    published, audit = publish_report(report, output_path, year)
    return ReportJobResult(report=published, audit=audit)
