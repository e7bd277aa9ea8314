"""The monthly close: each month the report is issued anew from all files delivered so far.

A month without order files or without payment files is refused, and the last report stays. Its
files still count in the months after it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.landing import PARSED_ORDER_LINES_SQL, PARSED_PAYMENT_LINES_SQL
from orderlens.operators.report import (
    filter_declined_legitimate,
    filter_order_year,
    join_orders_payments,
    project_report,
    report_preview,
    sort_report,
)
from orderlens.schemas import REPORT_COLUMNS
from orderlens.sinks.publish import path_exists, publish_parquet, restore_interrupted
from orderlens.sinks.scratch import saved
from orderlens.sources.text import ORDER_SEPARATOR, parse_order_lines, parse_payment_lines

log = logging.getLogger(__name__)

#: Names of the delivered files, in any folder; the group is the month.
ORDER_FILES = r"(?:^|/)pedidos-([0-9]{4}-[0-9]{2})\.csv\.gz$"
PAYMENT_FILES = r"(?:^|/)pagamentos-([0-9]{4}-[0-9]{2})\.json\.gz$"

# Reference SQL (DuckDB): a month's run shows the rows of all months up to the last one that was published.
REPORT_MONTHLY_CLOSE_SQL = f"""
WITH o AS (SELECT *, regexp_extract(arquivo, '{ORDER_FILES}', 1) AS m FROM ({PARSED_ORDER_LINES_SQL})),
p AS (SELECT *, regexp_extract(arquivo, '{PAYMENT_FILES}', 1) AS m FROM ({PARSED_PAYMENT_LINES_SQL})),
r AS (SELECT greatest(o.m, p.m) AS m, o.ID_PEDIDO AS id FROM o JOIN p ON o.ID_PEDIDO = p.id_pedido
      WHERE o.m <> '' AND p.m <> '' AND NOT p.status AND NOT p.avaliacao_fraude.fraude
        AND o.DATA_CRIACAO >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND o.DATA_CRIACAO < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
f AS (SELECT DISTINCT regexp_extract(arquivo, '{ORDER_FILES}', 1) AS mes, arquivo, 1 AS o, 0 AS p FROM pedidos_linhas
      UNION ALL SELECT DISTINCT regexp_extract(arquivo, '{PAYMENT_FILES}', 1), arquivo, 0, 1 FROM pagamentos_linhas),
c AS (SELECT mes, CAST(sum(o) AS BIGINT) AS order_files, CAST(sum(p) AS BIGINT) AS payment_files FROM f WHERE mes <> '' GROUP BY mes),
l AS (SELECT *, order_files > 0 AND payment_files > 0 AS published FROM c),
s AS (SELECT *, max(CASE WHEN published THEN mes END) OVER (ORDER BY mes) AS shown FROM l)
SELECT s.mes, order_files, payment_files, published, count(r.m) AS report_rows, count(DISTINCT r.id) AS report_orders
FROM s LEFT JOIN r ON r.m <= s.shown GROUP BY ALL
"""


def _of_month(lines: DataFrame, names: str, month: str) -> DataFrame:
    """The lines of files with such a name, with the month that it carries."""
    return lines.withColumn(month, F.regexp_extract("arquivo", names, 1)).where(F.col(month) != "")


def files_by_month(order_lines: DataFrame, payment_lines: DataFrame, order_files: str = ORDER_FILES, payment_files: str = PAYMENT_FILES) -> DataFrame:
    """Per month that a file name carries: its ``order_files`` and ``payment_files``. Files with only a header count."""
    orders = _of_month(order_lines, order_files, "mes").select("mes", "arquivo", F.lit(1).alias("o"), F.lit(0).alias("p"))
    payments = _of_month(payment_lines, payment_files, "mes").select("mes", "arquivo", F.lit(0).alias("o"), F.lit(1).alias("p"))
    files = orders.distinct().unionByName(payments.distinct())
    return files.groupBy("mes").agg(F.sum("o").alias("order_files"), F.sum("p").alias("payment_files"))


def report_rows_by_month(
    order_lines: DataFrame,
    payment_lines: DataFrame,
    year: int = 2025,
    separator: str = ORDER_SEPARATOR,
    header: bool = True,
    order_files: str = ORDER_FILES,
    payment_files: str = PAYMENT_FILES,
) -> DataFrame:
    """The report's rows over all files, each with ``mes``: the month that delivered the later of its two halves.

    The report of a month is the rows up to that month, so many months are closed with one parse and one join.
    """
    orders = parse_order_lines(_of_month(order_lines, order_files, "_ordered"), ("_ordered",), separator, header)
    payments = parse_payment_lines(_of_month(payment_lines, payment_files, "_paid"), ("_paid",))
    declined = filter_declined_legitimate(payments).select(
        "id_pedido", "forma_pagamento", "_paid", F.xxhash64("data_processamento", "valor_pagamento").alias("_spread")
    )
    pairs = join_orders_payments(filter_order_year(orders, year), declined)
    return project_report(pairs, F.greatest("_ordered", "_paid").alias("mes"), "_spread")


def close_month(rows: DataFrame, month: str, order_files: int, payment_files: int, target: str, preview: int = 20) -> bool:
    """Publishes the report of ``month`` to ``target`` and shows its first rows; false if the month lacks files.

    ``rows`` are those of ``report_rows_by_month``. The last report is replaced only once the new one is complete.
    """
    if not order_files or not payment_files:
        log.warning("%s is not closed: %d order files, %d payment files", month, order_files, payment_files)
        return False
    report = sort_report(rows.where(F.col("mes") <= month), "_spread").select(*REPORT_COLUMNS)
    publish_parquet(report, target)
    if preview:
        report_preview(rows.sparkSession.read.parquet(target), preview).show(preview, truncate=False)
    return True


def close_months(order_lines: DataFrame, payment_lines: DataFrame, target: str, year: int = 2025, preview: int = 20, **files: str) -> DataFrame:
    """Closes every month that a file names, oldest first; one row per month with what ``target`` held after it.

    Columns: ``mes``, ``order_files``, ``payment_files``, ``published``, ``report_rows`` and ``report_orders``.
    ``files`` may give ``order_files`` and ``payment_files``, the patterns of the file names.
    """
    spark = order_lines.sparkSession
    rows = saved(report_rows_by_month(order_lines, payment_lines, year, **files), "report-rows")
    runs = []
    for month in files_by_month(order_lines, payment_lines, **files).orderBy("mes").collect():
        published = close_month(rows, *month, target, preview)
        held = (0, 0)
        restore_interrupted(spark, target)
        if path_exists(spark, target):
            held = spark.read.parquet(target).agg(F.count("*"), F.count_distinct("id_pedido")).first()
        runs.append((*month, published, *held))
    schema = "mes string, order_files bigint, payment_files bigint, published boolean, report_rows bigint, report_orders bigint"
    return spark.createDataFrame(runs, schema)
