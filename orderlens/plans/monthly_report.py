"""The report kept by creation month, where a load refreshes only the months it touches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import utc_month
from orderlens.operators.landing import valid_payments, validate_order_lines
from orderlens.operators.report import (
    REPORT_SORT_KEYS,
    filter_declined_legitimate,
    filter_order_year,
    join_orders_payments,
    project_report,
)
from orderlens.plans.landing_job import load_order_files, load_payment_files, order_table, payment_table, start_order_table
from orderlens.schemas import REPORT_COLUMNS
from orderlens.sinks.publish import path_exists, publish_parquet, publish_partitions
from orderlens.sinks.scratch import saved
from orderlens.sources.text import file_month


def monthly_report(orders: DataFrame, payments: DataFrame, year: int, months: list[str] | None = None) -> DataFrame:
    """The year's report with its creation month ``mes``, sorted by month and then in report order.

    The payment's time and amount are a hidden last key, which spreads the equal rows of a stuck checkout.
    """
    kept = filter_order_year(orders, year)
    if months is not None:
        kept = kept.where(utc_month("DATA_CRIACAO").isin(months))
    pays = filter_declined_legitimate(payments).withColumn("_spread", F.xxhash64("data_processamento", "valor_pagamento"))
    pairs = project_report(join_orders_payments(kept, pays), "_spread").withColumn("mes", utc_month("data_pedido"))
    ordered = pairs.orderBy("mes", *[F.col(k).asc_nulls_first() for k in REPORT_SORT_KEYS], "_spread")
    return ordered.select(*REPORT_COLUMNS, "mes")


def _months(orders: DataFrame, year: int) -> set[str]:
    """Creation months within ``year`` of ``orders``: twelve at most."""
    return {r.mes for r in filter_order_year(orders, year).select(utc_month("DATA_CRIACAO").alias("mes")).distinct().collect()}


def _note_months(spark: SparkSession, path: str, run: str, months: list[str | None]) -> None:
    spark.createDataFrame([(run, m) for m in months], "run string, mes string").coalesce(1).write.mode("append").parquet(path)


def _open_months(spark: SparkSession, path: str) -> dict[str, set[str]]:
    """Months noted by runs that never noted their end (a null month), per run."""
    noted: dict[str, set[str]] = {}
    if path_exists(spark, path):
        rows = spark.read.parquet(path)
        ended = rows.where("mes IS NULL").select("run")
        for run, month in rows.join(ended, "run", "left_anti").collect():
            noted.setdefault(run, set()).add(month)
    return noted


def load_month(
    spark: SparkSession,
    order_lines: DataFrame,
    payment_lines: DataFrame,
    states: DataFrame,
    base_orders: DataFrame,
    base_payments: DataFrame,
    tables: tuple[str, str],
    target: str,
    year: int,
) -> list[str]:
    """Loads delivered lines into the order and payment tables and refreshes the report months they touch.

    A corrected order touches the month it was in and the month it is in now; a
    payment touches the month of its order. These months are written down before
    anything is loaded and closed after the refresh: if a run stops in between, the
    next one refreshes them too, although the table no longer shows where an order
    was. Returns the refreshed months.
    """
    orders_path, payments_path = tables
    valid = F.col("reason").isNull()
    changed = saved(validate_order_lines(order_lines, states).where(valid).select("ID_PEDIDO", "DATA_CRIACAO"), "changed-orders")
    paid = valid_payments(payment_lines).select(F.col("id_pedido").alias("ID_PEDIDO"))
    named = order_table(spark, orders_path).join(changed.select("ID_PEDIDO").union(paid).distinct(), "ID_PEDIDO", "left_semi")
    notes, run = f"{orders_path}/report-months", uuid.uuid4().hex
    touched = _months(named, year) | _months(changed, year)
    if touched:
        _note_months(spark, notes, run, sorted(touched))
    load_order_files(spark, base_orders, order_lines, states, orders_path)
    load_payment_files(spark, base_payments, payment_lines, payments_path)
    unfinished = _open_months(spark, notes)
    months = sorted(set().union(*unfinished.values()))
    if months:
        report = monthly_report(order_table(spark, orders_path), payment_table(spark, payments_path), year, months)
        publish_partitions(report, target, "mes", months)
        for each in unfinished:
            _note_months(spark, notes, each, [None])
    return months


def build_monthly_report(
    spark: SparkSession,
    base_orders: DataFrame,
    base_payments: DataFrame,
    order_lines: DataFrame,
    payment_lines: DataFrame,
    states: DataFrame,
    tables: tuple[str, str],
    target: str,
    year: int,
) -> DataFrame:
    """Publishes the report of the base tables, then loads the delivered files month by month, oldest first."""
    publish_parquet(monthly_report(base_orders, base_payments, year), target, ["mes"])
    start_order_table(spark, base_orders, tables[0])
    month = file_month("arquivo").alias("month")
    for (loaded,) in sorted(order_lines.select(month).union(payment_lines.select(month)).distinct().collect()):
        of_month = file_month("arquivo") == loaded
        load_month(
            spark, order_lines.where(of_month), payment_lines.where(of_month), states, base_orders, base_payments, tables, target, year
        )
    schema = monthly_report(base_orders, base_payments, year).schema
    return spark.read.schema(schema).parquet(target).select(*REPORT_COLUMNS, "mes")
