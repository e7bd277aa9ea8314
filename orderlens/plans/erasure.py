"""Erasing customers and their orders from the stored tables, the delivered lines and the published report."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import is_uuid, normalized_key
from orderlens.operators.joins import join_unique_key
from orderlens.plans.report_job import publish_sorted
from orderlens.sinks.publish import publish_table_set
from orderlens.sinks.scratch import saved
from orderlens.sources.tables import read_table
from orderlens.sources.text import parse_order_lines

#: Matches without consuming text, so that ids which overlap are all found.
ANY_ORDER_ID = "(?=([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}))"

#: The column of each table in which an order id may stand.
ID_COLUMNS = {"pedidos": "ID_PEDIDO", "pagamentos": "id_pedido", "pedidos_linhas": "texto", "pagamentos_linhas": "texto"}


def order_rows(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Id, customer and creation time of all orders, stored or delivered, first lines of files included.

    ``texto`` is the line that an order was delivered in, null for a stored one.
    """
    columns = ["ID_PEDIDO", "ID_CLIENTE", "DATA_CRIACAO"]
    delivered = parse_order_lines(order_lines, ("texto",), header=False).select(*columns, "texto")
    return orders.select(*columns).unionByName(delivered, allowMissingColumns=True)


def inactive_customers(rows: DataFrame, since: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """``ID_CLIENTE`` of all customers whose last order was created before ``since``."""
    last = rows.dropna(subset=["ID_CLIENTE"]).groupBy("ID_CLIENTE").agg(F.max("DATA_CRIACAO").alias("_last"))
    return last.where(F.col("_last") < F.lit(since)).select("ID_CLIENTE")


def _order_ids(text: str) -> Column:
    return F.regexp_extract_all(F.lower(F.col(text)), F.lit(ANY_ORDER_ID), F.lit(1))


def texts_with_orders(rows: DataFrame, text: str, ids: DataFrame) -> DataFrame:
    """The different values of column ``text``, as ``_text``, that contain one of the order ids ``_id`` in any letter case."""
    held = rows.select(F.col(text).alias("_text"), F.explode(_order_ids(text)).alias("_held"))
    return join_unique_key(held, "_held", ids, "_id").select("_text").distinct()


def erase_customers(tables: dict[str, DataFrame], customers: DataFrame, target: str, report_path: str) -> DataFrame:
    """Writes ``tables`` to the folder ``target`` without the given customers and their orders, and counts what went.

    ``tables`` holds orders, payments and the delivered lines of both under their stored names; ``target``
    must be another folder than theirs. Every row or line that contains an order id of these customers goes,
    even a broken line; all others stay as they are, copies included. The report at ``report_path`` loses the
    same orders. It is replaced first, so a run that failed can be repeated. The tables read, the
    replaced report kept beside the new one and the session's work folder still name these orders: remove them
    once the result is checked.

    Returns ``table_name``, ``rows_before`` and ``rows_removed``, one row per table.
    """
    orders, lines = tables["pedidos"], tables["pedidos_linhas"]
    spark = orders.sparkSession
    erased = saved(customers.select(F.col("ID_CLIENTE").alias("_customer")).dropna().distinct(), "erased-customers")
    theirs = join_unique_key(order_rows(orders, lines), "ID_CLIENTE", erased, "_customer").select("ID_PEDIDO", "texto")
    theirs = saved(theirs.distinct(), "erased-order-rows")
    ids = theirs.select(normalized_key("ID_PEDIDO").alias("_id")).where(is_uuid("_id")).distinct()
    ids = saved(ids, "erased-order-ids")

    kept = {}
    for name, column in ID_COLUMNS.items():
        gone = texts_with_orders(tables[name], column, ids)
        if name == "pedidos_linhas":
            gone = gone.union(theirs.select("texto").dropna()).distinct()
        kept[name] = join_unique_key(tables[name], column, saved(gone, "erased-texts"), "_text", "left_anti")
    kept["pedidos"] = join_unique_key(kept["pedidos"], "ID_CLIENTE", erased, "_customer", "left_anti")

    report = spark.read.parquet(report_path)
    # An id that is no UUID may also be another customer's; then its rows stay.
    others = join_unique_key(orders, "ID_CLIENTE", erased, "_customer", "left_anti").select("ID_PEDIDO")
    only_theirs = theirs.select("ID_PEDIDO").dropna().distinct().join(others, "ID_PEDIDO", "left_anti")
    gone = texts_with_orders(report, "id_pedido", ids).union(only_theirs).distinct()
    publish_sorted(join_unique_key(report, "id_pedido", saved(gone, "erased-report-ids"), "_text", "left_anti"), report_path)

    publish_table_set(spark, {f"{name}.parquet": (rows, None) for name, rows in kept.items()}, target)
    counts = None
    for name, rows in tables.items():
        both = rows.select(F.lit(True).alias("_before")).union(read_table(spark, target, name).select(F.lit(False)))
        removed = F.count_if(F.col("_before")) - F.count_if(~F.col("_before"))
        count = both.agg(F.lit(name).alias("table_name"), F.count_if(F.col("_before")).alias("rows_before"), removed.alias("rows_removed"))
        counts = count if counts is None else counts.union(count)
    return counts
