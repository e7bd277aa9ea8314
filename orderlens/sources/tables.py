"""Stored tables, read by name from a folder of ``<name>.parquet`` datasets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads ``<base_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(table_path(base_dir, name))


def read_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order table (``pedidos``), columns in schema order."""
    return read_table(spark, base_dir, "pedidos").select(*ORDER_COLUMNS)


def read_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payment-attempt table (``pagamentos``), columns in schema order."""
    return read_table(spark, base_dir, "pagamentos").select(*PAYMENT_COLUMNS)


def read_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 27-row state reference (``estados``: ``uf``, ``regiao``)."""
    return read_table(spark, base_dir, "estados").select("uf", "regiao")


def read_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of delivered order files (``arquivo``, ``linha``, ``texto``)."""
    return read_table(spark, base_dir, "pedidos_linhas").select("arquivo", "linha", "texto")


def read_payment_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of delivered payment files (``arquivo``, ``linha``, ``texto``)."""
    return read_table(spark, base_dir, "pagamentos_linhas").select("arquivo", "linha", "texto")
