"""Repair of quarantined order lines whose only fault is how a value is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.landing import ORDERS_LANDING_VALIDATE_SQL, validate_order_lines
from orderlens.schemas import ORDER_COLUMNS

#: Notations that have one meaning only: position of the field, pattern, replacement.
NOTATIONS = [
    (2, r"^([0-9]+),([0-9]+)$", "$1.$2"),
    (3, r"^([0-9]+)\.0+$", "$1"),
    (4, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1T00:00:00"),
]

_REPAIRED_LINES_SQL = f"""
(SELECT arquivo, linha, array_to_string([f[1], f[2], regexp_replace(f[3], '^([0-9]+),([0-9]+)$', '\\1.\\2'),
        regexp_replace(f[4], '^([0-9]+)\\.0+$', '\\1'),
        regexp_replace(f[5], '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}})$', '\\3-\\2-\\1T00:00:00'), f[6], f[7]], ';') AS texto
 FROM (SELECT arquivo, linha, string_split(texto, ';') AS f FROM ({ORDERS_LANDING_VALIDATE_SQL}) WHERE reason IS NOT NULL))
"""

# Reference SQL (DuckDB): quarantined lines rewritten, then validated by the same statement.
ORDERS_QUARANTINE_REPAIR_SQL = f"""
WITH q AS (SELECT DISTINCT arquivo, linha, reason AS first_reason FROM ({ORDERS_LANDING_VALIDATE_SQL}) WHERE reason IS NOT NULL)
SELECT arquivo, linha, first_reason, {", ".join(ORDER_COLUMNS)}, reason
FROM ({ORDERS_LANDING_VALIDATE_SQL.replace("pedidos_linhas", _REPAIRED_LINES_SQL)}) JOIN q USING (arquivo, linha)
"""


def repaired_line(text: str) -> Column:
    """The order line with at most seven fields and with the notations above rewritten; all else stays as it is."""
    fields = F.split(F.col(text), ";", -1)
    parts = [F.get(fields, F.lit(i)) for i in range(len(ORDER_COLUMNS))]
    for at, pattern, replacement in NOTATIONS:
        parts[at] = F.regexp_replace(parts[at], pattern, replacement)
    return F.array_join(F.array(*parts), ";")  # fields that a short line lacks are null and left out


def repair_order_lines(quarantined: DataFrame, states: DataFrame) -> DataFrame:
    """Quarantined lines after repair and a second validation by the same rules.

    Columns: ``arquivo``, ``linha``, ``first_reason``, the order columns as parsed after the repair,
    ``texto`` as delivered, and ``reason``: the first rule still broken, null where the order is recovered.
    A line is recovered only if all its faults are repaired; copies of a line are repaired each on its own.
    """
    lines = quarantined.select(
        "arquivo", "linha", repaired_line("texto").alias("texto"), F.col("texto").alias("_delivered"), F.col("reason").alias("first_reason")
    )
    checked = validate_order_lines(lines, states, keep=("first_reason", "_delivered"))
    return checked.select("arquivo", "linha", "first_reason", *ORDER_COLUMNS, F.col("_delivered").alias("texto"), "reason")
