"""The declined-but-legitimate order report and the operators it is built from.

The report answers: which orders created in a given year had a payment that
was declined although the fraud check judged it legitimate? One row per
(order row, qualifying payment row) pair, so repeated rows on either side
repeat output rows; nothing is deduplicated.

Plan shape: both filters sit directly on their scans (the year is a pushed
range on ``DATA_CRIACAO``, the flags are pushed on ``status`` and the nested
``avaliacao_fraude.fraude``), then one equi-join with no strategy hint so
adaptive execution can pick broadcast or sort-merge and split skewed keys,
then a projection and one global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import (
    cleaned_code,
    cleaned_method,
    declined_legitimate,
    in_calendar_year,
    normalized_key,
    order_total,
)

REPORT_SORT_KEYS = ["UF", "forma_pagamento", "data_pedido"]

# Reference SQL (DuckDB) for the report of 2025 over the stored tables.
DECLINED_LEGITIMATE_REPORT_SQL = """
SELECT o.ID_PEDIDO AS id_pedido, o.UF, p.forma_pagamento,
       o.VALOR_UNITARIO * o.QUANTIDADE AS valor_total, o.DATA_CRIACAO AS data_pedido
FROM pedidos o
JOIN pagamentos p ON o.ID_PEDIDO = p.id_pedido
WHERE o.DATA_CRIACAO >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND o.DATA_CRIACAO < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND NOT p.status AND NOT p.avaliacao_fraude.fraude
ORDER BY UF NULLS FIRST, forma_pagamento NULLS FIRST, data_pedido NULLS FIRST
"""

# Reference SQL (DuckDB): the orders of 2025, as stored.
ORDERS_OF_YEAR_SQL = """
SELECT * FROM pedidos
WHERE DATA_CRIACAO >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND DATA_CRIACAO < TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

# Reference SQL (DuckDB): declined payments judged legitimate, as stored.
DECLINED_LEGITIMATE_PAYMENTS_SQL = """
SELECT * FROM pagamentos WHERE NOT status AND NOT avaliacao_fraude.fraude
"""

# Reference SQL (DuckDB): every order row with every payment row of its id.
ORDERS_WITH_PAYMENTS_SQL = """
SELECT o.*, p.forma_pagamento, p.valor_pagamento, p.status, p.data_processamento, p.avaliacao_fraude
FROM pedidos o JOIN pagamentos p ON o.ID_PEDIDO = p.id_pedido
"""

# Reference SQL (DuckDB): the first twenty report rows under the full tie-break.
REPORT_PREVIEW_SQL = f"""
SELECT * FROM ({DECLINED_LEGITIMATE_REPORT_SQL}) r
ORDER BY UF NULLS FIRST, forma_pagamento NULLS FIRST, data_pedido NULLS FIRST,
         id_pedido NULLS FIRST, valor_total NULLS FIRST
LIMIT 20
"""

# Reference SQL (DuckDB): the 2025 report with ids matched after trimming and lower-casing.
REPORT_WITH_NORMALIZED_KEYS_SQL = """
SELECT lower(trim(o.ID_PEDIDO)) AS id_pedido,
       CASE WHEN upper(trim(o.UF)) <> '' THEN upper(trim(o.UF)) END AS UF,
       CASE WHEN upper(trim(strip_accents(p.forma_pagamento))) <> ''
            THEN upper(trim(strip_accents(p.forma_pagamento))) END AS forma_pagamento,
       o.VALOR_UNITARIO * o.QUANTIDADE AS valor_total, o.DATA_CRIACAO AS data_pedido
FROM pedidos o
JOIN pagamentos p ON lower(trim(o.ID_PEDIDO)) = lower(trim(p.id_pedido))
WHERE o.DATA_CRIACAO >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND o.DATA_CRIACAO < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND NOT p.status AND NOT p.avaliacao_fraude.fraude
ORDER BY UF NULLS FIRST, forma_pagamento NULLS FIRST, data_pedido NULLS FIRST
"""


def filter_declined_legitimate(payments: DataFrame) -> DataFrame:
    """Payments declined (``status`` false) whose fraud verdict is legitimate.

    A null status, verdict or fraud record drops the row; the score is ignored.
    """
    return payments.where(declined_legitimate("status", "avaliacao_fraude.fraude"))


def filter_order_year(orders: DataFrame, year: int = 2025, column: str = "DATA_CRIACAO") -> DataFrame:
    """Orders created in calendar ``year`` (UTC); a null creation time drops the row."""
    return orders.where(in_calendar_year(column, year))


def join_orders_payments(
    orders: DataFrame,
    payments: DataFrame,
    order_key: str = "ID_PEDIDO",
    payment_key: str = "id_pedido",
) -> DataFrame:
    """Inner equi-join on the exact key; the payment side's key is dropped.

    Keys match exactly (no trimming or case folding), so null and unmatched
    keys vanish. The two key names differ only in case, so the payment key is
    dropped through its ``Column`` rather than its name.
    """
    joined = orders.join(payments, orders[order_key] == payments[payment_key], "inner")
    return joined.drop(payments[payment_key])


def project_report(joined: DataFrame, *extra: str) -> DataFrame:
    """The five report columns: key, state, method, order total, creation time.

    ``extra`` columns are carried after them unchanged.
    """
    return joined.select(
        F.col("ID_PEDIDO").alias("id_pedido"),
        F.col("UF"),
        F.col("forma_pagamento"),
        order_total("VALOR_UNITARIO", "QUANTIDADE").alias("valor_total"),
        F.col("DATA_CRIACAO").alias("data_pedido"),
        *extra,
    )


def sort_report(report: DataFrame, *tiebreakers: str) -> DataFrame:
    """Ascending by state, method and creation time, nulls first, binary strings."""
    keys = [F.col(k).asc_nulls_first() for k in (*REPORT_SORT_KEYS, *tiebreakers)]
    return report.orderBy(*keys)


def declined_legitimate_report(orders: DataFrame, payments: DataFrame, year: int = 2025) -> DataFrame:
    """The sorted report of ``year``: one row per qualifying order-payment pair.

    Ties in the sort keys may come in any order. One stuck checkout can hold a
    large share of the report with identical sort keys, and a range exchange
    cannot split equal keys across tasks; a hidden hash of the payment's
    attempt time is therefore appended as the last sort key, spreading such
    ties over many tasks without changing the required order.
    """
    pays = filter_declined_legitimate(payments).select(
        "id_pedido",
        "forma_pagamento",
        F.xxhash64("data_processamento", "valor_pagamento").alias("_spread"),
    )
    orders_of_year = filter_order_year(orders, year).select(
        "ID_PEDIDO", "UF", "VALOR_UNITARIO", "QUANTIDADE", "DATA_CRIACAO"
    )
    joined = join_orders_payments(orders_of_year, pays)
    report = project_report(joined, "_spread")
    return sort_report(report, "_spread").drop("_spread")


def report_preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` report rows under a total order (a repeatable top-k).

    Ties are broken by ``id_pedido`` then ``valor_total``; Spark plans this as
    a ``TakeOrderedAndProject``, keeping only ``n`` rows per task.
    """
    return sort_report(report, "id_pedido", "valor_total").limit(n)


def orders_with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order row paired with every payment row of the exact same id."""
    return join_orders_payments(orders, payments)


def report_with_normalized_keys(orders: DataFrame, payments: DataFrame, year: int = 2025) -> DataFrame:
    """The report with ids matched regardless of case and outer spaces, and text cleaned.

    Ids are compared (and output) trimmed and lower-cased; the state is
    trimmed and upper-cased; the method is also stripped of accents. Empty
    cleaned values become null. Filters, totals, duplicates and the sort are
    those of ``declined_legitimate_report``, applied to the cleaned values.
    """
    pays = filter_declined_legitimate(payments).select(
        normalized_key("id_pedido").alias("_key"),
        cleaned_method("forma_pagamento").alias("forma_pagamento"),
        F.xxhash64("data_processamento", "valor_pagamento", "id_pedido").alias("_spread"),
    )
    orders_of_year = filter_order_year(orders, year).select(
        normalized_key("ID_PEDIDO").alias("id_pedido"),
        cleaned_code("UF").alias("UF"),
        order_total("VALOR_UNITARIO", "QUANTIDADE").alias("valor_total"),
        F.col("DATA_CRIACAO").alias("data_pedido"),
    )
    joined = orders_of_year.join(pays, F.col("id_pedido") == F.col("_key"))
    report = joined.select("id_pedido", "UF", "forma_pagamento", "valor_total", "data_pedido", "_spread")
    return sort_report(report, "_spread").drop("_spread")
