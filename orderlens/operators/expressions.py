"""Row-level expressions of the report, exposed as queries of their own.

Each keeps every input row and adds the value the report relies on, so the
building blocks can be checked on whole tables: the nested fraud fields, the
three-valued declined-legitimate flag, the UTC creation year and the order
total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import declined_legitimate, order_total as total_expr, utc_clock

# Reference SQL (DuckDB): the nested fraud verdict and score of every payment.
FRAUD_STRUCT_FIELDS_SQL = """
SELECT id_pedido, avaliacao_fraude.fraude AS fraude, avaliacao_fraude.score AS score FROM pagamentos
"""

# Reference SQL (DuckDB): the three-valued declined-legitimate flag of every payment.
PAYMENT_FLAG_LOGIC_SQL = """
SELECT id_pedido, status, avaliacao_fraude.fraude AS fraude,
       NOT status AND NOT avaliacao_fraude.fraude AS declined_legitimate
FROM pagamentos
"""

# Reference SQL (DuckDB): the UTC creation year of every order.
ORDER_YEAR_SQL = """
SELECT ID_PEDIDO, DATA_CRIACAO, CAST(year(timezone('UTC', DATA_CRIACAO)) AS INTEGER) AS ano FROM pedidos
"""

# Reference SQL (DuckDB): price times quantity of every order row, unrounded.
ORDER_TOTAL_SQL = """
SELECT ID_PEDIDO, VALOR_UNITARIO, QUANTIDADE, VALOR_UNITARIO * QUANTIDADE AS valor_total FROM pedidos
"""


def fraud_struct_fields(payments: DataFrame) -> DataFrame:
    """Every payment with its fraud verdict and score read from the nested record (null record, null fields)."""
    return payments.select(
        "id_pedido",
        F.col("avaliacao_fraude.fraude").alias("fraude"),
        F.col("avaliacao_fraude").getField("score").alias("score"),
    )


def payment_flag_logic(payments: DataFrame) -> DataFrame:
    """Every payment with the three-valued declined-legitimate flag (null when unknown)."""
    return payments.select(
        "id_pedido",
        "status",
        F.col("avaliacao_fraude.fraude").alias("fraude"),
        declined_legitimate().alias("declined_legitimate"),
    )


def order_year(orders: DataFrame) -> DataFrame:
    """Every order with the calendar year of its creation time in UTC."""
    return orders.select("ID_PEDIDO", "DATA_CRIACAO", F.year(utc_clock("DATA_CRIACAO")).cast("int").alias("ano"))


def order_total(orders: DataFrame) -> DataFrame:
    """Every order row with price times quantity (a null operand gives null)."""
    return orders.select("ID_PEDIDO", "VALOR_UNITARIO", "QUANTIDADE", total_expr().alias("valor_total"))
