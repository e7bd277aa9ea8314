"""The history of each order: every state it went through, with the months it was valid for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.landing import ORDERS_LANDING_VALIDATE_SQL, versioned_changes
from orderlens.schemas import ORDER_COLUMNS

# Reference SQL (DuckDB): states of each order, from the base table and one per file month with changes.
ORDERS_VERSION_HISTORY_SQL = rf"""
WITH b AS (SELECT DISTINCT * FROM pedidos WHERE ID_PEDIDO IS NOT NULL),
c AS (SELECT *, regexp_extract(arquivo, '([0-9]{{4}}-[0-9]{{2}})\.[a-z]+(\.gz)?$', 1) AS mes
      FROM ({ORDERS_LANDING_VALIDATE_SQL}) WHERE reason IS NULL),
r AS (SELECT NULL AS mes, b AS r FROM b
      UNION ALL
      SELECT mes, {{'ID_PEDIDO': ID_PEDIDO, 'PRODUTO': PRODUTO, 'VALOR_UNITARIO': VALOR_UNITARIO, 'QUANTIDADE': QUANTIDADE,
                    'DATA_CRIACAO': DATA_CRIACAO, 'UF': UF, 'ID_CLIENTE': ID_CLIENTE}}
      FROM c QUALIFY row_number() OVER (PARTITION BY ID_PEDIDO, mes ORDER BY arquivo DESC, linha DESC) = 1),
s AS (SELECT r.ID_PEDIDO AS id, mes, list_sort(list(r)) AS state FROM r GROUP BY 1, 2),
k AS (SELECT *, lag(state) OVER w IS DISTINCT FROM state AS fresh FROM s WINDOW w AS (PARTITION BY id ORDER BY mes NULLS FIRST)),
v AS (SELECT id, state, mes AS valid_from, lead(mes) OVER (PARTITION BY id ORDER BY mes NULLS FIRST) AS valid_to FROM k WHERE fresh)
SELECT r.*, valid_from, valid_to FROM (SELECT unnest(state) AS r, valid_from, valid_to FROM v)
"""


def order_versions(base: DataFrame, valid_orders: DataFrame) -> DataFrame:
    """The order columns of every state with ``valid_from`` and ``valid_to`` (file months, null where open).

    An order starts as its distinct rows of ``base``. Each file month with valid changes ends in the state
    of its last line (largest file, then line); a state equal to the one before is none. The rows with a
    null ``valid_to`` are the current order table. Only lines that were delivered count, not when they
    were loaded, so loading files again or in another order gives the same history.
    """
    row = F.struct(*ORDER_COLUMNS)
    first = base.select(*ORDER_COLUMNS).dropna(subset=["ID_PEDIDO"]).distinct()
    rank = F.struct("_arquivo", "_linha")
    monthly = versioned_changes(valid_orders).groupBy("ID_PEDIDO", F.col("_mes").alias("valid_from"))
    monthly = monthly.agg(F.max_by(row, rank).alias("_row"), F.lit(1).alias("_rows"))
    # Several rows in the first state can never equal a later one; their number and one of them are enough to compare.
    start = first.groupBy("ID_PEDIDO").agg(F.lit(None).cast("string").alias("valid_from"), F.max(row).alias("_row"), F.count("*").cast("int").alias("_rows"))
    by_month = Window.partitionBy("ID_PEDIDO").orderBy(F.col("valid_from").asc_nulls_first())
    states = start.unionByName(monthly).withColumn("_before", F.lag(F.struct("_row", "_rows")).over(by_month))
    fresh = states.where(~F.col("_before").eqNullSafe(F.struct("_row", "_rows"))).withColumn("valid_to", F.lead("valid_from").over(by_month))
    later = fresh.where(F.col("valid_from").isNotNull()).select("_row.*", "valid_from", "valid_to")
    # Orders that never changed need no join partner; those that did have one row here.
    ended = fresh.where(F.col("valid_from").isNull() & F.col("valid_to").isNotNull())
    ended = ended.select(F.col("ID_PEDIDO").alias("_id"), "valid_to")
    opened = first.join(ended, F.col("ID_PEDIDO") == F.col("_id"), "left")
    return opened.select(*ORDER_COLUMNS, F.lit(None).cast("string").alias("valid_from"), "valid_to").unionByName(later)


def orders_as_of(history: DataFrame, month: str) -> DataFrame:
    """The order table as it stood after the files of ``month`` (``yyyy-MM``), to reproduce a past report."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= month)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > month))).select(*ORDER_COLUMNS)
