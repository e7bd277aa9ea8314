"""Order analytics: customers, products, revenue over time and by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import (
    cleaned_code,
    cleaned_product,
    in_calendar_year,
    order_total,
    product_key,
    seconds_between,
    utc_date,
    utc_month,
)
from orderlens.operators.ranking import sequence_within

# Reference SQL (DuckDB): top three products by revenue per state.
TOP_PRODUCTS_PER_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM pedidos
           WHERE UF IS NOT NULL AND PRODUTO IS NOT NULL AND VALOR_UNITARIO IS NOT NULL AND QUANTIDADE IS NOT NULL),
r AS (SELECT UF, PRODUTO, sum(VALOR_UNITARIO * QUANTIDADE) AS revenue FROM d GROUP BY UF, PRODUTO)
SELECT UF, rank, PRODUTO, revenue FROM (
  SELECT UF, CAST(row_number() OVER (PARTITION BY UF ORDER BY revenue DESC, PRODUTO) AS INTEGER) AS rank,
         PRODUTO, revenue FROM r) t
WHERE rank <= 3
"""

# Reference SQL (DuckDB): each customer's orders in time order with gaps.
CUSTOMER_ORDER_HISTORY_SQL = """
WITH f AS (SELECT ID_CLIENTE, ID_PEDIDO, min(DATA_CRIACAO) AS first_created FROM pedidos
           WHERE ID_CLIENTE IS NOT NULL AND ID_PEDIDO IS NOT NULL AND DATA_CRIACAO IS NOT NULL
           GROUP BY 1, 2)
SELECT ID_CLIENTE, ID_PEDIDO, first_created,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       CAST(floor((epoch_us(first_created) - epoch_us(lag(first_created) OVER w)) / 1000000) AS BIGINT)
         AS gap_seconds
FROM f WINDOW w AS (PARTITION BY ID_CLIENTE ORDER BY first_created, ID_PEDIDO)
"""

# Reference SQL (DuckDB): daily revenue per state with a running total.
REVENUE_RUNNING_TOTAL_BY_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM pedidos
           WHERE UF IS NOT NULL AND DATA_CRIACAO IS NOT NULL AND VALOR_UNITARIO IS NOT NULL
             AND QUANTIDADE IS NOT NULL),
r AS (SELECT UF, CAST(timezone('UTC', DATA_CRIACAO) AS DATE) AS dia,
             sum(VALOR_UNITARIO * QUANTIDADE) AS revenue FROM d GROUP BY 1, 2)
SELECT UF, dia, revenue, sum(revenue) OVER (PARTITION BY UF ORDER BY dia) AS running_total FROM r
"""

# Reference SQL (DuckDB): 2025 revenue and orders rolled up from state to region to all.
REVENUE_ROLLUP_REGION_STATE_SQL = """
WITH d AS (SELECT DISTINCT p.* FROM pedidos p
           WHERE DATA_CRIACAO >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
             AND DATA_CRIACAO < TIMESTAMPTZ '2026-01-01 00:00:00+00'
             AND VALOR_UNITARIO IS NOT NULL AND QUANTIDADE IS NOT NULL),
j AS (SELECT e.regiao, e.uf, d.ID_PEDIDO, d.VALOR_UNITARIO * d.QUANTIDADE AS v FROM d JOIN estados e ON d.UF = e.uf)
SELECT CASE WHEN grouping(regiao) = 1 THEN 'all' WHEN grouping(uf) = 1 THEN 'region' ELSE 'state' END AS level,
       regiao, uf, sum(v) AS revenue, count(DISTINCT ID_PEDIDO) AS orders
FROM j GROUP BY ROLLUP (regiao, uf)
"""

# Reference SQL (DuckDB): lifetime summary per customer.
CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM pedidos WHERE ID_CLIENTE IS NOT NULL)
SELECT ID_CLIENTE, count(DISTINCT ID_PEDIDO) AS orders,
       coalesce(sum(VALOR_UNITARIO * QUANTIDADE), 0) AS revenue,
       min(DATA_CRIACAO) AS first_order, max(DATA_CRIACAO) AS last_order,
       count(DISTINCT CASE WHEN upper(trim(UF)) <> '' THEN upper(trim(UF)) END) AS states
FROM d GROUP BY ID_CLIENTE
"""

# Reference SQL (DuckDB): units and revenue per normalised product and UTC month.
PRODUCT_REVENUE_BY_MONTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM pedidos
           WHERE DATA_CRIACAO IS NOT NULL AND VALOR_UNITARIO IS NOT NULL AND QUANTIDADE IS NOT NULL)
SELECT strftime(timezone('UTC', DATA_CRIACAO), '%Y-%m') AS mes,
       CASE WHEN upper(nfc_normalize(trim(PRODUTO))) <> '' THEN upper(nfc_normalize(trim(PRODUTO))) END AS produto,
       count(*) AS row_count, sum(QUANTIDADE) AS units, sum(VALOR_UNITARIO * QUANTIDADE) AS revenue
FROM d GROUP BY 1, 2
"""


# Reference SQL (DuckDB): the curated order table.
ORDERS_CURATED_BY_MONTH_SQL = """
SELECT DISTINCT ID_PEDIDO,
       CASE WHEN nfc_normalize(trim(PRODUTO)) <> '' THEN nfc_normalize(trim(PRODUTO)) END AS PRODUTO,
       VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO,
       CASE WHEN upper(trim(UF)) IN (SELECT uf FROM estados) THEN upper(trim(UF)) END AS UF,
       ID_CLIENTE, strftime(timezone('UTC', DATA_CRIACAO), '%Y-%m') AS mes
FROM pedidos WHERE ID_PEDIDO IS NOT NULL AND DATA_CRIACAO IS NOT NULL
"""


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact copies collapsed to one row (null equals null)."""
    return df.distinct()


def top_products_per_state(orders: DataFrame, k: int = 3) -> DataFrame:
    """Per UF, the ``k`` products with the highest revenue over distinct order rows.

    The ``row_number() <= k`` filter lets Spark insert a per-task group limit
    before the window's shuffle, so each task sends at most ``k`` rows per
    state.
    """
    base = distinct_rows(orders).where(
        F.col("UF").isNotNull()
        & F.col("PRODUTO").isNotNull()
        & F.col("VALOR_UNITARIO").isNotNull()
        & F.col("QUANTIDADE").isNotNull()
    )
    revenue = base.groupBy("UF", "PRODUTO").agg(F.sum(order_total()).alias("revenue"))
    w = Window.partitionBy("UF").orderBy(F.col("revenue").desc(), F.col("PRODUTO").asc())
    ranked = revenue.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("UF", "rank", "PRODUTO", "revenue")


def customer_order_history(orders: DataFrame) -> DataFrame:
    """Each customer's orders in time order with their position and the gap since the previous one."""
    firsts = (
        orders.where(F.col("ID_CLIENTE").isNotNull() & F.col("ID_PEDIDO").isNotNull() & F.col("DATA_CRIACAO").isNotNull())
        .groupBy("ID_CLIENTE", "ID_PEDIDO")
        .agg(F.min("DATA_CRIACAO").alias("first_created"))
    )
    return sequence_within(firsts, "ID_CLIENTE", ["first_created", "ID_PEDIDO"], "first_created").select(
        "ID_CLIENTE",
        "ID_PEDIDO",
        "first_created",
        F.col("_seq").cast("int").alias("seq"),
        seconds_between("_prev", "first_created").alias("gap_seconds"),
    )


def revenue_running_total_by_state(orders: DataFrame) -> DataFrame:
    """Daily revenue per UF (UTC days) and its running total over the days."""
    base = distinct_rows(orders).where(
        F.col("UF").isNotNull()
        & F.col("DATA_CRIACAO").isNotNull()
        & F.col("VALOR_UNITARIO").isNotNull()
        & F.col("QUANTIDADE").isNotNull()
    )
    daily = base.groupBy("UF", utc_date("DATA_CRIACAO").alias("dia")).agg(F.sum(order_total()).alias("revenue"))
    # One row per (state, day) remains, so each state's window is bounded by its days.
    w = Window.partitionBy("UF").orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_total", F.sum("revenue").over(w))


def revenue_rollup_region_state(orders: DataFrame, states: DataFrame, year: int = 2025) -> DataFrame:
    """A year's revenue and distinct orders at state, region and grand-total level.

    ``states`` is the fixed 27-row reference, so it is broadcast. Orders are
    first collapsed per (region, state, order id) so the rollup's expansion
    works on one row per order and state.
    """
    base = distinct_rows(orders).where(
        in_calendar_year("DATA_CRIACAO", year) & F.col("VALOR_UNITARIO").isNotNull() & F.col("QUANTIDADE").isNotNull()
    )
    ref = states.select(F.col("uf").alias("_state"), F.col("regiao").alias("_region"))
    joined = base.join(F.broadcast(ref), F.col("UF") == F.col("_state")).select(
        F.col("_region").alias("regiao"), F.col("_state").alias("_uf"), "ID_PEDIDO", order_total().alias("v")
    )
    per_order = joined.groupBy("regiao", "_uf", "ID_PEDIDO").agg(F.sum("v").alias("v"))
    rolled = per_order.rollup("regiao", "_uf").agg(
        F.sum("v").alias("revenue"),
        F.countDistinct("ID_PEDIDO").alias("orders"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "state").when(F.col("_gid") == 1, "region").otherwise("all")
    return rolled.select(level.alias("level"), "regiao", F.col("_uf").alias("uf"), "revenue", "orders")


def customer_lifetime_summary(orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, revenue, first and last order time, distinct states.

    Distinct rows are grouped by (customer, order) first; the per-customer
    level then counts orders and states over those pre-aggregated rows.
    """
    base = distinct_rows(orders).where(F.col("ID_CLIENTE").isNotNull())
    per_order = base.groupBy("ID_CLIENTE", "ID_PEDIDO", cleaned_code("UF").alias("_uf")).agg(
        F.sum(order_total()).alias("_rev"),
        F.min("DATA_CRIACAO").alias("_first"),
        F.max("DATA_CRIACAO").alias("_last"),
    )
    return per_order.groupBy("ID_CLIENTE").agg(
        F.countDistinct("ID_PEDIDO").alias("orders"),
        F.coalesce(F.sum("_rev"), F.lit(0.0)).alias("revenue"),
        F.min("_first").alias("first_order"),
        F.max("_last").alias("last_order"),
        F.countDistinct("_uf").alias("states"),
    )


def product_revenue_by_month(orders: DataFrame) -> DataFrame:
    """Units and revenue per UTC month and product, product names normalised.

    Rows are first aggregated per raw product spelling, so Unicode
    normalisation runs once per distinct spelling and month rather than once
    per row; the normalised spellings are then aggregated again.
    """
    base = distinct_rows(orders).where(
        F.col("DATA_CRIACAO").isNotNull() & F.col("VALOR_UNITARIO").isNotNull() & F.col("QUANTIDADE").isNotNull()
    )
    per_spelling = base.groupBy(utc_month("DATA_CRIACAO").alias("mes"), "PRODUTO").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("QUANTIDADE").alias("units"),
        F.sum(order_total()).alias("revenue"),
    )
    return per_spelling.groupBy("mes", product_key("PRODUTO").alias("produto")).agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def curated_orders(orders: DataFrame, states: DataFrame) -> DataFrame:
    """Orders with id and creation time, state and product cleaned, exact copies collapsed.

    ``UF`` becomes the trimmed, upper-cased code or null when it is not a
    state; ``PRODUTO`` is trimmed and NFC-composed (empty becomes null).
    ``mes`` is the UTC creation month. Rows equal after cleaning collapse;
    different versions of an id stay. ``states`` (27 rows) is broadcast.
    """
    codes = F.broadcast(states.select(F.col("uf").alias("_code")).distinct())
    base = orders.where(F.col("ID_PEDIDO").isNotNull() & F.col("DATA_CRIACAO").isNotNull())
    with_code = base.join(codes, cleaned_code("UF") == F.col("_code"), "left")
    cleaned = with_code.select(
        "ID_PEDIDO",
        cleaned_product("PRODUTO").alias("PRODUTO"),
        "VALOR_UNITARIO",
        "QUANTIDADE",
        "DATA_CRIACAO",
        F.col("_code").alias("UF"),
        "ID_CLIENTE",
        utc_month("DATA_CRIACAO").alias("mes"),
    )
    return cleaned.distinct()
