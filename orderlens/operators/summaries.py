"""Aggregations over the declined-but-legitimate report.

Each summary takes the (unsorted) report rows and aggregates them. Distinct
counts and sums over distinct orders are computed with two grouping levels:
the first collapses repeated (group, order) rows with map-side partial
aggregation, so a single stuck checkout that fills a large share of the
report is reduced before any shuffle; the second level then works on one row
per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import cleaned_code, utc_clock, utc_month
from orderlens.schemas import PAYMENT_METHODS

_REPORT = """
(SELECT o.ID_PEDIDO AS id_pedido, o.UF, p.forma_pagamento,
        o.VALOR_UNITARIO * o.QUANTIDADE AS valor_total, o.DATA_CRIACAO AS data_pedido,
        o.ID_CLIENTE
 FROM pedidos o JOIN pagamentos p ON o.ID_PEDIDO = p.id_pedido
 WHERE o.DATA_CRIACAO >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
   AND o.DATA_CRIACAO < TIMESTAMPTZ '2026-01-01 00:00:00+00'
   AND NOT p.status AND NOT p.avaliacao_fraude.fraude)
"""

# Reference SQL (DuckDB): report totals per state and method for 2025.
REPORT_SUMMARY_BY_STATE_METHOD_SQL = f"""
WITH r AS {_REPORT},
d AS (SELECT DISTINCT UF, forma_pagamento, id_pedido, data_pedido, valor_total FROM r)
SELECT a.UF, a.forma_pagamento, a.report_rows, a.distinct_orders, a.total_rows_sum, b.total_distinct
FROM (SELECT UF, forma_pagamento, count(*) AS report_rows, count(DISTINCT id_pedido) AS distinct_orders,
             sum(valor_total) AS total_rows_sum
      FROM r GROUP BY UF, forma_pagamento) a
JOIN (SELECT UF, forma_pagamento, sum(valor_total) AS total_distinct FROM d GROUP BY UF, forma_pagamento) b
  ON a.UF IS NOT DISTINCT FROM b.UF AND a.forma_pagamento IS NOT DISTINCT FROM b.forma_pagamento
"""

# Reference SQL (DuckDB): report rows, orders and totals per UTC creation month and state.
REPORT_MONTHLY_BY_STATE_SQL = f"""
WITH r AS {_REPORT}
SELECT CAST(month(timezone('UTC', data_pedido)) AS INTEGER) AS mes, UF, count(*) AS report_rows,
       count(DISTINCT id_pedido) AS distinct_orders, sum(valor_total) AS total
FROM r GROUP BY 1, 2
"""

# Reference SQL (DuckDB): report rows per state, one column per payment method.
DECLINED_LEGITIMATE_PIVOT_BY_STATE_SQL = f"""
WITH r AS {_REPORT}
SELECT UF,
       count(*) FILTER (WHERE forma_pagamento = 'CARTAO_CREDITO') AS CARTAO_CREDITO,
       count(*) FILTER (WHERE forma_pagamento = 'PIX') AS PIX,
       count(*) FILTER (WHERE forma_pagamento = 'BOLETO') AS BOLETO,
       count(*) FILTER (WHERE forma_pagamento IS NULL
                        OR forma_pagamento NOT IN ('CARTAO_CREDITO', 'PIX', 'BOLETO')) AS other
FROM r GROUP BY UF
"""

# Reference SQL (DuckDB): the ten customers with the most distinct report orders.
TOP_CUSTOMERS_DECLINED_LEGITIMATE_SQL = f"""
WITH r AS {_REPORT}
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT id_pedido) DESC, count(*) DESC, ID_CLIENTE)
            AS INTEGER) AS rank,
       ID_CLIENTE, count(DISTINCT id_pedido) AS distinct_orders, count(*) AS pairs
FROM r WHERE ID_CLIENTE IS NOT NULL
GROUP BY ID_CLIENTE
ORDER BY rank LIMIT 10
"""

# Reference SQL (DuckDB): the report reduced to one row per order.
DECLINED_LEGITIMATE_ORDERS_SQL = f"""
WITH r AS {_REPORT},
k AS (SELECT *, row_number() OVER (PARTITION BY id_pedido ORDER BY UF NULLS FIRST,
             forma_pagamento NULLS FIRST, data_pedido NULLS FIRST) AS k FROM r),
g AS (SELECT id_pedido, max(valor_total) AS valor_total, count(*) AS qualifying_payments,
             coalesce(string_agg(DISTINCT forma_pagamento, ',' ORDER BY forma_pagamento), '') AS methods
      FROM r GROUP BY id_pedido)
SELECT g.id_pedido, k.UF, k.data_pedido, g.valor_total, g.qualifying_payments, g.methods
FROM g JOIN k ON g.id_pedido = k.id_pedido AND k.k = 1
"""

# Reference SQL (DuckDB): 2025 report rows, orders and totals per region and UTC creation month.
DECLINED_LEGITIMATE_BY_REGION_SQL = f"""
WITH r AS {_REPORT}
SELECT coalesce(e.regiao, 'desconhecida') AS regiao, strftime(timezone('UTC', r.data_pedido), '%Y-%m') AS mes,
       count(*) AS report_rows, count(DISTINCT r.id_pedido) AS distinct_orders, sum(r.valor_total) AS total
FROM r LEFT JOIN estados e ON upper(trim(r.UF)) = e.uf
GROUP BY 1, 2
"""


def report_summary_by_state_method(report: DataFrame) -> DataFrame:
    """Per (UF, method): rows, distinct orders, the row sum and the sum over distinct orders."""
    per_order = report.groupBy("UF", "forma_pagamento", "id_pedido", "data_pedido", "valor_total").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_order.groupBy("UF", "forma_pagamento").agg(
        F.sum("n").cast("bigint").alias("report_rows"),
        F.countDistinct("id_pedido").alias("distinct_orders"),
        F.sum(F.col("valor_total") * F.col("n")).alias("total_rows_sum"),
        F.sum("valor_total").alias("total_distinct"),
    )


def report_monthly_by_state(report: DataFrame) -> DataFrame:
    """Per (UTC creation month number, UF): rows, distinct orders and the total."""
    with_month = report.withColumn("mes", F.month(utc_clock("data_pedido")).cast("int"))
    per_order = with_month.groupBy("mes", "UF", "id_pedido").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor_total").alias("v")
    )
    return per_order.groupBy("mes", "UF").agg(
        F.sum("n").cast("bigint").alias("report_rows"),
        F.count("id_pedido").alias("distinct_orders"),
        F.sum("v").alias("total"),
    )


def declined_legitimate_pivot_by_state(report: DataFrame) -> DataFrame:
    """Report rows per UF, pivoted into one count column per known method plus ``other``."""
    method = F.when(F.col("forma_pagamento").isin(*PAYMENT_METHODS), F.col("forma_pagamento")).otherwise(
        F.lit("other")
    )
    pivoted = (
        report.withColumn("_method", method)
        .groupBy("UF")
        .pivot("_method", [*PAYMENT_METHODS, "other"])
        .agg(F.count(F.lit(1)))
    )
    return pivoted.select(
        "UF", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in (*PAYMENT_METHODS, "other")]
    )


def top_customers(qualifying_pairs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most distinct orders among qualifying pairs.

    Ties go to more pairs, then the smaller customer id. Pairs are first
    collapsed per (customer, order), then ranked with a top-k that keeps only
    ``n`` rows per task.
    """
    per_order = (
        qualifying_pairs.where(F.col("ID_CLIENTE").isNotNull())
        .groupBy("ID_CLIENTE", "ID_PEDIDO")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_customer = per_order.groupBy("ID_CLIENTE").agg(
        F.count("ID_PEDIDO").alias("distinct_orders"), F.sum("n").cast("bigint").alias("pairs")
    )
    order = [F.col("distinct_orders").desc(), F.col("pairs").desc(), F.col("ID_CLIENTE").asc()]
    top = per_customer.orderBy(*order).limit(n)
    # The window sees only the ``n`` rows left by the top-k, so it needs no partition key.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "ID_CLIENTE", "distinct_orders", "pairs")


def declined_legitimate_orders(report: DataFrame) -> DataFrame:
    """The report reduced to one row per order id.

    ``UF`` and ``data_pedido`` come from the order's first row in report
    order, found with ``min_by`` over a sortable struct rather than a window,
    so the work is a plain (partially pre-aggregated) grouping.
    """
    per_method = report.groupBy("id_pedido", "UF", "forma_pagamento", "data_pedido").agg(
        F.count(F.lit(1)).alias("n"), F.max("valor_total").alias("v")
    )
    first_key = F.struct(
        F.col("UF").isNotNull().alias("a"),
        F.col("UF").alias("b"),
        F.col("forma_pagamento").isNotNull().alias("c"),
        F.col("forma_pagamento").alias("d"),
        F.col("data_pedido").isNotNull().alias("e"),
        F.col("data_pedido").alias("f"),
    )
    methods = F.array_sort(F.collect_set("forma_pagamento"))
    return per_method.groupBy("id_pedido").agg(
        F.min_by(F.struct("UF", "data_pedido"), first_key).alias("_first"),
        F.max("v").alias("valor_total"),
        F.sum("n").cast("bigint").alias("qualifying_payments"),
        F.array_join(methods, ",").alias("methods"),
    ).select(
        "id_pedido",
        F.col("_first.UF").alias("UF"),
        F.col("_first.data_pedido").alias("data_pedido"),
        "valor_total",
        "qualifying_payments",
        "methods",
    )


def stratified_sample(
    report: DataFrame, fraction: float = 0.1, seed: int = 7, key: str = "UF", chunk: int = 4096
) -> DataFrame:
    """A reproducible Bernoulli sample of ``fraction`` of the rows within each ``key`` group.

    Each row is kept independently with probability ``fraction``, decided by a
    seeded hash of the row's values and its copy number, so the sample depends
    on neither partitioning nor task retries. Identical rows are counted once
    (map-side), their copies are numbered in chunks of ``chunk`` that are
    spread over tasks before being expanded, so a row repeated millions of
    times is never expanded inside one task.
    """
    cols = report.columns
    copies = report.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    last_chunk = F.floor((F.col("_n") - 1) / F.lit(chunk)).cast("int")
    chunks = copies.withColumn("_chunk", F.explode(F.sequence(F.lit(0), last_chunk)))
    chunks = chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")))
    size = F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * F.lit(chunk)).cast("int")
    expanded = chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1), size)))
    draw = F.xxhash64(F.lit(seed), F.col(key), *[F.col(c) for c in cols], F.col("_chunk"), F.col("_copy"))
    # Map the 64-bit hash to [0, 1) using its top 53 bits.
    u = F.shiftrightunsigned(draw, 11).cast("double") / F.lit(float(1 << 53))
    return expanded.where(u < F.lit(fraction)).select(*cols)


def declined_legitimate_by_region(report: DataFrame, states: DataFrame) -> DataFrame:
    """Report rows, distinct orders and totals per region and UTC creation month.

    States are matched after trimming and upper-casing; rows whose state is
    not a known code fall in region ``desconhecida`` (unknown). ``states`` is
    the fixed 27-row reference and is broadcast.
    """
    ref = F.broadcast(states.select(F.col("uf").alias("_uf"), F.col("regiao").alias("_regiao")))
    tagged = report.join(ref, cleaned_code("UF") == F.col("_uf"), "left").select(
        F.coalesce(F.col("_regiao"), F.lit("desconhecida")).alias("regiao"),
        utc_month("data_pedido").alias("mes"),
        "id_pedido",
        "valor_total",
    )
    per_order = tagged.groupBy("regiao", "mes", "id_pedido").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor_total").alias("v")
    )
    return per_order.groupBy("regiao", "mes").agg(
        F.sum("n").cast("bigint").alias("report_rows"),
        F.count("id_pedido").alias("distinct_orders"),
        F.sum("v").alias("total"),
    )
