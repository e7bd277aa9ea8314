"""Data-quality checks over the order and payment tables.

Existence tests (does an id have an order, a payment?) always reduce the
other side to its distinct keys first. That grouping is partially aggregated
on the map side, so an order id that holds a large share of all payment rows
becomes a single row before the join's shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import cleaned_code, declined_legitimate, normalized_key, order_total, seconds_between
from orderlens.operators.joins import join_unique_key
from orderlens.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS
from orderlens.sinks.scratch import saved

# Reference SQL (DuckDB): payments whose id matches no order exactly.
ORPHAN_PAYMENTS_SQL = """
SELECT p.*, lower(trim(p.id_pedido)) IN (SELECT lower(trim(ID_PEDIDO)) FROM pedidos WHERE ID_PEDIDO IS NOT NULL)
         AS normalized_match
FROM pagamentos p
WHERE p.id_pedido IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pedidos o WHERE o.ID_PEDIDO = p.id_pedido)
"""

# Reference SQL (DuckDB): order ids with no payment under the exact key.
ORDERS_WITHOUT_PAYMENT_SQL = """
SELECT ID_PEDIDO, count(*) AS order_rows FROM pedidos o
WHERE ID_PEDIDO IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pagamentos p WHERE p.id_pedido = o.ID_PEDIDO)
GROUP BY ID_PEDIDO
"""

# Reference SQL (DuckDB): order ids held by several rows, their versions and differing columns.
DUPLICATE_ORDER_IDS_SQL = """
WITH g AS (
  SELECT ID_PEDIDO, count(*) AS row_count,
         count(DISTINCT (PRODUTO, VALOR_UNITARIO, QUANTIDADE, DATA_CRIACAO, UF, ID_CLIENTE)) AS versions,
         count(DISTINCT [PRODUTO]) > 1 AS d_produto,
         count(DISTINCT [VALOR_UNITARIO]) > 1 AS d_valor,
         count(DISTINCT [QUANTIDADE]) > 1 AS d_qtd,
         count(DISTINCT [DATA_CRIACAO]) > 1 AS d_data,
         count(DISTINCT [UF]) > 1 AS d_uf,
         count(DISTINCT [ID_CLIENTE]) > 1 AS d_cliente
  FROM pedidos WHERE ID_PEDIDO IS NOT NULL GROUP BY ID_PEDIDO HAVING count(*) >= 2)
SELECT ID_PEDIDO, row_count, versions, versions > 1 AS conflicting,
       concat_ws(',', CASE WHEN d_produto THEN 'PRODUTO' END, CASE WHEN d_valor THEN 'VALOR_UNITARIO' END,
                 CASE WHEN d_qtd THEN 'QUANTIDADE' END, CASE WHEN d_data THEN 'DATA_CRIACAO' END,
                 CASE WHEN d_uf THEN 'UF' END, CASE WHEN d_cliente THEN 'ID_CLIENTE' END) AS differing_columns
FROM g
"""

# Reference SQL (DuckDB): payment rows delivered more than once.
EXACT_DUPLICATE_PAYMENTS_SQL = """
SELECT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento, avaliacao_fraude,
       count(*) AS copies
FROM pagamentos
GROUP BY ALL HAVING count(*) >= 2
"""

# Reference SQL (DuckDB): payment id spellings that only match after trimming and lower-casing.
KEY_MISMATCH_CASE_SPACE_SQL = """
WITH o AS (SELECT lower(trim(ID_PEDIDO)) AS k, min(ID_PEDIDO) AS matched_id FROM pedidos
           WHERE ID_PEDIDO IS NOT NULL GROUP BY 1),
p AS (SELECT id_pedido, count(*) AS payment_rows FROM pagamentos WHERE id_pedido IS NOT NULL GROUP BY 1)
SELECT p.id_pedido, o.matched_id,
       CASE WHEN lower(p.id_pedido) = lower(o.matched_id) THEN 'case'
            WHEN trim(p.id_pedido) = trim(o.matched_id) THEN 'space' ELSE 'both' END AS kind,
       p.payment_rows
FROM p JOIN o ON lower(trim(p.id_pedido)) = o.k
WHERE p.id_pedido NOT IN (SELECT ID_PEDIDO FROM pedidos WHERE ID_PEDIDO IS NOT NULL)
"""

# Reference SQL (DuckDB): state values that are not exactly a valid code.
INVALID_STATE_CODES_SQL = """
SELECT p.UF, count(*) AS orders,
       CASE WHEN p.UF IS NULL THEN NULL
            ELSE upper(trim(p.UF)) IN (SELECT uf FROM estados) END AS fixable
FROM pedidos p
WHERE p.UF IS NULL OR p.UF NOT IN (SELECT uf FROM estados)
GROUP BY p.UF
"""

# Reference SQL (DuckDB): orders whose approved payments do not add up to the order total.
PAYMENT_AMOUNT_MISMATCH_SQL = """
WITH o AS (SELECT ID_PEDIDO, min(VALOR_UNITARIO * QUANTIDADE) AS order_total FROM pedidos
           WHERE ID_PEDIDO IS NOT NULL GROUP BY ID_PEDIDO
           HAVING count(*) = count(VALOR_UNITARIO) AND count(*) = count(QUANTIDADE)
              AND min(VALOR_UNITARIO * QUANTIDADE) = max(VALOR_UNITARIO * QUANTIDADE)),
p AS (SELECT id_pedido, count(*) AS approved_payments, coalesce(sum(valor_pagamento), 0) AS approved_paid
      FROM (SELECT DISTINCT * FROM pagamentos WHERE status) GROUP BY id_pedido)
SELECT o.ID_PEDIDO, o.order_total, p.approved_payments, p.approved_paid,
       p.approved_paid - o.order_total AS difference
FROM o JOIN p ON o.ID_PEDIDO = p.id_pedido
WHERE abs(p.approved_paid - o.order_total) > 0.01
"""

# Reference SQL (DuckDB): payments processed before their order was created.
PAYMENTS_BEFORE_ORDER_SQL = """
WITH o AS (SELECT ID_PEDIDO, min(DATA_CRIACAO) AS created FROM pedidos
           WHERE ID_PEDIDO IS NOT NULL AND DATA_CRIACAO IS NOT NULL GROUP BY 1)
SELECT p.id_pedido, p.forma_pagamento, p.status, p.data_processamento, o.created AS data_pedido,
       CAST(floor((epoch_us(o.created) - epoch_us(p.data_processamento)) / 1000000) AS BIGINT) AS lead_seconds
FROM pagamentos p JOIN o ON p.id_pedido = o.ID_PEDIDO
WHERE p.data_processamento < o.created
"""

# Reference SQL (DuckDB): orders with no approved payment.
UNPAID_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT ID_PEDIDO FROM pedidos WHERE ID_PEDIDO IS NOT NULL),
p AS (SELECT id_pedido, count(*) AS attempts, count(*) FILTER (WHERE status) AS approved,
             count(*) FILTER (WHERE NOT status) AS declined, count(*) FILTER (WHERE status IS NULL) AS unknown
      FROM pagamentos GROUP BY id_pedido)
SELECT o.ID_PEDIDO, coalesce(p.attempts, 0) AS attempts, coalesce(p.declined, 0) AS declined,
       coalesce(p.unknown, 0) AS unknown
FROM o LEFT JOIN p ON o.ID_PEDIDO = p.id_pedido
WHERE coalesce(p.approved, 0) = 0
"""

# Reference SQL (DuckDB): how many orders have each number of payment attempts.
ATTEMPTS_PER_ORDER_DISTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT ID_PEDIDO FROM pedidos WHERE ID_PEDIDO IS NOT NULL),
p AS (SELECT id_pedido, count(*) AS n FROM pagamentos GROUP BY id_pedido)
SELECT coalesce(p.n, 0) AS attempts, count(*) AS orders
FROM o LEFT JOIN p ON o.ID_PEDIDO = p.id_pedido GROUP BY 1
"""

# Reference SQL (DuckDB): share of declined-legitimate pairs per state, all dates.
DECLINED_LEGITIMATE_SHARE_BY_STATE_SQL = """
SELECT o.UF, count(*) AS pairs,
       count(*) FILTER (WHERE NOT p.status AND NOT p.avaliacao_fraude.fraude) AS declined_legitimate,
       (count(*) FILTER (WHERE NOT p.status AND NOT p.avaliacao_fraude.fraude))::DOUBLE / count(*) AS share
FROM pedidos o JOIN pagamentos p ON o.ID_PEDIDO = p.id_pedido
GROUP BY o.UF
"""


# Reference SQL (DuckDB): row, null and distinct counts of each order and payment column.
COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'pedidos' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM pedidos"
        for c in ORDER_COLUMNS
    ]
    + [
        f"SELECT 'pagamentos', '{name}', count(*), count(*) - count({expr}), count(DISTINCT {expr}) FROM pagamentos"
        for name, expr in [(c, c) for c in PAYMENT_COLUMNS]
        + [("avaliacao_fraude.fraude", "avaliacao_fraude.fraude"), ("avaliacao_fraude.score", "avaliacao_fraude.score")]
    ]
)


def _distinct_keys(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(F.col(key).alias(alias)).distinct()


def orphan_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments whose id matches no order id exactly, flagged when a normalised match exists."""
    exact = _distinct_keys(orders, "ID_PEDIDO", "_k")
    loose = (
        orders.where(F.col("ID_PEDIDO").isNotNull())
        .select(normalized_key("ID_PEDIDO").alias("_nk"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    orphans = join_unique_key(payments.where(F.col("id_pedido").isNotNull()), "id_pedido", exact, "_k", "left_anti")
    orphans = saved(orphans, "orphans")  # few rows, used more than once below
    flagged = join_unique_key(orphans.withColumn("_loose", normalized_key("id_pedido")), "_loose", loose, "_nk", "left")
    return flagged.select(*PAYMENT_COLUMNS, F.coalesce(F.col("_hit"), F.lit(False)).alias("normalized_match"))


def orders_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct order ids with no payment row under the exact key, with their row counts."""
    counts = orders.where(F.col("ID_PEDIDO").isNotNull()).groupBy("ID_PEDIDO").agg(
        F.count(F.lit(1)).alias("order_rows")
    )
    paid = _distinct_keys(payments, "id_pedido", "_k")
    return counts.join(paid, F.col("ID_PEDIDO") == F.col("_k"), "left_anti")


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids on two or more rows: row count, distinct versions and the columns that differ.

    Rows are first grouped by all seven columns (one row per version, null
    equal to null), so the per-id step sees versions, not copies. A column
    differs when its versions hold two values, a null counting as a value.
    """
    others = [c for c in ORDER_COLUMNS if c != "ID_PEDIDO"]
    versions = orders.where(F.col("ID_PEDIDO").isNotNull()).groupBy(*ORDER_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n")
    )
    diff_cols = []
    for c in others:
        v = F.col(c)
        values_differ = F.min(v) != F.max(v)
        null_mixed = (F.count_if(v.isNull()) > 0) & (F.count(v) > 0)
        diff_cols.append(F.when(F.coalesce(values_differ, F.lit(False)) | null_mixed, F.lit(c)))
    per_id = versions.groupBy("ID_PEDIDO").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("versions"),
        F.concat_ws(",", *diff_cols).alias("differing_columns"),
    )
    return per_id.where(F.col("row_count") >= 2).select(
        "ID_PEDIDO", "row_count", "versions", (F.col("versions") > 1).alias("conflicting"), "differing_columns"
    )


def exact_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Distinct payment rows that occur at least twice, with their number of copies."""
    return (
        payments.groupBy(*PAYMENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def key_mismatch_case_space(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment id spellings that miss the exact join but match after trimming and lower-casing."""
    per_spelling = payments.where(F.col("id_pedido").isNotNull()).groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("payment_rows")
    )
    exact = _distinct_keys(orders, "ID_PEDIDO", "_k")
    loose = (
        orders.where(F.col("ID_PEDIDO").isNotNull())
        .groupBy(normalized_key("ID_PEDIDO").alias("_nk"))
        .agg(F.min("ID_PEDIDO").alias("matched_id"))
    )
    misses = per_spelling.join(exact, F.col("id_pedido") == F.col("_k"), "left_anti")
    matched = misses.join(loose, normalized_key("id_pedido") == F.col("_nk"))
    p, m = F.col("id_pedido"), F.col("matched_id")
    kind = F.when(F.lower(p) == F.lower(m), "case").when(F.trim(p) == F.trim(m), "space").otherwise("both")
    return matched.select("id_pedido", "matched_id", kind.alias("kind"), "payment_rows")


def invalid_state_codes(orders: DataFrame, states: DataFrame) -> DataFrame:
    """State values that are not exactly a valid code, with counts and whether cleaning fixes them.

    ``states`` is the fixed 27-row reference and is broadcast.
    """
    codes = F.broadcast(states.select(F.col("uf").alias("_uf")).distinct())
    per_value = orders.groupBy("UF").agg(F.count(F.lit(1)).alias("orders"))
    invalid = per_value.join(codes, F.col("UF") == F.col("_uf"), "left_anti")
    fixed = F.broadcast(states.select(F.col("uf").alias("_fix")).distinct().withColumn("_ok", F.lit(True)))
    flagged = invalid.join(fixed, cleaned_code("UF") == F.col("_fix"), "left")
    fixable = F.when(F.col("UF").isNotNull(), F.coalesce(F.col("_ok"), F.lit(False)))
    return flagged.select("UF", "orders", fixable.alias("fixable"))


def column_null_profile(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Row count, null count and distinct non-null values of each order and payment column.

    Each column is grouped by its own values, so it is read alone and only its
    distinct values are shuffled; all columns together cost about one pass.
    """

    def profile(df: DataFrame, table: str, columns: dict[str, Column]) -> DataFrame:
        parts = []
        for name, column in columns.items():
            values = df.groupBy(column.alias("v")).agg(F.count(F.lit(1)).alias("n"))
            parts.append(
                values.agg(
                    F.lit(table).alias("table_name"),
                    F.lit(name).alias("column_name"),
                    F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                    F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                    F.count("v").alias("distinct_values"),
                )
            )
        return reduce(DataFrame.unionByName, parts)

    order_cols = {c: F.col(c) for c in ORDER_COLUMNS}
    payment_cols = {c: F.col(c) for c in PAYMENT_COLUMNS}
    payment_cols["avaliacao_fraude.fraude"] = F.col("avaliacao_fraude.fraude")
    payment_cols["avaliacao_fraude.score"] = F.col("avaliacao_fraude.score")
    return profile(orders, "pedidos", order_cols).unionByName(profile(payments, "pagamentos", payment_cols))


def payment_amount_mismatch(orders: DataFrame, payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders with a single well-defined total whose distinct approved payments do not add up to it."""
    totals = (
        orders.where(F.col("ID_PEDIDO").isNotNull())
        .groupBy("ID_PEDIDO")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count("VALOR_UNITARIO").alias("_prices"),
            F.count("QUANTIDADE").alias("_qtys"),
            F.min(order_total()).alias("_lo"),
            F.max(order_total()).alias("_hi"),
        )
        .where((F.col("_rows") == F.col("_prices")) & (F.col("_rows") == F.col("_qtys")) & (F.col("_lo") == F.col("_hi")))
        .select("ID_PEDIDO", F.col("_lo").alias("order_total"))
    )
    approved = (
        payments.where(F.col("status") & F.col("id_pedido").isNotNull())
        .distinct()
        .groupBy(F.col("id_pedido").alias("_pk"))
        .agg(
            F.count(F.lit(1)).alias("approved_payments"),
            F.coalesce(F.sum("valor_pagamento"), F.lit(0.0)).alias("approved_paid"),
        )
    )
    joined = totals.join(approved, F.col("ID_PEDIDO") == F.col("_pk"))
    diff = F.col("approved_paid") - F.col("order_total")
    return joined.where(F.abs(diff) > F.lit(tolerance)).select(
        "ID_PEDIDO", "order_total", "approved_payments", "approved_paid", diff.alias("difference")
    )


def payments_before_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment rows processed strictly before their order's earliest creation time."""
    created = (
        orders.where(F.col("ID_PEDIDO").isNotNull() & F.col("DATA_CRIACAO").isNotNull())
        .groupBy(F.col("ID_PEDIDO").alias("_ok"))
        .agg(F.min("DATA_CRIACAO").alias("data_pedido"))
    )
    pays = payments.where(F.col("data_processamento").isNotNull()).select(
        "id_pedido", "forma_pagamento", "status", "data_processamento"
    )
    joined = join_unique_key(pays, "id_pedido", created, "_ok")
    return joined.where(F.col("data_processamento") < F.col("data_pedido")).select(
        "id_pedido",
        "forma_pagamento",
        "status",
        "data_processamento",
        "data_pedido",
        seconds_between("data_processamento", "data_pedido").alias("lead_seconds"),
    )


def _attempts_per_id(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("id_pedido").isNotNull()).groupBy(F.col("id_pedido").alias("_pk")).agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.count_if(F.col("status")).alias("_approved"),
        F.count_if(~F.col("status")).alias("_declined"),
        F.count_if(F.col("status").isNull()).alias("_unknown"),
    )


def unpaid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct order ids with no approved payment, with their attempt counts (zeros if none)."""
    ids = _distinct_keys(orders, "ID_PEDIDO", "ID_PEDIDO")
    joined = ids.join(_attempts_per_id(payments), F.col("ID_PEDIDO") == F.col("_pk"), "left")
    return joined.where(F.coalesce(F.col("_approved"), F.lit(0)) == 0).select(
        "ID_PEDIDO",
        F.coalesce(F.col("_attempts"), F.lit(0)).alias("attempts"),
        F.coalesce(F.col("_declined"), F.lit(0)).alias("declined"),
        F.coalesce(F.col("_unknown"), F.lit(0)).alias("unknown"),
    )


def attempts_per_order_distribution(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """How many distinct order ids have each number of payment attempts, zero included."""
    ids = _distinct_keys(orders, "ID_PEDIDO", "ID_PEDIDO")
    joined = ids.join(_attempts_per_id(payments), F.col("ID_PEDIDO") == F.col("_pk"), "left")
    attempts = F.coalesce(F.col("_attempts"), F.lit(0)).cast("bigint")
    return joined.groupBy(attempts.alias("attempts")).agg(F.count(F.lit(1)).alias("orders"))


def declined_legitimate_share_by_state(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per UF, the share of all exact-id order-payment pairs that were declined but legitimate.

    Both sides are collapsed per id before joining (payments to counts,
    orders to (id, UF) counts), so pairs are counted by multiplication and
    the join never materialises them.
    """
    pay = payments.where(F.col("id_pedido").isNotNull()).groupBy(F.col("id_pedido").alias("_pk")).agg(
        F.count(F.lit(1)).alias("_p"), F.count_if(declined_legitimate()).alias("_dl")
    )
    ords = orders.where(F.col("ID_PEDIDO").isNotNull()).groupBy("ID_PEDIDO", "UF").agg(
        F.count(F.lit(1)).alias("_o")
    )
    joined = ords.join(pay, F.col("ID_PEDIDO") == F.col("_pk"))
    agg = joined.groupBy("UF").agg(
        F.sum(F.col("_o") * F.col("_p")).alias("pairs"),
        F.sum(F.col("_o") * F.col("_dl")).alias("declined_legitimate"),
    )
    return agg.select(
        "UF",
        F.col("pairs").cast("bigint"),
        F.col("declined_legitimate").cast("bigint"),
        F.try_divide(F.col("declined_legitimate"), F.col("pairs")).alias("share"),
    )
