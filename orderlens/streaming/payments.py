"""Streaming transformations over arriving payments and orders.

Each function maps streaming DataFrames to a streaming DataFrame; the
runners in ``orderlens.streaming.core`` decide the sink and output mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.report import (
    filter_declined_legitimate,
    filter_order_year,
    join_orders_payments,
    project_report,
)

# Reference SQL (DuckDB): attempts per UTC processing hour and status.
HOURLY_PAYMENT_COUNTS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', data_processamento))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', data_processamento)) + INTERVAL 1 HOUR) AS window_end,
       status, count(*) AS attempts
FROM pagamentos WHERE data_processamento IS NOT NULL GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB): distinct payment rows.
DEDUPLICATED_PAYMENTS_SQL = "SELECT DISTINCT * FROM pagamentos"

# Reference SQL (DuckDB): orders and payments within seven days after the order.
ORDERS_PAYMENTS_WITHIN_SQL = """
SELECT o.ID_PEDIDO, o.UF, o.DATA_CRIACAO, p.forma_pagamento, p.status, p.data_processamento
FROM pedidos o JOIN pagamentos p ON o.ID_PEDIDO = p.id_pedido
WHERE p.data_processamento >= o.DATA_CRIACAO
  AND p.data_processamento <= timezone('UTC', timezone('UTC', o.DATA_CRIACAO) + INTERVAL 7 DAY)
"""

# Reference SQL (DuckDB): retry sessions split by more than 30 idle minutes.
RETRY_SESSIONS_SQL = """
WITH a AS (SELECT id_pedido, data_processamento AS t, status FROM pagamentos
           WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM a WINDOW w AS (PARTITION BY id_pedido ORDER BY t)),
n AS (SELECT *, sum(s) OVER (PARTITION BY id_pedido ORDER BY t RANGE UNBOUNDED PRECEDING) AS k FROM g)
SELECT id_pedido, min(t) AS session_start, max(t) + INTERVAL 30 MINUTE AS session_end, count(*) AS attempts,
       count(*) FILTER (WHERE status) AS approved,
       CASE WHEN count(*) FILTER (WHERE status) > 0 THEN 'approved' ELSE 'declined' END AS outcome
FROM n GROUP BY id_pedido, k
"""

# Reference SQL (DuckDB): fraud rate per method over 24-hour windows sliding every 6 hours.
SLIDING_FRAUD_RATE_SQL = """
WITH r AS (SELECT forma_pagamento, avaliacao_fraude.fraude AS f,
                  timezone('UTC', time_bucket(INTERVAL 6 HOUR, timezone('UTC', data_processamento))) AS b
           FROM pagamentos WHERE data_processamento IS NOT NULL AND avaliacao_fraude.fraude IS NOT NULL),
w AS (SELECT forma_pagamento, f, b - INTERVAL 6 HOUR * k AS window_start FROM r, range(4) t(k))
SELECT window_start, forma_pagamento, count(*) AS payments, count(*) FILTER (WHERE f) AS fraud,
       (count(*) FILTER (WHERE f))::DOUBLE / count(*) AS fraud_rate
FROM w GROUP BY 1, 2
"""

# Reference SQL (DuckDB): attempts and amounts per method and status.
METHOD_RUNNING_TOTALS_SQL = """
SELECT forma_pagamento, status, count(*) AS attempts, sum(valor_pagamento) AS amount
FROM pagamentos GROUP BY 1, 2
"""


def declined_legitimate_alerts(payments: DataFrame, orders: DataFrame, year: int = 2025) -> DataFrame:
    """Arriving payments joined to the static order table: the year's report pairs.

    A stream-static inner join: each micro-batch of qualifying payments is
    matched against the order rows of the year, with the report's columns.
    """
    pays = filter_declined_legitimate(payments).select("id_pedido", "forma_pagamento")
    orders_of_year = filter_order_year(orders, year).select(
        "ID_PEDIDO", "UF", "VALOR_UNITARIO", "QUANTIDADE", "DATA_CRIACAO"
    )
    return project_report(join_orders_payments(orders_of_year, pays))


def report_from_streams(orders: DataFrame, payments: DataFrame, year: int = 2025) -> DataFrame:
    """The report kept current while orders and payments both arrive as streams.

    A stream-stream inner join with no time bound: either side may arrive
    first, so both sides stay in the join state. Only the rows that can ever
    qualify (orders of the year, declined-legitimate payments, non-null keys)
    and only the columns the report needs are kept in state.
    """
    pays = (
        filter_declined_legitimate(payments)
        .where(F.col("id_pedido").isNotNull())
        .select(F.col("id_pedido").alias("_pk"), "forma_pagamento")
    )
    orders_of_year = filter_order_year(orders, year).select(
        "ID_PEDIDO", "UF", "VALOR_UNITARIO", "QUANTIDADE", "DATA_CRIACAO"
    )
    joined = orders_of_year.join(pays, F.col("ID_PEDIDO") == F.col("_pk"))
    return project_report(joined)


def _timed(payments: DataFrame, watermark: str | None) -> DataFrame:
    rows = payments.where(F.col("data_processamento").isNotNull())
    return rows.withWatermark("data_processamento", watermark) if watermark else rows


def hourly_payment_counts(payments: DataFrame, watermark: str | None = None) -> DataFrame:
    """Attempts per UTC clock hour of processing time and status (null status is a group).

    Without ``watermark`` no row is ever late and the result is kept
    complete (every window stays in state). With one, windows are final once
    the watermark passes their end, so the query can run in append mode with
    bounded state; rows later than the watermark are dropped.
    """
    windowed = _timed(payments, watermark).groupBy(
        F.window("data_processamento", "1 hour"), "status"
    )
    counts = windowed.agg(F.count(F.lit(1)).alias("attempts"))
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "status",
        "attempts",
    )


def deduplicated_payments(payments: DataFrame) -> DataFrame:
    """Each distinct payment row once, the first time it arrives (all six columns compared)."""
    return payments.dropDuplicates()


def orders_payments_within(orders: DataFrame, payments: DataFrame, days: int = 7) -> DataFrame:
    """Order and payment streams matched when the payment comes within ``days`` after the order.

    Bounds are inclusive, and a day is 24 hours in any time zone. The time condition lets Spark drop join state once
    watermarks are set on both inputs; without watermarks nothing is dropped
    and every pair is found whatever the arrival order.
    """
    o = orders.where(F.col("ID_PEDIDO").isNotNull() & F.col("DATA_CRIACAO").isNotNull()).select(
        "ID_PEDIDO", "UF", "DATA_CRIACAO"
    )
    p = payments.where(F.col("id_pedido").isNotNull() & F.col("data_processamento").isNotNull()).select(
        F.col("id_pedido").alias("_pk"), "forma_pagamento", "status", "data_processamento"
    )
    cond = (
        (F.col("ID_PEDIDO") == F.col("_pk"))
        & (F.col("data_processamento") >= F.col("DATA_CRIACAO"))
        & (F.col("data_processamento") <= F.col("DATA_CRIACAO") + F.make_interval(hours=F.lit(24 * days)))
    )
    return o.join(p, cond).select(
        "ID_PEDIDO", "UF", "DATA_CRIACAO", "forma_pagamento", "status", "data_processamento"
    )


def retry_sessions(payments: DataFrame, gap_minutes: int = 30, watermark: str | None = None) -> DataFrame:
    """Each order's attempts grouped into retry sessions separated by more than ``gap_minutes``.

    An attempt exactly ``gap_minutes`` after the previous one continues the
    session; one a microsecond later starts a new one. With a
    ``watermark``, sessions are emitted once closed (append mode) and their
    state is released.
    """
    attempts = _timed(payments, watermark).where(F.col("id_pedido").isNotNull())
    window_gap = f"{gap_minutes} minutes"
    sessions = attempts.groupBy("id_pedido", F.session_window("data_processamento", window_gap)).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status")).alias("approved")
    )
    outcome = F.when(F.col("approved") > 0, F.lit("approved")).otherwise(F.lit("declined"))
    return sessions.select(
        "id_pedido",
        F.col("session_window.start").alias("session_start"),
        F.col("session_window.end").alias("session_end"),
        "attempts",
        "approved",
        outcome.alias("outcome"),
    )


def sliding_fraud_rate(
    payments: DataFrame, length: str = "24 hours", slide: str = "6 hours", watermark: str | None = None
) -> DataFrame:
    """Fraud rate per method over sliding windows of processing time (aligned to UTC).

    ``watermark`` works as in ``hourly_payment_counts``.
    """
    rows = _timed(payments, watermark).where(F.col("avaliacao_fraude.fraude").isNotNull()).select("data_processamento", "forma_pagamento", F.col("avaliacao_fraude.fraude").alias("_fraud"))
    counts = rows.groupBy(F.window("data_processamento", length, slide), "forma_pagamento").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if("_fraud").alias("fraud")
    )
    return counts.select(
        F.col("window.start").alias("window_start"),
        "forma_pagamento",
        "payments",
        "fraud",
        F.try_divide(F.col("fraud"), F.col("payments")).alias("fraud_rate"),
    )


def method_running_totals(payments: DataFrame) -> DataFrame:
    """Running attempts and amounts per (method, status), both as stored."""
    return payments.groupBy("forma_pagamento", "status").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("valor_pagamento").alias("amount")
    )


def daily_counts_with_watermark(payments: DataFrame, delay: str = "1 day") -> DataFrame:
    """Payments per UTC day of processing time; payments later than ``delay`` behind the newest are dropped.

    In append mode a day is emitted once the watermark passes its end, and
    its state is then released, so state stays bounded however long the
    stream runs. The last days of a stream that ends are therefore never
    emitted: no later payment moves the watermark past them.
    """
    timed = _timed(payments, delay)
    counts = timed.groupBy(F.window("data_processamento", "1 day")).agg(F.count(F.lit(1)).alias("payments"))
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "payments"
    )
