"""Hours in which a payment method declined legitimate payments far more often than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import cleaned_method

HOUR = 3600

# Reference SQL (DuckDB): each hour against the 28 days before it.
PAYMENT_DECLINE_INCIDENTS_SQL = """
WITH p AS (SELECT nullif(upper(trim(strip_accents(forma_pagamento))), '') AS metodo, date_trunc('hour', data_processamento) AS hora,
                  id_pedido, bool_or(status) AS paid
           FROM pagamentos WHERE id_pedido IS NOT NULL AND status IS NOT NULL AND data_processamento IS NOT NULL
             AND NOT avaliacao_fraude.fraude GROUP BY ALL),
h AS (SELECT hora, metodo, count(*) AS orders, count(*) FILTER (WHERE NOT paid) AS declined_orders
      FROM p WHERE metodo IS NOT NULL GROUP BY ALL),
u AS (SELECT h.hora, h.metodo, h.orders, h.declined_orders, (sum(e.declined_orders) + 1) / (sum(e.orders) + 2) AS usual_rate
      FROM h LEFT JOIN h e ON e.metodo = h.metodo AND e.hora < h.hora AND e.hora >= h.hora - INTERVAL 672 HOUR GROUP BY ALL),
z AS (SELECT *, (declined_orders - orders * usual_rate) / sqrt(orders * usual_rate * (1 - usual_rate)) AS z FROM u),
a AS (SELECT *, coalesce(z > 4, false) AS alarm FROM z),
r AS (SELECT *, hora - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY metodo, alarm ORDER BY hora) AS run FROM a)
SELECT hora, metodo, orders, declined_orders, usual_rate, z, alarm,
       CASE WHEN alarm THEN min(hora) OVER (PARTITION BY metodo, alarm, run) END AS incident_start
FROM r
"""


def decline_incidents(payments: DataFrame, days: int = 28, alarm_above: float = 4.0) -> DataFrame:
    """Per payment method and UTC hour with legitimate payments: orders, declined orders and whether that is alarming.

    An order is declined in an hour if none of its payments by that method was approved then, so retries
    carry no weight. ``usual_rate`` is the share of declined orders in the ``days`` before, drawn slightly
    towards one half, and null without any; ``z`` is the distance from it in standard deviations. An
    unbroken run of hours with ``alarm`` is one incident, named by its ``incident_start``. Only earlier
    hours count, so late payments never change what was reported before them. The windows see one row
    per method and hour, however many payments there are.
    """
    judged = payments.where(~F.col("avaliacao_fraude.fraude")).dropna(subset=["id_pedido", "status", "data_processamento"])
    hour = F.floor(F.unix_seconds("data_processamento") / HOUR)
    orders = judged.groupBy(cleaned_method("forma_pagamento").alias("metodo"), hour.alias("_hour"), "id_pedido").agg(F.bool_or("status").alias("_paid"))
    hours = orders.dropna(subset=["metodo"]).groupBy("metodo", "_hour").agg(F.count("*").alias("orders"), F.count_if(~F.col("_paid")).alias("declined_orders"))

    before = Window.partitionBy("metodo").orderBy("_hour").rangeBetween(-24 * days, -1)
    usual = (F.sum("declined_orders").over(before) + 1) / (F.sum("orders").over(before) + 2)
    expected = F.col("orders") * F.col("usual_rate")
    z = (F.col("declined_orders") - expected) / F.sqrt(expected * (1 - F.col("usual_rate")))
    rated = hours.withColumn("usual_rate", usual).withColumn("z", z).withColumn("alarm", F.coalesce(F.col("z") > alarm_above, F.lit(False)))
    # Hours that follow each other keep the same distance from their number.
    run = F.col("_hour") - F.row_number().over(Window.partitionBy("metodo", "alarm").orderBy("_hour"))
    start = F.min("_hour").over(Window.partitionBy("metodo", "alarm", "_run"))
    incidents = rated.withColumn("_run", run).withColumn("_start", F.when(F.col("alarm"), start))
    return incidents.select(
        F.timestamp_seconds(F.col("_hour") * HOUR).alias("hora"), "metodo", "orders", "declined_orders", "usual_rate", "z", "alarm",
        F.timestamp_seconds(F.col("_start") * HOUR).alias("incident_start"),
    )
