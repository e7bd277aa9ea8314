"""Payment analytics: approval rates, retries, latency, fraud scores and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import cleaned_method, exact_seconds_between, normalized_key, seconds_between, utc_month
from orderlens.operators.joins import join_unique_key
from orderlens.session import checkpoint_root
from orderlens.sinks.scratch import saved

# Reference SQL (DuckDB): attempts and approval rate per UTC month and method.
APPROVAL_RATE_BY_METHOD_MONTH_SQL = """
SELECT strftime(timezone('UTC', data_processamento), '%Y-%m') AS mes, forma_pagamento,
       count(*) AS attempts,
       count(*) FILTER (WHERE status) AS approved,
       count(*) FILTER (WHERE NOT status) AS declined,
       count(*) FILTER (WHERE status IS NULL) AS unknown,
       CASE WHEN count(status) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE status))::DOUBLE / count(status) END AS approval_rate
FROM pagamentos WHERE data_processamento IS NOT NULL
GROUP BY 1, 2
"""

# Reference SQL (DuckDB): recovery of declined order ids by a later approval.
RETRY_RECOVERY_SQL = """
WITH d AS (SELECT DISTINCT * FROM pagamentos
           WHERE id_pedido IS NOT NULL AND status IS NOT NULL AND data_processamento IS NOT NULL),
f AS (SELECT id_pedido, count(*) AS declined_attempts, min(data_processamento) AS first_declined
      FROM d WHERE NOT status GROUP BY id_pedido),
r AS (SELECT f.id_pedido, min(d.data_processamento) AS recovered_at
      FROM f JOIN d ON d.id_pedido = f.id_pedido AND d.status AND d.data_processamento > f.first_declined
      GROUP BY f.id_pedido)
SELECT f.id_pedido, f.declined_attempts, f.first_declined, r.recovered_at IS NOT NULL AS recovered,
       r.recovered_at,
       CAST(floor((epoch_us(r.recovered_at) - epoch_us(f.first_declined)) / 1000000) AS BIGINT)
         AS seconds_to_recover
FROM f LEFT JOIN r ON f.id_pedido = r.id_pedido
"""

# Reference SQL (DuckDB): observed fraud rate per tenth of the score.
FRAUD_SCORE_CALIBRATION_SQL = """
SELECT CAST(least(floor(floor(avaliacao_fraude.score::DOUBLE * 100 + 0.5) / 10), 9) AS INTEGER) AS bucket,
       count(*) AS payments,
       count(*) FILTER (WHERE avaliacao_fraude.fraude) AS fraud,
       (count(*) FILTER (WHERE avaliacao_fraude.fraude))::DOUBLE / count(*) AS fraud_rate,
       avg(avaliacao_fraude.score::DOUBLE) AS mean_score
FROM pagamentos
WHERE avaliacao_fraude.fraude IS NOT NULL AND avaliacao_fraude.score IS NOT NULL
GROUP BY 1
"""

# Reference SQL (DuckDB): amounts more than four standard deviations from their method's mean.
PAYMENT_AMOUNT_ANOMALIES_SQL = """
WITH p AS (SELECT id_pedido, upper(trim(forma_pagamento)) AS metodo, valor_pagamento
           FROM pagamentos WHERE valor_pagamento IS NOT NULL AND forma_pagamento IS NOT NULL),
s AS (SELECT metodo, avg(valor_pagamento) AS m, stddev_pop(valor_pagamento) AS sd FROM p GROUP BY metodo)
SELECT p.id_pedido, p.metodo, p.valor_pagamento, (p.valor_pagamento - s.m) / s.sd AS z
FROM p JOIN s USING (metodo)
WHERE s.sd > 0 AND abs(p.valor_pagamento - s.m) > 4 * s.sd
"""

# Reference SQL (DuckDB): exact nearest-rank latency percentiles per method.
PAYMENT_LATENCY_PERCENTILES_SQL = """
WITH l AS (SELECT p.forma_pagamento,
                  (epoch_us(p.data_processamento) - epoch_us(o.DATA_CRIACAO)) / 1e6 AS latency
           FROM pedidos o JOIN pagamentos p ON o.ID_PEDIDO = p.id_pedido
           WHERE o.DATA_CRIACAO IS NOT NULL AND p.data_processamento IS NOT NULL)
SELECT forma_pagamento, count(*) AS pairs,
       quantile_disc(latency, 0.5) AS p50, quantile_disc(latency, 0.95) AS p95,
       min(latency) AS min_latency, max(latency) AS max_latency
FROM l GROUP BY forma_pagamento
"""

# Reference SQL (DuckDB): the curated payment table.
PAYMENTS_CURATED_BY_MONTH_SQL = """
SELECT DISTINCT lower(trim(id_pedido)) AS id_pedido,
       CASE WHEN upper(trim(strip_accents(forma_pagamento))) <> ''
            THEN upper(trim(strip_accents(forma_pagamento))) END AS forma_pagamento,
       valor_pagamento, status, data_processamento, avaliacao_fraude,
       strftime(timezone('UTC', data_processamento), '%Y-%m') AS mes
FROM pagamentos WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL
"""


def curated_payments(payments: DataFrame) -> DataFrame:
    """Payments with an id and a processing time, keys and methods cleaned, exact copies collapsed.

    The id is trimmed and lower-cased (the spelling orders use), the method
    trimmed, upper-cased and stripped of accents (empty becomes null);
    ``mes`` is the UTC processing month. Rows equal after cleaning collapse.
    """
    base = payments.where(F.col("id_pedido").isNotNull() & F.col("data_processamento").isNotNull())
    cleaned = base.select(
        normalized_key("id_pedido").alias("id_pedido"),
        cleaned_method("forma_pagamento").alias("forma_pagamento"),
        "valor_pagamento",
        "status",
        "data_processamento",
        "avaliacao_fraude",
        utc_month("data_processamento").alias("mes"),
    )
    return cleaned.distinct()


def approval_rate_by_method_month(payments: DataFrame) -> DataFrame:
    """Attempts, approvals, declines and unknowns per UTC processing month and method."""
    base = payments.where(F.col("data_processamento").isNotNull()).withColumn(
        "mes", utc_month("data_processamento")
    )
    agg = base.groupBy("mes", "forma_pagamento").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status")).alias("approved"),
        F.count_if(~F.col("status")).alias("declined"),
        F.count_if(F.col("status").isNull()).alias("unknown"),
    )
    decided = F.col("approved") + F.col("declined")
    rate = F.when(decided > 0, F.try_divide(F.col("approved").cast("double"), decided))
    return agg.withColumn("approval_rate", rate)


def retry_recovery(payments: DataFrame) -> DataFrame:
    """Per order id with a declined attempt: whether and when a later attempt was approved.

    Expressed as aggregations and one join rather than a window, so an order
    id holding a large share of all attempts is pre-aggregated map-side, and
    its approvals are joined apart from the rest.
    """
    attempts = payments.where(
        F.col("id_pedido").isNotNull() & F.col("status").isNotNull() & F.col("data_processamento").isNotNull()
    )
    declined = (
        attempts.where(~F.col("status"))
        .select("id_pedido", "forma_pagamento", "valor_pagamento", "status", "data_processamento", "avaliacao_fraude")
        .distinct()
        .groupBy("id_pedido")
        .agg(F.count(F.lit(1)).alias("declined_attempts"), F.min("data_processamento").alias("first_declined"))
    )
    approvals = attempts.where(F.col("status")).select(
        F.col("id_pedido").alias("_id"), F.col("data_processamento").alias("_t")
    )
    recovered = (
        join_unique_key(approvals, "_id", declined, "id_pedido")
        .where(F.col("_t") > F.col("first_declined"))
        .groupBy("id_pedido")
        .agg(F.min("_t").alias("recovered_at"))
    )
    out = declined.join(recovered, "id_pedido", "left")
    return out.select(
        "id_pedido",
        "declined_attempts",
        "first_declined",
        F.col("recovered_at").isNotNull().alias("recovered"),
        "recovered_at",
        seconds_between("first_declined", "recovered_at").alias("seconds_to_recover"),
    )


def fraud_score_calibration(payments: DataFrame) -> DataFrame:
    """Observed fraud rate per tenth of the fraud score (bucket 9 includes 1.0)."""
    score = F.col("avaliacao_fraude.score").cast("double")
    fraud = F.col("avaliacao_fraude.fraude")
    h = F.floor(score * F.lit(100.0) + F.lit(0.5))
    bucket = F.least(F.floor(h / F.lit(10)), F.lit(9)).cast("int")
    base = payments.where(fraud.isNotNull() & score.isNotNull()).select(
        bucket.alias("bucket"), fraud.alias("fraude"), score.alias("score")
    )
    return base.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("fraude")).alias("fraud"),
        F.try_divide(F.count_if(F.col("fraude")), F.count(F.lit(1))).alias("fraud_rate"),
        F.avg("score").alias("mean_score"),
    )


def payment_amount_anomalies(payments: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Payments more than ``threshold`` population standard deviations from their method's mean.

    The per-method statistics are written first, so the planner knows how small
    they are before it decides to move any payment.
    """
    base = payments.where(F.col("valor_pagamento").isNotNull() & F.col("forma_pagamento").isNotNull()).select(
        "id_pedido", F.upper(F.trim("forma_pagamento")).alias("metodo"), "valor_pagamento"
    )
    stats = base.groupBy("metodo").agg(
        F.avg("valor_pagamento").alias("_mean"), F.stddev_pop("valor_pagamento").alias("_sd")
    )
    joined = base.join(saved(stats, "method-statistics"), "metodo")
    deviation = F.col("valor_pagamento") - F.col("_mean")
    return joined.where((F.col("_sd") > 0) & (F.abs(deviation) > F.lit(threshold) * F.col("_sd"))).select(
        "id_pedido", "metodo", "valor_pagamento", F.try_divide(deviation, F.col("_sd")).alias("z")
    )


def order_payment_latencies(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Seconds from order creation to payment processing for every exact-id pair.

    Order rows and payment rows multiply as in the inner join, one output row
    per pair; an id with very many attempts is a skewed join key that
    adaptive execution splits.
    """
    order_times = orders.where(F.col("ID_PEDIDO").isNotNull() & F.col("DATA_CRIACAO").isNotNull()).select(
        F.col("ID_PEDIDO").alias("_ok"), "DATA_CRIACAO"
    )
    pays = payments.where(F.col("id_pedido").isNotNull() & F.col("data_processamento").isNotNull()).select(
        "id_pedido", "forma_pagamento", "data_processamento"
    )
    joined = order_times.join(pays, F.col("_ok") == F.col("id_pedido"))
    return joined.select(
        "forma_pagamento", exact_seconds_between("DATA_CRIACAO", "data_processamento").alias("latency")
    )


def nearest_rank_percentiles(
    values: DataFrame, group: str, value: str, percents: dict[str, int], accuracy: int = 10_000
) -> DataFrame:
    """Exact nearest-rank percentiles per group without holding a group in one task.

    For percentile ``p`` of a group of ``n`` values the answer is the
    ``k = ceil(p n)``-th smallest value. An approximate quantile sketch (rank
    error at most ``n / accuracy``) first brackets each answer between two
    values. One aggregation then counts, per group and percentile, the values
    below the bracket and each distinct value inside it; a running count over
    that small result finds the exact ``k``-th value. Only about
    ``6 n / accuracy`` values per group and percentile are ever ordered
    together. ``percents`` maps output names to integer percents.
    """
    names = list(percents)
    margin = 3.0 / accuracy
    probes = []
    for name in names:
        pct = percents[name] / 100.0
        probes += [max(pct - margin, 0.0), min(pct + margin, 1.0)]
    base = values.select(F.col(group).alias("_g"), F.col(value).alias("_v"))
    totals = base.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", probes, accuracy).alias("_q")
    )
    # Written first, so that the planner sees how few groups there are before it moves any value.
    totals = saved(totals, "percentile-brackets")
    joined = base.join(totals.withColumnRenamed("_g", "_tg"), F.col("_g").eqNullSafe(F.col("_tg")))
    brackets = F.array(
        *[
            F.struct(
                F.lit(i).alias("p"),
                F.lit(percents[name]).alias("pct"),
                F.col("_q")[2 * i].alias("lo"),
                F.col("_q")[2 * i + 1].alias("hi"),
            )
            for i, name in enumerate(names)
        ]
    )
    placed = joined.select("_g", "_n", "_v", F.explode(brackets).alias("_b")).select(
        "_g",
        "_n",
        F.col("_b.p").alias("_p"),
        F.col("_b.pct").alias("_pct"),
        F.when(F.col("_v") < F.col("_b.lo"), 0).when(F.col("_v") <= F.col("_b.hi"), 1).otherwise(2).alias("_zone"),
        "_v",
    )
    counts = (
        placed.where(F.col("_zone") < 2)
        .withColumn("_bv", F.when(F.col("_zone") == 1, F.col("_v")))
        .groupBy("_g", "_n", "_p", "_pct", "_zone", "_bv")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = Window.partitionBy("_g", "_p").orderBy("_zone", "_bv").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    k = F.expr("(_n * _pct + 99) div 100")
    picked = (
        counts.withColumn("_cum", F.sum("_c").over(running))
        .where((F.col("_zone") == 1) & (F.col("_cum") >= k))
        .groupBy("_g", "_n")
        .pivot("_p", list(range(len(names))))
        .agg(F.min("_bv"))
    )
    result = totals.select(F.col("_g").alias("_rg"), "_n").join(
        picked.drop("_n"), F.col("_rg").eqNullSafe(F.col("_g")), "left"
    )
    return result.select(
        F.col("_rg").alias(group), F.col("_n").alias("n"), *[F.col(str(i)).alias(name) for i, name in enumerate(names)]
    )


def payment_latency_percentiles(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 95th percentile of order-to-payment latency per method.

    The latency pairs feed several passes (sketch, counts, brackets), so they
    are computed once and checkpointed to the session's checkpoint folder
    instead of repeating the join for every pass.
    """
    checkpoint_root(orders.sparkSession)
    lat = order_payment_latencies(orders, payments).checkpoint(eager=True)
    stats = lat.groupBy(F.col("forma_pagamento").alias("_m")).agg(
        F.min("latency").alias("min_latency"), F.max("latency").alias("max_latency")
    )
    pct = nearest_rank_percentiles(lat, "forma_pagamento", "latency", {"p50": 50, "p95": 95})
    out = pct.join(stats, pct["forma_pagamento"].eqNullSafe(stats["_m"]))
    return out.select(
        "forma_pagamento", F.col("n").cast("bigint").alias("pairs"), "p50", "p95", "min_latency", "max_latency"
    )


def approx_latency_quantiles(orders: DataFrame, payments: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 95th and 99th latency percentiles per method (rank error 1/accuracy)."""
    lat = order_payment_latencies(orders, payments)
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    agg = lat.groupBy("forma_pagamento").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
    return agg.select(
        "forma_pagamento",
        "pairs",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_ids(payments: DataFrame, share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Order ids holding at least ``share`` of the non-null payment rows.

    Candidates come from Spark's frequent-items sketch (a distributed
    Misra-Gries summary that misses no id above ``support``; it returns at
    most about ``1 / support`` ids). Their rows are then counted exactly, so
    ``est_rows`` is exact for every returned id.
    """
    rows = payments.where(F.col("id_pedido").isNotNull()).select("id_pedido")
    candidates = rows.freqItems(["id_pedido"], support).first()[0] or []
    total = rows.count()
    if not candidates or total == 0:
        return rows.limit(0).select("id_pedido", F.lit(0).cast("bigint").alias("est_rows"))
    counted = rows.where(F.col("id_pedido").isin(list(candidates))).groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("est_rows")
    )
    return counted.where(F.col("est_rows") >= F.lit(share * total))


def approx_distinct_customers_by_state(orders: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++, relative error ``rsd``) and exact rows per UF."""
    return orders.groupBy("UF").agg(
        F.approx_count_distinct("ID_CLIENTE", rsd).alias("customers"),
        F.count(F.lit(1)).alias("orders"),
    )
