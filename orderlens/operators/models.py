"""Fraud models and customer segments on Spark ML.

Everything trains and scores with ``pyspark.ml`` estimators, which are
distributed: features are assembled per row on the executors and the
learners aggregate statistics across partitions.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import cleaned_code, cleaned_method, exact_seconds_between, order_total, utc_clock
from orderlens.operators.joins import join_unique_key
from orderlens.operators.ranking import running_totals
from orderlens.schemas import PAYMENT_COLUMNS, PAYMENT_METHODS
from orderlens.sinks.scratch import saved

# Payments processed before this instant train the classifier; later ones test it.
TRAINING_CUTOFF = datetime(2025, 10, 1, tzinfo=timezone.utc)

NUMERIC_FEATURES = [
    "score",
    "score_missing",
    "amount",
    "amount_missing",
    "status_code",
    "hour",
    "order_total",
    "order_missing",
    "amount_ratio",
    "latency_days",
]

# Reference SQL (DuckDB): the fraud-score threshold with the best F1.
FRAUD_THRESHOLD_SEARCH_SQL = """
WITH d AS (SELECT DISTINCT * FROM pagamentos
           WHERE avaliacao_fraude.score IS NOT NULL AND avaliacao_fraude.fraude IS NOT NULL),
s AS (SELECT avaliacao_fraude.score AS t, count(*) FILTER (WHERE avaliacao_fraude.fraude) AS pos,
             count(*) FILTER (WHERE NOT avaliacao_fraude.fraude) AS neg FROM d GROUP BY 1),
c AS (SELECT t, sum(pos) OVER (ORDER BY t DESC) AS tp, sum(neg) OVER (ORDER BY t DESC) AS fp,
             sum(pos) OVER () - sum(pos) OVER (ORDER BY t DESC) AS fn FROM s)
SELECT t AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       tp / (tp + fp) AS precision, tp / (tp + fn) AS recall, 2 * tp / (2 * tp + fp + fn) AS f1
FROM c ORDER BY f1 DESC, t ASC LIMIT 1
"""


def labelled_payments(payments: DataFrame) -> DataFrame:
    """Distinct payments with a fraud verdict and a processing time."""
    return payments.distinct().where(
        F.col("avaliacao_fraude.fraude").isNotNull() & F.col("data_processamento").isNotNull()
    )


def order_features(orders: DataFrame) -> DataFrame:
    """One row per order id: its total, state and earliest creation time.

    Versions of an id are collapsed (largest total, first state in binary
    order, earliest creation) so enriching a payment never multiplies it.
    """
    return (
        orders.where(F.col("ID_PEDIDO").isNotNull())
        .groupBy(F.col("ID_PEDIDO").alias("_oid"))
        .agg(
            F.max(order_total()).alias("order_total"),
            F.min(cleaned_code("UF")).alias("uf"),
            F.min("DATA_CRIACAO").alias("created"),
        )
    )


def payment_features(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment rows with model features (everything but the fraud verdict itself)."""
    enriched = join_unique_key(payments, "id_pedido", order_features(orders), "_oid", "left")
    method, state = cleaned_method("forma_pagamento"), F.col("uf")
    score = F.col("avaliacao_fraude.score").cast("double")
    amount = F.col("valor_pagamento")
    return enriched.select(
        *PAYMENT_COLUMNS,
        F.coalesce(score, F.lit(-1.0)).alias("score"),
        score.isNull().cast("double").alias("score_missing"),
        F.coalesce(amount, F.lit(0.0)).alias("amount"),
        amount.isNull().cast("double").alias("amount_missing"),
        F.when(F.col("status").isNull(), F.lit(-1.0)).otherwise(F.col("status").cast("double")).alias("status_code"),
        F.hour(utc_clock("data_processamento")).cast("double").alias("hour"),
        F.coalesce(F.col("order_total"), F.lit(0.0)).alias("order_total"),
        F.col("order_total").isNull().cast("double").alias("order_missing"),
        F.coalesce(F.try_divide(amount, F.col("order_total")), F.lit(-1.0)).alias("amount_ratio"),
        F.coalesce(exact_seconds_between("created", "data_processamento") / F.lit(86400.0), F.lit(0.0)).alias(
            "latency_days"
        ),
        # Free text is reduced to codes here, so the indexer never has to hold more than a few hundred values.
        F.when(method.isin(*PAYMENT_METHODS), method).otherwise(F.lit("?")).alias("method"),
        F.when(state.rlike("^[A-Z]{2}$"), state).otherwise(F.lit("?")).alias("uf"),
    )


def fraud_pipeline(seed: int = 11) -> Pipeline:
    """Indexing, one-hot encoding, assembly and a gradient-boosted tree classifier."""
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["method", "uf"], outputCols=["method_idx", "uf_idx"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["method_idx", "uf_idx"], outputCols=["method_vec", "uf_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=[*NUMERIC_FEATURES, "method_vec", "uf_vec"], outputCol="features", handleInvalid="keep"
            ),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=6, maxDepth=4, stepSize=0.3, seed=seed),
        ]
    )


def train_fraud_model(payments: DataFrame, orders: DataFrame, cutoff: datetime = TRAINING_CUTOFF) -> PipelineModel:
    """Fits the fraud classifier on labelled payments processed before ``cutoff``."""
    labelled = payment_features(saved(labelled_payments(payments), "labelled-payments"), orders)
    training = labelled.where(F.col("data_processamento") < F.lit(cutoff)).withColumn(
        "label", F.col("avaliacao_fraude.fraude").cast("double")
    )
    # The learners pass over the training rows many times; keep them instead of
    # recomputing the de-duplication and the order join on every pass.
    training = training.persist()
    try:
        return fraud_pipeline().fit(training)
    finally:
        training.unpersist()


def score_payments(model: PipelineModel, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments with ``probability``: the model's chance that the payment is fraud."""
    scored = model.transform(payment_features(payments, orders))
    return scored.withColumn("probability", vector_to_array(F.col("probability"))[1])


def fraud_classifier(payments: DataFrame, orders: DataFrame, model_path: str | None = None) -> DataFrame:
    """Trains on older labelled payments and scores the newer ones.

    The fitted model is saved to ``model_path`` when given, for later scoring
    (including on a stream).
    """
    model = train_fraud_model(payments, orders)
    if model_path:
        model.write().overwrite().save(model_path)
    test = labelled_payments(payments).where(F.col("data_processamento") >= F.lit(TRAINING_CUTOFF))
    scored = score_payments(model, test, orders)
    return scored.select(
        "id_pedido", "data_processamento", F.col("avaliacao_fraude.fraude").alias("fraude"), "probability"
    )


def isotonic_score_calibration(payments: DataFrame) -> DataFrame:
    """Non-decreasing least-squares fit of the fraud verdict on the score, one row per score.

    Rows are first reduced to one weighted point per distinct score (mean
    verdict, row count), which gives the same fit; Spark's isotonic
    regression then pools adjacent violators in parallel per partition and
    merges the pooled blocks.
    """
    rows = payments.distinct().where(
        F.col("avaliacao_fraude.score").isNotNull() & F.col("avaliacao_fraude.fraude").isNotNull()
    )
    points = rows.groupBy(F.col("avaliacao_fraude.score").alias("score")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(F.col("avaliacao_fraude.fraude").cast("double")).alias("label"),
    )
    prepared = points.withColumn("x", F.col("score").cast("double")).withColumn("w", F.col("row_count").cast("double"))
    model = IsotonicRegression(featuresCol="x", labelCol="label", weightCol="w", isotonic=True).fit(prepared)
    fitted = model.transform(prepared)
    return fitted.select("score", "row_count", F.col("prediction").alias("calibrated"))


def fraud_threshold_search(payments: DataFrame) -> DataFrame:
    """The score threshold whose ``score >= t`` rule best matches the verdict by F1.

    Per distinct score, fraud and legitimate counts are aggregated; true and
    false positives for each threshold are suffix sums over scores in
    descending order, computed with distributed running totals.
    """
    rows = payments.distinct().where(
        F.col("avaliacao_fraude.score").isNotNull() & F.col("avaliacao_fraude.fraude").isNotNull()
    )
    per_score = rows.groupBy(F.col("avaliacao_fraude.score").alias("threshold")).agg(
        F.count_if(F.col("avaliacao_fraude.fraude")).alias("pos"),
        F.count_if(~F.col("avaliacao_fraude.fraude")).alias("neg"),
    )
    descending = per_score.withColumn("_desc", -F.col("threshold"))
    cum = running_totals(descending, ["_desc"], ["pos", "neg"])
    # One scalar: the number of fraud rows, which every threshold's misses are counted against.
    positives = cum.agg(F.coalesce(F.max("_cum_pos"), F.lit(0))).first()[0]
    tp, fp = F.col("_cum_pos"), F.col("_cum_neg")
    fn = F.lit(positives) - tp
    scored = cum.select(
        "threshold",
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
    )
    return scored.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1)


def customer_features(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer: orders, revenue, declined payments and mean fraud score of their payments."""
    per_payment_id = payments.where(F.col("id_pedido").isNotNull()).groupBy(F.col("id_pedido").alias("_pid")).agg(
        F.count_if(~F.col("status")).alias("_declines"),
        F.sum(F.col("avaliacao_fraude.score").cast("double")).alias("_score_sum"),
        F.count(F.col("avaliacao_fraude.score")).alias("_score_n"),
    )
    per_order = (
        orders.where(F.col("ID_CLIENTE").isNotNull() & F.col("ID_PEDIDO").isNotNull())
        .distinct()
        .groupBy("ID_CLIENTE", "ID_PEDIDO")
        .agg(F.sum(order_total()).alias("_revenue"))
    )
    joined = per_order.join(per_payment_id, F.col("ID_PEDIDO") == F.col("_pid"), "left")
    return joined.groupBy("ID_CLIENTE").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("_declines"), F.lit(0)).cast("bigint").alias("declines"),
        F.coalesce(F.try_divide(F.sum("_score_sum"), F.sum("_score_n")), F.lit(0.0)).alias("mean_score"),
    )


def customer_segments(orders: DataFrame, payments: DataFrame, k: int = 4, seed: int = 5) -> DataFrame:
    """Customers clustered with k-means on standardised behaviour features."""
    features = customer_features(orders, payments).withColumn(
        "log_revenue", F.signum("revenue") * F.log1p(F.abs("revenue"))
    )
    cols = ["orders", "log_revenue", "declines", "mean_score"]
    assembled = VectorAssembler(inputCols=cols, outputCol="_raw").transform(features)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    prepared = scaled.transform(assembled)
    model = KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed).fit(prepared)
    return model.transform(prepared).select(
        "ID_CLIENTE", F.col("segment").cast("int"), "orders", "revenue", "declines", "mean_score"
    )


def flag_payments(model: PipelineModel, payments: DataFrame, orders: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Scores payments (a batch or a stream) and flags those above ``threshold``.

    On a stream this is a stream-static left join to the per-order features
    followed by the fitted pipeline, applied to each micro-batch.
    """
    scored = score_payments(model, payments, orders)
    return scored.select(
        "id_pedido",
        "forma_pagamento",
        "valor_pagamento",
        "data_processamento",
        "probability",
        (F.col("probability") > F.lit(threshold)).alias("flagged"),
    )
