"""Ordered numbering within a key that stays balanced when one key is huge.

``Window.partitionBy(key)`` sends every row of a key to one task. When one
customer or order id holds a large share of all rows, that task becomes the
whole job. ``sequence_within`` instead range-partitions on (key, order), so a
hot key is spread over many tasks, numbers rows inside each task, and then
corrects the numbers with per-(task, key) offsets computed from a small
aggregate of one row per task and key.

The range-partitioned rows are checkpointed to the session's reliable
checkpoint folder before they are used twice: partition ids must mean the same
rows in both uses, even if an executor is lost and work is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpoint_root


def sequence_within(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``_seq`` (1-based position within ``key`` by ``order``) and ``_prev``.

    ``_prev`` is the ``carry`` value of the previous row of the same key
    (null for the first). ``order`` must make rows of a key distinct, as a
    unique key column does, so positions are well defined.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = (
        df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order])
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # Position and predecessor inside one range partition.
    local_w = Window.partitionBy("_pid", key).orderBy(*order)
    local = ranged.withColumn("_rn", F.row_number().over(local_w)).withColumn(
        "_lprev", F.lag(carry).over(local_w)
    )
    # One row per (partition, key): its row count and its last carried value.
    last_key = F.struct(*[F.col(c) for c in order])
    bounds = ranged.groupBy("_pid", key).agg(
        F.count(F.lit(1)).alias("_cnt"), F.max_by(F.col(carry), last_key).alias("_last")
    )
    before = Window.partitionBy(key).orderBy("_pid")
    offsets = bounds.select(
        F.col("_pid").alias("_opid"),
        F.col(key).alias("_okey"),
        F.coalesce(
            F.sum("_cnt").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
        F.lag("_last").over(before).alias("_plast"),
    )
    joined = local.join(
        offsets, (F.col("_pid") == F.col("_opid")) & F.col(key).eqNullSafe(F.col("_okey"))
    )
    seq = F.col("_off") + F.col("_rn")
    prev = F.when(F.col("_rn") == 1, F.col("_plast")).otherwise(F.col("_lprev"))
    return joined.withColumn("_seq", seq).withColumn("_prev", prev).drop(
        "_pid", "_rn", "_lprev", "_opid", "_okey", "_off", "_plast"
    )


def running_totals(
    df: DataFrame,
    order: Sequence[str],
    values: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``_cum_<v>``: the sum of ``v`` over all rows up to and including this one.

    A global running total in ``order`` (which must be unique per row),
    computed without moving all rows into one task: range partitions are
    summed locally and shifted by the totals of the partitions before them.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = (
        df.repartitionByRange(n, *[F.col(c) for c in order])
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged
    for v in values:
        local = local.withColumn(f"_l_{v}", F.sum(v).over(local_w))
    totals = ranged.groupBy("_pid").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    # At most one row per partition: a window without a key is bounded here.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_opid"),
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values],
    )
    joined = local.join(F.broadcast(offsets), F.col("_pid") == F.col("_opid"))
    for v in values:
        joined = joined.withColumn(f"_cum_{v}", F.col(f"_o_{v}") + F.col(f"_l_{v}"))
    return joined.drop("_pid", "_opid", *[f"_l_{v}" for v in values], *[f"_o_{v}" for v in values])
