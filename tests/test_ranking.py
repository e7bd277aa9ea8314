"""Distributed numbering and running totals agree with plain windows, also for a hot key."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import running_totals, sequence_within


def test_sequence_within_splits_a_hot_key(spark):
    # One key holds a third of the rows; ties in time are broken by the id.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 101).alias("k"),
        (F.col("id") % 97).alias("t"),
        F.col("id").cast("string").alias("u"),
    )
    got = sequence_within(df, "k", ["t", "u"], "t", num_partitions=8)
    w = Window.partitionBy("k").orderBy("t", "u")
    expected = df.select("k", "t", "u", F.row_number().over(w).alias("_seq"), F.lag("t").over(w).alias("_prev"))
    key = ["k", "t", "u", "_seq", "_prev"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, expected.select(*key).collect()))


def test_running_totals_match_a_global_window(spark):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("o"), (F.col("id") % 13).alias("v"))
    got = running_totals(df, ["o"], ["v"], num_partitions=6)
    w = Window.orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = df.select("o", F.sum("v").over(w).alias("_cum_v"))
    assert sorted(map(tuple, got.select("o", "_cum_v").collect())) == sorted(map(tuple, expected.collect()))
