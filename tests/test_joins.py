"""Joins with frequent and null keys equal plain joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators.joins import join_unique_key


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_result_equals_a_plain_join(spark, how):
    key = F.when(F.col("id") % 10 == 0, None).when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, "lone").otherwise(F.col("id").cast("string"))
    rows = spark.range(3000).select("id", key.alias("k"))
    unique = spark.range(0, 3000, 2).select(F.col("id").cast("string").alias("u"), F.col("id").alias("v"))
    unique = unique.union(spark.createDataFrame([("hot", -1)], "u string, v long"))
    got = join_unique_key(rows, "k", unique, "u", how)
    plain = rows.join(unique, F.col("k") == F.col("u"), how)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, plain.collect()))


def test_a_frequent_key_is_not_shuffled(spark):
    rows = spark.range(0, 40_000, 1, 4).select("id", F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"))
    unique = rows.groupBy(F.col("k").alias("u")).agg(F.count("*").alias("n"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_unique_key(rows, "k", unique, "u").select("id", F.spark_partition_id().alias("p"))
        sizes = [r["count"] for r in joined.groupBy("p").count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 40_000 and max(sizes) < 12_000
