"""Publishing replaces a table only after the new one is complete."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.schemas import REPORT_SCHEMA
from orderlens.sinks.publish import publish_parquet, publish_partitions, publish_table_set, restore_interrupted


def test_rerun_replaces_whole_table(spark, tmp_path):
    target = str(tmp_path / "report")
    publish_parquet(spark.range(10).withColumn("v", F.lit("old")), target)
    publish_parquet(spark.range(3).withColumn("v", F.lit("new")), target)
    rows = spark.read.parquet(target).collect()
    assert len(rows) == 3 and {r.v for r in rows} == {"new"}


def test_empty_result_keeps_schema(spark, tmp_path):
    target = str(tmp_path / "report")
    publish_parquet(spark.createDataFrame([], REPORT_SCHEMA), target)
    back = spark.read.parquet(target)
    assert back.count() == 0 and back.schema == REPORT_SCHEMA


def test_failed_write_keeps_previous_table(spark, tmp_path):
    target = str(tmp_path / "report")
    publish_parquet(spark.range(5), target)
    failing = spark.range(100).withColumn("x", F.expr("assert_true(id < 50)"))
    with pytest.raises(Exception):
        publish_parquet(failing, target)
    assert spark.read.parquet(target).count() == 5
    assert not [p for p in tmp_path.iterdir() if ".staging-" in p.name]


def test_stop_before_swap_keeps_previous_table(spark, tmp_path):
    target = str(tmp_path / "report")
    publish_parquet(spark.range(5), target)
    with pytest.raises(RuntimeError):
        publish_parquet(spark.range(7), target, fail_before_swap=True)
    assert spark.read.parquet(target).count() == 5


def test_table_set_changes_parts_together(spark, tmp_path):
    target = str(tmp_path / "table")
    publish_table_set(spark, {"data": (spark.range(2), None), "files": (spark.range(1), None)}, target)
    with pytest.raises(RuntimeError):
        publish_table_set(
            spark, {"data": (spark.range(9), None), "files": (spark.range(9), None)}, target, fail_before_swap=True
        )
    assert spark.read.parquet(f"{target}/data").count() == 2
    assert spark.read.parquet(f"{target}/files").count() == 1


def test_failure_between_the_two_renames_restores_the_previous_table(spark, tmp_path, monkeypatch):
    from orderlens.sinks import publish

    target = str(tmp_path / "report")
    publish_parquet(spark.range(5), target)
    real_fs = publish._fs

    class StagingRenameFails:
        """Delegates to the real file system but refuses to move the staging folder into place."""

        def __init__(self, fs):
            self._fs = fs

        def __getattr__(self, name):
            return getattr(self._fs, name)

        def rename(self, src, dst):
            if ".staging-" in src.toString():
                return False
            return self._fs.rename(src, dst)

    def failing_fs(session, path):
        fs, hpath = real_fs(session, path)
        return StagingRenameFails(fs), hpath

    monkeypatch.setattr(publish, "_fs", failing_fs)
    with pytest.raises(RuntimeError, match="previous one was restored"):
        publish_parquet(spark.range(9), target)
    monkeypatch.setattr(publish, "_fs", real_fs)
    assert spark.read.parquet(target).count() == 5
    assert not [p for p in tmp_path.iterdir() if ".staging-" in p.name]


def test_the_latest_copy_returns_after_a_kill_between_the_renames(spark, tmp_path):
    target = tmp_path / "report"
    for rows in (2, 3, 4):
        publish_parquet(spark.range(rows), str(target))
    target.rename(tmp_path / ".report.previous-killed")
    assert restore_interrupted(spark, str(target)) and not restore_interrupted(spark, str(target))
    assert spark.read.parquet(str(target)).count() == 4


def test_only_the_named_partitions_are_replaced(spark, tmp_path):
    target = str(tmp_path / "table")
    rows = spark.range(6).select("id", F.concat(F.lit("p"), F.col("id") % 3).alias("part"))
    publish_parquet(rows, target, ["part"])
    untouched = {p.name for p in (tmp_path / "table" / "part=p0").iterdir()}
    publish_partitions(rows.where("part = 'p1' and id = 4"), target, "part", ["p1", "p2"])
    assert sorted((r.id, r.part) for r in spark.read.parquet(target).collect()) == [(0, "p0"), (3, "p0"), (4, "p1")]
    assert {p.name for p in (tmp_path / "table" / "part=p0").iterdir()} == untouched


def test_a_partition_that_went_away_is_not_brought_back(spark, tmp_path):
    target = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    publish_parquet(rows, target, ["part"])
    publish_partitions(rows.where("part = 'a'"), target, "part", ["a"])
    publish_partitions(rows.where("false"), target, "part", ["a"])
    assert not restore_interrupted(spark, f"{target}/part=a")
    assert [r.n for r in spark.read.parquet(target).collect()] == [2]
