"""The corpus pipeline on a small table."""

from __future__ import annotations

import os

import corpus_pipeline

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_every_stage_hands_on_documents_and_the_last_one_shards_them(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, FOLDER), name)
        counts.append(docs.count())
        assert docs.columns[: len(columns)] == columns
    assert docs.columns == [*columns, "_shard", "_slot"]
    assert counts[0] > counts[1] > 0.8 * counts[0] and counts[1] > counts[2] > counts[3] > 0 and counts[4] == counts[5]
    sizes = [r["count"] for r in docs.groupBy("_shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
