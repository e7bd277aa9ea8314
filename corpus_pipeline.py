"""Turns a table of raw documents into the shards of a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the one
before it kept. Its result is written to the session's shared work folder and read
back, so a lost executor never sends the job back to an earlier stage.

1. ``language``: texts without letters, or without a clear language for half of their words, go.
2. ``near_duplicates``: one document of each near-duplicate group stays.
3. ``benchmark``: documents that hold an item of the benchmark, also edited, go.
4. ``mix``: documents are taken zero to three times, until each source has its share of the words.
5. ``shards``: each row gets a shard and its place there; linked documents stay together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.decontamination import without_leaks
from orderlens.llm.language import in_known_language
from orderlens.llm.mixing import mixed_corpus
from orderlens.llm.sharding import sharded_corpus
from orderlens.llm.simhash import keep_one_of_each_group
from orderlens.sinks.scratch import saved
from orderlens.sources.tables import read_table


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_corpus(docs)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sharded_corpus(docs)


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("benchmark", benchmark),
    ("mix", mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus made from the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
