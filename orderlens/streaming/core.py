"""Stream sources and runners shared by the streaming jobs.

Sources are file streams over a folder of Parquet files (new files are new
data). Runners start a query with a checkpoint folder, let it process what
is available (``availableNow``: several micro-batches when a per-trigger
limit is set) and stop. Restarting with the same checkpoint resumes where
the previous run committed: file sinks and idempotent ``foreachBatch``
writers then give exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.sinks.publish import publish_parquet, remove_replaced


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of Parquet files arriving in ``source_dir``.

    ``file_glob`` restricts the stream to matching file names (for a folder
    holding several tables); ``max_files_per_trigger`` splits a backlog into
    several micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Starts queries with ``partitions`` state partitions (default: the cluster's total cores), kept in RocksDB.

    A streaming query fixes its number of state partitions, taken from
    ``spark.sql.shuffle.partitions``, when it first starts, and adaptive
    execution does not resize it. Sizing it to the cores keeps every task busy
    without hundreds of near-empty state stores.

    Spark's default store holds the whole state in the executors' heap, which
    a state with one entry per order outgrows; RocksDB keeps it on their disks.
    A store that the session names itself is left as it is. A restarted query
    keeps the number and the store recorded in its checkpoint whatever is set here.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism)}
    if spark.conf.get(STATE_STORE, None) is None:
        settings[STATE_STORE] = ROCKSDB
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_to_files(
    stream: DataFrame,
    sink_path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    partitions: int | None = None,
) -> None:
    """Appends a stream to a Parquet folder (exactly once through the sink's log) until caught up."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with state_settings(stream.sparkSession, partitions):
        query = writer.start()
    query.awaitTermination()


def run_complete_table(stream: DataFrame, target: str, checkpoint: str, partitions: int | None = None) -> None:
    """Keeps ``target`` equal to a streaming aggregate's complete result after every trigger.

    Each micro-batch receives the whole result table and publishes it with a
    staged swap, so readers always see one complete version; replaying a
    batch after a restart publishes the same content again. The version found at
    the start is kept beside the target; those that this run published itself
    are removed once replaced, so a stream does not pile up copies.
    """
    own = False

    def publish(batch: DataFrame, _batch_id: int) -> None:
        nonlocal own
        replaced = publish_parquet(batch, target)
        if own:
            remove_replaced(batch.sparkSession, replaced)
        own = True

    run_batches(stream, publish, checkpoint, output_mode="complete", partitions=partitions)


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    partitions: int | None = None,
) -> None:
    """Runs ``handle(batch, batch_id)`` for every micro-batch until caught up."""
    writer = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with state_settings(stream.sparkSession, partitions):
        query = writer.start()
    query.awaitTermination()
