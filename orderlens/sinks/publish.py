"""Publishing a DataFrame as a Parquet table without losing the previous one.

``df.write.mode("overwrite")`` deletes the target before the new files are
complete, so a failed job leaves nothing behind. ``publish_parquet`` instead
writes the new table to a staging folder beside the target (same file
system, so the final step is a rename), and only once that write has
committed does it move the current target aside and rename the staging folder
into place. A failure before the swap leaves the previous table untouched;
readers never see old and new files mixed. The replaced table is kept beside
the target (``.<name>.previous-<id>``) for rollback; removing old copies is
left to the caller's retention policy. A process that is killed between the
two renames leaves no target; ``restore_interrupted`` moves the latest
replaced copy back, and every publish does so first.

On object stores without atomic rename, point the target at a file system
that has one (HDFS, a mounted volume) or use a table format with atomic
commits.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


class StopRequested(RuntimeError):
    """Raised where a run was asked to stop, to exercise recovery."""


@dataclass(frozen=True)
class PublishResult:
    target: str
    previous: str | None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _sibling(spark: SparkSession, target: str, tag: str) -> str:
    fs, hpath = _fs(spark, target)
    qualified = fs.makeQualified(hpath)
    parent = qualified.getParent()
    return parent.suffix(f"/.{qualified.getName()}.{tag}-{uuid.uuid4().hex}").toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def restore_interrupted(spark: SparkSession, target: str) -> bool:
    """Moves the latest replaced copy back if a killed publish left ``target`` missing; true if it did.

    A target that was taken away on purpose stays away.
    """
    fs, hpath = _fs(spark, target)
    if fs.exists(hpath):
        return False
    qualified = fs.makeQualified(hpath)
    copies = fs.globStatus(qualified.getParent().suffix(f"/.{qualified.getName()}.{{previous,removed}}-*"))
    if not copies:
        return False
    # A folder's own time is when its last file was added, so the newest folder is the last version.
    latest = max(copies, key=lambda copy: copy.getModificationTime())
    if ".removed-" in latest.getPath().getName():
        return False
    return bool(fs.rename(latest.getPath(), hpath))


def remove_replaced(spark: SparkSession, result: PublishResult) -> None:
    """Deletes the copy that a publish replaced. Only for a copy that the same run had published itself."""
    if result.previous is not None:
        fs, previous = _fs(spark, result.previous)
        fs.delete(previous, True)


def publish_parquet(
    df: DataFrame,
    target: str,
    partition_by: list[str] | None = None,
    fail_before_swap: bool = False,
) -> PublishResult:
    """Writes ``df`` as Parquet and swaps it in as ``target`` only after the write succeeded.

    An empty ``df`` publishes an empty table that keeps the schema.
    ``fail_before_swap`` raises after the staged write and before the swap;
    it exists to exercise recovery.
    """
    return publish_table_set(df.sparkSession, {"": (df, partition_by)}, target, fail_before_swap)


def publish_table_set(
    spark: SparkSession,
    parts: dict[str, tuple[DataFrame, list[str] | None]],
    target: str,
    fail_before_swap: bool = False,
) -> PublishResult:
    """Publishes several DataFrames as sub-folders of one target, swapped in together.

    ``parts`` maps a sub-folder name (``""`` for the target itself) to a
    DataFrame and its optional partition columns. All parts are written to
    one staging folder, which then replaces the target in a single rename, so
    a table's data and its bookkeeping change together or not at all.
    """
    staging = _sibling(spark, target, "staging")
    fs, staging_path = _fs(spark, staging)
    try:
        for name, (df, partition_by) in parts.items():
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(f"{staging}/{name}" if name else staging)
        if fail_before_swap:
            raise StopRequested("publish stopped before the swap")
    except BaseException:
        # The staging folder was created by this call; the target is untouched.
        if fs.exists(staging_path):
            fs.delete(staging_path, True)
        raise
    return PublishResult(target=target, previous=_swap(spark, staging, target))


def publish_partitions(df: DataFrame, target: str, column: str, values: list[str]) -> None:
    """Replaces the partitions ``column=value`` of the Parquet table ``target``; files of others stay as they are.

    All new rows are staged before the first partition is swapped. A partition of
    ``values`` without rows in ``df`` goes away. Replaced partitions are kept as
    hidden folders, which readers skip.
    """
    spark = df.sparkSession
    staging = _sibling(spark, target, "staging")
    fs, staging_path = _fs(spark, staging)
    try:
        df.write.partitionBy(column).parquet(staging)
        for value in values:
            name = f"{column}={value}"
            _swap(spark, f"{staging}/{name}" if path_exists(spark, f"{staging}/{name}") else None, f"{target}/{name}")
    finally:
        # What is left of the staging folder was created by this call.
        fs.delete(staging_path, True)


def _swap(spark: SparkSession, staging: str | None, target: str) -> str | None:
    """Moves ``target`` aside and ``staging``, if any, into its place; returns where the old content went."""
    fs, target_path = _fs(spark, target)
    restore_interrupted(spark, target)
    previous = None
    if fs.exists(target_path):
        previous = _sibling(spark, target, "previous" if staging else "removed")
        if not fs.rename(target_path, _fs(spark, previous)[1]):
            if staging:
                fs.delete(_fs(spark, staging)[1], True)
            raise RuntimeError(f"could not move {target} aside; it is unchanged")
    else:
        parent = fs.makeQualified(target_path).getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
    if staging and not fs.rename(_fs(spark, staging)[1], target_path):
        if previous is not None:
            fs.rename(_fs(spark, previous)[1], target_path)
        # The staging folder was created by this publish.
        fs.delete(_fs(spark, staging)[1], True)
        raise RuntimeError(f"could not move the new table into {target}; the previous one was restored")
    return previous
