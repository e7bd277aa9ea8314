"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.session import new_work_dir
from orderlens.sinks.publish import _fs


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet to the shared work folder and reads it back.

    Cuts the lineage where a table is used more than once: a lost executor costs a
    reread, never a recomputation, and the planner knows the table's size before it
    chooses how to join it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RewrittenTable:
    """A table that every round of a job writes anew, so that many rounds take the room of two.

    What ``save`` returns is good until the second ``save`` after it.
    """

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._written: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        path = new_work_dir(df.sparkSession, self._purpose)
        df.write.parquet(path)
        self._written.append(path)
        if len(self._written) > 2:
            # Written by an earlier call of this object.
            fs, old = _fs(df.sparkSession, self._written.pop(0))
            fs.delete(old, True)
        return df.sparkSession.read.schema(df.schema).parquet(path)
