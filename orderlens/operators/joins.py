"""Joins on a key that a few values may dominate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key value with at least this share of the rows is joined apart. There are at most 1 / share such values.
HOT_SHARE = 0.01


def frequent_values(rows: DataFrame, key: str) -> list:
    """The values of ``key`` that hold at least ``HOT_SHARE`` of the rows, and perhaps some others."""
    return [k for k in rows.select(key).freqItems([key], HOT_SHARE).first()[0] or [] if k is not None]


def join_unique_key(
    rows: DataFrame, key: str, unique: DataFrame, unique_key: str, how: str = "inner", hot: list | None = None
) -> DataFrame:
    """Joins ``rows`` with a table that holds each key once (``how``: inner, left or left_anti).

    Adaptive execution cannot split a frequent key when the other side is an
    aggregate on that key. Rows of frequent keys therefore meet their few partners in
    a broadcast join, without a shuffle, and rows with a null key, which match
    nothing, go with them. All other rows are joined as usual. A stream is joined as a whole. ``hot`` gives the frequent values where they are known.
    """
    match = F.col(key) == F.col(unique_key)
    if rows.isStreaming:
        return rows.join(unique, match, how)
    hot = frequent_values(rows, key) if hot is None else hot
    apart = F.col(key).isNull() | F.col(key).isin(hot)
    partners = F.broadcast(unique.where(F.col(unique_key).isin(hot)))
    return rows.where(~apart).join(unique, match, how).unionByName(rows.where(apart).join(partners, match, how))
