"""Keeping one row per key, and insert-if-absent appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``key`` under ``order``.

    Planned as a shuffle on the key with a ``row_number() = 1`` filter, which
    Spark turns into a group limit on both sides of the exchange, so only one
    candidate per key and map task crosses the network. A key holding a third
    of all rows still costs one row per task after the local limit.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__row_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def insert_if_absent(
    stored: DataFrame | None, rows: DataFrame, key: Sequence[str], dedup: bool = True
) -> DataFrame:
    """Rows whose key is neither stored nor repeated earlier in the batch.

    Never updates: a stored key keeps its stored row. Repeats inside the
    batch collapse to one arbitrary row per key (the sources promise that
    such repeats are copies); ``dedup=False`` leaves that to the caller.
    """
    fresh = rows.dropDuplicates(list(key)) if dedup else rows
    if stored is None:
        return fresh
    return fresh.join(stored.select(*key), list(key), "left_anti")
