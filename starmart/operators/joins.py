"""Join helpers: broadcast only what has a checked size.

A lookup table is broadcast when its size, estimated from its measured row count
and its column types, is under ``BROADCAST_MAX_BYTES``; otherwise the join is left
to the planner (sort-merge with adaptive skew splitting, or a runtime broadcast
chosen from real shuffle statistics). Nothing that grows with the facts is ever
hinted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BROADCAST_MAX_BYTES = 64 << 20
#: Bytes assumed for a value, the row's overhead shared out.
STRING_BYTES, OTHER_BYTES = 48, 16


def maybe_broadcast(df: DataFrame, rows: int | None) -> DataFrame:
    """Hint a broadcast only when the caller knows the row count and the table is small."""
    width = sum(STRING_BYTES if isinstance(f.dataType, StringType) else OTHER_BYTES for f in df.schema)
    if rows is not None and rows * width <= BROADCAST_MAX_BYTES:
        return F.broadcast(df)
    return df


def lookup(facts: DataFrame, dim: DataFrame, on: str, dim_rows: int | None = None, how: str = "left") -> DataFrame:
    """Left join a (key, value...) lookup onto ``facts``; a miss leaves NULLs."""
    return facts.join(maybe_broadcast(dim, dim_rows), on, how)
