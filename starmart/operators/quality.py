"""Data-quality checks that stand in for declared constraints.

Parquet tables enforce no keys, so each check returns the offending rows as
a DataFrame of violations; callers decide whether to stop, quarantine or
report. All checks are joins or aggregations, never driver-side loops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_SCHEMA = "table_name string, check_name string, column_name string, row_key string, value string"


def row_key(cols: Sequence[str]) -> Column:
    """Primary key text, columns joined with '|'."""
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row (an anti-join)."""
    keys = parent.select(F.col(parent_column).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def violations(
    rows: DataFrame, table: str, check: str, column: str | None, key: Sequence[str], value: Column | None
) -> DataFrame:
    """Shape offending rows as violation records; repeated rows give one record."""
    return rows.select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        row_key(key).alias("row_key"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"),
    )
