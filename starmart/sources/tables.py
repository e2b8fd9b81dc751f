"""Creating and appending stored tables (Parquet folders) with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_create(spark: SparkSession, path: str, schema: StructType | str, replace: bool = False) -> DataFrame:
    """Create an empty table with ``schema``.

    ``replace=True`` drops and recreates it (operational layer); otherwise an
    existing table is left as it is (mart layer, created only if absent).
    """
    empty = spark.createDataFrame([], schema)
    empty.write.mode("overwrite" if replace else "ignore").parquet(path)
    return spark.read.schema(empty.schema).parquet(path)


def table_append(df: DataFrame, path: str) -> None:
    """Append rows to a stored table; readers see them once the write job commits."""
    df.write.mode("append").parquet(path)
