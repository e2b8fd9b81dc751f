"""Tables read and intermediate tables written by the corpus jobs.

Intermediate results are Parquet tables in the folder that ``spark.checkpoint.dir``
names, which every executor can read: a lost executor costs a reread, not the
work before it. Each is deleted when the session's JVM ends, or earlier if only a few
queries need it; what Spark shuffled to write it is deleted at once.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


#: Most bytes of rows that Spark hands to a Python worker at once.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Unless the session has a limit of its own, hand rows to Python in batches of ``BATCH_BYTES`` from now on.

    Spark's default of 64 MB is held several times over by each task, in the JVM and in Python.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BATCH_BYTES))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A source table of the folder."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_path(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other table has, deleted at the end of the session."""
    context = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not shared:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        shared = tempfile.mkdtemp(prefix="corpus-")
        context.setCheckpointDir(shared)
    path = context._jvm.org.apache.hadoop.fs.Path(f"{shared}/{name}-{uuid.uuid4().hex}")
    path.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(path)
    return path.toString()


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query that runs inside as soon as the query ends."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once and go on from the written table."""
    path = new_path(df.sparkSession, name)
    bound_batches(df.sparkSession)
    with shuffles_deleted(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """The rows as ``stored`` writes them, for the queries that run inside; the table is deleted after them."""
    spark, path = df.sparkSession, new_path(df.sparkSession, name)
    with shuffles_deleted(spark):
        df.write.option("compression", "zstd").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def small(batches: Iterator[pa.RecordBatch], most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes, so that a task's working memory does not depend on Spark's batches."""
    for batch in batches:
        step = max(1, len(batch) * most // max(1, batch.nbytes))
        for first in range(0, len(batch), step):
            yield batch.slice(first, step)
