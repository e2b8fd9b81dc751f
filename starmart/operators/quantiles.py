"""Exact order statistics per group without collecting a group into one task.

``percentile_disc`` keeps every distinct value of a group in one aggregation
buffer, and a plain window over a group's values sorts them all in one task.
``lower_quantile`` instead works in two narrowing passes, all aggregations
and small joins:

1. count rows per (group, value), combining map-side, so a group holding a
   third of all rows shuffles one row per distinct value and task;
2. cut each group's value range into ``buckets`` equal-width buckets and
   count per (group, bucket); a running sum over at most ``buckets`` rows
   per group finds the bucket holding the target position ``ceil(q * n)``;
3. rank only the distinct values inside that bucket.

No window partition holds more than ``buckets`` rows in step 2, and step 3
sees one bucket's distinct values per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import maybe_broadcast

BUCKETS = 4096


def lower_quantile(
    df: DataFrame, groups: Sequence[str], value: str, q: float, out: str, buckets: int = BUCKETS
) -> DataFrame:
    """Per group, the value at position ceil(q * n) in ascending order of its non-NULL numeric values.

    Groups whose values are all NULL get no row; join back to keep them.
    """
    groups = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("__c"))
    stats = counts.groupBy(*groups).agg(
        F.min(value).alias("__lo"), F.max(value).alias("__hi"), F.sum("__c").alias("__n")
    )
    stats = stats.withColumn("__target", F.greatest(F.lit(1), F.ceil(F.col("__n") * F.lit(q))))
    # One row per group; broadcast when the measured number of groups allows.
    group_count = stats.count()
    stats = maybe_broadcast(stats, group_count)

    renamed = stats.select(*[F.col(g).alias("__g_" + g) for g in groups], "__lo", "__hi", "__target")
    with_stats = counts.join(
        renamed, reduce(lambda a, b: a & b, [counts[g].eqNullSafe(renamed["__g_" + g]) for g in groups], F.lit(True))
    )
    width = F.col("__hi") - F.col("__lo")
    bucket = F.when(
        width > 0,
        F.least(F.floor((F.col(value) - F.col("__lo")) / width * F.lit(buckets)), F.lit(buckets - 1)),
    ).otherwise(F.lit(0))
    with_stats = with_stats.withColumn("__b", bucket.cast("int"))

    per_bucket = with_stats.groupBy(*groups, "__b", "__target").agg(F.sum("__c").alias("__bc"))
    running = Window.partitionBy(*groups).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.withColumn("__upto", F.sum("__bc").over(running))
    chosen = per_bucket.where(
        (F.col("__upto") >= F.col("__target")) & (F.col("__upto") - F.col("__bc") < F.col("__target"))
    ).select(
        *[F.col(g).alias("__k_" + g) for g in groups],
        F.col("__b").alias("__kb"),
        (F.col("__upto") - F.col("__bc")).alias("__before"),
    )
    chosen = maybe_broadcast(chosen, group_count)
    cond = reduce(
        lambda a, b: a & b,
        [with_stats[g].eqNullSafe(chosen["__k_" + g]) for g in groups] + [with_stats["__b"] == chosen["__kb"]],
        F.lit(True),
    )
    inside = with_stats.join(chosen, cond)
    ordered = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("__cum", F.col("__before") + F.sum("__c").over(ordered))
    return inside.where(F.col("__cum") >= F.col("__target")).groupBy(*groups).agg(F.min(value).alias(out))
