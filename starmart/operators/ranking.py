"""Ranking over a whole table without funnelling it into one task.

``rank() OVER (ORDER BY total DESC)`` has no partition key, so Spark runs it
in a single task. ``competition_rank`` computes the same numbers in a
distributed way:

1. collapse the values to distinct values with multiplicities (a partial
   aggregation, so a value shared by a third of the rows costs one row per
   map task);
2. number the distinct values in rank order with ``positional_index``
   (range partitioning plus per-partition offsets);
3. cut the numbered values into equal-size blocks; a running sum of the
   multiplicities inside each block plus the total of all earlier blocks
   (a table with one row per block) gives how many rows rank strictly
   ahead of each value;
4. join the ranks back on the value, broadcasting the ranks when the number
   of distinct values (known from step 2) is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import maybe_broadcast
from starmart.operators.keys import positional_index_counted

BLOCK_ROWS = 200_000


def competition_rank(
    df: DataFrame, value: str, rank_col: str, descending: bool = True, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows whose ``value`` ranks strictly ahead.

    Descending order ranks NULL first and ascending order ranks it last, so a
    NULL total counts as the largest.
    """
    order = F.col(value).desc_nulls_first() if descending else F.col(value).asc_nulls_last()
    distinct_values = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    numbered, distinct_count = positional_index_counted(distinct_values, [order], "__pos")
    numbered = numbered.withColumn("__block", F.floor((F.col("__pos") - 1) / F.lit(block_rows)))
    in_block = Window.partitionBy("__block").orderBy("__pos").rowsBetween(Window.unboundedPreceding, -1)
    numbered = numbered.withColumn("__ahead_in_block", F.coalesce(F.sum("__n").over(in_block), F.lit(0)))
    # One row per block: its size is the distinct-value count divided by block_rows.
    blocks = numbered.groupBy("__block").agg(F.sum("__n").alias("__block_n"))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__ahead_blocks", F.coalesce(F.sum("__block_n").over(earlier), F.lit(0)))
    ranks = numbered.join(F.broadcast(blocks.select("__block", "__ahead_blocks")), "__block").select(
        F.col(value), (F.col("__ahead_blocks") + F.col("__ahead_in_block") + 1).cast("int").alias(rank_col)
    )
    # Many rows can share one value (a hot key); when the distinct values are few
    # enough, broadcasting them avoids shuffling the rows by value at all.
    ranks = maybe_broadcast(ranks, distinct_count)
    return df.join(ranks, df[value].eqNullSafe(ranks[value]), "inner").drop(ranks[value])


def dense_rank_desc(df: DataFrame, value: str, rank_col: str) -> DataFrame:
    """Dense rank by descending ``value`` over the whole table, distributed as above."""
    distinct_values = df.select(value).distinct()
    numbered, distinct_count = positional_index_counted(distinct_values, [F.col(value).desc_nulls_first()], rank_col)
    ranks = maybe_broadcast(numbered.select(F.col(value), F.col(rank_col).cast("int")), distinct_count)
    return df.join(ranks, df[value].eqNullSafe(ranks[value]), "inner").drop(ranks[value])
