"""Surrogate keys: unique, permanent bigints in natural-key order.

A new row's key is the highest key stored before the call plus the row's
position among the new rows in ascending natural-key order. Doing that with
``row_number()`` over a global window would funnel every row into one task,
so the numbering is distributed instead:

1. range-partition the new rows by the natural key and sort each partition
   (the input is kept between the sampling job and the shuffle, so its plan
   runs once);
2. checkpoint, so that partition contents and order are fixed (range bounds
   are sampled, and a recomputation could otherwise move rows);
3. count rows per partition; the counts (one number per partition) give each
   partition's starting offset;
4. a row's key is ``start + offset[partition] + position in partition + 1``,
   where the position comes from ``monotonically_increasing_id()``, which is
   ``partition << 33 | row index`` on the checkpointed data.

Only step 3 returns anything to the driver, and its size is the number of
partitions, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.storage import ensure_checkpoint_dir

_PARTITION_SHIFT = 1 << 33


def _order_columns(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k).asc_nulls_first() if isinstance(k, str) else k for k in keys]


def positional_index(
    df: DataFrame, order_by: Sequence[str | Column], index_col: str, start: int = 0
) -> DataFrame:
    """Add ``index_col`` = start + 1-based position of the row in ``order_by`` order.

    Ties in ``order_by`` get distinct, arbitrary positions; pass a unique
    ordering for reproducible results.
    """
    return positional_index_counted(df, order_by, index_col, start)[0]


def positional_index_counted(
    df: DataFrame,
    order_by: Sequence[str | Column],
    index_col: str,
    start: int = 0,
    distinct_on: Sequence[str] | None = None,
) -> tuple[DataFrame, int]:
    """``positional_index`` plus the number of rows numbered (known from the partition counts).

    ``distinct_on`` (the leading ``order_by`` columns) first keeps one row per
    such key; the range partitioning already clusters equal keys, so this
    costs no extra shuffle.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = _order_columns(order_by)
    # Range partitioning samples its input in one job and shuffles it in the next;
    # keeping the input between the two avoids computing its plan twice.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = kept.repartitionByRange(*order)
    if distinct_on:
        ranged = ranged.dropDuplicates(list(distinct_on))
    ranged = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    kept.unpersist()
    pid = F.spark_partition_id()
    counts = {r["pid"]: r["n"] for r in ranged.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return ranged.withColumn(index_col, F.lit(None).cast("bigint")), 0
    nparts = max(counts) + 1
    offsets, running = [], start
    for p in range(nparts):
        offsets.append(running)
        running += counts.get(p, 0)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1)
    position = F.monotonically_increasing_id() - pid.cast("bigint") * F.lit(_PARTITION_SHIFT)
    return ranged.withColumn(index_col, offset_of + position + F.lit(1)), running - start


def assign_surrogate_keys(new_rows: DataFrame, key: str | Sequence[str], sk_col: str, start: int) -> DataFrame:
    """Give ``new_rows`` keys ``start+1, start+2, ...`` in ascending binary order of ``key``."""
    keys = [key] if isinstance(key, str) else list(key)
    out = positional_index(new_rows, keys, sk_col, start)
    return out.select(sk_col, *[c for c in new_rows.columns if c != sk_col])


def assign_surrogate_keys_counted(
    new_rows: DataFrame, key: str | Sequence[str], sk_col: str, start: int
) -> tuple[DataFrame, int]:
    keys = [key] if isinstance(key, str) else list(key)
    out, n = positional_index_counted(new_rows, keys, sk_col, start)
    return out.select(sk_col, *[c for c in new_rows.columns if c != sk_col]), n


def max_key(df: DataFrame | None, sk_col: str) -> int:
    """Highest stored key, 0 for an empty or missing table."""
    if df is None:
        return 0
    v = df.agg(F.max(sk_col)).first()[0]
    return int(v) if v is not None else 0
