"""Type-2 slowly changing dimension merge.

One full outer join of the incoming snapshot with the dimension's current
versions classifies every key at once:

=========  ====================  ===========  ==========================================
In source  Has a current version  Attributes   Result
=========  ====================  ===========  ==========================================
yes        no                    n/a          open a version
yes        yes                   differ       close the old version at the run time and
                                              open a new one, with a new key
yes        yes                   same         keep the stored row untouched
no         yes                   n/a          keep it current (deletions are not tracked)
=========  ====================  ===========  ==========================================

Change detection reads NULL as '' for text and 0 for numbers, so a NULL that
becomes '' or 0 opens no version; mean coordinates change only beyond a
tolerance, so re-summing the same points in another order opens nothing.
Keys are matched null-safely, so a NULL natural key keeps a single current
row. Closed history is carried over untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import run_time
from starmart.operators.keys import assign_surrogate_keys_counted, max_key
from starmart.operators.storage import ensure_checkpoint_dir
from starmart.schemas import DimSpec

_SRC = "__s_"


def attributes_changed(spec: DimSpec, old: dict[str, Column], new: dict[str, Column]) -> Column:
    """True if any tracked attribute differs once NULL reads as '' (text) or 0 (numbers)."""
    tests = []
    for a in spec.text:
        tests.append(F.coalesce(old[a], F.lit("")) != F.coalesce(new[a], F.lit("")))
    for a in spec.numeric:
        tests.append(F.coalesce(old[a], F.lit(0)) != F.coalesce(new[a], F.lit(0)))
    for a in spec.approx:
        diff = F.abs(F.coalesce(old[a], F.lit(0.0)) - F.coalesce(new[a], F.lit(0.0)))
        tests.append(diff > F.lit(spec.tolerance))
    return reduce(lambda x, y: x | y, tests) if tests else F.lit(False)


def open_versions(source: DataFrame, spec: DimSpec, run_ts) -> DataFrame:
    """Stamp snapshot rows as new current versions (without keys)."""
    ts = run_time(run_ts)
    return source.select(
        spec.key,
        *spec.attributes,
        ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )


def scd2_merge(
    dim: DataFrame | None, source: DataFrame, spec: DimSpec, run_ts, start: int | None = None
) -> DataFrame:
    """Merge a snapshot (one row per natural key) into a dimension; returns every version.

    See ``scd2_merge_counted``.
    """
    return scd2_merge_counted(dim, source, spec, run_ts, start)[0]


def scd2_merge_counted(
    dim: DataFrame | None, source: DataFrame, spec: DimSpec, run_ts, start: int | None = None
) -> tuple[DataFrame, int]:
    """Merge a snapshot into a dimension; returns every version and the number of versions opened.

    Every closed version comes with a newly opened one, so zero opened
    versions means the dimension is unchanged. ``dim`` is the stored
    dimension (or None when empty); ``start`` is its
    highest key when the caller already knows it. The result has the
    columns of ``spec.all_columns``: carried-over history, untouched and
    newly closed versions, and new versions with keys above the highest
    stored key, numbered in natural-key order.
    """
    source = source.select(spec.key, *spec.attributes)
    if dim is None:
        keyed, n = assign_surrogate_keys_counted(open_versions(source, spec, run_ts), spec.key, spec.sk, 0)
        return keyed.select(*spec.all_columns), n

    ts = run_time(run_ts)
    dim = dim.select(*spec.all_columns)
    if start is None:
        start = max_key(dim, spec.sk)
    history = dim.where(~F.col("is_current"))
    current = dim.where(F.col("is_current"))
    src = source.select(*[F.col(c).alias(_SRC + c) for c in source.columns], F.lit(True).alias(_SRC + "present"))

    joined = current.join(src, current[spec.key].eqNullSafe(src[_SRC + spec.key]), "full_outer")
    old = {a: F.col(a) for a in spec.attributes}
    new = {a: F.col(_SRC + a) for a in spec.attributes}
    in_dim = F.col(spec.sk).isNotNull()
    in_src = F.col(_SRC + "present").isNotNull()
    changed = in_dim & in_src & attributes_changed(spec, old, new)
    # Closed and opened versions come from one evaluation: mean coordinates depend on
    # the order of summation, so a second one could classify a row differently.
    ensure_checkpoint_dir(dim.sparkSession)
    classified = (
        joined.withColumn("__changed", changed)
        .withColumn("__in_dim", in_dim)
        .withColumn("__in_src", in_src)
        .checkpoint()
    )

    kept_or_closed = classified.where(F.col("__in_dim")).select(
        spec.sk,
        spec.key,
        *spec.attributes,
        "valid_from",
        F.when(F.col("__changed"), ts).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(F.col("__changed"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "created_at",
        F.when(F.col("__changed"), ts).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    opened = classified.where(F.col("__in_src") & (~F.col("__in_dim") | F.col("__changed"))).select(
        *[F.col(_SRC + c).alias(c) for c in (spec.key, *spec.attributes)]
    )
    opened, n = assign_surrogate_keys_counted(open_versions(opened, spec, run_ts), spec.key, spec.sk, start)
    merged = (
        history.unionByName(kept_or_closed)
        .unionByName(opened.select(*spec.all_columns))
        .select(*spec.all_columns)
    )
    return merged, n
