"""What changed between two deliveries of the source extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schemas import PRIMARY_KEYS

COMPARED = ("shop_orders", "order_items", "customers", "order_payments", "order_reviews", "products", "sellers")


def compare_table(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows added and removed, and each differing column of the rows in both, by primary key.

    Both deliveries are grouped by key in one pass, so a table is shuffled once. Columns
    are those of ``before``. A NULL equals only a NULL. If a delivery repeats a key,
    its least row counts.
    """
    keys = list(PRIMARY_KEYS[name])
    values = [c for c in before.columns if c not in keys]
    row = F.struct(F.lit(True).alias("found"), *values)
    sides = before.select(*keys, row.alias("old"), F.lit(None).cast(before.select(row.alias("r")).schema["r"].dataType).alias("new"))
    sides = sides.union(after.select(*keys, F.lit(None).cast(sides.schema["old"].dataType), row))
    both = sides.groupBy(*keys).agg(F.min("old").alias("old"), F.min("new").alias("new"))
    none = F.lit(None).cast("string")
    entry = lambda change, column, old, new: F.struct(F.lit(change).alias("change"), column.alias("column_name"), old.alias("old_value"), new.alias("new_value"))
    differing = [
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), entry("changed", F.lit(c), F.col(f"old.{c}").cast("string"), F.col(f"new.{c}").cast("string")))
        for c in values
    ]
    found = (
        F.when(F.col("old").isNull(), F.array(entry("added", none, none, none)))
        .when(F.col("new").isNull(), F.array(entry("removed", none, none, none)))
        .otherwise(F.array_compact(F.array(*differing)))
    )
    return both.select(F.lit(name).alias("table_name"), F.concat_ws("|", *keys).alias("row_key"), F.inline(found))


def compare_deliveries(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """The differences of all tables with a primary key between two typed deliveries."""
    return reduce(DataFrame.union, [compare_table(name, before[name], after[name]) for name in COMPARED])
