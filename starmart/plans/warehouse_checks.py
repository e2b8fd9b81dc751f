"""Check the stored warehouse against the keys, references and required columns that it declares.

Each table is grouped once, by all of its keys side by side (grouping sets), and the
groups are summed up to one number for each check. References are counted by key value
before they meet the dimension, so a key that a third of all facts share costs one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.warehouse import Mart
from starmart.schemas import DIMENSIONS, FACT_KEY

REQUIRED = ("valid_from", "is_current", "created_at", "updated_at")


def _key_checks(rows: DataFrame, table: str, unique: list[tuple[str, ...]], natural: str | None = None) -> DataFrame:
    """Violations of the table's unique keys and, for a dimension, of one current row a natural key and of required columns."""
    sets = [*unique, (natural,), ()] if natural else unique
    columns = list(dict.fromkeys(c for keys in sets for c in keys))
    number = lambda keys: sum(1 << at for at, c in enumerate(reversed(columns)) if c not in keys)
    counts = [F.grouping_id().alias("keys"), F.count("*").alias("n")]
    if natural:
        counts += [F.count_if("is_current").alias("current"), *(F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in REQUIRED)]
    groups = rows.groupingSets([[F.col(c) for c in keys] for keys in sets], *(F.col(c) for c in columns)).agg(*counts)
    of = lambda keys: F.col("keys") == number(keys)
    filled = lambda keys: reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in keys))
    found = [("unique", "|".join(keys), F.count_if(of(keys) & (F.col("n") > 1) & filled(keys))) for keys in unique]
    if natural:
        found.append(("one_current", natural, F.count_if(of((natural,)) & (F.col("current") > 1))))
        found += [("not_null", c, F.coalesce(F.max(F.when(of(()), F.col(f"no_{c}"))), F.lit(0))) for c in REQUIRED]
    totals = groups.agg(*(value.alias(f"v{at}") for at, (_, _, value) in enumerate(found)))
    lines = [F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), F.col(f"v{at}").alias("violations")) for at, (check, column, _) in enumerate(found)]
    return totals.select(F.inline(F.array(*lines)))


def _references(mart: Mart) -> DataFrame:
    """Facts whose key is in no row of its dimension, for each of the six keys."""
    keys = [dim.sk for dim in DIMENSIONS]
    pairs = F.array(*(F.struct(F.lit(sk).alias("column_name"), F.col(sk).alias("key")) for sk in keys))
    used = mart.fact.select(F.inline(pairs)).where("key is not null").groupBy("column_name", "key").agg(F.count("*").alias("facts"))
    known = reduce(DataFrame.union, (mart.dims[dim.name].select(F.lit(dim.sk).alias("column_name"), F.col(dim.sk).alias("key")) for dim in DIMENSIONS))
    lost = used.join(known, ["column_name", "key"], "left_anti").select("column_name", "facts")
    every = mart.fact.sparkSession.createDataFrame([(sk, 0) for sk in keys], "column_name string, facts long")
    return lost.union(every).groupBy("column_name").agg(F.sum("facts").alias("violations")).select(F.lit("fact_sales").alias("table_name"), F.lit("foreign_key").alias("check_name"), "column_name", "violations")


def validate_warehouse(mart: Mart) -> DataFrame:
    """One row for each declared check with its number of violations, zero included.

    ``unique``: key values held by several rows. ``one_current``: natural keys, NULL being
    one, with several current rows. ``not_null``: rows without a required value.
    ``foreign_key``: facts whose key has no dimension row.
    """
    checks = [_key_checks(mart.dims[dim.name], dim.name, [(dim.sk,)], dim.key) for dim in DIMENSIONS]
    return reduce(DataFrame.union, [*checks, _key_checks(mart.fact, "fact_sales", [("sale_sk",), FACT_KEY]), _references(mart)])
