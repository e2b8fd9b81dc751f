"""Publish the warehouse under fixed names in the session catalog.

Any session of the same metastore can then query ``datamart.fact_sales`` and the rest.
The tables are external: publishing moves names to the files of the newest committed
refresh and copies nothing. The fact has a partition for each load, so a load becomes
visible as a whole. ``sales_wide`` names the files of one version in its text and is
replaced in one step, so a query of it never mixes two versions.

Dimensions move before the fact, and they keep every version of their rows, so each
published fact finds its own. A session that has already read a dimension keeps its
file list until ``REFRESH TABLE``, as for any external table of Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.warehouse import SALES_WIDE_COLUMNS, Warehouse
from starmart.schemas import DIMENSIONS, FACT_SCHEMA, dim_schema

SCHEMA = "datamart"


def publish(spark: SparkSession, warehouse: Warehouse, schema: str = SCHEMA) -> None:
    """Point the names in ``schema`` to the committed state of the warehouse, creating them if they are new."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    paths, segments = warehouse.table_paths(), _one_segment_a_time(warehouse)
    for dim in DIMENSIONS:
        name = f"{schema}.{dim.name}"
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{paths[dim.name]}'")
            spark.catalog.refreshTable(name)
        else:
            spark.sql(f"CREATE TABLE {name} ({dim_schema(dim)}) USING parquet LOCATION '{paths[dim.name]}'")
    fact = f"{schema}.fact_sales"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {fact} ({FACT_SCHEMA}) USING parquet PARTITIONED BY (loaded_at) LOCATION '{warehouse.root}/fact_sales'")
    published = {row.partition.split("=", 1)[1].replace("%3A", ":") for row in spark.sql(f"SHOW PARTITIONS {fact}").collect()}
    part = lambda time: f"PARTITION (loaded_at = TIMESTAMP_NTZ '{time}')"
    for time in published - set(segments):
        spark.sql(f"ALTER TABLE {fact} DROP {part(time)}")
    for time, path in segments.items():
        change = f"{part(time)} SET" if time in published else f"ADD {part(time)}"
        spark.sql(f"ALTER TABLE {fact} {change} LOCATION '{path}'")
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.sales_wide AS {wide_sql(paths, segments)}")


def _one_segment_a_time(warehouse: Warehouse) -> dict[str, str]:
    """Folder of the facts of each run time; loads that share one are copied together."""
    loads: dict[str, list[str]] = {}
    for load, time in warehouse.loads().items():
        loads.setdefault(time, []).append(load)
    return {time: f"{warehouse.root}/fact_sales/load_id={same[0]}" if len(same) == 1 else warehouse.joined_loads(same) for time, same in loads.items()}


def wide_sql(paths: dict[str, str], segments: dict[str, str]) -> str:
    """The wide view over the files of one version: each fact with the dimension rows that its keys name."""
    facts = " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in segments.values())
    joins = " ".join(f"LEFT JOIN parquet.`{paths[dim.name]}` {dim.name} ON f.{dim.sk} = {dim.name}.{dim.sk}" for dim in DIMENSIONS)
    renamed = {"purchase_date": "dim_date.date AS purchase_date"}
    return f"SELECT {', '.join(renamed.get(c, c) for c in SALES_WIDE_COLUMNS)} FROM ({facts}) f {joins}"


def published_objects(spark: SparkSession, schema: str = SCHEMA) -> DataFrame:
    """Name, kind, rows and columns of each published object, as a new session sees them."""
    reader, rows = spark.newSession(), []
    for found in reader.catalog.listTables(schema):
        seen = reader.table(f"{schema}.{found.name}")
        rows.append((found.name, "view" if found.tableType == "VIEW" else "table", seen.count(), len(seen.columns)))
    return spark.createDataFrame(rows, "object_name string, object_kind string, row_count bigint, column_count int")
