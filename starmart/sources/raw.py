"""Reading the raw extracts from a folder of Parquet tables.

Each source is read with its declared schema (never inferred), so a file
whose columns drift fails at read time instead of deep inside a job. Column
pruning and filters reach the Parquet scan because nothing here collects or
converts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import RAW_SCHEMAS, SOURCE_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_sources(spark: SparkSession, source_dir: str, with_lookup: bool = False) -> dict[str, DataFrame]:
    """The eight raw sources (plus the category lookup when asked) as lazy DataFrames."""
    names = SOURCE_TABLES + (("category_names",) if with_lookup else ())
    return {name: read_table(spark, source_dir, name) for name in names}


def source_signature(spark: SparkSession, source_dir: str, names: tuple[str, ...] = SOURCE_TABLES) -> tuple:
    """What identifies a set of inputs: path, length and modification time of every source file.

    The files are listed without being read and summed up by Spark, so an
    overwritten extract counts as new and no list of files reaches the driver.
    """
    paths = [table_path(source_dir, name) for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(paths)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.agg(F.count("*"), F.sum(mark)).first()
    return (source_dir, found[0], str(found[1]))


# How each extract lands from CSV: typed by position, or as text to be typed by the import.
CSV_LANDING = {
    "geolocation": "typed",
    "sellers": "typed",
    "customers": "typed",
    "shop_orders": "text",
    "order_items": "typed",
    "order_payments": "typed",
    "order_reviews": "reviews",
    "products": "text",
    "category_names": "typed",
}


def read_sources_csv(
    spark: SparkSession,
    csv_dir: str,
    files: dict[str, str] | None = None,
    encoding: str = "UTF-8",
    with_lookup: bool = False,
) -> dict[str, DataFrame]:
    """The raw extracts from headed CSV files, with the same columns as ``read_sources``.

    ``files`` maps a table to its file or folder (default ``<csv_dir>/<table>.csv``).
    Typed extracts bind columns by position and fail on malformed values;
    orders and products land as text; reviews are read multi-line (quoted
    commas, quotes and line breaks) with only ``\\N`` meaning NULL. Only the
    review extract needs the unsplittable multi-line mode.
    """
    from starmart.sources import csv

    names = SOURCE_TABLES + (("category_names",) if with_lookup else ())
    files = files or {}
    out = {}
    for name in names:
        path = files.get(name, f"{csv_dir.rstrip('/')}/{name}.csv")
        schema = RAW_SCHEMAS[name]
        kind = CSV_LANDING[name]
        if kind == "reviews":
            out[name] = csv.csv_read_reviews(spark, path, schema.fieldNames(), encoding)
        elif kind == "text":
            out[name] = csv.csv_read_text(spark, path, schema.fieldNames(), encoding)
        else:
            out[name] = csv.csv_read_typed(spark, path, schema, encoding)
    return out
