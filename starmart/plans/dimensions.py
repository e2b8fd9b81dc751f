"""Snapshots that feed the six history-keeping dimensions, and their loads.

Each ``*_snapshot`` turns typed sources into one row per natural key with the
tracked attributes; ``load_dimension`` merges a snapshot into the stored
dimension with the SCD2 rules. Postal prefixes longer than ten characters do
not fit the warehouse and go to a quarantine instead of the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import padded_day_name, padded_month_name
from starmart.operators.scd2 import scd2_merge, scd2_merge_counted
from starmart.schemas import (
    CALENDAR_DAYS,
    CALENDAR_START,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PAYMENT,
    DIM_PRODUCT,
    DIM_SELLER,
    PREFIX_WIDTH,
    DimSpec,
)


def _one_row_per_key(df: DataFrame, key: str, attrs: tuple[str, ...]) -> DataFrame:
    """Distinct (key, attributes) rows, guaranteed one per key.

    The sources promise unique keys, so this is the same as ``distinct()``;
    if a key did repeat with different attributes, the least attribute tuple
    wins deterministically instead of opening two current versions. One
    shuffle with map-side combining.
    """
    picked = df.groupBy(key).agg(F.min(F.struct(*attrs)).alias("__a"))
    return picked.select(key, *[F.col("__a")[a].alias(a) for a in attrs])


def _too_wide(column: str) -> F.Column:
    return F.length(F.col(column)) > PREFIX_WIDTH


def quarantine_wide_prefixes(df: DataFrame, table: str, key: str, prefix_col: str) -> DataFrame:
    """Rows whose postal prefix exceeds the warehouse width, as quarantine records."""
    return df.where(_too_wide(prefix_col)).select(
        F.lit(table).alias("table_name"),
        F.lit("width").alias("reason"),
        F.lit(prefix_col).alias("column_name"),
        F.col(key).cast("string").alias("row_key"),
        F.col(prefix_col).alias("value"),
    )


def customer_snapshot(customers: DataFrame) -> DataFrame:
    attrs = DIM_CUSTOMER.attributes
    fits = customers.where(~_too_wide("customer_zip_code_prefix") | F.col("customer_zip_code_prefix").isNull())
    return _one_row_per_key(fits, DIM_CUSTOMER.key, attrs)


def product_snapshot(products: DataFrame) -> DataFrame:
    return _one_row_per_key(products, DIM_PRODUCT.key, DIM_PRODUCT.attributes)


def seller_snapshot(sellers: DataFrame) -> DataFrame:
    fits = sellers.where(~_too_wide("seller_zip_code_prefix") | F.col("seller_zip_code_prefix").isNull())
    return _one_row_per_key(fits, DIM_SELLER.key, DIM_SELLER.attributes)


def calendar_bounds(start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> tuple[F.Column, F.Column]:
    first = F.lit(start).cast("date")
    return first, F.date_add(first, days)


def date_spine(spark, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """The fixed calendar as a table: ``start`` plus 0..``days`` days (11,001 dates by default)."""
    return spark.range(days + 1).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date"))


def date_snapshot(orders: DataFrame, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Distinct purchase dates inside the fixed calendar, with parts and English names.

    The calendar is a range test rather than a joined list of dates: both
    keep exactly the dates from ``start`` to ``start + days``.
    """
    first, last = calendar_bounds(start, days)
    dates = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select(F.to_date("order_purchase_timestamp").alias("date"))
        .where(F.col("date").between(first, last))
        .distinct()
    )
    return dates.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        padded_day_name("date").alias("day_name"),
        padded_month_name("date").alias("month_name"),
        F.quarter("date").alias("quarter"),
    )


def postal_centroids(geolocation: DataFrame) -> DataFrame:
    """Per non-blank postal prefix: least city, least state, mean coordinates, point count.

    City and state are chosen independently in binary order; repeated points
    count each time. A hot prefix costs nothing extra: the aggregate combines
    map-side before the shuffle.
    """
    prefix = F.col("geolocation_zip_code_prefix")
    return (
        geolocation.where(prefix.isNotNull() & (prefix != F.lit("")))
        .groupBy("geolocation_zip_code_prefix")
        .agg(
            F.min("geolocation_city").alias("geolocation_city"),
            F.min("geolocation_state").alias("geolocation_state"),
            F.avg("geolocation_lat").alias("geolocation_lat"),
            F.avg("geolocation_lng").alias("geolocation_lng"),
            F.count(F.lit(1)).alias("point_count"),
        )
    )


def location_snapshot(geolocation: DataFrame) -> DataFrame:
    centroids = postal_centroids(geolocation)
    return centroids.where(~_too_wide("geolocation_zip_code_prefix")).select(
        DIM_LOCATION.key, *DIM_LOCATION.attributes
    )


def max_installments_by_type(payments: DataFrame) -> DataFrame:
    """Greatest installment count and number of payments per payment type (NULL is one group)."""
    return payments.groupBy("payment_type").agg(
        F.max("payment_installments").alias("max_installments"),
        F.count(F.lit(1)).alias("payment_count"),
    )


def payment_snapshot(payments: DataFrame) -> DataFrame:
    return max_installments_by_type(payments).select("payment_type", "max_installments")


SNAPSHOTS = {
    DIM_CUSTOMER.name: customer_snapshot,
    DIM_PRODUCT.name: product_snapshot,
    DIM_SELLER.name: seller_snapshot,
    DIM_DATE.name: date_snapshot,
    DIM_LOCATION.name: location_snapshot,
    DIM_PAYMENT.name: payment_snapshot,
}


def snapshots(typed: dict[str, DataFrame], calendar_start: str = CALENDAR_START) -> dict[str, DataFrame]:
    """All six dimension snapshots from typed sources."""
    return {
        DIM_CUSTOMER.name: customer_snapshot(typed["customers"]),
        DIM_PRODUCT.name: product_snapshot(typed["products"]),
        DIM_SELLER.name: seller_snapshot(typed["sellers"]),
        DIM_DATE.name: date_snapshot(typed["shop_orders"], calendar_start),
        DIM_LOCATION.name: location_snapshot(typed["geolocation"]),
        DIM_PAYMENT.name: payment_snapshot(typed["order_payments"]),
    }


def too_wide(table: str, rows: DataFrame) -> DataFrame | None:
    """The rows of a source table that its dimension leaves out, as quarantine records; None if it takes all."""
    if table == "customers":
        return quarantine_wide_prefixes(rows, table, "customer_id", "customer_zip_code_prefix")
    if table == "sellers":
        return quarantine_wide_prefixes(rows, table, "seller_id", "seller_zip_code_prefix")
    if table == "geolocation":
        prefixes = rows.select("geolocation_zip_code_prefix").distinct()
        return quarantine_wide_prefixes(prefixes, table, "geolocation_zip_code_prefix", "geolocation_zip_code_prefix")
    return None


def dimension_quarantine(typed: dict[str, DataFrame]) -> DataFrame:
    """Postal prefixes too wide for the warehouse, from customers, sellers and geolocation."""
    customers, sellers, geolocation = (too_wide(name, typed[name]) for name in ("customers", "sellers", "geolocation"))
    return customers.unionByName(sellers).unionByName(geolocation)


def load_dimension(
    stored: DataFrame | None, snapshot: DataFrame, spec: DimSpec, run_ts, start: int | None = None
) -> DataFrame:
    """Merge one snapshot into a stored dimension (SCD2); returns all versions."""
    return scd2_merge(stored, snapshot, spec, run_ts, start)


def load_dimension_counted(
    stored: DataFrame | None, snapshot: DataFrame, spec: DimSpec, run_ts, start: int | None = None
) -> tuple[DataFrame, int]:
    """``load_dimension`` plus the number of versions it opened (0: unchanged)."""
    return scd2_merge_counted(stored, snapshot, spec, run_ts, start)


def dimension_change_log(dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension and run time: versions opened, versions closed, current versions after the run.

    Read from the dimensions' own validity columns, so it covers every run
    the history holds. The running total is a window per dimension over one
    row per run time.
    """
    parts = []
    for name, dim in dims.items():
        opened = dim.groupBy(F.col("valid_from").alias("run_time")).agg(F.count(F.lit(1)).alias("opened"))
        closed = (
            dim.where(F.col("valid_to").isNotNull())
            .groupBy(F.col("valid_to").alias("run_time"))
            .agg(F.count(F.lit(1)).alias("closed"))
        )
        both = opened.join(closed, "run_time", "full_outer").select(
            F.lit(name).alias("dimension"),
            "run_time",
            F.coalesce("opened", F.lit(0)).alias("opened"),
            F.coalesce("closed", F.lit(0)).alias("closed"),
        )
        parts.append(both)
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p)
    running = Window.partitionBy("dimension").orderBy("run_time").rowsBetween(Window.unboundedPreceding, 0)
    return log.withColumn("current_after", F.sum(F.col("opened") - F.col("closed")).over(running).cast("bigint"))


# -- Reference SQL (DuckDB dialect) ------------------------------------------------------

POSTAL_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix, min(geolocation_city) AS geolocation_city,
  min(geolocation_state) AS geolocation_state, avg(geolocation_lat) AS geolocation_lat,
  avg(geolocation_lng) AS geolocation_lng, CAST(count(*) AS BIGINT) AS point_count
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_zip_code_prefix <> ''
GROUP BY geolocation_zip_code_prefix"""

MAX_INSTALLMENTS_BY_TYPE_SQL = """
SELECT payment_type, max(payment_installments) AS max_installments, CAST(count(*) AS BIGINT) AS payment_count
FROM order_payments GROUP BY payment_type"""

