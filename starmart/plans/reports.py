"""The five sales reports, and the full buyer ranking behind the top ten.

Every report first aggregates the fact on surrogate keys, then joins the few
dimension rows it needs. Surrogate keys map one-to-one onto dimension rows,
so summing per key and then per attribute equals summing the joined facts,
but the joins see one row per key combination instead of one per fact, and
grouping sets expand the small aggregate instead of the fact.

A NULL key drops the fact from a report that joins that dimension (the wide
view keeps it). ``limit`` keeps the first rows in report order; ``None``
returns the whole report.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import exact_mean_2dp
from starmart.operators.ranking import competition_rank
from starmart.operators.storage import ensure_checkpoint_dir
from starmart.plans.warehouse import Mart

TOTAL = "decimal(22,2)"


def _facts_with(mart: Mart, *keys: str) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return mart.fact.where(cond)


def _limit(df: DataFrame, limit: int | None) -> DataFrame:
    return df.limit(limit) if limit is not None else df


def _category_sales(mart: Mart, *period: str) -> DataFrame:
    """Sales per category, location state and period, still one row per product.

    Days and postal prefixes become periods and states before the first
    aggregation: grouped by their keys, there would be nearly as many rows as facts.
    """
    dates = mart.dim_for_join("dim_date").select("date_sk", *period)
    places = mart.dim_for_join("dim_location").select("location_sk", F.col("geolocation_state").alias("state"))
    products = mart.dim_for_join("dim_product").select("product_sk", F.col("product_category_name").alias("category"))
    facts = _facts_with(mart, "product_sk", "location_sk", "date_sk").join(dates, "date_sk").join(places, "location_sk")
    return facts.groupBy("product_sk", "state", *period).agg(F.sum("sale_amount").alias("s")).join(products, "product_sk")


def sales_rollup(mart: Mart, limit: int | None = None) -> DataFrame:
    """Sales by year, month and location state with month, year and grand subtotals.

    ``grouping_id`` flags aggregated columns: 4 year, 2 month, 1 state.
    Ordered by year, month, state (NULLs last), then grouping_id, so every
    subtotal follows its details and the grand total comes last.
    """
    per_key = _facts_with(mart, "date_sk", "location_sk").groupBy("date_sk", "location_sk").agg(
        F.sum("sale_amount").alias("s")
    )
    cells = (
        per_key.join(mart.dim_for_join("dim_date").select("date_sk", "year", "month"), "date_sk")
        .join(mart.dim_for_join("dim_location").select("location_sk", F.col("geolocation_state").alias("state")), "location_sk")
        .groupBy("year", "month", "state")
        .agg(F.sum("s").alias("s"))
    )
    out = cells.rollup("year", "month", "state").agg(
        F.sum("s").cast(TOTAL).alias("total_sales"), F.grouping_id().cast("int").alias("grouping_id")
    )
    out = out.select("year", "month", "state", "grouping_id", "total_sales").orderBy(
        F.col("year").asc_nulls_last(),
        F.col("month").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
        "grouping_id",
    )
    return _limit(out, limit)


def sales_cube(mart: Mart, limit: int | None = None) -> DataFrame:
    """Sales by product category, location state and year over all eight grouping sets.

    ``grouping_id`` flags aggregated columns: 4 category, 2 state, 1 year.
    """
    cells = _category_sales(mart, "year").groupBy("category", "state", "year").agg(F.sum("s").alias("s"))
    out = cells.cube("category", "state", "year").agg(
        F.sum("s").cast(TOTAL).alias("total_sales"), F.grouping_id().cast("int").alias("grouping_id")
    )
    out = out.select("category", "state", "year", "grouping_id", "total_sales").orderBy(
        F.col("category").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
        F.col("year").asc_nulls_last(),
        "grouping_id",
    )
    return _limit(out, limit)


def buyer_totals(mart: Mart) -> DataFrame:
    """Per buyer (customer_unique_id, NULL one group): total sales and distinct orders."""
    per_order = _facts_with(mart, "customer_sk").groupBy("customer_sk", "order_id").agg(
        F.sum("sale_amount").alias("s")
    )
    buyers = mart.dim_for_join("dim_customer").select("customer_sk", "customer_unique_id")
    per_buyer_order = per_order.join(buyers, "customer_sk").groupBy("customer_unique_id", "order_id").agg(
        F.sum("s").alias("s")
    )
    return per_buyer_order.groupBy("customer_unique_id").agg(
        F.sum("s").cast(TOTAL).alias("total_sales"), F.count(F.lit(1)).alias("order_count")
    )


def sales_total_by_buyer(mart: Mart) -> DataFrame:
    """Every buyer's total, distinct orders and rank (1 + buyers with a strictly larger total)."""
    ensure_checkpoint_dir(mart.fact.sparkSession)
    totals = buyer_totals(mart).checkpoint()  # read twice: for the ranks and to attach them
    ranked = competition_rank(totals, "total_sales", "sales_rank")
    return ranked.select("customer_unique_id", "total_sales", "order_count", "sales_rank")


def top_customers(mart: Mart, k: int = 10) -> DataFrame:
    """The ``k`` largest buyers with their rank among all buyers.

    The k largest totals include every buyer with a larger total than any of
    them, so ranking inside the top k gives the global ranks; the rank window
    therefore sees k rows, never the whole buyer table.
    """
    per_customer = _facts_with(mart, "customer_sk").groupBy("customer_sk").agg(F.sum("sale_amount").alias("s"))
    buyers = mart.dim_for_join("dim_customer").select("customer_sk", "customer_unique_id")
    totals = (
        per_customer.join(buyers, "customer_sk")
        .groupBy("customer_unique_id")
        .agg(F.sum("s").cast(TOTAL).alias("total_sales"))
    )
    order = [F.col("total_sales").desc_nulls_first(), F.col("customer_unique_id").asc_nulls_last()]
    top = totals.orderBy(*order).limit(k)
    w = Window.orderBy(F.col("total_sales").desc_nulls_first())
    return top.select("customer_unique_id", "total_sales", F.rank().over(w).cast("int").alias("sales_rank")).orderBy(
        *order
    )


def state_category_ranking(mart: Mart, limit: int | None = None) -> DataFrame:
    """Monthly sales per (state, category) cell, dense-ranked within the state.

    ``best_month`` is the month of the state's top cell (ties by category,
    year, month), repeated on every row of the state. The windows partition by
    state over aggregated cells, so a state's partition is bounded by
    categories x months however many facts it has.
    """
    cells = (
        _category_sales(mart, "year", "month")
        .groupBy("state", "category", "year", "month")
        .agg(F.sum("s").cast(TOTAL).alias("total_sales"))
    )
    by_total = Window.partitionBy("state").orderBy(F.col("total_sales").desc_nulls_first())
    top_cell = Window.partitionBy("state").orderBy(
        F.col("total_sales").desc_nulls_first(),
        F.col("category").asc_nulls_last(),
        F.col("year").asc_nulls_last(),
        F.col("month").asc_nulls_last(),
    ).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = cells.select(
        "state",
        "category",
        "year",
        "month",
        "total_sales",
        F.dense_rank().over(by_total).cast("int").alias("state_rank"),
        F.first("month").over(top_cell).cast("int").alias("best_month"),
    ).orderBy(
        F.col("state").asc_nulls_last(),
        "state_rank",
        F.col("category").asc_nulls_last(),
        F.col("year").asc_nulls_last(),
        F.col("month").asc_nulls_last(),
    )
    return _limit(out, limit)


def monthly_trend(mart: Mart, limit: int | None = None) -> DataFrame:
    """Exact mean sale per month in time order, with neighbors and the change from the previous.

    Months without sales have no row, so neighbors are adjacent rows. The
    time-ordered window has no partition key, but it runs over one row per
    month of the bounded calendar (at most ~362 rows), never over facts.
    """
    per_date = _facts_with(mart, "date_sk").groupBy("date_sk").agg(
        F.sum("sale_amount").alias("s"), F.count("sale_amount").alias("n")
    )
    months = (
        per_date.join(mart.dim_for_join("dim_date").select("date_sk", "year", "month"), "date_sk")
        .groupBy("year", "month")
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        .select("year", "month", exact_mean_2dp(F.col("s"), F.col("n"), 16).alias("avg_sale"))
    )
    w = Window.orderBy("year", "month")
    prev = F.lag("avg_sale", 1).over(w)
    out = months.select(
        F.row_number().over(w).cast("int").alias("row_id"),
        "year",
        "month",
        "avg_sale",
        prev.cast("decimal(16,2)").alias("prev_avg"),
        F.lead("avg_sale", 1).over(w).cast("decimal(16,2)").alias("next_avg"),
        F.round(F.col("avg_sale") - prev, 2).cast("decimal(17,2)").alias("avg_change"),
    ).orderBy("row_id")
    return _limit(out, limit)


REPORTS = {
    "sales_rollup": sales_rollup,
    "sales_cube": sales_cube,
    "top_customers": top_customers,
    "state_category_ranking": state_category_ranking,
    "monthly_trend": monthly_trend,
}


def publish_reports(mart: Mart, out_root: str) -> DataFrame:
    """Write each report, unlimited, to ``<out_root>/<report>/<attempt>`` and adopt it on success.

    Each report writes a fresh attempt folder and then appends a pointer record
    (``<out_root>/_published``), so an earlier output stays the current one
    until its replacement is fully written. Returns rows written per report.
    """
    spark = mart.fact.sparkSession
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"  # sorts by time
    rows = []
    for name, report in REPORTS.items():
        path = f"{out_root.rstrip('/')}/{name}/{attempt}"
        report(mart).write.mode("error").parquet(path)
        n = spark.read.parquet(path).count()
        spark.createDataFrame([(name, path, n)], "report_name string, path string, rows bigint").write.mode(
            "append"
        ).json(f"{out_root.rstrip('/')}/_published")
        rows.append((name, n))
    return spark.createDataFrame(rows, "report_name string, rows bigint")


def published_report(spark, out_root: str, name: str) -> DataFrame:
    """The newest fully written output of a report."""
    pointers = spark.read.json(f"{out_root.rstrip('/')}/_published").where(F.col("report_name") == name)
    latest = pointers.orderBy(F.col("path").desc()).limit(1).collect()
    if not latest:
        raise ValueError(f"report {name} was never published under {out_root}")
    return spark.read.parquet(latest[0].path)


# -- Reference SQL (DuckDB dialect) ------------------------------------------------------
# Each report over the first refresh at 2024-01-01, stated directly on joined facts (no
# pre-aggregation), for tests to compare with the jobs above.


def _mart_sql(body: str) -> str:
    from starmart.plans.imports import TYPED_SOURCES_SQL
    from starmart.plans.warehouse import WAREHOUSE_SQL

    return f"WITH {TYPED_SOURCES_SQL}, {WAREHOUSE_SQL} {body}"


SALES_ROLLUP_SQL = _mart_sql("""
SELECT d.year, d.month, l.geolocation_state AS state,
  CAST(grouping(d.year, d.month, l.geolocation_state) AS INTEGER) AS grouping_id,
  CAST(sum(f.sale_amount) AS DECIMAL(22,2)) AS total_sales
FROM w_fact f JOIN w_date d ON f.date_sk = d.date_sk JOIN w_location l ON f.location_sk = l.location_sk
GROUP BY ROLLUP (d.year, d.month, l.geolocation_state)
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4""")

SALES_CUBE_SQL = _mart_sql("""
SELECT p.product_category_name AS category, l.geolocation_state AS state, d.year,
  CAST(grouping(p.product_category_name, l.geolocation_state, d.year) AS INTEGER) AS grouping_id,
  CAST(sum(f.sale_amount) AS DECIMAL(22,2)) AS total_sales
FROM w_fact f JOIN w_product p ON f.product_sk = p.product_sk
  JOIN w_location l ON f.location_sk = l.location_sk JOIN w_date d ON f.date_sk = d.date_sk
GROUP BY CUBE (p.product_category_name, l.geolocation_state, d.year)
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4""")

_BUYERS_SQL = """
b AS (
  SELECT c.customer_unique_id, sum(f.sale_amount) AS total, count(DISTINCT f.order_id) AS orders
  FROM w_fact f JOIN w_customer c ON f.customer_sk = c.customer_sk GROUP BY c.customer_unique_id
)"""

TOP_CUSTOMERS_SQL = _mart_sql(f""", {_BUYERS_SQL}
SELECT customer_unique_id, CAST(total AS DECIMAL(22,2)) AS total_sales,
  CAST(rank() OVER (ORDER BY total DESC NULLS FIRST) AS INTEGER) AS sales_rank
FROM b ORDER BY total DESC NULLS FIRST, customer_unique_id ASC NULLS LAST LIMIT 10""")

SALES_TOTAL_BY_BUYER_SQL = _mart_sql(f""", {_BUYERS_SQL}
SELECT customer_unique_id, CAST(total AS DECIMAL(22,2)) AS total_sales, CAST(orders AS BIGINT) AS order_count,
  CAST(rank() OVER (ORDER BY total DESC NULLS FIRST) AS INTEGER) AS sales_rank
FROM b""")

STATE_CATEGORY_RANKING_SQL = _mart_sql(""", cells AS (
  SELECT l.geolocation_state AS state, p.product_category_name AS category, d.year, d.month,
    CAST(sum(f.sale_amount) AS DECIMAL(22,2)) AS total_sales
  FROM w_fact f JOIN w_location l ON f.location_sk = l.location_sk
    JOIN w_product p ON f.product_sk = p.product_sk JOIN w_date d ON f.date_sk = d.date_sk
  GROUP BY 1, 2, 3, 4
)
SELECT state, category, year, month, total_sales,
  CAST(dense_rank() OVER (PARTITION BY state ORDER BY total_sales DESC NULLS FIRST) AS INTEGER) AS state_rank,
  CAST(first_value(month) OVER (PARTITION BY state ORDER BY total_sales DESC NULLS FIRST, category ASC NULLS LAST,
    year ASC NULLS LAST, month ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS INTEGER)
    AS best_month
FROM cells
ORDER BY state NULLS LAST, state_rank, category NULLS LAST, year NULLS LAST, month NULLS LAST""")


def _monthly_trend_sql() -> str:
    from starmart.plans.warehouse import _mean_2dp_sql

    mean = _mean_2dp_sql("sum(f.sale_amount)", "count(f.sale_amount)", 16)
    return _mart_sql(f""", m AS (
  SELECT d.year, d.month, {mean} AS avg_sale
  FROM w_fact f JOIN w_date d ON f.date_sk = d.date_sk GROUP BY d.year, d.month
)
SELECT CAST(row_number() OVER w AS INTEGER) AS row_id, year, month, avg_sale,
  CAST(lag(avg_sale) OVER w AS DECIMAL(16,2)) AS prev_avg,
  CAST(lead(avg_sale) OVER w AS DECIMAL(16,2)) AS next_avg,
  CAST(avg_sale - lag(avg_sale) OVER w AS DECIMAL(17,2)) AS avg_change
FROM m WINDOW w AS (ORDER BY year, month)
ORDER BY row_id""")


MONTHLY_TREND_SQL = _monthly_trend_sql()


def _publish_reports_sql() -> str:
    parts = [
        ("sales_rollup", SALES_ROLLUP_SQL),
        ("sales_cube", SALES_CUBE_SQL),
        ("top_customers", TOP_CUSTOMERS_SQL),
        ("state_category_ranking", STATE_CATEGORY_RANKING_SQL),
        ("monthly_trend", MONTHLY_TREND_SQL),
    ]
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report_name, CAST(count(*) AS BIGINT) AS rows FROM ({sql})" for name, sql in parts
    )


PUBLISH_REPORTS_SQL = _publish_reports_sql()
