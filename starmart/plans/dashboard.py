"""Dashboard tables: what the sales charts and the map read.

Each table is defined over the wide sales view (every fact with its
dimension attributes) but computed from the fact and only the dimensions it
needs, aggregated on surrogate keys first; the results equal grouping the
wide view, without joining six dimensions onto every fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import exact_mean_2dp
from starmart.operators.joins import maybe_broadcast
from starmart.plans.warehouse import Mart

TOTAL = "decimal(22,2)"


def sales_over_time(mart: Mart) -> DataFrame:
    """Sales, freight, distinct orders and facts per purchase year and month.

    Facts without a date form the group with year and month NULL.
    """
    per_order = mart.fact.groupBy("date_sk", "order_id").agg(
        F.sum("sale_amount").alias("s"), F.sum("freight_amount").alias("f"), F.count(F.lit(1)).alias("n")
    )
    dated = per_order.join(mart.dim_for_join("dim_date").select("date_sk", "year", "month"), "date_sk", "left")
    per_month_order = dated.groupBy("year", "month", "order_id").agg(
        F.sum("s").alias("s"), F.sum("f").alias("f"), F.sum("n").alias("n")
    )
    return per_month_order.groupBy("year", "month").agg(
        F.sum("s").cast(TOTAL).alias("total_sales"),
        F.sum("f").cast(TOTAL).alias("total_freight"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("n").cast("bigint").alias("item_count"),
    )


def category_share_by_state(mart: Mart) -> DataFrame:
    """Sales per (location state, category) and the category's share of its state's sales.

    NULL state and NULL category are groups of their own. The share window
    partitions aggregated cells by state, so it is bounded by the number of
    categories per state.
    """
    per_key = mart.fact.groupBy("location_sk", "product_sk").agg(F.sum("sale_amount").alias("s"))
    cells = (
        per_key.join(mart.dim_for_join("dim_location").select("location_sk", F.col("geolocation_state").alias("state")), "location_sk", "left")
        .join(
            mart.dim_for_join("dim_product").select("product_sk", F.col("product_category_name").alias("category")),
            "product_sk",
            "left",
        )
        .groupBy("state", "category")
        .agg(F.sum("s").cast(TOTAL).alias("total_sales"))
    )
    state_total = F.sum("total_sales").over(Window.partitionBy("state"))
    share = F.when(state_total != 0, F.col("total_sales").cast("double") / state_total.cast("double"))
    return cells.select("state", "category", "total_sales", share.alias("share"))


def customer_leaderboard(mart: Mart, k: int = 10) -> DataFrame:
    """The ``k`` largest buyers with their rank, distinct orders and mean order value.

    Same buyers, totals and ranks as the top-customers report; the rank
    window sees only the ``k`` rows kept.
    """
    from starmart.plans.reports import buyer_totals

    order = [F.col("total_sales").desc_nulls_first(), F.col("customer_unique_id").asc_nulls_last()]
    top = buyer_totals(mart).orderBy(*order).limit(k)
    w = Window.orderBy(F.col("total_sales").desc_nulls_first())
    return top.select(
        "customer_unique_id",
        "total_sales",
        F.rank().over(w).cast("int").alias("sales_rank"),
        "order_count",
        exact_mean_2dp(F.col("total_sales"), F.col("order_count"), 16).alias("avg_order_value"),
    ).orderBy(*order)


def order_values(mart: Mart) -> DataFrame:
    """One row per order: its value (sum of its sales) and its dominant payment type."""
    per_order = mart.fact.groupBy("order_id", "payment_sk").agg(F.sum("sale_amount").alias("order_value"))
    typed = per_order.join(mart.dim_for_join("dim_payment").select("payment_sk", "payment_type"), "payment_sk", "left")
    return typed.groupBy("order_id", "payment_type").agg(F.sum("order_value").alias("order_value"))


def order_value_by_payment(mart: Mart) -> DataFrame:
    """Distinct orders, exact mean order value (2 places) and total per dominant payment type."""
    values = order_values(mart)
    return values.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("order_count"),
        exact_mean_2dp(F.sum("order_value"), F.count("order_value"), 16).alias("avg_order_value"),
        F.sum("order_value").cast(TOTAL).alias("total_sales"),
    )


def sales_by_location(mart: Mart) -> DataFrame:
    """Map table: sales and distinct orders per buyer postal prefix, with its current centroid."""
    per_key = mart.fact.where(F.col("location_sk").isNotNull()).groupBy("location_sk", "order_id").agg(
        F.sum("sale_amount").alias("s")
    )
    loc = mart.dim_for_join("dim_location")
    per_prefix_order = per_key.join(loc.select("location_sk", "geolocation_zip_code_prefix"), "location_sk").groupBy(
        "geolocation_zip_code_prefix", "order_id"
    ).agg(F.sum("s").alias("s"))
    per_prefix = per_prefix_order.groupBy("geolocation_zip_code_prefix").agg(
        F.sum("s").cast(TOTAL).alias("total_sales"), F.count(F.lit(1)).alias("order_count")
    )
    current = loc.where(F.col("is_current")).select(
        "geolocation_zip_code_prefix", "geolocation_city", "geolocation_state", "geolocation_lat", "geolocation_lng"
    )
    return per_prefix.join(current, "geolocation_zip_code_prefix", "left").select(
        "geolocation_zip_code_prefix",
        "geolocation_city",
        "geolocation_state",
        "geolocation_lat",
        "geolocation_lng",
        "total_sales",
        "order_count",
    )


def average_spend(mart: Mart) -> DataFrame:
    """One row: total sales, distinct orders and buyers, mean spend per order and per buyer.

    Facts are first summed per (order, customer key), so the distinct counts
    run over orders rather than facts.
    """
    per_order = mart.fact.groupBy("order_id", "customer_sk").agg(F.sum("sale_amount").alias("s"))
    buyers = mart.dim_for_join("dim_customer").select("customer_sk", "customer_unique_id")
    rows = per_order.join(buyers, "customer_sk", "left")
    one = rows.agg(
        F.sum("s").alias("total"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_unique_id").alias("buyers"),
        F.sum(F.when(F.col("customer_unique_id").isNotNull(), F.col("s"))).alias("buyer_total"),
    )
    return one.select(
        F.col("total").cast(TOTAL).alias("total_sales"),
        F.col("orders").cast("bigint").alias("order_count"),
        F.col("buyers").cast("bigint").alias("buyer_count"),
        exact_mean_2dp(F.col("total"), F.col("orders"), 16).alias("avg_per_order"),
        exact_mean_2dp(F.col("buyer_total"), F.col("buyers"), 16).alias("avg_per_buyer"),
    )


def with_english_category(df: DataFrame, lookup: DataFrame, lookup_rows: int | None = None) -> DataFrame:
    """Add ``category_english`` for ``product_category_name``; a miss keeps the original.

    Categories match exactly (case, accents and trailing spaces matter) and
    NULL stays NULL. The lookup is a fixed list of categories; it is
    broadcast when its measured size allows.
    """
    names = lookup.select(
        F.col("product_category_name").alias("__cat"), F.col("product_category_name_english").alias("__en")
    ).dropDuplicates(["__cat"])
    if lookup_rows is None:
        lookup_rows = names.count()
    joined = df.join(maybe_broadcast(names, lookup_rows), F.col("product_category_name") == F.col("__cat"), "left")
    english = F.when(F.col("__cat").isNotNull(), F.col("__en")).otherwise(F.col("product_category_name"))
    return joined.withColumn("category_english", english).drop("__cat", "__en")


def translate_categories(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each product with its category and the English category name."""
    return with_english_category(products, lookup).select("product_id", "product_category_name", "category_english")


def category_sales_english(mart: Mart, lookup: DataFrame) -> DataFrame:
    """Sales, facts and distinct orders per English category name (NULL included)."""
    per_key = mart.fact.groupBy("product_sk", "order_id").agg(
        F.sum("sale_amount").alias("s"), F.count(F.lit(1)).alias("n")
    )
    named = with_english_category(
        mart.dim_for_join("dim_product").select("product_sk", "product_category_name"), lookup
    ).select("product_sk", "category_english")
    cells = per_key.join(named, "product_sk", "left").groupBy("category_english", "order_id").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n")
    )
    return cells.groupBy("category_english").agg(
        F.sum("s").cast(TOTAL).alias("total_sales"),
        F.sum("n").cast("bigint").alias("item_count"),
        F.count(F.lit(1)).alias("order_count"),
    )


def category_sales_restated(mart: Mart) -> DataFrame:
    """Sales and items per category as recorded at load time, beside the same under today's categories.

    A fact names the product version that was current when it was loaded; that version's
    product leads on to its current one. Facts are summed per version before either join.
    """
    sums = mart.fact.where("product_sk is not null").groupBy("product_sk").agg(F.sum("sale_amount").alias("sales"), F.count("*").alias("items"))
    products = mart.dims["dim_product"]
    current = products.where("is_current").select("product_id", F.col("product_category_name").alias("current"))
    versions = products.select("product_sk", "product_id", F.col("product_category_name").alias("recorded"))
    both = sums.join(versions, "product_sk").join(current, "product_id")
    side = lambda category: F.struct(F.col(category).alias("category"), F.lit(category).alias("side"), "sales", "items")
    total = lambda name, of: F.coalesce(F.sum(F.when(F.col("side") == of, F.col(name))), F.lit(0))
    return both.select(F.inline(F.array(side("recorded"), side("current")))).groupBy("category").agg(
        total("sales", "recorded").cast(TOTAL).alias("recorded_sales"),
        total("sales", "current").cast(TOTAL).alias("current_sales"),
        total("items", "recorded").alias("recorded_items"),
        total("items", "current").alias("current_items"),
    )


# -- Reference SQL (DuckDB dialect) ------------------------------------------------------
# Each dashboard table grouped straight from the wide view of the first refresh.


def _wide_sql(body: str) -> str:
    from starmart.plans.imports import TYPED_SOURCES_SQL
    from starmart.plans.warehouse import WAREHOUSE_SQL

    return f"WITH {TYPED_SOURCES_SQL}, {WAREHOUSE_SQL} {body}"


def _mean(total: str, n: str, p: int) -> str:
    from starmart.plans.warehouse import _mean_2dp_sql

    return _mean_2dp_sql(total, n, p)


SALES_OVER_TIME_SQL = _wide_sql("""
SELECT year, month, CAST(sum(sale_amount) AS DECIMAL(22,2)) AS total_sales,
  CAST(sum(freight_amount) AS DECIMAL(22,2)) AS total_freight,
  CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS item_count
FROM w_wide GROUP BY year, month""")

CATEGORY_SHARE_BY_STATE_SQL = _wide_sql(""", cells AS (
  SELECT geolocation_state AS state, product_category_name AS category,
    CAST(sum(sale_amount) AS DECIMAL(22,2)) AS total_sales
  FROM w_wide GROUP BY 1, 2
)
SELECT state, category, total_sales,
  CASE WHEN sum(total_sales) OVER (PARTITION BY state) <> 0
    THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER (PARTITION BY state) AS DOUBLE) END AS share
FROM cells""")

ORDER_VALUE_BY_PAYMENT_SQL = _wide_sql(f""", o AS (
  SELECT order_id, payment_type, sum(sale_amount) AS v FROM w_wide GROUP BY order_id, payment_type
)
SELECT payment_type, CAST(count(*) AS BIGINT) AS order_count, {_mean('sum(v)', 'count(v)', 16)} AS avg_order_value,
  CAST(sum(v) AS DECIMAL(22,2)) AS total_sales
FROM o GROUP BY payment_type""")

SALES_BY_LOCATION_SQL = _wide_sql("""
SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state, geolocation_lat, geolocation_lng,
  CAST(sum(sale_amount) AS DECIMAL(22,2)) AS total_sales, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM w_wide WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY 1, 2, 3, 4, 5""")

AVERAGE_SPEND_SQL = _wide_sql(f"""
SELECT CAST(sum(sale_amount) AS DECIMAL(22,2)) AS total_sales,
  CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
  CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS buyer_count,
  {_mean('sum(sale_amount)', 'count(DISTINCT order_id)', 16)} AS avg_per_order,
  {_mean('sum(sale_amount) FILTER (WHERE customer_unique_id IS NOT NULL)', 'count(DISTINCT customer_unique_id)', 16)}
    AS avg_per_buyer
FROM w_wide""")

TRANSLATE_CATEGORIES_SQL = _wide_sql("""
SELECT p.product_id, p.product_category_name,
  CASE WHEN n.product_category_name IS NOT NULL THEN n.product_category_name_english
       ELSE p.product_category_name END AS category_english
FROM t_products p LEFT JOIN category_names n ON p.product_category_name = n.product_category_name""")

CATEGORY_SALES_ENGLISH_SQL = _wide_sql("""
SELECT CASE WHEN n.product_category_name IS NOT NULL THEN n.product_category_name_english
            ELSE w.product_category_name END AS category_english,
  CAST(sum(w.sale_amount) AS DECIMAL(22,2)) AS total_sales, CAST(count(*) AS BIGINT) AS item_count,
  CAST(count(DISTINCT w.order_id) AS BIGINT) AS order_count
FROM w_wide w LEFT JOIN category_names n ON w.product_category_name = n.product_category_name
GROUP BY 1""")


CUSTOMER_LEADERBOARD_SQL = _wide_sql(f""", b AS (
  SELECT customer_unique_id, sum(sale_amount) AS total, count(DISTINCT order_id) AS orders
  FROM w_wide WHERE customer_id IS NOT NULL GROUP BY customer_unique_id
)
SELECT customer_unique_id, CAST(total AS DECIMAL(22,2)) AS total_sales,
  CAST(rank() OVER (ORDER BY total DESC NULLS FIRST) AS INTEGER) AS sales_rank, CAST(orders AS BIGINT) AS order_count,
  {_mean('total', 'orders', 16)} AS avg_order_value
FROM b ORDER BY total DESC NULLS FIRST, customer_unique_id ASC NULLS LAST LIMIT 10""")
