"""Operational analytics over the typed sources, and source validation.

These jobs answer logistics, payment, review and customer questions
directly from the typed tables of the import (they do not need the star
schema). Means reported "as a double" are the exact decimal or integer sum
converted to double and divided by the count, so they do not depend on the
order in which partitions are summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import (
    exact_mean_2dp,
    integer_text_ok,
    seconds_between,
    strip_non_ascii,
    timestamp_text_ok,
)
from starmart.operators.dedup import dedup_by_key
from starmart.operators.quality import check_foreign_key, row_key, violations
from starmart.operators.quantiles import lower_quantile
from starmart.plans.facts import review_score_by_order
from starmart.schemas import (
    ORDER_TIME_COLUMNS,
    PRIMARY_KEYS,
    PRODUCT_MEASURES,
    REFERENCES,
    WIDTH_COLUMNS,
)


def double_mean(total: Column, count: Column) -> Column:
    """Exact sum converted to double, divided by the count; NULL when the count is zero."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


# -- raw-level jobs --------------------------------------------------------------------


def dedup_reviews_raw(raw_reviews: DataFrame) -> DataFrame:
    """One raw review row per review id: the latest answer text wins.

    The answer text is fixed-width, so text order is time order; NULL and ''
    count as earliest. Then least order id, then least score, title, message
    and creation text (binary order, NULL last). Exact repeats collapse.
    """
    order = [F.nullif(F.col("review_answer_timestamp"), F.lit("")).desc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in ("order_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date")
    ]
    return dedup_by_key(raw_reviews, "review_id", order)


def _row_checks(raw: dict[str, DataFrame]) -> dict[str, list[tuple[str, str, Column, Column | None]]]:
    """Per table, the row-level checks: (check, column, failing condition, offending value)."""
    checks: dict[str, list] = {t: [] for t in raw}
    for table, key in PRIMARY_KEYS.items():
        for c in key:
            checks[table].append(("not_null", c, F.col(c).isNull(), None))
    for c in ORDER_TIME_COLUMNS:
        checks["shop_orders"].append(("type", c, ~timestamp_text_ok(c), F.col(c)))
    for c in PRODUCT_MEASURES:
        checks["products"].append(("type", c, ~integer_text_ok(c), F.col(c)))
    for c, ok in (
        ("review_score", integer_text_ok),
        ("review_creation_date", timestamp_text_ok),
        ("review_answer_timestamp", timestamp_text_ok),
    ):
        checks["order_reviews"].append(("type", c, ~ok(strip_non_ascii(c)), F.col(c)))
    for table, cols in WIDTH_COLUMNS.items():
        for c, width in cols:
            checks[table].append(("width", c, F.length(F.col(c)) > width, F.col(c)))
    return checks


def validate_sources(raw: dict[str, DataFrame]) -> DataFrame:
    """Every violation of declared keys, references, types and widths in the raw sources.

    One row per (table, check, column, row key); of several rows with one key, the
    least offending value is given.
    Row-level checks (NULL keys, types, widths) come out of a single scan per
    table: each row carries an array of its failed checks, which is exploded.
    Repeated keys are an aggregation and references an anti-join per pair.
    """
    parts: list[DataFrame] = []
    for table, checks in _row_checks(raw).items():
        if not checks:
            continue
        key = PRIMARY_KEYS.get(table, ("geolocation_zip_code_prefix",))
        failed = F.filter(
            F.array(
                *[
                    F.when(
                        cond,
                        F.struct(
                            F.lit(check).alias("check_name"),
                            F.lit(column).alias("column_name"),
                            (value if value is not None else F.lit(None)).cast("string").alias("value"),
                        ),
                    )
                    for check, column, cond, value in checks
                ]
            ),
            lambda v: v.isNotNull(),
        )
        rows = raw[table].select(row_key(key).alias("row_key"), F.explode(failed).alias("v"))
        parts.append(
            rows.select(
                F.lit(table).alias("table_name"),
                F.col("v.check_name").alias("check_name"),
                F.col("v.column_name").alias("column_name"),
                "row_key",
                F.col("v.value").alias("value"),
            )
        )
    # unique: repeated primary key values (review ids are deduplicated instead).
    for table, key in PRIMARY_KEYS.items():
        if table == "order_reviews":
            continue
        present = F.lit(True)
        for c in key:
            present = present & F.col(c).isNotNull()
        dup = raw[table].where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
        text = F.concat_ws("|", *[F.col(c).cast("string") for c in key])
        parts.append(violations(dup, table, "unique", "|".join(key), key, text))
    # foreign_key: references absent from the raw parent.
    for child, column, parent, parent_col in REFERENCES:
        bad = check_foreign_key(raw[child], column, raw[parent], parent_col)
        parts.append(violations(bad, child, "foreign_key", column, PRIMARY_KEYS[child], F.col(column)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "check_name", "column_name", "row_key").agg(F.min("value").alias("value"))


# -- logistics ---------------------------------------------------------------------------


def order_stage_durations(orders: DataFrame) -> DataFrame:
    """Monthly lower medians of hours: purchase->approval, approval->carrier, carrier->customer.

    Negative durations (clock errors) are kept.
    """
    base = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"),
        (seconds_between(F.col("order_approved_at"), F.col("order_purchase_timestamp")) / 3600.0).alias("approval"),
        (seconds_between(F.col("order_delivered_carrier_date"), F.col("order_approved_at")) / 3600.0).alias("carrier"),
        (
            seconds_between(F.col("order_delivered_customer_date"), F.col("order_delivered_carrier_date")) / 3600.0
        ).alias("delivery"),
    )
    months = base.groupBy("year", "month").agg(F.count(F.lit(1)).alias("orders"))
    out = months
    for stage in ("approval", "carrier", "delivery"):
        med = lower_quantile(base, ["year", "month"], stage, 0.5, f"{stage}_hours_median")
        out = out.join(med, ["year", "month"], "left")
    return out.select(
        "year",
        "month",
        "orders",
        "approval_hours_median",
        "carrier_hours_median",
        "delivery_hours_median",
    )


def order_fulfillment_funnel(orders: DataFrame) -> DataFrame:
    """Per purchase month: orders, and how many reached approval, the carrier, the buyer, on time.

    On time means delivered (calendar date) no later than the estimated
    date. Cancelled orders are counted by status. One aggregation pass.
    """
    placed = orders.where(F.col("order_purchase_timestamp").isNotNull())
    on_time = F.to_date("order_delivered_customer_date") <= F.to_date("order_estimated_delivery_date")
    n = F.count(F.lit(1))
    return placed.groupBy(
        F.year("order_purchase_timestamp").alias("year"), F.month("order_purchase_timestamp").alias("month")
    ).agg(
        n.alias("orders"),
        F.count("order_approved_at").alias("approved"),
        F.count("order_delivered_carrier_date").alias("handed_to_carrier"),
        F.count("order_delivered_customer_date").alias("delivered"),
        F.count(F.when(on_time, 1)).alias("delivered_on_time"),
        F.count(F.when(F.col("order_status") == "canceled", 1)).alias("canceled"),
        double_mean(F.count("order_delivered_customer_date"), n).alias("delivered_rate"),
    )


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, late orders and mean delivery days per buyer state and purchase month."""
    delivered = orders.where(
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    states = customers.select("customer_id", "customer_state").dropDuplicates(["customer_id"])
    rows = delivered.join(states, "customer_id", "inner").select(
        "customer_state",
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"),
        (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).alias("late"),
        seconds_between(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")).alias("secs"),
    )
    return rows.groupBy("customer_state", "year", "month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(F.col("late"), 1)).alias("late_orders"),
        F.when(
            F.count(F.lit(1)) > 0, F.sum("secs").cast("double") / (F.count(F.lit(1)).cast("double") * 86400.0)
        ).alias("mean_delivery_days"),
    )


def seller_performance(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: items, orders, sales, freight, mean order review score, late hand-over share.

    Items are first summarized per (seller, order): a seller present on a
    third of all items still spreads over many (seller, order) groups.
    """
    carrier = orders.select("order_id", "order_delivered_carrier_date")
    rows = items.join(carrier, "order_id", "left")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per_order = rows.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("sales"),
        F.sum("freight_value").alias("freight"),
        F.count(F.when(F.col("order_delivered_carrier_date").isNotNull(), 1)).alias("with_carrier"),
        F.count(F.when(F.col("order_delivered_carrier_date").isNotNull() & late, 1)).alias("late"),
    )
    per_order = per_order.join(review_score_by_order(reviews), "order_id", "left")
    return per_order.groupBy("seller_id").agg(
        F.sum("items").cast("bigint").alias("item_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("sales").cast("decimal(20,2)").alias("total_sales"),
        F.sum("freight").cast("decimal(20,2)").alias("total_freight"),
        double_mean(F.sum("avg_review_score"), F.count("avg_review_score")).alias("mean_review_score"),
        double_mean(F.sum("late"), F.sum("with_carrier")).alias("late_ship_share"),
    )


def freight_ratio_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items, price, freight and freight/price per product category (NULL and '' are groups)."""
    cats = products.select("product_id", "product_category_name")
    rows = items.join(cats, "product_id", "inner")
    agg = rows.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").cast("decimal(20,2)").alias("total_price"),
        F.sum("freight_value").cast("decimal(20,2)").alias("total_freight"),
    )
    return agg.withColumn(
        "freight_ratio",
        F.when(F.col("total_price") != 0, F.col("total_freight").cast("double") / F.col("total_price").cast("double")),
    )


def review_score_by_delivery(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Reviews, mean score and share of scores 1-2 by delivery lateness bucket."""
    dates = orders.select(
        "order_id",
        F.to_date("order_delivered_customer_date").alias("delivered"),
        F.to_date("order_estimated_delivery_date").alias("estimated"),
    )
    rows = reviews.where(F.col("review_score").isNotNull()).join(dates, "order_id", "inner")
    late_days = F.datediff(F.col("delivered"), F.col("estimated"))
    bucket = (
        F.when(F.col("delivered").isNull() | F.col("estimated").isNull(), F.lit("not_delivered"))
        .when(late_days <= 0, F.lit("on_time"))
        .when(late_days <= 7, F.lit("late_1_7"))
        .otherwise(F.lit("late_8_plus"))
    )
    n = F.count(F.lit(1))
    return (
        rows.withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(
            n.alias("reviews"),
            double_mean(F.sum("review_score"), n).alias("mean_score"),
            double_mean(F.count(F.when(F.col("review_score") <= 2, 1)), n).alias("low_share"),
        )
    )


EARTH_RADIUS_KM = 6371.0
# Distance bands (upper bounds in km) for freight analysis.
DISTANCE_BANDS = ((50.0, "under_50km"), (200.0, "50_200km"), (500.0, "200_500km"), (1000.0, "500_1000km"))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def freight_by_distance(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Items, orders and freight by distance band between seller and buyer postal centroids.

    Items whose seller or buyer prefix has no geolocation points fall in
    band 'unknown'. The centroid table has one row per postal prefix and is
    broadcast when its measured size allows.
    """
    from starmart.operators.joins import maybe_broadcast
    from starmart.plans.dimensions import postal_centroids

    cent = postal_centroids(geolocation).select(
        F.col("geolocation_zip_code_prefix").alias("prefix"), F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )
    cent = maybe_broadcast(cent, cent.count())
    seller_at = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("prefix")).dropDuplicates(
        ["seller_id"]
    ).join(cent, "prefix", "left").select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    buyer_at = (
        orders.select("order_id", "customer_id")
        .join(customers.select("customer_id", F.col("customer_zip_code_prefix").alias("prefix")).dropDuplicates(
            ["customer_id"]), "customer_id", "left")
        .join(cent, "prefix", "left")
        .select("order_id", F.col("lat").alias("b_lat"), F.col("lng").alias("b_lng"))
    )
    rows = items.join(seller_at, "seller_id", "left").join(buyer_at, "order_id", "left")
    km = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("b_lat"), F.col("b_lng"))
    band = F.when(km.isNull(), F.lit("unknown"))
    for upper, name in DISTANCE_BANDS:
        band = band.when(km < F.lit(upper), F.lit(name))
    band = band.otherwise(F.lit("1000km_plus"))
    per_order = rows.withColumn("distance_band", band).groupBy("distance_band", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("freight_value").alias("f"), F.sum("price").alias("p"),
        F.count("freight_value").alias("nf"),
    )
    return per_order.groupBy("distance_band").agg(
        F.sum("n").cast("bigint").alias("item_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("f").cast("decimal(20,2)").alias("total_freight"),
        double_mean(F.sum("f"), F.sum("nf")).alias("mean_freight"),
        F.when(F.sum("p") != 0, F.sum("f").cast("double") / F.sum("p").cast("double")).alias("freight_share"),
    )


# -- payments ----------------------------------------------------------------------------


def payment_item_mismatch(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from item prices plus freight, or that have a NULL payment value."""
    item_totals = items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("items_total")
    )
    paid = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid_total"),
        F.max(F.col("payment_value").isNull()).alias("has_null_payment"),
    )
    rows = orders.select("order_id").join(item_totals, "order_id", "left").join(paid, "order_id", "left")
    rows = rows.select(
        "order_id",
        F.coalesce(F.col("items_total"), F.lit(0)).cast("decimal(22,2)").alias("items_total"),
        F.coalesce(F.col("paid_total"), F.lit(0)).cast("decimal(22,2)").alias("paid_total"),
        F.coalesce(F.col("has_null_payment"), F.lit(False)).alias("has_null_payment"),
    )
    rows = rows.withColumn("difference", (F.col("paid_total") - F.col("items_total")).cast("decimal(23,2)"))
    return rows.where((F.col("difference") != 0) | F.col("has_null_payment")).select(
        "order_id", "items_total", "paid_total", "difference", "has_null_payment"
    )


def payment_installment_profile(payments: DataFrame) -> DataFrame:
    """Payments, distinct orders, total and exact mean value per (type, installments)."""
    per_order = payments.groupBy("payment_type", "payment_installments", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("payment_value").alias("v"),
        F.count("payment_value").alias("nv"),
    )
    return per_order.groupBy("payment_type", "payment_installments").agg(
        F.sum("n").cast("bigint").alias("payments"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("v").cast("decimal(20,2)").alias("total_value"),
        exact_mean_2dp(F.sum("v"), F.sum("nv"), 14).alias("mean_value"),
    )


def orders_missing_lines(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders without items, without payments or without a purchase time."""
    with_items = items.select("order_id").distinct().withColumn("__i", F.lit(True))
    with_pay = payments.select("order_id").distinct().withColumn("__p", F.lit(True))
    rows = (
        orders.select("order_id", "order_status", "order_purchase_timestamp")
        .join(with_items, "order_id", "left")
        .join(with_pay, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            F.col("__i").isNull().alias("no_items"),
            F.col("__p").isNull().alias("no_payment"),
            F.col("order_purchase_timestamp").isNull().alias("no_purchase_time"),
        )
    )
    return rows.where(F.col("no_items") | F.col("no_payment") | F.col("no_purchase_time"))


# -- customers ---------------------------------------------------------------------------


def _buyer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    buyers = customers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    return (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .join(buyers, "customer_id", "inner")
        .where(F.col("customer_unique_id").isNotNull())
        .select("order_id", "customer_unique_id", "order_purchase_timestamp")
    )


def repeat_buyer_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase: buyers who started then, how many ordered again, and the rate."""
    per_buyer = _buyer_orders(orders, customers).groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("first"), F.count_distinct("order_id").alias("orders")
    )
    return (
        per_buyer.groupBy(F.year("first").alias("year"), F.month("first").alias("month"))
        .agg(F.count(F.lit(1)).alias("buyers"), F.count(F.when(F.col("orders") >= 2, 1)).alias("repeat_buyers"))
        .withColumn("repeat_rate", F.col("repeat_buyers").cast("double") / F.col("buyers").cast("double"))
    )


def buyer_rfm(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Recency (days before the latest purchase date), frequency and monetary value per buyer."""
    bo = _buyer_orders(orders, customers)
    order_value = items.groupBy("order_id").agg(F.sum("price").alias("value"))
    per_buyer = (
        bo.join(order_value, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max(F.to_date("order_purchase_timestamp")).alias("last"),
            F.count_distinct("order_id").alias("frequency"),
            F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(20,2)").alias("monetary"),
        )
    )
    reference = bo.agg(F.max(F.to_date("order_purchase_timestamp"))).first()[0]
    return per_buyer.select(
        "customer_unique_id",
        F.datediff(F.lit(reference), F.col("last")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def seller_buyer_state_flows(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Items, sales and mean freight between seller state and buyer state (NULLs are groups)."""
    buyer_state = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state").dropDuplicates(["customer_id"]), "customer_id", "left"
    )
    seller_state = sellers.select("seller_id", "seller_state").dropDuplicates(["seller_id"])
    rows = items.join(buyer_state.select("order_id", "customer_state"), "order_id", "left").join(
        seller_state, "seller_id", "left"
    )
    return rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").cast("decimal(20,2)").alias("total_sales"),
        double_mean(F.sum("freight_value"), F.count("freight_value")).alias("mean_freight"),
    )


def review_comment_rates(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, with a title, with a message, mean message length."""
    has_title = F.trim(F.col("review_comment_title")) != F.lit("")
    has_message = F.trim(F.col("review_comment_message")) != F.lit("")
    length = F.when(has_message, F.length("review_comment_message"))
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(has_title, 1)).alias("with_title"),
        F.count(F.when(has_message, 1)).alias("with_message"),
        double_mean(F.sum(length), F.count(length)).alias("mean_message_chars"),
    )


__all__ = [
    "buyer_rfm",
    "dedup_reviews_raw",
    "delivery_delay_by_state",
    "freight_ratio_by_category",
    "order_stage_durations",
    "orders_missing_lines",
    "payment_installment_profile",
    "payment_item_mismatch",
    "repeat_buyer_cohorts",
    "review_comment_rates",
    "review_score_by_delivery",
    "seller_buyer_state_flows",
    "seller_performance",
    "validate_sources",
]


# -- Reference SQL (DuckDB dialect) ------------------------------------------------------
# Stated over the typed-source CTEs of ``starmart.plans.imports.TYPED_SOURCES_SQL``.


def _typed_sql(body: str) -> str:
    from starmart.plans.imports import TYPED_SOURCES_SQL

    return f"WITH {TYPED_SOURCES_SQL} {body}"


def _mean(total: str, n: str, p: int) -> str:
    from starmart.plans.warehouse import _mean_2dp_sql

    return _mean_2dp_sql(total, n, p)


DEDUP_REVIEWS_RAW_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
  review_creation_date, review_answer_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
    nullif(review_answer_timestamp, '') DESC NULLS LAST, order_id ASC NULLS LAST, review_score ASC NULLS LAST,
    review_comment_title ASC NULLS LAST, review_comment_message ASC NULLS LAST,
    review_creation_date ASC NULLS LAST) AS rn
  FROM order_reviews)
WHERE rn = 1"""


def _median_sql(stage: str) -> str:
    return f"""
m_{stage} AS (
  SELECT year, month, {stage} AS {stage}_hours_median FROM (
    SELECT year, month, {stage}, row_number() OVER (PARTITION BY year, month ORDER BY {stage}) AS rn,
      count(*) OVER (PARTITION BY year, month) AS n
    FROM b WHERE {stage} IS NOT NULL)
  WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)
)"""


ORDER_STAGE_DURATIONS_SQL = _typed_sql(f""", b AS (
  SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
    CAST(date_diff('second', order_purchase_timestamp, order_approved_at) AS DOUBLE) / 3600.0 AS approval,
    CAST(date_diff('second', order_approved_at, order_delivered_carrier_date) AS DOUBLE) / 3600.0 AS carrier,
    CAST(date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) AS DOUBLE) / 3600.0 AS delivery
  FROM t_orders WHERE order_purchase_timestamp IS NOT NULL
), {_median_sql('approval')}, {_median_sql('carrier')}, {_median_sql('delivery')},
months AS (SELECT year, month, CAST(count(*) AS BIGINT) AS orders FROM b GROUP BY year, month)
SELECT months.year, months.month, orders, approval_hours_median, carrier_hours_median, delivery_hours_median
FROM months LEFT JOIN m_approval USING (year, month) LEFT JOIN m_carrier USING (year, month)
  LEFT JOIN m_delivery USING (year, month)""")

DELIVERY_DELAY_BY_STATE_SQL = _typed_sql("""
SELECT c.customer_state, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
  CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS delivered_orders,
  CAST(count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)) AS BIGINT) AS late_orders,
  CAST(sum(date_diff('second', o.order_purchase_timestamp, o.order_delivered_customer_date)) AS DOUBLE)
    / (CAST(count(*) AS DOUBLE) * 86400.0) AS mean_delivery_days
FROM t_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
  AND o.order_estimated_delivery_date IS NOT NULL
GROUP BY 1, 2, 3""")

SELLER_PERFORMANCE_SQL = _typed_sql(f""", r AS (
  SELECT order_id, {_mean('sum(review_score)', 'count(review_score)', 5)} AS score FROM t_reviews GROUP BY order_id
), io AS (
  SELECT i.*, o.order_delivered_carrier_date AS carrier FROM t_items i LEFT JOIN t_orders o USING (order_id)
), so AS (
  SELECT DISTINCT seller_id, order_id FROM t_items
)
SELECT s.seller_id, s.item_count, s.order_count, s.total_sales, s.total_freight,
  (SELECT CAST(sum(r.score) AS DOUBLE) / CAST(count(r.score) AS DOUBLE)
     FROM so JOIN r USING (order_id) WHERE so.seller_id IS NOT DISTINCT FROM s.seller_id AND r.score IS NOT NULL) AS mean_review_score,
  s.late_ship_share
FROM (
  SELECT seller_id, CAST(count(*) AS BIGINT) AS item_count, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
    CAST(sum(price) AS DECIMAL(20,2)) AS total_sales, CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight,
    CASE WHEN count(carrier) > 0 THEN CAST(count(*) FILTER (WHERE carrier > shipping_limit_date) AS DOUBLE)
      / CAST(count(carrier) AS DOUBLE) END AS late_ship_share
  FROM io GROUP BY seller_id) s""")

FREIGHT_RATIO_BY_CATEGORY_SQL = _typed_sql("""
SELECT p.product_category_name, CAST(count(*) AS BIGINT) AS item_count,
  CAST(sum(i.price) AS DECIMAL(20,2)) AS total_price, CAST(sum(i.freight_value) AS DECIMAL(20,2)) AS total_freight,
  CASE WHEN sum(i.price) <> 0 THEN CAST(sum(i.freight_value) AS DOUBLE) / CAST(sum(i.price) AS DOUBLE) END AS freight_ratio
FROM t_items i JOIN t_products p ON i.product_id = p.product_id
GROUP BY p.product_category_name""")

REVIEW_SCORE_BY_DELIVERY_SQL = _typed_sql(""", b AS (
  SELECT r.review_score,
    CASE WHEN o.order_delivered_customer_date IS NULL OR o.order_estimated_delivery_date IS NULL THEN 'not_delivered'
         WHEN date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) <= 0 THEN 'on_time'
         WHEN date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) <= 7 THEN 'late_1_7'
         ELSE 'late_8_plus' END AS bucket
  FROM t_reviews r JOIN t_orders o ON r.order_id = o.order_id
  WHERE r.review_score IS NOT NULL
)
SELECT bucket, CAST(count(*) AS BIGINT) AS reviews,
  CAST(sum(review_score) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_score,
  CAST(count(*) FILTER (WHERE review_score <= 2) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS low_share
FROM b GROUP BY bucket""")

PAYMENT_ITEM_MISMATCH_SQL = _typed_sql(""", x AS (
  SELECT o.order_id,
    CAST(coalesce((SELECT sum(i.price + i.freight_value) FROM t_items i WHERE i.order_id = o.order_id), 0) AS DECIMAL(22,2)) AS items_total,
    CAST(coalesce((SELECT sum(p.payment_value) FROM t_payments p WHERE p.order_id = o.order_id), 0) AS DECIMAL(22,2)) AS paid_total,
    coalesce((SELECT bool_or(p.payment_value IS NULL) FROM t_payments p WHERE p.order_id = o.order_id), FALSE) AS has_null_payment
  FROM t_orders o
)
SELECT order_id, items_total, paid_total, CAST(paid_total - items_total AS DECIMAL(23,2)) AS difference, has_null_payment
FROM x WHERE paid_total <> items_total OR has_null_payment""")

PAYMENT_INSTALLMENT_PROFILE_SQL = _typed_sql(f"""
SELECT payment_type, payment_installments, CAST(count(*) AS BIGINT) AS payments,
  CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value,
  {_mean('sum(payment_value)', 'count(payment_value)', 14)} AS mean_value
FROM t_payments GROUP BY payment_type, payment_installments""")

ORDERS_MISSING_LINES_SQL = _typed_sql(""", x AS (
  SELECT o.order_id, o.order_status,
    NOT EXISTS (SELECT 1 FROM t_items i WHERE i.order_id = o.order_id) AS no_items,
    NOT EXISTS (SELECT 1 FROM t_payments p WHERE p.order_id = o.order_id) AS no_payment,
    o.order_purchase_timestamp IS NULL AS no_purchase_time
  FROM t_orders o
)
SELECT * FROM x WHERE no_items OR no_payment OR no_purchase_time""")

_BUYER_ORDERS_SQL = """
bo AS (
  SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp
  FROM t_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
)"""

REPEAT_BUYER_COHORTS_SQL = _typed_sql(f""", {_BUYER_ORDERS_SQL}, pb AS (
  SELECT customer_unique_id, min(order_purchase_timestamp) AS first, count(DISTINCT order_id) AS orders
  FROM bo GROUP BY customer_unique_id
)
SELECT CAST(year(first) AS INTEGER) AS year, CAST(month(first) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS buyers, CAST(count(*) FILTER (WHERE orders >= 2) AS BIGINT) AS repeat_buyers,
  CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS repeat_rate
FROM pb GROUP BY 1, 2""")

BUYER_RFM_SQL = _typed_sql(f""", {_BUYER_ORDERS_SQL}, ov AS (
  SELECT order_id, sum(price) AS v FROM t_items GROUP BY order_id
)
SELECT bo.customer_unique_id,
  CAST(date_diff('day', max(CAST(bo.order_purchase_timestamp AS DATE)),
    (SELECT max(CAST(order_purchase_timestamp AS DATE)) FROM bo)) AS INTEGER) AS recency_days,
  CAST(count(DISTINCT bo.order_id) AS BIGINT) AS frequency,
  CAST(coalesce(sum(ov.v), 0) AS DECIMAL(20,2)) AS monetary
FROM bo LEFT JOIN ov ON bo.order_id = ov.order_id
GROUP BY bo.customer_unique_id""")

SELLER_BUYER_STATE_FLOWS_SQL = _typed_sql("""
SELECT s.seller_state, c.customer_state, CAST(count(*) AS BIGINT) AS item_count,
  CAST(sum(i.price) AS DECIMAL(20,2)) AS total_sales,
  CAST(sum(i.freight_value) AS DOUBLE) / CAST(count(i.freight_value) AS DOUBLE) AS mean_freight
FROM t_items i LEFT JOIN t_orders o ON i.order_id = o.order_id
  LEFT JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN sellers s ON i.seller_id = s.seller_id
GROUP BY 1, 2""")

REVIEW_COMMENT_RATES_SQL = _typed_sql("""
SELECT review_score, CAST(count(*) AS BIGINT) AS reviews,
  CAST(count(*) FILTER (WHERE trim(review_comment_title, ' ') <> '') AS BIGINT) AS with_title,
  CAST(count(*) FILTER (WHERE trim(review_comment_message, ' ') <> '') AS BIGINT) AS with_message,
  CAST(sum(length(review_comment_message)) FILTER (WHERE trim(review_comment_message, ' ') <> '') AS DOUBLE)
    / CAST(count(*) FILTER (WHERE trim(review_comment_message, ' ') <> '') AS DOUBLE) AS mean_message_chars
FROM t_reviews GROUP BY review_score""")


def _validate_sources_sql() -> str:
    from starmart.plans.imports import _int_ok_sql, _strip_sql, _ts_ok_sql

    keys = {
        "sellers": ["seller_id"],
        "customers": ["customer_id"],
        "shop_orders": ["order_id"],
        "order_items": ["order_id", "order_item_id"],
        "order_payments": ["order_id", "payment_sequential"],
        "order_reviews": ["review_id"],
        "products": ["product_id"],
    }

    def rk(cols):
        if len(cols) == 1:
            return f"CAST({cols[0]} AS VARCHAR)"
        return "concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols) + ")"

    parts = []
    for t, cols in keys.items():
        for c in cols:
            parts.append(f"SELECT '{t}', 'not_null', '{c}', {rk(cols)}, CAST(NULL AS VARCHAR) FROM {t} WHERE {c} IS NULL")
    for t, cols in keys.items():
        if t == "order_reviews":
            continue
        nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        parts.append(
            f"SELECT '{t}', 'unique', '{'|'.join(cols)}', {rk(cols)}, {rk(cols)} FROM {t} WHERE {nn}"
            f" GROUP BY {', '.join(cols)} HAVING count(*) > 1"
        )
    for c in ORDER_TIME_COLUMNS:
        parts.append(f"SELECT 'shop_orders', 'type', '{c}', order_id, {c} FROM shop_orders WHERE NOT {_ts_ok_sql(c)}")
    for c in PRODUCT_MEASURES:
        parts.append(f"SELECT 'products', 'type', '{c}', product_id, {c} FROM products WHERE NOT {_int_ok_sql(c)}")
    for c, ok in (
        ("review_score", _int_ok_sql),
        ("review_creation_date", _ts_ok_sql),
        ("review_answer_timestamp", _ts_ok_sql),
    ):
        parts.append(
            f"SELECT 'order_reviews', 'type', '{c}', review_id, {c} FROM order_reviews WHERE NOT {ok(_strip_sql(c))}"
        )
    widths = {
        "geolocation": (["geolocation_zip_code_prefix"], [("geolocation_zip_code_prefix", 10), ("geolocation_state", 2)]),
        "sellers": (["seller_id"], [("seller_zip_code_prefix", 10), ("seller_state", 2)]),
        "customers": (["customer_id"], [("customer_zip_code_prefix", 10), ("customer_state", 2)]),
    }
    for t, (cols, checks) in widths.items():
        for c, w in checks:
            parts.append(f"SELECT '{t}', 'width', '{c}', {rk(cols)}, {c} FROM {t} WHERE length({c}) > {w}")
    for child, column, parent, parent_col in REFERENCES:
        parts.append(
            f"SELECT '{child}', 'foreign_key', '{column}', {rk(keys[child])}, {column} FROM {child} x"
            f" WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_col} = x.{column})"
        )
    body = "\nUNION ALL ".join(parts)
    return f"""SELECT table_name, check_name, column_name, row_key, any_value(value) AS value FROM (
{body}
) v(table_name, check_name, column_name, row_key, value)
GROUP BY table_name, check_name, column_name, row_key"""


VALIDATE_SOURCES_SQL = _validate_sources_sql()


def _freight_by_distance_sql() -> str:
    bands = " ".join(f"WHEN km < {upper} THEN '{name}'" for upper, name in DISTANCE_BANDS)
    return _typed_sql(f""", cent AS (
  SELECT geolocation_zip_code_prefix AS prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_zip_code_prefix <> ''
  GROUP BY geolocation_zip_code_prefix
), r AS (
  SELECT i.order_id, i.price, i.freight_value,
    2 * {EARTH_RADIUS_KM} * asin(sqrt(pow(sin(radians(bc.lat - sc.lat) / 2), 2)
      + cos(radians(sc.lat)) * cos(radians(bc.lat)) * pow(sin(radians(bc.lng - sc.lng) / 2), 2))) AS km
  FROM t_items i
  LEFT JOIN sellers s ON i.seller_id = s.seller_id LEFT JOIN cent sc ON s.seller_zip_code_prefix = sc.prefix
  LEFT JOIN t_orders o ON i.order_id = o.order_id LEFT JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN cent bc ON c.customer_zip_code_prefix = bc.prefix
), b AS (
  SELECT *, CASE WHEN km IS NULL THEN 'unknown' {bands} ELSE '1000km_plus' END AS distance_band FROM r
)
SELECT distance_band, CAST(count(*) AS BIGINT) AS item_count, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
  CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight,
  CAST(sum(freight_value) AS DOUBLE) / CAST(count(freight_value) AS DOUBLE) AS mean_freight,
  CASE WHEN sum(price) <> 0 THEN CAST(sum(freight_value) AS DOUBLE) / CAST(sum(price) AS DOUBLE) END AS freight_share
FROM b GROUP BY distance_band""")


FREIGHT_BY_DISTANCE_SQL = _freight_by_distance_sql()


ORDER_FULFILLMENT_FUNNEL_SQL = _typed_sql("""
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS orders, CAST(count(order_approved_at) AS BIGINT) AS approved,
  CAST(count(order_delivered_carrier_date) AS BIGINT) AS handed_to_carrier,
  CAST(count(order_delivered_customer_date) AS BIGINT) AS delivered,
  CAST(count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) <= CAST(order_estimated_delivery_date AS DATE)) AS BIGINT)
    AS delivered_on_time,
  CAST(count(*) FILTER (WHERE order_status = 'canceled') AS BIGINT) AS canceled,
  CAST(count(order_delivered_customer_date) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS delivered_rate
FROM t_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2""")
