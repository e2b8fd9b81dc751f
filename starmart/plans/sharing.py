"""A copy of the orders for outside analysts in which nobody can be singled out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.storage import ensure_checkpoint_dir
from starmart.plans.imports import TYPED_SOURCES_SQL

LEAST_BUYERS = 10
PLACE_LENGTH = 5


def anonymous_orders(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Place, month, status, items and price of each order of a known buyer, without any id.

    The place is the start of the buyer's postal prefix. Where fewer than ten buyers share
    a place and a month, the place loses its last character, until they are enough; what
    stays too few without any place is left out. Orders of one place and month move
    together, so only their distinct buyers are regrouped, not the orders.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    time = F.col("order_purchase_timestamp")
    buyers = customers.where("customer_unique_id is not null").select(
        "customer_id", F.col("customer_unique_id").alias("buyer"), F.coalesce(F.substring("customer_zip_code_prefix", 1, PLACE_LENGTH), F.lit("")).alias("home")
    )
    bought = orders.join(buyers, "customer_id").select(
        "order_id", "order_status", "buyer", "home", F.year(time).alias("year"), F.month(time).alias("month"), F.coalesce(F.year(time) * 12 + F.month(time), F.lit(-1)).alias("period")
    )
    groups = bought.select("home", "period", "buyer", F.col("home").alias("place")).distinct()
    for length in range(PLACE_LENGTH, -1, -1):
        crowds = groups.where(F.length("place") == length).groupBy("place", "period").agg(F.count_distinct("buyer").alias("buyers"))
        few = crowds.where(F.col("buyers") < LEAST_BUYERS).select("place", "period", F.lit(True).alias("few"))
        shorter = F.when(F.col("few") & (F.length("place") > 0), F.expr("left(place, length(place) - 1)")).when(F.col("few").isNull(), F.col("place"))
        groups = groups.join(few, ["place", "period"], "left").select("home", "period", "buyer", shorter.alias("place")).checkpoint()
    places = groups.where("place is not null").select("home", "period", "place").distinct()
    sums = items.groupBy("order_id").agg(F.count("*").alias("item_count"), F.sum("price").alias("total_price"))
    return bought.join(places, ["home", "period"]).join(sums, "order_id", "left").select(
        "place", "year", "month", "order_status", F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"), F.coalesce("total_price", F.lit(0)).cast("decimal(20,2)").alias("total_price")
    )


_CROWDED = "count(DISTINCT buyer) OVER (PARTITION BY place, period)"
SHARE_ANONYMOUS_ORDERS_SQL = f"""WITH {TYPED_SOURCES_SQL},
bought AS (
  SELECT order_id, order_status, customer_unique_id AS buyer, coalesce(left(customer_zip_code_prefix, 5), '') AS home,
    CAST(date_trunc('month', order_purchase_timestamp) AS VARCHAR) AS period, order_purchase_timestamp AS t
  FROM t_orders JOIN customers USING (customer_id) WHERE customer_unique_id IS NOT NULL),
g5 AS (SELECT home, period, buyer, home AS place FROM bought),
{", ".join(f"g{n - 1} AS (SELECT home, period, buyer, CASE WHEN length(place) = {n} AND {_CROWDED} < 10 THEN left(place, {n - 1}) ELSE place END AS place FROM g{n})" for n in range(5, 0, -1))},
places AS (SELECT DISTINCT home, period, place FROM (SELECT *, {_CROWDED} AS n FROM g0) WHERE n >= 10),
sums AS (SELECT order_id, count(*) AS n, sum(price) AS price FROM t_items GROUP BY order_id)
SELECT place, CAST(year(t) AS INTEGER), CAST(month(t) AS INTEGER), order_status, CAST(coalesce(n, 0) AS BIGINT), CAST(coalesce(price, 0) AS DECIMAL(20,2))
FROM bought b JOIN places p ON p.home = b.home AND p.period IS NOT DISTINCT FROM b.period LEFT JOIN sums USING (order_id)"""
