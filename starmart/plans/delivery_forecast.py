"""Predict at purchase how many days an order takes to arrive.

A forest of regression trees is fitted on delivered orders and stored, so that later
orders are predicted by the same model. It sees only what is known when the order is
placed: time, promised date, size, price, freight and weight of the goods, and how far
and across which state border they travel. It learns the logarithm of the days, so that a
few very late deliveries do not pull all predictions up.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.analytics import haversine_km
from starmart.plans.dimensions import postal_centroids

FEATURES = ("promised_days", "month", "weekday", "hour", "items", "sellers", "price", "freight", "weight", "volume", "km", "other_state")
#: Stands for what is not known, such as the distance to a place without map points.
UNKNOWN = -1.0


def days_between(start: str, end: str) -> Column:
    """Days with their fraction between two times without zone."""
    seconds = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 1_000_000
    return seconds / 86_400


def purchase_features(typed: dict[str, DataFrame]) -> DataFrame:
    """``order_id``, its purchase and delivery times, and ``FEATURES`` for each order with a purchase time."""
    centre = postal_centroids(typed["geolocation"]).select(F.col("geolocation_zip_code_prefix").alias("prefix"), F.struct("geolocation_lat", "geolocation_lng").alias("at"))
    place = lambda rows, who: rows.select(f"{who}_id", F.col(f"{who}_zip_code_prefix").alias("prefix"), f"{who}_state").join(centre, "prefix", "left").drop("prefix").withColumnRenamed("at", f"{who}_at")
    goods = typed["products"].select("product_id", "product_weight_g", (F.col("product_length_cm").cast("double") * F.col("product_height_cm") * F.col("product_width_cm")).alias("volume"))
    lines = typed["order_items"].join(goods, "product_id", "left").join(place(typed["sellers"], "seller"), "seller_id", "left")
    farthest = F.max(F.struct("price", "seller_id", "seller_at", "seller_state"))  # of the dearest item
    sizes = lines.groupBy("order_id").agg(
        F.count("*").alias("items"), F.count_distinct("seller_id").alias("sellers"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"),
        F.sum("product_weight_g").alias("weight"), F.sum("volume").alias("volume"), farthest.alias("main"),
    )
    bought = F.col("order_purchase_timestamp")
    point = lambda who, axis: F.col(who)[f"geolocation_{axis}"]
    known = {
        "promised_days": days_between("order_purchase_timestamp", "order_estimated_delivery_date"),
        "month": F.month(bought),
        "weekday": F.dayofweek(bought),
        "hour": F.hour(bought),
        "km": haversine_km(point("main.seller_at", "lat"), point("main.seller_at", "lng"), point("customer_at", "lat"), point("customer_at", "lng")),
        "other_state": (F.col("main.seller_state") != F.col("customer_state")).cast("int"),
    }
    orders = typed["shop_orders"].where(bought.isNotNull()).join(place(typed["customers"], "customer"), "customer_id", "left").join(sizes, "order_id", "left")
    value = lambda name: F.coalesce(F.nanvl(known.get(name, F.col(name)).cast("double"), F.lit(UNKNOWN)), F.lit(UNKNOWN)).alias(name)
    return orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date", *map(value, FEATURES))


def _assembled(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)


def fit_delivery_model(features: DataFrame, before: str, path: str, max_rows: int = 1_000_000) -> bool:
    """Learn from the orders bought and delivered before the given time and store the model; False if there are none.

    At most about ``max_rows`` orders are used, drawn evenly by a hash of their ids.
    """
    days = days_between("order_purchase_timestamp", "order_delivered_customer_date")
    done = features.where(F.greatest("order_purchase_timestamp", "order_delivered_customer_date") < F.lit(before).cast("timestamp_ntz"))
    done = done.where("order_delivered_customer_date is not null").withColumn("label", F.log1p(F.greatest(days, F.lit(0.0))))
    count = done.count()
    if not count:
        return False
    drawn = done.where(F.pmod(F.xxhash64("order_id"), F.lit(1_000_000)) < max(1, 1_000_000 * max_rows // count))
    forest = RandomForestRegressor(numTrees=20, maxDepth=7, minInstancesPerNode=5, seed=7)
    forest.fit(_assembled(drawn).select("features", "label")).save(path)
    return True


def predict_delivery_days(features: DataFrame, since: str, path: str | None) -> DataFrame:
    """``order_id``, ``actual_days`` (NULL while under way) and ``predicted_days`` of the orders bought since the given time.

    ``path`` is where ``fit_delivery_model`` stored its model; without one, predictions are NULL.
    """
    new = features.where(F.col("order_purchase_timestamp") >= F.lit(since).cast("timestamp_ntz"))
    if path:
        new = RandomForestRegressionModel.load(path).transform(_assembled(new)).withColumn("days", F.expm1("prediction"))
    else:
        new = new.withColumn("days", F.lit(None).cast("double"))
    return new.select("order_id", days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("actual_days"), F.col("days").alias("predicted_days"))
