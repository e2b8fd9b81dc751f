"""Approximate aggregates for very large order histories.

* Distinct buyers use Spark's built-in HLL sketches (``hll_sketch_agg``):
  small, mergeable, with a relative standard error of about 0.8% at 2^14
  buckets. Groups the sketch puts below ``EXACT_BELOW`` are recounted
  exactly in a second pass restricted to those groups (a semi-join), so
  small groups are exact even if two hashes collide, and the extra work is
  bounded by the small groups' rows.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary) with a
  rank accuracy of 1/10000.
* Heavy hitters need no sketch: counting per product combines map-side, so
  only one partial count per product and task is shuffled, and the shares
  come out exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import maybe_broadcast
from starmart.operators.storage import ensure_checkpoint_dir
from starmart.plans.dashboard import order_values
from starmart.plans.warehouse import Mart

HLL_LG_BUCKETS = 14
QUANTILE_ACCURACY = 10_000
# Sketch estimates under this are replaced by exact distinct counts.
EXACT_BELOW = 128


def approx_distinct_buyers_by_state_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct buyers per (buyer state, purchase year, month); NULL state included."""
    ensure_checkpoint_dir(orders.sparkSession)
    buyers = customers.select("customer_id", "customer_state", "customer_unique_id").dropDuplicates(["customer_id"])
    rows = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .join(buyers, "customer_id", "inner")
        .select(
            "customer_state",
            F.year("order_purchase_timestamp").alias("year"),
            F.month("order_purchase_timestamp").alias("month"),
            "customer_unique_id",
        )
    )
    keys = ["customer_state", "year", "month"]
    sketch = F.hll_sketch_agg("customer_unique_id", HLL_LG_BUCKETS)
    estimates = rows.groupBy(*keys).agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("estimate")
    ).checkpoint(eager=True)
    small = estimates.where(F.col("estimate") < EXACT_BELOW).select(*[F.col(k).alias("__" + k) for k in keys])
    small = maybe_broadcast(small, small.count())
    same = [rows[k].eqNullSafe(small["__" + k]) for k in keys]
    in_small = rows.join(small, same[0] & same[1] & same[2], "left_semi")
    exact = in_small.groupBy(*[F.col(k).alias("__" + k) for k in keys]).agg(
        F.count_distinct("customer_unique_id").cast("double").alias("exact")
    )
    joined = estimates.join(
        exact, estimates["customer_state"].eqNullSafe(exact["__customer_state"])
        & (estimates["year"] == exact["__year"]) & (estimates["month"] == exact["__month"]), "left"
    )
    return joined.select(*keys, F.coalesce(F.col("exact"), F.col("estimate")).alias("buyers_estimate"))


def approx_order_value_quantiles(mart: Mart) -> DataFrame:
    """Median, 90th and 99th percentile of order value per dominant payment type (NULL one group)."""
    values = order_values(mart)
    q = F.percentile_approx(F.col("order_value").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.groupBy("payment_type").agg(F.count(F.lit(1)).alias("order_count"), q.alias("q")).select(
        "payment_type",
        "order_count",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all item rows, with their share."""
    total = items.count()
    if total == 0:
        return items.sparkSession.createDataFrame([], "product_id string, share_estimate double")
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n").cast("double") / F.lit(float(total))
    return counts.where(share >= F.lit(min_share)).select("product_id", share.alias("share_estimate"))
