"""The sales fact at order-item grain.

One fact per order item of an accepted order, never updated once stored:
later price changes, late reviews and later dimension versions leave it
alone. Each fact carries the keys of the dimension versions current at load
time (a miss gives a NULL key), the price and freight, and the order's mean
review score.

Payments and reviews are summarized to one row per order *before* joining,
so they cannot multiply items. Items are anti-joined against stored facts
first, so enrichment only touches new rows. Items, orders, payment and review
summaries all join on ``order_id``; after one shuffle of the items the three
joins share a partitioning and Spark chains them without re-shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import exact_mean_2dp, run_time
from starmart.operators.dedup import insert_if_absent
from starmart.operators.keys import positional_index_counted
from starmart.operators.joins import lookup
from starmart.schemas import FACT_COLUMNS, FACT_KEY


def dominant_payment(payments: DataFrame) -> DataFrame:
    """Per order: type of its largest single payment and its greatest installment count.

    A NULL amount counts as larger than any amount (as a NULL sorts first in
    a descending sort); ties go to the lowest payment sequence. ``max_by``
    keeps one candidate per order in the aggregation buffer, so an order split
    into many payments costs constant memory.
    """
    rank = F.struct(
        F.col("payment_value").isNull(),
        F.col("payment_value"),
        -F.col("payment_sequential"),
    )
    return payments.groupBy("order_id").agg(
        F.max_by("payment_type", rank).alias("payment_type"),
        F.max("payment_installments").alias("max_installments"),
    )


def review_score_by_order(reviews: DataFrame) -> DataFrame:
    """Exact mean of the non-NULL review scores per order, rounded to two places."""
    return reviews.groupBy("order_id").agg(
        exact_mean_2dp(F.sum("review_score").cast("decimal(20,0)"), F.count("review_score"), precision=5).alias(
            "avg_review_score"
        )
    )


def fact_base(typed: dict[str, DataFrame], stored_keys: DataFrame | None, dedup: bool = True) -> DataFrame:
    """New order items with everything needed to look up keys and measures.

    ``dedup=False`` leaves repeats of a business key inside the batch for the
    caller to drop where the data is already clustered by that key.
    """
    orders = typed["shop_orders"].select(
        "order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("purchase_date")
    )
    items = typed["order_items"].select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    base = items.join(orders, "order_id", "inner")
    base = insert_if_absent(stored_keys, base, FACT_KEY, dedup=dedup)
    base = base.join(dominant_payment(typed["order_payments"]).select("order_id", "payment_type"), "order_id", "left")
    base = base.join(review_score_by_order(typed["order_reviews"]), "order_id", "left")
    customers = typed["customers"].select("customer_id", "customer_zip_code_prefix").dropDuplicates(["customer_id"])
    return base.join(customers, "customer_id", "left")


def lookup_keys(base: DataFrame, current: dict[str, DataFrame], sizes: dict[str, int] | None = None) -> DataFrame:
    """Six left joins from natural key to the current dimension version's key."""
    sizes = sizes or {}
    pairs = (
        ("dim_customer", "customer_id", "customer_id", "customer_sk", False),
        ("dim_product", "product_id", "product_id", "product_sk", False),
        ("dim_seller", "seller_id", "seller_id", "seller_sk", False),
        ("dim_date", "purchase_date", "date", "date_sk", False),
        ("dim_location", "customer_zip_code_prefix", "geolocation_zip_code_prefix", "location_sk", False),
        ("dim_payment", "payment_type", "payment_type", "payment_sk", False),
    )
    out = base
    for dim_name, fact_col, dim_col, sk, _ in pairs:
        dim = current[dim_name].where(F.col("is_current")).select(F.col(dim_col).alias(fact_col), sk)
        out = lookup(out, dim, fact_col, sizes.get(dim_name))
    return out


def new_facts(
    typed: dict[str, DataFrame],
    dims: dict[str, DataFrame],
    run_ts,
    stored: DataFrame | None,
    sizes: dict[str, int] | None = None,
    start: int | None = None,
) -> DataFrame:
    """Facts for items not stored yet, keyed above the highest stored ``sale_sk``.

    ``sale_sk`` numbers the new facts in (order_id, order_item_id) order, so a
    rerun of the same load produces the same keys.
    """
    return new_facts_counted(typed, dims, run_ts, stored, sizes, start)[0]


def new_facts_counted(
    typed: dict[str, DataFrame],
    dims: dict[str, DataFrame],
    run_ts,
    stored: DataFrame | None,
    sizes: dict[str, int] | None = None,
    start: int | None = None,
) -> tuple[DataFrame, int]:
    """``new_facts`` plus the number of new facts."""
    stored_keys = stored.select(*FACT_KEY) if stored is not None else None
    base = fact_base(typed, stored_keys, dedup=False)
    keyed = lookup_keys(base, dims, sizes)
    facts = keyed.select(
        "customer_sk",
        "product_sk",
        "seller_sk",
        "date_sk",
        "location_sk",
        "payment_sk",
        "order_id",
        "order_item_id",
        F.lit(1).alias("item_count"),
        F.col("price").cast("decimal(12,2)").alias("sale_amount"),
        F.col("freight_value").cast("decimal(12,2)").alias("freight_amount"),
        F.col("avg_review_score").cast("decimal(5,2)").alias("avg_review_score"),
        run_time(run_ts).alias("loaded_at"),
    )
    if start is None:
        start = 0
        if stored is not None:
            top = stored.agg(F.max("sale_sk")).first()[0]
            start = int(top) if top is not None else 0
    order = [F.col("order_id").asc(), F.col("order_item_id").asc()]
    numbered, n = positional_index_counted(facts, order, "sale_sk", start, distinct_on=FACT_KEY)
    return numbered.select(*FACT_COLUMNS), n
