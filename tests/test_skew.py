"""A parent that most rows refer to does not end up in one task."""

from __future__ import annotations

from starmart.plans.imports import type_items
from starmart.schemas import TYPED_SCHEMAS


def test_items_of_a_hot_seller_are_split(spark, scratch):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    seller = "if(id % 4 = 0, concat('s', id % 900), 'hot')"
    items = spark.range(60_000).selectExpr("concat('o', id) order_id", "1 order_item_id", "concat('p', id % 700) product_id", f"{seller} seller_id", "timestamp_ntz'2018-01-01' shipping_limit_date", "cast(1 as decimal(10,2)) price", "cast(1 as decimal(10,2)) freight_value")
    items.write.parquet(f"{scratch}/items")
    parents = {
        "orders": spark.range(60_000).selectExpr("concat('o', id) order_id"),
        "products": spark.range(700).selectExpr("concat('p', id) product_id"),
        "sellers": spark.range(900).selectExpr("concat('s', id) seller_id").union(spark.sql("select 'hot'")),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        checked = type_items(spark.read.schema(TYPED_SCHEMAS["order_items"]).parquet(f"{scratch}/items"), **parents).accepted
        assert len(checked.collect()) == 60_000
        plan = checked._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
    finally:
        for key in settings:
            spark.conf.unset(key)
