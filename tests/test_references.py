"""References are checked without moving the rows that hold them."""

from __future__ import annotations

from starmart.plans.imports import type_items, unknown_parents


def test_items_stay_in_place_while_their_references_are_checked(spark):
    keys = lambda column, *values: spark.createDataFrame([(v,) for v in values], f"{column} string")
    parents = {"order_id": keys("order_id", "o1", "o2"), "product_id": keys("product_id", "p1"), "seller_id": keys("seller_id", "s1")}
    rows = [("o1", 1, "p1", "s1"), ("o1", 2, None, None), ("o2", 1, "p9", "s9"), ("o9", 1, "p1", "s1"), ("o9", 2, "p9", "s1")]
    items = spark.createDataFrame(rows, "order_id string, order_item_id int, product_id string, seller_id string").selectExpr(
        "*", "timestamp_ntz'2018-01-01' shipping_limit_date", "cast(1 as decimal(10,2)) price", "cast(1 as decimal(10,2)) freight_value"
    )
    checked = type_items(items, *parents.values(), unknown_parents(items, parents))

    assert {(r.order_id, r.order_item_id) for r in checked.accepted.collect()} == {("o1", 1), ("o1", 2)}
    rejected = sorted((r.row_key, r.column_name, r.value) for r in checked.rejected.collect())
    assert rejected == [("o2|1", "product_id", "p9"), ("o9|1", "order_id", "o9"), ("o9|2", "order_id", "o9")]
    for part in (checked.accepted, checked.rejected):
        assert "hashpartitioning" not in part._jdf.queryExecution().executedPlan().toString()
