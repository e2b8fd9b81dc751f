"""Planning insights on made-up rows: forecasts against numpy least squares, segment and price rules."""

from __future__ import annotations

import numpy as np

from starmart.plans.imports import type_sources
from starmart.plans.insights import customer_segments, demand_forecast_by_category, price_adjustment_suggestions
from tests.sources import item, order, sources


def _typed(spark, **rows):
    return type_sources(sources(spark, **rows))


def test_forecast_matches_least_squares_with_empty_months_as_zero(spark):
    # Made-up history: category "a" sells 1, 0, 3 items in Jan-Mar 2018 (February empty).
    orders = [order("o1", purchase="2018-01-05 10:00:00"), order("o2", purchase="2018-03-05 10:00:00")]
    orders += [order("o3", purchase="2018-03-06 10:00:00"), order("o4", purchase="2018-03-07 10:00:00")]
    items = [item(o, 1) for o in ("o1", "o2", "o3", "o4", "o5")]
    orders.append(order("o5", purchase="2018-04-02 10:00:00"))  # April is under way, so it is forecast, not fitted
    t = _typed(spark, shop_orders=orders, order_items=items)
    got = demand_forecast_by_category(t["order_items"], t["shop_orders"], t["products"], window=3, horizon=2)
    rows = sorted(got.collect(), key=lambda r: (r.year, r.month))
    b, a = np.polyfit([0, 1, 2], [1, 0, 3], 1)
    assert [(r.year, r.month) for r in rows] == [(2018, 4), (2018, 5)]
    assert abs(rows[0].forecast_items - max(0.0, a + b * 3)) < 1e-9
    assert abs(rows[1].forecast_items - max(0.0, a + b * 4)) < 1e-9
    assert abs(rows[0].trend_per_month - b) < 1e-9


def test_segments_score_recency_frequency_and_spend(spark):
    # Made-up buyers: u0 bought twice recently and spent most.
    customers = [(f"c{i}", f"u{i}", "01000", "x", "SP") for i in range(6)] + [("c6", "u0", "01000", "x", "SP")]
    orders = [order(f"o{i}", customer=f"c{i}", purchase=f"2018-0{i + 1}-10 10:00:00") for i in range(6)]
    orders.append(order("o6", customer="c6", purchase="2018-06-11 10:00:00"))
    items = [item(f"o{i}", 1, price=f"{10 * (i + 1)}.00") for i in range(7)]
    t = _typed(spark, customers=customers, shop_orders=orders, order_items=items)
    seg = {r.customer_unique_id: r for r in customer_segments(t["shop_orders"], t["customers"], t["order_items"]).collect()}
    assert seg["u0"].frequency == 2 and seg["u0"].segment in ("champions", "loyal")
    assert seg["u1"].r_score <= seg["u5"].r_score
    assert {r.segment for r in seg.values()} <= {
        "champions",
        "loyal",
        "promising_big_spenders",
        "new",
        "at_risk_big_spenders",
        "hibernating",
        "needs_attention",
    }


def test_price_suggestions_follow_category_medians(spark):
    products = [(f"p{i}", "cat", "1", "1", "1", "1", "1", "1", "1") for i in range(3)]
    orders = [order(f"o{i}", purchase="2018-01-10 10:00:00") for i in range(6)]
    items = [
        item("o0", 1, product="p0", price="100.00"),
        item("o1", 1, product="p1", price="10.00"),
        item("o2", 1, product="p1", price="10.00"),
        item("o3", 1, product="p1", price="10.00"),
        item("o4", 1, product="p2", price="20.00"),
        item("o5", 1, product="p2", price="20.00"),
    ]
    t = _typed(spark, products=products, shop_orders=orders, order_items=items)
    got = {r.product_id: r for r in price_adjustment_suggestions(t["order_items"], t["products"], t["shop_orders"]).collect()}
    assert got["p0"].reason.startswith("priced above") and got["p0"].suggested_price == 20.0
    assert got["p1"].reason.startswith("priced below") and got["p1"].suggested_price == 20.0
    assert got["p2"].reason == "keep" and got["p2"].change_pct == 0.0
