"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from starmart.plans import dashboard, reports
from starmart.plans.imports import import_sources, latest_import
from starmart.plans.warehouse import Warehouse
from tests.sources import item, order, sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _mart(spark, scratch):
    raw = sources(spark, shop_orders=[order("o1"), order("o2")], order_items=[item("o1", 1), item("o2", 1)])
    import_sources(spark, raw, f"{scratch}/import")
    wh = Warehouse(spark, f"{scratch}/mart")
    wh.refresh(latest_import(spark, f"{scratch}/import"), "2024-01-01 00:00:00")
    return wh.mart()


def _fact_read_schemas(text: str) -> list[str]:
    return [m for m in re.findall(r"ReadSchema: (struct<[^\n]*>)", text) if "sale_amount" in m or "sale_sk" in m]


def test_reports_read_only_the_fact_columns_they_use(spark, scratch):
    mart = _mart(spark, scratch)
    rollup = _fact_read_schemas(_formatted(reports.sales_rollup(mart)))
    assert rollup and all("freight_amount" not in s and "order_id" not in s for s in rollup)
    trend = _fact_read_schemas(_formatted(reports.monthly_trend(mart)))
    assert trend and all("location_sk" not in s and "customer_sk" not in s for s in trend)


def test_fact_scans_prune_to_committed_loads(spark, scratch):
    text = _formatted(_mart(spark, scratch).fact)
    assert re.search(r"PartitionFilters: \[.*load_id", text)


def test_windows_without_partition_keys_only_see_aggregates(spark, scratch):
    mart = _mart(spark, scratch)
    for df in (reports.monthly_trend(mart), reports.top_customers(mart), dashboard.customer_leaderboard(mart)):
        plan = _plan(df)
        assert "Window" in plan
        # The unpartitioned window sits above an aggregate (months) or a top-k limit, never on raw facts.
        assert "HashAggregate" in plan or "TakeOrderedAndProject" in plan
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan
