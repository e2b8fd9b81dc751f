"""Backfill: replay the order history as one warehouse refresh per calendar month.

Run ``k`` sees the orders purchased before the first instant of month ``k+1``
(with their items, payments and reviews; the other sources whole) and runs at
that instant, so every fact is stamped with the month in which it would have
been loaded. Orders without a purchase time join in the last run. Each
refresh writes a fresh run directory and is adopted on success, so a replay
that stops can be resumed from the last committed month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.warehouse import Warehouse

ORDER_CHILDREN = ("order_items", "order_payments", "order_reviews")


def orders_until(typed: dict[str, DataFrame], cutoff: str, include_untimed: bool = False) -> dict[str, DataFrame]:
    """Typed sources restricted to orders purchased before ``cutoff`` (and their children)."""
    ts = F.col("order_purchase_timestamp")
    keep = ts < F.lit(cutoff).cast("timestamp_ntz")
    if include_untimed:
        keep = keep | ts.isNull()
    orders = typed["shop_orders"].where(keep)
    ids = orders.select("order_id")
    out = dict(typed)
    out["shop_orders"] = orders
    for name in ORDER_CHILDREN:
        out[name] = typed[name].join(ids, "order_id", "left_semi")
    return out


def purchase_months(orders: DataFrame) -> list[date]:
    """First day of every month from the earliest to the latest purchase month.

    Only the two bounds reach the driver; the list length is the number of
    months in the history.
    """
    bounds = orders.agg(
        F.min(F.trunc(F.to_date("order_purchase_timestamp"), "month")).alias("lo"),
        F.max(F.trunc(F.to_date("order_purchase_timestamp"), "month")).alias("hi"),
    ).first()
    if bounds.lo is None:
        return []
    months, d = [], bounds.lo
    while d <= bounds.hi:
        months.append(d)
        d = date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return months


def replay_monthly(
    typed: dict[str, DataFrame],
    warehouse: Warehouse,
    sources_immutable: bool = False,
    source_version: str | None = None,
) -> Warehouse:
    """Refresh ``warehouse`` once per purchase month, resuming after its last committed run.

    ``sources_immutable``: the typed tables read only files that are never
    rewritten (a committed import), so each run stages them by reference.
    ``source_version`` names that import; the tables taken whole then carry
    the same version every month, so their dimensions are kept without
    merging, while the order tables' versions include the month cutoff.
    """
    months = purchase_months(typed["shop_orders"])
    done = warehouse.last_run_ts()
    for i, month in enumerate(months):
        nxt = date(month.year + (month.month == 12), month.month % 12 + 1, 1)
        run_ts = f"{nxt:%Y-%m-%d} 00:00:00"
        if done is not None and run_ts <= done:
            continue
        last = i == len(months) - 1
        versions = None
        if source_version:
            cut = f"{source_version}@before={run_ts}" + ("+untimed" if last else "")
            versions = {name: (cut if name in ("shop_orders",) + ORDER_CHILDREN else source_version) for name in typed}
        warehouse.refresh(
            orders_until(typed, run_ts, include_untimed=last),
            run_ts,
            sources_immutable=sources_immutable,
            source_versions=versions,
            scans=typed,
        )
    return warehouse


# -- Reference SQL (DuckDB dialect) ------------------------------------------------------
# Each fact is stamped with the first instant of the month after its order's purchase
# month; orders without a purchase time join in the last run.


def _replay_sql() -> str:
    from starmart.plans.imports import TYPED_SOURCES_SQL

    return f"""WITH {TYPED_SOURCES_SQL},
last_run AS (SELECT date_trunc('month', max(order_purchase_timestamp)) + INTERVAL 1 MONTH AS t FROM t_orders)
SELECT i.order_id, i.order_item_id, CAST(i.price AS DECIMAL(12,2)) AS sale_amount,
  CAST(i.freight_value AS DECIMAL(12,2)) AS freight_amount,
  CAST(coalesce(date_trunc('month', o.order_purchase_timestamp) + INTERVAL 1 MONTH, (SELECT t FROM last_run)) AS TIMESTAMP)
    AS loaded_at
FROM t_items i JOIN t_orders o ON i.order_id = o.order_id"""


MONTHLY_INCREMENTAL_REPLAY_SQL = _replay_sql()
