"""Erase buyers' personal data from every stored table, and keep it from coming back.

Sales figures stay complete: orders, payments and facts remain, without anything that
leads to the buyer. Imports and the warehouse commit their rewritten tables as new
versions. The old ones are removed where this process wrote them; what earlier
processes left is returned for removal by an operator.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.storage import VersionedStore
from starmart.plans.imports import import_table_path, latest_import, latest_quarantine, needed_by_import
from starmart.plans.suppression import is_listed, suppress, suppressed_buyers, without_buyers
from starmart.plans.warehouse import Warehouse
from starmart.schemas import SOURCE_TABLES


def erase_buyers(spark: SparkSession, import_root: str, warehouse: Warehouse, buyers: DataFrame) -> DataFrame:
    """Erase the buyers with a ``customer_unique_id`` in ``buyers``; returns the data files that are left over.

    Their rows leave the typed customers and all versions of the customer dimension.
    Their orders lose ``customer_id``, their facts the customer and the location key,
    their reviews title and message. Later imports obey the list, so neither a repeated
    request nor a new import and refresh from the same extracts changes anything.
    """
    suppress(spark, import_root, buyers)
    listed = suppressed_buyers(spark, import_root)
    typed, dims = latest_import(spark, import_root), warehouse.dims()
    known = [is_listed(rows, listed, "left_semi").select("customer_id") for rows in ((typed or {}).get("customers"), (dims or {}).get("dim_customer")) if rows]
    gone = reduce(DataFrame.union, known).distinct() if known else None
    if gone is not None and not gone.isEmpty():
        if typed:
            _erase_from_import(spark, import_root, typed, listed, gone)
        if dims:
            _erase_from_warehouse(warehouse, dims["dim_customer"], gone)
    imports = VersionedStore(spark, import_root).remove_unused(needed_by_import(spark, import_root), 0)
    return imports.union(warehouse.store.remove_unused(warehouse.needed(), 0)).where("not needed and not removed")


def _erase_from_import(spark: SparkSession, root: str, typed: dict[str, DataFrame], listed: DataFrame, gone: DataFrame) -> None:
    """Commit the typed tables without the buyers; tables that hold nothing of them stay where they are."""
    store = VersionedStore(spark, root)
    last = store.latest("import")
    # A rejected row is kept as text, so its buyer is found by the ids in that text.
    held = lambda name: F.get_json_object("record", f"$.{name}")
    orders = typed["shop_orders"].join(gone, "customer_id", "left_semi").select("order_id")
    rejected = latest_quarantine(spark, root)
    for name, ids in (("customer_id", gone), ("order_id", orders)):
        rejected = rejected.join(ids.distinct(), held(name) == ids[name], "left_anti")
    cleaned = without_buyers(typed, listed) | {"quarantine": rejected}
    run_id, run_dir = store.begin("import", "erasure")
    try:
        paths = {f"{name}_path": import_table_path(last, name) for name in (*SOURCE_TABLES, "category_names")}
        for name in ("customers", "shop_orders", "order_reviews", "quarantine"):
            cleaned[name].write.parquet(f"{run_dir}/{name}")
            paths[f"{name}_path"] = f"{run_dir}/{name}"
        store.commit(run_id, "import", "import", run_dir, paths)
    finally:
        store.abandon(run_id)


def _erase_from_warehouse(warehouse: Warehouse, customers: DataFrame, gone: DataFrame) -> None:
    """Commit the customer dimension, the quarantine and the facts concerned without the buyers."""
    keys = customers.join(gone, "customer_id", "left_semi").select(F.col("customer_sk").alias("gone_sk"))
    known = F.col("customer_sk") == F.col("gone_sk")

    def forget(facts: DataFrame) -> DataFrame:
        blank = lambda c: F.when(F.col("gone_sk").isNull(), F.col(c)).alias(c)
        return facts.join(keys, known, "left").select(*(blank(c) if c in ("customer_sk", "location_sk") else c for c in facts.columns))

    rejected = warehouse.quarantine().join(gone, (F.col("table_name") == "customers") & (F.col("row_key") == gone["customer_id"]), "left_anti")
    stored = warehouse.fact_segments()
    loads = [row.load_id for row in stored.join(keys, known, "left_semi").select("load_id").distinct().collect()] if stored else []
    warehouse.amend({"dim_customer": customers.join(gone, "customer_id", "left_anti").select(customers.columns)}, rejected, sorted(loads), forget)
