"""Approximate aggregates against exact brute force, and streams over several batches with a restart."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.analytics import dedup_reviews_raw
from starmart.plans.dimension_table import DimensionTable
from starmart.plans.warehouse import Warehouse
from starmart.schemas import DIM_CUSTOMER, RAW_SCHEMAS
from starmart.sources.raw import read_table
from starmart.streaming import streams


def test_distinct_buyers_within_bounds(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    got = {(r.customer_state, r.year, r.month): r.buyers_estimate
           for r in jobs.approx_distinct_buyers_by_state_month(spark, src).collect()}
    t = jobs.typed_sources(spark, src)
    rows = (
        t["shop_orders"].where(F.col("order_purchase_timestamp").isNotNull())
        .join(t["customers"], "customer_id")
        .select("customer_state", F.year("order_purchase_timestamp").alias("y"),
                F.month("order_purchase_timestamp").alias("m"), "customer_unique_id")
        .collect()
    )
    exact = defaultdict(set)
    for r in rows:
        exact[(r.customer_state, r.y, r.m)]
        if r.customer_unique_id is not None:
            exact[(r.customer_state, r.y, r.m)].add(r.customer_unique_id)
    assert set(got) == set(exact)
    for key, buyers in exact.items():
        n = len(buyers)
        if n < 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


def test_order_value_quantiles_within_rank_bounds(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    got = {r.payment_type: r for r in jobs.approx_order_value_quantiles(spark, src).collect()}
    values = defaultdict(list)
    wide = jobs.sales_wide(spark, src).groupBy("order_id", "payment_type").agg(F.sum("sale_amount").alias("v"))
    for r in wide.collect():
        values[r.payment_type].append(float(r.v))

    def lower_q(vals, r):
        k = max(1, math.ceil(r * len(vals)))
        return vals[min(k, len(vals)) - 1]

    for kind, vals in values.items():
        vals.sort()
        assert got[kind].order_count == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = lower_q(vals, max(q - 0.01, 0.0)), lower_q(vals, min(q + 0.01, 1.0))
            assert lo <= getattr(got[kind], col) <= hi, (kind, col)


def test_top_products_report_every_heavy_product(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    got = {r.product_id: r.share_estimate for r in jobs.approx_top_products(spark, src).collect()}
    counts = Counter(r.product_id for r in read_table(spark, src, "order_items").select("product_id").collect())
    total = sum(counts.values())
    for pid, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert abs(got[pid] - share) <= 0.001
        if share < 0.005:
            assert pid not in got


def _write_batches(spark, folder, name, rows, batches):
    """Split rows into several files named like the table, one per arriving batch."""
    df = spark.createDataFrame(rows, RAW_SCHEMAS[name])
    parts = df.randomSplit([1.0] * batches, seed=3)
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch{i}")
        path = [f for f in os.listdir(f"{folder}/batch{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/batch{i}/{path}", f"{folder}/{i:03d}_{name}.parquet")


def test_review_stream_equals_batch_dedup_after_restart(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    raw = read_table(spark, src, "order_reviews")
    rows = [tuple(r) for r in raw.collect()]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _write_batches(spark, landing, "order_reviews", rows, 4)
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    reader = (
        spark.readStream.schema(RAW_SCHEMAS["order_reviews"]).option("maxFilesPerTrigger", 1)
        .option("pathGlobFilter", "*_order_reviews.parquet").parquet(landing)
    )
    streams.run_to_end(streams.start_review_latest(reader, table, ckpt, compact_every=2))
    # A restart over the same checkpoint finds nothing new and changes nothing.
    streams.run_to_end(streams.start_review_latest(reader, table, ckpt, compact_every=2))
    assert os.path.isdir(f"{table}/_compacted/upto=1")
    got = Counter(tuple(r) for r in streams.read_latest_reviews(spark, table).collect())
    want = Counter(tuple(r) for r in dedup_reviews_raw(raw).collect())
    assert got == want


def test_fact_stream_gives_one_fact_per_item_across_batches(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.01")
    typed = jobs.typed_sources(spark, src)
    dims = Warehouse(spark, jobs.warehouse_for(spark, src).root).mart().dims
    items = [tuple(r) for r in read_table(spark, src, "order_items").collect()]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    # Every item arrives twice, in different batches.
    _write_batches(spark, landing, "order_items", items + items, 3)
    reader = (
        spark.readStream.schema(RAW_SCHEMAS["order_items"]).option("maxFilesPerTrigger", 1)
        .option("pathGlobFilter", "*_order_items.parquet").parquet(landing)
    )
    streams.run_to_end(streams.start_fact_append(reader, typed, dims, f"{scratch}/fact", f"{scratch}/ckpt"))
    # After a restart, a late file repeating items already loaded adds nothing.
    spark.createDataFrame(items[:50], RAW_SCHEMAS["order_items"]).coalesce(1).write.parquet(f"{scratch}/late")
    late = [f for f in os.listdir(f"{scratch}/late") if f.endswith(".parquet")][0]
    os.rename(f"{scratch}/late/{late}", f"{landing}/900_order_items.parquet")
    streams.run_to_end(streams.start_fact_append(reader, typed, dims, f"{scratch}/fact", f"{scratch}/ckpt"))
    facts = streams.read_stream_facts(spark, f"{scratch}/fact")
    keys = Counter((r.order_id, r.order_item_id) for r in facts.select("order_id", "order_item_id").collect())
    assert max(keys.values()) == 1
    assert len(keys) == typed["order_items"].count()
    stored = streams.stored_facts(spark, f"{scratch}/fact")
    for name, dim in dims.items():
        key = name.replace("dim_", "") + "_sk"
        assert stored.where(F.col(key).isNotNull()).count() == stored.join(dim, key).count() > 0
    cols = ["order_id", "order_item_id", "item_count", "sale_amount", "freight_amount", "avg_review_score"]
    batch = jobs.mart(spark, src).fact.select(*cols)
    assert facts.select(*cols).exceptAll(batch).count() == 0 and batch.exceptAll(facts.select(*cols)).count() == 0


def test_customer_stream_keeps_one_current_version(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    rows = [tuple(r) for r in read_table(spark, src, "customers").collect()]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _write_batches(spark, landing, "customers", rows, 3)
    table = DimensionTable(spark, f"{scratch}/dim", DIM_CUSTOMER)
    reader = (
        spark.readStream.schema(RAW_SCHEMAS["customers"]).option("maxFilesPerTrigger", 1)
        .option("pathGlobFilter", "*_customers.parquet").parquet(landing)
    )
    streams.run_to_end(streams.start_customer_dim_upsert(reader, table, f"{scratch}/ckpt"))
    dim = table.current()
    current = dim.where("is_current").groupBy("customer_id").count()
    assert current.where("count > 1").count() == 0
    assert current.count() == len({r[0] for r in rows if r[2] is None or len(r[2]) <= 10})
    attrs = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
    got = {tuple(r) for r in dim.where("is_current").select(*attrs).collect()}
    assert got == {r for r in rows if r[2] is None or len(r[2]) <= 10}
    assert dim.where("is_current and valid_to is not null").count() == 0
    left_out = {r.row_key for r in table.quarantine().collect()}
    assert left_out == {r[0] for r in rows if r[2] is not None and len(r[2]) > 10}


def test_fact_stream_skips_items_the_import_rejects(spark, scratch):
    from starmart.plans.imports import type_sources
    from tests.sources import item, order, sources

    # Made-up sources: product p2 has a malformed measure, so its item is not a typed item.
    raw = sources(
        spark,
        shop_orders=[order("o1")],
        order_items=[item("o1", 1), item("o1", 2, product="p2")],
        products=[("p1", "x", "1", "1", "1", "1", "1", "1", "1"), ("p2", "x", "7.0", "1", "1", "1", "1", "1", "1")],
    )
    typed = type_sources(raw).tables
    wh = Warehouse(spark, f"{scratch}/mart")
    wh.refresh(typed, "2024-01-01 00:00:00")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _write_batches(spark, landing, "order_items", [tuple(r) for r in raw["order_items"].collect()], 1)
    reader = (
        spark.readStream.schema(RAW_SCHEMAS["order_items"])
        .option("pathGlobFilter", "*_order_items.parquet").parquet(landing)
    )
    streams.run_to_end(streams.start_fact_append(reader, typed, wh.mart().dims, f"{scratch}/fact", f"{scratch}/ckpt"))
    got = [(r.order_id, r.order_item_id) for r in streams.read_stream_facts(spark, f"{scratch}/fact").collect()]
    assert got == [("o1", 1)]
