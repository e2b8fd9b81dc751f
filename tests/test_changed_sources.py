"""Sources that change between jobs, or that are folders of part files."""

from __future__ import annotations

import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions.columns import exact_mean_2dp
from starmart.plans.imports import import_sources, latest_import
from starmart.plans.replay import replay_monthly
from starmart.plans.warehouse import Warehouse
from starmart.schemas import SOURCE_TABLES
from tests.sources import item, order, sources


@pytest.fixture()
def parts(spark, data_dir, scratch) -> str:
    """The smallest tables, each as a folder of three part files."""
    for name in SOURCE_TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("job", [jobs.stream_review_latest, jobs.stream_monthly_sales, jobs.stream_daily_orders_by_status, jobs.stream_fact_append, jobs.stream_customer_dim_upsert])
def test_streams_read_folders_like_single_files(spark, data_dir, parts, job):
    single, folder = job(spark, f"{data_dir}/sf0.001"), job(spark, parts)
    times = [c for c, kind in single.dtypes if kind.startswith("timestamp")] + [c for c in single.columns if c.endswith("_sk")]
    assert single.count() > 0
    assert sorted(map(str, single.drop(*times).collect())) == sorted(map(str, folder.drop(*times).collect()))


def test_an_overwritten_extract_is_read_anew(spark, data_dir, scratch):
    for name in SOURCE_TABLES:
        shutil.copyfile(f"{data_dir}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet")
    before = jobs.load_dim_customer(spark, scratch).count()
    customers = spark.read.parquet(f"{data_dir}/sf0.001/customers.parquet")
    more = customers.union(customers.limit(1).withColumn("customer_id", F.lit("0" * 32)))
    more.coalesce(1).toPandas().to_parquet(f"{scratch}/customers.parquet")
    assert jobs.load_dim_customer(spark, scratch).count() == before + 1


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.load_dim_customer, ["customers"]),
        (jobs.load_dim_product, ["products"]),
        (jobs.load_dim_seller, ["sellers"]),
        (jobs.load_dim_location, ["geolocation"]),
        (jobs.load_dim_date, ["shop_orders", "customers"]),
        (jobs.load_dim_payment, ["order_payments", "shop_orders", "customers"]),
        (jobs.product_abc_classes, ["order_items", "shop_orders", "customers", "products", "sellers"]),
    ],
)
def test_jobs_need_only_their_own_tables(spark, data_dir, scratch, job, tables):
    for name in tables:
        shutil.copyfile(f"{data_dir}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet")
    assert job(spark, scratch).count() > 0


def test_refresh_publishes_its_view_in_each_session(spark, data_dir):
    jobs.refresh_warehouse(spark, f"{data_dir}/sf0.001")
    other = spark.newSession()
    jobs.refresh_warehouse(other, f"{data_dir}/sf0.001")
    assert other.table("sales_wide").count() > 0


def test_means_are_rounded_once(spark):
    rows = [(Decimal("20101.00"), 20001), (Decimal("-1.01"), 2), (Decimal("1.01"), 2), (Decimal("5.00"), 0), (None, 3)]
    found = spark.createDataFrame(rows, "total decimal(22,2), n long").select(exact_mean_2dp(F.col("total"), F.col("n")).alias("m")).collect()
    assert [r.m for r in found] == [Decimal("1.00"), Decimal("-0.51"), Decimal("0.51"), None, None]


def test_replay_of_a_committed_import(spark, scratch):
    """Each month's refresh takes the filtered tables of the import as they are and stamps its own facts."""
    orders = [order("o1", purchase="2018-05-07 10:00:00"), order("o2", purchase="2018-06-01 00:00:00"), order("o3", purchase="")]
    import_sources(spark, sources(spark, shop_orders=orders, order_items=[item(o, 1) for o in ("o1", "o2", "o3")]), f"{scratch}/import")
    typed = latest_import(spark, f"{scratch}/import")
    warehouse = replay_monthly(typed, Warehouse(spark, f"{scratch}/mart"), sources_immutable=True, source_version="one")
    assert {r.order_id: str(r.loaded_at) for r in warehouse.fact().collect()} == {
        "o1": "2018-06-01 00:00:00", "o2": "2018-07-01 00:00:00", "o3": "2018-07-01 00:00:00",
    }
