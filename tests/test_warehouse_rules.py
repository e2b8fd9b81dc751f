"""Warehouse rules on tiny made-up sources: typing, dedup, SCD2, facts and reports."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans import reports
from starmart.plans.dimension_table import DimensionTable
from starmart.plans.dimensions import customer_snapshot, location_snapshot, payment_snapshot, postal_centroids
from starmart.plans.facts import dominant_payment
from starmart.plans.imports import import_sources, latest_import, type_sources
from starmart.plans.warehouse import Warehouse, sales_wide
from starmart.schemas import DIM_CUSTOMER, DIM_LOCATION, DIM_PAYMENT, RAW_SCHEMAS
from tests.sources import item, order, payment, sources

RUN1, RUN2, RUN3 = "2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00"


def refreshed(spark, scratch, raw, run_ts=RUN1) -> Warehouse:
    import_sources(spark, raw, f"{scratch}/import")
    wh = Warehouse(spark, f"{scratch}/mart")
    wh.refresh(latest_import(spark, f"{scratch}/import"), run_ts)
    return wh


def test_import_rejects_bad_rows_and_keeps_quarantine(spark, scratch):
    raw = sources(
        spark,
        shop_orders=[order("o1"), order("o2", purchase="2018-02-30 10:00:00"), order("o3", customer="nobody")],
        order_items=[item("o1", 1), item("o2", 1)],
        products=[("p1", "", "7.0", "1", "1", "1", "1", "1", "1")],
    )
    counts, run_dir = import_sources(spark, raw, f"{scratch}/import")
    got = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected) for r in counts.collect()}
    assert got["shop_orders"] == (3, 1, 2)
    assert got["products"] == (1, 0, 1)
    # o1's item references a rejected product; o2's item a rejected order.
    assert got["order_items"] == (2, 0, 2)
    q = spark.read.parquet(f"{run_dir}/quarantine")
    reasons = {(r.table_name, r.reason, r.column_name) for r in q.collect()}
    assert ("shop_orders", "type", "order_purchase_timestamp") in reasons
    assert ("shop_orders", "foreign_key", "customer_id") in reasons
    assert ("products", "type", "product_name_length") in reasons


def test_review_kept_is_the_last_answered(spark):
    reviews = [
        ("r1", "o1", "5", "", "", "2018-05-10 00:00:00", "2018-05-11 10:00:00"),
        ("r1", "o2", "1", "", "", "2018-05-10 00:00:00", "2018-05-12 10:00:00"),
        ("r1", "o2", "1", "", "", "2018-05-10 00:00:00", "2018-05-12 10:00:00"),
    ]
    raw = sources(spark, shop_orders=[order("o1"), order("o2")], order_reviews=reviews)
    kept = type_sources(raw)["order_reviews"].collect()
    assert len(kept) == 1 and kept[0].order_id == "o2"


def test_dominant_payment_rules(spark):
    rows = [
        payment("a", 1, "card", 3, "50.00"),
        payment("a", 2, "voucher", 1, "30.00"),
        payment("a", 3, "voucher", 1, "30.00"),
        payment("b", 1, "card", 1, "20.00"),
        payment("b", 2, "boleto", 1, "20.00"),
        payment("c", 1, "card", 2, "99.00"),
        payment("c", 2, "voucher", 7, None),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["order_payments"])
    got = {r.order_id: (r.payment_type, r.max_installments) for r in dominant_payment(df).collect()}
    assert got == {"a": ("card", 3), "b": ("card", 1), "c": ("voucher", 7)}


def test_scd2_reads_null_as_default_and_tracks_reverts(spark, scratch):
    table = DimensionTable(spark, f"{scratch}/dim", DIM_CUSTOMER)

    def snap(city_a, city_b):
        df = spark.createDataFrame(
            [("c1", "u1", "01000", city_a, "SP"), ("c2", "u2", "01000", city_b, "SP")], RAW_SCHEMAS["customers"]
        )
        return customer_snapshot(df)

    table.merge(snap(None, "A"), RUN1)
    table.merge(snap("", "B"), RUN2)
    final = table.merge(snap("", "A"), RUN3).collect()
    c1 = [r for r in final if r.customer_id == "c1"]
    c2 = sorted([r for r in final if r.customer_id == "c2"], key=lambda r: r.customer_sk)
    assert len(c1) == 1 and c1[0].customer_city is None
    assert [r.customer_city for r in c2] == ["A", "B", "A"]
    assert [r.is_current for r in c2] == [False, False, True]
    assert len({r.customer_sk for r in final}) == len(final)
    # A replay of the same snapshot changes nothing.
    assert table.merge(snap("", "A"), "2024-04-01 00:00:00").count() == len(final)


def test_null_payment_type_keeps_one_row(spark, scratch):
    table = DimensionTable(spark, f"{scratch}/dim", DIM_PAYMENT)
    df = spark.createDataFrame([payment("a", 1, None, 2, "10.00")], RAW_SCHEMAS["order_payments"])
    table.merge(payment_snapshot(df), RUN1)
    assert table.merge(payment_snapshot(df), RUN2).count() == 1


def test_centroids_choose_least_city_and_state_independently(spark, scratch):
    geo = spark.createDataFrame(
        [("01000", 0.0, 0.0, "b", "AA"), ("01000", 0.0, 0.0, "b", "AA"), ("01000", 3.0, 3.0, "a", "ZZ")],
        RAW_SCHEMAS["geolocation"],
    )
    row = postal_centroids(geo).first()
    assert (row.geolocation_city, row.geolocation_state, row.geolocation_lat, row.point_count) == ("a", "AA", 1.0, 3)
    table = DimensionTable(spark, f"{scratch}/dim", DIM_LOCATION)
    table.merge(location_snapshot(geo), RUN1)
    assert table.merge(location_snapshot(geo.repartition(3)), RUN2).count() == 1


def test_calendar_bounds_and_names(spark, scratch):
    raw = sources(
        spark,
        shop_orders=[
            order("o1", purchase="2009-12-31 10:00:00"),
            order("o2", purchase="2010-01-01 10:00:00"),
            order("o3", purchase="2040-02-13 10:00:00"),
            order("o4", purchase="2040-02-14 10:00:00"),
            order("o5", purchase=None),
            order("o6", purchase="2018-05-07 10:00:00"),
        ],
        order_items=[item(f"o{i}", 1) for i in range(1, 7)],
    )
    mart = refreshed(spark, scratch, raw).mart()
    dates = {r.date.isoformat(): r for r in mart.dim("dim_date").collect()}
    assert set(dates) == {"2010-01-01", "2040-02-13", "2018-05-07"}
    assert dates["2018-05-07"].day_name == "Monday   " and dates["2018-05-07"].month_name == "May      "
    facts = mart.fact.collect()
    assert len(facts) == 6 and sum(r.date_sk is None for r in facts) == 3


def test_facts_count_cancelled_and_skip_itemless_orders(spark, scratch):
    raw = sources(
        spark,
        shop_orders=[order("o1", status="canceled"), order("o2")],
        order_items=[item("o1", 1), item("o1", 2)],
        order_reviews=[("r1", "o1", "4", "", "", "2018-05-10 00:00:00", "2018-05-11 00:00:00")],
    )
    wh = refreshed(spark, scratch, raw)
    facts = wh.mart().fact.collect()
    assert sorted((r.order_id, r.order_item_id) for r in facts) == [("o1", 1), ("o1", 2)]
    assert {r.avg_review_score for r in facts} == {Decimal("4.00")}
    # A rerun on the same sources adds nothing and keeps keys and stamps.
    before = sorted(tuple(r) for r in wh.mart().fact.collect())
    wh.refresh(latest_import(spark, f"{scratch}/import"), RUN2)
    assert sorted(tuple(r) for r in wh.mart().fact.collect()) == before


def test_buyer_without_location_is_only_in_reports_without_location(spark, scratch):
    raw = sources(
        spark,
        customers=[("c1", "u1", "01000", "x", "SP"), ("c2", "u2", "99999", "y", "RJ")],
        shop_orders=[order("o1"), order("o2", customer="c2")],
        order_items=[item("o1", 1, price="10.00"), item("o2", 1, price="30.00")],
    )
    mart = refreshed(spark, scratch, raw).mart()
    assert sales_wide(mart).count() == 2
    top = reports.top_customers(mart).collect()
    assert [r.customer_unique_id for r in top] == ["u2", "u1"]
    rollup = reports.sales_rollup(mart).collect()
    assert rollup[-1].grouping_id == 7 and rollup[-1].total_sales == Decimal("10.00")
    assert reports.monthly_trend(mart).first().avg_sale == Decimal("20.00")


def test_cube_keeps_real_null_category_apart_from_subtotals(spark, scratch):
    raw = sources(
        spark,
        products=[("p1", None, "1", "1", "1", "1", "1", "1", "1")],
        order_items=[item("o1", 1)],
    )
    cube = reports.sales_cube(refreshed(spark, scratch, raw).mart()).collect()
    assert len(cube) == 8
    assert len({(r.category, r.state, r.year) for r in cube}) == 4


def test_top_ten_cuts_through_ties(spark, scratch):
    customers = [(f"c{i:02d}", f"u{i:02d}", "01000", "x", "SP") for i in range(11)]
    raw = sources(
        spark,
        customers=customers,
        shop_orders=[order(f"o{i:02d}", customer=f"c{i:02d}") for i in range(11)],
        order_items=[item(f"o{i:02d}", 1, price="5.00") for i in range(11)],
    )
    top = reports.top_customers(refreshed(spark, scratch, raw).mart()).collect()
    assert len(top) == 10 and {r.sales_rank for r in top} == {1}
    assert [r.customer_unique_id for r in top] == [f"u{i:02d}" for i in range(10)]


def test_best_month_is_the_top_cell(spark, scratch):
    raw = sources(
        spark,
        products=[(f"p{i}", f"cat{i}", "1", "1", "1", "1", "1", "1", "1") for i in range(3)],
        shop_orders=[
            order("o1", purchase="2018-01-10 10:00:00"),
            order("o2", purchase="2018-02-10 10:00:00"),
            order("o3", purchase="2018-02-11 10:00:00"),
        ],
        order_items=[
            item("o1", 1, product="p0", price="100.00"),
            item("o2", 1, product="p1", price="60.00"),
            item("o3", 1, product="p2", price="60.00"),
        ],
    )
    rows = reports.state_category_ranking(refreshed(spark, scratch, raw).mart()).collect()
    assert {r.best_month for r in rows} == {1}
    assert [r.state_rank for r in rows] == [1, 2, 2]


def test_trend_neighbours_skip_empty_months(spark, scratch):
    raw = sources(
        spark,
        shop_orders=[order("o1", purchase="2018-01-10 10:00:00"), order("o2", purchase="2018-03-10 10:00:00")],
        order_items=[item("o1", 1, price="10.00"), item("o2", 1, price="7.50")],
    )
    rows = reports.monthly_trend(refreshed(spark, scratch, raw).mart()).collect()
    assert [(r.row_id, r.month) for r in rows] == [(1, 1), (2, 3)]
    assert rows[1].prev_avg == Decimal("10.00") and rows[1].avg_change == Decimal("-2.50")
    assert rows[0].next_avg == Decimal("7.50") and rows[1].next_avg is None


def test_wide_prefix_passes_import_but_not_the_warehouse(spark, scratch):
    raw = sources(spark, customers=[("c1", "u1", "01000-123456", "x", "SP")])
    counts, _ = import_sources(spark, raw, f"{scratch}/import")
    assert {r.table_name: r.rows_loaded for r in counts.collect()}["customers"] == 1
    wh = Warehouse(spark, f"{scratch}/mart")
    wh.refresh(latest_import(spark, f"{scratch}/import"), RUN1)
    assert wh.mart().dim("dim_customer").count() == 0
    assert wh.quarantine().where(F.col("reason") == "width").count() == 1


def test_stopped_refresh_is_invisible_and_rerun_completes(spark, scratch):
    raw = sources(spark, order_items=[item("o1", 1)])
    import_sources(spark, raw, f"{scratch}/import")
    typed = latest_import(spark, f"{scratch}/import")
    wh = Warehouse(spark, f"{scratch}/mart")

    def stop(name):
        if name == "fact_sales":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        wh.refresh(typed, RUN1, on_table_written=stop)
    assert not Warehouse(spark, f"{scratch}/mart").committed()
    wh.refresh(typed, RUN1)
    assert Warehouse(spark, f"{scratch}/mart").mart().fact.count() == 1


def test_report_plans_stay_in_the_jvm(spark, scratch):
    raw = sources(spark, order_items=[item("o1", 1)])
    mart = refreshed(spark, scratch, raw).mart()
    for name, report in reports.REPORTS.items():
        plan = report(mart)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, f"{name} plans {bad}"


def test_validation_lists_each_violation_once(spark):
    from starmart.plans.analytics import validate_sources

    raw = sources(
        spark,
        customers=[("c1", "u1", "01000-123456", "x", "SPX"), ("c1", "u1", "01000-123456", "x", "SPX")],
        shop_orders=[order("o1", purchase="2018-13-01 10:00:00"), order("o2", customer="ghost"), order(None)],
        order_items=[item("o9", 1)],
        products=[("p1", "", "2600.0", "1", "1", "1", "1", "1", "1")],
    )
    got = {(r.table_name, r.check_name, r.column_name, r.row_key, r.value) for r in validate_sources(raw).collect()}
    assert ("customers", "unique", "customer_id", "c1", "c1") in got
    assert ("customers", "width", "customer_zip_code_prefix", "c1", "01000-123456") in got
    assert ("customers", "width", "customer_state", "c1", "SPX") in got
    assert ("shop_orders", "type", "order_purchase_timestamp", "o1", "2018-13-01 10:00:00") in got
    assert ("shop_orders", "foreign_key", "customer_id", "o2", "ghost") in got
    assert ("shop_orders", "not_null", "order_id", None, None) in got
    assert ("order_items", "foreign_key", "order_id", "o9|1", "o9") in got
    assert ("products", "type", "product_name_length", "p1", "2600.0") in got
    assert len(got) == 8


def test_quarantine_summary_counts_rejects_per_reason(spark, scratch):
    from starmart.plans.imports import latest_quarantine, quarantine_summary

    raw = sources(
        spark,
        customers=[("c1", "u1", "01000", "x", "SP"), ("c2", "u2", "01000-123456", "y", "SP")],
        shop_orders=[order("o1"), order("o2", purchase="2018-02-30 10:00:00"), order("o3", customer="ghost")],
    )
    wh = refreshed(spark, scratch, raw)
    summary = quarantine_summary(latest_quarantine(spark, f"{scratch}/import"), wh.quarantine())
    got = {(r.stage, r.table_name, r.reason, r.column_name): (r.rows, r.sample_row_key) for r in summary.collect()}
    assert got == {
        ("import", "shop_orders", "type", "order_purchase_timestamp"): (1, "o2"),
        ("import", "shop_orders", "foreign_key", "customer_id"): (1, "o3"),
        ("warehouse", "customers", "width", "customer_zip_code_prefix"): (1, "c2"),
    }


def test_a_refresh_that_loses_a_race_commits_nothing(spark, scratch):
    from starmart.operators.storage import CommitConflict

    raw = sources(spark, order_items=[item("o1", 1)])
    import_sources(spark, raw, f"{scratch}/import")
    typed = latest_import(spark, f"{scratch}/import")
    root = f"{scratch}/mart"

    def another_run_commits_first(name):
        if name == "fact_sales":
            Warehouse(spark, root).refresh(typed, RUN1, sources_immutable=True)

    with pytest.raises(CommitConflict):
        Warehouse(spark, root).refresh(typed, RUN1, on_table_written=another_run_commits_first)
    wh = Warehouse(spark, root)
    assert len(wh.store.commits()) == 1
    assert wh.mart().fact.count() == 1
    manifest = spark.read.json(f"{wh.store.commits()[0].path}/staging/manifest")
    assert {r.table_name for r in manifest.collect()} >= {"shop_orders", "order_items"}


def test_change_log_counts_versions_per_run(spark, scratch):
    from starmart.plans.dimensions import dimension_change_log

    table = DimensionTable(spark, f"{scratch}/dim", DIM_CUSTOMER)

    def snap(city):
        df = spark.createDataFrame([("c1", "u1", "01000", "x", "SP"), ("c2", "u2", "01000", city, "SP")],
                                   RAW_SCHEMAS["customers"])
        return customer_snapshot(df)

    table.merge(snap("A"), RUN1)
    table.merge(snap("B"), RUN2)
    dim = table.merge(snap("A"), RUN3)
    log = sorted(dimension_change_log({"dim_customer": dim}).collect(), key=lambda r: r.run_time)
    assert [(r.opened, r.closed, r.current_after) for r in log] == [(2, 0, 2), (1, 1, 2), (1, 1, 2)]


def test_unchanged_source_versions_keep_dimensions_without_merging(spark, scratch):
    raw = sources(spark, order_items=[item("o1", 1)])
    import_sources(spark, raw, f"{scratch}/import")
    typed = latest_import(spark, f"{scratch}/import")
    wh = Warehouse(spark, f"{scratch}/mart")
    same = {name: "import-1" for name in typed}
    wh.refresh(typed, RUN1, sources_immutable=True, source_versions=same)
    first = wh.store.commits()[-1]
    wh.refresh(typed, RUN2, sources_immutable=True, source_versions=same)
    second = wh.store.commits()[-1]
    for dim in ("dim_customer", "dim_product", "dim_seller", "dim_date", "dim_location", "dim_payment"):
        assert second.extra[f"{dim}_path"] == first.extra[f"{dim}_path"]
    # Changed customers under a new version: that dimension merges and opens a version.
    changed = dict(typed)
    changed["customers"] = typed["customers"].withColumn("customer_city", F.lit("elsewhere"))
    versions = dict(same, customers="import-2")
    wh.refresh(changed, RUN3, source_versions=versions)
    third = wh.store.commits()[-1]
    assert third.extra["dim_customer_path"] != second.extra["dim_customer_path"]
    assert third.extra["dim_product_path"] == second.extra["dim_product_path"]
    assert wh.mart().dim("dim_customer").count() == 2
