"""CSV deliveries, published names, clean-up and erasure on made-up sources."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators.storage import VersionedStore
from starmart.plans import catalog
from starmart.plans.erasure import erase_buyers
from starmart.plans.imports import import_csv, import_sources, latest_import, latest_quarantine, needed_by_import
from starmart.plans.warehouse import Warehouse, sales_wide
from starmart.schemas import RAW_SCHEMAS
from starmart.sources.csv import csv_write
from starmart.sources.raw import read_sources_csv
from tests.helpers import normalized
from tests.sources import item, order, payment, sources

RUN1, RUN2, RUN3 = "2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00"
# Buyers, reviews and ids made up for these tests.
CUSTOMERS = [("c1", "u1", "01000", "sao paulo", "SP"), ("c2", "u2", "01000", "santos", "SP"), ("c3", None, "01000", "santos", "SP"), ("c4", "u1", "0123456789012", "x", "SP")]
REVIEWS = [(f"r{n}", f"o{n}", "5", "title, one", 'said "fine"\r\nand\nleft ', "2018-05-10 00:00:00", "2018-05-11 10:00:00") for n in (1, 2)]


@pytest.fixture()
def raw(spark):
    return sources(
        spark,
        customers=CUSTOMERS,
        shop_orders=[order("o1", "c1"), order("o2", "c2"), order("o3", "c3"), order("o4", "c4"), order("o5", "c1", purchase="2018-02-30 10:00:00")],
        order_items=[item(f"o{n}", 1) for n in (1, 2, 3, 4, 5)],
        order_payments=[payment("o1", 1, "card", 1, "11.00")],
        order_reviews=REVIEWS,
    ) | {"category_names": spark.createDataFrame([("cama_mesa_banho", "bed"), ("", None)], RAW_SCHEMAS["category_names"])}


def tables(found: dict) -> dict:
    return {name: normalized(tuple(r) for r in df.collect()) for name, df in found.items()}


def write_csv(raw: dict, folder: str, parts: int) -> None:
    for name, df in raw.items():
        null = df.select(*(F.coalesce(c, F.lit("\\N")).alias(c) for c in df.columns)) if name == "order_reviews" else df
        csv_write(null.repartition(parts), f"{folder}/{name}.csv")


@pytest.mark.parametrize("parts", [1, 3])
def test_csv_delivery_gives_the_same_tables(spark, scratch, raw, parts):
    write_csv(raw, f"{scratch}/csv", parts)
    counts = import_csv(spark, read_sources_csv(spark, f"{scratch}/csv", with_lookup=True), f"{scratch}/from_csv")
    expected, _ = import_sources(spark, raw, f"{scratch}/direct")
    assert normalized(counts.collect()) == normalized(expected.collect())
    assert counts.count() == 9
    assert tables(latest_import(spark, f"{scratch}/from_csv")) == tables(latest_import(spark, f"{scratch}/direct"))
    store = VersionedStore(spark, f"{scratch}/from_csv")
    assert store.files().where("folder like '%staging%'").isEmpty()


@pytest.mark.parametrize("record", ["c9,u9,01000,santos", "c9,u9,01000,santos,SP,more"])
def test_ragged_record_leaves_the_earlier_import(spark, scratch, raw, record):
    write_csv(raw, f"{scratch}/csv", 1)
    read = lambda: read_sources_csv(spark, f"{scratch}/csv", with_lookup=True)
    import_csv(spark, read(), f"{scratch}/import")
    before = tables(latest_import(spark, f"{scratch}/import"))
    with open(f"{scratch}/csv/customers.csv/more.csv", "w") as file:
        file.write(f"id,buyer,prefix,city,state\n{record}\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        import_csv(spark, read(), f"{scratch}/import").collect()
    assert tables(latest_import(spark, f"{scratch}/import")) == before


def test_published_names_follow_the_newest_refresh(spark, scratch, raw):
    names = [f"mart_{scratch.rsplit('-', 1)[-1].rsplit('/', 1)[-1]}".replace("-", "_")] * 2
    wh = Warehouse(spark, f"{scratch}/mart")
    import_sources(spark, raw, f"{scratch}/import")
    typed = latest_import(spark, f"{scratch}/import")
    early = typed | {"order_items": typed["order_items"].where("order_id = 'o1'")}
    for inputs, run, facts in ((early, RUN1, 1), (typed, RUN2, 4), (typed, RUN2, 4)):
        wh.refresh(inputs, run)
        catalog.publish(spark, wh, names[0])
        seen = {r.object_name: r for r in catalog.published_objects(spark, names[0]).collect()}
        stored = wh.mart()
        assert {n: r.row_count for n, r in seen.items()} == {n: d.count() for n, d in stored.dims.items()} | {"fact_sales": facts, "sales_wide": facts}
        assert {n for n, r in seen.items() if r.object_kind == "view"} == {"sales_wide"}
        reader = spark.newSession()
        for name, df in stored.dims.items() | {("fact_sales", stored.fact), ("sales_wide", sales_wide(stored))}:
            found = reader.table(f"{names[0]}.{name}")
            assert found.columns == df.columns
            assert normalized(found.collect()) == normalized(df.collect())


def test_clean_up_keeps_what_is_in_use(spark, scratch, raw):
    wh, root = Warehouse(spark, f"{scratch}/mart"), f"{scratch}/import"
    for run in (RUN1, RUN2):
        import_sources(spark, raw, root)
        wh.refresh(latest_import(spark, root), run)

    def stop(name: str) -> None:
        raise RuntimeError(name)

    with pytest.raises(RuntimeError):
        wh.refresh(latest_import(spark, root), RUN3, on_table_written=stop)
    under_way, folder = wh.store.begin(RUN3, "refresh")
    spark.range(1).write.parquet(f"{folder}/dim_customer")
    before = tables(latest_import(spark, root) | wh.mart().dims | {"fact": wh.fact()})
    sweep = lambda age: VersionedStore(spark, root).remove_unused(needed_by_import(spark, root), age).union(wh.store.remove_unused(wh.needed(), age))
    assert sweep(3600).where("removed").count() == 0
    swept = sweep(0)
    assert swept.where("removed").count() > 0
    assert [r.folder for r in swept.where("not needed and not removed").collect()] == [f"runs/{under_way}/dim_customer"]
    assert sweep(0).where("removed").count() == 0
    assert tables(latest_import(spark, root) | wh.mart().dims | {"fact": wh.fact()}) == before
    wh.store.abandon(under_way)
    assert sweep(0).where("removed").count() == 1


def test_stopped_refresh_is_discarded_by_the_next(spark, scratch, raw):
    wh = Warehouse(spark, f"{scratch}/mart")
    import_sources(spark, raw, f"{scratch}/import")
    typed, written = latest_import(spark, f"{scratch}/import"), []

    def stop(name: str) -> None:
        written.append(name)
        if name == "fact_sales":
            raise RuntimeError(name)

    with pytest.raises(RuntimeError):
        wh.refresh(typed, RUN1, on_table_written=stop)
    stopped = {r.run_id for r in wh.store.files().collect()}
    wh.refresh(typed, RUN1)
    assert len(stopped) == 1
    assert {r.run_id for r in wh.store.files().collect()}.isdisjoint(stopped)


def test_erased_buyers_stay_away(spark, scratch, raw):
    wh, root = Warehouse(spark, f"{scratch}/mart"), f"{scratch}/import"
    import_sources(spark, raw, root)
    wh.refresh(latest_import(spark, root), RUN1, sources_immutable=True)
    columns = ("order_id", "sale_sk", "sale_amount", "loaded_at", "seller_id", "customer_id", "customer_unique_id", "geolocation_zip_code_prefix")
    wide = lambda: {r.order_id: r for r in sales_wide(wh.mart()).select(*columns).collect()}
    before = wide()
    request = spark.createDataFrame([("u1",), (None,), ("nobody",)], "customer_unique_id string")
    for step in ("erase", "again", "import"):
        if step == "import":
            import_sources(spark, raw, root)
            wh.refresh(latest_import(spark, root), RUN2)
        else:
            assert erase_buyers(spark, root, wh, request).count() == 0
        after, typed = wide(), latest_import(spark, root)
        assert after.keys() == before.keys()
        assert {i: r for i, r in after.items() if i not in ("o1", "o4")} == {i: r for i, r in before.items() if i not in ("o1", "o4")}
        for i in ("o1", "o4"):
            assert after[i][:5] == before[i][:5]
            assert after[i][5:] == (None, None, None)
        assert {r.customer_id for r in typed["customers"].collect()} == {"c2", "c3"}
        assert {(r.order_id, r.customer_id) for r in typed["shop_orders"].collect()} == {("o1", None), ("o2", "c2"), ("o3", "c3"), ("o4", None)}
        assert {r.order_id: r.review_comment_title for r in typed["order_reviews"].collect()} == {"o1": None, "o2": "title, one"}
        stored = [*wh.quarantine().collect(), *latest_quarantine(spark, root).where("record like '%c1%' or record like '%c4%'").collect()]
        assert not stored
    wh.undo()
    with pytest.raises(ValueError, match="no earlier state"):  # an erasure stays
        wh.undo()


def test_undone_refresh_leaves_no_trace(spark, scratch, raw):
    wh = Warehouse(spark, f"{scratch}/mart")
    import_sources(spark, raw, f"{scratch}/import")
    typed = latest_import(spark, f"{scratch}/import")
    wh.refresh(typed | {"order_items": typed["order_items"].where("order_id = 'o1'")}, RUN1)
    state = lambda: tables(wh.mart().dims | {"fact": wh.fact(), "view": spark.table("sales_wide")})
    before = state()
    for run in (RUN2, RUN3):
        wh.refresh(typed | {"customers": typed["customers"].withColumn("customer_city", F.lit("unknown"))}, run)
        assert state() != before
        wh.undo()
        assert state() == before
    with pytest.raises(ValueError, match="no earlier state"):
        wh.undo()
    wh.refresh(typed, RUN3)
    assert wh.fact().count() == 4
    assert wh.dims()["dim_customer"].where("customer_city = 'unknown'").isEmpty()


def test_backfill_replaces_a_period_only(spark, scratch):
    orders = [order("o1", purchase="2018-01-10 10:00:00"), order("o2", purchase="2018-02-10 10:00:00"), order("o3", purchase="2018-05-10 10:00:00"), order("o4", purchase="")]
    lines = [item(f"o{n}", k) for n in (1, 2, 3, 4) for k in (1, 2)]
    typed = lambda name, orders, lines: import_sources(spark, sources(spark, shop_orders=orders, order_items=lines), f"{scratch}/{name}") and latest_import(spark, f"{scratch}/{name}")
    first = typed("first", orders, lines)
    wh = Warehouse(spark, f"{scratch}/mart")
    wh.refresh(first | {"shop_orders": first["shop_orders"].where("order_id = 'o1'")}, RUN1)  # a load of its own, replaced as a whole
    wh.refresh(first, RUN2)
    before = {(r.order_id, r.order_item_id): r for r in wh.fact().collect()}

    # Corrected: o2 was bought in May, o3 in January, every price is 12, and item 2 is gone.
    moved = [orders[0], order("o2", purchase="2018-05-01 10:00:00"), order("o3", purchase="2018-01-31 23:59:59"), orders[3]]
    corrected = typed("second", moved, [item(f"o{n}", 1, price="12.00") for n in (1, 2, 3, 4)])
    commit, wh.store.commit = wh.store.commit, lambda *a, **b: commit(*a, **b) if a[2] == "refresh" and a[0].count("backfill") == 0 and "amended" not in a[4] else 1 / 0
    with pytest.raises(ZeroDivisionError):  # stopped before the facts are exchanged
        wh.backfill(corrected, RUN3, "2018-01-01", "2018-02-28")
    wh.store.commit = commit
    assert {(r.order_id, r.order_item_id): r for r in wh.fact().collect()} == before

    for _ in range(2):
        wh.backfill(corrected, RUN3, "2018-01-01", "2018-02-28")
        after = {(r.order_id, r.order_item_id): r for r in wh.fact().collect()}
        assert {k: v for k, v in after.items() if k[0] == "o4"} == {k: v for k, v in before.items() if k[0] == "o4"}
        assert {k: str(v.sale_amount) for k, v in after.items() if k[0] != "o4"} == {("o1", 1): "12.00", ("o2", 1): "12.00", ("o3", 1): "12.00"}
        assert len({r.sale_sk for r in after.values()}) == len(after) == wh.fact().count() == 5
        assert {r.table_name: r.rows for r in wh.summary().collect()}["fact_sales"] == 5
    assert sorted((r.order_id, str(r.purchase_date)) for r in sales_wide(wh.mart()).where("order_id <> 'o4'").collect()) == [("o1", "2018-01-10"), ("o2", "2018-05-01"), ("o3", "2018-01-31")]
    catalog.publish(spark, wh)
    assert spark.newSession().table("datamart.sales_wide").count() == 5
