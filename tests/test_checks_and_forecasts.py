"""Warehouse validation, city names, restated categories and delivery forecasts on made-up rows."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.plans.cities import fold_city, standardize_city_names
from starmart.plans.dashboard import category_sales_restated
from starmart.plans.delivery_forecast import fit_delivery_model, predict_delivery_days, purchase_features
from starmart.plans.imports import import_sources, latest_import
from starmart.plans.warehouse import Warehouse
from starmart.plans.warehouse_checks import validate_warehouse
from starmart.schemas import TYPED_SCHEMAS
from tests.sources import item, sources

# Categories and buyers made up for these tests.
PRODUCTS = [(f"p{n}", name, *["1"] * 7) for n, name in enumerate((" Toys", "toys", None))]


@pytest.fixture()
def warehouse(spark, scratch):
    items = [item("o1", n + 1, product=f"p{n}", price=f"{10 ** n}.00") for n in range(3)]
    import_sources(spark, sources(spark, order_items=items, products=PRODUCTS), f"{scratch}/import")
    wh = Warehouse(spark, f"{scratch}/mart")
    wh.refresh(latest_import(spark, f"{scratch}/import"), "2024-01-01 00:00:00")
    return wh


def test_damage_is_counted(warehouse):
    mart = warehouse.mart()
    found = validate_warehouse(mart)
    assert found.count() == len({r[:3] for r in found.collect()}) == 44
    assert found.where("violations != 0").isEmpty()
    product, payment = mart.dims["dim_product"], mart.dims["dim_payment"]
    nobody = payment.limit(0).union(payment.sparkSession.createDataFrame([(n, None, 1, None, None, True, None, None) for n in (1, 1, 2)], payment.schema))
    dims = mart.dims | {"dim_product": product.where("product_id != 'p1'"), "dim_payment": nobody, "dim_date": mart.dims["dim_date"].limit(0)}
    facts = mart.fact.union(mart.fact.where("order_item_id = 2")).withColumn("seller_sk", F.lit(None).cast("long"))
    bad = {tuple(r[:3]): r.violations for r in validate_warehouse(replace(mart, dims=dims, fact=facts)).where("violations != 0").collect()}
    assert bad == {
        ("fact_sales", "foreign_key", "product_sk"): 2,
        ("fact_sales", "foreign_key", "date_sk"): 4,
        ("fact_sales", "unique", "sale_sk"): 1,
        ("fact_sales", "unique", "order_id|order_item_id"): 1,
        ("dim_payment", "unique", "payment_sk"): 1,
        ("dim_payment", "one_current", "payment_type"): 1,
        **{("dim_payment", "not_null", c): 3 for c in ("valid_from", "created_at", "updated_at")},
    }


def test_sales_under_corrected_categories(spark, scratch, warehouse):
    typed = latest_import(spark, f"{scratch}/import")
    cleaned = typed["products"].withColumn("product_category_name", F.lower(F.trim("product_category_name")))
    warehouse.refresh(typed | {"products": cleaned}, "2024-02-01 00:00:00")
    found = {r.category: tuple(map(int, r[1:])) for r in category_sales_restated(warehouse.mart()).collect()}
    assert found == {" Toys": (1, 0, 1, 0), "toys": (10, 11, 1, 2), None: (100, 100, 1, 1)}


def test_city_spellings(spark):
    assert {fold_city(c, "SP") for c in ("São Paulo", " sao  paulo ", "SAO PAULO / sp", "são paulo/SP")} == {"sao paulo"}
    assert fold_city("sao paulo / rj", "SP") == "sao paulo / rj"
    assert fold_city("a/", "") == fold_city("a/", None) == "a/"
    points = spark.createDataFrame([(None, None, None, c, s) for c, s in [("Óbidos", "PA")] * 2 + [("obidos", "PA")] * 2 + [("obidos", None), (None, "PA")]], TYPED_SCHEMAS["geolocation"])
    people = spark.createDataFrame([("c", "u", "1", "OBIDOS / pa", "PA")], TYPED_SCHEMAS["customers"])
    found = standardize_city_names(points, people, spark.createDataFrame([], TYPED_SCHEMAS["sellers"])).collect()
    assert {tuple(r) for r in found} == {("PA", "Óbidos", "obidos", 2), ("PA", "obidos", "obidos", 2), ("PA", "OBIDOS / pa", "obidos", 1), (None, "obidos", "obidos", 1)}


def test_forecast_learns_and_ignores_what_comes_later(spark, scratch):
    random, start = np.random.default_rng(1), dt.datetime(2018, 1, 1)
    orders = []
    for n in range(400):
        bought, promised = start + dt.timedelta(hours=15 * n), int(random.integers(5, 40))
        arrived = bought + dt.timedelta(days=promised / 2 + random.random()) if n % 9 else None
        orders.append((f"o{n}", "c1" if n % 7 else None, "x", bought, None, None, arrived, bought + dt.timedelta(days=promised)))
    typed = {name: df for name, df in sources(spark).items() if name in ("geolocation", "customers", "sellers")}
    typed |= {name: spark.createDataFrame(rows, TYPED_SCHEMAS[name]) for name, rows in {"shop_orders": orders, "order_items": [item(f"o{n}", 1) for n in range(0, 400, 2)], "products": []}.items()}
    features, cutoff = purchase_features(typed), "2018-07-01 00:00:00"
    assert fit_delivery_model(features, cutoff, f"{scratch}/model")
    found = {r.order_id: r for r in predict_delivery_days(features, cutoff, f"{scratch}/model").collect()}
    assert found.keys() == {o[0] for o in orders if o[3] >= dt.datetime(2018, 7, 1)}
    errors = [abs(r.actual_days - r.predicted_days) for r in found.values() if r.actual_days is not None]
    assert np.mean(errors) < 3
    later = typed | {"shop_orders": typed["shop_orders"].withColumn("order_delivered_customer_date", F.when(F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz"), F.col("order_delivered_customer_date")))}
    features = purchase_features(later)
    assert fit_delivery_model(features, cutoff, f"{scratch}/again")
    assert {r.order_id: r.predicted_days for r in predict_delivery_days(features, cutoff, f"{scratch}/again").collect()} == {i: r.predicted_days for i, r in found.items()}
    assert not fit_delivery_model(features, "2017-01-01 00:00:00", f"{scratch}/none")
    assert {r.predicted_days for r in predict_delivery_days(features, cutoff, None).collect()} == {None}
