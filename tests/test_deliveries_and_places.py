"""Differences of deliveries, installments due and places of postal prefixes, on made-up rows."""

from __future__ import annotations

from decimal import Decimal

from starmart.plans.deliveries import compare_table
from starmart.plans.postal_map import complete_postal_map
from starmart.plans.receivables import installment_receivables
from starmart.schemas import RAW_SCHEMAS, TYPED_SCHEMAS
from tests.sources import payment


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_compared_deliveries(spark):
    make = lambda *found: spark.createDataFrame(found, RAW_SCHEMAS["sellers"])
    old = make(("a", "1", None, "SP"), ("b", "1", "x", "SP"), ("b", "1", "x", "SP"), ("c", None, None, None))
    new = make(("a", "2", "", "SP"), ("b", "1", "x", "SP"), ("d", None, None, None))
    zip_code, city = "seller_zip_code_prefix", "seller_city"
    entry = lambda key, change, *rest: ("sellers", key, change, *(rest or (None, None, None)))
    assert rows(compare_table("sellers", old, new)) == {entry("a", "changed", zip_code, "1", "2"), entry("a", "changed", city, None, ""), entry("c", "removed"), entry("d", "added")}
    assert rows(compare_table("sellers", new, old)) == {entry("a", "changed", zip_code, "2", "1"), entry("a", "changed", city, "", None), entry("d", "removed"), entry("c", "added")}
    assert rows(compare_table("sellers", old, old)) == rows(compare_table("sellers", old.limit(0), new.limit(0))) == set()


def test_installments_fall_due(spark):
    orders = spark.createDataFrame([("o1", "2017-12-31 23:00:00"), ("o2", "2018-03-01 00:00:00"), ("o3", None)], "order_id string, time string")
    orders = orders.selectExpr("order_id", "cast(time as timestamp_ntz) as order_purchase_timestamp")
    paid = [payment("o1", 1, "card", 3, "10.00"), payment("o1", 2, "card", 0, "1.00"), payment("o2", 1, None, None, "0.05"), payment("o2", 2, "card", 2, None), payment("o3", 1, "card", 9, "5.00")]
    payments = spark.createDataFrame(paid, TYPED_SCHEMAS["order_payments"])
    money = lambda *texts: tuple(map(Decimal, texts))
    assert rows(installment_receivables(payments, orders)) == {
        (2017, 12, *money("11.00", "4.34", "6.66")), (2018, 1, *money("0.00", "3.33", "3.33")), (2018, 2, *money("0.00", "3.33", "0.00")), (2018, 3, *money("0.05", "0.05", "0.00")),
    }
    assert installment_receivables(payments.limit(0), orders).isEmpty()


def test_prefixes_without_points_get_a_place(spark):
    points = [("12345", 1.0, 10.0, "b", None), ("12345", 3.0, 10.0, "a", None), ("12399", 6.0, 20.0, None, "SP"), ("90000", 0.0, 0.0, "z", "RS"), ("123", 50.0, 50.0, "q", "QQ"), ("12400", None, 1.0, "c", "SP")]
    customers = [("c1", "u", "12340", "y", "SP"), ("c2", "u", "12340", "", "RJ"), ("c3", "u", "55555", None, None), ("c4", "u", "1234x", "n", "N"), ("c5", "u", None, "n", "N"), ("c6", "u", "12399", "e", "E"), ("c7", "u", "12345\n", "n", "N")]
    make = lambda name, found: spark.createDataFrame(found, RAW_SCHEMAS[name])
    tables = make("geolocation", points), make("customers", customers), make("sellers", [("s1", "12345", "w", "W")])
    assert rows(complete_postal_map(*tables)) == {
        ("12345", "a", "W", 2.0, 10.0, 5), ("12399", "e", "SP", 6.0, 20.0, 5), ("90000", "z", "RS", 0.0, 0.0, 5),
        ("12340", "y", "RJ", 2.0, 10.0, 4), ("12400", "c", "SP", 4.0, 15.0, 2), ("55555", None, None, 8 / 3, 10.0, 0),
    }
    unmapped = rows(complete_postal_map(tables[0].limit(0), *tables[1:]))
    assert ("12340", "y", "RJ", None, None, None) in unmapped and len(unmapped) == 4
