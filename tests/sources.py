"""Tiny made-up source tables for edge-case tests.

Every id, city and amount here is invented for the tests. ``sources`` returns
the eight raw tables with one ordinary order; tests replace or extend the
tables they exercise.
"""

from __future__ import annotations

from decimal import Decimal

from starmart.schemas import RAW_SCHEMAS

DEFAULT_ROWS = {
    "geolocation": [("01000", -23.5, -46.6, "sao paulo", "SP")],
    "sellers": [("s1", "02000", "campinas", "SP")],
    "customers": [("c1", "u1", "01000", "sao paulo", "SP")],
    "shop_orders": [
        ("o1", "c1", "delivered", "2018-05-07 10:00:00", "2018-05-07 11:00:00", "2018-05-08 10:00:00",
         "2018-05-10 10:00:00", "2018-05-12 00:00:00"),
    ],
    "order_items": [],
    "order_payments": [],
    "order_reviews": [],
    "products": [("p1", "cama_mesa_banho", "10", "100", "1", "500", "10", "10", "10")],
}


def item(order_id, n, product="p1", seller="s1", price="10.00", freight="1.00"):
    import datetime as dt

    return (order_id, n, product, seller, dt.datetime(2018, 5, 9), Decimal(price), Decimal(freight))


def payment(order_id, seq, kind, installments, value):
    return (order_id, seq, kind, installments, None if value is None else Decimal(value))


def order(order_id, customer="c1", purchase="2018-05-07 10:00:00", status="delivered"):
    return (order_id, customer, status, purchase, None, None, None, None)


def sources(spark, **rows):
    tables = {}
    for name in DEFAULT_ROWS:
        data = rows.get(name, DEFAULT_ROWS[name])
        tables[name] = spark.createDataFrame(data, RAW_SCHEMAS[name])
    return tables
