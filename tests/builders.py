"""Small hand-made tables for edge-case tests. All ids and values are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from marketlens.sources.tables import SCHEMAS, Tables


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def order(oid, cust="c1", status="delivered", bought="2017-03-01 10:00:00",
          delivered="2017-03-05 10:00:00", estimate="2017-03-10 00:00:00", approved="2017-03-01 11:00:00",
          carrier="2017-03-02 10:00:00"):
    return (oid, cust, status, bought, approved, carrier, delivered, estimate)


def item(oid, n=1, product="p1", seller="s1", price=10.0, freight=2.0):
    return (oid, n, product, seller, "2017-03-03 00:00:00", D(price), D(freight))


def payment(oid, seq=1, kind="credit_card", installments=1, value=12.0):
    return (oid, seq, kind, installments, D(value))


def make_tables(spark, market_orders=(), order_lines=(), order_payments=(), shoppers=None,
                merchants=None, products=None, category_names=None) -> Tables:
    shoppers = shoppers if shoppers is not None else [("c1", "u1", "01000", "sao paulo", "SP")]
    merchants = merchants if merchants is not None else [("s1", "02000", "campinas", "SP")]
    products = products if products is not None else [("p1", "cat_a", 10, 100, 1, 500)]
    category_names = category_names if category_names is not None else [("cat_a", "label_a")]
    rows = {"market_orders": market_orders, "order_lines": order_lines, "order_payments": order_payments,
            "shoppers": shoppers, "merchants": merchants, "products": products,
            "category_names": category_names}
    return Tables(**{name: spark.createDataFrame(list(rows[name]), SCHEMAS[name]) for name in SCHEMAS})
