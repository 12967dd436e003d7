"""The dashboard cube, and reports over small tables made up for the tests."""

from __future__ import annotations

import pytest

from builders import D, item, make_tables, order, payment
from marketlens.operators import customers, dashboard, delivery, quality
from marketlens.plans import cube, jobs
from marketlens.sources.tables import load_tables
from oracle import assert_same, duck, rows_of


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_cube_matches_reference_sql(spark, data_dir, size):
    dash = dashboard.dashboard_dataset(load_tables(spark, f"{data_dir}/{size}"), payment_grain="order")
    found = cube.dashboard_cube(dash)
    assert_same(rows_of(found), duck(f"{data_dir}/{size}").execute(cube.DASHBOARD_CUBE_SQL).fetchall(), found.columns)


def test_cube_counts_an_order_once_per_combination(spark):
    t = make_tables(spark, [order("o1", delivered="2017-03-12 10:00:00"), order("o2")],
                    [item("o1"), item("o1", 2, seller="s2"), item("o1", 3, freight=None), item("o2")], [payment("o1"), payment("o2", kind="boleto")],
                    merchants=[("s1", "02000", "campinas", "SP"), ("s2", "02000", "rio", "RJ")])
    rows = {(r.grouped_by, r.seller_state): r for r in cube.dashboard_cube(dashboard.dashboard_dataset(t, payment_grain="order")).collect()}
    total = rows["", None]
    assert (total.total_orders, total.total_items, total.total_revenue) == (2, 4, D("36.00"))
    assert (total.avg_delivery_days, total.late_delivery_rate_percent) == (D("7.50"), D("50.00"))
    assert (rows["seller_state", "SP"].total_orders, rows["seller_state", "RJ"].total_orders) == (2, 1)
    assert cube.dashboard_cube(dashboard.dashboard_dataset(make_tables(spark), payment_grain="order")).collect() == []


def test_people_who_buy_again(spark):
    shoppers = [(f"c{i}", f"u{i // 2}", "01000", "sao paulo", "SP") for i in range(8)]
    rows = [order("a1", "c0"), order("a2", "c1", bought="2017-04-01 10:00:00", delivered="2017-04-03 10:00:00"),    # returns
            order("b1", "c2", delivered="2017-03-12 10:00:00"), order("b2", "c3", bought="2017-12-01 10:00:00"),     # late, returns too late
            order("d1", "c4", status="canceled"), order("d2", "c5", bought="2017-03-09 10:00:00"),                    # first order not eligible
            order("e1", "c6", bought="2018-01-01 10:00:00", delivered="2018-01-05 10:00:00")]                          # too recent
    t = make_tables(spark, rows + rows[:2], [item("a2"), item("a2", 2, freight=None), item("b2")], shoppers=shoppers)
    assert sorted(map(tuple, customers.repurchase_after_delivery(t).collect())) == [
        ("SP", "Late", 1, 0, D("0.00"), D("0.00"), D("0.00")), ("SP", "On Time", 1, 1, D("100.00"), D("12.00"), D("12.00"))]


def test_columns_are_listed_with_place_and_type(spark):
    found = [tuple(r) for r in quality.describe_tables(make_tables(spark)).collect()]
    assert len(found) == 37
    assert [r for r in found if r[0] == "order_payments"] == [
        ("order_payments", 1, "order_id", "string"), ("order_payments", 2, "payment_sequential", "int"),
        ("order_payments", 3, "payment_type", "string"), ("order_payments", 4, "payment_installments", "int"),
        ("order_payments", 5, "payment_value", "decimal(18,2)")]


def test_worst_categories_up_to_the_limit(spark):
    """Eighteen categories, a tie at the cut and one with too few orders."""
    orders, items, products = [], [], []
    for c in range(18):
        products.append((f"p{c}", f"cat{c:02d}", 10, 100, 1, 500))
        for n in range(4 if c else 1):
            late = c == 0 or n < c % 4
            orders.append(order(f"o{c}-{n}", delivered="2017-03-12 10:00:00" if late else "2017-03-05 10:00:00"))
            items += [item(f"o{c}-{n}", product=f"p{c}"), item(f"o{c}-{n}", 2, product=f"p{c}")]
    found = delivery.category_delivery(make_tables(spark, orders, items, products=products), min_orders=2).collect()
    wanted = sorted((-(c % 4) * 25, f"cat{c:02d}") for c in range(1, 18))[:15]
    assert [(r.product_category, r.delivered_orders, r.late_delivery_rate_percent) for r in found] == [(name, 4, D(-rate)) for rate, name in wanted]


def test_item_facts_hold_each_delivered_item_once(spark, tmp_path):
    t = make_tables(spark, [order("o1"), order("o2", status="shipped"), order("o3", cust="gone", bought="")],
                    [item("o1"), item("o1"), item("o1", 2, product="p9", seller="s9"), item("o2"), item("o3", freight=None), item("lost")])
    found = sorted(map(tuple, jobs.write_item_sales_facts(t, str(tmp_path / "facts")).collect()))
    assert found == [("o1", 1, "2017-03", "SP", "s1", "SP", "label_a", D("10.00"), D("2.00")),
                     ("o1", 2, "2017-03", "SP", "s9", None, "unknown", D("10.00"), D("2.00")),
                     ("o3", 1, None, None, "s1", "SP", "label_a", D("10.00"), None)]
