"""Edge cases of the business rules on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import item, make_tables, order, payment
from marketlens.operators import customers, dashboard, delivery, facts, leaders, payments, quality, revenue


def test_lateness_uses_time_of_day_and_days_use_dates(spark):
    t = make_tables(spark, market_orders=[
        order("o1", delivered="2017-03-10 09:00:00", estimate="2017-03-10 00:00:00"),   # late on the day
        order("o2", delivered="2017-03-10 00:00:00", estimate="2017-03-10 00:00:00"),   # exactly on time
        order("o3", bought="2017-03-01 23:59:00", delivered="2017-03-02 00:01:00"),     # one calendar day
        order("o4", bought="2017-03-05 10:00:00", delivered="2017-03-01 10:00:00"),     # before purchase
    ])
    rows = {r.order_id: r for r in facts.delivery_facts(t).collect()}
    assert rows["o1"].is_late == 1 and rows["o2"].is_late == 0
    assert rows["o3"].delivery_days == 1
    assert rows["o4"].delivery_days == -4
    neg = delivery.negative_delivery_orders(t).collect()
    assert [r.order_id for r in neg] == ["o4"]


def test_eligibility_and_parsing(spark):
    t = make_tables(spark, market_orders=[
        order("ok"),
        order("blank", delivered=""),
        order("junk", delivered="n/a"),                      # present but unparseable: eligible, on time
        order("feb30", delivered="2018-02-30 14:10:00"),
        order("zeros", delivered="0000-00-00 00:00:00"),
        order("caps", status="DELIVERED"),
        order("ship", status="shipped"),
    ])
    rows = {r.order_id: r for r in facts.delivery_facts(t).collect()}
    assert set(rows) == {"ok", "junk", "feb30", "zeros", "caps"}
    assert rows["junk"].delivery_days is None and rows["junk"].is_late == 0
    m = delivery.monthly_delivery(t).first()
    assert m.delivered_orders == 5 and m.avg_delivery_days == Decimal("4.00")


def test_copies_count_once(spark):
    o = order("o1")
    t = make_tables(spark, market_orders=[o, o], order_lines=[item("o1"), item("o1")],
                    order_payments=[payment("o1"), payment("o1")])
    assert revenue.monthly_revenue(t).first().total_orders == 1
    assert revenue.monthly_revenue(t).first().total_revenue == Decimal("12.00")
    assert len(dashboard.dashboard_dataset(t).collect()) == 1


def test_rounding_is_half_away_from_zero(spark):
    # Three payments of 0.01, 0.01 and 0.02: mean 0.013333 -> 0.01; two of 0.01 and 0.02: 0.015 -> 0.02.
    t = make_tables(spark, market_orders=[order("o1"), order("o2")], order_payments=[
        payment("o1", 1, "voucher", value=0.01), payment("o1", 2, "voucher", value=0.01),
        payment("o1", 3, "voucher", value=0.02),
        payment("o2", 1, "boleto", value=0.01), payment("o2", 2, "boleto", value=0.02)])
    got = {r.payment_type: r.avg_payment_value for r in revenue.payment_type_summary(t).collect()}
    assert got == {"voucher": Decimal("0.01"), "boleto": Decimal("0.02")}


def test_null_freight_drops_item_from_total_only(spark):
    t = make_tables(spark, market_orders=[order("o1")],
                    order_lines=[item("o1", 1, freight=None), item("o1", 2, price=5.0, freight=1.0)])
    r = revenue.category_revenue(t).first()
    assert (r.total_items_sold, r.product_revenue, r.freight_revenue, r.total_revenue) == (
        2, Decimal("15.00"), Decimal("1.00"), Decimal("6.00"))


def test_category_label_fallbacks(spark):
    t = make_tables(spark, products=[("p1", "cat_a", 1, 1, 1, 1), ("p2", "", 1, 1, 1, 1),
                                     ("p3", None, 1, 1, 1, 1), ("p4", "cat_x", 1, 1, 1, 1)])
    got = {r.product_id: r.product_category for r in quality.product_category_labels(t).collect()}
    assert got == {"p1": "label_a", "p2": "", "p3": "unknown", "p4": "cat_x"}
    untranslated = {r.product_category_name: r.products for r in quality.untranslated_categories(t).collect()}
    assert untranslated == {"": 1, "cat_x": 1}


def test_dashboard_fans_out_items_by_payments(spark):
    t = make_tables(spark, market_orders=[order("o1"), order("o2")],
                    order_lines=[item("o1", 1), item("o1", 2), item("o2", 1)],
                    order_payments=[payment("o1", 1, value=20), payment("o1", 2, "voucher", value=4)])
    rows = dashboard.dashboard_dataset(t).collect()
    assert len(rows) == 2 * 2 + 1
    assert sorted((r.order_id, r.payment_type) for r in rows if r.order_id == "o2") == [("o2", None)]
    grain = dashboard.dashboard_dataset(t, payment_grain="order").collect()
    assert sorted((r.order_id, r.payment_type) for r in grain) == [
        ("o1", "credit_card"), ("o1", "credit_card"), ("o2", None)]
    k = dashboard.dashboard_kpis(t).first()
    assert k.total_revenue == Decimal("60.00") and k.total_orders == 2


def test_seller_delivery_counts_an_order_once_per_seller(spark):
    t = make_tables(spark, market_orders=[order("o1", delivered="2017-03-20 00:00:00")],
                    order_lines=[item("o1", 1), item("o1", 2), item("o1", 3, seller="s2")],
                    merchants=[("s1", "1", "a", "SP"), ("s2", "2", "b", "RJ")])
    got = {r.seller_id: (r.delivered_orders, r.late_delivery_rate_percent)
           for r in delivery.seller_delivery(t, min_orders=1).collect()}
    assert got == {"s1": (1, Decimal("100.00")), "s2": (1, Decimal("100.00"))}


def test_top_k_ties_break_by_name(spark):
    t = make_tables(spark, market_orders=[order("o1")],
                    order_lines=[item("o1", 1, product="p1"), item("o1", 2, product="p2")],
                    products=[("p1", "b_cat", 1, 1, 1, 1), ("p2", "a_cat", 1, 1, 1, 1)], category_names=[])
    assert [r.product_category for r in revenue.category_revenue(t, limit=1).collect()] == ["a_cat"]
    top = leaders.top_categories_per_state(t, k=1).collect()
    assert [(r.customer_state, r.rank, r.product_category) for r in top] == [("SP", 1, "a_cat")]


def test_payment_combinations_and_reconciliation(spark):
    t = make_tables(spark, market_orders=[order("o1"), order("o2"), order("o3", status="canceled")],
                    order_lines=[item("o1"), item("o2")],
                    order_payments=[payment("o1", 1, "voucher", value=2), payment("o1", 2, value=10),
                                    payment("o2", 1, value=12.5), payment("o3", 1, value=3)])
    combos = {r.combination: r.orders for r in payments.payment_type_combinations(t).collect()}
    assert combos == {"credit_card+voucher": 1, "credit_card": 1}
    rec = {r.order_id: r.difference for r in payments.payment_reconciliation(t).collect()}
    assert rec == {"o2": Decimal("0.50"), "o3": Decimal("3.00")}


def test_customer_city_spellings_merge(spark):
    t = make_tables(spark, market_orders=[order("o1", cust="c1"), order("o2", cust="c2"), order("o3", cust="c3")],
                    shoppers=[("c1", "u1", "1", "são paulo", "SP"), ("c2", "u2", "1", "SAO PAULO ", "SP"),
                              ("c3", "u3", "1", "sao paulo", "SP")])
    rows = customers.customer_city_orders(t).collect()
    assert [(r.customer_state, r.city, r.orders) for r in rows] == [("SP", "sao paulo", 3)]


def test_lifetime_value_and_repeat_purchase(spark):
    t = make_tables(spark, market_orders=[order("o1", cust="c1", bought="2017-01-01 10:00:00"),
                                          order("o2", cust="c2", bought="2017-05-01 10:00:00"),
                                          order("o3", cust="c3", bought="2017-02-01 10:00:00")],
                    order_lines=[item("o1"), item("o2", price=20, freight=0)],
                    shoppers=[("c1", "u1", "1", "x", "SP"), ("c2", "u1", "1", "y", "RJ"),
                              ("c3", "u2", "1", "z", "MG")])
    clv = {r.customer_unique_id: r for r in customers.customer_lifetime_value(t).collect()}
    assert clv["u1"].orders == 2 and clv["u1"].revenue == Decimal("32.00")
    assert clv["u1"].customer_state == "RJ" and clv["u1"].last_purchase == dt.datetime(2017, 5, 1, 10)
    assert clv["u2"].revenue == Decimal("0.00")
    rp = {r.orders_per_person: (r.people, r.orders) for r in customers.customer_repeat_purchase(t).collect()}
    assert rp == {1: (1, 1), 2: (1, 2)}


def test_empty_dashboard_gives_zero_orders_and_null_figures(spark):
    t = make_tables(spark)
    k = dashboard.dashboard_kpis(t).first()
    assert (k.total_revenue, k.total_orders, k.late_delivery_rate_percent, k.avg_delivery_days) == (
        None, 0, None, None)


def test_price_bands_edges_nulls_and_order_grain(spark):
    t = make_tables(spark, market_orders=[order("o1"), order("o2", delivered="2017-03-12 10:00:00"),
                                          order("o3")],
                    order_lines=[item("o1", 1, price=49.99), item("o1", 2, price=10.0),   # one band, once
                                 item("o1", 3, price=50.0),                             # on an edge
                                 item("o2", 1, price=500.0), item("o3", 1, price=None)])
    rows = [(r.price_band, r.band_floor, r.delivered_orders, r.late_delivery_rate_percent)
            for r in delivery.category_price_bands(t).collect()]
    assert rows == [("0-50", 0, 1, Decimal("0.00")), ("50-100", 50, 1, Decimal("0.00")),
                    ("500+", 500, 1, Decimal("100.00")), ("unknown", None, 1, Decimal("0.00"))]


def _streaks_by_hand(deliveries):
    """Longest and final on-time run per seller from (seller, order, delivered, late) tuples."""
    out = {}
    for seller in {d[0] for d in deliveries}:
        run = best = 0
        for _, _, _, late in sorted(d for d in deliveries if d[0] == seller):
            run = 0 if late else run + 1
            best = max(best, run)
        out[seller] = (best, run)
    return out


def test_seller_streaks_cross_days_and_break_ties_by_order(spark):
    import random

    rng = random.Random(5)
    deliveries, orders, items = [], [], []
    for n in range(120):
        seller = f"s{n % 3 + 1}"
        day = 1 + rng.randrange(6)
        hour = rng.choice([8, 8, 15])                      # repeated times force ties on order id
        late = rng.random() < 0.25
        oid = f"o{n:03d}"
        delivered = f"2017-04-{day:02d} {hour:02d}:00:00"
        estimate = f"2017-04-{day:02d} 00:00:00" if late else "2017-05-01 00:00:00"
        orders.append(order(oid, bought="2017-03-20 10:00:00", delivered=delivered, estimate=estimate))
        items += [item(oid, 1, seller=seller), item(oid, 2, seller=seller)]   # one delivery per pair
        deliveries.append((seller, delivered, oid, late))
    orders.append(order("junk", delivered="n/a"))          # no readable delivery time: not in a run
    items.append(item("junk", 1, seller="s1"))
    t = make_tables(spark, market_orders=orders, order_lines=items,
                    merchants=[(s, "02000", "campinas", "SP") for s in ("s1", "s2", "s3")])
    got = {r.seller_id: (r.longest_on_time_streak, r.current_on_time_streak, r.delivered_orders)
           for r in delivery.seller_on_time_streak(t).collect()}
    expected = _streaks_by_hand([(s, d, o, late) for s, d, o, late in deliveries])
    assert {s: v[:2] for s, v in got.items()} == expected
    assert sum(v[2] for v in got.values()) == 120
