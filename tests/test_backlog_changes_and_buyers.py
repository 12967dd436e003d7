"""Orders under way, changes of sellers' late rates and stored buyer summaries. All rows built here are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta
from fractions import Fraction

import pytest

from builders import D, item, make_tables, order
from marketlens.operators import backlog, seller_changes
from marketlens.plans import buyer_summaries
from marketlens.sources.tables import load_tables
from oracle import assert_same, duck, rows_of

BUYERS_SQL = """
WITH m AS (SELECT DISTINCT customer_unique_id AS u, substring(order_purchase_timestamp, 1, 7) AS m
  FROM market_orders JOIN (SELECT DISTINCT * FROM shoppers) USING (customer_id)
  WHERE try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
k AS (SELECT DISTINCT m FROM m)
SELECT a.m, b.m, count(DISTINCT u) FROM k a JOIN k b ON a.m <= b.m JOIN m ON m.m BETWEEN a.m AND b.m GROUP BY ALL
"""


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_backlog_and_curve_match_reference_sql(spark, data_dir, size):
    t, con = load_tables(spark, f"{data_dir}/{size}"), duck(f"{data_dir}/{size}")
    for report, sql in ((backlog.delivery_time_curve, backlog.DELIVERY_TIME_CURVE_SQL),
                        (backlog.daily_order_backlog, backlog.DAILY_ORDER_BACKLOG_SQL)):
        assert_same(rows_of(report(t)), con.execute(sql).fetchall(), report.__name__)


def test_curve_counts_orders_under_way(spark):
    # Arrived after 1, 2 and 4 days; under way for 3 days; the last day is 2017-03-05.
    rows = [order(f"o{n}", bought="2017-03-01 23:00:00", delivered=f"2017-03-0{1 + n} 01:00:00") for n in (1, 2, 4)]
    rows += [order("open", status="shipped", bought="2017-03-02 10:00:00", delivered=""), order("odd", delivered="2017-02-01 10:00:00"),
             order("gone", cust="c9"), order("no", status="Canceled"), order("blank", delivered="n/a")]
    t = make_tables(spark, rows + rows[:1])
    found = [(r.days, r.at_risk, r.arrived, round(r.arrived_share, 9)) for r in backlog.delivery_time_curve(t).collect()]
    assert found == [(1, 4, 1, 0.25), (2, 3, 1, 0.5), (4, 1, 1, 1.0)]
    assert backlog.delivery_time_curve(make_tables(spark)).collect() == backlog.daily_order_backlog(make_tables(spark)).collect() == []


def slow_stretches(days, threshold):
    n, late = sum(d[0] for d in days), sum(d[1] for d in days)
    scores = [Fraction((n * sum(d[1] for d in days[:i]) - sum(d[0] for d in days[:i]) * late) ** 2, n * late * (n - late))
              if 0 < late < n else 0 for i in range(1, len(days))]
    if not scores or max(scores) <= threshold:
        return [len(days)]
    cut = scores.index(max(scores)) + 1
    return slow_stretches(days[:cut], threshold) + slow_stretches(days[cut:], threshold)


def test_stretches_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(60):
        rates = [rng.random() for _ in range(3)]
        days = [(n, sum(rng.random() < rates[i // 12 % 3] for _ in range(n))) for i in range(rng.randrange(1, 40)) for n in [rng.randrange(1, 5)]]
        found = seller_changes.steady_stretches([d[0] for d in days], [d[1] for d in days], 1.5)
        assert [b - a + 1 for a, b in found] == slow_stretches(days, Fraction(3, 2))
        assert [a for a, _ in found] == [0, *[b + 1 for _, b in found]][:-1]


def test_planted_change_is_found_and_a_steady_seller_stays_whole(spark):
    rows, items = [], []
    for n in range(60):
        day = date(2017, 3, 1) + timedelta(n)
        for seller, late in (("s1", n >= 40), ("s2", n % 5 == 0), ("s9", n >= 40)):
            rows.append(order(f"{seller}-{n}", delivered=f"{day} 10:00:00", estimate=f"{day - timedelta(1) if late else day + timedelta(1)} 00:00:00"))
            items += [item(f"{seller}-{n}", seller=seller), item(f"{seller}-{n}", 2, seller=seller)]
    t = make_tables(spark, rows, items, merchants=[("s1", "02000", "campinas", "SP"), ("s2", "02000", "campinas", "SP")])
    found = sorted(map(tuple, seller_changes.seller_late_rate_changes(t).collect()))
    assert found == [("s1", date(2017, 3, 1), date(2017, 4, 9), 40, 0, D("0.00")), ("s1", date(2017, 4, 10), date(2017, 4, 29), 20, 20, D("100.00")),
                     ("s2", date(2017, 3, 1), date(2017, 4, 29), 60, 12, D("20.00"))]


def test_buyers_of_every_period_and_a_month_added_later(spark, data_dir, tmp_path):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    exact = {(a, b): n for a, b, n in duck(f"{data_dir}/sf0.01").execute(BUYERS_SQL).fetchall()}
    path = str(tmp_path / "buyers")
    months = sorted({a for a, _ in exact})
    buyer_summaries.store_months(t, path, months[:-1])
    assert len(buyer_summaries.buyers_of_periods(spark, path).collect()) == len(exact) - len(months)
    # The last month is added from its own orders alone.
    last = make_tables(spark).__class__(**{**dict(t.items()), "market_orders": t.market_orders.where(f"order_purchase_timestamp like '{months[-1]}%'")})
    buyer_summaries.store_months(last, path, months[-1:])
    found = {(r.first_month, r.last_month): r.buyers for r in buyer_summaries.buyers_of_periods(spark, path).collect()}
    assert found.keys() == exact.keys()
    assert max(abs(found[k] / exact[k] - 1) for k in exact) < 0.05
