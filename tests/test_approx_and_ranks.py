"""Approximate reports within their stated error, and exact ranks against brute force."""

from __future__ import annotations

import math
import random

from marketlens.operators import approx, customers, leaders
from marketlens.operators.ranking import rank_before
from marketlens.sources.tables import load_tables
from oracle import duck


def _within_rank(values, v, q, tol=0.01):
    vs = sorted(values)
    n = len(vs)
    target = math.ceil(q * n)
    slack = max(1, tol * n)
    ranks = [i + 1 for i, x in enumerate(vs) if x == v]
    return bool(ranks) and any(abs(r - target) <= slack for r in ranks)


def test_delivery_day_quantiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = approx.approx_delivery_days_quantiles(load_tables(spark, folder)).collect()
    con = duck(folder)
    from marketlens.operators.sql_common import PRELUDE
    exact = con.execute(PRELUDE + """
        SELECT c.customer_state, list(delivery_days) FROM e JOIN shoppers c USING (customer_id)
        WHERE delivery_days IS NOT NULL GROUP BY 1""").fetchall()
    days = dict(exact)
    assert {r.customer_state for r in got} == set(days)
    for r in got:
        assert r.delivered_orders == len(days[r.customer_state])
        assert _within_rank(days[r.customer_state], r.p50_days, 0.5)
        assert _within_rank(days[r.customer_state], r.p90_days, 0.9)


def test_order_value_quantiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r.q: r.order_value for r in approx.approx_order_value_quantiles(load_tables(spark, folder)).collect()}
    from marketlens.operators.sql_common import PRELUDE
    vals = [v for (v,) in duck(folder).execute(PRELUDE + """
        SELECT sum(price + coalesce(freight_value, 0)) FROM f JOIN i USING (order_id)
        WHERE f.delivered GROUP BY order_id""").fetchall()]
    assert sorted(got) == [0.25, 0.5, 0.75, 0.9, 0.99]
    for q, v in got.items():
        assert _within_rank(vals, v, q)


def test_distinct_buyers_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = approx.approx_distinct_buyers_per_month(load_tables(spark, folder)).collect()
    from marketlens.operators.sql_common import PRELUDE
    exact = dict(duck(folder).execute(PRELUDE + """
        SELECT order_month, count(DISTINCT c.customer_unique_id) FROM f JOIN shoppers c USING (customer_id)
        WHERE order_month IS NOT NULL GROUP BY 1""").fetchall())
    assert {r.order_month for r in got} == set(exact)
    for r in got:
        assert abs(r.buyers - exact[r.order_month]) <= 0.05 * exact[r.order_month]


def test_heavy_hitters_cover_every_frequent_product(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = {r.product_id: r.item_rows for r in approx.heavy_hitter_products(load_tables(spark, folder)).collect()}
    rows = duck(folder).execute(
        "SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1").fetchall()
    n = sum(c for _, c in rows)
    for pid, c in rows:
        if c >= 0.01 * n:
            assert pid in got and abs(got[pid] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert pid not in got


def test_audit_sample_is_reproducible_and_sized(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.1")
    a = approx.audit_order_sample(t, fraction=0.05, seed=7)
    b = approx.audit_order_sample(t, fraction=0.05, seed=7)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb
    other = sorted(map(tuple, approx.audit_order_sample(t, fraction=0.05, seed=8).collect()))
    assert other != ra
    from marketlens.operators.facts import eligible_orders
    per_state = (eligible_orders(t).join(t.shoppers, "customer_id").groupBy("customer_state").count().collect())
    drawn = {}
    for r in ra:
        drawn[r[1]] = drawn.get(r[1], 0) + 1
    for r in per_state:
        n, f = r["count"], 0.05
        assert abs(drawn.get(r.customer_state, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_rank_before_matches_brute_force(spark):
    random.seed(3)
    data = [(f"g{random.randint(0, 2)}", random.choice([1, 1, 1, 2, 3, 5, 8, None]) if i % 7 else 1)
            for i in range(400)]
    df = spark.createDataFrame(data, "g string, v int")
    for desc in (False, True):
        got = rank_before(df, "v", descending=desc, by=("g",), buckets=4).collect()
        for r in got:
            if r.v is None:
                assert r._before is None
                continue
            same = [v for g, v in data if g == r.g and v is not None]
            expect = sum(1 for v in same if (v > r.v if desc else v < r.v))
            assert r._before == expect and r._group_size == len(same)


def test_rfm_scores_match_quintile_rule(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = customers.rfm_segments(load_tables(spark, folder)).collect()
    n = len(rows)

    def score(vals, v, desc):
        before = sum(1 for x in vals if (x > v if desc else x < v))
        return 1 + (5 * before) // n
    rec = [r.recency_days for r in rows]
    freq = [r.frequency for r in rows]
    mon = [r.monetary for r in rows]
    for r in rows[:300]:
        assert r.r_score == score(rec, r.recency_days, True)
        assert r.f_score == score(freq, r.frequency, False)
        assert r.m_score == score(mon, r.monetary, False)


def test_seller_rank_ties_share_rank(spark, data_dir):
    rows = leaders.seller_rank_within_state(load_tables(spark, f"{data_dir}/sf0.01")).collect()
    by_state = {}
    for r in rows:
        by_state.setdefault(r.seller_state, []).append(r)
    for state, rs in by_state.items():
        for r in rs:
            assert r.state_sellers == len(rs)
            assert r.state_rank == 1 + sum(1 for x in rs if x.revenue > r.revenue)
