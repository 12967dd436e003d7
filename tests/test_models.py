"""Models beat simple baselines on held-out (later) orders."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators import models
from marketlens.sources.tables import load_tables


def test_late_classifier_ranks_late_orders_above_chance(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.1")
    scored = models.late_delivery_classifier(t)
    rows = scored.collect()
    assert rows, "open orders are scored"
    assert rows[0].holdout_auc > 0.55
    assert all(0.0 <= r.late_probability <= 1.0 for r in rows)
    # Late deliveries run near 7%; probabilities of open orders are of that order.
    assert 0.01 < sum(r.late_probability for r in rows) / len(rows) < 0.2
    assert {r.order_status for r in rows} <= set(models.OPEN_STATUSES)
    assert scored.select("order_id").distinct().count() == len(rows)


def test_delivery_regressor_beats_the_mean(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.1")
    first = models.delivery_days_regressor(t).first()
    assert first.holdout_mae < first.baseline_mae


def test_forecast_covers_every_state_and_horizon(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.1")
    rows = models.monthly_revenue_forecast(t, horizon=3).collect()
    states = {r.customer_state for r in rows}
    assert len(rows) == 3 * len(states) and len(states) > 10
    assert all(r.forecast_revenue >= 0 for r in rows)
    assert sorted({r.months_ahead for r in rows}) == [1, 2, 3]
    newest = t.market_orders.filter("lower(order_status) = 'delivered'").agg(
        F.max(F.substring("order_purchase_timestamp", 1, 7))).first()[0]
    assert min(r.order_month for r in rows) > newest


def test_segments_cover_every_buying_person(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    seg = models.customer_segments_kmeans(t, k=4)
    assert seg.select("segment").distinct().count() == 4
    spend = {r.segment: r.m for r in seg.groupBy("segment").agg(F.avg("monetary").alias("m")).collect()}
    assert [spend[i] for i in range(4)] == sorted(spend.values())
    people = (t.market_orders.filter(F.lower("order_status") == "delivered")
              .join(t.shoppers, "customer_id").select("customer_unique_id").distinct().count())
    assert seg.count() <= people and seg.count() > 0.95 * people
