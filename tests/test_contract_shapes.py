"""Column names and types of the reports, and invariants between them."""

from __future__ import annotations

import pytest

from marketlens.operators import dashboard, delivery, revenue
from marketlens.plans import reports
from marketlens.sources.tables import load_tables

SHAPES = {
    "delivery_facts": "order_id string, customer_id string, order_month string, delivery_days int, is_late int",
    "monthly_revenue": "order_month string, total_orders bigint, total_revenue decimal(38,2)",
    "order_status_distribution": "order_status string, total_orders bigint",
    "monthly_delivery": "order_month string, delivered_orders bigint, avg_delivery_days decimal(38,2), "
                        "late_delivery_rate_percent decimal(38,2)",
    "category_revenue": "product_category string, total_orders bigint, total_items_sold bigint, "
                        "product_revenue decimal(38,2), freight_revenue decimal(38,2), total_revenue decimal(38,2)",
    "seller_revenue": "seller_id string, seller_state string, total_orders bigint, total_items_sold bigint, "
                      "product_revenue decimal(38,2), freight_revenue decimal(38,2), total_revenue decimal(38,2)",
    "state_revenue": "customer_state string, total_orders bigint, total_items_sold bigint, "
                     "product_revenue decimal(38,2), freight_revenue decimal(38,2), total_revenue decimal(38,2), "
                     "avg_revenue_per_order decimal(38,2)",
    "payment_type_summary": "payment_type string, total_orders bigint, total_payment_records bigint, "
                            "total_payment_value decimal(38,2), avg_payment_value decimal(38,2)",
    "dashboard_dataset": "order_id string, order_month string, customer_state string, seller_state string, "
                         "product_category string, payment_type string, price decimal(18,2), "
                         "freight_value decimal(18,2), total_revenue decimal(19,2), delivery_days int, "
                         "delivery_status string",
    "dashboard_kpis": "total_revenue decimal(38,2), total_orders bigint, late_delivery_rate_percent decimal(38,2), "
                      "avg_delivery_days decimal(38,2)",
    "customer_state_scorecard": "customer_state string, total_orders bigint, late_delivery_rate_percent decimal(38,2), "
                                "late_rate_vs_national decimal(38,2)",
    "negative_delivery_orders": "order_id string, purchase_time timestamp_ntz, delivery_time timestamp_ntz, "
                                "delivery_days int",
    "daily_delivery_rolling": "delivery_date date, delivered_orders bigint, late_orders bigint, "
                              "rolling_late_rate_percent decimal(38,2), rolling_avg_delivery_days decimal(38,2)",
    "category_cooccurrence": "category_a string, category_b string, orders bigint, support_a bigint, "
                             "support_b bigint, lift double",
    "rfm_segments": "customer_unique_id string, recency_days int, frequency bigint, monetary decimal(38,2), "
                    "r_score int, f_score int, m_score int",
    "describe_tables": "table_name string, ordinal int, column_name string, data_type string",
}


@pytest.mark.parametrize("name", sorted(SHAPES))
def test_columns_and_types(spark, data_dir, name):
    df = getattr(reports, name)(spark, f"{data_dir}/sf0.001")
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SHAPES[name]


def test_status_counts_add_up_to_distinct_orders(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    total = sum(r.total_orders for r in revenue.order_status_distribution(t).collect())
    assert total == t.market_orders.select("order_id").distinct().count()


def test_high_volume_states_are_a_subset(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.1")
    every = {tuple(r) for r in delivery.state_delivery(t).collect()}
    high = {tuple(r) for r in delivery.high_volume_state_delivery(t, min_orders=400).collect()}
    assert high and high <= every
    assert all(r[1] >= 400 for r in high)


def test_rates_are_percentages(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    for r in delivery.state_month_delivery(t).collect():
        assert 0 <= r.late_delivery_rate_percent <= 100


def test_kpis_equal_their_single_figures(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    k = dashboard.dashboard_kpis(t).first()
    assert dashboard.kpi_total_revenue(t).first()[0] == k.total_revenue
    assert dashboard.kpi_total_orders(t).first()[0] == k.total_orders
    assert dashboard.kpi_late_rate(t).first()[0] == k.late_delivery_rate_percent
    assert dashboard.kpi_avg_delivery_days(t).first()[0] == k.avg_delivery_days


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    before = sorted(map(tuple, revenue.state_revenue(t).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, revenue.state_revenue(t).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
