"""Entry points that run one report over tables stored in a folder.

Each takes a SparkSession and the folder holding `<table>.parquet` for the
seven tables, and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import (
    approx,
    backlog,
    customers,
    dashboard,
    delivery,
    facts,
    leaders,
    models,
    payments,
    quality,
    revenue,
    reviews,
    seller_changes,
    trends,
)
from marketlens.plans import jobs
from marketlens.session import output_dir
from marketlens.sources.tables import load_reviews, load_stored_tables, load_tables


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_revenue(load_tables(spark, folder))


def order_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.order_status_distribution(load_tables(spark, folder))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.category_revenue(load_tables(spark, folder))


def seller_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.seller_revenue(load_tables(spark, folder))


def state_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.state_revenue(load_tables(spark, folder))


def payment_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.payment_type_summary(load_tables(spark, folder))


def delivery_facts(spark: SparkSession, folder: str) -> DataFrame:
    return facts.delivery_facts(load_tables(spark, folder))


def monthly_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.monthly_delivery(load_tables(spark, folder))


def state_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.state_delivery(load_tables(spark, folder))


def late_delivery_causes(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_delivery_causes(load_tables(spark, folder))


def review_score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_score_by_delay(load_tables(spark, folder), load_reviews(spark, folder))


def high_volume_state_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.high_volume_state_delivery(load_tables(spark, folder))


def seller_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.seller_delivery(load_tables(spark, folder))


def category_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.category_delivery(load_tables(spark, folder))


def seller_on_time_streak(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.seller_on_time_streak(load_tables(spark, folder))


def category_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.category_price_bands(load_tables(spark, folder))


def delivery_lane_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_lane_matrix(load_tables(spark, folder))


def state_month_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.state_month_delivery(load_tables(spark, folder))


def late_rate_vs_national_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_rate_vs_national_by_state(load_tables(spark, folder))


def delivery_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_delay_histogram(load_tables(spark, folder))


def negative_delivery_orders(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.negative_delivery_orders(load_tables(spark, folder))


def daily_delivery_rolling(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.daily_delivery_rolling(load_tables(spark, folder))


def dashboard_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_dataset(load_tables(spark, folder))


def dashboard_dataset_order_grain(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_dataset(load_tables(spark, folder), payment_grain="order")


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_kpis(load_tables(spark, folder))


def kpi_total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_total_revenue(load_tables(spark, folder))


def kpi_total_orders(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_total_orders(load_tables(spark, folder))


def kpi_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_late_rate(load_tables(spark, folder))


def kpi_avg_delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_avg_delivery_days(load_tables(spark, folder))


def customer_state_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.customer_state_scorecard(load_tables(spark, folder))


def seller_state_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.seller_state_scorecard(load_tables(spark, folder))


def category_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.category_scorecard(load_tables(spark, folder))


def monthly_kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_kpi_trend(load_tables(spark, folder))


def running_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.running_monthly_revenue(load_tables(spark, folder))


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.month_over_month_growth(load_tables(spark, folder))


def seller_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.seller_monthly_revenue(load_tables(spark, folder))


def weekday_hour_orders(spark: SparkSession, folder: str) -> DataFrame:
    return trends.weekday_hour_orders(load_tables(spark, folder))


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return trends.order_size_distribution(load_tables(spark, folder))


def freight_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return trends.freight_share_by_state(load_tables(spark, folder))


def state_month_freight_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.state_month_freight_trend(load_tables(spark, folder))


def top_categories_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return leaders.top_categories_per_state(load_tables(spark, folder))


def top_sellers_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return leaders.top_sellers_per_category(load_tables(spark, folder))


def product_revenue_top(spark: SparkSession, folder: str) -> DataFrame:
    return leaders.product_revenue_top(load_tables(spark, folder))


def seller_rank_within_state(spark: SparkSession, folder: str) -> DataFrame:
    return leaders.seller_rank_within_state(load_tables(spark, folder))


def category_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return leaders.category_cooccurrence(load_tables(spark, folder))


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return leaders.category_performance(load_tables(spark, folder))


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return leaders.seller_scorecard(load_tables(spark, folder))


def customer_repeat_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_repeat_purchase(load_tables(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_lifetime_value(load_tables(spark, folder))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.monthly_cohort_retention(load_tables(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_segments(load_tables(spark, folder))


def customer_city_orders(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_city_orders(load_tables(spark, folder))


def payment_installments_summary(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_installments_summary(load_tables(spark, folder))


def payment_type_combinations(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_type_combinations(load_tables(spark, folder))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_reconciliation(load_tables(spark, folder))


def describe_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quality.describe_tables(load_stored_tables(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_row_counts(load_tables(spark, folder))


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_profile(load_tables(spark, folder))


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_report(load_tables(spark, folder))


def untranslated_categories(spark: SparkSession, folder: str) -> DataFrame:
    return quality.untranslated_categories(load_tables(spark, folder))


def product_category_labels(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_category_labels(load_tables(spark, folder))


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orders_without_items(load_tables(spark, folder))


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    out = output_dir(spark, "quarantine_orders")
    return jobs.split_quarantine(load_tables(spark, folder), f"{out}/clean_orders", f"{out}/quarantined_orders")


def approx_delivery_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_delivery_days_quantiles(load_tables(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_order_value_quantiles(load_tables(spark, folder))


def approx_distinct_buyers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_buyers_per_month(load_tables(spark, folder))


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitter_products(load_tables(spark, folder))


def audit_order_sample(spark: SparkSession, folder: str) -> DataFrame:
    return approx.audit_order_sample(load_tables(spark, folder))


def export_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return jobs.export_dashboard(dashboard.dashboard_dataset(t), output_dir(spark, "dashboard_export"))


def export_dashboard_csv(spark: SparkSession, folder: str) -> DataFrame:
    dash = dashboard.dashboard_dataset(load_tables(spark, folder))
    return jobs.export_dashboard_csv(dash, output_dir(spark, "dashboard_csv"))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.dashboard_refresh(load_tables(spark, folder), output_dir(spark, "dashboard_export"))


def item_sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.write_item_sales_facts(load_tables(spark, folder), output_dir(spark, "item_sales_facts"))


def dedupe_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.dedupe_tables(load_tables(spark, folder), output_dir(spark, "deduplicated"))


def full_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.full_analysis_run(spark, folder, output_dir(spark, "analysis"))


def late_delivery_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return models.late_delivery_classifier(load_tables(spark, folder))


def delivery_days_regressor(spark: SparkSession, folder: str) -> DataFrame:
    return models.delivery_days_regressor(load_tables(spark, folder))


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.monthly_revenue_forecast(load_tables(spark, folder))


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_segments_kmeans(load_tables(spark, folder))


def low_review_predictor(spark: SparkSession, folder: str) -> DataFrame:
    return models.low_review_predictor(load_tables(spark, folder), load_reviews(spark, folder), output_dir(spark, "low_reviews"))


def review_complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_complaint_terms(load_reviews(spark, folder))


def delivery_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.delivery_time_curve(load_tables(spark, folder))


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.daily_order_backlog(load_tables(spark, folder))


def seller_late_rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    return seller_changes.seller_late_rate_changes(load_tables(spark, folder))


def repurchase_after_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repurchase_after_delivery(load_tables(spark, folder))
