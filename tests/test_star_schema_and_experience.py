"""The linked BI tables and the customer experience job. All rows built here are made up for the tests."""

from __future__ import annotations

import pytest

from builders import D, item, make_tables, order, payment
from marketlens.plans import experience, star_schema
from marketlens.sources.tables import REVIEWS_SCHEMA, load_reviews, load_tables
from oracle import assert_same, duck, rows_of


def review(rid, oid, score=5, message=None, answered="2017-03-07 10:00:00"):
    return (rid, oid, score, None, message, "2017-03-06 00:00:00", answered)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_dir, tmp_path, size):
    folder = f"{data_dir}/{size}"
    t, con = load_tables(spark, folder), duck(folder)
    found = star_schema.write_star_schema(t, str(tmp_path / "star"))
    assert_same(rows_of(found), con.execute(star_schema.STAR_SCHEMA_SQL).fetchall(), found.columns)
    found = experience.run_customer_experience(t, load_reviews(spark, folder), str(tmp_path / "experience"))
    assert_same(rows_of(found), con.execute(experience.CUSTOMER_EXPERIENCE_SQL).fetchall(), found.columns)


def test_star_schema_links_every_fact_once(spark, tmp_path):
    rows = [order("o1"), order("o1"), order("o2", cust="gone", status="Shipped", delivered="", bought="2017-03-03 10:00:00"),
            order("o3", bought="never")]
    t = make_tables(spark, rows, [item("o1"), item("o1"), item("o1", 2, product="p9", freight=None), item("lost", seller="s9")],
                    [payment("o1"), payment("o1"), payment("o1", 2, "voucher", value=3), payment("other")])
    for _ in range(2):  # a rerun replaces the tables
        found = {r.table_name: (r.row_count, r.amount) for r in star_schema.write_star_schema(t, str(tmp_path)).collect()}
        assert found == {"dim_customer": (2, None), "dim_seller": (2, None), "dim_product": (2, None), "dim_order": (5, None),
                         "dim_date": (3, None), "fact_sales": (3, D("24.00")), "fact_payments": (3, D("27.00"))}
    tables = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in found}
    joined = tables["fact_sales"].join(tables["dim_product"], "product_id").join(tables["dim_order"], "order_id")
    assert sorted((r.order_id, r.product_category, r.delivery_days, r.is_late) for r in joined.collect()) == [
        ("lost", "label_a", None, None), ("o1", "label_a", 4, 0), ("o1", "unknown", 4, 0)]
    orders = {r.order_id: r for r in tables["dim_order"].collect()}
    assert (orders["o2"].is_late, orders["o2"].order_month, orders["o3"].order_month) == (None, "2017-03", None)


def test_broken_links_are_reported(spark, tmp_path):
    t = make_tables(spark, [order("o1")], [item("o1")], [payment("o1")])
    star_schema.write_star_schema(t, str(tmp_path))
    tables = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in (*(d for _, _, d in star_schema.REFERENCES), *star_schema.AMOUNTS)}
    tables["dim_seller"] = tables["dim_seller"].where("seller_id = 'x'")
    tables["dim_order"] = tables["dim_order"].union(tables["dim_order"])
    with pytest.raises(ValueError, match="dim_order repeats a order_id; dim_seller lacks a seller_id of fact_sales"):
        star_schema.check_references(tables)


def test_empty_tables(spark, tmp_path):
    t = make_tables(spark, shoppers=[], merchants=[], products=[], category_names=[])
    found = star_schema.write_star_schema(t, str(tmp_path / "star")).collect()
    assert {(r.table_name, r.row_count, r.amount) for r in found if r.amount is not None} == {
        ("fact_sales", 0, D("0.00")), ("fact_payments", 0, D("0.00"))}
    assert not experience.run_customer_experience(t, spark.createDataFrame([], REVIEWS_SCHEMA), str(tmp_path / "x")).collect()


def test_latest_valid_review_counts_and_others_are_set_aside(spark, tmp_path):
    t = make_tables(spark, [order("o1"), order("o2", delivered="2017-03-12 10:00:00"), order("o3", status="shipped", delivered="")],
                    [item("o1"), item("o1", 2), item("o2", seller="s9"), item("o2", 2, product="p9")])
    reviews = spark.createDataFrame([
        review("r1", "o1", 1, answered=""), review("r2", "o1", 4), review("r2", "o1", 4), review("r3", "o1", 5),
        review("r4", "o1", 0, answered="2018-01-01 00:00:00"), review("r5", "o2", 2), review("r6", "o3", 1),
        review("r7", "lost", 3), review("r8", "o2", None)], REVIEWS_SCHEMA)
    found = experience.run_customer_experience(t, reviews, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [
        ("customer_state", "SP", 2, D("3.50"), D("50.00"), D("50.00")),
        ("delivery_status", "Late", 1, D("2.00"), D("100.00"), D("100.00")),
        ("delivery_status", "On Time", 1, D("5.00"), D("0.00"), D("0.00")),
        ("product_category", "label_a", 2, D("3.50"), D("50.00"), D("50.00")),
        ("seller_id", "s1", 2, D("3.50"), D("50.00"), D("50.00"))]
    scores = {r.order_id: (r.review_id, r.review_score) for r in spark.read.parquet(f"{tmp_path}/order_scores").collect()}
    assert scores == {"o1": ("r3", 5), "o2": ("r5", 2), "o3": ("r6", 1)}
    rejected = {r.review_id: r.reason for r in spark.read.parquet(f"{tmp_path}/rejected_reviews").collect()}
    assert rejected == {"r4": "no score from 1 to 5", "r8": "no score from 1 to 5", "r7": "unknown order"}
