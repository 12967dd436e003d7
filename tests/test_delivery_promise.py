"""Delivery promises per lane. All rows built here are made up for the tests."""

from __future__ import annotations

import pytest

from builders import D, item, make_tables, order
from marketlens.plans import delivery_promise
from marketlens.sources.tables import load_tables
from oracle import assert_same, duck, rows_of


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_promises_match_reference_sql(spark, data_dir, tmp_path, size):
    folder = f"{data_dir}/{size}"
    found = delivery_promise.run_delivery_promise(load_tables(spark, folder), str(tmp_path))
    assert_same(rows_of(found), duck(folder).execute(delivery_promise.DELIVERY_PROMISE_SQL).fetchall(), found.columns)


def test_promise_from_earlier_months(spark, tmp_path):
    """Twenty deliveries in March, one of them slow: 95 of 100 are covered without it. April tests the promise."""
    march = [order(f"m{i}", delivered="2017-03-05 00:00:00") for i in range(19)] + [order("slow", delivered="2017-03-31 23:59:59")]
    april = [order("kept", bought="2017-04-01 09:00:00", delivered="2017-04-05 00:00:00", estimate="2017-04-11 00:00:00"),
             order("missed", bought="2017-04-01 09:00:00", delivered="2017-04-05 00:00:01", estimate="2017-04-04 00:00:00"),
             order("unknown", bought="2017-04-01 09:00:00", delivered="soon")]
    rows = march + april
    t = make_tables(spark, rows + rows, [item(r[0], n) for r in rows for n in (1, 2)])
    found = {r.order_month: tuple(r)[3:] for r in delivery_promise.run_delivery_promise(t, str(tmp_path), min_history=20).collect()}
    assert found == {"2017-03": (0, None, 20, None, D("9.00"), D("95.00")),
                     "2017-04": (20, 4, 2, D("50.00"), D("6.50"), D("50.00"))}
    promise = spark.read.parquet(f"{tmp_path}/lane_promises").collect()
    assert [tuple(r) for r in promise] == [("SP", "SP", 22, 5)]


def test_too_little_history_and_empty_tables(spark, tmp_path):
    t = make_tables(spark, [order("o1"), order("o2", bought="2017-04-01 00:00:00", delivered="2017-04-02 00:00:00")], [item("o1"), item("o2")])
    found = delivery_promise.run_delivery_promise(t, str(tmp_path / "a"))
    assert {(r.order_month, r.past_deliveries, r.promised_days, r.promise_kept_percent) for r in found.collect()} == {
        ("2017-03", 0, None, None), ("2017-04", 1, None, None)}
    empty = make_tables(spark, shoppers=[], merchants=[], products=[], category_names=[])
    assert delivery_promise.run_delivery_promise(empty, str(tmp_path / "b")).collect() == []
