"""Jobs that write: round trips, reruns replacing output, restarts without loss or repeats."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from builders import item, make_tables, order, payment
from marketlens.operators import dashboard, revenue
from marketlens.plans import incremental, jobs
from marketlens.sources.tables import load_tables
from marketlens.streaming import jobs as streams


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_export_round_trip_and_rerun(spark, data_dir, tmp_path):
    t = load_tables(spark, f"{data_dir}/odd")
    dash = dashboard.dashboard_dataset(t)
    path = str(tmp_path / "export")
    counts = jobs.export_dashboard(dash, path).collect()
    again = jobs.export_dashboard(dash, path).collect()
    assert counts == again
    assert sum(r.rows_written for r in counts) == dash.count()
    assert any(r.order_month is None for r in counts) or dash.filter(F.col("order_month").isNull()).count() == 0
    assert _bag(jobs.read_export(spark, path)) == _bag(dash)
    assert any(name.startswith("order_month=") for name in os.listdir(path))


def test_csv_export_reads_back_unchanged(spark, data_dir, tmp_path):
    dash = dashboard.dashboard_dataset(load_tables(spark, f"{data_dir}/odd"))
    # Made-up categories that CSV has to quote, beside null and an empty text.
    odd = F.array(*[F.lit(x) for x in ('a,"b"', " x ", "two\nlines", "back\\slash", "", None, "são")])
    dash = dash.withColumn("product_category", F.get(odd, F.pmod(F.hash("order_id"), F.lit(7))))
    assert _bag(jobs.export_dashboard_csv(dash, str(tmp_path / "csv"))) == _bag(dash)


def test_dashboard_refresh_returns_kpis_of_export(spark, data_dir, tmp_path):
    t = load_tables(spark, f"{data_dir}/odd")
    got = jobs.dashboard_refresh(t, str(tmp_path / "dash")).collect()
    assert got == dashboard.dashboard_kpis(t).collect()


def test_dedupe_is_idempotent(spark, data_dir, tmp_path):
    t = load_tables(spark, f"{data_dir}/odd")
    first = {r.table_name: (r.rows_in, r.rows_out) for r in jobs.dedupe_tables(t, str(tmp_path / "a")).collect()}
    assert first["market_orders"][0] > first["market_orders"][1]
    again = load_tables(spark, str(tmp_path / "a"))
    second = {r.table_name: (r.rows_in, r.rows_out) for r in jobs.dedupe_tables(again, str(tmp_path / "b")).collect()}
    assert all(v[0] == v[1] == first[k][1] for k, v in second.items())


def test_csv_load_by_header_keeps_blank_and_null(spark, tmp_path):
    root = tmp_path / "csv"
    # Made-up export with reordered and extra columns, a BOM, CRLF line ends and no final newline.
    (root / "market_orders").mkdir(parents=True)
    (root / "market_orders" / "part-0.csv").write_bytes(
        "﻿extra,order_status,order_id,customer_id,order_purchase_timestamp,order_approved_at,"
        "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\r\n"
        'x,delivered,o1,c1,2017-01-01 10:00:00,,"","2017-01-05 10:00:00",2017-01-09 00:00:00\r\n'
        'y,"shipped, late",o2,c2,"",,,,2017-01-09 00:00:00'.encode("utf-8"))
    for name, header in [("order_lines", "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value"),
                         ("order_payments", "order_id,payment_sequential,payment_type,payment_installments,payment_value"),
                         ("shoppers", "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state"),
                         ("merchants", "seller_id,seller_zip_code_prefix,seller_city,seller_state"),
                         ("products", "product_id,product_category_name,product_name_length,product_description_length,product_photos_qty,product_weight_g"),
                         ("category_names", "product_category_name,product_category_name_english")]:
        (root / name).mkdir()
        body = {"order_lines": "o1,1,p1,s1,2017-01-02 00:00:00,10.50,\n",
                "products": 'p1,"",,,,500\n'}.get(name, "")
        (root / name / "part-0.csv").write_text(header + "\n" + body)
    counts = {r.table_name: r.row_count for r in jobs.load_csv_tables(spark, str(root), str(tmp_path / "t")).collect()}
    assert counts["market_orders"] == 2 and counts["shoppers"] == 0 and counts["order_lines"] == 1
    t = load_tables(spark, str(tmp_path / "t"))
    o = {r.order_id: r for r in t.market_orders.collect()}
    assert o["o1"].order_approved_at is None and o["o1"].order_delivered_carrier_date == ""
    assert o["o2"].order_status == "shipped, late" and o["o2"].order_purchase_timestamp == ""
    line = t.order_lines.first()
    assert str(line.price) == "10.50" and line.freight_value is None and line.order_item_id == 1
    assert t.products.first().product_category_name == ""


def test_csv_split_reading_matches_whole_file_reading(spark, tmp_path):
    # Made-up orders export with no line breaks inside fields, large enough to be split.
    (tmp_path / "c").mkdir()
    header = ("order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
              "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date")
    body = "".join(f'o{n},c{n},"delivered, ok",2017-01-01 10:00:00,,"",2017-01-05 10:00:00,\n'
                   for n in range(20000))
    (tmp_path / "c" / "x.csv").write_text(header + "\n" + body)
    schema = jobs.SCHEMAS["market_orders"]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        split = jobs.read_csv_table(spark, str(tmp_path / "c"), schema, multi_line=False)
        assert split.rdd.getNumPartitions() > 1
        assert _bag(split) == _bag(jobs.read_csv_table(spark, str(tmp_path / "c"), schema))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_blank_as_null_turns_quoted_blanks_into_nulls(spark, tmp_path):
    # Made-up two-column export: one quoted blank, one empty field.
    (tmp_path / "c").mkdir()
    (tmp_path / "c" / "x.csv").write_text(
        "product_category_name,product_category_name_english\n\"\",a\nb,\n")
    schema = jobs.SCHEMAS["category_names"]
    kept = {tuple(r) for r in jobs.read_csv_table(spark, str(tmp_path / "c"), schema).collect()}
    assert kept == {("", "a"), ("b", None)}
    nulls = {tuple(r) for r in jobs.read_csv_table(spark, str(tmp_path / "c"), schema,
                                                  blank_as_null=True).collect()}
    assert nulls == {(None, "a"), ("b", None)}


def test_csv_load_fails_on_missing_column(spark, tmp_path):
    (tmp_path / "c").mkdir()
    (tmp_path / "c" / "x.csv").write_text("order_id,customer_id\no1,c1\n")
    try:
        jobs.read_csv_table(spark, str(tmp_path / "c"), jobs.SCHEMAS["market_orders"]).collect()
    except ValueError as err:
        assert "order_status" in str(err)
    else:
        raise AssertionError("a missing column must fail the load")


def test_keyed_merge_inserts_replaces_and_is_idempotent(spark, tmp_path):
    t1 = make_tables(spark, market_orders=[order("o1", status="shipped"), order("o2"), order("o2")])
    t2 = make_tables(spark, market_orders=[order("o1"), order("o3")])
    root = str(tmp_path / "orders")
    incremental.merge_by_key(spark, root, t1.market_orders)
    after2 = incremental.merge_by_key(spark, root, t2.market_orders)
    got = {r.order_id: r.order_status for r in after2.collect()}
    assert got == {"o1": "delivered", "o2": "delivered", "o3": "delivered"}
    after3 = incremental.merge_by_key(spark, root, t2.market_orders)
    assert _bag(after3) == _bag(after2)


def test_batch_refresh_survives_stop_and_restart(spark, data_dir, tmp_path):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    out = str(tmp_path / "batches")
    first = incremental.refresh_dashboard_in_batches(t, out, stop_after=3)
    rest = incremental.refresh_dashboard_in_batches(t, out)
    assert len(first) == 3 and first + rest == incremental.order_batches(t.market_orders)
    assert incremental.refresh_dashboard_in_batches(t, out) == []
    assert _bag(incremental.read_batched_dashboard(spark, out)) == _bag(dashboard.dashboard_dataset(t))


def test_quarantine_split_covers_every_delivered_order(spark, data_dir, tmp_path):
    t = load_tables(spark, f"{data_dir}/odd")
    bad = jobs.split_quarantine(t, str(tmp_path / "clean"), str(tmp_path / "bad"))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    delivered = t.market_orders.filter(F.lower("order_status") == "delivered").select("order_id").distinct()
    ids_bad = {r.order_id for r in bad.collect()}
    ids_clean = {r.order_id for r in clean.select("order_id").collect()}
    assert not ids_bad & ids_clean
    assert ids_bad | ids_clean == {r.order_id for r in delivered.collect()}
    assert {r.reason for r in bad.collect()} <= {"missing_time", "unparseable_time", "delivered_before_purchase"}


def test_full_run_writes_every_report(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    out = str(tmp_path / "run")
    got = {r.output_name: r.row_count for r in jobs.full_analysis_run(spark, folder, out).collect()}
    assert set(got) == set(jobs.REPORTS)
    t = load_tables(spark, folder)
    assert got["monthly_revenue"] == revenue.monthly_revenue(t).count()
    assert got["table_row_counts"] == 7
    again = {r.output_name: r.row_count for r in jobs.full_analysis_run(spark, folder, out).collect()}
    assert again == got
    assert os.path.isdir(os.path.join(out, "dashboard_export"))


def test_reports_share_one_shuffle_of_the_large_tables(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    with jobs.held_by_key(t) as held:
        for report in (revenue.monthly_revenue, revenue.payment_type_summary, dashboard.dashboard_dataset):
            plan = report(held)._jdf.queryExecution().executedPlan().toString()
            assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan
        assert _bag(dashboard.dashboard_dataset(held)) == _bag(dashboard.dashboard_dataset(t))
    assert not held.market_orders.storageLevel.useDisk


def test_streams_equal_batch_results_across_restart(spark, tmp_path):
    rows = [order("o1"), order("o2", status="Shipped"), order("o1"),
            order("o3", delivered="2017-03-12 08:00:00"), order("o3", delivered="2017-03-12 08:00:00"),
            order("o4", status="canceled", delivered="")]
    t = make_tables(spark, market_orders=rows, order_lines=[item("o1"), item("o3"), item("o3")],
                    order_payments=[payment("o1")])
    src = str(tmp_path / "src")
    orders = t.market_orders
    half = orders.limit(3)
    spark.createDataFrame(half.collect(), orders.schema).coalesce(1).write.parquet(f"{src}/a")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    lk, lout = str(tmp_path / "lck"), str(tmp_path / "lout")
    dk, dout = str(tmp_path / "dck"), str(tmp_path / "dout")

    def run_all(path):
        streams.run_order_status_counts(spark, path, ck, out)
        streams.run_late_deliveries(spark, path, lk, lout)
        streams.run_dedup_orders(spark, path, dk, dout)

    run_all(f"{src}/*")
    # The second batch repeats every row, including those already streamed.
    spark.createDataFrame(orders.collect(), orders.schema).coalesce(1).write.parquet(f"{src}/b")
    run_all(f"{src}/*")
    assert _bag(streams.read_order_status_counts(spark, out)) == _bag(revenue.order_status_distribution(t))
    late = streams.read_late_deliveries(spark, lout).collect()
    assert [(r.order_id, r.days_late) for r in late] == [("o3", 2)]
    landed = streams.read_landed(spark, dout, orders.schema)
    assert sorted(r.order_id for r in landed.collect()) == ["o1", "o2", "o3", "o4"]


def test_monthly_revenue_stream_moves_only_purchase_times_of_orders(spark, tmp_path):
    t = make_tables(spark, market_orders=[order("o1")], order_lines=[item("o1")])
    t.market_orders.write.parquet(f"{tmp_path}/orders")
    t = replace(t, market_orders=spark.read.parquet(f"{tmp_path}/orders"))
    plan = streams.monthly_revenue_stream(t.order_lines, t)._jdf.queryExecution().executedPlan().toString()
    assert "order_purchase_timestamp" in plan and "order_delivered_customer_date" not in plan


def test_batch_refresh_with_odd_purchase_texts(spark, tmp_path):
    # Made-up orders whose batch keys hold a slash, a blank and a null purchase text.
    rows = [order("o1"), order("o2", bought="2017/03/01 10:00:00"), order("o3", bought=""),
            order("o4", bought=None), order("o5", bought="2017-04-02 10:00:00"),
            order("o5", bought="2017-04-02 10:00:00")]
    t = make_tables(spark, market_orders=rows,
                    order_lines=[item(o) for o in ("o1", "o2", "o3", "o4", "o5")] + [item("o5", 2)],
                    order_payments=[payment("o1"), payment("o1", seq=2, kind="voucher"), payment("o5")])
    out = str(tmp_path / "odd-batches")
    assert incremental.order_batches(t.market_orders) == ["2017-03", "2017-04", "2017/03", "none"]
    first = incremental.refresh_dashboard_in_batches(t, out, stop_after=2)
    rest = incremental.refresh_dashboard_in_batches(t, out)
    assert first + rest == incremental.order_batches(t.market_orders)
    assert _bag(incremental.read_batched_dashboard(spark, out)) == _bag(dashboard.dashboard_dataset(t))


def test_stream_counts_one_file_per_batch_drop_repeats_across_batches(spark, tmp_path):
    rows = [order("o1"), order("o2", status="Shipped"), order("o1"), order("o3"), order("o2", status="Shipped")]
    t = make_tables(spark, market_orders=rows)
    src = tmp_path / "src"
    for n, row in enumerate(rows):                 # one file per row, taken one per micro-batch
        spark.createDataFrame([row], t.market_orders.schema).coalesce(1).write.parquet(str(src / f"p{n}"))
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    streams.run_order_status_counts(spark, f"{src}/*", ck, out, files_per_batch=1)
    assert _bag(streams.read_order_status_counts(spark, out)) == _bag(revenue.order_status_distribution(t))


def test_monthly_revenue_stream_across_restart(spark, tmp_path):
    """Repeated items, an unknown order, a null freight and a second item of a known order after the restart."""
    rows = [order("o1"), order("o1"), order("o2", bought="2017-04-01 10:00:00", status="canceled"), order("o3", bought="never")]
    first = [item("o1"), item("o1"), item("o2", freight=None), item("lost")]
    second = [item("o1"), item("o1", 2), item("o3", price=5)]
    t = make_tables(spark, market_orders=rows, order_lines=first + second)
    src, checkpoint, out = (str(tmp_path / name) for name in ("src", "checkpoint", "out"))
    for name, part in (("a", first), ("b", second)):
        spark.createDataFrame(part, t.order_lines.schema).coalesce(1).write.parquet(f"{src}/{name}")
        streams.run_monthly_revenue(t, f"{src}/*", checkpoint, out)
        so_far = make_tables(spark, market_orders=rows, order_lines=first if name == "a" else first + second)
        assert _bag(streams.read_monthly_revenue(spark, out)) == _bag(revenue.monthly_revenue(so_far))


def test_order_arriving_late_for_a_processed_month_is_added_once(spark, tmp_path):
    lines = [item(o) for o in ("o1", "o2", "o3")]
    def tables(*orders):
        return make_tables(spark, market_orders=list(orders), order_lines=lines,
                           order_payments=[payment(o) for o in ("o1", "o2", "o3")])
    out = str(tmp_path / "late")
    incremental.refresh_dashboard_in_batches(tables(order("o1"), order("o2", delivered=""), order("o3", status="shipped")), out)
    everything = tables(order("o1"), order("o2"), order("o3"))
    assert incremental.refresh_dashboard_in_batches(everything, out) == ["2017-03"]
    assert incremental.refresh_dashboard_in_batches(everything, out) == []
    assert _bag(incremental.read_batched_dashboard(spark, out)) == _bag(dashboard.dashboard_dataset(everything))


def test_batches_are_staged_once_with_only_the_columns_used(spark, tmp_path):
    t = make_tables(spark, market_orders=[order("o1"), order("o1"), order("o2", bought="2017-04-02 10:00:00")],
                    order_lines=[item("o1"), item("o2"), item("o3")], order_payments=[payment("o1")])
    staged = incremental._stage_batches(t, t.market_orders, f"{tmp_path}/staging", ["2017-03"])
    assert "order_approved_at" not in staged.market_orders.columns
    assert "shipping_limit_date" not in staged.order_lines.columns
    assert staged.shoppers.columns == ["customer_id", "customer_state", "batch"]
    assert [r.order_id for r in staged.order_lines.collect()] == ["o1"]
    assert staged.shoppers.count() == staged.order_payments.count() == 1


def test_merge_ignores_an_interrupted_version(spark, tmp_path):
    root = tmp_path / "keyed"
    t = make_tables(spark, market_orders=[order("o1"), order("o2")])
    incremental.merge_by_key(spark, str(root), t.market_orders)
    # A version whose write stopped half way: rows, but no marker of completion.
    t.market_orders.limit(1).write.parquet(str(root / "00000002-stopped"))
    (root / "00000002-stopped" / "_SUCCESS").unlink()
    merged = incremental.merge_by_key(spark, str(root), make_tables(spark, market_orders=[order("o3")]).market_orders)
    assert {r.order_id for r in merged.collect()} == {"o1", "o2", "o3"}


def test_large_month_is_written_in_several_files(spark, data_dir, tmp_path):
    t = load_tables(spark, f"{data_dir}/sf0.1")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    try:
        jobs.export_dashboard(dashboard.dashboard_dataset(t), str(tmp_path / "split"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert max(len(list(month.glob("*.parquet"))) for month in (tmp_path / "split").glob("order_month=*")) > 1
    assert _bag(jobs.read_export(spark, str(tmp_path / "split"))) == _bag(dashboard.dashboard_dataset(t))


def test_csv_files_with_other_column_orders(spark, tmp_path):
    from pyspark.sql import types as T
    (tmp_path / "a.csv").write_text("id,name\n1,x\n")
    (tmp_path / "b.csv").write_text("name,id\ny,2\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    assert _bag(jobs.read_csv_table(spark, str(tmp_path), schema)) == Counter([(1, "x"), (2, "y")])


def test_ratio_of_very_large_counts(spark):
    from marketlens.functions.columns import ratio2
    big = 100_000_000_000
    row = spark.range(1).select(ratio2(*[F.lit(n * big) for n in (3, 10, 2, 10)])).first()
    assert float(row[0]) == 1.5
