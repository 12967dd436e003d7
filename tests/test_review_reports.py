"""Complaint terms, the low-review model and the alert stream. All reviews built here are made up for the tests."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from builders import item, make_tables, order, payment
from marketlens.operators import models
from marketlens.operators.reviews import review_complaint_terms
from marketlens.sources.tables import REVIEWS_SCHEMA, load_reviews, load_tables
from marketlens.streaming import jobs as streams
from test_star_schema_and_experience import review


def brute_terms(rows, limit):
    counts, totals = {True: Counter(), False: Counter()}, Counter()
    for _, score, message in set(rows):
        plain = "".join(c for c in unicodedata.normalize("NFD", (message or "").lower()) if unicodedata.category(c)[0] != "M")
        words = re.findall(r"[^\W_]+", plain)
        if score is None or not 1 <= score <= 5 or not words:
            continue
        totals[score <= 2] += 1
        counts[score <= 2].update(set(words) | {f"{a} {b}" for a, b in zip(words, words[1:])})
    lows, others = max(1, totals[True]), max(1, totals[False])

    def percent(n, of):
        return (Decimal(100 * n) / of).quantize(Decimal("0.01"), ROUND_HALF_UP)

    found = [(t, counts[True][t], counts[False][t]) for t in counts[True] | counts[False]]
    found.sort(key=lambda r: (-(r[1] * others - r[2] * lows), r[0]))
    return [(t, a, b, percent(a, lows), percent(b, others)) for t, a, b in found[:limit]]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_terms_of_stored_reviews(spark, data_dir, size):
    reviews = load_reviews(spark, f"{data_dir}/{size}")
    rows = [tuple(r) for r in reviews.select("review_id", "review_score", "review_comment_message").collect()]
    assert [tuple(r) for r in review_complaint_terms(reviews).collect()] == brute_terms(rows, 50)


def test_terms_with_accents_ties_and_repeats(spark):
    rows = [review("r1", "o1", 1, "Não chegou!! NAO\nchegou"), review("r1", "o2", 1, "Não chegou!! NAO\nchegou"),
            review("r2", "o3", 5, "chegou 10x"), review("r3", "o4", 2, "..."), review("r4", "o5", 0, "nao"), review("r5", "o6", 4, None),
            review("r6", "o7", 2, "péssimo_produto"), review("r7", "o8", 3, "")]
    found = [tuple(r) for r in review_complaint_terms(spark.createDataFrame(rows, REVIEWS_SCHEMA)).collect()]
    assert found == brute_terms([(r[0], r[2], r[4]) for r in rows], 50)
    assert found[0][:3] == ("chegou nao", 1, 0)
    assert review_complaint_terms(spark.createDataFrame([], REVIEWS_SCHEMA)).collect() == []


def test_probabilities_meet_the_share_of_low_scores(spark, data_dir, tmp_path):
    t, reviews = load_tables(spark, f"{data_dir}/sf0.01"), load_reviews(spark, f"{data_dir}/sf0.01")
    found = models.low_review_predictor(t, reviews, str(tmp_path)).cache()
    rows = models._satisfaction_rows(t, reviews)
    assert found.count() == found.select("order_id").distinct().count() == rows.where("label is null").count() > 100
    assert found.where("low_score_probability is null or low_score_probability not between 0 and 1").isEmpty()
    shares = dict(rows.where("label is not null").groupBy(F.col("is_late").cast("int")).agg(F.avg("label")).collect())
    for late, mean in found.groupBy("is_late").agg(F.avg("low_score_probability")).collect():
        assert abs(mean - shares[late]) < 0.001
    quality = spark.read.parquet(f"{tmp_path}/quality").first()
    assert quality.held_out_orders > 100 and quality.auc > 0.55
    assert PipelineModel.load(f"{tmp_path}/model").stages


def test_orders_with_unknown_customer_items_and_payments_are_predicted(spark, tmp_path):
    orders = [order(f"o{i}", delivered="2017-03-12 10:00:00" if i % 3 else "2017-03-04 10:00:00") for i in range(30)]
    t = make_tables(spark, [*orders, order("bare", cust="gone"), order("bare", cust="gone"), order("open", status="shipped")],
                    [item(f"o{i}") for i in range(30)], [payment(f"o{i}") for i in range(30)])
    reviews = spark.createDataFrame([review(f"r{i}", f"o{i}", 1 if i % 3 else 5) for i in range(29)], REVIEWS_SCHEMA)
    found = {r.order_id: r for r in models.low_review_predictor(t, reviews, str(tmp_path)).collect()}
    assert set(found) == {"o29", "bare"}
    assert found["o29"].low_score_probability > 0.9 and found["bare"].low_score_probability < 0.1
    none = models.low_review_predictor(t, spark.createDataFrame([], REVIEWS_SCHEMA), str(tmp_path / "none")).collect()
    assert len(none) == 31 and {r.low_score_probability for r in none} == {0.5}


def test_alerts_come_once_across_restarts(spark, tmp_path):
    t = make_tables(spark, [order("o1"), order("o1"), order("o2", delivered="2017-03-12 10:00:00"), order("o3", status="Shipped", delivered="")])
    rows = [review("r1", "o1", 1, ""), review("r2", "o2", 2, "late"), review("r2", "o3", 2, "late"), review("r3", "o1", 3), review("r4", "lost", 1),
            review("r5", "o1", 0), review("r1", "o1", 1, ""), review("r2", "o3", 2, "late"), review("r6", "o1", 2)]
    source, checkpoint, out = (str(tmp_path / name) for name in ("source", "checkpoint", "out"))
    for n, row in enumerate(rows):  # one file a row, one micro-batch a file, and a restart after every second one
        spark.createDataFrame([row], REVIEWS_SCHEMA).coalesce(1).write.parquet(f"{source}/part{n}")
        if n % 2 or n == len(rows) - 1:
            streams.run_low_review_alerts(t, f"{source}/*", checkpoint, out, files_per_batch=1)
    assert sorted(map(tuple, streams.read_low_review_alerts(spark, out).collect())) == [
        ("r1", "o1", 1, "", "delivered", "On Time"), ("r2", "o2", 2, "late", "delivered", "Late"),
        ("r2", "o3", 2, "late", "shipped", None), ("r6", "o1", 2, None, "delivered", "On Time")]
