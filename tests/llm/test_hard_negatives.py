"""Hard negatives equal a search over all pairs of small vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, grp int"


def brute(rows, is_anchor):
    once = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, vector, label) or len(vector) != 8 or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = (label, vector)
        once[vec_id] = min(once.get(vec_id, row), row)
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in once.items()}
    found = []
    for a in filter(is_anchor, whole):
        score = {i: sum(x * y for x, y in zip(whole[a][1], v)) for i, (_, v) in whole.items()}
        order = sorted(whole, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and whole[i][0] == whole[a][0]][:5]:
            fits = [i for i in order if whole[i][0] != whole[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(a, p, n, i, score[p], score[i]) for n, i in enumerate(fits[:10], 1)]
    return found


def vectors(seed, large=1.0):
    rng = np.random.default_rng(seed)
    data = (np.round(rng.standard_normal((700, 8)) * 2) / 8 * large).astype(np.float32).tolist()  # many ties
    rows = [(i, v, int(rng.integers(3)), "x", 0) for i, v in enumerate(data)]
    odd = [(700, None, 1), (701, [0.5] * 8, None), (None, [0.5] * 8, 1), (702, [0.1] * 7 + [float("nan")], 1),
           (703, [0.1] * 7 + [None], 1), (704, [float("inf")] + [0.1] * 7, 1), (705, [0.1] * 3, 1), (710, [0.0] * 8, 1),
           (10, [0.25] * 8, 2), (10, [0.25] * 8, 2), (706, [], 0)]
    return rows + [(*r, "x", 1) for r in odd]


@pytest.mark.parametrize("large", [1.0, 3e5])
def test_equal_to_all_pairs(spark, monkeypatch, large):
    monkeypatch.setattr(hard, "GROUP_VECTORS", 200)
    monkeypatch.setattr(hard, "BATCH_ANCHORS", 16)
    rows = vectors(3, large)
    found = hard.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(brute(rows, lambda i: i % 10 == 0))


def test_no_rows(spark):
    assert hard.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


@pytest.mark.parametrize("width,size", [(3, 10), (64, 300), (64, 10**7), (1000, 1000), (5000, 90)])
def test_products_are_exact(width, size):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-size, size + 1, (20, width)) for _ in range(2))
    a[0], b[0], b[1] = size, size, -size
    exact = hard.Residues(width, width * size * size)
    assert (exact.products(exact.split(a.astype(float)), exact.split(b.astype(float))) == a @ b.T).all()
