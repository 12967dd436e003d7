"""The hidden Markov model against sums over all paths of states, and against word frequencies."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hidden_markov as hmm

HELD_OUT = "crc32(cast(doc_id as string)) % 7 = 2"


def small_model(k=3, words=5, seed=1):
    rng = np.random.default_rng(seed)
    return hmm.Model(rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), rng.dirichlet(np.ones(words), k).T)


def paths(model, ids):
    """Each path of states with its probability together with the ids."""
    for path in product(range(len(model.start)), repeat=len(ids)):
        p = model.start[path[0]]
        for a, b in zip(path, path[1:]):
            p *= model.move[a, b]
        yield path, p * math.prod(model.write[i, s] for i, s in zip(ids, path))


def test_probability_is_the_sum_over_all_paths(monkeypatch):
    monkeypatch.setattr(hmm, "PIECE", 3)
    monkeypatch.setattr(hmm, "ROWS", 4)
    monkeypatch.setattr(hmm, "SCALED_EVERY", 2)
    model = small_model()
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 5, n) for n in (1, 7, 3, 2, 8, 4, 6)]
    found = hmm.log_probabilities(model, np.concatenate(texts), np.cumsum([0] + [len(t) for t in texts]))
    assert np.allclose(np.exp(found), [sum(p for _, p in paths(model, t)) for t in texts], rtol=1e-12)


def test_counts_are_those_of_all_paths(monkeypatch):
    monkeypatch.setattr(hmm, "SEGMENTS", 2)
    model = small_model()
    texts = [np.array(t) for t in ([1, 4, 0], [2], [3, 3, 1, 2, 0], [4, 0])]
    wanted = np.zeros((5 + 3 + 1, 3))
    for text in texts:
        whole = sum(p for _, p in paths(model, text))
        for path, p in paths(model, text):
            for i, s in zip(text, path):
                wanted[i, s] += p / whole
            for a, b in zip(path, path[1:]):
                wanted[5 + a, b] += p / whole
            wanted[-1, path[0]] += p / whole
    found = hmm.expected_counts(model, np.concatenate(texts), np.cumsum([0] + [len(t) for t in texts]))
    assert np.allclose(found, wanted)


def two_languages(seed, n=300):
    rng = random.Random(seed)
    words = [[f"{c}{i}" for i in range(40)] for c in ("a", "É")]
    rows = [(i, " ".join(rng.choices(words[i % 2], k=rng.randrange(40))), 0, "x") for i in range(n)]
    return rows + [(n, None, 0, "x"), (n + 1, "", 0, "x"), (None, "A1 a1\tnew", 0, "x"), (3, "twice", 0, "x"), (3, "twice", 0, "x"),
                   (n + 2, "a1 " * 9000, 0, "x"), (n + 3, "w" * 100_000, 0, "x")]


@pytest.mark.parametrize("own_words", [16384, 20])
def test_scores(spark, monkeypatch, own_words):
    monkeypatch.setattr(hmm, "OWN_WORDS", own_words)
    rows = two_languages(6)
    found = hmm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, row string"), F.expr(HELD_OUT)).collect()
    assert len(found) == len(rows)

    def tokens(text):
        return [w.replace("A", "a") for w in (text or "").split()] + [None]

    def held(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(w for i, text, *_ in rows if not held(i) for w in tokens(text))
    total = sum(counts.values())
    wanted = sorted((i is None, i or 0, held(i), len(tokens(text)), sum(counts[w] > 0 for w in tokens(text)), total,
                     round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(text)), 6))
                    for i, text, *_ in rows)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == wanted
    usual = [r for r in found if r.held_out and r.n_tokens > 10]
    assert all(r.score < 0 for r in found)
    if own_words > 100:  # texts keep to one of two languages, which frequencies alone don't know
        assert sum(r.score for r in usual) > sum(r.base_score for r in usual) + 0.2 * sum(r.n_tokens for r in usual)


def test_no_rows(spark):
    assert hmm.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.expr(HELD_OUT)).collect() == []
