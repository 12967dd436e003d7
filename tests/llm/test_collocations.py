"""Collocations equal a brute-force count over small texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import collocations as col
from marketlens.llm.words import pair_hash, word_hash

SCHEMA = "doc_id long, text string, lang string, n long, score string"


def brute(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    frequent = {g: n for g, n in counts.items() if n >= min_count}
    out = []
    for (lang, *words), a in frequent.items():
        inside = any(len(g) - 1 > len(words) and g[0] == lang and n * 100 >= a * 100
                     and any(list(g[i:i + len(words)]) == words for i in range(1, len(g) - len(words) + 1))
                     for g, n in frequent.items())
        if len(words) < 2 or inside:
            continue
        cut = min((1000 * a * totals[lang] // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k)
                  for k in range(1, len(words)))
        k = cut[1]
        out.append((lang, -cut[0], -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    ranked = Counter()
    rows = []
    for lang, score, a, phrase, left, right in sorted(out):
        ranked[lang] += 1
        if ranked[lang] <= top:
            rows.append((lang, ranked[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return rows


def texts(seed):
    rng = random.Random(seed)
    words = ["The", "red", "fox", "é", "New", "york", "x y", "a", "b", "\x00"]
    marks = [" ", "  ", "\t", ". ", "\n", ";", " , ", "\r\n"]
    rows = []
    for i in range(200):
        text = "".join(rng.choice(words) + rng.choices(marks, [40, 3, 3, 2, 1, 1, 1, 1])[0] for _ in range(rng.randrange(60)))
        rows.append((i // 2, text, rng.choice(["en", "EN", None, ""]), 1, "x"))
    return rows + [(None, None, "en", 1, "x"), (7, "", None, 1, "x"), (8, "new york " * 3000, "en", 1, "x"), (9, "w" * 300_000, "en", 1, "x")]


@pytest.mark.parametrize("filled", [0.25, 0.000001])
def test_equal_to_counting_everything(spark, monkeypatch, filled):
    monkeypatch.setattr(col, "FILLED", filled)
    monkeypatch.setattr(col, "GROUP_WORDS", 1000)
    rows = texts(5)
    found = col.collocations(spark.createDataFrame(rows, SCHEMA), min_count=12, top=60)
    assert sorted(map(tuple, found.collect())) == sorted(brute(rows, 12, 60))


def test_no_rows(spark):
    assert col.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pairs_of_dense_and_sparse_tiles():
    rng = np.random.default_rng(1)
    hashes = rng.integers(-(1 << 62), 1 << 62, 3000)
    order = np.argsort(hashes)
    known = col.Ranks(hashes[order], order.astype(np.int32), hashes)
    left, right = (hashes[np.minimum(rng.geometric(0.01, 400_000), 2999)] for _ in range(2))
    left[:1000] = -5  # a hash without a rank
    wanted = Counter(zip(left.tolist(), right.tolist()))
    a, b, n = col.count_pairs(left, right, known, known)
    names = dict(enumerate(hashes.tolist())) | {-5: -5}
    assert {(names[x], names[y]): z for x, y, z in zip(a.tolist(), b.tolist(), n.tolist())} == wanted


def test_hashes_are_those_of_spark(spark):
    rows = [("en", "word", 5, -7), ("", "é" * 50, 0, 1 << 62)]
    found = spark.createDataFrame(rows, "a string, b string, x long, y long").select(F.xxhash64("a", "b"), F.xxhash64("x", "y")).collect()
    for (a, b, x, y), (words, pair) in zip(rows, found):
        assert word_hash(a)[b.encode()] == words
        assert pair_hash(np.array([x]), np.array([y]))[0] == pair
