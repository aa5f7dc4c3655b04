"""Runs of repeated words against a search of all periods."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from bizmetrics.llm import periodic_runs


def plain_runs(words, shortest=6, times=4):
    """Runs found by trying every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= 2 * period:
                found.setdefault((start, i + period), period)
            i += 1
    return sorted(((s, e - s, p) for (s, e), p in found.items() if e - s >= max(shortest, times * p)), key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.randint(0, 8)):
        unit = rng.choices("abc", k=rng.randint(1, 6))
        words += (unit * 7)[: rng.randint(1, 40)]
    return words


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(1)
    for _ in range(300):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 6))]
        for limits in ((6, 4), (2, 2), (4, 3)):
            assert periodic_runs.find_runs(texts, *limits) == [plain_runs(t, *limits) for t in texts]


def test_nodes_in_small_shares_find_the_same(monkeypatch):
    rng = random.Random(2)
    texts = [repetitive(rng) for _ in range(50)]
    want = periodic_runs.find_runs(texts)
    monkeypatch.setattr(periodic_runs, "PAIRS_AT_ONCE", 3)
    assert periodic_runs.find_runs(texts) == want


def test_long_repetitive_texts_end_soon():
    start = time.monotonic()
    assert periodic_runs.find_runs([["a", "b", "c"] * 100_000]) == [[(0, 300_000, 3)]]
    assert time.monotonic() - start < 20


def test_column_of_odd_texts(spark):
    texts = [None, "", " \t", "one", "la la la la la la la end", "x " * 40 + "y", "la la la la la la la end"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.f for r in df.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("f")).collect()}
    assert [(found[k].n_words, len(found[k].runs), found[k].collapsed) for k in range(4)] == [(0, 0, ""), (0, 0, ""), (0, 0, ""), (1, 0, "one")]
    assert [tuple(r) for r in found[4].runs] == [(0, 7, 1)] and found[4].collapsed == "la end" and found[6] == found[4]
    assert found[5].collapsed == "x y"
    assert df.limit(0).select(periodic_runs.periodic_runs(F.col("text"))).collect() == []
