"""Rates that bring soft domains to their targets."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from cellwise.llm import mixing


def _expected(rows, pull, max_rate):
    p, tokens = np.array([r[1] for r in rows]), np.array([r[2] for r in rows], float)
    rate = np.clip(1 + p @ np.array(pull), 0, max_rate)
    return (rate * tokens) @ p


def test_targets_are_met(spark):
    rng = np.random.default_rng(8)
    p = rng.dirichlet([0.3, 0.3, 0.3], 800)
    rows = [(i, x.tolist(), int(n)) for i, (x, n) in enumerate(zip(p, rng.integers(0, 900, 800)))]
    corpus = spark.createDataFrame(rows, "doc_id long, p array<double>, n long")
    have = _expected(rows, [0, 0, 0], 1)
    pull = mixing.fit_rates(corpus, "p", "n", (0.5, 0.3, 0.2), max_rate=5.0)
    got = _expected(rows, pull, 5.0)
    assert np.allclose(got / got.sum(), [0.5, 0.3, 0.2], atol=0.01)
    assert abs(got[0] / have[0] - 1) < 0.02  # the largest domain is read once


def test_unreachable_targets_come_as_near_as_possible(spark):
    rng = np.random.default_rng(9)
    p = np.vstack([rng.dirichlet([20, 1, 0.2], 500), rng.dirichlet([0.5, 0.2, 20], 60)])
    rows = [(i, x.tolist(), 100) for i, x in enumerate(p)]
    corpus = spark.createDataFrame(rows, "doc_id long, p array<double>, n long")
    pull = mixing.fit_rates(corpus, "p", "n", (0.95, 0.05, 0.0))
    rate = np.clip(1 + p @ pull, 0, 1)
    assert rate[:500].mean() > 0.95 and rate[500:].max() < 0.1
    assert mixing.fit_rates(corpus.limit(0), "p", "n").tolist() == [0, 0, 0]


def test_copies_follow_the_rate(spark):
    df = spark.range(20_000).select(mixing.copies(F.lit(1.3), F.col("id")).alias("n"))
    assert abs(df.agg(F.avg("n")).first()[0] - 1.3) < 0.02 and {r.n for r in df.distinct().collect()} == {1, 2}


def test_words_are_the_same_for_texts_with_and_without_other_letters(spark):
    texts = [("  Big BAD, wolf-7!",), ("\u00c9t\u00c9 Big ... \u0130x",), ("",), (None,), ("?!",)]
    got = [r.w for r in spark.createDataFrame(texts, "t string").select(mixing._words(F.col("t")).alias("w")).collect()]
    assert got == [["big", "bad", "wolf", "7"], ["\u00c9t\u00c9", "big", "\u0130x"], [], [], []]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "fine words here"), (None, "no id"), (4, "bad bad"), (4, "bad bad"), (5, "x " * 30_000)]
    docs = spark.createDataFrame([(*r, "m", 1) for r in rows], "doc_id long, text string, mix string, mix_tokens int")
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, 1), (1, None, None), (None, 1, 1), (2, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        got = mixing.mixed(docs, known).collect()
        assert sorted(r.mix.tokens for r in got) == [0, 0, 2, 2, 2, 3, 30_000]
        assert all(abs(sum(r.mix.shares) - 1) < 1e-9 and 0 <= r.mix.rate <= 1 and r.mix_tokens == 1 for r in got)
    assert mixing.mixed(docs.limit(0), labels).collect() == []


def test_toxic_documents_go_and_good_ones_stay(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = [(r.copies, labels[r.doc_id]) for r in mixing.mixed_documents(spark, folder).collect() if r.doc_id in labels]
    assert np.mean([n for n, x in got if x.toxic == 1]) < 0.1
    assert np.mean([n for n, x in got if x.toxic == 0 and x.quality == 1]) > 0.97
