"""Quality scores: the trees themselves, odd rows, and accuracy on held-out labels."""

from __future__ import annotations

import os

import numpy as np

from cellwise.llm import quality


def test_flat_trees_follow_their_splits():
    trees = quality.Trees(0.0, np.array([[0, 1, 0]]), np.array([[1.0, 5.0, np.inf]]), np.array([[-9.0, 9.0, 2.0, 7.0]]))
    x = np.array([[1.0, 5.0], [1.0, 6.0], [2.0, 0.0]])
    assert np.allclose(trees.scores(x), 1 / (1 + np.exp(-np.array([-9.0, 9.0, 2.0]))))


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 5))
    y = ((x[:, 1] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    trees = quality.grow(x[:3000], y[:3000])
    assert ((trees.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert np.allclose(quality.grow(x[:50], np.ones(50)).scores(x[:3]), 51 / 52)


def test_odd_rows(spark):
    rows = [(1, None, 0.5), (2, "", 0.1), (3, " \n", None), (None, "no id " * 9000, 0.2), (4, "x", 0.3), (4, "x", 0.3), (5, "é\x00😀", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, y double")
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 0), (4, 1), (5, None), (None, 1)], "doc_id long, quality int")
    trees = quality.train(docs, labels)
    got = quality.with_scores(docs, trees).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert quality.with_scores(docs.limit(0), quality.train(docs, labels.limit(0))).collect() == []


def test_held_out_accuracy(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = [(r.score, r.predicted, truth[r.doc_id]) for r in quality.scored_documents(spark, folder).collect() if r.held_out and r.doc_id in truth]
    good = np.array([s for s, _, y in got if y == 1])
    poor = np.array([s for s, _, y in got if y == 0])
    assert (good[:, None] > poor).mean() > 0.95
    assert np.mean([p == y for _, p, y in got]) > 0.95
