"""Hard negatives equal those of a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellwise.llm.hard_negatives import LEAF_ROWS, PackedTree, hard_negatives, tiles

SCHEMA = "vec_id long, label string, embedding array<double>, score int, anchor string"


def brute(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    want = set()
    for i, label, x in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(x, y)), j, m) for j, m, y in rows if j != i and len(y) == len(x))
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(-n, k) for n, k, m in scored if m != label and low * -p <= 100 * -n <= high * -p][:negatives]
            want |= {(i, j, r + 1, k, -p, n) for r, (n, k) in enumerate(fits)}
    return want


def mined(spark, rows, **options):
    vectors = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA).repartition(3)
    return [tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 10 == 0, **options).collect()]


@pytest.mark.parametrize("spread", [2, 40])
def test_equal_to_all_pairs(spark, spread):
    """Few distinct components give many equal scores and copies."""
    rng = np.random.default_rng(spread)
    rows = [(i, "abc"[i % 3], rng.integers(-spread, spread + 1, 6).astype(float).tolist()) for i in range(400)]
    got = mined(spark, rows)
    assert len(got) == len(set(got)) and set(got) == brute(rows, lambda i: i % 10 == 0) and got


def test_one_vector_of_many_copies(spark):
    rows = [(i, "a" if i % 4 else "b", [3.0, 4.0]) for i in range(300)] + [(i, "c", [1.0, float(i % 5)]) for i in range(301, 340)]
    assert set(mined(spark, rows, positives=2, negatives=4)) == brute(rows, lambda i: i % 10 == 0, 2, 4)


def test_odd_rows(spark):
    good = [(10, "a", [2.0, 0.0]), (11, "a", [3.0, 1.0]), (12, "b", [1.0, 9.0]), (13, "b", [-1.0, 0.0]), (20, "b", [5.0]), (21, "b", [4.0]), (22, "a", [3.0])]
    odd = [
        (10, "a", [2.0, 0.0]), (None, "b", [1.0, 1.0]), (30, None, [1.0, 1.0]), (40, "a", None), (50, "b", []), (14, "b", [1.0, None]),
        (15, "b", [1.0, float("nan")]), (16, "b", [1.0, float("inf")]),
    ]
    assert set(mined(spark, good + odd)) == brute(good, lambda i: i % 10 == 0) == {(10, 11, 1, 12, 6.0, 2.0), (20, 21, 1, 22, 20.0, 15.0)}


def test_empty_table(spark):
    assert mined(spark, []) == []


def test_tree_holds_every_row_and_prunes():
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(c, 0.1, (2000, 3)) for c in (-9, 0, 9)])
    parts = tiles(x)
    assert sorted(np.concatenate(parts)) == list(range(len(x))) and max(map(len, parts)) <= LEAF_ROWS
    tree = PackedTree(np.arange(len(x)), np.zeros(len(x), int), x)
    low, high = tree.bounds(np.array([[1.0, -2.0, 0.5]]))[0]
    for j, (a, b) in enumerate(zip(tree.starts, tree.starts[1:])):
        scores = tree.x[a:b] @ [1.0, -2.0, 0.5]
        assert low[0, j] <= scores.min() + 1e-9 and high[0, j] >= scores.max() - 1e-9
