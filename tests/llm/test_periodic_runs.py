"""Runs equal those found by trying every stretch and period."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwise.llm.periodic_runs import COVER, PLACES, CommonExtensions, find_runs, periodic_runs, run_digests

SPACES = " \t\n\x0b\x0c\r"


def brute(words):
    """Runs by definition: for each period the longest stretches, without those that have a smaller period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_cover_has_every_difference():
    assert {(a - b) % COVER for a in PLACES for b in PLACES} == set(range(COVER))


@settings(deadline=None, max_examples=150)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), max_size=12), st.integers(1, 30), st.lists(st.integers(0, 2), max_size=9)), min_size=1, max_size=6))
def test_runs_are_those_of_the_definition(parts):
    docs = [unit * times + rest for unit, times, rest in parts] + [[], [1] * 5]
    words, stops = np.array([w for d in docs for w in d], np.int64), np.cumsum([len(d) for d in docs])
    got = list(zip(*(x.tolist() for x in periodic_runs(words, stops))))
    assert got == [(k, *r) for k, d in enumerate(docs) for r in brute(d)]


def test_common_extensions():
    rng = np.random.default_rng(5)
    inner = np.tile(rng.integers(1, 3, 40), 20)
    inner[rng.integers(0, 800, 6)] = 3
    w = np.concatenate([[98], inner, [99]]).astype(np.uint32)
    i, j = rng.integers(1, 801, (2, 3000))
    i, j = i[i != j], j[i != j]
    want = [next(k for k in range(900) if w[a + k] != w[b + k]) for a, b in zip(i, j)]
    assert CommonExtensions(w, np.zeros(len(w), int)).lengths(i, j).tolist() == want


def test_texts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "one", " a b " * 40, "x y z" + " z" * 5, "\x1c \x85 " * 9, "no runs here at all", "é è " * 4000 + "end", "a b " * 3]
    for _ in range(150):
        words = [rng.choice(["a", "b", "ab", "日本"]) for _ in range(rng.randrange(60))]
        texts.append("".join(w + rng.choice(SPACES) * rng.choice([1, 1, 2]) for w in words * rng.choice([1, 1, 5])))
    docs = spark.createDataFrame([(i % 150, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, runs int").repartition(3)
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect())
    want = []
    for i, t in enumerate(texts):
        words = [w.decode() for w in (t or "").encode().split()]
        want.append((i % 150, brute(words), collapsed(words, brute(words))))
    assert got == sorted(want)


def test_digests(spark):
    rows = [(1, [(0, 12, 3), (20, 8, 2), (30, 9, 2), (50, 45, 10)], "a"), (2, [], "")]
    found = spark.createDataFrame(rows, "doc_id int, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    a, b = sorted(run_digests(found).collect())
    assert tuple(a)[:6] == (1, 4, 30, 9, 2, 4500) and tuple(b)[:6] == (2, 0, None, None, None, None)
    assert b.runs_sha256 == b.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    from hashlib import sha256

    assert a.runs_sha256 == sha256(b"0,12,3\n20,8,2\n30,9,2\n50,45,10\n").hexdigest()


def test_empty_table(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
