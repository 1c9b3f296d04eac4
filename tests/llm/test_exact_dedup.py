"""Exact duplicates against a plain restatement."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

from cellwise.llm import exact_dedup


def normal(text: str | None) -> str:
    return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")


def plain(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for n, (i, t) in enumerate(rows):
        groups[normal(t)].append((-len(t or ""), i is None, i or 0, n, i))
    out = []
    for n, (i, t) in enumerate(rows):
        same = groups[normal(t)]
        best = min(same)
        out.append((i, best[4], len(same), best[3] == n))
    return out


LONG = "abc de " * 20_000
ODD = [
    (1, None), (2, ""), (3, " \n\t"), (4, "a b c"), (5, "abc"), (6, "a bc "), (7, "A b c"), (8, "abc "),
    (9, LONG), (10, LONG + "x"), (11, LONG + " "), (12, LONG[:-40]), (None, "abc"), (None, "no id"), (None, "noid"),
    (13, "a" * 32), (14, "a" * 32), (15, "a" * 33), (16, "a" * 31), (17, "ü" * 16), (18, "ü" * 16 + " "), (19, "x\x00y"), (20, "x\x00 y"),
]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(*r, 1) for r in ODD], "doc_id long, text string, equals int").coalesce(1)
    got = [tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(plain(ODD), key=str)
    assert exact_dedup.exact_duplicates(docs.limit(0)).collect() == []


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(5, "same row")] * 7, "doc_id long, text string")
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted(r.kept for r in got) == [False] * 6 + [True]
    assert {(r.keep_id, r.group_size) for r in got} == {(5, 7)}


def test_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()]
    sha = {i: hashlib.sha256(normal(t).encode()).hexdigest() for i, t in rows}
    want = sorted((*r, sha[r[0]]) for r in plain(rows))
    assert sorted(tuple(r) for r in exact_dedup.exact_duplicate_documents(spark, small_dir).collect()) == want
