"""Removed bytes against a search of every passage."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from cellwise.llm import repeated_passages


def plain(rows: list[tuple], size: int = 400) -> list[tuple]:
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(hash(t[i : i + size]) for t in texts for i in range(len(t) - size + 1))
    out = []
    for (name, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if seen[hash(t[i : i + size])] > 1:
                gone[i : i + size] = b"\1" * size
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((name, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def _digest(df) -> list[tuple]:
    return sorted(
        ((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in df.collect()),
        key=str,
    )


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randrange(2, 9))) for _ in range(n))


def test_odd_rows(spark):
    rng = random.Random(4)
    passage, other = _words(rng, 200), _words(rng, 90)
    exactly = "".join(rng.choices("xyz", k=400))
    rows = [
        (1, None), (2, ""), (3, "short"), (4, _words(rng, 300)),
        (5, _words(rng, 50) + passage + _words(rng, 40)), (6, passage), (7, _words(rng, 70) + passage[30:-25]),
        (8, passage[:300] + "!" + passage[300:]), (9, "a" * 1500), (10, "ab" * 450), (11, "a" * 400), (12, "b" * 400),
        (13, exactly + "1"), (14, "2" + exactly), (15, exactly[:-1] + "3" + exactly[1:]), (None, "no id" + other), (None, other + other),
        (16, "same row " * 60), (16, "same row " * 60), (17, "same row " * 40), (18, _words(rng, 9000) + passage[100:900] + _words(rng, 30)),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, body string")
    assert _digest(repeated_passages.without_repeats(docs)) == plain(rows)
    assert repeated_passages.without_repeats(docs.limit(0)).collect() == []


def test_short_passages_of_edited_copies(spark):
    rng = random.Random(5)
    source = _words(rng, 120)
    rows = []
    for i in range(60):
        text = list(source[rng.randrange(200) : rng.randrange(400, 700)])
        for _ in range(rng.randrange(6)):
            text[rng.randrange(len(text))] = "#"
        rows.append((i, _words(rng, 5) + "".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _digest(repeated_passages.without_repeats(docs, min_bytes=40)) == plain(rows, 40)


def test_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()]
    found = repeated_passages.documents_without_repeats(spark, small_dir).collect()
    got = sorted((tuple(r)[:5] for r in found), key=str)
    assert got == plain(rows) and any(r[2] for r in got)
    texts = dict(rows)
    assert all(r.kept_text == (texts[r.doc_id] or "") for r in found if not r.n_removed)
    assert all("\ufffd" in r.kept_text or len(r.kept_text.encode()) == r.n_bytes - r.n_removed for r in found)


def test_many_copies_of_a_text_have_its_runs_once(spark):
    text = _words(random.Random(6), 2000)
    docs = spark.createDataFrame([(i, text) for i in range(1500)], "doc_id long, text string")
    got = repeated_passages.without_repeats(docs)
    assert [tuple(r) for r in got.selectExpr("length(kept) AS n", "size(spans) AS spans").groupBy("n", "spans").count().collect()] == [(0, 1, 1500)]
