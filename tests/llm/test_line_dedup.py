"""Common lines against a plain restatement."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from cellwise.llm import line_dedup

WHITE = " \t\n\x0b\x0c\r"


def plain(rows: list[tuple], min_chars: int = 20, min_docs: int = 3) -> list[tuple]:
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))

    holders: dict[str, set] = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [
            x for x in lines
            if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
            or i == max((h for h in holders[key(x)] if h is not None), default=None)
        ]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


SHARED = "This line is on very many pages."
ODD = [
    (1, f"{SHARED}\nfirst text of its own\n{SHARED.upper()}\n"),
    (2, f"\t {SHARED} \r\nsecond text"),
    (3, f"{SHARED}\n{SHARED}\nthird"),
    (4, None), (5, ""), (6, "\n\n"), (None, SHARED), (None, SHARED + "\nno id"),
    (7, "ÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉ"), (8, "éééééééééééééééééééé"), (9, "nineteen characters\nnineteen characters"),
    (2, f"\t {SHARED} \r\nsecond text"), (2, f"another row two\n{SHARED}"),
    (10, "\n".join(["filler"] * 300 + [SHARED] * 200 + ["last"])), (11, "short but  not stripped at all "),
    (0, "ab😀cdefghijklmnopqrst"), (12, "ab😀cdefghijklmnopqrst"), (13, "AB😀CDEFGHIJKLMNOPQRST"),
]


def _got(df) -> list[tuple]:
    n = F.size(line_dedup.lines_of(F.col("text")))
    text = F.array_join("kept_lines", "\n")
    rows = line_dedup.with_kept_lines(df).select("doc_id", n, n - F.size("kept_lines"), F.sha2(text.cast("binary"), 256))
    return sorted((tuple(r) for r in rows.collect()), key=str)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(*r, 1) for r in ODD], "doc_id long, text string, keep int")
    assert _got(docs) == plain(ODD)
    assert _got(docs.limit(0)) == []


def test_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()]
    got = sorted((tuple(r) for r in line_dedup.documents_without_common_lines(spark, small_dir).collect()), key=str)
    assert got == plain(rows) and any(r[2] for r in got)
