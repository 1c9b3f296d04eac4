"""The stages on small made-up documents with odd rows, and their chain."""

from __future__ import annotations

import os
import shutil
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mix int, kept_lines string, _host int, simhash long"
SHARED = "This very line is shared by many pages."


@pytest.fixture(scope="module")
def docs(spark):
    prose = [" ".join(f"word{(i * 7 + k * k) % 97}x{k % 13}" for k in range(80)) for i in range(6)]
    rows = [(i, f"{p}\n{SHARED}", "en") for i, p in enumerate(prose)]
    rows += [(10, rows[0][1], "en"), (10, rows[0][1], "en"), (None, rows[1][1], None), (None, None, None), (11, None, "de"), (12, "", "de")]
    rows += [(13, "long " * 40_000, "en")]
    return spark.createDataFrame([(i, t, l, "s", len(t or ""), 1, "k", 2, 3) for i, t, l in rows], SCHEMA)


def test_every_stage_takes_odd_rows_and_keeps_columns(spark, docs, small_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    for name, stage in corpus_pipeline.STAGES:
        for given in (docs, docs.limit(0)):
            got = stage(spark, given, small_dir)
            rows = got.collect()
            if name != "pack":
                assert got.dtypes == docs.dtypes, name
            assert given is docs or rows == [], name


def test_common_lines_go_everywhere_but_in_the_last_document(spark, docs, small_dir):
    got = corpus_pipeline.drop_common_lines(spark, docs, small_dir).collect()
    assert len(got) == docs.count()
    assert {r.doc_id for r in got if SHARED in (r.text or "")} == {10}
    assert all(r.n_chars == len(r.text or "") for r in got if r.text is not None)
    assert sum(r.text is None for r in got) == 2


def test_one_document_of_each_group_stays(spark, docs, small_dir):
    got = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir).collect()
    # Rows 0 and 10 (twice) are copies, so are 1 and a row without an id; the empty texts are one group.
    assert sorted(r.doc_id for r in got) == [0, 1, 2, 3, 4, 5, 11, 13]


def test_whole_pipeline(spark, small_dir, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    for name in ("documents", "labels"):
        shutil.copy(f"{small_dir}/{name}.parquet", scratch_dir)
    got = corpus_pipeline.run(spark, scratch_dir)
    pieces = got.collect()
    whole = {}
    for r in pieces:
        whole.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.length))
    for (_, tokens), parts in whole.items():
        assert sum(n for _, n in parts) == tokens
    assert 100 < len(whole) < 200
