"""Token files: exact round trips, reading from the middle, and odd rows."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwise.llm.token_files import TokenFile, compress, default_tokenizer, read_token_files, stored_documents, write_token_files


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer())


def joined(docs):
    return np.concatenate(docs).astype(np.uint32), np.cumsum([len(d) for d in docs])


@settings(deadline=None, max_examples=60)
@given(st.lists(st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=80), min_size=1, max_size=12), st.integers(1, 40))
def test_round_trip(docs, copies):
    docs = [np.array(d * copies) for d in docs]
    file = TokenFile(compress(*joined(docs)))
    ids, ends = file.all_ids()
    assert ids.tolist() == np.concatenate(docs).tolist() and ends.tolist() == joined(docs)[1].tolist()
    for k, d in enumerate(docs):
        n = len(d)
        for start, stop in ((0, None), (n // 3, n // 2), (n - 1, n), (n, n + 5), (-2, None)):
            assert file.ids(k, start, stop).tolist() == d[start:stop].tolist()


def test_repeats_shrink():
    rng = np.random.default_rng(3)
    passage = rng.integers(0, 49_000, 500)
    docs = [passage] * 400
    assert len(compress(*joined(docs))) < 0.05 * 2 * 500 * 400


def test_other_files_are_refused():
    with pytest.raises(ValueError):
        TokenFile(bytes(64))


ODD = [
    None, "", " \n ", "Don't  STOP, 12 cafés", "a<|endoftext|>b <|ENDOFTEXT|>", "x\x1cy\x85z\xa0w  ́e", "ΟΔΟΣ ΣΑΣ", "word " * 30_000, "same", "same", " 9½ \U0001f600‍",
]


def test_ids_are_those_of_the_tokenizer(spark, tokenizer):
    rows = [(i * 7 % 11, t, "x", "y") for i, t in enumerate(ODD)] + [(None, "last but first", "x", "y"), (3, "twice", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, start string, ids string").repartition(3)
    files = write_token_files(docs, default_tokenizer(), file_text=16)
    assert files.count() > 5
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    want, start = [], 0
    for doc, text, *_ in order:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        want.append((doc, start, len(ids) // 4, ids))
        start += len(ids) // 4
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in read_token_files(files).orderBy("start").collect()] == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(empty, default_tokenizer())).count() == 0


def test_stored_documents(spark, small_dir, tokenizer):
    got = stored_documents(spark, small_dir).collect()
    docs = sorted(spark.read.parquet(f"{small_dir}/documents.parquet").collect(), key=lambda r: r.doc_id)
    want, start = [], 0
    for r in docs:
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in got) == want
