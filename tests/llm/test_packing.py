"""Packed sequences give every document's tokens back, without padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from cellwise.llm import packing

ODD = [
    (1, None), (2, ""), (3, "Hello  world,\n\n it's 3 o'clock   "), (4, "word " * 9000), (None, "no id"), (3, "again"), (3, "again"),
    (5, "<|endoftext|> is text"), (6, "tab\tand wide　space \x1c\x1d odd\x85  x"), (7, "日本語 テスト é́ 😀😀"), (8, " " * 3000),
]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_tokenizer()


@pytest.fixture(scope="module")
def whole(tokenizer):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer)
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


def test_words_encode_like_whole_texts(tokenizer, whole):
    known = packing.WordIds(open(tokenizer, encoding="utf-8").read())
    rng = random.Random(3)
    signs = ["a", "The", "'s", "'", "12", "½", "²", "é", "_", "-", ".", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x1f", "\x85", " ", " ", "​", "﻿", "😀", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(4000)] + [t or "" for _, t in ODD]
    for k in range(0, len(texts), 50):
        for t, ids in zip(texts[k:], packing.encode(known, texts[k : k + 50])):
            assert ids.tolist() == whole(t), repr(t)


def test_capacities_hold_every_token():
    for n in (0, 1, 1023, 1024, 1025, 5000):
        room = packing.capacities(n)
        assert sum(room) == n and all(r & (r - 1) == 0 and r <= 1024 for r in room)


def test_sequences_cost_about_the_same():
    rng = random.Random(1)
    lengths = [rng.randrange(1, 900) for _ in range(3000)]
    cost = defaultdict(float)
    for _, _, n, s, _ in packing.balance(lengths):
        cost[s] += n + n * n / packing.QUADRATIC_AT
    full = sorted(cost.values())[10:]
    assert full[-1] < 1.2 * full[0]


def test_round_trip(spark, tokenizer, whole):
    docs = spark.createDataFrame([(*r, "x") for r in ODD], "doc_id long, text string, ids string").coalesce(1)
    rows = packing.pack(docs, tokenizer).collect()
    sequences = defaultdict(list)
    pieces = defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0
    for i, text in ODD:
        want = whole(text) + [0]
        if i != 3:
            assert [x for _, ids, _ in sorted(pieces[i]) for x in ids] == want
            assert {n for _, _, n in pieces[i]} == {len(want)}
    assert sum(r.length for r in rows) == sum(len(whole(t)) + 1 for _, t in ODD)
    assert packing.pack(docs.limit(0), tokenizer).collect() == []


def test_packed_documents(spark, tokenizer, whole, small_dir):
    """Every piece's checksum is that of the document's ids at its place."""
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    ids = {i: np.array([*whole(t), 0], "<u4") for i, t in texts.items()}
    rows = packing.packed_documents(spark, small_dir).collect()
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    covered = defaultdict(int)
    for r in rows:
        covered[r.doc_id] += r.length
    assert covered == {i: len(x) for i, x in ids.items()}
