"""Fingerprints against a plain restatement, and groups against all pairs."""

from __future__ import annotations

import numpy as np
import xxhash

from cellwise.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(fps: list[int], max_bits: int = 4) -> list[int]:
    group = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if bin(fps[i] ^ fps[j]).count("1") <= max_bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


TEXTS = ["", None, " \t\n", "one", "One TWO three", "a b c d", "a b c d e", "É é x y\x0bz w", "x " * 3000,
         "the quick brown fox jumps over the lazy dog near the river bank"]


def test_fingerprints_match_the_definition():
    for t in TEXTS:
        assert simhash.fingerprint(t) == plain_fingerprint(t), t


def _scattered(rng, centres: int, copies: int, flips: int) -> list[int]:
    out = []
    for c in rng.integers(0, 2**63, centres, dtype=np.uint64).tolist():
        for _ in range(copies):
            x = c
            for bit in rng.integers(0, 64, rng.integers(0, flips + 1)).tolist():
                x ^= 1 << bit
            out.append(x)
    return out


def test_node_search_matches_all_pairs():
    rng = np.random.default_rng(5)
    for centres, copies, flips in ((3, 120, 3), (40, 8, 5), (1, 300, 6)):
        fps = np.unique(np.array(_scattered(rng, centres, copies, flips), np.uint64))
        rank = fps.copy()
        for s in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(s)
        fps = fps[np.argsort(rank)]
        assert simhash.node_labels(fps).tolist() == plain_groups(fps.tolist())


def test_links_connect_every_group(spark):
    rng = np.random.default_rng(6)
    fps = sorted(set(_scattered(rng, 30, 12, 4)))
    rows = [(i, x - (1 << 64) if x >> 63 else x) for i, x in enumerate(fps)]
    marked = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    want = plain_groups(fps)
    got = simhash.group_fingerprints(marked)
    assert sorted((r.fp, r.component_id) for r in got.collect()) == sorted((x, want[i]) for i, x in rows)
    # Nodes split down to a few rows find the same links.
    links = simhash.fingerprint_links(marked.select(marked.fingerprint.alias("fp")), node_rows=3)
    at = {x: i for i, x in rows}
    pairs = np.array([(at[r.u], at[r.v]) for r in links.collect()]).reshape(-1, 2)
    assert simhash.join_labels(np.arange(len(fps)), pairs[:, 0], pairs[:, 1]).tolist() == want


def test_documents(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "one"), (None, "one"), (None, "lonely words here")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, fingerprint string, component_id int")
    got = [(r.doc_id, r.fingerprint & (2**64 - 1), r.component_id) for r in simhash.near_duplicates(docs).collect()]
    fps = [plain_fingerprint(t) for _, t in rows]
    group = plain_groups(fps)
    want = []
    for (i, _), fp, g in zip(rows, fps, group):
        ids = [r[0] for r, h in zip(rows, group) if h == g and r[0] is not None]
        want.append((i, fp, min(ids, default=None)))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
