"""Linked vectors against all pairs."""

from __future__ import annotations

import math
import os

import numpy as np

from cellwise.llm import embedding_dedup


def plain(rows: list[tuple]) -> dict[int, tuple]:
    """By position: links and smallest id of the group, from all pairs."""
    good = [n for n, (_, v) in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    group, links = list(range(len(rows))), [0] * len(rows)
    if good:
        x = np.array([rows[n][1] for n in good], float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(x @ x.T >= 0.9)):
            a, b = good[a], good[b]
            if a != b:
                links[a] += 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                if old != new:
                    group = [new if g == old else g for g in group]
    ids = lambda g: [rows[n][0] for n in range(len(rows)) if group[n] == g and rows[n][0] is not None]
    return {n: (rows[n][0], links[n], min(ids(group[n]), default=None)) for n in range(len(rows))}


def test_odd_rows(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 8))
    rows = [(i, (base[i % 40] + rng.normal(size=8) * 0.15).tolist()) for i in range(160)]
    rows += [(200, None), (201, []), (202, [0.0] * 8), (203, [math.nan] * 8), (204, [1.0, None] + [0.0] * 6), (205, [math.inf] + [1.0] * 7)]
    rows += [(206, rows[0][1])] * 3 + [(None, rows[1][1]), (None, [9.0] + [0.0] * 7), (207, [x * 1e-30 for x in rows[2][1]])]
    vectors = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, id int")
    got = [(r.vec_id, r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(vectors).collect()]
    assert sorted(got, key=str) == sorted(plain(rows).values(), key=str)
    assert embedding_dedup.near_duplicates(vectors.limit(0)).collect() == []


def test_cells_come_by_distance():
    x = embedding_dedup.unit(np.random.default_rng(3).normal(size=(500, 6)))
    index = embedding_dedup.MultiIndex(x, 7)
    full = (embedding_dedup._distances(x[:, :3], index.first)[:, :, None] + embedding_dedup._distances(x[:, 3:], index.second)[:, None, :]).reshape(500, -1)
    for visits in (1, 5, 20):
        cells = index.nearest_cells(x, visits)
        assert np.allclose(np.take_along_axis(full, cells, 1), np.sort(full, axis=1)[:, :visits])


def test_recall_on_stored_vectors(spark, small_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(small_dir, "embeddings.parquet")).collect()]
    want = {i: (n, c) for i, n, c in plain(rows).values()}
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(spark, small_dir).collect()}
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.9 * sum(n for n, _ in want.values())


def _near(x: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """A vector at the given cosine to each row."""
    side = rng.normal(size=x.shape)
    side = embedding_dedup.unit(side - (side * x).sum(axis=1, keepdims=True) * x)
    return cosine * x + math.sqrt(1 - cosine**2) * side


def _found(index: embedding_dedup.MultiIndex, x: np.ndarray, y: np.ndarray, visits: int) -> float:
    """Share of the pairs of which one vector visits the cell of the other."""
    a, b = index.nearest_cells(x, visits), index.nearest_cells(y, visits)
    return float(np.mean((a == b[:, :1]).any(axis=1) | (b == a[:, :1]).any(axis=1)))


def test_isolated_pairs_beside_a_large_group(spark):
    rng = np.random.default_rng(4)
    one = embedding_dedup.unit(rng.normal(size=(600, 64)))
    other = _near(one, 0.93, rng)
    index = embedding_dedup.MultiIndex(one)
    group = embedding_dedup.unit(np.concatenate([index.first[0], index.second[0]]) + rng.normal(size=(3000, 64)) * 1e-4)
    vectors = spark.createDataFrame([(x.tolist(),) for x in np.vstack([one, other, group])], "embedding array<double>")
    visits = embedding_dedup.visits_for_recall(vectors, index, np.vstack([one[:300], group[:700]]), 0.9, 0.995)
    assert _found(index, one, other, visits) > 0.97


def test_rare_links_are_found_too(spark):
    rng = np.random.default_rng(5)
    x = embedding_dedup.unit(rng.normal(size=(3000, 64)))
    index = embedding_dedup.MultiIndex(x)
    vectors = spark.createDataFrame([(v.tolist(),) for v in x], "embedding array<double>")  # no two are near
    visits = embedding_dedup.visits_for_recall(vectors, index, x[:1000], 0.9, 0.995)
    assert _found(index, x, _near(x, 0.91, rng), visits) > 0.98


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(6)
    usual = rng.normal(size=(2100, 16))
    rows = [x.tolist() for x in usual] + [[1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [2.0, 4.0, 6.1], [-1.0, 0.0, 0.0], [5.0], [7.0], [-7.0], usual[0].tolist()]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicates(vectors).collect()}
    assert [got[i] for i in range(2100, 2107)] == [
        (2, 2100, True), (2, 2100, False), (2, 2100, False), (0, 2103, True), (1, 2104, True), (1, 2104, False), (0, 2106, True),
    ]
    assert got[0][0] >= 1 and got[2107] == (got[0][0], 0, False)


def test_whole_result_above_one_block(spark):
    """Made-up vectors: isolated pairs, small groups and one large group, against all pairs."""
    rng = np.random.default_rng(7)
    one = embedding_dedup.unit(rng.normal(size=(2000, 32)))
    few = one[:200]
    hot = embedding_dedup.unit(one[0] + rng.normal(size=(1500, 32)) * 0.02)
    x = np.vstack([one, _near(one[:1000], 0.92, rng), _near(few, 0.95, rng), _near(few, 0.97, rng), hot])
    vectors = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(vectors).collect()}
    links = (x @ x.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[n].n_links for n in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    alone = (links > 0) & (links < 10)
    assert found[alone].sum() >= 0.93 * links[alone].sum()
    assert all(got[n].component_id == 0 for n in range(3400, 4900))


def test_cells_keep_their_size():
    for count in (1, 250, 10_000, 1_000_000, 10**10):
        assert count / embedding_dedup.codewords(count) ** 2 <= embedding_dedup.CELL_ROWS
    assert embedding_dedup.codewords(4 * 10**8) == 2 * embedding_dedup.codewords(10**8)


def test_visits_to_a_cell():
    x = embedding_dedup.unit(np.random.default_rng(8).normal(size=(300, 6)))
    index = embedding_dedup.MultiIndex(x, 9)
    order = index.nearest_cells(x, index.cells)
    assert (index.home_cells(x) == order[:, 0]).all()
    for n in (0, 3, 30):
        assert (index.visits_to(x, np.arange(300), order[:, n]) == n + 1).all()
