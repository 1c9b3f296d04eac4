"""Near-duplicate vectors through an inverted multi-index.

Each half of the vectors has a codebook of its own, and the product of the two
is a grid of cells. Every vector lies in the cell of its nearest codewords and
visits further cells by growing distance, the sum of its distances to the two
codewords. How many cells to visit is measured, not guessed: a set of query
vectors is compared with all vectors, and the visits go on until they would have
found the wanted share of each query's links, and of made-up near copies of the
queries, since links can be too rare for the queries to have any. Each visited cell's vectors are then
compared exactly. The codebooks grow with the table, so cells keep their size and each vector meets about as many
others in a large table as in a small one.

Cells are worked on in blocks of bounded size, so a cell that holds a large
share of all vectors becomes many tasks. A block returns counts and one
link per vector, never its pairs. Identical vectors are compared once. Each length
of vectors has cells of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.graph import join_labels
from cellwise.operators.components import connected_components
from cellwise.operators.sizing import written
from cellwise.sources.tables import read_table

MIN_COSINE = 0.9
TARGET_RECALL = 0.97
# Vectors that the codebooks are fitted on, and vectors per cell that the number of codewords aims at.
SAMPLE_ROWS = 20_000
CELL_ROWS = 256
# Distances held at once.
HELD = 4_000_000
# Vectors compared with all others to measure how many cells must be visited, and near copies made of each.
QUERY_ROWS = 1_000
NEAR_COPIES = 8
# Vectors of one cell compared at once, on either side.
BLOCK_ROWS = 2_048


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    x = np.asarray(x, np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distances(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(axis=1)[:, None] - 2 * x @ words.T + (words * words).sum(axis=1), 0)


def _nearest(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    step = max(HELD // len(words), 1)
    return np.concatenate([_distances(x[k : k + step], words).argmin(axis=1) for k in range(0, max(len(x), 1), step)])


def codewords(count: int) -> int:
    """Codewords per half for a table of ``count`` vectors."""
    return math.ceil(math.sqrt(count / CELL_ROWS))


def codebook(x: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Codewords by k-means, started from rows spread evenly over the sample."""
    words = np.unique(x[np.linspace(0, len(x) - 1, min(size, len(x))).astype(int)], axis=0)
    for _ in range(rounds):
        nearest = _nearest(x, words)
        count = np.bincount(nearest, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, x)
        words = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], words)
    return words


class MultiIndex:
    """Cells of the product of two codebooks."""

    def __init__(self, x: np.ndarray, size: int = 32):
        self.half = x.shape[1] // 2
        self.first, self.second = codebook(x[:, : self.half], size), codebook(x[:, self.half :], size)
        self.cells = len(self.first) * len(self.second)

    def home_cells(self, x: np.ndarray) -> np.ndarray:
        """The nearest cell of each row."""
        return _nearest(x[:, : self.half], self.first) * len(self.second) + _nearest(x[:, self.half :], self.second)

    def nearest_cells(self, x: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each row, nearest first.

        The cell of the i-th nearest first and the j-th nearest second codeword
        comes after all cells that are no farther in both, (i+1)(j+1) with itself, so only pairs with
        a product of at most ``visits`` can be reached.
        """
        reach = np.minimum(visits // np.arange(1, min(visits, len(self.first)) + 1), len(self.second))
        i = np.repeat(np.arange(len(reach)), reach)
        j = np.arange(len(i)) - np.repeat(reach.cumsum() - reach, reach)
        step = max(HELD // max(len(i), len(self.first), len(self.second)), 1)
        return np.concatenate([self._nearest_of(x[k : k + step], i, j, visits) for k in range(0, max(len(x), 1), step)])

    def _nearest_of(self, x: np.ndarray, i: np.ndarray, j: np.ndarray, visits: int) -> np.ndarray:
        a, b = _distances(x[:, : self.half], self.first), _distances(x[:, self.half :], self.second)
        by_a, by_b = a.argsort(axis=1, kind="stable"), b.argsort(axis=1, kind="stable")
        far = np.take_along_axis(a, by_a, 1)[:, i] + np.take_along_axis(b, by_b, 1)[:, j]
        order = far.argsort(axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(by_a[:, i] * len(self.second) + by_b[:, j], order, 1)

    def visits_to(self, x: np.ndarray, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many cells each of the ``rows`` of ``x`` visits until it comes to the cell given for it."""
        a, b = _distances(x[:, : self.half], self.first), _distances(x[:, self.half :], self.second)
        i, j = np.divmod(cells, len(self.second))
        far = a[rows, i] + b[rows, j] - 1e-12  # less a rounding error, so a cell is not nearer than itself
        a.sort(axis=1)
        b.sort(axis=1)
        return np.array([np.searchsorted(b[r], f - a[r]).sum() + 1 for r, f in zip(rows, far)], np.int64)

    def steps(self) -> np.ndarray:
        """Numbers of visits that are told apart when they are counted: all small ones, then each a tenth above the last."""
        grown = np.ceil(1.1 ** np.arange(math.log(self.cells, 1.1) + 1)).astype(np.int64)
        return np.unique(np.minimum(grown, self.cells))


def _visits(found: np.ndarray, weights: np.ndarray, recall: float, steps: np.ndarray) -> int:
    """Visits after which the weighted mean share of what each query finds reaches ``recall``; ``found`` is by query and step."""
    shares = found / found.sum(axis=1, keepdims=True)
    return int(steps[min(np.searchsorted((weights @ shares).cumsum(), recall * weights.sum()), len(steps) - 1)])


def _near_copies(x: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """A vector at the given cosine to each row: every other seed moves in any direction, the rest as the rows differ."""
    rng = np.random.default_rng(seed)
    side = rng.normal(size=x.shape) if seed % 2 else rng.normal(size=(len(x), len(x))) @ (x - x.mean(axis=0))
    side -= (side * x).sum(axis=1, keepdims=True) * x
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-9)
    return unit(cosine * x + np.sqrt(max(1 - cosine**2, 0)) * side)


def visits_for_near_copies(index: MultiIndex, queries: np.ndarray, weights: np.ndarray, min_cosine: float, recall: float) -> int:
    """Cells to visit so that the queries and vectors at the least cosine to them would find each other."""
    rows, home, steps = np.arange(len(queries)), index.home_cells(queries), index.steps()
    found = np.zeros((2, len(queries), len(steps)))
    for seed in range(NEAR_COPIES):
        near = _near_copies(queries, min_cosine, seed)
        there, back = index.visits_to(queries, rows, index.home_cells(near)), index.visits_to(near, rows, home)
        found[seed % 2, rows, np.searchsorted(steps, np.minimum(there, back))] += 1  # one of the two visits is enough
    return max(_visits(f, weights, recall, steps) for f in found)


def visits_for_recall(vectors: DataFrame, index: MultiIndex, queries: np.ndarray, min_cosine: float, recall: float) -> int:
    """Cells a vector must visit so that the queries would find ``recall`` of their links to all vectors.

    The share is reached whether each link, each query or each group of near copies counts the same, so
    one large group does not hide what isolated pairs need. Links that no query has are stood for by near copies.
    """
    steps = index.steps()
    shared = vectors.sparkSession.sparkContext.broadcast((index, queries))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, queries = shared.value
        found = np.zeros(len(queries) * len(steps), np.int64)
        for b in batches:
            x = unit(np.stack(b["embedding"].to_list())) if len(b) else queries[:0]
            for k in range(0, len(x), BLOCK_ROWS):
                part = x[k : k + BLOCK_ROWS]
                q, i = np.nonzero(queries @ part.T >= min_cosine)
                at, n = np.unique(q * index.cells + index.home_cells(part)[i], return_counts=True)
                q, cells = np.divmod(at, index.cells)
                linked, row = np.unique(q, return_inverse=True)
                np.add.at(found, q * len(steps) + np.searchsorted(steps, index.visits_to(queries[linked], row, cells)), n)
        at = np.flatnonzero(found)
        yield pd.DataFrame({"at": at, "n": found[at]})

    counts = vectors.select("embedding").mapInPandas(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(len(queries) * len(steps), np.int64)
    found[counts["at"]] = counts["n"]
    found = found.reshape(len(queries), len(steps))
    found[:, 0] -= 1  # each query finds itself in its own cell
    links = found.sum(axis=1)
    visits = visits_for_near_copies(index, queries, 1 / (links + 1), min_cosine, recall)
    found, links = found[links > 0], links[links > 0]
    if not len(found):
        return visits
    return max(visits, *(_visits(found, weights, recall, steps) for weights in (links, np.ones(len(links)), 1 / (links + 1))))


def _compare(min_cosine: float):
    def block(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the visitors and the members of one block of a cell."""
        v, m = rows[rows["visitor"]], rows[~rows["visitor"]]
        out = pd.DataFrame({"id": np.zeros(0, np.int64), "links": np.zeros(0, np.int64), "root": np.zeros(0, np.int64)})
        if not len(v) or not len(m):
            return out
        v_id, m_id, cell = v["id"].to_numpy(), m["id"].to_numpy(), rows["cell"].iloc[0]
        cosine = unit(np.stack(v["embedding"].to_list())) @ unit(np.stack(m["embedding"].to_list())).T
        a, b = np.nonzero((cosine >= min_cosine) & (v_id[:, None] != m_id))
        if not len(a):
            return out
        v_links = np.bincount(a, m["copies"].to_numpy()[b], len(v))
        # A visitor from another cell is a link of the member too, unless the member visits that cell and counts it there.
        visited = np.stack(m["cells"].to_list())
        home = v["cells"].str[0].to_numpy()
        away = home[a] != cell
        ours, theirs = a[away], b[away]
        unseen = ~(visited[theirs] == home[ours][:, None]).any(axis=1)
        m_links = np.bincount(theirs[unseen], v["copies"].to_numpy()[ours[unseen]], len(m))
        ids, at = np.unique(np.concatenate([v_id, m_id]), return_inverse=True)
        labels = join_labels(np.arange(len(ids)), at[: len(v)][a], at[len(v) :][b])
        links = np.bincount(at, np.concatenate([v_links, m_links]), len(ids)).astype(np.int64)
        some = (links > 0) | (labels != np.arange(len(ids)))
        return pd.DataFrame({"id": ids[some], "links": links[some], "root": ids[labels[some]]})

    return block


def _fitted(vectors: DataFrame, count: int, min_cosine: float, recall: float) -> tuple[MultiIndex, int]:
    """The index of ``count`` vectors of one length, and how many of its cells each must visit."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"]
    sample = unit(np.stack(sample.to_list()))
    index = MultiIndex(sample, codewords(count))
    return index, 1 if index.cells == 1 else visits_for_recall(vectors, index, sample[:QUERY_ROWS], min_cosine, recall)


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = TARGET_RECALL) -> DataFrame:
    """``(id, links, root)``: partial counts of links and links that connect the groups.

    ``vectors`` has ``id``, ``copies`` and distinct, finite, non-zero ``embedding`` arrays. Those of different lengths never link.
    """
    grids, cells = {}, 0  # by length: the first cell, the index and the visits
    for n, count in sorted(map(tuple, vectors.groupBy(F.size("embedding")).count().collect())):
        index, visits = _fitted(vectors.where(F.size("embedding") == n), count, min_cosine, recall)
        grids[n] = cells, index, visits
        cells += index.cells
    shared = vectors.sparkSession.sparkContext.broadcast(grids)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for n, part in b.groupby(b["embedding"].str.len()):
                first, index, visits = shared.value[n]
                near = index.nearest_cells(unit(np.stack(part["embedding"].to_list())), visits)
                yield part.assign(cells=list(first + near))

    placed = written(vectors.mapInPandas(visit, "id bigint, copies bigint, embedding array<double>, cells array<int>"))
    visitors = placed.select("*", F.explode("cells").alias("cell"))
    members = placed.withColumn("cell", F.col("cells")[0])
    blocks = lambda n: F.greatest(F.ceil(n / BLOCK_ROWS), F.lit(1)).cast("int")
    sizes = visitors.groupBy("cell").agg(
        blocks(F.count("*")).alias("visitor_blocks"), blocks(F.count_if(F.col("cells")[0] == F.col("cell"))).alias("member_blocks")
    )  # one row per cell of the grid
    own = lambda n: F.pmod(F.hash("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = (
        visitors.join(sizes, "cell")
        .select("*", own("visitor_blocks").alias("vb"), each("member_blocks").alias("mb"), F.lit(True).alias("visitor"))
        .unionByName(
            members.join(sizes, "cell")
            .select("*", own("member_blocks").alias("mb"), each("visitor_blocks").alias("vb"), F.lit(False).alias("visitor"))
        )
        .select("cell", "vb", "mb", "visitor", "id", "copies", "embedding", "cells")
    )
    return sides.groupBy("cell", "vb", "mb").applyInPandas(_compare(min_cosine), "id bigint, links bigint, root bigint")


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing, and vectors link only with those of their length. Repeated
    rows are linked with each other. A null id is never the smallest of a group.
    """
    finite = "forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    rows = written(
        vectors.select(
            F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("vec_id"),
            F.col(embedding).cast("array<double>").alias("embedding"),
        ).withColumn("embedding", F.when(F.expr(finite), F.col("embedding")))
    )
    distinct = written(
        rows.where("embedding is not null").groupBy("embedding")
        .agg(F.min("row").alias("id"), F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    )
    found = written(vector_links(distinct.select("id", "copies", "embedding")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    comps = connected_components(found.select(F.col("id").alias("u"), F.col("root").alias("v")))
    grouped = (
        distinct.join(counts, "id", "left").join(comps.withColumnRenamed("node", "id"), "id", "left")
        .select("embedding", "least", F.coalesce("component", "id").alias("root"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(smallest, "root").select("embedding", "n_links", "component_id", F.lit(True).alias("usable"))
    return rows.join(named, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector of the folder."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
