"""Scoring documents for quality with gradient-boosted trees over text statistics.

Statistics are counted where the texts are read. The trees are grown on the
histograms of a bounded sample of labelled documents, and kept as flat arrays:
a batch of documents walks down all trees at once by indexing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.sources.tables import read_table

# Labelled documents that the trees are grown on, at most.
TRAIN_ROWS = 20_000
# Documents that score lower are rejected.
KEEP_SCORE = 0.7

TREES = 120
DEPTH = 4
BINS = 64
RATE = 0.1
SMOOTH = 2.0
MIN_ROWS = 10

MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_MARK_BYTES = np.frombuffer(MARKS.encode(), np.uint8)
N_STATISTICS = len(MARKS) + 18


def statistics(text: str | None) -> np.ndarray:
    """Numbers that describe a text: its length, its characters, how words and lines repeat. All 0 for an empty one."""
    out = np.zeros(N_STATISTICS)
    raw = (text or "").encode("utf-8", "surrogatepass")
    if not raw:
        return out
    n = len(raw)
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), raw.split(b"\n")
    w, pairs = max(1, len(words)), max(1, len(words) - 1)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    upper, lower = count[65:91].sum(), count[97:123].sum()
    out[: len(MARKS)] = count[_MARK_BYTES] / w
    out[len(MARKS) :] = (
        np.log(n), np.log(w), np.log(len(lines)),
        upper / n, lower / n, upper / max(1, upper + lower), count[48:58].sum() / n, count[128:].sum() / n, count[_MARK_BYTES].sum() / n,
        sizes.mean(), sizes.std(), sizes.max(),
        len(set(words)) / w, len(set(zip(words, words[1:]))) / pairs, sum(map(eq, words, words[1:])) / pairs,
        w / len(lines), len(set(lines)) / len(lines), sum(len(x) < 30 for x in lines) / len(lines),
    )
    return out


@dataclass
class Trees:
    """Complete binary trees of one depth: node k has the children 2k+1 and 2k+2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray  # trees x inner nodes: a row goes right when its value is above
    value: np.ndarray  # trees x leaves

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        inner, each = self.feature.shape[1], np.arange(len(self.feature))
        at, rows = np.zeros((len(x), len(each)), np.int64), np.arange(len(x))[:, None]
        while len(each) and len(x) and at[0, 0] < inner:
            at = 2 * at + 1 + (x[rows, self.feature[each, at]] > self.limit[each, at])
        total = self.base + self.value[each, at - inner].sum(axis=1) if len(each) else np.full(len(x), self.base)
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boosted trees for 0/1 labels. Without rows of both labels, no tree and a smoothed constant."""
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    inner = 2**depth - 1
    feature, limit, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return Trees(base, feature[:0], limit[:0], value[:0])
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    bins = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    n_features = x.shape[1]
    cell = bins + np.arange(n_features) * BINS
    score = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)  # counted within its level
        for level in range(depth):
            width = 2**level
            where = (node[:, None] * n_features * BINS + cell).ravel()

            def histogram(weight: np.ndarray) -> np.ndarray:
                sums = np.bincount(where, np.repeat(weight, n_features), width * n_features * BINS)
                return sums.reshape(width, n_features, BINS).cumsum(axis=2)

            g, h, n = histogram(slope), histogram(bend), histogram(np.ones(len(y)))
            fit = lambda a, b: a * a / (b + SMOOTH)
            gain = fit(g, h) + fit(g[..., -1:] - g, h[..., -1:] - h) - fit(g[..., -1:], h[..., -1:])
            gain[(n < MIN_ROWS) | (n[..., -1:] - n < MIN_ROWS)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            f, b = best // BINS, best % BINS
            split = gain.reshape(width, -1).max(axis=1) > 1e-9
            for k in np.flatnonzero(split):
                feature[t, width - 1 + k], limit[t, width - 1 + k] = f[k], edges[f[k]][b[k]]
            right = split[node] & (bins[np.arange(len(y)), f[node]] > b[node])
            node = 2 * node + right
        top, under = np.bincount(node, slope, inner + 1), np.bincount(node, bend, inner + 1)
        value[t] = RATE * top / (under + SMOOTH)
        score += value[t][node]
    return Trees(base, feature, limit, value)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a quarter of all, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text", max_rows: int = TRAIN_ROWS) -> Trees:
    """Trees for ``label`` from documents that are not held out.

    At most ``max_rows`` labelled documents are used, chosen by a hash of their
    ids. Documents without a label or with both labels are left out.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min(label).alias("y"), F.max(label).alias("other"))
        .where("y = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select(F.col("doc_id").alias("id"), F.col("y").cast("double"))
    )

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"y": b["y"], "x": [statistics(t) for t in b["text"]]})

    given = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # The sample has a fixed bound, so it may go to every executor; the texts stay where they are.
    sample = given.join(F.broadcast(known), "id").select("y", "text").mapInPandas(describe, "y double, x array<double>").toArrow()
    y = sample["y"].to_numpy()
    x = np.concatenate([np.zeros(0), *(c.flatten().to_numpy() for c in sample["x"].chunks)]).reshape(-1, N_STATISTICS)
    order = np.lexsort((*x.T, y))  # the same trees whichever task answers first
    return grow(x[order], y[order])


def with_scores(docs: DataFrame, trees: Trees, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the score of ``text`` as a column ``into``; a null text is scored as an empty one."""
    model = docs.sparkSession.sparkContext.broadcast(trees)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.stack([statistics(t.as_py()) for t in b.column(text)]) if b.num_rows else np.zeros((0, N_STATISTICS))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(model.value.scores(x))], names=[*b.schema.names, into])

    return docs.mapInArrow(add, docs.withColumn(into, F.lit(0.0)).schema)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document of the folder."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_scores(docs, train(docs, read_table(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )
