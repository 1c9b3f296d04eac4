"""Hard negatives for contrastive training, through packed R-trees.

An anchor's positives are the vectors of its own label with the highest inner
products. Its hard negatives are vectors of other labels that score within a
window below a positive: close enough to be instructive, not so close that the
label must be wrong.

The vectors are sorted by their first coordinate into slabs of bounded size, and each task
packs a slab into a tree by sort-tile-recursion: sort by one coordinate, cut into
slices, sort each by the next. A box bounds every coordinate, and so the inner
product with any anchor. A search takes boxes by falling upper bound, skips those
outside the score windows and stops below the score of the last row it needs, so its
result is exact. Anchors visit every slab and stream past its tree; what they
find there is ranked over all slabs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwise.operators.sizing import written

POSITIVES = 5
NEGATIVES = 10
# A negative scores between these percentages of the positive's score.
LOW_PERCENT, HIGH_PERCENT = 30, 90
# Bytes of vectors in one slab, rows of a leaf, boxes under a node, coordinates that tiles are cut along.
SLAB_BYTES = 1 << 26
LEAF_ROWS = 256
FANOUT = 16
TILE_AXES = 4


def tiles(x: np.ndarray, leaf: int = LEAF_ROWS) -> list[np.ndarray]:
    """Rows of each leaf of a sort-tile-recursive packing, along the coordinates that vary most."""
    parts = [np.arange(len(x))]
    axes = np.argsort(-x.var(axis=0), kind="stable")[:TILE_AXES]
    for left, axis in zip(range(len(axes), 0, -1), axes):
        cut = []
        for p in parts:
            leaves = -(-len(p) // leaf)
            size = leaf * -(-leaves // max(1, round(leaves ** (1 / left)))) if left > 1 else leaf
            p = p[np.argsort(x[p, axis], kind="stable")]
            cut += [p[i : i + size] for i in range(0, len(p), size)]
        parts = cut
    return parts


class PackedTree:
    """An R-tree over the rows of a slab that have one length."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        leaves = tiles(x)
        order = np.concatenate(leaves)
        self.ids, self.x = ids[order], x[order]
        self.names, self.labels = np.unique(labels[order], return_inverse=True)
        self.starts = np.append(0, np.cumsum([len(p) for p in leaves]))
        boxes = np.minimum.reduceat(self.x, self.starts[:-1]), np.maximum.reduceat(self.x, self.starts[:-1])
        self.levels = [boxes]
        while len(boxes[0]) > FANOUT:
            at = np.arange(0, len(boxes[0]), FANOUT)
            boxes = np.minimum.reduceat(boxes[0], at), np.maximum.reduceat(boxes[1], at)
            self.levels.append(boxes)

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Least and greatest inner product of each anchor with anything in each box, by level."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ lo.T + down @ hi.T, up @ hi.T + down @ lo.T) for lo, hi in self.levels]

    def search(
        self, anchor: np.ndarray, own: int, label, same: bool, bounds: list, windows: list[tuple[float, float]], k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each score window, ids and scores of the first ``k`` other rows of the same label, or of other labels."""
        at = np.searchsorted(self.names, label)
        code = at if at < len(self.names) and self.names[at] == label else -1
        floors, tops = [w[0] for w in windows], [w[1] for w in windows]
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(windows)
        level = len(bounds) - 1
        queue = [(-u, level, j) for j, u in enumerate(bounds[level][1].tolist())]
        heapq.heapify(queue)
        while queue:
            most, level, j = heapq.heappop(queue)
            live = [w for w, floor in enumerate(floors) if floor <= -most and floor <= tops[w]]
            if not live:
                break
            least = bounds[level][0][j]
            live = [w for w in live if least <= tops[w]]
            if not live:
                continue
            if level:
                below = bounds[level - 1][1][j * FANOUT : (j + 1) * FANOUT].tolist()
                for i, u in enumerate(below):
                    heapq.heappush(queue, (-u, level - 1, j * FANOUT + i))
                continue
            rows = slice(self.starts[j], self.starts[j + 1])
            scores = self.x[rows] @ anchor
            fits = ((self.labels[rows] == code) == same) & (scores >= min(floors[w] for w in live))
            if not fits.any():
                continue
            fits &= self.ids[rows] != own
            ids, scores = self.ids[rows][fits], scores[fits]
            for w in live:
                inside = (scores >= floors[w]) & (scores <= tops[w])
                if inside.any():
                    i, s = np.append(found[w][0], ids[inside]), np.append(found[w][1], scores[inside])
                    first = np.lexsort((i, -s))[:k]
                    found[w] = i[first], s[first]
                    if len(first) == k:
                        floors[w] = float(s[first[-1]])
        return found


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _by_length(batch: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    sizes = pc.list_value_length(batch["vector"])
    for n in pc.unique(sizes).to_pylist():
        yield n, batch.filter(pc.equal(sizes, n)).combine_chunks()


def _searched(sides: DataFrame, same: bool, k: int, low: float, high: float) -> DataFrame:
    """What each anchor finds in each slab: ``(anchor_id, positive_id, positive_score, id, score)``.

    ``sides`` has the rows of a slab, then the anchors that search it.
    """

    def trees(held: list[pa.RecordBatch]) -> dict[int, PackedTree]:
        if not held:
            return {}
        return {
            n: PackedTree(t["id"].to_numpy(), t["label"].to_numpy(), _matrix(t["vector"].combine_chunks()))
            for n, t in _by_length(pa.Table.from_batches(held))
        }

    def asked(tree: PackedTree, anchors: pa.Table) -> Iterator[tuple]:
        x = _matrix(anchors["vector"].combine_chunks())
        bounds = tree.bounds(x)
        for i, (own, label, positives) in enumerate(zip(*(anchors[c].to_pylist() for c in ("id", "label", "positives")))):
            given = [(p["id"], p["score"]) for p in positives or []] or [(None, None)]
            windows = [(-np.inf, np.inf) if s is None else (low * s / 100, high * s / 100) for _, s in given]
            found = tree.search(x[i], own, label, same, [(a[i], b[i]) for a, b in bounds], windows, k)
            for (p, p_score), (ids, scores) in zip(given, found):
                yield from ((own, p, p_score, a, b) for a, b in zip(ids.tolist(), scores.tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slab, held, built = None, [], None
        names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
        for batch in batches:
            key = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy(zero_copy_only=False)
            cuts = [*np.flatnonzero(np.diff(key, prepend=-1)), len(key)]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                if key[a] // 2 != slab:
                    slab, held, built = key[a] // 2, [], None
                if key[a] % 2 == 0:
                    held.append(part)
                    continue
                built = trees(held) if built is None else built
                held = []
                for n, anchors in _by_length(pa.Table.from_batches([part])):
                    rows = list(asked(built[n], anchors)) if n in built else []
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return sides.mapInArrow(run, "anchor_id bigint, positive_id bigint, positive_score double, id bigint, score double")


def hard_negatives(
    vectors: DataFrame, anchors: Column, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, low: float = LOW_PERCENT, high: float = HIGH_PERCENT,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``anchors`` selects.

    Scores are inner products in double precision, exact for whole components while
    100 times a score stays below 2**53. Equal scores are ranked by id. A positive without a negative in its
    window, as any with a negative score, gives no row. Rows take no part if their id, label or
    vector is null or the vector is empty or has a null or non-finite component. Of rows that share an id the least by
    label and vector counts. Vectors of different lengths are never compared.
    """
    finite = "size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    given = vectors.select(
        F.col(vec_id).cast("bigint").alias("id"), F.col(label).alias("label"),
        F.col(embedding).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    rows = written(
        given.where("id is not null and label is not null").where(finite)
        .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    )
    volume = rows.agg(F.sum(F.size("vector"))).first()[0] or 0
    slabs = max(-(-volume * 8 // SLAB_BYTES), 4 * vectors.sparkSession.sparkContext.defaultParallelism)
    # The id is part of the order, so copies of one vector fill as many slabs as they need.
    placed = written(
        rows.withColumn("first", F.col("vector")[0]).repartitionByRange(slabs, "first", "id").withColumn("slab", F.spark_partition_id())
        .select("slab", F.lit(False).alias("asks"), "id", "label", "vector", F.lit(None).cast("array<struct<id:bigint,score:double>>").alias("positives"))
    )

    def searched(asking: DataFrame, same: bool, k: int) -> DataFrame:
        visits = asking.select(
            F.explode(F.sequence(F.lit(0), F.lit(slabs - 1))).alias("slab"), F.lit(True).alias("asks"), "id", "label", "vector", "positives"
        )
        sides = placed.unionByName(visits).repartition(slabs, "slab").sortWithinPartitions("slab", "asks")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return _searched(sides, same, k, low, high).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asking = rows.where("anchor").withColumn("positives", F.lit(None).cast("array<struct<id:bigint,score:double>>"))
    best = searched(asking, True, positives).where("score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    again = written(asking.drop("positives").join(best.withColumnRenamed("anchor_id", "id"), "id"))
    return searched(again, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
