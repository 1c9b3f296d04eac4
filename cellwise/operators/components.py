"""Connected components of large graphs with DataFrame joins and aggregations.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014) turns every component into a star around its smallest
node in a logarithmic number of rounds. Each round is an aggregation (the
minimum neighbour of each node) and a join, so no node's neighbourhood is
ever collected into one task; a hub node only skews a join, which adaptive
execution splits. Every round's edges are written to the shared state folder, which
cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.operators.sizing import written


def _both_ways(edges: DataFrame, scope: list[str]) -> DataFrame:
    return edges.select(*scope, "u", "v").unionByName(edges.select(*scope, F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame, scope: list[str]) -> DataFrame:
    e = _both_ways(edges, scope)
    m = e.groupBy(*scope, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return e.join(m, [*scope, "u"]).where(F.col("v") > F.col("u")).select(*scope, F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame, scope: list[str]) -> DataFrame:
    e = edges.select(
        *scope,
        F.greatest("u", "v").alias("u"),
        F.least("u", "v").alias("v"),
    ).where(F.col("u") != F.col("v"))
    m = e.groupBy(*scope, "u").agg(F.min("v").alias("m"))
    to_min = e.join(m, [*scope, "u"]).where(F.col("v") != F.col("m")).select(*scope, F.col("v").alias("u"), F.col("m").alias("v"))
    self_edge = m.select(*scope, "u", F.col("m").alias("v"))
    return to_min.unionByName(self_edge).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free digest of a set of edges: equal when a round changed nothing."""
    h = F.xxhash64(*edges.columns)
    return tuple(edges.agg(F.count("*"), F.bit_xor(h), F.sum(F.shiftright(h, 20))).first())


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Component of every node that has an edge: ``(scope..., node, component)``.

    ``edges`` has columns ``scope..., u, v`` with comparable node ids; nodes of
    different scope values are never connected. The component id is the
    smallest node of the component.
    """
    scope = list(scope)
    e = edges.select(*scope, "u", "v").where(F.col("u") != F.col("v")).distinct()
    e = written(e)
    state = _fingerprint(e)
    while state[0]:
        e = written(_small_star(_large_star(e, scope), scope))
        before, state = state, _fingerprint(e)
        if state == before:
            break
    stars = e.select(*scope, F.col("u").alias("node"), F.col("v").alias("component"))
    centres = e.select(*scope, F.col("v").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(centres).groupBy(*scope, "node").agg(F.min("component").alias("component"))
