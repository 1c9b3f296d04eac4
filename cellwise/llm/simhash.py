"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per hash bit, set when more than half of the
document's word shingles have it set. Documents are linked when their
fingerprints differ in at most ``max_bits`` bits, and grouped by links.

Fingerprints are searched with a hierarchy of shared bit patterns. The top of
it is spread over the cluster: the 64 bits are cut into ``max_bits + 2`` blocks,
of which any linked pair agrees on at least two, so every pair of blocks makes a
mask and all fingerprints with the same masked bits form a node. A node with
too many fingerprints is split again by the same rule over its free bits. Inside a node the
fingerprints are in Gray-code order, which puts those with common bits side by
side; runs of them form inner nodes that keep only the bits all members share.
Two inner nodes whose shared bits already differ too often are left out as a
whole, and two whose members can only be near are linked as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.graph import join_labels
from cellwise.operators.components import connected_components
from cellwise.operators.sizing import written
from cellwise.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# A node with more fingerprints than this is split by further masks.
NODE_ROWS = 16_384
# Nodes up to this size are compared member by member.
LEAF_ROWS = 32
# Children of an inner node.
FANOUT = 8
# Pairs of nodes compared at once inside a task.
FRONT_PAIRS = 1 << 20


# ---------------------------------------------------------------- fingerprints


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text; 0 when it has no word."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    if len(parts) <= words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        starts = np.zeros(len(parts) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1, out=starts[1:])
        ends = (starts[words:] - 1).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), ends)]
    h = np.array(hashes, dtype="<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(h), 1 << 16):  # bounded memory for very long texts
        bits = np.unpackbits(h[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(h), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", into: str = "fingerprint", words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed 64-bit column ``into``; other columns pass unchanged."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.fromiter((fingerprint(t.as_py(), words) for t in b.column(text)), np.uint64, b.num_rows)
            arrays = [*b.columns, pa.array(fps.view(np.int64))]
            yield pa.RecordBatch.from_arrays(arrays, names=[*b.schema.names, into])

    return docs.mapInArrow(add, docs.withColumn(into, F.lit(0).cast("bigint")).schema)


# ---------------------------------------------------------------- shared masks


def _split_masks(free: int, agreeing: int, blocks: int) -> list[int]:
    """Masks over the set bits of ``free``: every choice of two of ``blocks`` equal blocks.

    With ``blocks = max_bits + agreeing`` any two values that differ in at most
    ``max_bits`` bits agree on all bits of at least one mask.
    """
    from itertools import combinations

    places = [i for i in range(64) if free >> i & 1]
    cuts = [places[len(places) * k // blocks : len(places) * (k + 1) // blocks] for k in range(blocks)]
    return [sum(1 << i for c in chosen for i in c) for chosen in combinations(cuts, agreeing)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _gray_rank(col):
    """Position of a 64-bit word in the reflected Gray code: the running exclusive-or of its bits."""
    for shift in (1, 2, 4, 8, 16, 32):
        col = col.bitwiseXOR(F.shiftrightunsigned(col, shift))
    return col


def _nodes(fps: DataFrame, max_bits: int, node_rows: int) -> DataFrame:
    """``(path, shared, fp)``: every fingerprint in each of its top nodes.

    ``path`` names the masks chosen so far and ``shared`` holds the bits under
    them. Nodes above ``node_rows`` are split again over their free bits,
    until they fit or have no bits left to split by.
    """
    full = (1 << 64) - 1
    open_masks = {"": 0}
    pending = fps.select(F.lit("").alias("path"), F.lit(0).cast("bigint").alias("shared"), "fp")
    done = None
    while True:
        finer = {
            path: {f"{path}{i:x}.": mask | m for i, m in enumerate(_split_masks(full & ~mask, 2, max_bits + 2))}
            for path, mask in open_masks.items()
        }
        masks = {p: m for children in finer.values() for p, m in children.items()}
        rows = fps.sparkSession.createDataFrame(
            [(path, p, _signed(m)) for path, children in finer.items() for p, m in children.items()],
            "path string, next string, mask bigint",
        )
        if len(open_masks) == 1 and "" in open_masks:
            table = F.array(*[F.struct(F.lit(p).alias("next"), F.lit(_signed(m)).alias("mask")) for p, m in masks.items()])
            split = pending.select("fp", F.inline(table))
        else:
            split = pending.join(rows, "path").select("fp", "next", "mask")
        split = split.select(F.col("next").alias("path"), F.col("fp").bitwiseAND(F.col("mask")).alias("shared"), "fp")
        sizes = split.groupBy("path", "shared").agg(F.count("*").alias("n")).where(F.col("n") > node_rows)
        large = written(sizes)
        paths = [r["path"] for r in large.select("path").distinct().collect()]  # at most one row per mask
        open_masks = {p: masks[p] for p in paths if bin(full & ~masks[p]).count("1") >= 2 * (max_bits + 2)}
        if not open_masks:
            return split if done is None else done.unionByName(split)
        over = large.where(F.col("path").isin(list(open_masks)))
        small = split.join(over, ["path", "shared"], "left_anti")
        done = small if done is None else done.unionByName(small)
        pending = written(split.join(over, ["path", "shared"], "left_semi"))


# ---------------------------------------------------------------- inside a node


def _levels(fps: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Inner nodes over Gray-ordered fingerprints, from the leaves up: (bits all members share, their values)."""
    shared, value = np.full(len(fps), ~np.uint64(0)), fps
    levels = [(shared, value)]
    while len(value) > FANOUT:
        starts = np.arange(0, len(value), FANOUT)
        ones = np.bitwise_and.reduceat(value & shared, starts)
        either = np.bitwise_or.reduceat(value | ~shared, starts)
        shared = np.bitwise_and.reduceat(shared, starts) & ~(ones ^ either)
        value = ones & shared
        levels.append((shared, value))
    return levels


def node_labels(fps: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For Gray-ordered distinct fingerprints, the first position of each one's group."""
    labels = np.arange(len(fps))
    levels = _levels(fps)
    top = len(levels) - 1
    a, b = np.triu_indices(len(levels[top][0]))
    stack = [(top, a, b)]
    while stack:
        level, a, b = stack.pop()
        if len(a) > FRONT_PAIRS:
            half = len(a) // 2
            stack += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        shared, value = levels[level]
        common = shared[a] & shared[b]
        differing = np.bitwise_count((value[a] ^ value[b]) & common)
        near = differing <= max_bits
        a, b, common, differing = a[near], b[near], common[near], differing[near]
        step = FANOUT**level
        if level == 0:
            labels = join_labels(labels, a, b)
            continue
        surely = differing + np.bitwise_count(~common) <= max_bits
        # Every member of one node is near every member of the other.
        for first, start in ((a[surely] * step, a[surely] * step), (a[surely] * step, b[surely] * step)):
            for offset in range(step if len(first) else 0):
                inside = start + offset < len(fps)
                labels = join_labels(labels, first[inside], start[inside] + offset)
        a, b = a[~surely], b[~surely]
        n = len(levels[level - 1][0])
        child = np.arange(FANOUT)
        ca = np.repeat(a[:, None] * FANOUT + child, FANOUT, axis=1).ravel()
        cb = np.tile(b[:, None] * FANOUT + child, (1, FANOUT)).ravel()
        keep = (ca < n) & (cb < n) & (ca <= cb)
        stack.append((level - 1, ca[keep], cb[keep]))
    return labels


def _link_sorted(path: np.ndarray, shared: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal (path, shared); small runs are compared together."""
    n = len(fp)
    new = np.ones(n, bool)
    new[1:] = (path[1:] != path[:-1]) | (shared[1:] != shared[:-1])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, n))
    run, ends = np.repeat(sizes, sizes), np.repeat(starts + sizes, sizes)
    left, right = [], []
    at = np.flatnonzero((run > 1) & (run <= LEAF_ROWS))
    for d in range(1, LEAF_ROWS):
        at = at[at + d < ends[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(fp[at] ^ fp[at + d]) <= max_bits]
        left.append(fp[near])
        right.append(fp[near + d])
    for i in np.flatnonzero(sizes > LEAF_ROWS):
        own = fp[starts[i] : starts[i] + sizes[i]]
        labels = node_labels(own, max_bits)
        moved = labels != np.arange(len(own))
        left.append(own[labels[moved]])
        right.append(own[moved])
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links ``(u, v)`` that connect exactly the groups of near fingerprints in ``fp`` (distinct)."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (batch["path"] == batch["path"].iloc[-1]) & (batch["shared"] == batch["shared"].iloc[-1])
            rest, batch = batch[last], batch[~last]
            if len(batch):
                yield found(batch)
        if rest is not None:
            yield found(rest)

    def found(b: pd.DataFrame) -> pd.DataFrame:
        u, v = _link_sorted(b["path"].to_numpy(), b["shared"].to_numpy(), b["fp"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"u": u.view(np.int64), "v": v.view(np.int64)})

    nodes = _nodes(fps, max_bits, node_rows)
    return (
        nodes.repartition("path", "shared")
        .sortWithinPartitions("path", "shared", _gray_rank(F.col("fp")))
        .mapInPandas(link, "u bigint, v bigint")
        .distinct()
    )


# ---------------------------------------------------------------- documents


def group_fingerprints(marked: DataFrame, doc_id: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """``(fp, component_id)``: for every fingerprint, the smallest document id of its group."""
    own = written(marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(doc_id).alias("_id")))
    comps = connected_components(fingerprint_links(own.select("fp"), max_bits))
    rooted = own.join(comps.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "_id", F.coalesce("component", "fp").alias("_root")
    )
    smallest = rooted.groupBy("_root").agg(F.min("_id").alias("component_id"))
    return rooted.join(smallest, "_root").select("fp", "component_id")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Words are runs of characters other than white space, with A-Z lower-cased.
    Shingles have ``words`` words, or all words of a shorter text. Texts without a
    word, null included, have fingerprint 0 and are linked like any other.
    Repeated rows are separate rows of the same group. A null id is never the
    smallest one; a group of rows without ids has a null component.
    """
    marked = written(
        with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), words=words).drop("text")
    )
    groups = group_fingerprints(marked, max_bits=max_bits)
    return marked.join(groups, marked["fingerprint"] == groups["fp"]).select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document of the folder."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
