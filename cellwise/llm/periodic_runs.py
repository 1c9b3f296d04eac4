"""Stretches of text that repeat themselves over and over, as broken exports and looping generators leave them.

A run is a stretch of words with a period ``q`` (words ``q`` apart are equal) that covers
at least four periods and cannot be made longer. Words ``i`` and ``i + q`` agree over
at least three periods of it, so for each period it is enough to look at every
``3 * q``-th word: all periods together are n/1 + n/2 + n/3 ... looks. Where a look
finds equal words, the run's ends are where the texts from there on, and back from
there, stop agreeing.

How far two places agree (their longest common extension) is answered from a
difference cover: of every ``COVER`` places a few are sampled such that any two places reach sampled
ones by the same short step. Only suffixes at sampled places are sorted; a table of
range minima over their common prefixes answers the rest.

Each task works on the documents it reads, so nothing is shuffled, and memory is
bounded by a slice of them or by the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_PERIODS = 4
MIN_WORDS = 6
# A difference cover: every number modulo COVER is a difference of two of these places.
COVER = 31
PLACES = (1, 5, 11, 24, 25, 27)
# Bytes of text worked on at once.
SLICE_TEXT = 1 << 22

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _steps() -> np.ndarray:
    """By place and distance modulo COVER, the least step after which a place and the one at that distance are both sampled."""
    at, far, step = np.ogrid[:COVER, :COVER, :COVER]
    both = np.isin((at + step) % COVER, PLACES) & np.isin((at + far + step) % COVER, PLACES)
    return both.argmax(axis=2)


STEPS = _steps()


class CommonExtensions:
    """How many words agree from two places of the same document on.

    ``w`` holds the words of all documents as numbers, with a number of its own between documents and at both ends.
    """

    def __init__(self, w: np.ndarray, doc: np.ndarray):
        self.w = w
        n = len(w)
        sampled = np.isin(np.arange(n) % COVER, PLACES)
        at = np.flatnonzero(sampled)
        number = np.full(n + COVER, len(at))
        number[at] = np.arange(len(at))
        padded = np.append(w, np.zeros(COVER, w.dtype))
        rows = np.empty((len(at) + 1, COVER + 1), ">u4")
        rows[:-1, 0], rows[-1] = doc[at], 0
        rows[:-1, 1:] = padded[at[:, None] + np.arange(COVER)]
        text = rows.view(f"S{4 * (COVER + 1)}")[:, 0]
        rank = np.unique(text, return_inverse=True)[1]
        ranks, after = [rank], number[np.minimum(at + COVER, n)]
        after = np.append(after, len(at))
        jumps = [after]
        while rank.max() < len(rank) - 1:
            both = rank * np.int64(len(rank)) + rank[after]
            rank = np.unique(both, return_inverse=True)[1]
            if rank.max() == ranks[-1].max():
                break
            after = after[after]
            ranks.append(rank)
            jumps.append(after)
        order = np.argsort(rank, kind="stable")
        a, b, same = order[:-1], order[1:], np.zeros(len(at), np.int64)
        for k in range(len(ranks) - 1, -1, -1):
            equal = ranks[k][a] == ranks[k][b]
            same += np.where(equal, COVER << k, 0)
            a, b = np.where(equal, jumps[k][a], a), np.where(equal, jumps[k][b], b)
        differ = rows[a, 1:] != rows[b, 1:]
        same += np.where(differ.any(axis=1), differ.argmax(axis=1), 0)
        self.number, self.rank = number, np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.minima = [same]
        while 2 << (len(self.minima) - 1) <= len(same):
            last, half = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        step = STEPS[i % COVER, (j - i) % COVER]
        found = np.zeros(len(i), np.int64)
        active = np.arange(len(i))
        for k in range(COVER):
            active = active[step[active] > k]
            active = active[self.w[i[active] + k] == self.w[j[active] + k]]
            if not len(active):
                break
            found[active] = k + 1
        on = np.flatnonzero(found == step)
        a, b = (self.rank[self.number[x[on] + step[on]]] for x in (i, j))
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(b - a)[1] - 1
        for k in np.unique(level):
            here = level == k
            table = self.minima[k]
            found[on[here]] += np.minimum(table[a[here]], table[b[here] - (1 << k)])
        return found


def periodic_runs(words: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of all documents: ``(document, start, length, period)``, by document, start and period.

    ``words`` are the numbered words of the documents, which stop at the positions ``stops``.
    """
    sizes = np.diff(stops, prepend=0)
    by_size = np.argsort(-sizes, kind="stable")  # the documents long enough for a period come first
    by_size = by_size[: np.count_nonzero(sizes >= max(MIN_WORDS, MIN_PERIODS))]
    none = np.zeros(0, np.int64)
    if not len(by_size):
        return none, none, none, none
    w, doc, begins = _joined(words, stops, by_size)
    ends = begins + sizes[by_size]
    i, q = _looks(w, doc, sizes[by_size], ends)
    if not len(i):
        return none, none, none, none
    kept = np.unique(doc[i])  # only documents where a look found something need the suffixes
    moved = np.zeros(len(by_size), np.int64)
    w, doc2, begins2 = _joined(words, stops, by_size[kept])
    moved[kept] = begins2 - begins[kept]
    i = i + moved[doc[i]]
    forth = CommonExtensions(w, doc2).lengths(i, i + q)
    back = CommonExtensions(w[::-1].copy(), doc2[::-1].copy()).lengths(len(w) - i, len(w) - i - q)
    start, length = i - back, back + forth + q
    good = length >= np.maximum(MIN_WORDS, MIN_PERIODS * q)
    start, length, q, d = start[good], length[good], q[good], doc2[i[good]]
    order = np.lexsort((q, length, start))
    start, length, q, d = start[order], length[order], q[order], d[order]
    # A stretch also has the multiples of its period; the smallest comes first.
    first = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    start, length, q, d = start[first], length[first], q[first], d[first]
    own, start = by_size[kept][d], start - begins2[d]
    order = np.lexsort((q, start, own))
    return own[order], start[order], length[order], q[order]


def _joined(words: np.ndarray, stops: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The given documents one after another, numbers that no word has around them; the document of each place; where each begins."""
    sizes = np.diff(stops, prepend=0)[docs]
    begins = np.cumsum(sizes + 1) - sizes
    doc = np.repeat(np.arange(len(docs) + 1), np.append(sizes + 1, 1))
    w = np.empty(len(doc), np.int64)
    edges = np.append(begins - 1, len(w) - 1)
    w[edges] = words.max(initial=0) + 1 + np.arange(len(edges))
    inside = np.ones(len(w), bool)
    inside[edges] = False
    w[inside] = words[np.repeat(stops[docs] - sizes - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    return w.astype(np.uint32), np.minimum(doc, len(docs) - 1), begins


def _looks(w: np.ndarray, doc: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where a run may lie: words a period apart agree there and at two places beside."""
    places, periods = [], []
    longest = int(sizes[0])
    q = np.arange(1, longest // MIN_PERIODS + 1)
    reach = ends[np.searchsorted(-sizes, -np.maximum(MIN_WORDS, MIN_PERIODS * q), "right") - 1]
    for period, end in zip(q.tolist(), reach.tolist()):
        grid = max(MIN_WORDS, MIN_PERIODS * period) - period
        at = np.flatnonzero(w[: end - period : grid] == w[period:end:grid])
        if len(at):
            places.append(at * grid)
            periods.append(np.full(len(at), period))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    i, q = np.concatenate(places), np.concatenate(periods)
    inside = doc[i] == doc[i + q]
    i, q = i[inside], q[inside]
    beside = [w[i + k] == w[np.minimum(i + k + q, len(w) - 1)] for k in (-2, -1, 1, 2)]
    near = (beside[0] & beside[1]) | (beside[1] & beside[2]) | (beside[2] & beside[3])
    return i[near], q[near]


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = [*np.flatnonzero(np.diff((size.cumsum() - size) // SLICE_TEXT, prepend=-1)), len(size)]
    return (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def _analysed(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and its words without the repeats."""
    split = pc.ascii_split_whitespace(texts)
    flat = split.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)  # white space at either end gives an empty word
    stops = np.append(0, real.cumsum())[split.offsets.to_numpy()[1:] - split.offsets[0].as_py()]
    flat = flat.filter(pa.array(real))
    doc, start, length, period = periodic_runs(flat.dictionary_encode().indices.to_numpy().astype(np.int64), stops)
    begin = np.append(0, stops[:-1])[doc] + start
    depth = np.zeros(len(flat) + 1, np.int64)
    np.add.at(depth, begin + period, 1)
    np.add.at(depth, begin + length, -1)
    keep = depth.cumsum()[:-1] == 0
    left = np.append(0, np.append(0, keep.cumsum())[stops]).astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(left, flat.filter(pa.array(keep))), " ")
    runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start, length, period)], ["start", "length", "period"])
    offsets = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, runs), collapsed


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's runs and its text without their repeats: ``doc_id, runs, collapsed``.

    Words are parted by white space (space, tab, line feed, vertical tab, form feed, carriage
    return) and numbered from 0. ``runs`` holds start, length and smallest period of each run
    in words, by start and period. ``collapsed`` joins, by single spaces, the words
    that lie in no run or in the first period of each run that holds them. A null, empty or blank text has no run and collapses to an empty text.
    Repeated rows and null ids are worked on like others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _slices(pc.fill_null(batch.column(1), "")):
                runs, collapsed = _analysed(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), runs, collapsed], names=["doc_id", "runs", "collapsed"]
                )
                done += len(texts)

    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return given.mapInArrow(run, f"doc_id {given.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row per document with its most repetitive run and checksums of all runs and of the collapsed text.

    The run with the greatest length for its period is given, of equal ones the first; ``exponent_milli`` is that ratio in thousandths.
    """
    more = "r.length * best.period > best.length * r.period"
    best = F.expr(f"aggregate(runs, runs[0], (best, r) -> if({more}, r, best))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("best", F.when(F.size("runs") > 0, best)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
