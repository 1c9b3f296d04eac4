"""Removing passages that occur more than once in a corpus, byte by byte.

A passage is any string of ``min_bytes`` bytes; every byte covered by a passage
that also starts somewhere else goes. Comparing the passages at all positions
would move eight bytes for each byte of text, so most are settled together:

1. Each passage is named by its key, the smallest hash among the shorter strings
   inside it. Equal passages have equal keys in equal places. Neighbouring
   passages mostly take theirs from the same string and form a run of about a
   hundred, and only runs are shuffled.
2. A key that occurs once is the end of it: its passages are unique. Runs with
   the same key and the same bytes repeat as a whole.
3. What is left are runs with the same key but different bytes, at the edges of
   copied passages and around edits. One run of each kind is cut into shorter
   runs, whose keys are the bytes that all their passages share, and the same
   questions are asked again, until the last round compares single passages.

Hashes are polynomials modulo 2**64 over a fixed table of random words, so the
hash of any string comes from two prefix sums. Two of them, of the key and of the
whole passage, have to agree before passages count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.operators.sizing import written
from cellwise.sources.tables import read_table

MIN_BYTES = 400
# Passages in the shorter runs of each further round.
ROUNDS = (16, 1)
# Texts hashed together; a longer text is hashed by itself.
BUFFER_BYTES = 1 << 17

# Bits of the table that keeps most unaffected texts out of a shuffle.
SLOTS = 1 << 20

# Bits of a hash that give way to a position in its buffer when the smallest is sought.
POSITION = np.uint64(2**31 - 1)

_BYTE_WORDS = np.random.Generator(np.random.PCG64(42)).integers(0, 2**64, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2**64, for 2**bits positions."""

    def powers(x: int) -> np.ndarray:
        out = np.full(1 << bits, x, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(_FACTOR), powers(pow(_FACTOR, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any strings of one buffer of bytes."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(max(17, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_WORDS[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hash of the ``size`` bytes from each ``start``."""
        return _mixed((self.sums[start + size] - self.sums[start]) * self.down[start])

    def of_all(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from every position that has so many."""
        n = max(0, len(self.sums) - size)
        return _mixed((self.sums[size:] - self.sums[:n]) * self.down[:n])


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, by doubling."""
    have = 1
    while 2 * have <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[: len(x) - (width - have)], x[width - have :]) if have < width else x


def runs(data: np.ndarray, ends: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of passages named by the same string.

    Returned are their first positions, numbers of passages, positions of the
    naming string, keys and hashes of all their bytes.

    ``ends`` are the ends of the texts in ``data``; passages never cross them.
    """
    none = np.zeros(0, np.int64)
    nothing = none, none, none, none.view(np.uint64), none.view(np.uint64)
    inner = min_bytes // 2
    width = min_bytes - inner + 1
    if len(data) < min_bytes:
        return nothing
    hashes = Hashes(data)
    shorter = hashes.of_all(inner)
    # The position in the low bits makes the smallest one the leftmost of equal ones.
    ranked = (shorter & ~POSITION) | np.arange(len(shorter), dtype=np.uint64)
    lowest = (_smallest(ranked, width) & POSITION).astype(np.int64)
    inside = np.ones(len(lowest), bool)
    for e in ends[:-1]:
        inside[max(0, e - min_bytes + 1) : e] = False
    at = np.flatnonzero(inside)
    if not len(at):
        return nothing
    new = np.ones(len(at), bool)
    new[1:] = (lowest[at[1:]] != lowest[at[:-1]]) | (np.diff(at) != 1)
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(at)))
    first = at[start]
    name = lowest[first]
    return first, count, name, shorter[name], _content(hashes, first, count, min_bytes)


def _content(hashes: Hashes, first: np.ndarray, count: np.ndarray, min_bytes: int) -> np.ndarray:
    """Hash of all bytes of each run; runs of different lengths differ."""
    return _mixed(hashes.of(first, count + (min_bytes - 1)) + count.astype(np.uint64))


def shorter_runs(
    hashes: Hashes, first: np.ndarray, count: np.ndarray, name: np.ndarray, size: int, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Runs cut into runs of up to ``size`` passages: index of the old run, then what ``runs`` returns.

    They are cut at fixed distances from the naming string, so equal passages
    fall into runs that lie alike. The new key is what all passages of such a run share.
    """
    old = np.repeat(np.arange(len(first)), count)
    at = first[old] + np.arange(len(old)) - np.repeat(np.cumsum(count) - count, count)
    part = (name[old] - at) // size
    start = np.flatnonzero(np.concatenate([[True], (np.diff(old) != 0) | (np.diff(part) != 0)]))
    old, part, first = old[start], part[start], at[start]
    count = np.diff(np.append(start, len(at)))
    common = hashes.of(name[old] - part * size, min_bytes - size + 1)
    return old, first, count, name[old], _mixed(common + part.astype(np.uint64)), _content(hashes, first, count, min_bytes)


def _text_id(text: Column) -> list[Column]:
    # Equal texts lose the same bytes, so a text is its own name: 96 bits of it and its length.
    return [F.xxhash64(text).alias("t1"), F.hash(text).alias("t2"), F.octet_length(text).alias("t3")]


TEXT_ID = ["t1", "t2", "t3"]


def _texts(docs: DataFrame, text: str) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(*_text_id(body), body.cast("binary").alias("body"))


RUN = {"first": np.int32, "passages": np.int32, "name": np.int32, "key": np.int64, "content": np.int64, "copies": np.int64}
RUNS = "t1 bigint, t2 int, t3 int, first int, passages int, name int, key bigint, content bigint, copies bigint"


def _run_batch(ids: list[pa.Array], *columns: np.ndarray) -> pa.RecordBatch:
    values = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(t)) for c, t in zip(columns, RUN.values())]
    return pa.RecordBatch.from_arrays([*ids, *values], names=[*TEXT_ID, *RUN])


def passage_runs(docs: DataFrame, text: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """Every run of every text, with the columns of ``RUNS``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = b.column("t3").to_numpy()
            k = 0
            while k < b.num_rows:
                n, total = k, 0
                while n < b.num_rows and (n == k or total + sizes[n] <= BUFFER_BYTES):
                    total += sizes[n]
                    n += 1
                part = b.slice(k, n - k)
                ends = np.cumsum(sizes[k:n])
                data = np.frombuffer(b"".join(x.as_py() for x in part.column("body")), np.uint8)
                first, count, name, key, content = runs(data, ends, min_bytes)
                doc = np.searchsorted(ends, first, side="right")
                begin = np.append(0, ends)[doc]
                ids = [part.column(c).take(pa.array(doc)) for c in TEXT_ID]
                yield _run_batch(ids, first - begin, count, name - begin, key, content, np.ones(len(first), np.int64))
                k = n

    return _texts(docs, text).where(F.col("t3") >= min_bytes).mapInArrow(find, RUNS)


def _cut_runs(docs: DataFrame, chosen: DataFrame, size: int, text: str, min_bytes: int) -> DataFrame:
    """The chosen runs cut into runs of up to ``size`` passages, each with the copies of the run it comes from."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, (body, held) in enumerate(zip(b.column("body"), b.column("runs"))):
                hashes = Hashes(np.frombuffer(body.as_py(), np.uint8))
                first, count, name, copies = (held.values.field(c).to_numpy() for c in ("first", "passages", "name", "copies"))
                old, *new = shorter_runs(hashes, first.astype(np.int64), count, name.astype(np.int64), size, min_bytes)
                ids = [b.column(c).take(pa.array(np.full(len(old), i))) for c in TEXT_ID]
                yield _run_batch(ids, *new, copies[old])

    wanted = written(chosen.groupBy(*TEXT_ID).agg(F.collect_list(F.struct("first", "passages", "name", "copies")).alias("runs")))
    texts = _texts(docs, text).where(maybe_among(wanted))
    # One text is read for all rows that have it.
    return texts.join(wanted, TEXT_ID).dropDuplicates(TEXT_ID).mapInArrow(find, RUNS)


def maybe_among(texts: DataFrame) -> Column:
    """False for most texts that are not in ``texts``, so that they need not be shuffled to find out.

    The answer comes from a table of ``SLOTS`` bits, whatever the number of texts.
    """
    slot = F.pmod(F.col("t1"), F.lit(SLOTS))
    words = texts.groupBy(F.shiftright(slot, 6).alias("id")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(t1, {SLOTS}) % 64 as int))")).alias("bits"))
    every = texts.sparkSession.range(SLOTS // 64).join(words, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    table = every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "bits"))), lambda w: w["bits"])).scalar()
    return F.getbit(F.get(table, F.shiftright(slot, 6).cast("int")), (slot % 64).cast("int")) == 1


def repeated_runs(docs: DataFrame, text: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(t1, t2, t3, first, passages)``: runs of passages that each start somewhere else too."""
    found = written(passage_runs(docs, text, min_bytes))
    place = [*TEXT_ID, "first", "passages"]
    repeated = []
    for size in (*ROUNDS, None):
        keys = (
            found.groupBy("key")
            .agg(F.sum("copies").alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
            .where("n > 1").select("key", "mixed")
        )
        shared = written(found.join(keys, "key"))
        repeated.append(shared.where("NOT mixed").select(place))
        if size is None:
            break
        kinds = written(
            shared.where("mixed").groupBy("key", "content")
            .agg(F.sum("copies").alias("copies"), F.min(F.struct(*place, "name")).alias("one"))
        )
        several = kinds.where("copies > 1").select("key", "content")
        repeated.append(shared.where("mixed").join(several, ["key", "content"]).select(place))
        found = written(_cut_runs(docs, kinds.select("one.*", "copies"), size, text, min_bytes))
    return reduce(DataFrame.unionByName, repeated)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, kept, spans``.

    Texts are their UTF-8 bytes; null counts as empty. ``spans`` lists start and
    end of the removed stretches, ``kept`` holds the other bytes in order.
    Repeated rows are further occurrences, so they lose every byte when they are
    long enough. All occurrences go, the first one too.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kept, spans = [], []
            for body, runs_ in zip(b.column("body"), b.column("runs")):
                body = body.as_py()
                if not runs_.is_valid:
                    kept.append(body)
                    spans.append([])
                    continue
                first = runs_.values.field("first").to_numpy()
                count = runs_.values.field("passages").to_numpy()
                step = np.zeros(len(body) + 1, np.int64)
                np.add.at(step, first, 1)
                np.add.at(step, first + count + (min_bytes - 1), -1)
                gone = step.cumsum()[:-1] > 0
                edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                kept.append(np.frombuffer(body, np.uint8)[~gone].tobytes())
                spans.append([{"start": int(s), "end": int(e)} for s, e in edge.reshape(-1, 2)])
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("n_bytes"), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "n_bytes", "kept", "spans"],
            )

    gone = written(
        repeated_runs(docs, text, min_bytes).groupBy(*TEXT_ID).agg(F.collect_set(F.struct("first", "passages")).alias("runs"))
    )
    affected = maybe_among(gone)
    body = F.coalesce(F.col(text), F.lit(""))
    given = docs.select(F.col(doc_id).alias("doc_id"), *_text_id(body), body.cast("binary").alias("body"))
    kind = given.schema["doc_id"].dataType.simpleString()
    joined = given.where(affected).join(gone, TEXT_ID, "left").unionByName(
        given.where(~affected).withColumn("runs", F.lit(None).cast(gone.schema["runs"].dataType))
    )
    return (
        joined.select("doc_id", F.col("t3").cast("bigint").alias("n_bytes"), "body", "runs")
        .mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, kept binary, spans array<struct<start:bigint,end:bigint>>")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes before and removed, and what stays with its digest, for every document of the folder."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        # A removed passage can begin or end inside a character.
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )
