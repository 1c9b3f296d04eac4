"""Token ids of a corpus in compressed files that can be read from any document on.

A file holds the ids of consecutive documents as a grammar (Re-Pair, Larsson and
Moffat 1999): pairs of neighbouring ids that occur often become new symbols, then
pairs of those, until a round gains little. The rules are stored with the number of
ids that each symbol stands for, so a reader finds any stretch of any document and
expands only the symbols that cover it.

Documents are range-partitioned on their id, and each task writes the files of its
range. A file is one binary value in a table, so it can lie in any store that Spark
writes to. Memory is bounded by one file's text, or by the longest document.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.llm.words import WordIds, word_ids
from cellwise.operators.sizing import written
from cellwise.sources.tables import read_table

END_ID = 1
# Bytes of text behind one file.
FILE_TEXT = 1 << 23
# New symbols of one round, uses that make a symbol worth its rule, and the gain that makes a round worth another.
ROUND_RULES = 4096
MIN_USES = 16
MIN_GAIN = 0.02
# Pairs are counted in 2**PAIR_BITS buckets. Pairs that share one wait for the next round.
PAIR_BITS = 18
# Distinct words whose ids a worker remembers beside the file it is writing.
CACHE_WORDS = 500_000
# Files that one task may write, as bits of the file number.
TASK_BITS = 32
# Words that stay as long as they are in lower case and composed form: Latin letters, digits and signs.
PLAIN = re.compile(r"[\x21-\x7e\xa1-\xff]+")

HEADER = struct.Struct("<4sIQQQQ")
MAGIC = b"RPTF"


def frequent_pairs(s: np.ndarray, last: np.ndarray, first: int, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """The next round's rules, and where to apply them: ``(pairs, places, symbols)``.

    ``last`` marks the symbols that end a document; no pair begins there. Where
    pairs overlap, every other one of them is taken, from the left.
    """
    buckets = 1 << PAIR_BITS
    h = (s[:-1].astype(np.uint32) * np.uint32(2654435761) ^ s[1:].astype(np.uint32) * np.uint32(2246822519)) >> np.uint32(32 - PAIR_BITS)
    h = np.where(last[:-1], buckets, h)
    counts = np.bincount(h, minlength=buckets + 1)
    counts[-1] = 0
    wanted = min(ROUND_RULES, room)
    at = np.flatnonzero((counts >= max(np.partition(counts, -wanted)[-wanted], MIN_USES))[h])
    bucket, pair = h[at], s[at].astype(np.int64) << 32 | s[at + 1]
    chosen = np.zeros(buckets + 1, np.int64)
    chosen[bucket] = pair
    same = chosen[bucket] == pair
    at, bucket = at[same], bucket[same]
    counts = np.bincount(bucket, minlength=buckets + 1)
    best = np.argsort(-counts, kind="stable")[:wanted]
    best = best[counts[best] >= MIN_USES]
    if not len(best):
        return None
    symbol = np.zeros(buckets + 1, s.dtype)
    symbol[best] = first + np.arange(len(best))
    at, symbols = at[symbol[bucket] > 0], symbol[bucket][symbol[bucket] > 0]
    run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    taken = (np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0
    return chosen[best], at[taken], symbols[taken]


def compress(ids: np.ndarray, ends: np.ndarray) -> bytes:
    """A file of the documents whose ids stop at the positions ``ends``; every document has at least one id."""
    s = ids.astype(np.uint32)
    first = int(s.max(initial=0)) + 1
    limit = 1 << 16 if first < 1 << 16 else 1 << 31
    last = np.zeros(len(s), bool)
    last[ends - 1] = True
    rules, known = [], first
    while len(s) > 1 and known < limit and (found := frequent_pairs(s, last, known, limit - known)):
        pairs, at, symbols = found
        rules.append(pairs)
        known += len(pairs)
        s[at], last[at] = symbols, last[at + 1]
        stay = np.ones(len(s), bool)
        stay[at + 1] = False
        s, last = s[stay], last[stay]
        if len(at) < MIN_GAIN * len(stay):
            break
    pairs = np.concatenate([np.zeros(0, np.int64), *rules])
    left, right = pairs >> 32, pairs & 0xFFFFFFFF
    lengths = np.ones(known, np.int64)
    for k in range(len(rules)):  # a rule is made of symbols of earlier rounds
        here = slice(sum(map(len, rules[:k])), sum(map(len, rules[: k + 1])))
        lengths[first:][here] = lengths[left[here]] + lengths[right[here]]
    head = HEADER.pack(MAGIC, 2 if known <= 1 << 16 else 4, first, len(pairs), len(ends), len(s))
    return b"".join([
        head, left.astype("<u4").tobytes(), right.astype("<u4").tobytes(), lengths[first:].astype("<u8").tobytes(),
        (np.flatnonzero(last) + 1).astype("<u8").tobytes(), s.astype("<u2" if known <= 1 << 16 else "<u4").tobytes(),
    ])


class TokenFile:
    """The documents of one file, by their position in it."""

    def __init__(self, data: bytes):
        magic, width, self.first, rules, docs, symbols = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = HEADER.size

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            at += (part := np.frombuffer(data, kind, n, at)).nbytes
            return part

        self.left, self.right, self.lengths = take("<u4", rules), take("<u4", rules), take("<u8", rules).astype(np.int64)
        self.ends, self.symbols = take("<u8", docs).astype(np.int64), take(f"<u{width}", symbols)

    def _sizes(self, s: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        sizes = np.ones(len(s), np.int64)
        made = s >= self.first
        sizes[made] = self.lengths[s[made] - self.first]
        return sizes

    def _expand(self, s: np.ndarray) -> np.ndarray:
        s = s.astype("<u4")
        while (made := s >= self.first).any():
            rule = s[made] - self.first
            at = np.flatnonzero(made) + np.arange(len(rule))
            s = np.repeat(s, 1 + made)
            s[at], s[at + 1] = self.left[rule], self.right[rule]
        return s

    def all_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents, and where each document stops."""
        return self._expand(self.symbols), self._sizes(self.symbols).cumsum()[self.ends - 1]

    def ids(self, doc: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of a document, expanding only the symbols that cover them."""
        s = self.symbols[self.ends[doc - 1] if doc else 0 : self.ends[doc]]
        after = self._sizes(s).cumsum()
        start, stop, _ = slice(start, stop).indices(int(after[-1]))
        if stop <= start:
            return np.zeros(0, "<u4")
        a, b = np.searchsorted(after, start, "right"), np.searchsorted(after, stop, "left") + 1
        before = int(after[a - 1]) if a else 0
        return self._expand(s[a:b])[start - before : stop - before]


def encode(known: WordIds, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each with ``END_ID`` behind it, and where each text stops."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    if len(known) > CACHE_WORDS:
        known.clear()
    distinct = coded.dictionary.to_pylist()
    unseen = [w for w in distinct if w not in known]
    plain = list(map(PLAIN.fullmatch, unseen))
    known.learn((w for w, p in zip(unseen, plain) if p), (w for w, p in zip(unseen, plain) if not p), " ")
    ids = [*map(known.__getitem__, distinct), np.uint32(END_ID).tobytes()]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat, begins = np.frombuffer(b"".join(ids), "<u4"), sizes.cumsum() - sizes
    stops = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
    word = np.insert(coded.indices.to_numpy(), stops, len(distinct))
    after = sizes[word].cumsum()
    places = np.repeat(begins[word] - after + sizes[word], sizes[word]) + np.arange(after[-1] if len(after) else 0)
    return flat[places], after[stops + np.arange(len(stops))]


def write_token_files(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", file_text: int = FILE_TEXT
) -> DataFrame:
    """The files of all documents in ascending order of their ids: ``file, tokens, doc_ids, data``.

    ``tokenizer`` is the path of a definition that the caller can read, of a tokenizer
    that joins nothing across white space; executors get its content. Names of special
    tokens in a text become those tokens, as they do for the tokenizer itself. A null or
    empty text has the end id alone. Documents with equal ids are ordered by their text,
    those with a null id come first.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # bounded by the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, file = word_ids(definition.value), TaskContext.get().partitionId() << TASK_BITS
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            full = (size.cumsum() - size) // file_text
            cuts = [*np.flatnonzero(np.diff(full, prepend=-1)), len(size)]
            for a, b in zip(cuts, cuts[1:]):
                ids, ends = encode(words, batch.column(1).slice(a, b - a))
                names = batch.column(0).slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([len(ids)]), pa.ListArray.from_arrays([0, len(names)], names), pa.array([compress(ids, ends)])],
                    names=["file", "tokens", "doc_ids", "data"],
                )
                file += 1

    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ordered = given.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    kind = given.schema["doc_id"].dataType.simpleString()
    return written(ordered.mapInArrow(run, f"file bigint, tokens bigint, doc_ids array<{kind}>, data binary"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian unsigned 32-bit ids.
    """
    task = F.shiftright("file", TASK_BITS)
    sizes = written(files.select("file", "tokens", task.alias("task")))
    earlier = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = sizes.groupBy("task").agg(F.sum("tokens").alias("tokens")).select("task", earlier(Window.orderBy("task")).alias("before"))
    starts = written(
        sizes.withColumn("within", earlier(Window.partitionBy("task").orderBy("file"))).join(tasks, "task")
        .select("file", (F.col("before") + F.col("within")).alias("start"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, names, data in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                ids, ends = TokenFile(data.as_py()).all_ids()
                begins = np.append(0, ends[:-1])
                raw = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends * 4)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(start + begins), pa.array(ends - begins), raw.cast(pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    return files.join(starts, "file").select("start", "doc_ids", "data").mapInArrow(
        run, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary"
    )


def default_tokenizer() -> str:
    """The word vocabulary of 49,408 ids in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def stored_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the token files of all documents of the folder, and reads back where each lies, with a checksum of its ids."""
    files = write_token_files(read_table(spark, folder, "documents"), tokenizer or default_tokenizer())
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
