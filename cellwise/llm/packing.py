"""Packing tokenised documents into training sequences of even cost.

A piece of ``n`` tokens costs a linear part for its layers and a quadratic part
for its attention. Documents are taken by falling cost, and each goes to the
sequence that has cost least so far and still has room; what does not fit there
goes on to the next such sequence. The sequences of a pool hold exactly as many
tokens as its documents: all are full, but for a few short ones whose lengths
are powers of two, so nothing is padded.

Each task packs the documents it reads, one pool after another, so no text is
shuffled and memory is bounded by the pool. A task that runs again reads the
same documents and packs them the same way.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.words import WordIds, word_ids
from cellwise.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 0
# Tokens packed together; a task holds one pool at a time.
POOL_TOKENS = 1 << 21
# Cost of a piece of n tokens: n + n * n / QUADRATIC_AT. The two parts are equal at that length.
QUADRATIC_AT = 4096

# White space before a run of other characters. The tokenizer never joins
# characters across such a boundary, so runs can be encoded one by one.
# Characters 1C to 1F are white space to Python but not to the tokenizer.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z")
# Words with white space in front mean the same in any text; others begin or end one.
INNER = re.compile(r"[^\S\x1c-\x1f]+[\S\x1c-\x1f]")
# Distinct words whose ids a worker remembers.
CACHE_WORDS = 1_000_000
# Texts encoded together.
TEXTS = 32

PIECES = "doc_id {id}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def encode(known: WordIds, texts: list[str]) -> list[np.ndarray]:
    """Token ids of whole texts."""
    if len(known) > CACHE_WORDS:
        known.clear()
    split = list(map(WORD.findall, texts))
    unseen = {w for w in set().union(*split) if w not in known}
    inner = set(filter(INNER.match, unseen))
    known.learn(inner, unseen - inner)
    return [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in split]


def capacities(tokens: int, size: int = SEQUENCE_TOKENS) -> list[int]:
    """Room of the sequences that hold exactly ``tokens`` tokens: full ones, then powers of two."""
    rest = tokens % size
    return [size] * (tokens // size) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def balance(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of documents of the given lengths."""
    pieces, rest = [], []
    for doc, n in enumerate(lengths):  # a full sequence of one document has nothing to balance
        for k in range(n // size):
            pieces.append((doc, k * size, size, len(pieces), 0))
        if n % size:
            rest.append((n % size, doc, n - n % size))
    first = len(pieces)
    room = capacities(sum(n for n, _, _ in rest), size)
    filled = [0] * len(room)
    cheapest = [(0.0, s) for s in range(len(room))]
    for n, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while n:
            cost, s = heapq.heappop(cheapest)
            fits = min(n, room[s] - filled[s])
            pieces.append((doc, start, fits, first + s, filled[s]))
            filled[s] += fits
            start, n = start + fits, n - fits
            if filled[s] < room[s]:
                heapq.heappush(cheapest, (cost + fits + fits * fits / QUADRATIC_AT, s))
    return pieces


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents, each with its token ids and its place in a sequence.

    ``tokenizer`` is the path of a tokenizer definition that the caller can read;
    executors get its content. Every document ends with ``END_ID``, so a null or empty text has one
    token. Names of special tokens in a text become those tokens. ``ids`` holds little-endian unsigned 32-bit ids. Repeated rows are
    packed as often as they come. Rows with a null id are packed like others.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # bounded by the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(definition.value)
        sequence = TaskContext.get().partitionId() << 33
        names, ids, held = [], [], 0
        for batch in batches:
            texts = (batch.column(1).slice(k, TEXTS).to_pylist() for k in range(0, len(batch), TEXTS))
            coded = (x for part in texts for x in encode(known, [t or "" for t in part]))
            for name, found in zip(batch.column(0), coded):
                names.append(name)
                ids.append(np.append(found, np.uint32(END_ID)))
                held += len(ids[-1])
                if held >= POOL_TOKENS:
                    yield from packed(names, ids, sequence)
                    sequence += held // size + size.bit_length() + 1
                    names, ids, held = [], [], 0
        if names:
            yield from packed(names, ids, sequence)

    def packed(names: list, ids: list[np.ndarray], sequence: int) -> Iterator[pa.RecordBatch]:
        pieces = balance(list(map(len, ids)), size)
        for i in range(0, len(pieces), 4096):
            part = pieces[i : i + 4096]
            doc, start, length, place, offset = zip(*part)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([names[d].as_py() for d in doc], names[0].type),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array([ids[d][s : s + n].tobytes() for d, s, n, _, _ in part], pa.binary()),
                    pa.array([len(ids[d]) for d in doc], pa.int64()),
                    pa.array([sequence + p for p in place], pa.int64()),
                    pa.array(offset, pa.int64()),
                ],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return given.mapInArrow(run, PIECES.format(id=given.schema["doc_id"].dataType.simpleString()))


def default_tokenizer() -> str:
    """The byte-level vocabulary of 50,257 ids in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every token of every document of the folder went, with a checksum of each piece."""
    pieces = pack(read_table(spark, folder, "documents"), tokenizer or default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
