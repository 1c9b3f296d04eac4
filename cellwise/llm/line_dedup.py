"""Dropping lines that many documents share.

Every line long enough is reduced to a hash of its key. The hashes are
range-partitioned and sorted by document and position, so one pass over a
partition sees the occurrences of a line in order and keeps only the first one
of each document. A line found in too many documents stays in the document
with the largest id alone. What comes back is not text but one bit per line of
each document, which the caller applies to its own copy of the texts.

A very common line is spread over ``SPREAD`` slices by document, each of which is
its own run in the sorted order; a slice passes on at most ``min_docs`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.llm.text import SPACES, ascii_lower
from cellwise.operators.sizing import written
from cellwise.sources.tables import read_table

MIN_KEY_CHARS = 20
MIN_DOCS = 3
SPREAD = 64
WORD_BITS = 64


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line as it is compared: white space stripped at both ends, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def _text_hash(text: Column) -> Column:
    # Rows that repeat an id are told apart by their text.
    return F.xxhash64(text)


def keep_bitmaps(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_KEY_CHARS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """``(doc_id, text_hash, keep)`` for every document that loses a line.

    ``keep`` has one bit per line, 64 lines to an element, set where the line
    stays; lines after the last element stay too. Documents without a row lose
    nothing. Rows with the same id count as one document. A null id counts as
    one document that never holds the largest id.
    """
    key = line_key(F.col("line"))
    lines = written(
        docs.select(F.col(doc_id).alias("doc_id"), _text_hash(F.col(text)).alias("text_hash"),
                    F.posexplode(lines_of(F.col(text))).alias("pos", "line"))
        .select("doc_id", "text_hash", "pos", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        # Two unrelated hashes: 96 bits tell any number of lines apart.
        .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"))
    )
    by_document = F.col("doc_id").desc_nulls_last()
    spread = F.pmod(F.hash("doc_id"), F.lit(SPREAD)).alias("spread")
    ordered = (
        lines.select("h1", "h2", spread, "doc_id", "pos")
        .repartitionByRange("h1", "h2", "spread")
        .sortWithinPartitions("h1", "h2", "spread", by_document, "pos")
    )
    run = Window.partitionBy("h1", "h2", "spread").orderBy(by_document)
    first_occurrences = ordered.select(
        "h1", "h2", "doc_id",
        F.row_number().over(run).alias("row"), F.rank().over(run).alias("first_row"), F.dense_rank().over(run).alias("nth_doc"),
    ).where((F.col("row") == F.col("first_row")) & (F.col("nth_doc") <= min_docs))
    common = (
        first_occurrences.groupBy("h1", "h2")
        .agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select("h1", "h2", "keeper")
    )
    dropped = lines.join(common, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    words = dropped.groupBy("doc_id", "text_hash", F.floor(F.col("pos") / WORD_BITS).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, pos % {WORD_BITS})")).alias("bits")
    )
    sparse = words.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"), F.max("word").alias("last")
    )
    keep = F.transform(
        F.sequence(F.lit(0), F.col("last")),
        lambda w: F.bitwise_not(F.coalesce(F.try_element_at("bits", w), F.lit(0).cast("bigint"))),
    )
    return sparse.select("doc_id", "text_hash", keep.alias("keep"))


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of ``text`` whose bit is set in ``keep``; all of them if it is null."""

    def stays(_line: Column, i: Column) -> Column:
        word = F.get(keep, F.floor(i / WORD_BITS).cast("int"))
        return F.coalesce(F.getbit(word, i % WORD_BITS) == 1, F.lit(True))

    lines = lines_of(text)
    return F.when(keep.isNull(), lines).otherwise(F.filter(lines, stays))


def with_kept_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "kept_lines", **limits) -> DataFrame:
    """``docs`` with the lines that stay as an array column ``into``; no row is dropped."""
    maps = keep_bitmaps(docs, doc_id, text, **limits).alias("m")
    d = docs.alias("d")
    own = F.col(f"d.`{doc_id}`"), F.col(f"d.`{text}`")
    same = own[0].eqNullSafe(F.col("m.doc_id")) & _text_hash(own[1]).eqNullSafe(F.col("m.text_hash"))
    return d.join(maps, same, "left").select("d.*", kept_lines(own[1], F.col("m.keep")).alias(into))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and dropped, and the digest of what stays, for every document of the folder."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    n = F.size(lines_of(F.col("text"))).cast("bigint")
    return with_kept_lines(docs).select(
        "doc_id",
        n.alias("n_lines"),
        (n - F.size("kept_lines")).alias("n_dropped"),
        F.sha2(F.array_join("kept_lines", "\n").cast("binary"), 256).alias("kept_sha256"),
    )
