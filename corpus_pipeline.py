"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
step before it kept and the folder of landed tables, and returns its own result,
which is written and read again before the next step starts. Every stage but the
last returns documents, with the columns they came with:

1. ``quality`` drops documents that read like junk;
2. ``common_lines`` drops lines that many documents share;
3. ``near_duplicates`` keeps one document of each group of near copies;
4. ``mix`` reads documents as often as the target weights of their domains ask for;
5. ``pack`` puts the tokens of all documents left into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm import line_dedup, mixing, packing, quality, simhash
from cellwise.llm.text import free_name
from cellwise.operators.sizing import written
from cellwise.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold, empty ones scored like others."""
    score = free_name(docs, "quality_score")
    trees = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return quality.with_scores(docs, trees, into=score).where(F.col(score) >= quality.KEEP_SCORE).drop(score)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share; ``n_chars`` follows the text.

    A document that loses nothing keeps its text as it was, null included.
    """
    kept = free_name(docs, "kept_lines")
    text = F.when(F.size(kept) < F.size(line_dedup.lines_of(F.col("text"))), F.array_join(kept, "\n")).otherwise(F.col("text"))
    changed = line_dedup.with_kept_lines(docs, into=kept).withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, a null id last."""
    row, fingerprint = free_name(docs, "simhash_row"), free_name(docs, "simhash")
    marked = written(simhash.with_fingerprints(docs.withColumn(row, F.monotonically_increasing_id()), into=fingerprint))
    own = marked.select(F.col(row).alias("row"), "doc_id", F.col(fingerprint).alias("fingerprint"))
    groups = simhash.group_fingerprints(own, "row")
    stays = (
        own.join(groups, own["fingerprint"] == groups["fp"])
        .groupBy("component_id")
        .agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("stays"))
    )
    return marked.join(stays, marked[row] == stays["stays"], "left_semi").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their rate says; with the default range that is once or not at all."""
    given = docs.withColumnRenamed("mix", original := free_name(docs, "_mix")) if "mix" in docs.columns else docs
    found = mixing.mixed(given, read_table(spark, sf_dir, "labels")).where("mix.copies > 0")
    repeated = found.withColumn("mix", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies")))).drop("mix")
    return (repeated.withColumnRenamed(original, "mix") if "mix" in docs.columns else repeated).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids and their places in training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality", keep_quality),
    ("common_lines", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_domains),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of the folder taken through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
