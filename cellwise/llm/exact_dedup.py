"""Exact duplicates by partitioning texts on their bytes, most significant first.

All documents start in one group. Each round cuts the next bytes off every text
that is still in a group with others and splits the groups by those bytes.
A document alone in its group is done: nothing equals it. A group whose texts
have ended is done as well: its texts agreed on every byte, so they are equal,
and no digest is needed to say so. Later rounds cut longer pieces, so the rounds
grow with the logarithm of the longest repeated text.

Groups are counted with a partial aggregation, one row per group and task, and
their members follow in a join that adaptive execution splits when one group
holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.text import without_spaces
from cellwise.operators.sizing import written
from cellwise.sources.tables import read_table

# Bytes compared in the first round, and the growth from round to round.
FIRST_BYTES = 32
GROWTH = 4


def equal_groups(texts: DataFrame) -> DataFrame:
    """``(row, equals)`` for every row of ``texts`` (``row, rest binary``) that is equal to another.

    ``equals`` is the smallest row number among the equal texts.
    """
    width, open_rows, ended = FIRST_BYTES, texts.withColumn("equals", F.lit(0).cast("bigint")), []
    while True:
        cut = open_rows.select(
            "row", "equals", F.substring("rest", 1, width).alias("head"), F.expr(f"substring(rest, {width + 1})").alias("rest")
        )
        groups = (
            cut.groupBy("equals", "head")
            .agg(F.min("row").alias("next"), F.count("*").alias("n"))
            .where(F.col("n") > 1)
            .select("equals", "head", "next")
        )
        split = written(
            cut.join(groups, ["equals", "head"]).select(
                "row", F.col("next").alias("equals"), "rest", (F.octet_length("head") < width).alias("ended")
            )
        )
        ended.append(split.where("ended").select("row", "equals"))
        open_rows = split.where("NOT ended").select("row", "rest", "equals")
        if open_rows.isEmpty():
            break
        width *= GROWTH
    found = ended[0]
    for more in ended[1:]:
        found = found.unionByName(more)
    return found


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept`` and the ``carry`` columns.

    Texts are equal when they are identical without white space; null counts as
    empty. Of equal texts the row with the most characters in the original text
    stays, then the one with the smallest id, a null id last; of rows equal in
    both, exactly one stays. ``keep_id`` is the id of the row that stays.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = written(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(doc_id).alias("doc_id"),
            F.char_length(body).alias("n_chars"),
            *[F.col(c).alias(f"carry_{i}") for i, c in enumerate(carry)],
            without_spaces(body).cast("binary").alias("rest"),
        )
    )
    groups = equal_groups(rows.select("row", "rest"))
    members = written(
        rows.drop("rest").join(groups, "row", "left").withColumn("equals", F.coalesce("equals", "row"))
    )
    best = F.min_by(
        F.struct("row", "doc_id"), F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
    )
    stays = members.groupBy("equals").agg(best.alias("best"), F.count("*").alias("group_size"))
    return members.join(stays, "equals").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        *[F.col(f"carry_{i}").alias(c) for i, c in enumerate(carry)],
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stands for each document of the folder, and a digest of its normalised text."""
    normal = without_spaces(F.coalesce(F.col("text"), F.lit("")))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.sha2(normal.cast("binary"), 256).alias("text_sha256")
    )
    return exact_duplicates(docs, carry=["text_sha256"])
