"""The allowed value that was probably meant by a text that is not on its list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.operators.sizing import written

# A text may differ in so many tenths of the allowed value's characters.
DISTANCE_TENTHS = 3
# With that share, the pieces of an allowed value are never longer.
PIECE_LENGTH = 4


def trimmed(text: Column) -> Column:
    """The text without white space at either end."""
    return F.regexp_replace(text, r"^[\s\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{1c}-\x{1f}\x{85}\p{Z}]+\z", "")


def _pieces(text: Column, count: Column) -> Column:
    """The text cut into ``count`` pieces of about equal length."""
    cut = lambda i: F.floor(i * F.length(text) / count).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(text, cut(i) + 1, cut(i + 1) - cut(i)))


def _stretches(text: Column) -> Column:
    """Every stretch of up to ``PIECE_LENGTH`` characters, or the empty text itself."""
    of = lambda n: F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, F.lit(n)))
    some = [F.when(F.length(text) >= n, of(n)).otherwise(F.array().cast("array<string>")) for n in range(1, PIECE_LENGTH + 1)]
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.array_distinct(F.concat(*some)))


def suggest_values(entries: DataFrame, lists: DataFrame, name: str) -> DataFrame:
    """``entries`` with ``suggestion`` and ``distance``: the nearest allowed value of the list that the column ``name`` names.

    ``lists`` has ``name`` and ``allowed``, an array. Texts compare without white space at the ends and without case. Ties go to
    the first in the list; both columns are null where every allowed value is too far away. An allowed value
    that may differ in d characters is cut into d + 1 pieces, one of which a near text must hold unchanged. So a text meets only
    allowed values that share a piece with it, and equal entries are looked up once.
    """
    spread = lists.select(name, F.posexplode("allowed").alias("place", "suggestion")).where("suggestion is not null")
    reach = F.floor(F.length(trimmed(F.col("suggestion"))) * DISTANCE_TENTHS / 10).cast("int")
    allowed = spread.withColumns({"near": F.lower(trimmed(F.col("suggestion"))), "reach": reach})
    index = written(allowed.withColumn("piece", F.explode(F.array_distinct(_pieces(F.col("near"), F.col("reach") + 1)))))
    longest = index.groupBy(name).agg(F.max(F.length("near") + F.col("reach")).alias("longest"))
    asked = written(entries.select(name, "value").where("value is not null").distinct())
    short = asked.withColumn("text", F.lower(trimmed(F.col("value")))).join(longest, name).where(F.length("text") <= F.col("longest"))
    met = short.withColumn("piece", F.explode(_stretches(F.col("text")))).join(index, [name, "piece"])
    close = F.abs(F.length("text") - F.length("near")) <= F.col("reach")
    near = (
        met.where(close).select(name, "value", "text", "near", "reach", "place", "suggestion").distinct()
        .withColumn("distance", F.levenshtein("text", "near")).where("distance <= reach")
    )
    best = near.groupBy(name, "value").agg(F.min(F.struct("distance", "place", "suggestion")).alias("best"))
    found = written(best.select(name, "value", "best.suggestion", "best.distance"))
    return entries.join(found, [name, "value"], "left")
