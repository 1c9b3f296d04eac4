"""Judging page addresses by lists of hosts and paths.

Every address is expanded into the expressions a rule could be written as: each
suffix of its host with each prefix of its path. Expressions and rules meet in an
equi-join on a short prefix of their digests, which keeps the join key small for
lists of any length; the full digest then confirms the match, and the longest
rule that fits decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.sources.tables import read_table

# Hex digits of a digest that rules and expressions are joined on: 32 bits.
SHORT_DIGITS = 8

# Host and path of each rule, with the verdict it gives.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def _host_suffixes(host: Column) -> Column:
    labels = F.split(host, r"\.", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` added; columns of these names are replaced.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all
    subdomains of it when the address's path starts with the rule's path. The
    longest rule wins; of one rule listed with both verdicts, ``block`` does. An
    address that no rule fits gets ``default`` and a null rule. Rules with a
    null part are no rules. Equal addresses are judged once.
    """
    listed = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
        .select(F.concat("host", "path").alias("rule"), F.length("path").alias("path_length"), "verdict")
        .groupBy("rule", "path_length").agg(F.max("verdict").alias("verdict"))
        .withColumn("digest", F.sha2(F.col("rule").cast("binary"), 256))
        .withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    )
    # One number per length of a rule's path, bounded by the longest path on the list.
    lengths = sorted(r[0] for r in listed.select("path_length").distinct().collect())

    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    addresses = judged.select("host", "path").distinct()
    prefixes = F.filter(
        F.array(*[F.struct(F.lit(n).alias("length"), F.substring("path", 1, n).alias("text")) for n in lengths])
        if lengths else F.expr("cast(array() as array<struct<length:int,text:string>>)"),
        lambda p: F.length("path") >= p["length"],
    )
    expressions = (
        addresses.select("host", "path", F.explode(_host_suffixes(F.col("host"))).alias("suffix"), prefixes.alias("prefixes"))
        .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
        .select("host", "path", F.sha2(F.concat("suffix", "prefix.text").cast("binary"), 256).alias("full"))
        .withColumn("short", F.substring("full", 1, SHORT_DIGITS))
    )
    verdicts = (
        expressions.join(listed, "short")
        .where(F.col("full") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    return judged.join(verdicts, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page of the folder."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )
