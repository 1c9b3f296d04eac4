"""Mixing a corpus to target weights when documents belong to domains only in part.

A labelled table names the domain of some documents. A classifier trained on them gives
every document a probability for each domain, and a document's tokens count
towards the domains in these shares. The rates at which documents are read are
then fitted by least squares: starting from one reading of everything, damped
Newton steps change one pull per domain, and rates are clipped to the allowed range, until the
expected tokens of every domain match the targets as nearly as they can.

A step needs a few sums per domain, so a round is one
aggregation over the corpus and the rates themselves are never collected: they
follow from a document's probabilities and a few numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.text import ascii_lower, free_name
from cellwise.operators.sizing import written
from cellwise.sources.tables import read_table

# Domains of the labelled table, and the share of the tokens that each should have.
DOMAINS = ("good", "poor", "toxic")
WEIGHTS = (0.95, 0.05, 0.0)

# Labelled documents that the classifier is trained on, at most.
TRAIN_ROWS = 20_000
WORD_SLOTS = 1 << 16
# Documents are read at most this often.
MAX_RATE = 1.0
# Weight of staying near one reading against matching the targets.
STAY_NEAR = 1e-3
# The fit ends when a round brings it closer by less than this share of all tokens.
TOLERANCE = 1e-6


def domain_of(labels: DataFrame) -> Column:
    """Index of a labelled document's domain: toxic ones are a domain whatever their quality."""
    return (
        F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 1, 0).when(F.col("quality") == 0, 1).cast("double")
    )


def _words(text: Column) -> Column:
    """Words of letters and digits with A-Z lower-cased; none for null."""
    text = F.coalesce(text, F.lit(""))
    # The built-in lower-casing is faster, and does the same where every character is one byte.
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(ascii_lower(text))
    return F.array_remove(F.split(lowered, r"[^\p{L}\p{N}]+"), "")


@dataclass
class DomainModel:
    """Probabilities of the domains from the words of a text."""

    words: LogisticRegressionModel
    slots: int

    def add(self, docs: DataFrame, text: str, shares: str, tokens: str) -> DataFrame:
        """``docs`` with the probabilities as an array ``shares`` and the number of words as ``tokens``."""
        w, f, raw, p, y = (free_name(docs, f"mix_{n}") for n in ("words", "features", "raw", "shares", "domain"))
        counted = HashingTF(numFeatures=self.slots, binary=True, inputCol=w, outputCol=f).transform(docs.withColumn(w, _words(F.col(text))))
        model = self.words.copy().setFeaturesCol(f).setRawPredictionCol(raw).setProbabilityCol(p).setPredictionCol(y)
        return model.transform(counted).select(
            *[docs[c] for c in docs.columns], vector_to_array(p).alias(shares), F.size(w).cast("bigint").alias(tokens)
        )


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", max_rows: int = TRAIN_ROWS) -> DomainModel:
    """A classifier of domains from at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    Documents without a label or with labels of several domains are left out. Every domain
    also gets an empty text of next to no weight, so domains without a document are known, if unlikely.
    """
    known = (
        labels.select("doc_id", domain_of(labels).alias("y"))
        .where("doc_id is not null and y is not null")
        .groupBy("doc_id").agg(F.min("y").alias("y"), F.max("y").alias("other"))
        .where("y = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select(F.col("doc_id").alias("id"), "y")
    )
    given = docs.select(F.col(doc_id).alias("id"), _words(F.col(text)).alias("words"))
    sample = given.join(F.broadcast(known), "id").select("words", "y", F.lit(1.0).alias("weight"))  # a sample of fixed bound
    blank = docs.sparkSession.createDataFrame([([], float(k), 1e-3) for k in range(len(DOMAINS))], "words array<string>, y double, weight double")
    counted = HashingTF(numFeatures=WORD_SLOTS, binary=True, inputCol="words", outputCol="features").transform(sample.unionByName(blank))
    fit = LogisticRegression(labelCol="y", weightCol="weight", family="multinomial", regParam=1e-3, standardization=False, maxIter=60)
    return DomainModel(fit.fit(written(counted.select("features", "y", "weight"))), WORD_SLOTS)


def rate(shares: Column, pull: Sequence[float], max_rate: float = MAX_RATE) -> Column:
    """How often a document is read: one reading, moved by the pull of its domains, within the allowed range."""
    moved = sum((F.get(shares, F.lit(k)) * float(x) for k, x in enumerate(pull)), F.lit(1.0))
    return F.greatest(F.lit(0.0), F.least(F.lit(float(max_rate)), moved))


def fit_rates(corpus: DataFrame, shares: str, tokens: str, weights: Sequence[float] = WEIGHTS, max_rate: float = MAX_RATE) -> np.ndarray:
    """The pull of each domain for which the expected tokens match the targets best.

    The total is set by the domain with the largest weight, which is to be read once as a whole.
    """
    n = len(weights)
    share = [F.get(F.col(shares), F.lit(k)) for k in range(n)]
    have = np.array(corpus.agg(*[F.coalesce(F.sum(F.col(tokens) * s), F.lit(0.0)) for s in share]).first(), float)
    weights = np.array(weights, float)
    target = weights * have[weights.argmax()] / weights.max()
    total = max(have.sum(), 1.0)

    def state(pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What is missing per domain, and how fast it falls with the pull of each."""
        r = rate(F.col(shares), pull, max_rate)
        free = ((r > 0) & (r < max_rate)) | (F.lit(not pull.any()))
        sums = [F.sum(F.col(tokens) * r * s) for s in share]
        bends = [F.sum(F.when(free, F.col(tokens) * a * b)) for a in share for b in share]
        row = [float(x or 0) for x in corpus.agg(*sums, *bends).first()]
        missing = (target - np.array(row[:n])) / total - STAY_NEAR * pull
        return missing, np.array(row[n:]).reshape(n, n) / total

    pull = np.zeros(n)
    missing, bend = state(pull)
    step = 1.0
    while step > 1e-3 and np.abs(missing).max() > TOLERANCE:
        trial = pull + step * np.linalg.solve(bend + STAY_NEAR * np.eye(n), missing)
        after, trial_bend = state(trial)
        if np.linalg.norm(after) < np.linalg.norm(missing):
            closer = np.linalg.norm(missing) - np.linalg.norm(after)
            pull, missing, bend, step = trial, after, trial_bend, min(1.0, 2 * step)
            if closer < TOLERANCE:
                break
        else:
            step /= 2
    return pull


def copies(rate_: Column, *key: Column) -> Column:
    """A whole number of readings whose mean is the rate, drawn by a hash of ``key``."""
    draw = F.pmod(F.xxhash64(*key), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate_ + draw).cast("int")


def mixed(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
    weights: Sequence[float] = WEIGHTS, max_rate: float = MAX_RATE,
) -> DataFrame:
    """``docs`` with the columns of the mix added as one struct ``mix``: tokens, shares, rate, copies.

    A null or empty text has no tokens and keeps a rate like any other. Repeated rows are drawn alike. Without
    labels all domains are equally likely. A column ``mix`` of ``docs`` is replaced.
    """
    docs = docs.drop("mix")
    shares, tokens = free_name(docs, "mix_domain_shares"), free_name(docs, "mix_tokens")
    corpus = written(train(docs, labels, doc_id, text).add(docs, text, shares, tokens))
    pull = fit_rates(corpus, shares, tokens, weights, max_rate)
    r = rate(F.col(shares), pull, max_rate)
    mix = F.struct(
        F.col(tokens).alias("tokens"), F.col(shares).alias("shares"), r.alias("rate"),
        copies(r, F.col(doc_id), F.col(shares)).alias("copies"),
    )
    return corpus.withColumn("mix", mix).drop(shares, tokens)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, domain shares, rate and number of readings of every document of the folder."""
    found = mixed(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels"))
    return found.select("doc_id", "mix.*")
