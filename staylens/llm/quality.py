"""Text quality scores learned from preference pairs (Bradley-Terry ranking)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.staging import in_small_batches, stage
from staylens.sources.tables import read_source

# A document is accepted from this score on; the learned quantile is mapped to it.
ACCEPT_SCORE = 0.7

# Opponents drawn for each marked document, on average.
PAIR_ROUNDS = 4

# The accepting quantile is found to one part in this many of the marked documents.
RANK_ACCURACY = 100_000

# Characters whose shares of a text are features of their own, by group.
CHARACTER_GROUPS = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "full stop": ".",
    "comma": ",;:",
    "emphasis": "!?",
    "separator": "|/\\",
    "symbol": "#$%&*@^~=+<>_",
    "bracket": "()[]{}",
    "quote": "'\"`-",
    "line break": "\n",
}

FEATURES = [*CHARACTER_GROUPS, "repeated neighbours", "distinct words", "word length",
            "short text", "length"]


def _membership() -> np.ndarray:
    table = np.zeros((256, len(CHARACTER_GROUPS)))
    for column, characters in enumerate(CHARACTER_GROUPS.values()):
        table[[ord(c) for c in characters], column] = 1
    return table


_GROUP_OF_BYTE = _membership()


def describe(text: str | None) -> list[float]:
    """The features of one whole text; an empty or NULL text has zeros but for "short text"."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * (len(FEATURES) - 2) + [1.0, 0.0]
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = np.sqrt(counts @ _GROUP_OF_BYTE / len(raw))
    n = len(words)
    repeated = sum(map(bytes.__eq__, words, words[1:])) / n
    # Longer texts repeat more words, so the share is compared at equal length.
    distinct = math.log(len(set(words))) / math.log(n) if n > 1 else 1.0
    return [*shares.tolist(), math.sqrt(repeated), distinct, min(len(raw) / n, 40.0) / 10,
            1 / math.sqrt(n), math.log(n) / 10]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_features(texts: pd.Series) -> pd.Series:
    return texts.map(describe)


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the score at the accepting quantile."""

    weights: tuple[float, ...]
    threshold: float

    def strength(self, features: Column) -> Column:
        """The Bradley-Terry strength: the weighted sum of the features."""
        terms = [features[i] * F.lit(w) for i, w in enumerate(self.weights)]
        total = terms[0]
        for term in terms[1:]:
            total = total + term
        return total

    def score(self, features: Column) -> Column:
        """A score from 0 to 1 that passes ACCEPT_SCORE at the threshold."""
        shift = math.log(ACCEPT_SCORE / (1 - ACCEPT_SCORE)) - self.threshold
        return 1 / (1 + F.exp(-(self.strength(features) + F.lit(shift))))


def preference_pairs(marked: DataFrame, rounds: int = PAIR_ROUNDS) -> DataFrame:
    """Pairs of a good and a bad document, as the difference of their features.

    Both sides are dealt by hash into as many slots as the larger side has rows and
    meet in equal slots, so pairs grow with the smaller side and never with the
    product. Half of the pairs are turned round, which gives ``preferred`` both values.
    """
    sizes = {r["good"]: r["n"] for r in marked.groupBy("good").agg(F.count("*").alias("n")).collect()}
    slots = max([1, *sizes.values()])

    def side(good: bool, name: str) -> DataFrame:
        rows = marked.where(F.col("good") == good).withColumn(
            "round", F.explode(F.sequence(F.lit(1), F.lit(rounds))))
        return rows.select("round", F.pmod(F.xxhash64("doc_id", "round", F.lit(name)),
                                           F.lit(slots)).alias("slot"),
                           F.col("doc_id").alias(f"{name}_id"), F.col("features").alias(name))

    turned = F.pmod(F.xxhash64("good_id", "bad_id"), F.lit(2)) == 1
    difference = F.zip_with("good", "bad", lambda g, b: F.when(turned, b - g).otherwise(g - b))
    return (side(True, "good").join(side(False, "bad"), ["round", "slot"])
            .select(difference.alias("difference"),
                    F.when(turned, 0.0).otherwise(1.0).alias("preferred")))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from documents that ``labels`` marks with ``quality`` 1 (good) or 0 (bad).

    A document marked both ways is left out. Without documents of both kinds there is
    nothing to prefer, and the model accepts every text.
    """
    marks = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
             .where("low = high").select("doc_id", (F.col("low") == 1).alias("good")))
    features = in_small_batches(docs).select("doc_id", text_features("text").alias("features"))
    marked = stage(features.join(marks, "doc_id"), "quality-features")
    # Read back from files, pairs come in as many parts as their size asks for.
    pairs = stage(preference_pairs(marked), "preference-pairs").select(
        array_to_vector("difference").alias("difference"), "preferred").persist()
    try:
        if pairs.isEmpty():
            return QualityModel((0.0,) * len(FEATURES), 0.0)
        fitted = LogisticRegression(featuresCol="difference", labelCol="preferred",
                                    fitIntercept=False, regParam=1e-4, maxIter=60).fit(pairs)
    finally:
        pairs.unpersist()
    model = QualityModel(tuple(map(float, fitted.coefficients)), 0.0)
    strengths = marked.select(model.strength(F.col("features")).alias("strength"), "good")
    bad, n = strengths.agg(F.sum((~F.col("good")).cast("long")), F.count("*")).first()
    # Half way between the last rank that the bad documents fill and the next one, from a sketch of bounded size.
    ranks = [(bad - 0.5) / n, min(1.0, (bad + 0.5) / n)]
    below, above = strengths.agg(F.percentile_approx("strength", ranks, RANK_ACCURACY)).first()[0]
    threshold = (below + above) / 2
    return QualityModel(model.weights, float(threshold))


def in_held_out_fold(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never used for learning."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def corpus_model(spark: SparkSession, docs: DataFrame, source_dir: str) -> QualityModel:
    """A model from the ``labels`` of documents outside the held-out quarter."""
    labels = read_source(spark, source_dir, "labels").where(~in_held_out_fold(F.col("doc_id")))
    return train(docs, labels)


def score_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every text of ``documents`` for quality; 1 is accepted, 0 rejected."""
    docs = read_source(spark, source_dir, "documents")
    model = corpus_model(spark, docs, source_dir)
    scored = docs.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"),
                         model.score(text_features("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))


def keep_accepted(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The rows of ``docs`` whose text the model accepts, with all their columns."""
    model = corpus_model(spark, docs, source_dir)
    return docs.where(model.score(text_features("text")) >= ACCEPT_SCORE)
