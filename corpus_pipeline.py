"""From crawled documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and works on all that its predecessor
kept. ``run`` writes every stage's result as Parquet in the session's checkpoint folder
and reads it again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import exact_dedup, mixing, near_dedup, packing, quality
from staylens.llm.encoding import default_ranks_path
from staylens.llm.staging import stage
from staylens.sources.tables import read_source


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from ``labels``, rejects."""
    return quality.keep_accepted(spark, docs, source_dir)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat, drop and cut documents until each source has its share of all words."""
    mixed = mixing.mixed_documents(docs)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut and pack the documents' token ids into sequences of 1024."""
    return packing.pack_documents(docs, default_ranks_path())


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = read_source(spark, source_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
