"""Incremental review sentiment: score only reviews the sentiment table lacks.

The sentiment table is append-only. Each run anti-joins the clean reviews
against the table's review ids, scores the rest and writes them once (so the
anti join and the scoring run once). Existing rows are never updated or
deleted, so an edited review keeps its first score. A run stopped before its
write is complete leaves the table unchanged, and the rerun appends exactly the
missing ids. The table is bucketed by review id: a run shuffles the delivered
reviews, never the stored ones. :func:`sync_review_sentiment` is the job for a table
that must follow edits and removals instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.joins import anti_join_new
from staylens.operators.language import LanguageModel
from staylens.operators.text_analysis import analyze_text
from staylens.schemas import SENTIMENT_COLUMNS, SENTIMENT_SCHEMA
from staylens.sources.tables import TableStore

SENTIMENT_LAYER, SENTIMENT_TABLE = "gold", "reviews_sentiment"


def store_reviews(store: TableStore, reviews: DataFrame, name: str = "reviews_silver") -> DataFrame:
    """Replace a table of clean reviews and return it, laid out so that scoring does not shuffle its texts.

    Choosing the newest row per id or joining on it has grouped the reviews by id already.
    """
    store.replace(reviews, "silver", name, bucket_by="review_id", grouped=True)
    return store.read_bucketed("silver", name, "review_id")


def score_reviews(reviews: DataFrame, model: LanguageModel, lexicon: DataFrame) -> DataFrame:
    """The nine sentiment columns for every clean review with a non-null review_id."""
    scored = analyze_text(reviews, "review_id", "processed_comments", model, lexicon, cleaned=True)
    return scored.select(*SENTIMENT_COLUMNS)


def unscored_reviews(reviews: DataFrame, sentiment_ids: DataFrame, null_aware: bool = False) -> DataFrame:
    """Clean reviews whose review_id is not yet in the sentiment table.

    By default NULL ids are ignored on both sides; ``null_aware=True`` gives
    SQL ``review_id NOT IN (...)`` semantics.
    """
    return anti_join_new(reviews, sentiment_ids, "review_id", null_aware=null_aware)


def append_review_sentiment(spark: SparkSession, reviews: DataFrame, store: TableStore,
                            model: LanguageModel, lexicon: DataFrame,
                            layer: str = SENTIMENT_LAYER, name: str = SENTIMENT_TABLE) -> DataFrame:
    """Score the clean reviews not yet in the sentiment table and append them.

    Returns the rows this run appended, as stored.
    """
    new = reviews.where(F.col("review_id").isNotNull())
    if store.exists(layer, name):
        existing = store.read_bucketed(layer, name, "review_id", SENTIMENT_SCHEMA).select("review_id")
        new = unscored_reviews(new, existing)
    return store.append(score_reviews(new, model, lexicon), layer, name, bucket_by="review_id", grouped=True)


def sync_review_sentiment(spark: SparkSession, reviews: DataFrame, store: TableStore,
                          model: LanguageModel, lexicon: DataFrame,
                          layer: str = SENTIMENT_LAYER, name: str = SENTIMENT_TABLE) -> DataFrame:
    """Make the sentiment table hold exactly today's clean reviews, scoring only changed texts.

    New and edited reviews are scored, reviews no longer delivered go, and the rest keep their
    scores but take today's other columns. NULL review ids are left out. A run that stops leaves
    the table as it was and can be repeated. Returns the changes: ``review_id``, ``action``
    (added, rescored or removed) and ``sentiment_label``, NULL when removed.
    """
    today = reviews.where(F.col("review_id").isNotNull())
    stored = store.read_bucketed(layer, name, "review_id", SENTIMENT_SCHEMA)
    scores = stored.select("review_id", F.col("processed_comments").alias("__text"), "results",
                           "detected_lang", "sentiment_score", "sentiment_label")
    matched = today.join(scores, "review_id", "left")
    same = F.col("__text").eqNullSafe(F.col("processed_comments")) & F.col("results").isNotNull()
    action = F.when(F.col("results").isNull(), "added").otherwise("rescored").alias("action")
    stale = store_reviews(store, matched.where(~same).select(*today.columns, action), f"{name}_stale")
    scored = score_reviews(stale.drop("action"), model, lexicon)
    actions = stale.select("review_id", "action")
    removed = stored.join(today, "review_id", "left_anti").select(
        *SENTIMENT_COLUMNS, F.lit("removed").alias("action"))
    changes = scored.join(actions, "review_id").select(*SENTIMENT_COLUMNS, "action").unionByName(removed)
    log = store.append(changes, layer, f"{name}_changes")
    kept = matched.where(same).select(*SENTIMENT_COLUMNS)
    current = log.where(F.col("action") != "removed").select(*SENTIMENT_COLUMNS)
    store.replace(kept.unionByName(current), layer, name, bucket_by="review_id")
    return log.select("review_id", "action",
                      F.when(F.col("action") != "removed", F.col("sentiment_label")).alias("sentiment_label"))


def replay_sentiment_batches(spark: SparkSession, batches: list[DataFrame], store: TableStore,
                             model: LanguageModel, lexicon: DataFrame,
                             layer: str = SENTIMENT_LAYER, name: str = SENTIMENT_TABLE) -> DataFrame:
    """Run the incremental append once per batch; report rows appended and the table total."""
    rows = []
    for i, batch in enumerate(batches, start=1):
        appended = append_review_sentiment(spark, batch, store, model, lexicon, layer, name).count()
        total = store.read(layer, name, SENTIMENT_SCHEMA).count()
        rows.append((i, appended, total))
    schema = T.StructType([T.StructField("batch", T.IntegerType()),
                           T.StructField("appended", T.LongType()),
                           T.StructField("total", T.LongType())])
    return spark.createDataFrame(rows, schema)
