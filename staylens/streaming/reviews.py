"""Streaming review jobs: sentiment scoring, per-listing label counts, monthly volume.

* Sentiment: rows are cleaned and filtered as the silver refresh does, and the
  first kept row of each review id passes a streaming deduplication (its state
  holds the ids seen). ``foreachBatch`` scores the batch and writes it to the
  folder ``batch_id=<n>`` of the sentiment table, overwriting it on replay, so
  no id is written twice and none is lost across restarts.
* Label counts: the sentiment table is read as a stream, deduplicated by review
  id (so a replayed batch is never counted twice) and counted per listing.
* Monthly volume: usable rows with an ISO date are counted per month; there is
  no watermark, so rows count however late they arrive (the state holds one row
  per month).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staylens.functions import values as vx
from staylens.operators.language import LanguageModel
from staylens.plans import gold, silver
from staylens.plans.sentiment import score_reviews
from staylens.schemas import SENTIMENT_SCHEMA
from staylens.streaming import versioned as vt

SENTIMENT_STREAM_SCHEMA = T.StructType(SENTIMENT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def _usable(raw_stream: DataFrame) -> DataFrame:
    return silver.usable_reviews(raw_stream)


def review_sentiment_stream(raw_stream: DataFrame, table_path: str, checkpoint: str,
                            model: LanguageModel, lexicon: DataFrame,
                            available_now: bool = True) -> StreamingQuery:
    """Score each review id once, on the first kept row seen, and append it to the table."""
    kept = _usable(raw_stream).where(F.col("id").isNotNull())
    first = kept.dropDuplicates(["id"]).select(
        "listing_id", F.col("id").alias("review_id"),
        vx.parse_date(F.col("date")).alias("review_date"), "reviewer_id", "processed_comments")

    def score(batch: DataFrame, batch_id: int) -> None:
        # Scoring reads the batch three times, and all reads must see the same copy of each review. Spark finds
        # persisted rows for the first read only and would deduplicate again for the others. Should an
        # executor lose these rows, the batch fails and a restarted stream repeats it.
        once = batch.localCheckpoint(storageLevel=StorageLevel.MEMORY_AND_DISK)
        scored = score_reviews(once, model, lexicon)
        scored.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")

    writer = (first.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(score))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_sentiment_table(spark, table_path: str) -> DataFrame:
    """The streamed sentiment table without its batch folders' column."""
    return spark.read.schema(SENTIMENT_STREAM_SCHEMA).parquet(table_path).drop("batch_id")


def label_counts_stream(spark, sentiment_path: str, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running per-listing totals of scored reviews and of each label."""
    rows = (spark.readStream.schema(SENTIMENT_STREAM_SCHEMA).parquet(sentiment_path)
            .dropDuplicates(["review_id"]))
    counts = gold.review_label_counts(rows)

    def publish(batch: DataFrame, batch_id: int) -> None:
        vt.write_changes(batch, table_path, batch_id)

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def monthly_volume_stream(raw_stream: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Usable review rows per calendar month of their ISO date, late rows included."""
    d = vx.parse_date(F.col("date"), strict=False)
    rows = _usable(raw_stream).withColumn("__d", d).where(F.col("__d").isNotNull())
    counts = rows.groupBy(vx.month_start(F.col("__d")).alias("month")).agg(
        F.count(F.lit(1)).alias("review_rows"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        vt.write_changes(batch, table_path, batch_id)

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


LABEL_COUNTS_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()), T.StructField("total_reviews", T.LongType()),
    T.StructField("positive", T.LongType()), T.StructField("negative", T.LongType()),
    T.StructField("neutral", T.LongType()), T.StructField("non_english", T.LongType())])

MONTHLY_VOLUME_SCHEMA = T.StructType([T.StructField("month", T.DateType()),
                                      T.StructField("review_rows", T.LongType())])
