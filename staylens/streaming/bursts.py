"""Bursts of reviews per listing, kept up to date while reviews arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions import values as vx
from staylens.plans import silver
from staylens.streaming import versioned as vt

LONGEST_GAP_DAYS = 7
LEAST_REVIEWS = 3

_ROWS = "listing_id long, id long, reviewer_id long, day date"
_BURSTS = "listing_id long, bursts array<struct<first_date: date, last_date: date, reviews: long, reviewers: long>>"


def dated_reviews(raw: DataFrame) -> DataFrame:
    """Usable review rows with a date: (listing_id, id, reviewer_id, day), each once."""
    return (silver.usable_reviews(raw)
            .select("listing_id", "id", "reviewer_id", vx.parse_date(F.col("date"), strict=False).alias("day"))
            .dropna(subset=["listing_id", "id", "day"]))


def review_bursts(rows: DataFrame) -> DataFrame:
    """Runs of a listing's reviews with at most 7 days between neighbours and at least 3 reviews.

    The runs are found on the listing's days, of which there are few however many reviews it has.
    """
    by_day = Window.partitionBy("listing_id").orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(by_day)) > LONGEST_GAP_DAYS, F.lit(True))
    days = rows.select("listing_id", "day").distinct().withColumn("start", F.when(starts, F.col("day")))
    days = days.withColumn("first_date", F.last("start", ignorenulls=True).over(by_day)).drop("start")
    return rows.join(days, ["listing_id", "day"]).groupBy("listing_id", "first_date").agg(
        F.max("day").alias("last_date"), F.count_distinct("id").alias("reviews"),
        F.count_distinct("reviewer_id").alias("reviewers")).where(F.col("reviews") >= LEAST_REVIEWS)


def review_bursts_stream(raw_stream: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Store arriving reviews and correct the bursts of their listings.

    There is no watermark: a late review can lengthen a burst or join two. Each micro-batch stores its
    rows, then works out the bursts of the listings in it from all their rows; a batch repeated
    after a failure overwrites what it stored.
    """
    history = f"{table_path.rstrip('/')}/reviews"

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.distinct().write.mode("overwrite").parquet(f"{history}/batch={batch_id}")
        rows = spark.read.schema(_ROWS).parquet(history)
        touched = spark.read.schema(_ROWS).parquet(f"{history}/batch={batch_id}").select("listing_id").distinct()
        bursts = review_bursts(rows.select("listing_id", "id", "reviewer_id", "day").distinct()
                               .join(touched, "listing_id", "left_semi"))
        found = F.collect_list(F.struct("first_date", "last_date", "reviews", "reviewers"))
        vt.write_changes(bursts.groupBy("listing_id").agg(found.alias("bursts")), f"{table_path}/bursts", batch_id)

    writer = dated_reviews(raw_stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_bursts(spark: SparkSession, table_path: str) -> DataFrame:
    """The bursts as of the last micro-batch."""
    schema = spark.createDataFrame([], _BURSTS).schema
    latest = vt.read_latest(spark, f"{table_path}/bursts", schema, "listing_id")
    return latest.select("listing_id", F.explode("bursts").alias("burst")).select("listing_id", "burst.*")
