"""Streaming jobs equal their batch counterparts, across a restart."""

import tempfile

from pyspark.sql import functions as F

from staylens import jobs
from staylens.plans import gold, silver
from staylens.plans.sentiment import score_reviews
from staylens.schemas import REGISTRY_BRONZE, REVIEWS_BRONZE
from staylens.streaming import reviews as rs
from staylens.streaming import upserts as up
from staylens.streaming import versioned as vt


def _two_halves(spark, table, schema, start):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = table.withColumn("__p", F.pmod(F.xxhash64(*table.columns), F.lit(4)))
    for stage, group in enumerate(((0, 1), (2, 3))):
        for p in group:
            parts.where(F.col("__p") == p).drop("__p").coalesce(1).write.parquet(f"{base}/in/p={p}")
        src = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
               .option("recursiveFileLookup", "true").parquet(f"{base}/in"))
        start(src, f"{base}/out", f"{base}/ckpt").awaitTermination()
    return f"{base}/out"


def test_registry_upsert_equals_refresh(spark, odd_dir):
    raw = jobs.registry_raw(spark, odd_dir)
    out = _two_halves(spark, raw, REGISTRY_BRONZE, up.registry_upsert_stream)
    expected = silver.silver_registry(raw)
    got = vt.read_latest(spark, out, expected.schema, "registration_number")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_monthly_volume_ignores_arrival_order(spark, small_dir):
    raw = jobs.reviews_raw(spark, small_dir)
    out = _two_halves(spark, raw, REVIEWS_BRONZE, rs.monthly_volume_stream)
    got = {r.month: r.review_rows for r in vt.read_latest(spark, out, rs.MONTHLY_VOLUME_SCHEMA, "month").collect()}
    usable = silver.usable_reviews(raw).withColumn("d", F.try_to_date("date", "yyyy-MM-dd")).where("d is not null")
    expected = {r.m: r.n for r in usable.groupBy(F.trunc("d", "month").alias("m")).agg(F.count("*").alias("n")).collect()}
    assert got == expected


def test_sentiment_stream_stores_each_review_with_the_score_of_its_text(spark, small_dir):
    rows = jobs.reviews_raw(spark, small_dir).where("id IS NOT NULL").limit(300)
    # Made-up second versions of the same reviews: which one is stored must not matter to its score.
    raw = rows.unionByName(rows.withColumn("comments", F.lit("Terrible and dirty, a bad place."))).persist()
    model, lexicon = jobs.language_model(spark, small_dir), jobs.sentiment_lexicon(spark, small_dir)
    out = _two_halves(spark, raw, REVIEWS_BRONZE,
                      lambda source, table, ckpt: rs.review_sentiment_stream(source, table, ckpt, model, lexicon))
    stored = rs.read_sentiment_table(spark, out)
    ids = raw.transform(silver.usable_reviews).select("id").distinct().count()
    assert stored.count() == stored.select("review_id").distinct().count() == ids
    again = score_reviews(stored.select("listing_id", "review_id", "review_date", "reviewer_id", "processed_comments"),
                          model, lexicon)
    columns = ["review_id", "sentiment_score", "sentiment_label"]
    assert sorted(map(tuple, again.select(columns).collect())) == sorted(map(tuple, stored.select(columns).collect()))

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rs.label_counts_stream(spark, out, f"{base}/out", f"{base}/ckpt").awaitTermination()
    counts = vt.read_latest(spark, f"{base}/out", rs.LABEL_COUNTS_SCHEMA, "listing_id")
    assert sorted(map(tuple, counts.collect()), key=repr) == sorted(
        map(tuple, gold.review_label_counts(stored).collect()), key=repr)


def test_streamed_reviews_are_deduplicated_once_however_often_scoring_reads_them(spark, small_dir):
    model, lexicon = jobs.language_model(spark, small_dir), jobs.sentiment_lexicon(spark, small_dir)
    raw = jobs.reviews_raw(spark, small_dir)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw.write.parquet(f"{base}/in")
    query = rs.review_sentiment_stream(spark.readStream.schema(REVIEWS_BRONZE).parquet(f"{base}/in"),
                                       f"{base}/out", f"{base}/ckpt", model, lexicon)
    query.awaitTermination()
    stored = rs.read_sentiment_table(spark, f"{base}/out").count()
    updated = sum(state.numRowsUpdated for step in query.recentProgress for state in step.stateOperators)
    assert updated == stored > 0
