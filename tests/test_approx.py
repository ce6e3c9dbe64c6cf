"""Sketch-based reports stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from staylens import jobs
from staylens.plans import reports


def test_top_reviewers_estimates(spark, small_dir):
    reviews = jobs.clean_reviews(spark, small_dir)
    n = reviews.count()
    busy = spark.range(n).select((F.col("id") % 7).alias("reviewer_id"))  # seven made-up busy reviewers
    rows = reviews.select("reviewer_id").unionByName(busy)
    exact = {r.reviewer_id: r.c for r in rows.groupBy("reviewer_id").agg(F.count("*").alias("c")).collect()}
    for tracked, found in ((100, 7), (10_000, 20)):
        est = {r.reviewer_id: r.approx_reviews for r in reports.approx_top_reviewers(rows, tracked=tracked).collect()}
        assert set(range(7)) <= set(est) and len(est) >= found
        assert all(abs(c - exact[rid]) <= 3.5 / tracked * 2 * n for rid, c in est.items())


def test_distinct_and_quantiles(spark, small_dir):
    listings = jobs.clean_listings(spark, small_dir)
    q = reports.approx_price_quantiles_by_room_type(listings).collect()
    for r in q:
        assert r.p25 <= r.p50 <= r.p75 <= r.p90
    cols = reports.approx_column_distinct_counts({"listings_raw": jobs.listings_raw(spark, small_dir)}).collect()
    raw = jobs.listings_raw(spark, small_dir)
    for r in cols:
        exact = raw.select(r.column_name).where(F.col(r.column_name).isNotNull()).distinct().count()
        assert abs(r.approx_distinct - exact) <= 0.05 * exact + 2


def test_sample_is_seeded_and_partition_free(spark, small_dir):
    reviews = jobs.clean_reviews(spark, small_dir)
    a = {r.review_id for r in reports.sample_reviews(reviews, 0.1, 7).collect()}
    b = {r.review_id for r in reports.sample_reviews(reviews.repartition(3), 0.1, 7).collect()}
    n = reviews.count()
    assert a == b and abs(len(a) - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5
