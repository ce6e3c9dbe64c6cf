"""Append-only sentiment table and the two forms of the new-key difference."""

import tempfile

from pyspark.sql import functions as F

from staylens import jobs
from staylens.operators.joins import anti_join_new
from staylens.plans import sentiment as sent
from staylens.sources.tables import TableStore

REVIEW_SCHEMA = "listing_id long, review_id long, review_date date, reviewer_id long, processed_comments string"


def _reviews(spark, rows):
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def test_appends_only_unseen_ids(spark, small_dir):
    model = jobs.language_model(spark, small_dir)
    lexicon = jobs.sentiment_lexicon(spark, small_dir)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    import datetime as dt
    d = dt.date(2024, 1, 1)
    # Made-up reviews; id 2 comes back edited and must keep its first score.
    first = _reviews(spark, [(1, 1, d, 5, "What a lovely clean flat, great host"),
                             (1, 2, d, 6, "Terrible dirty room and a rude host")])
    second = _reviews(spark, [(1, 2, d, 6, "Edited: actually a lovely, great stay"),
                              (2, 3, d, 7, "Quiet and comfortable, would recommend"),
                              (2, None, d, 8, "No id on this one")])
    counts = []
    for batch in (first, second, second):
        counts.append(sent.append_review_sentiment(spark, batch, store, model, lexicon).count())
    assert counts == [2, 1, 0]
    table = store.read(sent.SENTIMENT_LAYER, sent.SENTIMENT_TABLE)
    assert sorted(r.review_id for r in table.collect()) == [1, 2, 3]
    kept = table.where(F.col("review_id") == 2).first()
    assert kept.processed_comments.startswith("Terrible")


def test_anti_join_forms(spark):
    source = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    target = spark.createDataFrame([(1,), (None,)], "k long")
    assert anti_join_new(source, target, "k", null_aware=True).count() == 0
    assert sorted(r.k for r in anti_join_new(source, target, "k").collect()) == [2]
    empty = spark.createDataFrame([], "k long")
    assert anti_join_new(source, empty, "k", null_aware=True).count() == 3


def test_replay_matches_one_full_run(spark, small_dir):
    reviews = jobs.clean_reviews(spark, small_dir)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    model = jobs.language_model(spark, small_dir)
    lexicon = jobs.sentiment_lexicon(spark, small_dir)
    out = sent.replay_sentiment_batches(
        spark, [reviews.where(F.col("review_id") % 3 != 0), reviews, reviews], store, model, lexicon)
    rows = [tuple(r) for r in out.orderBy("batch").collect()]
    ids = reviews.where(F.col("review_id").isNotNull())
    first = ids.where(F.col("review_id") % 3 != 0).count()
    total = ids.count()
    assert rows == [(1, first, first), (2, total - first, total), (3, 0, total)]


def test_jobs_on_a_stored_table_score_each_review_once(spark, small_dir):
    store = jobs.fresh_store(spark, "stored")
    added = jobs.append_review_sentiment(spark, small_dir, store).count()
    assert added > 0
    assert jobs.append_review_sentiment(spark, small_dir, store).count() == 0
    counts = jobs.review_label_counts(spark, small_dir, store)
    assert counts.agg({"total_reviews": "sum"}).first()[0] == added
    labels = ("positive", "negative", "neutral", "non_english")
    assert all(r.total_reviews == sum(r[x] for x in labels) for r in counts.collect())
    months = jobs.sentiment_by_month(spark, small_dir, store)
    assert 0 < months.count() <= added
