"""Refreshes over stored tables: day by day, by name in SQL, after edits, with rejected records."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens import jobs
from staylens.plans import gold
from staylens.plans import sentiment as sent
from staylens.schemas import SENTIMENT_SCHEMA
from staylens.sources import csv_files as cf
from staylens.sources.tables import TableStore, new_run_dir

DAY = dt.date(2024, 1, 1)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _tables(spark, source):
    return {"listings": jobs.listings_raw(spark, source), "reviews": jobs.reviews_raw(spark, source),
            "registry": jobs.registry_raw(spark, source)}


def test_sync_follows_edits_and_removals(spark, small_dir):
    model, lexicon = jobs.language_model(spark, small_dir), jobs.sentiment_lexicon(spark, small_dir)
    store = TableStore(spark, new_run_dir(spark, "sync"))
    schema = "listing_id long, review_id long, review_date date, reviewer_id long, processed_comments string"
    # Made-up reviews: 1 only moves to another listing, 2 is edited, 3 goes, 4 is new.
    before = [(7, 1, DAY, 5, "What a lovely clean flat, great host"), (7, 2, DAY, 6, "Terrible dirty room and a bad host"),
              (7, 3, None, 6, "Quiet and comfortable")]
    today = [(8, 1, DAY, 5, "What a lovely clean flat, great host"), (7, 2, DAY, 6, "A lovely clean room and a great host"),
             (9, 4, DAY, None, "Terrible dirty room and a bad host"), (9, None, DAY, 1, "No id on this one")]
    sent.append_review_sentiment(spark, spark.createDataFrame(before, schema), store, model, lexicon)
    reviews = spark.createDataFrame(today, schema)
    changes = sent.sync_review_sentiment(spark, reviews, store, model, lexicon)
    assert _sorted(changes) == [(2, "rescored", "Positive"), (3, "removed", None), (4, "added", "Negative")]
    table = store.read(sent.SENTIMENT_LAYER, sent.SENTIMENT_TABLE, SENTIMENT_SCHEMA)
    expected = sent.score_reviews(reviews.where("review_id IS NOT NULL"), model, lexicon)
    assert _sorted(table) == _sorted(expected)
    assert sent.sync_review_sentiment(spark, reviews, store, model, lexicon).count() == 0
    assert _sorted(store.read(sent.SENTIMENT_LAYER, sent.SENTIMENT_TABLE, SENTIMENT_SCHEMA)) == _sorted(expected)


def test_scan_reads_one_day_only(spark, small_dir):
    root = new_run_dir(spark, "scan")
    registry = jobs.registry_raw(spark, small_dir)
    cf.land_snapshot(registry.where("_id % 2 = 0"), root, "c", "registry", "2025-05-01")
    cf.land_snapshot(registry, root, "c", "registry", "2025-05-02")
    even = {str(r._id) for r in registry.where("_id % 2 = 0").collect()}
    assert {r._id for r in cf.scan_snapshot(spark, root, "c", "registry", "2025-05-01").collect()} == even
    assert cf.snapshot_days(spark, root, "c") == ["2025-05-01", "2025-05-02"]


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_every_mix_of_writes_keeps_all_rows_and_earlier_versions(spark):
    store = TableStore(spark, new_run_dir(spark, "versions"))

    def rows(*ids):
        return spark.createDataFrame([(i,) for i in ids], "id long")

    assert not store.exists("silver", "t")
    with pytest.raises(FileNotFoundError):
        store.read("silver", "t")
    store.replace(rows(*range(10)), "silver", "t")
    assert _ids(store.append(rows(10, 11), "silver", "t")) == [10, 11]
    assert _ids(store.read("silver", "t")) == list(range(12))
    store.replace(store.read("silver", "t").where("id % 2 = 0"), "silver", "t")
    store.append(rows(13), "silver", "t")
    assert _ids(store.read("silver", "t")) == [0, 2, 4, 6, 8, 10, 13]
    assert _ids(store.read("silver", "t", version=2)) == list(range(12))

    # A write that fails leaves the table, and the next writes work.
    broken = rows(1, 2).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    for write in (store.replace, store.append):
        with pytest.raises(Exception, match="made to fail"):
            write(broken, "silver", "t")
        assert store.version("silver", "t") == 4
    seen = store.version("silver", "t")
    small = store.read("silver", "t").where("id < 5")
    store.append(rows(99), "silver", "t")
    store.replace(small, "silver", "t", as_of=seen)
    assert _ids(store.read("silver", "t")) == [0, 2, 4, 99]
    assert _ids(store.restore("silver", "t", 2)) == list(range(12))
    store.append(rows(50), "silver", "t")
    assert _ids(store.read("silver", "t")) == [*range(12), 50]


def test_parts_are_replaced_one_by_one(spark):
    store = TableStore(spark, new_run_dir(spark, "parts"))
    for day, n in (("2025-01-01", 3), ("2025-01-02", 4), ("2025-01-01", 1)):
        assert store.replace_part(spark.range(n), "gold", "by_day", day=day).count() == n
    assert sorted((str(r.day), r.id) for r in store.read("gold", "by_day").collect()) == [
        ("2025-01-01", 0), *[("2025-01-02", i) for i in range(4)]]


def test_scores_survive_append_sync_append_and_a_stopped_sync(spark, small_dir, monkeypatch):
    model, lexicon = jobs.language_model(spark, small_dir), jobs.sentiment_lexicon(spark, small_dir)
    store = TableStore(spark, new_run_dir(spark, "mixed"))
    reviews = jobs.clean_reviews(spark, small_dir).where("review_id IS NOT NULL").limit(60).persist()

    def table():
        return store.read(sent.SENTIMENT_LAYER, sent.SENTIMENT_TABLE, SENTIMENT_SCHEMA)

    first = reviews.orderBy("review_id").limit(40).persist()
    sent.append_review_sentiment(spark, first, store, model, lexicon)
    edited = first.withColumn("processed_comments", F.concat("processed_comments", F.lit(" Terrible!")))
    before = _sorted(table())
    with monkeypatch.context() as m:
        m.setattr(store, "replace", lambda *a, **options: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            sent.sync_review_sentiment(spark, edited, store, model, lexicon)
    assert _sorted(table()) == before
    assert sent.sync_review_sentiment(spark, edited, store, model, lexicon).count() == 40
    assert sent.append_review_sentiment(spark, reviews, store, model, lexicon).count() == 20
    assert sent.append_review_sentiment(spark, reviews, store, model, lexicon).count() == 0
    report = gold.review_label_counts(table())
    assert report.agg(F.sum("total_reviews")).first()[0] == table().select("review_id").distinct().count() == 60


def test_new_reviews_are_found_without_shuffling_the_stored_table(spark):
    store = TableStore(spark, new_run_dir(spark, "buckets"))
    rows = [spark.range(start, start + 100).selectExpr("id AS review_id", "'x' AS text") for start in (0, 100, 200)]
    for part in rows[:2]:
        store.append(part, "gold", "scores", bucket_by="review_id")
    # A later session has an empty catalog and may shuffle into another number of partitions.
    for table in spark.catalog.listTables("bucketed_folders"):
        if not table.isTemporary:
            spark.sql(f"DROP TABLE bucketed_folders.{table.name}")
    limit, partitions = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions"
    before = {name: spark.conf.get(name) for name in (limit, partitions)}
    spark.conf.set(limit, -1)
    spark.conf.set(partitions, 5)
    try:
        stored = store.read_bucketed("gold", "scores", "review_id", rows[0].schema)
        delivered = spark.range(100, 300).selectExpr("id AS review_id", "'x' AS text")
        new = sent.unscored_reviews(delivered, stored.select("review_id"))
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and plan.count("Bucketed: true") == 2
        assert _sorted(new) == _sorted(rows[2])
        store.append(new, "gold", "scores", bucket_by="review_id")
        store.append(rows[0], "gold", "scores")
        for table in store.read("gold", "scores"), store.read_bucketed("gold", "scores", "review_id", rows[0].schema):
            assert table.count() == 400
        assert store.bucket_count("gold", "scores", "review_id") == int(before[partitions])
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_stored_reviews_are_scored_without_shuffling_their_texts(spark, small_dir):
    model, lexicon = jobs.language_model(spark, small_dir), jobs.sentiment_lexicon(spark, small_dir)
    store = TableStore(spark, new_run_dir(spark, "scoring"))
    reviews = sent.store_reviews(store, jobs.clean_reviews(spark, small_dir))
    sent.append_review_sentiment(spark, reviews.where("review_id % 3 = 0"), store, model, lexicon)
    scored = store.read_bucketed(sent.SENTIMENT_LAYER, sent.SENTIMENT_TABLE, "review_id").select("review_id")
    plan = sent.score_reviews(sent.unscored_reviews(reviews, scored), model, lexicon)._jdf.queryExecution()
    assert "Exchange hashpartitioning" not in plan.executedPlan().toString()


def test_grouped_reviews_are_stored_compressed_and_without_another_shuffle(spark, small_dir, monkeypatch):
    model, lexicon = jobs.language_model(spark, small_dir), jobs.sentiment_lexicon(spark, small_dir)
    store = TableStore(spark, new_run_dir(spark, "grouped"))
    clean = jobs.clean_reviews(spark, small_dir)
    with monkeypatch.context() as m:
        m.setattr(type(clean), "repartition", lambda *a: pytest.fail("shuffled again"))
        reviews = sent.store_reviews(store, clean)
        added = sent.append_review_sentiment(spark, reviews, store, model, lexicon)
    assert _sorted(reviews) == _sorted(clean)
    assert added.count() == clean.where("review_id IS NOT NULL").count()
    assert all(".zstd." in name for table in (reviews, added) for name in table.inputFiles())
