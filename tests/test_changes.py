"""The listings report brought up to date from changes equals a full refresh."""

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from staylens import jobs
from staylens.plans import changes, gold
from staylens.schemas import REPORT_COLUMNS, SENTIMENT_SCHEMA


def test_report_from_changes_equals_a_full_refresh(spark, small_dir, monkeypatch):
    store = jobs.fresh_store(spark, "changes")
    model, lexicon = jobs.language_model(spark, small_dir), jobs.sentiment_lexicon(spark, small_dir)
    listings, registry, reviews = (f(spark, small_dir).persist() for f in (
        jobs.clean_listings, jobs.clean_registry, jobs.clean_reviews))

    def update(*tables):
        return changes.update_listings_report(spark, store, *tables, model, lexicon)

    def refreshed(*tables):
        return rows_of(gold.listings_report(*tables, store.read(*changes.SENTIMENT, SENTIMENT_SCHEMA)))

    first = update(listings.where("listing_id % 5 <> 0"), registry.where("_id % 2 = 0"), reviews.where("review_id % 50 <> 0"))
    assert first.where("NOT updated").count() == 0

    # Edited, removed and new listings, new and withdrawn registrations, new reviews.
    edited = listings.where("listing_id % 7 <> 0").withColumn(
        "price_per_night", F.when(F.col("listing_id") % 3 == 0, F.lit(1).cast("decimal(10,2)")).otherwise(F.col("price_per_night")))
    today = edited, registry.where("_id % 3 <> 0"), reviews
    before = {r[0]: r for r in rows_of(first.drop("updated"))}

    # A run that stops before its report is stored, after the tables under it are, is made good.
    replace = type(store).replace

    def stops(self, df, layer, name, *rest):
        if (layer, name) == changes.REPORT:
            raise InterruptedError
        return replace(self, df, layer, name, *rest)

    with monkeypatch.context() as m:
        m.setattr(type(store), "replace", stops)
        with pytest.raises(InterruptedError):
            update(*today)
    report = update(*today)
    assert rows_of(report.drop("updated")) == refreshed(*today[:2]) == rows_of(store.read(*changes.REPORT))
    assert report.columns == [*REPORT_COLUMNS, "updated"]
    assert {r[0] for r in rows_of(report) if r[-1]} == {r[0] for r in rows_of(report) if before.get(r[0]) != r[:-1]}
    assert 0 < store.read("gold", "listings_gold_touched").count() < report.count() + 10
    assert update(*today).where("updated").count() == 0
    assert store.read("gold", "listings_gold_touched").count() == 0


def test_compaction_keeps_rows_that_arrive_meanwhile(spark):
    store = jobs.fresh_store(spark, "log")

    def rows(*pairs):
        return spark.createDataFrame(pairs, "k long, v long")

    store.append(rows((1, 1), (1, 2), (2, 5)), "silver", "log")
    read_so_far = store.version("silver", "log")
    store.append(rows((1, 1), (3, 1), (3, 1)), "silver", "log")
    newest = [F.col("v").desc()]
    assert rows_of(changes.compact_log(store, "silver", "log", ["k"], newest, version=read_so_far)) == [
        (1, 1), (1, 2), (2, 5), (3, 1), (3, 1)]
    assert rows_of(changes.compact_log(store, "silver", "log", ["k"], newest)) == [(1, 2), (2, 5), (3, 1)]
