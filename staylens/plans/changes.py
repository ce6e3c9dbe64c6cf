"""Keeps stored tables up to date by working on what changed since the last run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.dedup import keep_latest
from staylens.operators.language import LanguageModel
from staylens.plans import gold
from staylens.plans import sentiment as sent
from staylens.schemas import REPORT_COLUMNS, REPORT_LISTING_COLUMNS, SENTIMENT_SCHEMA
from staylens.sources.tables import TableStore

LISTINGS, REGISTRY = ("silver", "listings_silver"), ("silver", "str_reg_silver")
SENTIMENT = (sent.SENTIMENT_LAYER, sent.SENTIMENT_TABLE)
REPORT, BASIS = ("gold", "listings_gold"), ("gold", "listings_gold_basis")


def _only_in(df: DataFrame, other: DataFrame, key: Column) -> DataFrame:
    """Rows of ``df`` whose listing_id is in ``other``; NULL is an id too."""
    ids = other.select(key.alias("__id"))
    return df.join(ids, F.col("listing_id").eqNullSafe(F.col("__id")), "left_semi")


def _touched_listings(store: TableStore, basis: dict[str, int], listings: DataFrame,
                      registry: DataFrame) -> DataFrame:
    """Ids of listings whose own row, registration or reviews changed since the versions in ``basis``."""
    shown = listings.select(*REPORT_LISTING_COLUMNS)
    edited = shown.subtract(store.read(*LISTINGS, version=basis["listings"]).select(*REPORT_LISTING_COLUMNS))

    now = registry.select("registration_number")
    before = store.read(*REGISTRY, version=basis["registry"]).select("registration_number")
    numbers = now.subtract(before).unionByName(before.subtract(now))
    licensed = listings.join(numbers, F.col("str_license") == F.col("registration_number"), "left_semi")

    # Rows in data folders that only one of the two versions has: those added, and those replaced.
    folders = set(store.folders(*SENTIMENT)) ^ set(store.folders(*SENTIMENT, version=basis["sentiment"]))
    touched = edited.select("listing_id").unionByName(licensed.select("listing_id"))
    if folders:
        reviewed = listings.sparkSession.read.schema(SENTIMENT_SCHEMA).parquet(*sorted(folders))
        touched = touched.unionByName(reviewed.select("listing_id"))
    return touched.distinct()


def update_listings_report(spark: SparkSession, store: TableStore, listings: DataFrame, registry: DataFrame,
                           reviews: DataFrame, model: LanguageModel, lexicon: DataFrame) -> DataFrame:
    """Bring the stored listings report in line with today's clean tables, working on changes only.

    Reviews without a score are scored. Then only listings that are new or differ, whose licence
    number entered or left the registry, or whose scored reviews changed are computed again; the
    others keep their stored row, and those no longer delivered go. A first run computes all.
    The table versions that a report rests on are noted after it is stored, so a run that stops
    at any point is made good by the next one. Returns the whole report with ``updated``: true for
    a new listing or a changed row.
    """
    known = store.exists(*REPORT) and store.exists(*BASIS)
    basis = store.read(*BASIS).first().asDict() if known else {}
    listings, registry = store.replace(listings, *LISTINGS), store.replace(registry, *REGISTRY)
    sent.append_review_sentiment(spark, reviews, store, model, lexicon)
    versions = {"listings": store.version(*LISTINGS), "registry": store.version(*REGISTRY),
                "sentiment": store.version(*SENTIMENT)}
    scored = store.read(*SENTIMENT, SENTIMENT_SCHEMA)
    if known:
        stored = store.read(*REPORT)
        touched = store.replace(_touched_listings(store, basis, listings, registry), "gold", "listings_gold_touched")
        todo, scored = (_only_in(df, touched, F.col("listing_id")) for df in (listings, scored))
        old = stored.select(F.col("listing_id").alias("__id"), F.struct(*REPORT_COLUMNS).alias("__old"))
        fresh = gold.listings_report(todo, registry, scored)
        same = F.coalesce(F.struct(*REPORT_COLUMNS).eqNullSafe(F.col("__old")), F.lit(False))
        changes = (fresh.join(old, F.col("listing_id").eqNullSafe(F.col("__id")), "left")
                   .select(*REPORT_COLUMNS, (~same).alias("updated")))
        kept = _only_in(stored, listings, F.col("listing_id"))
        kept = kept.join(touched.select(F.col("listing_id").alias("__id")),
                         F.col("listing_id").eqNullSafe(F.col("__id")), "left_anti")
        whole = kept.select(*REPORT_COLUMNS, F.lit(False).alias("updated")).unionByName(
            store.replace(changes, "gold", "listings_gold_changes"))
    else:
        whole = gold.listings_report(listings, registry, scored).withColumn("updated", F.lit(True))
    store.replace(whole.drop("updated"), *REPORT)
    store.replace(spark.createDataFrame([versions], "listings long, registry long, sentiment long"), *BASIS)
    return whole if known else store.read(*REPORT).withColumn("updated", F.lit(True))


def compact_log(store: TableStore, layer: str, name: str, keys: Sequence[str], order: Sequence[Column],
                version: int | None = None) -> DataFrame:
    """Rewrite a table of changes to the first row of each key in ``order``; returns the table.

    Only rows stored up to ``version`` (by default the latest) are compacted. Rows added since then,
    also while this runs, stay beside the result unchanged.
    """
    version = store.version(layer, name) if version is None else version
    log = store.read(layer, name, version=version)
    store.replace(keep_latest(log, keys, order), layer, name, as_of=version)
    return store.read(layer, name)
