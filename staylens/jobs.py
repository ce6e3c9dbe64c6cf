"""Runnable jobs over a folder of source tables.

Each job takes a SparkSession and the folder holding the Parquet source tables
(``listings_raw``, ``reviews_raw``, ``str_reg_raw``, ``lang_samples``,
``sentiment_lexicon``), builds the layers it needs from them and returns its
result as a DataFrame. Jobs that keep state (the sentiment table, landed
snapshots) write under a fresh folder in the session's checkpoint directory.
Jobs on review sentiment also take a ``TableStore``: then they append to its
sentiment table, or report from it without scoring anything again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import column_links, sentences, word_valences
from staylens.operators import language as lg
from staylens.operators import sentiment as st
from staylens.operators.text_analysis import analyze_text
from staylens.plans import areas, bronze, dashboard, gold, pricing, reports, silver
from staylens.plans import registry as reg
from staylens.plans import sentiment as sent
from staylens.schemas import SENTIMENT_SCHEMA
from staylens.sources.tables import CatalogStore, TableStore, new_run_dir, read_source


# ---------------------------------------------------------------- inputs

def listings_raw(spark: SparkSession, src: str) -> DataFrame:
    return read_source(spark, src, "listings_raw")


def reviews_raw(spark: SparkSession, src: str) -> DataFrame:
    return read_source(spark, src, "reviews_raw")


def registry_raw(spark: SparkSession, src: str) -> DataFrame:
    return read_source(spark, src, "str_reg_raw")


def lang_samples(spark: SparkSession, src: str) -> DataFrame:
    return read_source(spark, src, "lang_samples")


def sentiment_lexicon(spark: SparkSession, src: str) -> DataFrame:
    return read_source(spark, src, "sentiment_lexicon")


def clean_listings(spark: SparkSession, src: str) -> DataFrame:
    return silver.silver_listings(listings_raw(spark, src))


def clean_reviews(spark: SparkSession, src: str) -> DataFrame:
    return silver.silver_reviews(reviews_raw(spark, src))


def clean_registry(spark: SparkSession, src: str) -> DataFrame:
    return silver.silver_registry(registry_raw(spark, src))


def language_model(spark: SparkSession, src: str) -> lg.LanguageModel:
    """Detector trained on the even-id labelled snippets."""
    return lg.build_language_model(lg.even_training_rows(lang_samples(spark, src)))


def fresh_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, purpose))


def append_review_sentiment(spark: SparkSession, src: str, store: TableStore | None = None) -> DataFrame:
    """Score the clean reviews that the store's sentiment table lacks; returns the rows added.

    Without a store the table starts empty, so all reviews are scored.
    """
    store = store or fresh_store(spark, "sentiment")
    return sent.append_review_sentiment(spark, clean_reviews(spark, src), store,
                                        language_model(spark, src), sentiment_lexicon(spark, src))


def scored_reviews_table(spark: SparkSession, src: str, store: TableStore | None = None) -> DataFrame:
    """The store's sentiment table as it stands, or all clean reviews scored now."""
    if store is None:
        return append_review_sentiment(spark, src)
    return store.read(sent.SENTIMENT_LAYER, sent.SENTIMENT_TABLE, SENTIMENT_SCHEMA)


def report_without_counts(spark: SparkSession, src: str) -> DataFrame:
    """The listings report's listing, licence and revenue columns (counts are 0)."""
    return gold.listings_report(clean_listings(spark, src), clean_registry(spark, src))


def full_report(spark: SparkSession, src: str, store: TableStore | None = None) -> DataFrame:
    """The listings report with review counts from the sentiment table."""
    return gold.listings_report(clean_listings(spark, src), clean_registry(spark, src),
                                scored_reviews_table(spark, src, store))


# ---------------------------------------------------------------- silver

def refresh_listings_silver(spark: SparkSession, src: str) -> DataFrame:
    store = fresh_store(spark, "silver")
    return store.replace(clean_listings(spark, src), "silver", "listings_silver")


def refresh_reviews_silver(spark: SparkSession, src: str) -> DataFrame:
    store = fresh_store(spark, "silver")
    return store.replace(clean_reviews(spark, src), "silver", "reviews_silver")


def refresh_registry_silver(spark: SparkSession, src: str) -> DataFrame:
    store = fresh_store(spark, "silver")
    return store.replace(clean_registry(spark, src), "silver", "str_reg_silver")


def latest_listing_per_id(spark: SparkSession, src: str) -> DataFrame:
    return silver.latest_listing_per_id(listings_raw(spark, src))


def latest_review_per_id(spark: SparkSession, src: str) -> DataFrame:
    return silver.latest_review_per_id(reviews_raw(spark, src))


def latest_registration_per_number(spark: SparkSession, src: str) -> DataFrame:
    return silver.latest_registration_per_number(registry_raw(spark, src))


def parse_listing_prices(spark: SparkSession, src: str) -> DataFrame:
    return silver.parse_listing_prices(listings_raw(spark, src))


def classify_listing_licences(spark: SparkSession, src: str) -> DataFrame:
    return silver.classify_listing_licences(listings_raw(spark, src))


def clean_review_comments(spark: SparkSession, src: str) -> DataFrame:
    return silver.clean_review_comments(reviews_raw(spark, src))


def parse_review_dates(spark: SparkSession, src: str) -> DataFrame:
    return silver.parse_review_dates(reviews_raw(spark, src))


def silver_drop_report(spark: SparkSession, src: str) -> DataFrame:
    return silver.silver_drop_report(listings_raw(spark, src), reviews_raw(spark, src),
                                     registry_raw(spark, src))


# ---------------------------------------------------------------- gold

def refresh_listings_gold(spark: SparkSession, src: str) -> DataFrame:
    store = fresh_store(spark, "gold")
    listings = store.replace(clean_listings(spark, src), "silver", "listings_silver")
    registry = store.replace(clean_registry(spark, src), "silver", "str_reg_silver")
    reviews = sent.store_reviews(store, clean_reviews(spark, src))
    sent.append_review_sentiment(spark, reviews, store, language_model(spark, src),
                                 sentiment_lexicon(spark, src))
    scored = store.read(sent.SENTIMENT_LAYER, sent.SENTIMENT_TABLE, SENTIMENT_SCHEMA)
    return store.replace(gold.listings_report(listings, registry, scored), "gold", "listings_gold")


def publish_warehouse_tables(spark: SparkSession, src: str, store: CatalogStore | None = None) -> DataFrame:
    """Refresh all layers and leave their tables under the schemas raw, silver and gold.

    With a kept store, a further run scores only new reviews.
    """
    store = store or CatalogStore(spark, new_run_dir(spark, "warehouse"))
    delivery = {"listings": listings_raw(spark, src), "reviews": reviews_raw(spark, src),
                "registry": registry_raw(spark, src)}
    return bronze.publish_warehouse_tables(spark, delivery, store, language_model(spark, src),
                                           sentiment_lexicon(spark, src))


def listing_licence_status(spark: SparkSession, src: str) -> DataFrame:
    return gold.licence_matches(clean_listings(spark, src), clean_registry(spark, src))


def estimate_annual_revenue(spark: SparkSession, src: str) -> DataFrame:
    return gold.annual_revenue(clean_listings(spark, src))


def review_label_counts(spark: SparkSession, src: str, store: TableStore | None = None) -> DataFrame:
    return gold.review_label_counts(scored_reviews_table(spark, src, store))


# ---------------------------------------------------------------- text

def train_language_profiles(spark: SparkSession, src: str) -> DataFrame:
    return lg.train_language_profiles(lg.even_training_rows(lang_samples(spark, src)))


def evaluate_language_detection(spark: SparkSession, src: str) -> DataFrame:
    return lg.evaluate_language_detection(lang_samples(spark, src), language_model(spark, src))


def detect_review_language(spark: SparkSession, src: str) -> DataFrame:
    return lg.detect_language(clean_reviews(spark, src), "review_id", "processed_comments",
                              language_model(spark, src), cleaned=True)


def score_review_sentiment(spark: SparkSession, src: str) -> DataFrame:
    """Lexicon score of every clean review that is detected as English."""
    reviews = clean_reviews(spark, src)
    english = detect_review_language(spark, src).where("detected_lang = 'en'").select("review_id")
    return st.score_sentiment(reviews.join(english, "review_id", "left_semi"), "review_id", "processed_comments",
                              sentiment_lexicon(spark, src))


def analyze_review_text(spark: SparkSession, src: str) -> DataFrame:
    out = analyze_text(clean_reviews(spark, src), "review_id", "processed_comments",
                       language_model(spark, src), sentiment_lexicon(spark, src), cleaned=True)
    return out.select("review_id", "detected_lang", "sentiment_score", "sentiment_label")


def review_language_mix(spark: SparkSession, src: str) -> DataFrame:
    langs = detect_review_language(spark, src)
    reviews = clean_reviews(spark, src).select("review_id", "listing_id")
    return reports.language_mix(reviews.join(langs, "review_id"), clean_listings(spark, src))


def review_language_by_month(spark: SparkSession, src: str) -> DataFrame:
    """Detected-language mix of clean reviews per calendar month."""
    langs = detect_review_language(spark, src)
    reviews = clean_reviews(spark, src).select("review_id", "review_date")
    return reports.language_by_month(reviews.join(langs, "review_id"))


# ---------------------------------------------------------------- reports

def revenue_by_room_type(spark: SparkSession, src: str) -> DataFrame:
    return reports.revenue_by_room_type(report_without_counts(spark, src))


def revenue_by_neighbourhood(spark: SparkSession, src: str) -> DataFrame:
    return reports.revenue_by_neighbourhood(report_without_counts(spark, src))


def licence_compliance_by_neighbourhood(spark: SparkSession, src: str) -> DataFrame:
    return reports.licence_compliance_by_neighbourhood(report_without_counts(spark, src))


def listing_heat_map_cells(spark: SparkSession, src: str) -> DataFrame:
    return reports.listing_heat_map_cells(report_without_counts(spark, src))


def host_portfolio_summary(spark: SparkSession, src: str) -> DataFrame:
    return reports.host_portfolio_summary(report_without_counts(spark, src))


def top_unlicensed_earners(spark: SparkSession, src: str) -> DataFrame:
    return reports.top_unlicensed_earners(report_without_counts(spark, src))


def most_negative_listings(spark: SparkSession, src: str, store: TableStore | None = None) -> DataFrame:
    return reports.most_negative_listings(full_report(spark, src, store))


def sentiment_by_neighbourhood(spark: SparkSession, src: str, store: TableStore | None = None) -> DataFrame:
    return reports.sentiment_by_neighbourhood(full_report(spark, src, store))


def sentiment_by_month(spark: SparkSession, src: str, store: TableStore | None = None) -> DataFrame:
    return reports.sentiment_by_month(scored_reviews_table(spark, src, store))


def licence_class_by_scrape_date(spark: SparkSession, src: str) -> DataFrame:
    return reports.licence_class_by_scrape_date(listings_raw(spark, src))


def median_price_by_neighbourhood(spark: SparkSession, src: str) -> DataFrame:
    return reports.median_price_by_neighbourhood(clean_listings(spark, src))


def listing_review_recency(spark: SparkSession, src: str) -> DataFrame:
    return reports.listing_review_recency(clean_listings(spark, src), clean_reviews(spark, src))


def duplicate_review_ids(spark: SparkSession, src: str) -> DataFrame:
    return reports.duplicate_review_ids(reviews_raw(spark, src))


def listing_price_history(spark: SparkSession, src: str) -> DataFrame:
    return reports.listing_price_history(listings_raw(spark, src))


def review_volume_by_month(spark: SparkSession, src: str) -> DataFrame:
    return reports.review_volume_by_month(clean_reviews(spark, src))


def top_reviewers(spark: SparkSession, src: str) -> DataFrame:
    return reports.top_reviewers(clean_reviews(spark, src))


def registrations_by_ward(spark: SparkSession, src: str) -> DataFrame:
    return reports.registrations_by_ward(clean_registry(spark, src), clean_listings(spark, src))


def listings_missing_from_latest_scrape(spark: SparkSession, src: str) -> DataFrame:
    return reports.listings_missing_from_latest_scrape(listings_raw(spark, src))


def reviews_of_unknown_listings(spark: SparkSession, src: str) -> DataFrame:
    return reports.reviews_of_unknown_listings(clean_reviews(spark, src), clean_listings(spark, src))


def registrations_without_listing(spark: SparkSession, src: str) -> DataFrame:
    return reports.registrations_without_listing(clean_registry(spark, src), clean_listings(spark, src))


def shared_licence_numbers(spark: SparkSession, src: str) -> DataFrame:
    return reports.shared_licence_numbers(clean_listings(spark, src), clean_registry(spark, src))


def licence_reuse_by_host(spark: SparkSession, src: str) -> DataFrame:
    return reports.licence_reuse_by_host(clean_listings(spark, src), clean_registry(spark, src))


def registry_ward_drift(spark: SparkSession, src: str) -> DataFrame:
    return reg.registry_ward_drift(read_source(spark, src, "str_reg_earlier"), registry_raw(spark, src))


def recover_registry_matches(spark: SparkSession, src: str) -> DataFrame:
    return reg.recover_registry_matches(clean_listings(spark, src), clean_registry(spark, src))


def linked_host_groups(spark: SparkSession, src: str) -> DataFrame:
    return reg.linked_host_groups(clean_listings(spark, src), clean_registry(spark, src))


def price_at_review(spark: SparkSession, src: str) -> DataFrame:
    return pricing.price_at_review(clean_reviews(spark, src), listing_price_history(spark, src))


def dashboard_totals(spark: SparkSession, src: str, store: TableStore | None = None) -> DataFrame:
    scored = scored_reviews_table(spark, src, store)
    report = gold.listings_report(clean_listings(spark, src), clean_registry(spark, src), scored)
    return dashboard.dashboard_totals(report, scored)


def dense_listing_areas(spark: SparkSession, src: str) -> DataFrame:
    """Areas for two zoom levels of the heat map."""
    listings = clean_listings(spark, src)
    return areas.dense_areas(listings, 250).unionByName(areas.dense_areas(listings, 500))


def extend_sentiment_lexicon(spark: SparkSession, src: str) -> DataFrame:
    return word_valences.extend_lexicon(clean_reviews(spark, src), sentiment_lexicon(spark, src))


def find_column_links(spark: SparkSession, src: str) -> DataFrame:
    names = ["listings_raw", "reviews_raw", "str_reg_raw", "str_reg_earlier"]
    return column_links.find_column_links({n: read_source(spark, src, n) for n in names})


def split_review_sentences(spark: SparkSession, src: str) -> DataFrame:
    return sentences.split_sentences(clean_reviews(spark, src), "processed_comments", "review_id")


def review_count_reconciliation(spark: SparkSession, src: str) -> DataFrame:
    return reports.review_count_reconciliation(clean_listings(spark, src), clean_reviews(spark, src))


def revenue_estimate_gap(spark: SparkSession, src: str) -> DataFrame:
    return reports.revenue_estimate_gap(clean_listings(spark, src))


def approx_price_quantiles_by_room_type(spark: SparkSession, src: str) -> DataFrame:
    return reports.approx_price_quantiles_by_room_type(clean_listings(spark, src))


def approx_distinct_reviewers_by_neighbourhood(spark: SparkSession, src: str) -> DataFrame:
    return reports.approx_distinct_reviewers_by_neighbourhood(clean_reviews(spark, src),
                                                              clean_listings(spark, src))


def approx_top_reviewers(spark: SparkSession, src: str) -> DataFrame:
    return reports.approx_top_reviewers(clean_reviews(spark, src))


def approx_column_distinct_counts(spark: SparkSession, src: str) -> DataFrame:
    return reports.approx_column_distinct_counts({
        "listings_raw": listings_raw(spark, src), "reviews_raw": reviews_raw(spark, src),
        "str_reg_raw": registry_raw(spark, src)})


def sample_reviews_for_audit(spark: SparkSession, src: str, fraction: float = 0.01,
                             seed: int = 20240312) -> DataFrame:
    return reports.sample_reviews(clean_reviews(spark, src), fraction, seed)


def profile_table_columns(spark: SparkSession, src: str) -> DataFrame:
    names = ["listings_raw", "reviews_raw", "str_reg_raw", "lang_samples", "sentiment_lexicon"]
    return reports.profile_columns({n: read_source(spark, src, n) for n in names})


def preview_table_rows(spark: SparkSession, src: str, n: int = 10) -> DataFrame:
    return reports.preview_rows(reviews_raw(spark, src), n, key="id")


