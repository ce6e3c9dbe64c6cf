"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from staylens import jobs
from staylens.operators import language
from staylens.plans import gold, registry, reports, silver

CASES = [
    (jobs.refresh_reviews_silver, silver.CLEAN_REVIEWS_SQL),
    (jobs.refresh_registry_silver, silver.CLEAN_REGISTRY_SQL),
    (jobs.latest_listing_per_id, silver.LATEST_PRICED_LISTING_SQL),
    (jobs.latest_review_per_id, silver.LATEST_REVIEW_SQL),
    (jobs.latest_registration_per_number, silver.REGISTRATION_GROUPS_SQL),
    (jobs.parse_listing_prices, silver.LISTING_PRICES_SQL),
    (jobs.clean_review_comments, silver.REVIEW_COMMENT_FILTER_SQL),
    (jobs.parse_review_dates, silver.REVIEW_DATES_SQL),
    (jobs.silver_drop_report, silver.SILVER_DROP_COUNTS_SQL),
    (jobs.estimate_annual_revenue, gold.ANNUAL_REVENUE_SQL),
    (jobs.train_language_profiles, language.LANGUAGE_PROFILES_SQL),
    (jobs.revenue_by_room_type, reports.REVENUE_BY_ROOM_TYPE_SQL),
    (jobs.revenue_by_neighbourhood, reports.REVENUE_BY_NEIGHBOURHOOD_SQL),
    (jobs.listing_heat_map_cells, reports.HEAT_MAP_CELLS_SQL),
    (jobs.host_portfolio_summary, reports.HOST_PORTFOLIO_SQL),
    (jobs.median_price_by_neighbourhood, reports.MEDIAN_PRICE_SQL),
    (jobs.listing_price_history, reports.PRICE_HISTORY_SQL),
    (jobs.listings_missing_from_latest_scrape, reports.MISSING_FROM_LATEST_SCRAPE_SQL),
    (jobs.revenue_estimate_gap, reports.REVENUE_GAP_SQL),
    (jobs.review_volume_by_month, reports.REVIEW_VOLUME_BY_MONTH_SQL),
    (jobs.top_reviewers, reports.TOP_REVIEWERS_SQL),
    (jobs.duplicate_review_ids, reports.DUPLICATE_REVIEW_IDS_SQL),
    (jobs.reviews_of_unknown_listings, reports.REVIEWS_OF_UNKNOWN_LISTINGS_SQL),
    (jobs.review_count_reconciliation, reports.REVIEW_COUNT_RECONCILIATION_SQL),
    (jobs.listing_review_recency, reports.REVIEW_RECENCY_SQL),
    (jobs.registrations_by_ward, reports.REGISTRATIONS_BY_WARD_SQL),
    (jobs.registrations_without_listing, reports.REGISTRATIONS_WITHOUT_LISTING_SQL),
    (jobs.shared_licence_numbers, reports.SHARED_LICENCE_NUMBERS_SQL),
    (jobs.preview_table_rows, reports.PREVIEW_REVIEWS_SQL),
    (jobs.licence_reuse_by_host, reports.LICENCE_REUSE_BY_HOST_SQL),
    (jobs.registry_ward_drift, registry.WARD_DRIFT_SQL),
    (jobs.linked_host_groups, registry.LINKED_HOSTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    from conftest import assert_matches_sql
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:11], ids=[c[0].__name__ for c in CASES[:11]])
def test_smallest_scale(spark, small_dir, job, sql):
    from conftest import assert_matches_sql
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", [
    (jobs.refresh_listings_silver, silver.CLEAN_LISTINGS_SQL),
    (jobs.listing_licence_status, gold.LICENCE_STATUS_SQL),
    (jobs.top_unlicensed_earners, reports.TOP_UNLICENSED_EARNERS_SQL),
])
def test_all_but_the_licence_class(spark, odd_dir, job, sql):
    from conftest import assert_matches_sql
    assert_matches_sql(job(spark, odd_dir).drop("license_type"), odd_dir, sql)
