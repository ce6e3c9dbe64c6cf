"""Newest-row choice: filters first, NULL dates first, ties under any partitioning."""

from staylens.plans import silver
from staylens.schemas import LISTINGS_BRONZE, REGISTRY_BRONZE


def _listing(spark, rows):
    names = LISTINGS_BRONZE.fieldNames()
    full = []
    for r in rows:
        d = dict.fromkeys(names)
        d.update(r)
        full.append(tuple(d[n] for n in names))
    return spark.createDataFrame(full, LISTINGS_BRONZE)


def test_older_priced_row_beats_newer_unpriced(spark):
    raw = _listing(spark, [{"id": 1, "last_scraped": "2025-01-02", "price": ""},
                           {"id": 1, "last_scraped": "2025-01-01", "price": "$10.00"},
                           {"id": 2, "last_scraped": "2025-01-03", "price": "NULL"}])
    out = silver.silver_listings(raw).collect()
    assert [(r.listing_id, str(r.scraped_date)) for r in out] == [(1, "2025-01-01")]


def test_null_scrape_date_wins_and_price_breaks_ties(spark):
    raw = _listing(spark, [{"id": 1, "last_scraped": None, "price": "$5.00"},
                           {"id": 1, "last_scraped": "2025-01-01", "price": "$10.00"},
                           {"id": 2, "last_scraped": "2025-01-01", "price": "$7.00"},
                           {"id": 2, "last_scraped": "2025-01-01", "price": "$9.00"}])
    got = {r.listing_id: (r.scraped_date, str(r.price_per_night)) for r in silver.silver_listings(raw).collect()}
    assert got == {1: (None, "5.00"), 2: (got[2][0], "9.00")}


def test_tie_break_is_stable_under_repartitioning(spark, odd_dir):
    from staylens import jobs
    raw = jobs.listings_raw(spark, odd_dir)
    a = sorted(map(tuple, silver.latest_listing_per_id(raw).collect()), key=repr)
    b = sorted(map(tuple, silver.latest_listing_per_id(raw.repartition(7, "price")).collect()), key=repr)
    assert a == b


def test_registry_case_and_null_groups(spark):
    names = REGISTRY_BRONZE.fieldNames()
    rows = [(1, "STR-1", "a"), (2, " str-1", "b"), (3, None, "c"), (4, "NULL", "d"), (5, "STR-2\t", "e")]
    raw = spark.createDataFrame([(i, n, addr) + (None,) * (len(names) - 3) for i, n, addr in rows],
                                REGISTRY_BRONZE)
    got = {r.registration_number: r._id for r in silver.silver_registry(raw).collect()}
    assert got == {"STR-1": 2, None: 4, "STR-2\t": 5}
    counts = {r.registration_number: r.records for r in silver.latest_registration_per_number(raw).collect()}
    assert counts == {"STR-1": 2, None: 2, "STR-2\t": 1}
    assert sum(counts.values()) == raw.count()


def test_one_shuffle_per_deduplication(spark, small_dir):
    from staylens import jobs
    plan = silver.silver_registry(jobs.registry_raw(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "CartesianProduct" not in plan
