"""Reports on small built tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from staylens.plans import occupancy, registry, reports

REPORT = ("listing_id long, host_id long, neighbourhood string, license_status string, "
          "price_per_night decimal(10,2), total_reviews long, pos_reviews long, neg_reviews long")


def _report(spark, rows):
    return spark.createDataFrame([(*r[:4], r[4] and Decimal(r[4]), *r[5:]) for r in rows], REPORT)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_sentiment_summaries(spark):
    report = _report(spark, [(1, 9, "East", "Active", "10.00", 4, 1, 2), (2, 9, "East", "Active", "10.00", 0, 0, 0),
                             (3, 8, None, "Active", "10.00", 3, 0, 2), (4, 8, "West", "Active", "10.00", 0, 0, 0)])
    assert [tuple(r) for r in reports.most_negative_listings(report).orderBy("rank").collect()] == [
        (1, 1, 9, "East", 4, 2, 1), (2, 3, 8, None, 3, 2, 0)]
    assert _sorted(reports.sentiment_by_neighbourhood(report)) == [
        ("East", 2, 4, 1, 2, 0.25), ("West", 1, 0, 0, 0, None), (None, 1, 3, 0, 2, 0.0)]


def test_report_changes(spark):
    old = _report(spark, [(1, 9, "E", "Active", "10.00", 0, 0, 0), (2, 9, "E", "Active", "10.00", 0, 0, 0),
                          (3, 9, "E", "Active", None, 0, 0, 0), (4, 9, "E", "Active", None, 0, 0, 0)])
    new = _report(spark, [(2, 9, "E", "Inactive", "10.00", 0, 0, 0), (3, 9, "E", "Active", "5.00", 0, 0, 0),
                          (4, 9, "W", "Active", None, 7, 0, 0), (5, 9, "E", "Active", "1.00", 0, 0, 0)])
    assert [r[:2] for r in _sorted(reports.compare_reports(old, new))] == [
        (1, "removed"), (2, "changed"), (3, "changed"), (5, "added")]


def test_language_mix_and_reviewer_estimates(spark):
    listings = spark.createDataFrame([(1, "East"), (2, "East"), (3, "West")], "listing_id long, neighbourhood string")
    reviews = spark.createDataFrame([(1, 1, "en"), (1, 2, "fr"), (2, 1, "en"), (2, 3, "en"), (3, 1, "de"), (4, 1, "en")],
                                    "listing_id long, reviewer_id long, detected_lang string")
    assert _sorted(reports.language_mix(reviews, listings)) == [
        ("East", "en", 3, 4, 0.75), ("East", "fr", 1, 4, 0.25), ("West", "de", 1, 1, 1.0)]
    got = reports.approx_distinct_reviewers_by_neighbourhood(reviews, listings).collect()
    assert {r.neighbourhood: r.approx_reviewers for r in got} == {"East": 3, "West": 1}


def test_column_profile(spark):
    table = spark.createDataFrame([(1, None), (2, "a")], "k long, `odd name` string")
    assert _sorted(reports.profile_columns({"t": table})) == [
        ("t", 1, "k", "bigint", 2, 2, 0), ("t", 2, "odd name", "string", 2, 1, 1)]


def test_calendar_occupancy(spark):
    listings = spark.createDataFrame([(1, "East"), (2, "East")], "listing_id long, neighbourhood string")
    night = dt.date(2025, 1, 31)
    rows = [(1, night, True, Decimal("10.00")), (1, night + dt.timedelta(1), False, Decimal("12.50")),
            (2, night, False, None), (3, night, False, Decimal("3.00"))]
    calendar = spark.createDataFrame(rows, "listing_id long, night date, available boolean, price decimal(10,2)")
    assert _sorted(occupancy.calendar_occupancy_by_month(calendar, listings)) == sorted([
        ("East", dt.date(2025, 1, 1), 2, 2, 1, 0.5, Decimal("0.00")),
        ("East", dt.date(2025, 2, 1), 1, 1, 1, 1.0, Decimal("12.50")),
        (None, dt.date(2025, 1, 1), 1, 1, 1, 1.0, Decimal("3.00"))], key=repr)


def test_hidden_registry_numbers(spark):
    # Made-up licence texts around the registered numbers AAAAAA and BBBBBB.
    texts = ["STR-2001-AAAAAA", "STR-2001-AAAAAA (RENEWED) STR-2001-AAAAAA", "\tSTR-2001-AAAAAA/STR-2002-BBBBBB.",
             "XSTR-2001-AAAAAA", "STR-2001-AAAAAAA", "STR-2009-CCCCCC!", None]
    listings = spark.createDataFrame(list(enumerate(texts)), "listing_id long, str_license string")
    numbers = spark.createDataFrame([(5, "STR-2001-AAAAAA", 1), (9, "STR-2001-AAAAAA\t", 2), (6, "STR-2002-BBBBBB", None),
                                     (7, None, 3)], "_id long, registration_number string, ward_number long")
    got = registry.recover_registry_matches(listings, numbers).drop("str_license")
    assert _sorted(got) == [(1, "STR-2001-AAAAAA", 9, 2), (2, "STR-2001-AAAAAA", 9, 2), (2, "STR-2002-BBBBBB", 6, None)]


def test_host_groups_follow_long_chains(spark):
    chain = [(f"N{i}", host) for i in range(12) for host in (100 - i, 99 - i)]
    rows = [*chain, ("N0", 100), (None, 100), ("X", 1), ("X", 2), ("N99", 3)]
    listings = spark.createDataFrame([(i, h, n) for i, (n, h) in enumerate(rows)],
                                     "listing_id long, host_id long, str_license string")
    numbers = spark.createDataFrame([(f"N{i}",) for i in range(100)] + [(None,)], "registration_number string")
    got = _sorted(registry.linked_host_groups(listings, numbers))
    assert got == [(h, 88, 13, 26, 12) for h in sorted(range(88, 101), key=lambda h: repr((h,)))]
