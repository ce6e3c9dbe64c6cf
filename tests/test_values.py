"""Licence rules, prices, labels and revenue on small built rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.errors import ArithmeticException, NumberFormatException

from staylens.functions import values as vx
from staylens.plans import gold, reports, silver


LICENCES = [  # licence text, normalised key, class, status against a registry holding STR-1
    ("str-1", "STR-1", "Registered STR", "Active"),
    ("STR-1 ", "STR-1", "Registered STR", "Active"),
    (" STR-1", "STR-1", "Other/Non-Standard", "Active"),
    ("STR-X1", "STR-X1", "Registered STR", "Inactive"),
    ("Exempt", "EXEMPT", "Exempt", "Inactive"),
    ("exempt hotel", "EXEMPT HOTEL", "Other/Non-Standard", "Inactive"),
    ("Not approved", "NOT APPROVED", "Gov Approved", "Inactive"),
    ("  ", "", "Unlicensed/Missing", "Inactive"),
    (None, None, "Unlicensed/Missing", "Inactive"),
]


def test_licence_class_and_status(spark):
    listings = spark.createDataFrame(
        [(i, lic) for i, (lic, *_rest) in enumerate(LICENCES)], "listing_id long, license string"
    ).select("listing_id", vx.normalize_key(F.col("license")).alias("str_license"),
             vx.classify_license(F.col("license")).alias("license_type"))
    registry = spark.createDataFrame([(1, "STR-1", 7)], "_id long, registration_number string, ward_number long")
    got = {r.listing_id: (r.str_license, r.license_type, r.license_status)
           for r in gold.licence_matches(listings, registry).collect()}
    for i, (_, key, kind, status) in enumerate(LICENCES):
        assert got[i] == (key, kind, status)


def test_tab_is_not_trimmed(spark):
    df = spark.createDataFrame([("STR-1\t",)], "n string")
    assert df.select(vx.normalize_key(F.col("n"))).first()[0] == "STR-1\t"


def test_parse_money(spark):
    df = spark.createDataFrame([("$1,250.50",), ("$0.50",), ("12",)], "p string")
    got = [r[0] for r in df.select(vx.parse_money(F.col("p"))).collect()]
    assert got == [Decimal("1250.50"), Decimal("0.50"), Decimal("12.00")]


@pytest.mark.parametrize("text", ["free", "$123,456,789.00"])
def test_parse_money_strict_fails_and_lenient_is_null(spark, text):
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(vx.parse_money(F.col("p"), strict=False)).first()[0] is None
    with pytest.raises((NumberFormatException, ArithmeticException)):
        df.select(vx.parse_money(F.col("p"))).collect()


def test_labels(spark):
    rows = [("en", 0.05, "Positive"), ("en", -0.05, "Negative"), ("en", 0.0499, "Neutral"),
            ("fr", 0.9, "Non-English"), ("unknown", 0.0, "Non-English")]
    df = spark.createDataFrame([r[:2] for r in rows], "lang string, score double")
    got = [r[0] for r in df.select(vx.label_sentiment(F.col("lang"), F.col("score"))).collect()]
    assert got == [r[2] for r in rows]


def test_revenue_exact_and_unclamped(spark):
    df = spark.createDataFrame([(Decimal("100.00"), 65), (Decimal("100.00"), 365), (Decimal("100.00"), None)],
                               "price decimal(10,2), avail long")
    out = df.select(vx.estimate_revenue(F.col("avail"), F.col("price")).alias("r"))
    assert out.schema["r"].dataType.simpleString() == "decimal(31,2)"
    assert [r.r for r in out.collect()] == [Decimal("30000.00"), Decimal("0.00"), None]


def test_null_keys_never_match_and_blank_keys_do(spark):
    listings = spark.createDataFrame([(1, None), (2, ""), (3, "STR-9"), (4, None)],
                                     "listing_id long, str_license string").withColumn(
        "license_type", F.lit("x"))
    registry = spark.createDataFrame([(10, None, 1), (11, "", 2), (12, "STR-9", 3)],
                                     "_id long, registration_number string, ward_number long")
    got = {r.listing_id: (r.license_status, r.reg_id) for r in gold.licence_matches(listings, registry).collect()}
    assert got == {1: ("Inactive", None), 2: ("Active", 11), 3: ("Active", 12), 4: ("Inactive", None)}


def test_reports_by_licence_class(spark):
    raw = spark.createDataFrame(
        [(i, "2025-01-02", lic) for i, (lic, *_rest) in enumerate(LICENCES)] + [(0, "2025-01-02", "STR-2"), (1, None, "x")],
        "id long, last_scraped string, license string")
    by_date = {r.license_type: r.listings for r in reports.licence_class_by_scrape_date(raw).collect()}
    assert by_date == {"Registered STR": 3, "Other/Non-Standard": 2, "Exempt": 1, "Gov Approved": 1,
                       "Unlicensed/Missing": 2}
    kinds = {(r.id, r.license): (r.str_license, r.license_type) for r in silver.classify_listing_licences(raw).collect()}
    for i, (lic, key, kind, _) in enumerate(LICENCES):
        assert kinds[i, lic] == (key, kind)


def test_compliance_shares(spark):
    report = spark.createDataFrame([("A", "Exempt", "Inactive")] * 3 + [("A", "Exempt", "Active"), ("B", "Exempt", "Active")],
                                   "neighbourhood string, license_type string, license_status string")
    got = {(r.neighbourhood, r.license_status): (r.listings, r.share)
           for r in reports.licence_compliance_by_neighbourhood(report).collect()}
    assert got == {("A", "Inactive"): (3, 0.75), ("A", "Active"): (1, 0.25), ("B", "Active"): (1, 1.0)}
