"""Gold layer: the per-listing report and the aggregates it is built from.

The report joins each clean listing to the clean registry (licence status) and
to per-listing review counts. The counts are aggregated *before* the join, so
the join sees one row per listing on both sides; the partial aggregate also
absorbs the one listing that holds a large share of all reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import values as vx
from staylens.operators.joins import join_counts, join_registry
from staylens.plans.silver import CLEAN_LISTINGS_SQL, CLEAN_REGISTRY_SQL
from staylens.schemas import REPORT_COLUMNS, REPORT_LISTING_COLUMNS

SENTIMENT_LABELS = ("Positive", "Negative", "Neutral", "Non-English")


def review_label_counts(sentiment: DataFrame) -> DataFrame:
    """Scored reviews per listing_id, in total and per label, in one aggregation pass."""
    lbl = F.col("sentiment_label")
    return sentiment.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(lbl == "Positive").alias("positive"),
        F.count_if(lbl == "Negative").alias("negative"),
        F.count_if(lbl == "Neutral").alias("neutral"),
        F.count_if(lbl == "Non-English").alias("non_english"),
    )


def licence_matches(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Each clean listing with its registry status and the matched record's id and ward."""
    reg = registry.select(F.col("registration_number").alias("__reg_number"),
                          F.col("_id").alias("reg_id"), "ward_number")
    joined = join_registry(listings, reg, registry_key="__reg_number")
    return joined.select("listing_id", "str_license", "license_type",
                         vx.match_status(F.col("__reg_number")).alias("license_status"),
                         "reg_id", "ward_number")


def annual_revenue(listings: DataFrame) -> DataFrame:
    """Each clean listing's yearly revenue estimate from its unavailable days."""
    return listings.select(
        "listing_id", "price_per_night", "availability_365",
        vx.estimate_revenue(F.col("availability_365"), F.col("price_per_night"))
        .alias("my_est_annual_revenue"))


def listings_report(listings: DataFrame, registry: DataFrame,
                    sentiment: DataFrame | None = None) -> DataFrame:
    """One reporting row per clean listing: licence status, revenue estimate, review counts.

    Without a sentiment table every count is 0; Catalyst then plans no count join.
    """
    reg = registry.select(F.col("registration_number").alias("__reg_number"))
    with_status = join_registry(listings, reg, registry_key="__reg_number")
    base = with_status.select(
        *REPORT_LISTING_COLUMNS,
        vx.match_status(F.col("__reg_number")).alias("license_status"),
        vx.estimate_revenue(F.col("availability_365"), F.col("price_per_night"))
        .alias("my_est_annual_revenue"))
    if sentiment is None:
        zero = F.lit(0).cast("bigint")
        return base.select("*", zero.alias("total_reviews"), zero.alias("pos_reviews"),
                           zero.alias("neg_reviews"))
    lbl = F.col("sentiment_label")
    counts = sentiment.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(lbl == "Positive").alias("pos_reviews"),
        F.count_if(lbl == "Negative").alias("neg_reviews"))
    joined = join_counts(base, counts, "listing_id")
    return vx.fill_counts(joined, ["total_reviews", "pos_reviews", "neg_reviews"]).select(
        *REPORT_COLUMNS)


# ---------------------------------------------------------------- reference SQL

# Without license_type, as the clean listings it reads.
LICENCE_STATUS_SQL = f"""
WITH l AS ({CLEAN_LISTINGS_SQL}), r AS ({CLEAN_REGISTRY_SQL})
SELECT l.listing_id, l.str_license,
  CASE WHEN r.registration_number IS NOT NULL THEN 'Active' ELSE 'Inactive' END AS license_status,
  r._id AS reg_id, r.ward_number
FROM l LEFT JOIN r ON l.str_license = r.registration_number
"""

ANNUAL_REVENUE_SQL = f"""
SELECT listing_id, price_per_night, availability_365,
  CAST((365 - availability_365) * price_per_night AS DECIMAL(31,2)) AS my_est_annual_revenue
FROM ({CLEAN_LISTINGS_SQL})
"""

# The report's listing, status and revenue columns; review counts are added by
# the queries that need them.
REPORT_BASE_SQL = f"""
WITH l AS ({CLEAN_LISTINGS_SQL}), r AS ({CLEAN_REGISTRY_SQL})
SELECT l.*,
  CASE WHEN r.registration_number IS NOT NULL THEN 'Active' ELSE 'Inactive' END AS license_status,
  CAST((365 - l.availability_365) * l.price_per_night AS DECIMAL(31,2)) AS my_est_annual_revenue
FROM l LEFT JOIN r ON l.str_license = r.registration_number
"""
