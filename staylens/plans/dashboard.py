"""Figures for a dashboard with filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.values import fill_counts
from staylens.operators.joins import join_counts
from staylens.plans.gold import review_label_counts

LABEL_COUNTS = ("positive", "negative", "neutral", "non_english")


def dashboard_totals(report: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Totals of the listings report for every choice of neighbourhood, room type and licence status.

    One row per combination of values at each of the eight levels, from single groups to the whole
    city. A column that is totalled is NULL and its ``all_...`` flag true; a missing value is a group
    of its own with the flag false.
    """
    counts = review_label_counts(sentiment).drop("total_reviews")
    listings = fill_counts(join_counts(report, counts, "listing_id"), LABEL_COUNTS)
    return listings.cube("neighbourhood", "room_type", "license_status").agg(
        (F.grouping("neighbourhood") == 1).alias("all_neighbourhoods"),
        (F.grouping("room_type") == 1).alias("all_room_types"),
        (F.grouping("license_status") == 1).alias("all_statuses"),
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("host_id").alias("hosts"),
        F.sum("my_est_annual_revenue").cast("decimal(38,2)").alias("est_revenue"),
        *[F.sum(c).alias(c) for c in ("total_reviews", *LABEL_COUNTS)])
