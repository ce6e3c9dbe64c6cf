"""Table shapes of the rental data model.

Bronze tables keep the source files' columns with typed ids and numbers and
free text left as it arrived. Silver and gold shapes are derived by the jobs
in :mod:`staylens.plans`; their column orders are listed here so that every
job and test agrees on them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _F = T.StringType(), T.LongType(), T.DateType(), T.DoubleType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LISTINGS_BRONZE = _struct([
    ("id", _L), ("listing_url", _S), ("last_scraped", _S), ("name", _S),
    ("host_id", _L), ("host_name", _S), ("host_since", _D),
    ("host_response_time", _S), ("host_response_rate", _S),
    ("host_acceptance_rate", _S), ("host_is_superhost", _S),
    ("host_total_listings_count", _L), ("neighbourhood_cleansed", _S),
    ("latitude", _F), ("longitude", _F), ("property_type", _S), ("room_type", _S),
    ("accommodates", _L), ("bathrooms", _L), ("bedrooms", _L), ("beds", _L),
    ("price", _S), ("minimum_nights", _L), ("maximum_nights", _L),
    ("availability_30", _L), ("availability_60", _L), ("availability_90", _L),
    ("availability_365", _L), ("number_of_reviews", _L), ("availability_eoy", _L),
    ("estimated_occupancy_l365d", _L), ("estimated_revenue_l365d", _L),
    ("review_scores_rating", _F), ("review_scores_cleanliness", _F),
    ("review_scores_communication", _F), ("review_scores_location", _F),
    ("license", _S),
])

REVIEWS_BRONZE = _struct([
    ("listing_id", _L), ("id", _L), ("date", _S), ("reviewer_id", _L),
    ("reviewer_name", _S), ("comments", _S),
])

REGISTRY_BRONZE = _struct([
    ("_id", _L), ("operator_registration_number", _S), ("address", _S),
    ("unit", _S), ("postal_code", _S), ("property_type", _S),
    ("ward_number", _L), ("ward_name", _S),
])

REVIEWS_SILVER_COLUMNS = [
    "listing_id", "review_id", "review_date", "reviewer_id", "processed_comments",
]

SENTIMENT_COLUMNS = REVIEWS_SILVER_COLUMNS + [
    "results", "detected_lang", "sentiment_score", "sentiment_label",
]

SENTIMENT_SCHEMA = T.StructType([
    T.StructField("listing_id", _L), T.StructField("review_id", _L),
    T.StructField("review_date", _D), T.StructField("reviewer_id", _L),
    T.StructField("processed_comments", _S),
    T.StructField("results", T.StructType([
        T.StructField("lang", _S), T.StructField("score", _F)])),
    T.StructField("detected_lang", _S), T.StructField("sentiment_score", _F),
    T.StructField("sentiment_label", _S),
])

# The 24 listing columns the reporting table carries, in report order.
REPORT_LISTING_COLUMNS = [
    "listing_id", "listing_url", "host_id", "host_name", "host_response_time",
    "host_acceptance_rate", "host_is_superhost", "neighbourhood", "latitude",
    "longitude", "property_type", "room_type", "accommodates", "price_per_night",
    "minimum_nights", "maximum_nights", "availability_30", "availability_365",
    "number_of_reviews", "estimated_occupancy_l365d", "estimated_revenue_l365d",
    "review_scores_rating", "str_license", "license_type",
]

REPORT_COLUMNS = REPORT_LISTING_COLUMNS + [
    "license_status", "my_est_annual_revenue", "total_reviews", "pos_reviews",
    "neg_reviews",
]

BRONZE_SCHEMAS = {
    "listings": LISTINGS_BRONZE,
    "reviews": REVIEWS_BRONZE,
    "registry": REGISTRY_BRONZE,
}
