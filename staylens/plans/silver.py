"""Silver layer: clean, typed, one row per key.

Each refresh reads a bronze table, reads the text tokens '' and 'NULL' as NULL,
filters first and deduplicates second (so an older valid row beats a newer
invalid one), then derives the clean columns. Deduplication is one shuffle on
the key with a partial top-1 before it (see :mod:`staylens.operators.dedup`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import text as tx
from staylens.functions import values as vx
from staylens.operators.dedup import keep_latest, total_order
from staylens.plans import sqltext
from staylens.schemas import LISTINGS_BRONZE, REGISTRY_BRONZE, REVIEWS_BRONZE


# ---------------------------------------------------------------- listings

def listing_order(df: DataFrame) -> list[Column]:
    """Newest scrape first (compared as text, NULL above all), then the higher price."""
    return [F.col("last_scraped").desc_nulls_first(),
            vx.parse_money(F.col("price"), strict=False).desc_nulls_last(),
            *total_order(df, exclude=("id",))]


def latest_listing_per_id(raw: DataFrame) -> DataFrame:
    """Newest priced scrape row of each listing id, raw columns unchanged."""
    df = vx.nullify_tokens(raw)
    priced = df.where(F.col("price").isNotNull())
    return keep_latest(priced, ["id"], listing_order(priced))


def silver_listings(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Clean listings: newest priced scrape per id with parsed price and date and a licence class."""
    return cleaned_listings(latest_listing_per_id(raw), strict)


def cleaned_listings(rows: DataFrame, strict: bool = True) -> DataFrame:
    """The clean form of each of the given raw listing rows, whose missing tokens are NULL."""
    c = F.col
    return rows.select(
        c("id").alias("listing_id"), "listing_url",
        vx.parse_date(c("last_scraped"), strict).alias("scraped_date"),
        "name", "host_id", "host_name", "host_since", "host_response_time",
        "host_response_rate", "host_acceptance_rate", "host_is_superhost",
        "host_total_listings_count", c("neighbourhood_cleansed").alias("neighbourhood"),
        "latitude", "longitude", "property_type", "room_type", "accommodates",
        "bathrooms", "bedrooms", "beds",
        vx.parse_money(c("price"), strict).alias("price_per_night"),
        "minimum_nights", "maximum_nights", "availability_30", "availability_60",
        "availability_90", "availability_365", "number_of_reviews", "availability_eoy",
        "estimated_occupancy_l365d", "estimated_revenue_l365d", "review_scores_rating",
        "review_scores_cleanliness", "review_scores_communication",
        "review_scores_location",
        vx.normalize_key(c("license")).alias("str_license"),
        vx.classify_license(c("license")).alias("license_type"),
    )


def parse_listing_prices(raw: DataFrame) -> DataFrame:
    """Every priced listing row with its price text, parsed price (NULL if invalid) and a flag."""
    df = vx.nullify_tokens(raw.select("id", "last_scraped", "price"))
    parsed = vx.parse_money(F.col("price"), strict=False)
    return (df.where(F.col("price").isNotNull())
            .select("id", "last_scraped", F.col("price").alias("price_text"),
                    parsed.alias("price_per_night"), parsed.isNotNull().alias("valid")))


def classify_listing_licences(raw: DataFrame) -> DataFrame:
    """Every listing row's licence, its normalised form and its licence class."""
    df = vx.nullify_tokens(raw.select("id", "last_scraped", "license"))
    return df.select("id", "last_scraped", "license",
                     vx.normalize_key(F.col("license")).alias("str_license"),
                     vx.classify_license(F.col("license")).alias("license_type"))


# ---------------------------------------------------------------- reviews

def cleaned_reviews(raw: DataFrame) -> DataFrame:
    """Raw review rows with missing tokens as NULL and the cleaned comment added.

    The cleaned text comes out of a one-element generator rather than a plain
    projection: filters on it then stay above the generator, so the regex chain
    runs once per row instead of once per predicate that uses it.
    """
    df = vx.nullify_tokens(raw)
    return df.select("*", F.explode(F.array(tx.clean_comment(F.col("comments"))))
                     .alias("processed_comments"))


def usable_reviews(raw: DataFrame, single_line_only: bool = False) -> DataFrame:
    """Review rows that pass the comment filters (not NULL, no placeholder, has a letter or digit)."""
    df = cleaned_reviews(raw)
    p = F.col("processed_comments")
    return df.where(F.col("comments").isNotNull() & ~tx.has_placeholder(p)
                    & tx.has_alnum(p, single_line_only))


def latest_review_per_id(raw: DataFrame, single_line_only: bool = False,
                         strict: bool = True) -> DataFrame:
    """Newest usable row per review id, by parsed date, ties to the greater cleaned text."""
    df = usable_reviews(raw, single_line_only).withColumn(
        "review_date", vx.parse_date(F.col("date"), strict))
    order = [F.col("review_date").desc_nulls_first(),
             F.col("processed_comments").desc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in ("listing_id", "reviewer_id", "reviewer_name")]]
    kept = keep_latest(df, ["id"], order)
    return kept.select("listing_id", "id", "review_date", "reviewer_id", "reviewer_name",
                       "processed_comments")


def silver_reviews(raw: DataFrame, single_line_only: bool = False, strict: bool = True) -> DataFrame:
    """Clean reviews: one usable row per review id with parsed date and cleaned text."""
    kept = latest_review_per_id(raw, single_line_only, strict)
    return kept.select("listing_id", F.col("id").alias("review_id"), "review_date",
                       "reviewer_id", "processed_comments")


def clean_review_comments(raw: DataFrame) -> DataFrame:
    """Every review row with its cleaned text, whether it is kept and why not."""
    df = cleaned_reviews(raw)
    reason = tx.drop_reason(F.col("comments"), F.col("processed_comments"))
    return df.select("listing_id", "id", "processed_comments",
                     reason.isNull().alias("kept"), reason.alias("drop_reason"))


def parse_review_dates(raw: DataFrame) -> DataFrame:
    """Every review row's date text and its ISO date (NULL when it does not parse)."""
    df = vx.nullify_tokens(raw.select("id", "date"))
    d = vx.parse_date(F.col("date"), strict=False)
    return df.select("id", "date", d.alias("review_date"), d.isNotNull().alias("parsed"))


# ---------------------------------------------------------------- registry

REGISTRY_SILVER_COLUMNS = ["_id", "registration_number", "address", "unit", "postal_code",
                           "property_type", "ward_number", "ward_name"]


def normalized_registry(raw: DataFrame) -> DataFrame:
    df = vx.nullify_tokens(raw)
    return df.withColumn("registration_number",
                         vx.normalize_key(F.col("operator_registration_number")))


def silver_registry(raw: DataFrame) -> DataFrame:
    """Clean registry: one row per normalised number (NULLs share one), highest _id kept."""
    df = normalized_registry(raw)
    kept = keep_latest(df, ["registration_number"], [F.col("_id").desc_nulls_last()])
    return kept.select(*REGISTRY_SILVER_COLUMNS)


def latest_registration_per_number(raw: DataFrame) -> DataFrame:
    """Raw registry records collapsed per normalised number, with the group's record count.

    A grouped aggregate rather than a window: the partial aggregate runs before
    the shuffle, so even one number holding most records costs one row per task.
    """
    df = normalized_registry(raw)
    row = F.struct(*[F.col(c) for c in REGISTRY_BRONZE.fieldNames()])
    agg = df.groupBy("registration_number").agg(
        F.max_by(row, F.col("_id")).alias("__row"), F.count(F.lit(1)).alias("records"))
    return agg.select("__row.*", "registration_number", "records")


# ---------------------------------------------------------------- validation

def silver_drop_report(listings_raw: DataFrame, reviews_raw: DataFrame,
                       registry_raw: DataFrame) -> DataFrame:
    """Raw rows each silver refresh removes, by reason, with rows in and rows out.

    Rows out are counted as distinct keys among the rows that pass the filters
    (plus one for a NULL-key group), so no window is needed.
    """
    def out_count(keep: Column, key: Column) -> Column:
        return (F.count_distinct(F.when(keep, key))
                + F.max(F.when(keep & key.isNull(), 1).otherwise(0)))

    lst = vx.nullify_tokens(listings_raw.select("id", "price"))
    priced = F.col("price").isNotNull()
    lst_counts = lst.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~priced).alias("missing_price"),
        F.count_if(priced).alias("__kept"),
        out_count(priced, F.col("id")).alias("rows_out"))

    rev = cleaned_reviews(reviews_raw.select("id", "comments"))
    reason = tx.drop_reason(F.col("comments"), F.col("processed_comments"))
    rev = rev.withColumn("__reason", reason)
    keep = F.col("__reason").isNull()
    rev_counts = rev.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("__reason") == "null_comment").alias("null_comment"),
        F.count_if(F.col("__reason") == "placeholder").alias("placeholder"),
        F.count_if(F.col("__reason") == "no_alnum").alias("no_alnum"),
        F.count_if(keep).alias("__kept"),
        out_count(keep, F.col("id")).alias("rows_out"))

    reg = normalized_registry(registry_raw.select("_id", "operator_registration_number"))
    reg_counts = reg.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.lit(1)).alias("__kept"),
        out_count(F.lit(True), F.col("registration_number")).alias("rows_out"))

    def stack(table: str, counts: DataFrame, reasons: list[str]) -> DataFrame:
        with_sup = counts.withColumn("superseded", F.col("__kept") - F.col("rows_out"))
        cols = ["rows_in", *reasons, "superseded", "rows_out"]
        return with_sup.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("reason"),
                     F.col(r).cast("bigint").alias("row_count")) for r in cols])).alias("r")
        ).select("r.*")

    return (stack("listings_raw", lst_counts, ["missing_price"])
            .unionByName(stack("reviews_raw", rev_counts, ["null_comment", "placeholder", "no_alnum"]))
            .unionByName(stack("str_reg_raw", reg_counts, [])))


# ---------------------------------------------------------------- reference SQL

_LISTING_SRC = sqltext.nulled_table("listings_raw", LISTINGS_BRONZE)
_REVIEW_SRC = sqltext.nulled_table("reviews_raw", REVIEWS_BRONZE)
_REGISTRY_SRC = sqltext.nulled_table("str_reg_raw", REGISTRY_BRONZE)

LATEST_PRICED_LISTING_SQL = f"""
WITH src AS ({_LISTING_SRC}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS FIRST,
    {sqltext.price_sql('price', strict=False)} DESC NULLS LAST,
    {sqltext.order_all(LISTINGS_BRONZE, exclude=('id',))}) AS rn
  FROM src WHERE price IS NOT NULL)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

# All columns but license_type, which tests check by expected values.
CLEAN_LISTINGS_SQL = f"""
WITH kept AS ({LATEST_PRICED_LISTING_SQL})
SELECT id AS listing_id, listing_url, CAST(last_scraped AS DATE) AS scraped_date, name,
  host_id, host_name, host_since, host_response_time, host_response_rate,
  host_acceptance_rate, host_is_superhost, host_total_listings_count,
  neighbourhood_cleansed AS neighbourhood, latitude, longitude, property_type, room_type,
  accommodates, bathrooms, bedrooms, beds, {sqltext.price_sql('price')} AS price_per_night,
  minimum_nights, maximum_nights, availability_30, availability_60, availability_90,
  availability_365, number_of_reviews, availability_eoy, estimated_occupancy_l365d,
  estimated_revenue_l365d, review_scores_rating, review_scores_cleanliness,
  review_scores_communication, review_scores_location,
  upper(trim(license, ' ')) AS str_license
FROM kept
"""

LISTING_PRICES_SQL = f"""
WITH src AS ({_LISTING_SRC})
SELECT id, last_scraped, price AS price_text,
  {sqltext.price_sql('price', strict=False)} AS price_per_night,
  {sqltext.price_sql('price', strict=False)} IS NOT NULL AS valid
FROM src WHERE price IS NOT NULL
"""

_CLEANED_REVIEWS = f"""
SELECT *, {sqltext.clean_comment_sql('comments')} AS processed_comments FROM ({_REVIEW_SRC})
"""

_DROP_REASON = ("CASE WHEN comments IS NULL THEN 'null_comment' "
                "WHEN processed_comments ILIKE '%no review%' THEN 'placeholder' "
                "WHEN NOT regexp_matches(processed_comments, '[0-9A-Za-z]') THEN 'no_alnum' END")

LATEST_REVIEW_SQL = f"""
WITH c AS ({_CLEANED_REVIEWS}),
kept AS (SELECT *, CAST("date" AS DATE) AS review_date FROM c WHERE {_DROP_REASON} IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY review_date DESC NULLS FIRST,
    processed_comments DESC NULLS LAST, listing_id ASC NULLS LAST, reviewer_id ASC NULLS LAST,
    reviewer_name ASC NULLS LAST, comments ASC NULLS LAST, "date" ASC NULLS LAST) AS rn
  FROM kept)
SELECT listing_id, id, review_date, reviewer_id, reviewer_name, processed_comments
FROM ranked WHERE rn = 1
"""

CLEAN_REVIEWS_SQL = f"""
SELECT listing_id, id AS review_id, review_date, reviewer_id, processed_comments
FROM ({LATEST_REVIEW_SQL})
"""

REVIEW_COMMENT_FILTER_SQL = f"""
WITH c AS ({_CLEANED_REVIEWS})
SELECT listing_id, id, processed_comments, ({_DROP_REASON}) IS NULL AS kept,
  {_DROP_REASON} AS drop_reason
FROM c
"""

REVIEW_DATES_SQL = f"""
WITH src AS ({_REVIEW_SRC})
SELECT id, "date", {sqltext.iso_date_sql('"date"')} AS review_date,
  {sqltext.iso_date_sql('"date"')} IS NOT NULL AS parsed
FROM src
"""

_NORMALIZED_REGISTRY = f"""
SELECT *, upper(trim(operator_registration_number, ' ')) AS registration_number
FROM ({_REGISTRY_SRC})
"""

CLEAN_REGISTRY_SQL = f"""
WITH n AS ({_NORMALIZED_REGISTRY}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY registration_number
                                        ORDER BY _id DESC NULLS LAST) AS rn FROM n)
SELECT _id, registration_number, address, unit, postal_code, property_type, ward_number,
  ward_name FROM ranked WHERE rn = 1
"""

REGISTRATION_GROUPS_SQL = f"""
WITH n AS ({_NORMALIZED_REGISTRY}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY registration_number
                                        ORDER BY _id DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY registration_number) AS records FROM n)
SELECT _id, operator_registration_number, address, unit, postal_code, property_type,
  ward_number, ward_name, registration_number, CAST(records AS BIGINT) AS records
FROM ranked WHERE rn = 1
"""

SILVER_DROP_COUNTS_SQL = f"""
WITH l AS ({_LISTING_SRC}), r AS ({_CLEANED_REVIEWS}), g AS ({_NORMALIZED_REGISTRY}),
lc AS (SELECT count(*) AS rows_in, count(*) FILTER (WHERE price IS NULL) AS missing_price,
         count(*) FILTER (WHERE price IS NOT NULL) AS kept,
         (SELECT count(*) FROM (SELECT DISTINCT id FROM l WHERE price IS NOT NULL)) AS rows_out
       FROM l),
rr AS (SELECT *, {_DROP_REASON} AS reason FROM r),
rc AS (SELECT count(*) AS rows_in,
         count(*) FILTER (WHERE reason = 'null_comment') AS null_comment,
         count(*) FILTER (WHERE reason = 'placeholder') AS placeholder,
         count(*) FILTER (WHERE reason = 'no_alnum') AS no_alnum,
         count(*) FILTER (WHERE reason IS NULL) AS kept,
         (SELECT count(*) FROM (SELECT DISTINCT id FROM rr WHERE reason IS NULL)) AS rows_out
       FROM rr),
gc AS (SELECT count(*) AS rows_in, count(*) AS kept,
         (SELECT count(*) FROM (SELECT DISTINCT registration_number FROM g)) AS rows_out FROM g)
SELECT 'listings_raw' AS table_name, 'rows_in' AS reason, CAST(rows_in AS BIGINT) AS row_count FROM lc
UNION ALL SELECT 'listings_raw', 'missing_price', missing_price FROM lc
UNION ALL SELECT 'listings_raw', 'superseded', kept - rows_out FROM lc
UNION ALL SELECT 'listings_raw', 'rows_out', rows_out FROM lc
UNION ALL SELECT 'reviews_raw', 'rows_in', rows_in FROM rc
UNION ALL SELECT 'reviews_raw', 'null_comment', null_comment FROM rc
UNION ALL SELECT 'reviews_raw', 'placeholder', placeholder FROM rc
UNION ALL SELECT 'reviews_raw', 'no_alnum', no_alnum FROM rc
UNION ALL SELECT 'reviews_raw', 'superseded', kept - rows_out FROM rc
UNION ALL SELECT 'reviews_raw', 'rows_out', rows_out FROM rc
UNION ALL SELECT 'str_reg_raw', 'rows_in', rows_in FROM gc
UNION ALL SELECT 'str_reg_raw', 'superseded', kept - rows_out FROM gc
UNION ALL SELECT 'str_reg_raw', 'rows_out', rows_out FROM gc
"""
