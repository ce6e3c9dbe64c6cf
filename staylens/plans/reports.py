"""Analytics over the clean tables and the listings report.

Reviews are skewed (one listing holds about a tenth of them), so every report
that relates reviews to listings aggregates reviews per listing first and joins
the small per-listing result, never the raw review rows. Distinct counts that
must be merged across groups use mergeable HLL sketches; top-k lists use an
ordered limit, which keeps k rows per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions import values as vx
from staylens.plans import sqltext
from staylens.plans.gold import REPORT_BASE_SQL
from staylens.plans.silver import CLEAN_LISTINGS_SQL, CLEAN_REGISTRY_SQL, CLEAN_REVIEWS_SQL
from staylens.schemas import LISTINGS_BRONZE, REVIEWS_BRONZE


def _active() -> Column:
    return F.col("license_status") == "Active"


def _mean(c: Column) -> Column:
    """Mean of the non-null values as a double: exact sum, then one division."""
    return F.sum(c).cast("double") / F.count(c)


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with rank 1..k.

    The ordered limit keeps at most k rows per task before its single merge, so
    the unpartitioned rank window afterwards only ever sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- listing report summaries

def revenue_by_room_type(report: DataFrame) -> DataFrame:
    return report.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(_active()).alias("active_listings"),
        F.sum("my_est_annual_revenue").cast("decimal(38,2)").alias("total_est_revenue"),
        _mean(F.col("price_per_night")).alias("avg_price_per_night"),
        _mean(F.col("availability_365")).alias("avg_availability_365"))


def revenue_by_neighbourhood(report: DataFrame) -> DataFrame:
    return report.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(_active()).alias("active_listings"),
        F.count("my_est_annual_revenue").alias("with_estimate"),
        F.sum("my_est_annual_revenue").cast("decimal(38,2)").alias("total_est_revenue"),
        _mean(F.col("price_per_night")).alias("avg_price_per_night"))


def licence_compliance_by_neighbourhood(report: DataFrame) -> DataFrame:
    counts = report.groupBy("neighbourhood", "license_type", "license_status").agg(
        F.count(F.lit(1)).alias("listings"))
    per_hood = F.sum("listings").over(Window.partitionBy("neighbourhood"))
    return counts.withColumn("share", F.col("listings") / per_hood)


def listing_heat_map_cells(report: DataFrame) -> DataFrame:
    placed = report.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return placed.groupBy(
        F.floor(F.col("latitude") * 100).cast("bigint").alias("cell_lat"),
        F.floor(F.col("longitude") * 100).cast("bigint").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("listings"), F.count_if(_active()).alias("active_listings"),
          F.sum("my_est_annual_revenue").cast("decimal(38,2)").alias("total_est_revenue"))


def host_portfolio_summary(report: DataFrame) -> DataFrame:
    return report.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("room_type") == "Entire home/apt").alias("entire_homes"),
        F.count_if(_active()).alias("active_licences"),
        F.count_distinct("neighbourhood").alias("neighbourhoods"),
        F.sum("my_est_annual_revenue").cast("decimal(38,2)").alias("total_est_revenue"))


def top_unlicensed_earners(report: DataFrame, k: int = 100) -> DataFrame:
    cands = report.where((F.col("license_status") == "Inactive")
                         & F.col("my_est_annual_revenue").isNotNull())
    order = [F.col("my_est_annual_revenue").desc(), F.col("listing_id").asc()]
    return _ranked(cands, order, k).select(
        "rank", "listing_id", "host_id", "neighbourhood", "str_license", "license_type",
        "my_est_annual_revenue")


def most_negative_listings(report: DataFrame, k: int = 20) -> DataFrame:
    cands = report.where(F.col("neg_reviews") > 0)
    order = [F.col("neg_reviews").desc(), F.col("listing_id").asc()]
    return _ranked(cands, order, k).select(
        "rank", "listing_id", "host_id", "neighbourhood", "total_reviews", "neg_reviews",
        "pos_reviews")


def sentiment_by_neighbourhood(report: DataFrame) -> DataFrame:
    agg = report.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("total_reviews").cast("bigint").alias("total_reviews"),
        F.sum("pos_reviews").cast("bigint").alias("pos_reviews"),
        F.sum("neg_reviews").cast("bigint").alias("neg_reviews"))
    return agg.withColumn("positive_share", F.when(
        F.col("total_reviews") > 0, F.col("pos_reviews") / F.col("total_reviews")))


def compare_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Listings added, removed, or changed in licence status or price between two reports."""
    o = old.select("listing_id", F.col("license_status").alias("old_status"),
                   F.col("price_per_night").alias("old_price"), F.lit(True).alias("__in_old"))
    n = new.select("listing_id", F.col("license_status").alias("new_status"),
                   F.col("price_per_night").alias("new_price"), F.lit(True).alias("__in_new"))
    both = o.join(n, "listing_id", "full")
    change = (F.when(F.col("__in_old").isNull(), "added")
              .when(F.col("__in_new").isNull(), "removed")
              .when(~F.col("old_status").eqNullSafe(F.col("new_status"))
                    | ~F.col("old_price").eqNullSafe(F.col("new_price")), "changed"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("listing_id", "change", "old_status", "new_status", "old_price", "new_price"))


# ---------------------------------------------------------------- listings

def median_price_by_neighbourhood(listings: DataFrame) -> DataFrame:
    """Lower median (position ceil(n/2)) with min and max price per neighbourhood.

    ``percentile_disc`` keeps a value-to-count map per group, merged after a
    partial aggregate, so memory follows distinct prices rather than rows.
    """
    p = F.col("price_per_night")
    return listings.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"), F.min(p).alias("min_price"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price_per_night)")
        .cast(vx.PRICE_TYPE).alias("median_price"),
        F.max(p).alias("max_price"))


def approx_price_quantiles_by_room_type(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and the 90th percentile per room type (rank error at most n / accuracy)."""
    q = F.percentile_approx(F.col("price_per_night").cast("double"),
                            [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = listings.groupBy("room_type").agg(F.count(F.lit(1)).alias("listings"), q.alias("__q"))
    return agg.select("room_type", "listings", *[F.col("__q")[i].alias(n) for i, n in
                                                 enumerate(("p25", "p50", "p75", "p90"))])


def licence_class_by_scrape_date(raw: DataFrame) -> DataFrame:
    df = vx.nullify_tokens(raw.select("id", "last_scraped", "license"))
    dated = df.where(F.col("last_scraped").isNotNull())
    return dated.groupBy(vx.parse_date(F.col("last_scraped")).alias("scraped_date"),
                         vx.classify_license(F.col("license")).alias("license_type")).agg(
        F.count_distinct("id").alias("listings"))


def listing_price_history(raw: DataFrame) -> DataFrame:
    df = vx.nullify_tokens(raw.select("id", "last_scraped", "price"))
    priced = df.where(F.col("price").isNotNull() & F.col("last_scraped").isNotNull())
    per_day = priced.groupBy(F.col("id").alias("listing_id"),
                             vx.parse_date(F.col("last_scraped")).alias("scraped_date")).agg(
        F.max(vx.parse_money(F.col("price"))).alias("price_per_night"))
    prev = F.lag("price_per_night").over(Window.partitionBy("listing_id").orderBy("scraped_date"))
    return (per_day.withColumn("previous_price", prev)
            .withColumn("price_change", F.col("price_per_night") - F.col("previous_price")))


def listings_missing_from_latest_scrape(raw: DataFrame, since: str | None = None) -> DataFrame:
    """Listings whose newest scrape date is before ``since`` (default: 7 days before the
    newest scrape date in the table, computed as a scalar subquery)."""
    df = vx.nullify_tokens(raw.select("id", "last_scraped"))
    dated = df.select("id", vx.parse_date(F.col("last_scraped")).alias("d")).where(F.col("d").isNotNull())
    per_id = dated.groupBy(F.col("id").alias("listing_id")).agg(
        F.max("d").alias("last_seen"), F.count_distinct("d").alias("scrape_days"))
    cutoff = (F.to_date(F.lit(since)) if since is not None
              else F.date_sub(dated.select(F.max("d")).scalar(), 7))
    return per_id.where(F.col("last_seen") < cutoff)


def revenue_estimate_gap(listings: DataFrame) -> DataFrame:
    rev = vx.estimate_revenue(F.col("availability_365"), F.col("price_per_night"))
    return listings.select("listing_id", rev.alias("my_est_annual_revenue"),
                           "estimated_revenue_l365d",
                           (rev - F.col("estimated_revenue_l365d")).alias("gap"))


# ---------------------------------------------------------------- reviews

def review_volume_by_month(reviews: DataFrame) -> DataFrame:
    dated = reviews.where(F.col("review_date").isNotNull())
    return dated.groupBy(vx.month_start(F.col("review_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("listing_id").alias("listings"),
        F.count_distinct("reviewer_id").alias("reviewers"))


def sentiment_by_month(sentiment: DataFrame) -> DataFrame:
    lbl = F.col("sentiment_label")
    dated = sentiment.where(F.col("review_date").isNotNull())
    return dated.groupBy(vx.month_start(F.col("review_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(lbl == "Positive").alias("positive"),
        F.count_if(lbl == "Negative").alias("negative"),
        F.count_if(lbl == "Neutral").alias("neutral"),
        F.count_if(lbl == "Non-English").alias("non_english"))


def top_reviewers(reviews: DataFrame, k: int = 20) -> DataFrame:
    per = reviews.where(F.col("reviewer_id").isNotNull()).groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("listing_id").alias("listings"),
        F.min("review_date").alias("first_review"), F.max("review_date").alias("last_review"))
    order = [F.col("reviews").desc(), F.col("reviewer_id").asc()]
    return _ranked(per, order, k).select("rank", "reviewer_id", "reviews", "listings",
                                         "first_review", "last_review")


def duplicate_review_ids(raw: DataFrame) -> DataFrame:
    """Review ids delivered more than once, with their number of copies and of different rows.

    Rows are compared by SHA-256, so no review text is shuffled.
    """
    df = vx.nullify_tokens(raw)
    d = vx.parse_date(F.col("date"), strict=False)
    row = F.to_json(F.struct(*REVIEWS_BRONZE.fieldNames()))
    per = df.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("review_id")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.unhex(F.sha2(row, 256))).alias("versions"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"))
    return per.where(F.col("copies") >= 2)


def _reviews_per_listing(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"))


def reviews_of_unknown_listings(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    per = _reviews_per_listing(reviews)
    return per.join(listings.select("listing_id"), "listing_id", "left_anti")


def review_count_reconciliation(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    counts = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("silver_reviews"))
    joined = listings.select("listing_id", "number_of_reviews").join(counts, "listing_id", "left")
    n = F.coalesce(F.col("silver_reviews"), F.lit(0).cast("bigint"))
    return joined.select("listing_id", "number_of_reviews", n.alias("silver_reviews"),
                         (n - F.col("number_of_reviews")).alias("difference"))


def listing_review_recency(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Last review date and reviews in the year up to the scrape, per clean listing.

    Reviews are first reduced to (listing, date) counts, so the join carries at
    most one row per listing and day however many reviews a listing has.
    """
    per_day = (reviews.where(F.col("review_date").isNotNull())
               .groupBy("listing_id", "review_date").agg(F.count(F.lit(1)).alias("n")))
    lst = listings.select("listing_id", "scraped_date")
    joined = lst.join(per_day, "listing_id", "left")
    in_year = ((F.col("review_date") > F.date_sub(F.col("scraped_date"), 365))
               & (F.col("review_date") <= F.col("scraped_date")))
    agg = joined.groupBy("listing_id", "scraped_date").agg(
        F.max("review_date").alias("last_review"),
        F.coalesce(F.sum(F.when(in_year, F.col("n"))), F.lit(0)).cast("bigint").alias("reviews_last_365"))
    return agg.withColumn("days_since_last_review",
                          F.datediff(F.col("scraped_date"), F.col("last_review")))


def language_mix(reviews_with_lang: DataFrame, listings: DataFrame) -> DataFrame:
    """Share of reviews per detected language within each neighbourhood."""
    per = reviews_with_lang.groupBy("listing_id", "detected_lang").agg(F.count(F.lit(1)).alias("n"))
    joined = per.join(listings.select("listing_id", "neighbourhood"), "listing_id")
    agg = joined.groupBy("neighbourhood", "detected_lang").agg(F.sum("n").cast("bigint").alias("reviews"))
    hood = F.sum("reviews").over(Window.partitionBy("neighbourhood")).cast("bigint")
    return (agg.withColumn("neighbourhood_reviews", hood)
            .withColumn("share", F.col("reviews") / F.col("neighbourhood_reviews")))


def language_by_month(reviews_with_lang: DataFrame) -> DataFrame:
    """Share of clean reviews per detected language in each calendar month of review date."""
    dated = reviews_with_lang.where(F.col("review_date").isNotNull())
    agg = dated.groupBy(vx.month_start(F.col("review_date")).alias("month"), "detected_lang").agg(
        F.count(F.lit(1)).alias("reviews"))
    per_month = F.sum("reviews").over(Window.partitionBy("month")).cast("bigint")
    return (agg.withColumn("month_reviews", per_month)
            .withColumn("share", F.col("reviews") / F.col("month_reviews")))


def approx_distinct_reviewers_by_neighbourhood(reviews: DataFrame, listings: DataFrame,
                                               lg_k: int = 16) -> DataFrame:
    """Exact review counts and HLL distinct-reviewer estimates per neighbourhood.

    One HLL sketch per listing is built before the join and the sketches are
    unioned per neighbourhood, so raw review rows are never joined or shuffled
    by neighbourhood.
    """
    per = reviews.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("reviewer_id", lg_k).alias("sk"))
    joined = per.join(listings.select("listing_id", "neighbourhood"), "listing_id")
    agg = joined.groupBy("neighbourhood").agg(
        F.sum("n").cast("bigint").alias("reviews"), F.hll_union_agg("sk").alias("sk"))
    return agg.select("neighbourhood", "reviews",
                      F.hll_sketch_estimate("sk").cast("bigint").alias("approx_reviewers"))


def approx_top_reviewers(reviews: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The k most active reviewers with estimated counts, in bounded memory per task.

    Each task keeps a frequent-items sketch of ``tracked`` reviewers. An estimate is off by at
    most 3.5 / tracked of all rows.
    """
    known = reviews.where(F.col("reviewer_id").isNotNull())
    top = known.agg(F.expr(f"approx_top_k(reviewer_id, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("reviewer_id"),
                                              F.col("count").alias("approx_reviews"))


def sample_reviews(reviews: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Each row kept independently with probability ``fraction``, decided by a seeded hash
    of its values, so the sample does not depend on partitioning or row order."""
    h = F.xxhash64(*[F.col(c) for c in reviews.columns], F.lit(seed))
    u = (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / float(1 << 53)
    return reviews.where(u < fraction)


# ---------------------------------------------------------------- registry

def registrations_by_ward(registry: DataFrame, listings: DataFrame) -> DataFrame:
    claims = (listings.where(F.col("str_license").isNotNull())
              .groupBy(F.col("str_license").alias("registration_number"))
              .agg(F.count(F.lit(1)).alias("n")))
    joined = registry.join(claims, "registration_number", "left")
    return joined.groupBy("ward_number", "ward_name").agg(
        F.count("registration_number").alias("registrations"),
        F.count_if(F.col("n") > 0).alias("claimed"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("listings"))


def registrations_without_listing(registry: DataFrame, listings: DataFrame) -> DataFrame:
    reg = registry.where(F.col("registration_number").isNotNull())
    claimed = (listings.where(F.col("str_license").isNotNull())
               .select(F.col("str_license").alias("registration_number")))
    return (reg.join(claimed, "registration_number", "left_anti")
            .select("_id", "registration_number", "ward_number", "ward_name"))


def shared_licence_numbers(listings: DataFrame, registry: DataFrame) -> DataFrame:
    lic = listings.where(F.col("str_license").isNotNull() & (F.col("str_license") != ""))
    shared = lic.groupBy("str_license").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("host_id").alias("hosts")
    ).where(F.col("listings") >= 2)
    reg = registry.select(F.col("registration_number").alias("__reg"))
    joined = shared.join(reg, shared["str_license"] == reg["__reg"], "left")
    return joined.select("str_license", "listings", "hosts",
                         vx.match_status(F.col("__reg")).alias("license_status"))


def licence_reuse_by_host(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Hosts whose listings carry a licence number that another host also claims.

    Per host: listings with such a shared number, the distinct shared numbers,
    and how many of those numbers are in the registry. Exemptions and approvals are
    no numbers. Hosts are counted per
    number first (one row per number and host), so a number claimed by many
    listings never fans out.
    """
    lic = listings.where(F.col("str_license").startswith("STR-") & F.col("host_id").isNotNull())
    per_pair = lic.groupBy("str_license", "host_id").agg(F.count(F.lit(1)).alias("n"))
    shared = (per_pair.groupBy("str_license").agg(F.count(F.lit(1)).alias("hosts"))
              .where(F.col("hosts") >= 2).select("str_license"))
    reg = registry.where(F.col("registration_number").isNotNull()).select(
        F.col("registration_number").alias("str_license"), F.lit(True).alias("__registered"))
    flagged = per_pair.join(shared, "str_license").join(reg, "str_license", "left")
    return flagged.groupBy("host_id").agg(
        F.sum("n").cast("bigint").alias("shared_listings"),
        F.count(F.lit(1)).alias("shared_numbers"),
        F.count("__registered").alias("registered_numbers"))


# ---------------------------------------------------------------- whole tables

def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type, row count and non-null count of every column, one aggregation pass per table."""
    out = None
    for name, df in tables.items():
        fields = df.schema.fields
        agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count(F.col(f"`{f.name}`")).alias(f"__c{i}") for i, f in enumerate(fields)])
        rows = agg.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(i + 1).alias("ordinal"),
                     F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col("__rows").alias("row_count"), F.col(f"__c{i}").alias("non_null"))
            for i, f in enumerate(fields)])).alias("r")).select("r.*")
        rows = rows.withColumn("null_count", F.col("row_count") - F.col("non_null"))
        out = rows if out is None else out.unionByName(rows)
    return out


def approx_column_distinct_counts(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Exact non-null count and HyperLogLog++ distinct estimate of every column."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"__n{i}") for i, c in enumerate(cols)],
                     *[F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(f"__d{i}")
                       for i, c in enumerate(cols)])
        rows = agg.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"__n{i}").alias("non_null"),
                     F.col(f"__d{i}").cast("bigint").alias("approx_distinct"))
            for i, c in enumerate(cols)])).alias("r")).select("r.*")
        out = rows if out is None else out.unionByName(rows)
    return out


def preview_rows(df: DataFrame, n: int = 10, key: str | None = None) -> DataFrame:
    """The first n rows in key order, then the other columns, ascending with NULLs last."""
    cols = ([key] if key else []) + [c for c in df.columns if c != key]
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols]).limit(n)


# ---------------------------------------------------------------- reference SQL

_REPORT = f"({REPORT_BASE_SQL})"
_LISTINGS = f"({CLEAN_LISTINGS_SQL})"
_REVIEWS = f"({CLEAN_REVIEWS_SQL})"
_REGISTRY = f"({CLEAN_REGISTRY_SQL})"

REVENUE_BY_ROOM_TYPE_SQL = f"""
SELECT room_type, count(*) AS listings,
  count(*) FILTER (WHERE license_status = 'Active') AS active_listings,
  CAST(sum(my_est_annual_revenue) AS DECIMAL(38,2)) AS total_est_revenue,
  CAST(sum(price_per_night) AS DOUBLE) / count(price_per_night) AS avg_price_per_night,
  CAST(sum(availability_365) AS DOUBLE) / count(availability_365) AS avg_availability_365
FROM {_REPORT} GROUP BY room_type
"""

REVENUE_BY_NEIGHBOURHOOD_SQL = f"""
SELECT neighbourhood, count(*) AS listings,
  count(*) FILTER (WHERE license_status = 'Active') AS active_listings,
  count(my_est_annual_revenue) AS with_estimate,
  CAST(sum(my_est_annual_revenue) AS DECIMAL(38,2)) AS total_est_revenue,
  CAST(sum(price_per_night) AS DOUBLE) / count(price_per_night) AS avg_price_per_night
FROM {_REPORT} GROUP BY neighbourhood
"""

HEAT_MAP_CELLS_SQL = f"""
SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_lat,
  CAST(floor(longitude * 100) AS BIGINT) AS cell_lon, count(*) AS listings,
  count(*) FILTER (WHERE license_status = 'Active') AS active_listings,
  CAST(sum(my_est_annual_revenue) AS DECIMAL(38,2)) AS total_est_revenue
FROM {_REPORT} WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""

HOST_PORTFOLIO_SQL = f"""
SELECT host_id, count(*) AS listings,
  count(*) FILTER (WHERE room_type = 'Entire home/apt') AS entire_homes,
  count(*) FILTER (WHERE license_status = 'Active') AS active_licences,
  count(DISTINCT neighbourhood) AS neighbourhoods,
  CAST(sum(my_est_annual_revenue) AS DECIMAL(38,2)) AS total_est_revenue
FROM {_REPORT} GROUP BY host_id
"""

TOP_UNLICENSED_EARNERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY my_est_annual_revenue DESC, listing_id ASC) AS INTEGER) AS rank,
  listing_id, host_id, neighbourhood, str_license, my_est_annual_revenue
FROM {_REPORT} WHERE license_status = 'Inactive' AND my_est_annual_revenue IS NOT NULL
ORDER BY my_est_annual_revenue DESC, listing_id ASC LIMIT 100
"""

MEDIAN_PRICE_SQL = f"""
WITH r AS (SELECT neighbourhood, price_per_night,
  row_number() OVER (PARTITION BY neighbourhood ORDER BY price_per_night) AS rn,
  count(*) OVER (PARTITION BY neighbourhood) AS n FROM {_LISTINGS})
SELECT neighbourhood, CAST(max(n) AS BIGINT) AS listings, min(price_per_night) AS min_price,
  min(price_per_night) FILTER (WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median_price,
  max(price_per_night) AS max_price
FROM r GROUP BY neighbourhood
"""

PRICE_HISTORY_SQL = f"""
WITH src AS ({sqltext.nulled_table('listings_raw', LISTINGS_BRONZE)}),
d AS (SELECT id AS listing_id, CAST(last_scraped AS DATE) AS scraped_date,
        max({sqltext.price_sql('price')}) AS price_per_night
      FROM src WHERE price IS NOT NULL AND last_scraped IS NOT NULL GROUP BY 1, 2)
SELECT listing_id, scraped_date, price_per_night,
  lag(price_per_night) OVER (PARTITION BY listing_id ORDER BY scraped_date) AS previous_price,
  CAST(price_per_night - lag(price_per_night) OVER (PARTITION BY listing_id ORDER BY scraped_date)
       AS DECIMAL(11,2)) AS price_change
FROM d
"""

MISSING_FROM_LATEST_SCRAPE_SQL = f"""
WITH src AS ({sqltext.nulled_table('listings_raw', LISTINGS_BRONZE)}),
d AS (SELECT id, CAST(last_scraped AS DATE) AS d FROM src WHERE last_scraped IS NOT NULL),
p AS (SELECT id AS listing_id, max(d) AS last_seen, count(DISTINCT d) AS scrape_days FROM d GROUP BY id)
SELECT * FROM p WHERE last_seen < (SELECT max(d) FROM d) - INTERVAL 7 DAY
"""

REVENUE_GAP_SQL = f"""
SELECT listing_id,
  CAST((365 - availability_365) * price_per_night AS DECIMAL(31,2)) AS my_est_annual_revenue,
  estimated_revenue_l365d,
  CAST((365 - availability_365) * price_per_night - estimated_revenue_l365d AS DECIMAL(32,2)) AS gap
FROM {_LISTINGS}
"""

REVIEW_VOLUME_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS reviews,
  count(DISTINCT listing_id) AS listings, count(DISTINCT reviewer_id) AS reviewers
FROM {_REVIEWS} WHERE review_date IS NOT NULL GROUP BY 1
"""

TOP_REVIEWERS_SQL = f"""
WITH p AS (SELECT reviewer_id, count(*) AS reviews, count(DISTINCT listing_id) AS listings,
  min(review_date) AS first_review, max(review_date) AS last_review
  FROM {_REVIEWS} WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, reviewer_id ASC) AS INTEGER) AS rank,
  reviewer_id, reviews, listings, first_review, last_review
FROM p ORDER BY reviews DESC, reviewer_id ASC LIMIT 20
"""

DUPLICATE_REVIEW_IDS_SQL = f"""
WITH src AS ({sqltext.nulled_table('reviews_raw', REVIEWS_BRONZE)})
SELECT id AS review_id, count(*) AS copies,
  count(DISTINCT (listing_id, id, "date", reviewer_id, reviewer_name, comments)) AS versions,
  min({sqltext.iso_date_sql('"date"')}) AS first_date, max({sqltext.iso_date_sql('"date"')}) AS last_date
FROM src WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

REVIEWS_OF_UNKNOWN_LISTINGS_SQL = f"""
SELECT r.listing_id, count(*) AS reviews, min(review_date) AS first_review,
  max(review_date) AS last_review
FROM {_REVIEWS} r WHERE NOT EXISTS (SELECT 1 FROM {_LISTINGS} l WHERE l.listing_id = r.listing_id)
GROUP BY r.listing_id
"""

REVIEW_COUNT_RECONCILIATION_SQL = f"""
WITH c AS (SELECT listing_id, count(*) AS n FROM {_REVIEWS} GROUP BY listing_id)
SELECT l.listing_id, l.number_of_reviews, CAST(coalesce(c.n, 0) AS BIGINT) AS silver_reviews,
  CAST(coalesce(c.n, 0) - l.number_of_reviews AS BIGINT) AS difference
FROM {_LISTINGS} l LEFT JOIN c ON l.listing_id = c.listing_id
"""

REVIEW_RECENCY_SQL = f"""
SELECT l.listing_id, l.scraped_date, max(r.review_date) AS last_review,
  CAST(count(r.review_date) FILTER (WHERE r.review_date > l.scraped_date - INTERVAL 365 DAY
        AND r.review_date <= l.scraped_date) AS BIGINT) AS reviews_last_365,
  CAST(l.scraped_date - max(r.review_date) AS INTEGER) AS days_since_last_review
FROM {_LISTINGS} l LEFT JOIN {_REVIEWS} r ON r.listing_id = l.listing_id
GROUP BY l.listing_id, l.scraped_date
"""

REGISTRATIONS_BY_WARD_SQL = f"""
WITH c AS (SELECT str_license, count(*) AS n FROM {_LISTINGS} WHERE str_license IS NOT NULL
           GROUP BY str_license)
SELECT g.ward_number, g.ward_name, count(g.registration_number) AS registrations,
  count(*) FILTER (WHERE c.n > 0) AS claimed, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS listings
FROM {_REGISTRY} g LEFT JOIN c ON c.str_license = g.registration_number
GROUP BY g.ward_number, g.ward_name
"""

REGISTRATIONS_WITHOUT_LISTING_SQL = f"""
SELECT _id, registration_number, ward_number, ward_name FROM {_REGISTRY} g
WHERE registration_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {_LISTINGS} l WHERE l.str_license = g.registration_number)
"""

SHARED_LICENCE_NUMBERS_SQL = f"""
WITH s AS (SELECT str_license, count(*) AS listings, count(DISTINCT host_id) AS hosts
  FROM {_LISTINGS} WHERE str_license IS NOT NULL AND str_license <> ''
  GROUP BY str_license HAVING count(*) >= 2)
SELECT s.str_license, s.listings, s.hosts,
  CASE WHEN g.registration_number IS NOT NULL THEN 'Active' ELSE 'Inactive' END AS license_status
FROM s LEFT JOIN {_REGISTRY} g ON g.registration_number = s.str_license
"""

LICENCE_REUSE_BY_HOST_SQL = f"""
WITH l AS (SELECT * FROM {_LISTINGS} WHERE str_license LIKE 'STR-%' AND host_id IS NOT NULL),
p AS (SELECT str_license, host_id, count(*) AS n FROM l GROUP BY 1, 2),
s AS (SELECT str_license FROM p GROUP BY 1 HAVING count(*) >= 2),
g AS (SELECT DISTINCT registration_number FROM {_REGISTRY} WHERE registration_number IS NOT NULL)
SELECT p.host_id, CAST(sum(p.n) AS BIGINT) AS shared_listings, count(*) AS shared_numbers,
  count(g.registration_number) AS registered_numbers
FROM p JOIN s ON p.str_license = s.str_license
LEFT JOIN g ON g.registration_number = p.str_license
GROUP BY p.host_id
"""

PREVIEW_REVIEWS_SQL = """
SELECT * FROM reviews_raw
ORDER BY id ASC NULLS LAST, listing_id ASC NULLS LAST, "date" ASC NULLS LAST,
  reviewer_id ASC NULLS LAST, reviewer_name ASC NULLS LAST, comments ASC NULLS LAST
LIMIT 10
"""
