"""What listings cost at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.plans.reports import PRICE_HISTORY_SQL
from staylens.plans.silver import CLEAN_REVIEWS_SQL


def price_at_review(reviews: DataFrame, prices: DataFrame) -> DataFrame:
    """Each clean review with its listing's latest price on or before the review's date.

    ``prices`` has one ``price_per_night`` per ``listing_id`` and ``scraped_date``. The last price is
    carried forward over the days on which a listing was priced or reviewed, so a listing with very
    many reviews is still a short history, and reviews then join on the exact day.
    """
    priced = prices.where("scraped_date IS NOT NULL").select(
        "listing_id", F.col("scraped_date").alias("day"),
        F.struct(F.col("scraped_date").alias("priced_on"), "price_per_night").alias("price"))
    reviewed = reviews.select("listing_id", F.col("review_date").alias("day")).dropna().distinct()
    days = priced.unionByName(reviewed, allowMissingColumns=True).groupBy("listing_id", "day").agg(
        F.max("price").alias("price"))
    so_far = Window.partitionBy("listing_id").orderBy("day")
    known = days.select(F.col("listing_id").alias("__listing"), "day",
                        F.last("price", ignorenulls=True).over(so_far).alias("price"))
    on_day = (F.col("listing_id") == F.col("__listing")) & (F.col("review_date") == F.col("day"))
    return reviews.join(known, on_day, "left").select(
        "review_id", "listing_id", "review_date", "price.priced_on", "price.price_per_night")


PRICE_AT_REVIEW_SQL = f"""
SELECT r.review_id, r.listing_id, r.review_date, p.scraped_date AS priced_on, p.price_per_night
FROM ({CLEAN_REVIEWS_SQL}) r ASOF LEFT JOIN ({PRICE_HISTORY_SQL}) p
  ON r.listing_id = p.listing_id AND r.review_date >= p.scraped_date
"""
