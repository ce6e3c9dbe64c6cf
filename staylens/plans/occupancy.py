"""Occupancy from a nightly availability calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.values import month_start


def calendar_occupancy_by_month(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Booked nights, occupancy and revenue per neighbourhood and calendar month.

    ``calendar`` has one row per listing and night: ``listing_id``, ``night`` (date),
    ``available`` (boolean) and ``price`` (decimal). Nights are summed per listing and month
    before the shuffle and before the join, so the join sees a few rows per listing. Nights of
    unknown listings count under a NULL neighbourhood; a booked night without a price earns 0.
    """
    booked = ~F.col("available")
    monthly = calendar.groupBy("listing_id", month_start(F.col("night")).alias("month")).agg(
        F.count(F.lit(1)).alias("nights"), F.count_if(booked).alias("booked"),
        F.sum(F.when(booked, F.col("price"))).alias("revenue"))
    placed = monthly.join(listings.select("listing_id", "neighbourhood"), "listing_id", "left")
    return placed.groupBy("neighbourhood", "month").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("nights").alias("nights"),
        F.sum("booked").alias("booked_nights"),
        (F.sum("booked") / F.sum("nights")).alias("occupancy"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("booked_revenue"))
