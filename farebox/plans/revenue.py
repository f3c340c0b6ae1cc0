"""Hourly revenue per pickup location, per service and side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import hour_start, whole_units
from farebox.operators import strictly_after

# Pickups must be strictly after this instant to count.
DEFAULT_AFTER = "2019-01-01 00:00:00"

# Each amount is taken to cents before summing, so the sum is exact.
CENTS = "decimal(20,2)"


def hourly_zone_revenue(trips: DataFrame, pickup: str, after: str = DEFAULT_AFTER) -> DataFrame:
    """Revenue in whole units and trip count per pickup location id and hour.

    Raw rows count as they are (no vendor filter). The pickup bound is a plain
    comparison, so it reaches the Parquet scan as a pushed filter.
    """
    kept = trips.where(strictly_after(pickup, after))
    return kept.groupBy(
        F.col("PULocationID").alias("zone"),
        hour_start(pickup).alias("pickup_datetime"),
    ).agg(
        whole_units(F.sum(F.col("total_amount").try_cast(CENTS))).alias("revenue"),
        F.count(F.lit(1)).alias("number_of_records"),
    )


def hourly_service_revenue(green_hourly: DataFrame, yellow_hourly: DataFrame) -> DataFrame:
    """Green and yellow hourly figures for the zone-hours both services have."""
    g = green_hourly.select(
        "zone",
        "pickup_datetime",
        F.col("revenue").alias("green_revenue"),
        F.col("number_of_records").alias("green_number_of_records"),
    )
    y = yellow_hourly.select(
        "zone",
        "pickup_datetime",
        F.col("revenue").alias("yellow_revenue"),
        F.col("number_of_records").alias("yellow_number_of_records"),
    )
    return g.join(y, ["zone", "pickup_datetime"], "inner")


def hourly_services_side_by_side(
    green: DataFrame, yellow: DataFrame, after: str = DEFAULT_AFTER
) -> DataFrame:
    """Green and yellow hourly figures for zone-hours both have, in one aggregation.

    Both feeds are stacked and grouped once by (zone, hour) with per-service
    sums and counts, so there is one shuffle instead of two aggregations and
    a join. Zone-hours missing either service, and the NULL zone, are left out.
    """

    def feed(df: DataFrame, pickup: str, service: str) -> DataFrame:
        return df.where(strictly_after(pickup, after)).select(
            F.col("PULocationID").alias("zone"),
            hour_start(pickup).alias("pickup_datetime"),
            F.lit(service).alias("service"),
            F.col("total_amount").try_cast(CENTS).alias("cents"),
        )

    stacked = feed(green, "lpep_pickup_datetime", "green").unionByName(feed(yellow, "tpep_pickup_datetime", "yellow"))
    is_green, is_yellow = F.col("service") == "green", F.col("service") == "yellow"
    grouped = stacked.where(F.col("zone").isNotNull()).groupBy("zone", "pickup_datetime").agg(
        F.sum(F.when(is_green, F.col("cents"))).alias("green_cents"),
        F.count_if(is_green).alias("green_number_of_records"),
        F.sum(F.when(is_yellow, F.col("cents"))).alias("yellow_cents"),
        F.count_if(is_yellow).alias("yellow_number_of_records"),
    )
    both = grouped.where((F.col("green_number_of_records") > 0) & (F.col("yellow_number_of_records") > 0))
    return both.select(
        "zone",
        "pickup_datetime",
        whole_units("green_cents").alias("green_revenue"),
        "green_number_of_records",
        whole_units("yellow_cents").alias("yellow_revenue"),
        "yellow_number_of_records",
    )
