"""When and for how long trips run: demand per zone and hour, travel times between zones."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURS_PER_WEEK = 7 * 24


def _weekdays_in(year: int) -> Column:
    """How often each weekday (1 Monday to 7 Sunday) occurs in ``year``, as an array."""
    first = dt.date(year, 1, 1)
    days = Counter((first + dt.timedelta(d)).isoweekday() for d in range((dt.date(year + 1, 1, 1) - first).days))
    return F.array(*[F.lit(days[d]) for d in range(1, 8)])


def zone_demand_profile(facts: DataFrame, year: int = 2019) -> DataFrame:
    """Mean pickups in ``year`` per pickup location, weekday and hour; quiet hours count as zero.

    Trips are counted per hour of the week first. Each location then has at most
    168 counts, which are spread over the whole week in place, without a join.
    """
    pickup = F.col("pickup_datetime")
    start, end = (F.lit(f"{y}-01-01 00:00:00").cast("timestamp_ntz") for y in (year, year + 1))
    counts = (
        facts.where((pickup >= start) & (pickup < end))
        .groupBy(F.col("pickup_locationid").alias("locationid"), (F.weekday(pickup) * 24 + F.hour(pickup)).alias("slot"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    weeks = counts.groupBy("locationid").agg(F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("week"))
    slots = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("slot")
    filled = weeks.select("locationid", "week", slots).select(
        "locationid",
        (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday"),
        (F.col("slot") % 24).cast("int").alias("hour"),
        F.coalesce(F.try_element_at("week", F.col("slot")), F.lit(0)).cast("bigint").alias("trips"),
    )
    return filled.withColumn("mean_trips", F.col("trips") / F.element_at(_weekdays_in(year), F.col("weekday")))


def minutes_between(start: str, end: str) -> Column:
    """Minutes from ``start`` to ``end`` on the wall clock, fractions kept."""
    gap = F.col(end) - F.col(start)
    days, hours, minutes, seconds = (F.extract(F.lit(part), gap) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return (days.cast("long") * 86400 + hours * 3600 + minutes * 60 + seconds).cast("double") / 60


def zone_travel_times(facts: DataFrame) -> DataFrame:
    """Median and 90th percentile of travel minutes from each pickup to each dropoff location.

    Trips without a dropoff after their pickup are left out. Percentiles are exact;
    each task first counts equal times, so a busy pair shuffles its distinct
    times rather than its trips.
    """
    timed = facts.where("dropoff_datetime > pickup_datetime").withColumn(
        "minutes", minutes_between("pickup_datetime", "dropoff_datetime")
    )
    return timed.groupBy("pickup_locationid", "dropoff_locationid").agg(
        F.min("pickup_zone").alias("pickup_zone"),
        F.min("dropoff_zone").alias("dropoff_zone"),
        F.count(F.lit(1)).alias("trips"),
        F.percentile("minutes", F.lit(0.5)).alias("median_minutes"),
        F.percentile("minutes", F.lit(0.9)).alias("p90_minutes"),
    )
