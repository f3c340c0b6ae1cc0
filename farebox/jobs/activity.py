"""Jobs over the trip facts that look at single moments, hours and pairs of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs.inputs import DATABASE, raw_fhv, raw_yellow, raw_zones, store_table
from farebox.jobs.models import fhv_facts_plan, trip_facts_plan
from farebox.operators import add_constants
from farebox.plans import activity, facts, staging, summaries, tracing, zones
from farebox.session import ensure_database


def trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Taxi trips under way per pickup location and minute."""
    return activity.trips_under_way(trip_facts_plan(spark, root))


def yellow_before_green(spark: SparkSession, root: str) -> DataFrame:
    """The latest earlier yellow pickup at the location of each green trip."""
    return activity.yellow_before_green(trip_facts_plan(spark, root))


def unusual_pickup_hours(spark: SparkSession, root: str, year: int = 2019, threshold: float = 8) -> DataFrame:
    """Hours with pickups per location, marking those far above what their weekday and hour usually bring."""
    return activity.unusual_pickup_hours(trip_facts_plan(spark, root), year, threshold)


def base_activity_sessions(spark: SparkSession, root: str, gap_minutes: int = 60) -> DataFrame:
    """Busy periods of each for-hire base."""
    return activity.base_activity_sessions(staging.stage_fhv(raw_fhv(spark, root)), gap_minutes)


def yellow_trip_trace(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Every raw yellow trip beside the fact row that stands for its vendor and pickup time.

    Both sides are stored in buckets of these keys, by default as many as a shuffle
    has partitions, and joined without another shuffle.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    raw_name, fact_name = (f"{ensure_database(spark, DATABASE)}.{n}" for n in ("yellow_trips_by_key", "yellow_facts_by_key"))
    raw = raw_yellow(spark, root)
    staged = add_constants(staging.stage_yellow(raw), {"service_type": ("Yellow", "string")})
    yellow_facts = facts.attach_zones(staged, zones.zone_dimension(raw_zones(spark, root)))
    tracing.store_trace_tables(raw, yellow_facts, raw_name, fact_name, buckets)
    return tracing.trace_trips(spark.table(raw_name), spark.table(fact_name))


def fhv_zone_summaries(spark: SparkSession, root: str, name: str = "fhv_daily_summaries") -> DataFrame:
    """Estimated active bases and trip times per pickup location and day, month and year.

    Daily summaries are stored first; every period is answered from them alone.
    """
    return summaries.period_summaries(store_table(summaries.daily_summaries(fhv_facts_plan(spark, root)), name))
