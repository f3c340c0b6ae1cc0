"""Counts, distincts, cleaning and payment labels over the raw trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import operators as ops
from farebox.functions import duration_hours, register_payment_label_function
from farebox.jobs.checks import assert_clean
from farebox.jobs.inputs import raw_fhv, raw_green, raw_yellow
from farebox.plans import cleaning, profiling
from farebox.quality import missing_columns, not_strictly_positive


def count_trips(spark: SparkSession, root: str) -> DataFrame:
    """Number of green trip records as loaded."""
    return ops.count_rows(raw_green(spark, root))


def zero_fare_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of green trip records with a fare of exactly zero."""
    return ops.count_where(raw_green(spark, root), F.col("fare_amount") == F.lit(0.0))


def count_distinct_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct non-NULL green pickup location ids."""
    return ops.distinct_count(raw_green(spark, root), "PULocationID")


def approx_distinct_pickup_locations(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct green pickup location ids, in one pass."""
    return ops.approx_distinct_count(raw_green(spark, root), "PULocationID", rsd)


def pickup_locations_in_date_range(
    spark: SparkSession, root: str, first: str = "2019-06-01", last: str = "2019-06-30"
) -> DataFrame:
    """Distinct green pickup locations with a pickup date in [first, last]."""
    kept = raw_green(spark, root).where(ops.on_dates_between("lpep_pickup_datetime", first, last))
    return ops.distinct_values(kept, ["PULocationID"])


def clean_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned green trips (positive passengers and distance, renamed ids, pickup date).

    The result is asserted before it is returned: it must carry ``vendor_id``
    and only strictly positive counts and distances; the vendor ids are logged.
    """
    cleaned = cleaning.clean_green(raw_green(spark, root))
    assert_clean(cleaned)
    return cleaned


def distinct_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Vendor ids present among cleaned green trips."""
    return ops.distinct_values(cleaning.clean_green(raw_green(spark, root)), ["vendor_id"])


def check_positive_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Whether cleaned green trips carry ``vendor_id``, and how many rows break positivity."""
    cleaned = cleaning.clean_green(raw_green(spark, root))
    has_vendor = not missing_columns(cleaned, ["vendor_id"])
    bad = not_strictly_positive(cleaned, ["passenger_count", "trip_distance"])
    return bad.agg(F.count(F.lit(1)).alias("bad_rows")).select(
        F.lit(has_vendor).alias("has_vendor_id"), "bad_rows"
    )


def trips_on_day(spark: SparkSession, root: str, day: str = "2019-10-15") -> DataFrame:
    """For-hire trips picked up on one calendar day (a half-open range, pushed to the scan)."""
    return ops.count_where(raw_fhv(spark, root).where(ops.on_day("pickup_datetime", day)), F.lit(True), "num_taxi_trips")


def longest_trip(spark: SparkSession, root: str) -> DataFrame:
    """The longest for-hire trip, in hours."""
    return raw_fhv(spark, root).agg(F.max(duration_hours("pickup_datetime", "dropOff_datetime")).alias("longest_trip"))


def payment_type_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each raw payment code over green and yellow trips, its label and trip count.

    The label is registered as the SQL function ``payment_type_description`` and
    the plan calls it by name; Spark inlines SQL functions, so it stays in codegen.
    """
    fn = register_payment_label_function(spark)
    codes = raw_green(spark, root).select("payment_type").unionByName(raw_yellow(spark, root).select("payment_type"))
    counted = codes.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))
    label = F.call_function(fn, F.col("payment_type"))
    return counted.select("payment_type", label.alias("payment_type_description"), "trips")


def zone_skew_report(spark: SparkSession, root: str, hot_share: float = 0.05) -> DataFrame:
    """Trips per service and pickup location with their share of the service; flags hot locations."""
    return profiling.pickup_zone_share(
        {
            "green": (raw_green(spark, root), "PULocationID"),
            "yellow": (raw_yellow(spark, root), "PULocationID"),
            "fhv": (raw_fhv(spark, root), "PUlocationID"),
        },
        hot_share,
    )


def trip_timestamp_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per service and pickup month: trips with missing, early, zero-length or day-long dropoffs."""
    return profiling.timestamp_anomalies(
        {
            "green": (raw_green(spark, root), "lpep_pickup_datetime", "lpep_dropoff_datetime"),
            "yellow": (raw_yellow(spark, root), "tpep_pickup_datetime", "tpep_dropoff_datetime"),
            "fhv": (raw_fhv(spark, root), "pickup_datetime", "dropOff_datetime"),
        }
    )
