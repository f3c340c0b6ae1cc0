"""Marts over the fact tables: monthly revenue, reconciliation and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import month_start

# Money columns of the trip fact and the mart column each one sums into.
MONTHLY_REVENUE_SUMS = {
    "fare_amount": "revenue_monthly_fare",
    "extra": "revenue_monthly_extra",
    "mta_tax": "revenue_monthly_mta_tax",
    "tip_amount": "revenue_monthly_tip_amount",
    "tolls_amount": "revenue_monthly_tolls_amount",
    "ehail_fee": "revenue_monthly_ehail_fee",
    "improvement_surcharge": "revenue_monthly_improvement_surcharge",
    "total_amount": "revenue_monthly_total_amount",
}


def _exact_mean(c: str) -> F.Column:
    # Sum exactly, then divide in double: the result does not depend on row order.
    return F.sum(F.col(c)).cast("double") / F.count(F.col(c))


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, calendar month and service.

    Zone ids sharing a name form one group. Spark aggregates partially before
    the shuffle, so only one row per group and input partition is exchanged.
    """
    aggs = [F.sum(src).alias(dst) for src, dst in MONTHLY_REVENUE_SUMS.items()]
    aggs += [
        F.count("tripid").alias("total_monthly_trips"),
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        _exact_mean("trip_distance").alias("avg_monthly_trip_distance"),
    ]
    return facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(*aggs)


def fact_mart_reconciliation(facts: DataFrame, mart: DataFrame) -> DataFrame:
    """Trip counts and total amounts per service and month, from the fact and from the mart.

    Both sides are aggregated to (service, month) and then stacked, so a month
    missing on one side, or a NULL month, is one row and no join is needed.
    """
    key = ["service_type", "revenue_month"]
    f = facts.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month")).agg(
        F.count("tripid").alias("fact_trips"),
        F.sum("total_amount").cast("decimal(38,9)").alias("fact_total"),
    )
    m = mart.groupBy(*key).agg(
        F.sum("total_monthly_trips").cast("bigint").alias("mart_trips"),
        F.sum("revenue_monthly_total_amount").cast("decimal(38,9)").alias("mart_total"),
    )
    values = ["fact_trips", "mart_trips", "fact_total", "mart_total"]
    joined = f.unionByName(m, allowMissingColumns=True).groupBy(*key).agg(*[F.max(v).alias(v) for v in values])
    matches = F.coalesce(
        (F.col("fact_trips") == F.col("mart_trips"))
        & (
            (F.col("fact_total") == F.col("mart_total"))
            | (F.col("fact_total").isNull() & F.col("mart_total").isNull())
        ),
        F.lit(False),
    )
    return joined.select(
        "service_type",
        "revenue_month",
        "fact_trips",
        "mart_trips",
        "fact_total",
        "mart_total",
        matches.alias("matches"),
    )


def monthly_trips_by_service(trip_facts: DataFrame, fhv_facts: DataFrame) -> DataFrame:
    """Trips per service and pickup month over the taxi and for-hire facts."""
    stacked = trip_facts.select("service_type", "pickup_datetime").unionByName(
        fhv_facts.select(F.lit("FHV").alias("service_type"), "pickup_datetime")
    )
    return stacked.groupBy("service_type", month_start("pickup_datetime").alias("trip_month")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def monthly_revenue_by_borough(facts: DataFrame) -> DataFrame:
    """Fares, totals and trips per pickup borough, calendar month and service.

    A coarser mart than the zone one for borough-level reporting; sums are
    exact decimals, so rolling the zone mart up gives the same figures.
    """
    return facts.groupBy(
        F.col("pickup_borough").alias("revenue_borough"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        F.sum("fare_amount").alias("revenue_monthly_fare"),
        F.sum("total_amount").alias("revenue_monthly_total_amount"),
        F.count("tripid").alias("total_monthly_trips"),
    )


def fhv_monthly_zone_trips(fhv_facts: DataFrame) -> DataFrame:
    """For-hire trips per pickup zone name and calendar month (the for-hire side of the monthly mart)."""
    return fhv_facts.groupBy(
        F.col("pickup_zone").alias("pickup_zone"), month_start("pickup_datetime").alias("trip_month")
    ).agg(F.count(F.lit(1)).alias("trips"))


def tip_share_by_payment(facts: DataFrame) -> DataFrame:
    """Tips as a share of fares per service, month and payment label, with trip counts.

    The share is a ratio of exact sums, NULL when the fares sum to zero or
    are all missing.
    """
    return facts.groupBy(
        "service_type", month_start("pickup_datetime").alias("revenue_month"), "payment_type_description"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.try_divide(F.sum("tip_amount").cast("double"), F.sum("fare_amount").cast("double")).alias("tip_share"),
    )


def dropoff_zone_flows(facts: DataFrame) -> DataFrame:
    """Trips and revenue from each pickup borough to each dropoff borough per calendar month."""
    return facts.groupBy(
        "pickup_borough", "dropoff_borough", month_start("pickup_datetime").alias("revenue_month")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("decimal(38,9)").alias("revenue"))
