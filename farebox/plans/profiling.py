"""Profiles of the raw feeds: where trips concentrate and how clean their timestamps are."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import month_start


def pickup_zone_share(feeds: Mapping[str, tuple[DataFrame, str]], hot_share: float = 0.05) -> DataFrame:
    """Trips per service and pickup location, their share of the service, and a hot flag.

    ``feeds`` maps a service name to (trips, pickup location column). Counting
    is a partial aggregation; the share window then runs over the small
    per-location counts only. Hot locations are where joins and groupings on
    the pickup zone need salting or adaptive skew handling.
    """
    stacked = None
    for service, (df, column) in feeds.items():
        part = df.select(F.lit(service).alias("service"), F.col(column).cast("bigint").alias("pickup_locationid"))
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy("service", "pickup_locationid").agg(F.count(F.lit(1)).alias("trips"))
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("service"))
    return counts.withColumn("share", share.cast("double")).withColumn("hot", F.col("share") >= F.lit(hot_share))


def timestamp_anomalies(feeds: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Per service and pickup month: trips, and those with a missing, early, equal or day-long dropoff.

    ``feeds`` maps a service name to (trips, pickup column, dropoff column).
    """
    stacked = None
    for service, (df, pickup, dropoff) in feeds.items():
        part = df.select(
            F.lit(service).alias("service"),
            F.col(pickup).alias("pickup_datetime"),
            F.col(dropoff).alias("dropoff_datetime"),
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return stacked.groupBy("service", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(d.isNull()).alias("missing_dropoff"),
        F.count_if(d < p).alias("dropoff_before_pickup"),
        F.count_if(d == p).alias("zero_duration"),
        F.count_if(d > p + F.make_dt_interval(F.lit(1))).alias("over_one_day"),
    )
