"""Daily summaries of for-hire trips that add up to any longer period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.plans.demand import minutes_between

# Sketch sizes: distinct counts within about 2 %, ranks of trip times within about 1 %.
DISTINCT_BITS, TIMES_KEPT = 14, 400


def daily_summaries(fhv_facts: DataFrame) -> DataFrame:
    """One row per pickup location and day: trips, and sketches of the bases and trip times.

    Trips whose dropoff is missing or not after the pickup have no time.
    """
    minutes = F.when(F.col("dropoff_datetime") > F.col("pickup_datetime"), minutes_between("pickup_datetime", "dropoff_datetime"))
    return fhv_facts.groupBy("pickup_locationid", F.to_date("pickup_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(minutes).alias("timed"),
        F.hll_sketch_agg("dispatching_base_num", DISTINCT_BITS).alias("bases"),
        F.kll_sketch_agg_double(minutes, TIMES_KEPT).alias("times"),
    )


def period_summaries(days: DataFrame) -> DataFrame:
    """Days, months and years from daily summaries: trips, estimated active bases, median and 90th percentile of minutes."""
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("month", "year")]
    starts.append(F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start")))
    merged = (
        days.select("*", F.inline(F.array(*starts)))
        .groupBy("pickup_locationid", "period", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("timed").alias("timed"),
            F.hll_union_agg("bases").alias("bases"),
            F.kll_merge_agg_double("times").alias("times"),
        )
    )
    quantiles = [
        F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_double("times", F.lit(share))).alias(name)
        for name, share in (("median_minutes", 0.5), ("p90_minutes", 0.9))
    ]
    bases = F.hll_sketch_estimate("bases").cast("long").alias("active_bases")
    return merged.select("pickup_locationid", "period", "period_start", "trips", bases, *quantiles)
