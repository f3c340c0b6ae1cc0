"""Where raw trips go on their way to the fact tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import month_start
from farebox.operators import bounded_broadcast
from farebox.plans.zones import known_zones

_COUNTS = ["raw_rows", "no_vendor", "staged_rows", "fact_rows"]


def _service_counts(
    service: str, raw: DataFrame, pickup: str, vendor: str | None, staged: DataFrame, known: DataFrame
) -> DataFrame:
    """Rows per pickup month: raw, without a vendor, staged, and staged with two known zones."""
    without_vendor = F.col(vendor).isNull() if vendor else F.lit(False)
    before = raw.groupBy(month_start(pickup).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(without_vendor).alias("no_vendor")
    )
    flagged = staged
    for role in ("pickup", "dropoff"):
        zones = known.select(F.col("locationid").alias(f"{role}_known"))
        flagged = flagged.join(zones, F.col(f"{role}_locationid") == F.col(f"{role}_known"), "left")
    after = flagged.groupBy(month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.col("pickup_known").isNotNull() & F.col("dropoff_known").isNotNull()).alias("fact_rows"),
    )
    return before.unionByName(after, allowMissingColumns=True).withColumn("service_type", F.lit(service))


def trip_load_funnel(
    raw: dict[str, DataFrame], staged: dict[str, DataFrame], zone_dimension: DataFrame
) -> DataFrame:
    """Raw rows per service and pickup month, and how many of them each step drops.

    ``raw`` and ``staged`` hold the trips of 'Green', 'Yellow' and 'FHV'. Staging
    keeps one taxi trip per vendor and pickup time, so what it drops beyond rows
    without a vendor are repeats of the same month; for-hire staging drops only
    pickups outside its year.
    """
    known = bounded_broadcast(known_zones(zone_dimension).select("locationid"))
    columns = {
        "Green": ("lpep_pickup_datetime", "VendorID"),
        "Yellow": ("tpep_pickup_datetime", "VendorID"),
        "FHV": ("pickup_datetime", None),
    }
    parts = [_service_counts(s, raw[s], pickup, vendor, staged[s], known) for s, (pickup, vendor) in columns.items()]
    totals = (
        reduce(DataFrame.unionByName, parts)
        .groupBy("service_type", "pickup_month")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _COUNTS])
    )
    dropped = F.col("raw_rows") - F.col("no_vendor") - F.col("staged_rows")
    for_hire = F.col("service_type") == "FHV"
    return totals.select(
        "service_type",
        "pickup_month",
        "raw_rows",
        "no_vendor",
        F.when(for_hire, 0).otherwise(dropped).cast("bigint").alias("repeated"),
        F.when(for_hire, dropped).otherwise(0).cast("bigint").alias("outside_year"),
        (F.col("staged_rows") - F.col("fact_rows")).alias("unknown_zone"),
        "fact_rows",
    )
