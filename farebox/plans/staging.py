"""Staging models: raw trip feeds to typed, keyed, deduplicated trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import money, payment_label, surrogate_key
from farebox.operators import keep_first_per_key

# Staged taxi trips: column order of the staged green and yellow models.
STAGED_TRIP_COLUMNS = [
    "tripid",
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "payment_type_description",
]

_AMOUNTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
]


def stage_taxi_trips(
    raw: DataFrame,
    prefix: str,
    trip_type: int | None = None,
    ehail_fee: float | None = None,
) -> DataFrame:
    """Stage a raw metered-taxi feed whose timestamps carry ``prefix`` ('lpep' or 'tpep').

    Rows without a vendor are dropped, one row is kept per (vendor, pickup
    time) by a total order of the remaining raw columns, and the columns are
    keyed, typed and labelled. ``trip_type`` and ``ehail_fee`` replace columns
    that a feed does not carry.
    """
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    kept = keep_first_per_key(raw.where(F.col("VendorID").isNotNull()), ["VendorID", pickup])
    pickup_type = raw.schema[pickup].dataType
    cols = {
        "tripid": surrogate_key("VendorID", pickup, types=[None, pickup_type]),
        "vendorid": F.col("VendorID"),
        "ratecodeid": F.col("RatecodeID"),
        "pickup_locationid": F.col("PULocationID"),
        "dropoff_locationid": F.col("DOLocationID"),
        "pickup_datetime": F.col(pickup),
        "dropoff_datetime": F.col(dropoff),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "passenger_count": F.col("passenger_count"),
        "trip_distance": money("trip_distance"),
        "trip_type": F.col("trip_type") if trip_type is None else F.lit(trip_type).cast("bigint"),
    }
    for a in _AMOUNTS:
        if a == "ehail_fee" and ehail_fee is not None:
            cols[a] = F.lit(ehail_fee).cast("decimal(38,9)")
        else:
            cols[a] = money(a)
    cols["payment_type"] = F.coalesce(F.col("payment_type"), F.lit(0).cast("bigint"))
    cols["payment_type_description"] = payment_label("payment_type")
    return kept.select(*[cols[c].alias(c) for c in STAGED_TRIP_COLUMNS])


def stage_green(raw: DataFrame) -> DataFrame:
    """Staged green trips (21 columns)."""
    return stage_taxi_trips(raw, "lpep")


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Staged yellow trips: trip type 1 and e-hail fee 0 on every row."""
    return stage_taxi_trips(raw, "tpep", trip_type=1, ehail_fee=0.0)


def stage_fhv(raw: DataFrame, year: int = 2019) -> DataFrame:
    """Staged for-hire trips: renamed, widened, with the pickup year, pickups in ``year``.

    The year test is a half-open range on the timestamp so Parquet min/max
    statistics can skip row groups; no deduplication and no NULL filter.
    """
    lo = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    return raw.where((F.col("pickup_datetime") >= lo) & (F.col("pickup_datetime") < hi)).select(
        F.col("dispatching_base_num"),
        F.col("pickup_datetime"),
        F.year("pickup_datetime").cast("bigint").alias("pickup_year"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("PUlocationID").cast("bigint").alias("pickup_locationid"),
        F.col("DOlocationID").cast("bigint").alias("dropoff_locationid"),
        F.col("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


def cap_rows(staged: DataFrame, n: int, enabled: bool = True) -> DataFrame:
    """Test-run mode: the ``n`` rows with the smallest (vendorid, pickup_datetime).

    With ``enabled`` false the input passes through whole. The key is unique
    after staging, so the order is total and the cap is deterministic.
    """
    if not enabled:
        return staged
    return staged.orderBy("vendorid", "pickup_datetime").limit(n)
