"""Declared schemas of the raw trip feeds and the delivered CSV files."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Green trip files as delivered, in the column order the typed table uses.
GREEN_TRIPS = _schema(
    [
        ("VendorID", LongType()),
        ("lpep_pickup_datetime", TimestampNTZType()),
        ("lpep_dropoff_datetime", TimestampNTZType()),
        ("store_and_fwd_flag", StringType()),
        ("RatecodeID", LongType()),
        ("PULocationID", LongType()),
        ("DOLocationID", LongType()),
        ("passenger_count", LongType()),
        ("trip_distance", DoubleType()),
        ("fare_amount", DoubleType()),
        ("extra", DoubleType()),
        ("mta_tax", DoubleType()),
        ("tip_amount", DoubleType()),
        ("tolls_amount", DoubleType()),
        ("ehail_fee", DoubleType()),
        ("improvement_surcharge", DoubleType()),
        ("total_amount", DoubleType()),
        ("payment_type", LongType()),
        ("trip_type", LongType()),
        ("congestion_surcharge", DoubleType()),
    ]
)

# Yellow trip files as delivered.
YELLOW_TRIPS = _schema(
    [
        ("VendorID", LongType()),
        ("tpep_pickup_datetime", TimestampNTZType()),
        ("tpep_dropoff_datetime", TimestampNTZType()),
        ("passenger_count", LongType()),
        ("trip_distance", DoubleType()),
        ("RatecodeID", LongType()),
        ("store_and_fwd_flag", StringType()),
        ("PULocationID", LongType()),
        ("DOLocationID", LongType()),
        ("payment_type", LongType()),
        ("fare_amount", DoubleType()),
        ("extra", DoubleType()),
        ("mta_tax", DoubleType()),
        ("tip_amount", DoubleType()),
        ("tolls_amount", DoubleType()),
        ("improvement_surcharge", DoubleType()),
        ("total_amount", DoubleType()),
        ("congestion_surcharge", DoubleType()),
    ]
)

# For-hire trip files; base numbers are licence text such as 'B00001', not integers.
FHV_TRIPS = _schema(
    [
        ("dispatching_base_num", StringType()),
        ("pickup_datetime", TimestampNTZType()),
        ("dropOff_datetime", TimestampNTZType()),
        ("PUlocationID", IntegerType()),
        ("DOlocationID", IntegerType()),
        ("SR_Flag", StringType()),
        ("Affiliated_base_number", StringType()),
    ]
)

FHV_TRIPS_TEXT = StructType([StructField(f.name, StringType(), True) for f in FHV_TRIPS.fields])

# Renames applied when green trips are cleaned; no naming rule gives these.
GREEN_CLEAN_RENAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
}
