"""Fact tables: staged trips with pickup and dropoff zones attached."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.operators import add_constants, bounded_broadcast, join_dimension_as
from farebox.plans.staging import STAGED_TRIP_COLUMNS
from farebox.plans.zones import known_zones

TRIP_FACT_COLUMNS = [
    "tripid",
    "vendorid",
    "service_type",
    "ratecodeid",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
] + STAGED_TRIP_COLUMNS[STAGED_TRIP_COLUMNS.index("pickup_datetime"):]

FHV_FACT_COLUMNS = [
    "dispatching_base_num",
    "pickup_datetime",
    "pickup_year",
    "dropoff_datetime",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "sr_flag",
    "affiliated_base_number",
    "dropoff_borough",
    "dropoff_zone",
]


def attach_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff borough and zone; trips without two known zones drop.

    The dimension is filtered to known boroughs before the joins and broadcast
    after a row-count check, so the trip side is never shuffled for the join.
    """
    dim = bounded_broadcast(known_zones(zones).select("locationid", "borough", "zone"))
    out = join_dimension_as(trips, dim, "pickup_locationid", "locationid", "pickup", ["borough", "zone"])
    return join_dimension_as(out, dim, "dropoff_locationid", "locationid", "dropoff", ["borough", "zone"])


def trip_facts(green_staged: DataFrame, yellow_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Green and yellow staged trips stacked and tagged by service, with both zones."""
    stacked = add_constants(green_staged, {"service_type": ("Green", "string")}).unionByName(
        add_constants(yellow_staged, {"service_type": ("Yellow", "string")})
    )
    return attach_zones(stacked, zones).select(*TRIP_FACT_COLUMNS)


def fhv_facts(fhv_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips with both zones."""
    return attach_zones(fhv_staged, zones).select(*FHV_FACT_COLUMNS)
