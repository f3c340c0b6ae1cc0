"""Cleaning of raw green trips for the export pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import strictly_positive
from farebox.operators import rename_columns
from farebox.schemas import GREEN_CLEAN_RENAMES


def clean_green(raw: DataFrame) -> DataFrame:
    """Keep trips with passengers and distance, rename the id columns, add the pickup date.

    Rows whose passenger count or distance is NULL, NaN, zero or negative are
    dropped; repeated rows stay. ``lpep_pickup_date`` is added last.
    """
    kept = raw.where(strictly_positive("passenger_count") & strictly_positive("trip_distance"))
    renamed = rename_columns(kept, GREEN_CLEAN_RENAMES)
    return renamed.withColumn("lpep_pickup_date", F.to_date("lpep_pickup_datetime"))
