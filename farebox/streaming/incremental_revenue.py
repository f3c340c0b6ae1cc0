"""Keep the monthly revenue mart current as trip files arrive, refreshing only the months they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from farebox.operators import add_constants
from farebox.plans import facts, marts, staging
from farebox.schemas import GREEN_TRIPS
from farebox.session import quoted
from farebox.sinks.tables import load_partitions
from farebox.sources.tables import read_if_present
from farebox.streaming.incremental_ingest import BATCH_COLUMN, run_incremental_ingest

# Partition column of the stored trips and the mart: 201901 for January 2019, 0 without a pickup time.
PERIOD_COLUMN = "revenue_period"


def _period(time: str):
    return F.coalesce(F.year(time) * 100 + F.month(time), F.lit(0))


def run_incremental_revenue(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    trips_dir: str,
    rejected_dir: str,
    zone_dimension: DataFrame,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the green files that arrived since the last run and refresh their months of ``table``.

    Valid trips are kept raw under ``trips_dir``, by month, and lines that do not parse under
    ``rejected_dir``. A touched month is computed again from all its raw trips and no others, so
    repeats across files collapse by the staging rule, whatever came first. What
    was refreshed is recorded last: after a stop, the next run refreshes the same
    months again. Returns the mart.
    """
    run_incremental_ingest(
        spark,
        landing_dir,
        checkpoint_dir,
        trips_dir,
        GREEN_TRIPS,
        lambda rows: rows.withColumn(PERIOD_COLUMN, _period("lpep_pickup_datetime")),
        max_files_per_trigger,
        rejected_dir,
        [PERIOD_COLUMN],
    )
    refreshed_dir = f"{checkpoint_dir.rstrip('/')}/refreshed_batches"
    stored = StructType([*GREEN_TRIPS, StructField(PERIOD_COLUMN, IntegerType()), StructField(BATCH_COLUMN, IntegerType())])
    trips = read_if_present(spark, trips_dir, stored)
    if trips is None:
        trips = spark.createDataFrame([], stored)
    refreshed = read_if_present(spark, refreshed_dir)
    last = refreshed.agg(F.max(BATCH_COLUMN)).first()[0] if refreshed is not None else -1
    fresh = trips.where(F.col(BATCH_COLUMN) > last)
    # One row per batch and month comes back, however many trips there are.
    seen = fresh.select(BATCH_COLUMN, PERIOD_COLUMN).distinct().collect()
    touched = sorted({r[PERIOD_COLUMN] for r in seen})
    staged = staging.stage_green(trips.where(F.col(PERIOD_COLUMN).isin(touched)).select(*GREEN_TRIPS.fieldNames()))
    green = facts.attach_zones(add_constants(staged, {"service_type": ("Green", "string")}), zone_dimension)
    months = marts.monthly_zone_revenue(green).withColumn(PERIOD_COLUMN, _period("revenue_month")).checkpoint()
    mart = load_partitions(months, table, PERIOD_COLUMN)
    # A month whose last trips in known zones gave way to others has no rows left to replace the old ones.
    filled = {r[0] for r in months.select(PERIOD_COLUMN).distinct().collect()}
    for period in touched:
        if period not in filled:
            spark.sql(f"ALTER TABLE {quoted(table)} DROP IF EXISTS PARTITION ({PERIOD_COLUMN} = {int(period)})")
    if seen:
        newest = max(r[BATCH_COLUMN] for r in seen)
        spark.createDataFrame([(newest,)], f"{BATCH_COLUMN} long").write.mode("append").parquet(refreshed_dir)
    return mart.drop(PERIOD_COLUMN)
