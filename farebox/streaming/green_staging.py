"""Staged green trips kept current as raw trips arrive, whatever their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from farebox.operators import keep_first_per_key
from farebox.plans import staging
from farebox.sinks.tables import load_partitions
from farebox.streaming.incremental_ingest import BATCH_COLUMN

# Pickup months as numbers, 201901 for January 2019; 0 for trips without a pickup time.
MONTH_COLUMN = "pickup_period"


def pickup_month(time: str) -> Column:
    return F.coalesce(F.year(time) * 100 + F.month(time), F.lit(0))


def run_green_staging(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    kept_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stage the raw green trips that arrived under ``source_dir`` since the last run; returns ``table``.

    Each micro-batch keeps its best row per vendor and pickup time under ``kept_dir``,
    in its own folder and by pickup month. The months that it touches are then staged
    again from all rows kept for them, so a better row that comes late takes the place
    of the earlier one. A batch that runs again after a crash overwrites its own
    folder and gives the same table. A table that is gone is built again in full.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def refresh(months: list[int] | None) -> None:
        kept = spark.read.schema(StructType([*schema.fields, StructField(MONTH_COLUMN, IntegerType())])).parquet(kept_dir)
        if months is not None:
            kept = kept.where(F.col(MONTH_COLUMN).isin(months))
        staged = staging.stage_green(kept.select(*schema.fieldNames()))
        load_partitions(staged.withColumn(MONTH_COLUMN, pickup_month("pickup_datetime")), table, MONTH_COLUMN)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("VendorID").isNotNull())
        best = keep_first_per_key(rows, ["VendorID", "lpep_pickup_datetime"])
        path = f"{kept_dir}/{BATCH_COLUMN}={batch_id}"
        best.withColumn(MONTH_COLUMN, pickup_month("lpep_pickup_datetime")).write.mode("overwrite").partitionBy(MONTH_COLUMN).parquet(path)
        # One number a month comes back.
        written = spark.read.schema(f"{MONTH_COLUMN} int").parquet(path)
        months = [r[0] for r in written.select(MONTH_COLUMN).distinct().collect()]
        if not spark.catalog.tableExists(table):
            refresh(None)
        elif months:
            refresh(months)

    query = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not spark.catalog.tableExists(table):
        refresh(None)
    return spark.table(table).drop(MONTH_COLUMN)
