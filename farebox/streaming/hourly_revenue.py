"""Hourly revenue per pickup location, maintained as trips arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.functions import hour_start, whole_units
from farebox.operators import strictly_after
from farebox.plans.revenue import CENTS, DEFAULT_AFTER


def hourly_revenue_state(stream: DataFrame, pickup: str, after: str = DEFAULT_AFTER) -> DataFrame:
    """Streaming aggregation of exact cents and trip counts per (location, hour).

    No watermark: a late trip for an old hour still updates that hour, so the
    state holds one small row per location and hour seen.
    """
    return (
        stream.where(strictly_after(pickup, after))
        .groupBy(F.col("PULocationID").alias("zone"), hour_start(pickup).alias("pickup_datetime"))
        .agg(
            F.sum(F.col("total_amount").try_cast(CENTS)).alias("cents"),
            F.count(F.lit(1)).alias("number_of_records"),
        )
    )


def run_hourly_revenue_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    output_dir: str,
    pickup: str = "tpep_pickup_datetime",
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Consume the trip files that have arrived under ``source_dir`` and refresh the result table.

    Running totals live in the checkpoint's state store. Each micro-batch
    rewrites the complete result at ``output_dir``, so replaying a batch after
    a failure gives the same table: no row is lost or counted twice. Returns
    the result table read back.

    The state holds one small row per zone-hour, so it is split into
    ``state_partitions`` pieces (default: the cluster's default parallelism)
    rather than the session's shuffle partition count; Spark records the
    number in the checkpoint on the first run and keeps it on restarts.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state = hourly_revenue_state(reader.parquet(source_dir), pickup)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "zone", "pickup_datetime", whole_units("cents").alias("revenue"), "number_of_records"
        ).write.mode("overwrite").parquet(output_dir)

    partitions = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        query = (
            state.writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    return spark.read.parquet(output_dir)
