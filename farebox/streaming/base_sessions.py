"""Busy periods of for-hire bases, kept current as trips arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.plans import activity, staging
from farebox.sources.tables import read_if_present
from farebox.streaming.incremental_ingest import BATCH_COLUMN


def run_base_sessions(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint_dir: str,
    sessions_dir: str,
    gap_minutes: int = 60,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Add the for-hire trips that arrived under ``source_dir`` since the last run; returns all sessions.

    Sessions of new trips are joined with those found so far, so a late trip extends a
    session or joins two into one, however old it is. Each micro-batch writes all
    sessions anew under its own number, from those of the batch before: one that runs
    again after a crash counts no trip twice.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        sessions = activity.base_activity_sessions(staging.stage_fhv(batch), gap_minutes)
        if batch_id:
            before = spark.read.parquet(f"{sessions_dir}/{BATCH_COLUMN}={batch_id - 1}")
            sessions = activity.joined_sessions(sessions.unionByName(before), ["dispatching_base_num"], gap_minutes)
        sessions.write.mode("overwrite").parquet(f"{sessions_dir}/{BATCH_COLUMN}={batch_id}")

    query = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    found = read_if_present(spark, sessions_dir)
    if found is None:
        return activity.base_activity_sessions(staging.stage_fhv(spark.createDataFrame([], schema)), gap_minutes)
    # The numbers are folder names, so this reads only the newest sessions.
    newest = found.agg(F.max(BATCH_COLUMN)).first()[0]
    return spark.read.parquet(f"{sessions_dir}/{BATCH_COLUMN}={newest}")
