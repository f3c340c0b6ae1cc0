"""Clean only newly delivered files and append them to the cleaned output."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from farebox.sources import delivered
from farebox.sources.tables import read_if_present

# Delivered line files: one row per text line of a delivered CSV file.
LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("arrived_at", TimestampNTZType()),
    ]
)

BATCH_COLUMN = "ingest_batch"


def _earlier(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """What batches before ``batch_id`` wrote to ``folder``; a replayed batch does not see itself."""
    found = read_if_present(spark, folder)
    return None if found is None else found.where(F.col(BATCH_COLUMN) < batch_id)


def run_incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
    rejected_dir: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Parse and ``transform`` the deliveries that arrived since the last run; append the result.

    The stream's checkpoint records which landing files were read. A ledger kept
    beside it names the delivery taken of every file, with its header, so later
    deliveries of the file add nothing while further lines of the same delivery,
    in other landing files or later runs, still do. Lines that come before their
    header wait for it. Output, ledger and waiting lines are written per
    micro-batch under the batch's id, so a batch replayed after a crash overwrites
    its own partial output. Values that do not parse become NULL; with
    ``rejected_dir`` their lines go there instead, with a reason. The output is
    stored by the transformed columns in ``partition_by``. Returns it read back.
    """
    ledger_dir = f"{checkpoint_dir.rstrip('/')}/processed_files"
    waiting_dir = f"{checkpoint_dir.rstrip('/')}/waiting_lines"
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        key = ["file_name", "arrived_at"]
        batch.persist()
        taken, waiting = _earlier(spark, ledger_dir, batch_id), _earlier(spark, waiting_dir, batch_id)
        lines, headers = batch.select(*LINE_SCHEMA.fieldNames()), delivered.header_lines(batch)
        arrivals = lines.select(*key)
        if taken is not None:
            headers = headers.union(taken.where("header IS NOT NULL").select(*key, "header"))
            # What the ledger took comes first, whatever arrives later.
            known = taken.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
            arrivals = arrivals.join(known, "file_name", "left_anti").unionByName(known)
        if waiting is not None:
            last = waiting.agg(F.max(BATCH_COLUMN)).first()[0]
            if last is not None:
                lines = lines.unionByName(waiting.where(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN))
        chosen = arrivals.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
        accepted = lines.join(chosen, key, "left_semi")
        headers = headers.join(chosen, key, "left_semi").groupBy(*key).agg(F.first("header").alias("header"))
        parsed = delivered.parse_delivered_lines(accepted, schema, headers)
        part = f"{BATCH_COLUMN}={batch_id}"
        if rejected_dir:
            delivered.quarantined(parsed).write.mode("overwrite").parquet(f"{rejected_dir}/{part}")
        keep = delivered.valid_rows if rejected_dir else delivered.typed_rows
        transform(keep(parsed, schema)).write.mode("overwrite").partitionBy(*partition_by).parquet(f"{output_dir}/{part}")
        # The marker row keeps a batch without waiting lines from looking like one that never ran.
        unheaded = accepted.join(headers, key, "left_anti").select(*LINE_SCHEMA.fieldNames())
        marker = spark.createDataFrame([(None, None, None, None)], LINE_SCHEMA)
        unheaded.unionByName(marker).write.mode("overwrite").parquet(f"{waiting_dir}/{part}")
        ledger = accepted.select(*key).distinct().join(headers, key, "left").where("file_name IS NOT NULL")
        ledger.write.mode("overwrite").parquet(f"{ledger_dir}/{part}")
        batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # Read by its known schema, since a partitioned output without rows has no files.
    output_schema = transform(spark.createDataFrame([], schema)).schema
    return spark.read.schema(output_schema).parquet(output_dir).select(*output_schema.names)
