"""Land delivered files in storage exactly once."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators import bounded_broadcast
from farebox.sources.tables import read_if_present

log = logging.getLogger(__name__)

# Delivered file names: '<service>_tripdata_<yyyy-mm>.<chunk>.csv[.gz]'.
FILE_NAME_PATTERN = r"^([A-Za-z]+)_tripdata_([0-9]{4}-[0-9]{2})"


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery (file name and arrival), with its number of lines."""
    return lines.groupBy("file_name", "arrived_at").agg(F.count(F.lit(1)).alias("lines"))


def land_deliveries(spark: SparkSession, lines: DataFrame, landing_path: str) -> DataFrame:
    """Land the first delivery of each file name not yet landed; refuse every other delivery.

    Landed lines are appended under ``service=<s>/month=<yyyy-mm>/file_name=<f>``;
    an existing file is never rewritten. Deliveries are ranked by arrival per
    file name over the small per-delivery summary, and the lines to land are
    picked by a join against that summary, so no file's lines are gathered in
    one task. Returns one row per delivery: file_name, arrived_at, landed, lines.
    """
    per_delivery = deliveries(lines)
    landed_before = _landed_names(spark, landing_path)
    first = Window.partitionBy("file_name").orderBy("arrived_at")
    ranked = per_delivery.withColumn("__first", F.row_number().over(first) == 1)
    if landed_before is not None:
        ranked = ranked.join(landed_before.withColumn("__seen", F.lit(True)), "file_name", "left")
    else:
        ranked = ranked.withColumn("__seen", F.lit(None).cast("boolean"))
    # The report must not change once files land, so it is checkpointed to
    # the shared checkpoint folder before anything is written.
    report = ranked.select(
        "file_name",
        "arrived_at",
        (F.col("__first") & F.col("__seen").isNull()).alias("landed"),
        "lines",
    ).checkpoint(eager=True)
    to_land = report.where("landed").select("file_name", "arrived_at")
    picked = lines.join(bounded_broadcast(to_land), ["file_name", "arrived_at"], "left_semi")
    out = picked.withColumns(
        {
            "service": F.regexp_extract("file_name", FILE_NAME_PATTERN, 1),
            "month": F.regexp_extract("file_name", FILE_NAME_PATTERN, 2),
        }
    )
    out.hint("rebalance", "service", "month", "file_name").write.mode("append").partitionBy(
        "service", "month", "file_name"
    ).parquet(landing_path)
    refused = report.where(~F.col("landed")).count()
    if refused:
        log.error("refused %d repeat deliveries of files already landed", refused)
    return report


def _landed_names(spark: SparkSession, landing_path: str) -> DataFrame | None:
    landed = read_if_present(spark, landing_path)
    return None if landed is None else landed.select("file_name").distinct()
