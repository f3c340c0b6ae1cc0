"""Tables that follow delivered files: a later delivery of a file replaces what the earlier one left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.operators import bounded_broadcast
from farebox.session import quoted, sql_text
from farebox.sinks.tables import load_partitions
from farebox.sources import delivered
from farebox.sources.tables import read_if_present


def load_deliveries(
    spark: SparkSession, lines: DataFrame, schema: StructType, trips: str, rejected: str, ledger_dir: str
) -> DataFrame:
    """Bring table ``trips`` up to date with the latest delivery of every file in ``lines``.

    Both tables are partitioned by file_name. ``trips`` gets the typed rows of
    good lines; ``rejected`` the failing lines with their reason. Only files with
    a delivery newer than the one loaded before are parsed and replaced, so
    deliveries may come again or out of order. The ledger under ``ledger_dir`` is
    written last: after a stop, the next run replaces the same files again.
    Returns ``trips``.
    """
    newest = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    ledger = read_if_present(spark, ledger_dir)
    if ledger is not None:
        loaded = ledger.groupBy("file_name").agg(F.max("arrived_at").alias("loaded_at"))
        newer = F.col("loaded_at").isNull() | (F.col("arrived_at") > F.col("loaded_at"))
        newest = newest.join(loaded, "file_name", "left").where(newer).drop("loaded_at")
    # Checkpointed, since the ledger it was compared with grows below.
    newest = newest.checkpoint()
    fresh = lines.join(bounded_broadcast(newest), ["file_name", "arrived_at"], "left_semi")
    parsed = delivered.parse_delivered_lines(fresh, schema, exact_names=False).checkpoint()
    good = parsed.where(F.col("reason").isNull()).select(*schema.fieldNames(), "file_name")
    bad = parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason", "arrived_at", "file_name")
    for rows, table in ((good, trips), (bad, rejected)):
        load_partitions(rows, table, "file_name")
        _drop_emptied(spark, table, newest.join(rows, "file_name", "left_anti"))
    newest.write.mode("append").parquet(ledger_dir)
    return spark.table(trips)


def _drop_emptied(spark: SparkSession, table: str, files: DataFrame) -> None:
    """Drop the partitions of ``files`` that an earlier delivery filled and the latest left without rows."""
    held = spark.table(table).join(bounded_broadcast(files), "file_name", "left_semi")
    emptied = [r[0] for r in held.select("file_name").distinct().collect()]
    if emptied:
        parts = ", ".join(f"PARTITION (file_name = {sql_text(f)})" for f in emptied)
        spark.sql(f"ALTER TABLE {quoted(table)} DROP IF EXISTS {parts}")
        spark.catalog.refreshTable(table)
