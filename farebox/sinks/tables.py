"""Catalog tables: managed copies, external tables over files, partition upkeep."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import quoted


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the managed table ``name``, replacing any earlier table of that name."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def partitioned_clustered_table(df: DataFrame, name: str, partition_by: str, *cluster_by: str) -> DataFrame:
    """Store ``df`` as a managed table partitioned by one column, ordered by others inside each file.

    Ordering by the cluster columns, first column first, within each partition's files gives tight
    Parquet min/max statistics, so filters on it skip row groups.
    """
    out = df.hint("rebalance", partition_by).sortWithinPartitions(partition_by, *cluster_by)
    out.write.mode("overwrite").format("parquet").partitionBy(partition_by).saveAsTable(name)
    return df.sparkSession.table(name)


def external_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """Register files at ``path`` as the unmanaged table ``name``; nothing is copied.

    Replaces an earlier registration of the name (the files are never touched).
    Partitioned folders need their partitions recovered before they read.
    """
    spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
    spark.catalog.createTable(name, path=path, source=fmt, **dict(options or {}))
    if partitioned:
        spark.sql(f"ALTER TABLE {quoted(name)} RECOVER PARTITIONS")
    return spark.table(name)


def refresh_external_table(spark: SparkSession, name: str, partitioned: bool = False) -> DataFrame:
    """Make files added under an external table's location visible."""
    if partitioned:
        spark.sql(f"ALTER TABLE {quoted(name)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def expire_partitions(
    spark: SparkSession, name: str, column: str, as_of: dt.date | str, days: int
) -> list[str]:
    """Drop the partitions of table ``name`` whose date ``column`` is before ``as_of - days``.

    Only the partition list is read on the driver (one entry per partition);
    dropping a managed table's partition deletes its files. Returns the dropped values.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    cutoff = as_of - dt.timedelta(days=days)
    parts = spark.sql(f"SHOW PARTITIONS {quoted(name)}").collect()
    dropped = []
    for row in parts:
        spec = dict(kv.split("=", 1) for kv in row[0].split("/"))
        value = spec.get(column)
        if value is None or value == "__HIVE_DEFAULT_PARTITION__":
            continue
        if dt.date.fromisoformat(value) < cutoff:
            spark.sql(f"ALTER TABLE {quoted(name)} DROP IF EXISTS PARTITION ({quoted(column)} = DATE'{value}')")
            dropped.append(value)
    return dropped


def namespace_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """The tables of a catalog namespace, as a DataFrame (``SHOW TABLES``)."""
    spark.sql(f"USE {quoted(namespace)}")
    return spark.sql(f"SHOW TABLES IN {quoted(namespace)}").where(~F.col("isTemporary"))


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace, in table ``name``, exactly the partitions that ``df`` holds rows for.

    ``df`` must list the table's columns in table order (the insert is by
    position). Other partitions are left as they are.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    spark.catalog.refreshTable(name)


def load_partitions(df: DataFrame, name: str, partition_by: str) -> DataFrame:
    """Load ``df`` into table ``name`` partitioned by ``partition_by``; each loaded value's partition is replaced."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.hint("rebalance", partition_by).write.format("parquet").partitionBy(partition_by).saveAsTable(name)
    else:
        cols = spark.table(name).columns
        overwrite_partitions(df.select(*cols).hint("rebalance", partition_by), name)
    return spark.table(name)
