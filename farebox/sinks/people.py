"""Record batches kept as a named table: append with schema growth, or merge by key.

Both keep the table in the catalog. A merge rewrites the table into a new
folder and repoints the table at it (copy on write), since a Parquet table
cannot be overwritten while it is being read. That is safe for one writer at
a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import keep_first_per_key, lowercase_columns
from farebox.operators.joins import DEFAULT_BROADCAST_ROWS
from farebox.session import quoted, sql_text


class NullKeyError(ValueError):
    """A batch holds a row without a key; the table is left unchanged."""


def _table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def drop_all_null_columns(batch: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Drop the ``candidates`` that are NULL on every row of the batch (one aggregation)."""
    if not candidates:
        return batch
    counts = batch.agg(*[F.count(F.col(c)).alias(c) for c in candidates]).first()
    return batch.drop(*[c for c in candidates if counts[c] == 0])


def _add_new_columns(spark: SparkSession, name: str, batch: DataFrame) -> None:
    present = {c.lower() for c in spark.table(name).columns}
    new = [f for f in batch.schema.fields if f.name not in present]
    if new:
        cols = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {quoted(name)} ADD COLUMNS ({cols})")


def append_batch(spark: SparkSession, name: str, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to table ``name``, creating it on first use.

    Column names are lower-cased. Columns new to the table are added to its
    schema first, so earlier rows read NULL in them; repeated rows and keys stay.
    """
    batch = lowercase_columns(batch)
    if not _table_exists(spark, name):
        batch.write.format("parquet").saveAsTable(name)
        return spark.table(name)
    _add_new_columns(spark, name, batch)
    table_cols = spark.table(name).columns
    aligned = batch.select(*[F.col(c) if c in batch.columns else F.lit(None).alias(c) for c in table_cols])
    aligned = aligned.select(*[F.col(c).cast(spark.table(name).schema[c].dataType) for c in table_cols])
    aligned.write.mode("append").format("parquet").saveAsTable(name)
    return spark.table(name)


def latest_per_key(batch: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    """One row per key within a batch, first by ``order``."""
    return keep_first_per_key(batch, [key], order)


# A merge table may be split into hash buckets of the key; a merge then
# rewrites only the buckets its batch touches.
BUCKET_COLUMN = "key_bucket"


def key_bucket(key: str, buckets: int) -> Column:
    """Hash bucket 0..buckets-1 of the key column."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def merge_batch(
    spark: SparkSession,
    name: str,
    batch: DataFrame,
    key: str,
    order: Sequence[str | Column],
    location_root: str,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert ``batch`` into table ``name`` by ``key``: an incoming row replaces the whole stored row.

    A batch with a NULL key is rejected before anything is written. Repeated
    keys in the batch keep the first row by ``order``. Reapplying the same
    batch gives the same table. Returns the table (without any bucket column).

    The table is stored under ``location_root`` and never overwritten in
    place: new data goes to a new version folder and the catalog is repointed,
    so readers see the old or the new version, never a partial one (one writer
    at a time). A plain table is rewritten whole on each merge, which suits
    batches that touch most keys. A table created with ``buckets`` is split by
    a hash of the key, and a merge writes and repoints only the buckets its
    batch touches, which suits small upserts into a large table.
    """
    batch = lowercase_columns(batch)
    # One pass answers both questions: are there NULL keys, and is the batch
    # small enough to broadcast its keys against the stored table?
    stats = batch.agg(
        F.count_if(F.col(key).isNull()).alias("null_keys"), F.count(F.lit(1)).alias("rows")
    ).first()
    if stats["null_keys"]:
        raise NullKeyError(f"batch for {name} holds rows without {key}")
    incoming = latest_per_key(batch, key, order)
    if not _table_exists(spark, name):
        _create_merge_table(spark, name, incoming, key, location_root, buckets)
        return spark.table(name).drop(BUCKET_COLUMN)
    _add_new_columns(spark, name, incoming)
    current = spark.table(name)
    keys = batch.select(key)
    if stats["rows"] <= DEFAULT_BROADCAST_ROWS:
        keys = F.broadcast(keys)
    version = _version_path(location_root, name)
    if BUCKET_COLUMN in current.columns:
        _merge_touched_buckets(spark, name, current, incoming, key, keys, version)
    else:
        merged = current.join(keys, key, "left_anti").unionByName(incoming, allowMissingColumns=True)
        merged.select(*current.columns).write.mode("errorifexists").parquet(version)
        spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION {sql_text(version)}")
    spark.catalog.refreshTable(name)
    return spark.table(name).drop(BUCKET_COLUMN)


def _version_path(location_root: str, name: str) -> str:
    """A new folder for one version of a table; its length does not depend on earlier versions."""
    return f"{location_root.rstrip('/')}/{name.replace('.', '_')}-{uuid.uuid4().hex[:12]}"


def _create_merge_table(
    spark: SparkSession, name: str, incoming: DataFrame, key: str, location_root: str, buckets: int | None
) -> None:
    path = _version_path(location_root, name)
    if buckets:
        rows = incoming.withColumn(BUCKET_COLUMN, key_bucket(key, buckets))
        rows.repartition(BUCKET_COLUMN).write.mode("errorifexists").partitionBy(BUCKET_COLUMN).parquet(path)
        spark.catalog.createTable(name, path=path, source="parquet")
        spark.sql(f"ALTER TABLE {quoted(name)} SET TBLPROPERTIES ('farebox.key_buckets' = '{int(buckets)}')")
        spark.sql(f"ALTER TABLE {quoted(name)} RECOVER PARTITIONS")
    else:
        incoming.write.mode("errorifexists").parquet(path)
        spark.catalog.createTable(name, path=path, source="parquet")


def _merge_touched_buckets(
    spark: SparkSession, name: str, current: DataFrame, incoming: DataFrame, key: str, keys: DataFrame, version: str
) -> None:
    present = {int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {quoted(name)}").collect()}
    buckets = _bucket_count(spark, name)
    incoming = incoming.withColumn(BUCKET_COLUMN, key_bucket(key, buckets))
    # At most ``buckets`` small integers come back to the driver.
    touched = sorted(r[0] for r in incoming.select(BUCKET_COLUMN).distinct().collect())
    kept = current.where(F.col(BUCKET_COLUMN).isin(touched)).join(keys, key, "left_anti")
    merged = kept.unionByName(incoming, allowMissingColumns=True).select(*current.columns)
    # One file per touched bucket, written once; then each partition is repointed.
    merged.repartition(BUCKET_COLUMN).write.mode("errorifexists").partitionBy(BUCKET_COLUMN).parquet(version)
    for b in touched:
        spec = f"PARTITION ({BUCKET_COLUMN} = {int(b)})"
        location = sql_text(f"{version}/{BUCKET_COLUMN}={int(b)}")
        verb = f"{spec} SET LOCATION" if b in present else f"ADD {spec} LOCATION"
        spark.sql(f"ALTER TABLE {quoted(name)} {verb} {location}")


def _bucket_count(spark: SparkSession, name: str) -> int:
    """The bucket count the table was created with, recorded as a table property."""
    props = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {quoted(name)}").collect()}
    return int(props["farebox.key_buckets"])


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)}").where(F.col("col_name") == "Location").collect()
    return rows[0][1].rstrip("/")
