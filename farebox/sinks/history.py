"""Every version of keyed records, kept as a table that each batch extends.

The table has one partition for the versions that still hold and one for each batch
that ended some. A batch rewrites only the first and adds its own: versions that
ended earlier are never read or written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import keep_first_per_key
from farebox.session import quoted, sql_text
from farebox.sinks.people import NullKeyError

# Partition column: the batch that ended a version, 0 while it holds.
ENDED = "ended_in"


def _point(spark: SparkSession, name: str, ended: int, path: str, known: set[int]) -> None:
    spec, location = f"PARTITION ({ENDED} = {int(ended)})", sql_text(f"{path}/{ENDED}={int(ended)}")
    verb = f"{spec} SET LOCATION" if ended in known else f"ADD {spec} LOCATION"
    spark.sql(f"ALTER TABLE {quoted(name)} {verb} {location}")


def extend_history(
    spark: SparkSession, name: str, batch: DataFrame, number: int, key: str, values: Sequence[str], order: Sequence[str | Column], location_root: str
) -> None:
    """Add batch ``number`` (from 1) to the history table ``name``.

    Each key has one row in a batch, the first by ``order``. A row that differs from
    the key's current version in any of ``values`` ends that version and starts a new
    one; an equal row, or none, changes nothing. So loading the newest batch again
    changes nothing, after a crash in the middle of it as well. Batches come in
    ascending order: an older one than the newest is refused, as is one with a null
    key. One writer at a time.
    """
    if not batch.where(F.col(key).isNull()).isEmpty():
        raise NullKeyError(f"batch {number} for {name} holds rows without {key}")
    rows = keep_first_per_key(batch, [key], order).select(key, *values)
    path = f"{location_root.rstrip('/')}/{name.replace('.', '_')}-{uuid.uuid4().hex[:12]}"
    columns = [key, *values, "valid_from", ENDED]
    if not spark.catalog.tableExists(name):
        first = rows.withColumn("valid_from", F.lit(number).cast("long")).withColumn(ENDED, F.lit(0).cast("long"))
        fields = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in first.schema)
        first.write.partitionBy(ENDED).parquet(path)
        spark.sql(f"CREATE TABLE {quoted(name)} ({fields}) USING parquet PARTITIONED BY ({ENDED}) LOCATION {sql_text(path)}")
        if not rows.isEmpty():
            _point(spark, name, 0, path, set())
        return
    known = {int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {quoted(name)}").collect()}
    current = spark.table(name).where(F.col(ENDED) == 0).select(*columns)
    newest = max([current.agg(F.max("valid_from")).first()[0] or 0, *known])
    if number < newest:
        raise ValueError(f"{name} already holds batch {newest}; batch {number} comes too late")

    new = rows.select(F.col(key).alias("new_key"), *[F.col(c).alias(f"new_{c}") for c in values])
    both = current.join(new, F.col(key) == F.col("new_key"), "full")
    equal = F.lit(True)
    for c in values:
        equal &= F.col(c).eqNullSafe(F.col(f"new_{c}"))
    stays, starts = F.col("new_key").isNull() | equal, F.lit(number).cast("long")
    old = F.struct(*[F.col(c) for c in columns[:-1]], F.when(stays, F.lit(0)).otherwise(starts).alias(ENDED))
    fresh = F.struct(
        F.col("new_key").alias(key), *[F.col(f"new_{c}").alias(c) for c in values], starts.alias("valid_from"), F.lit(0).cast("long").alias(ENDED)
    )
    versions = F.when(F.col(key).isNull(), F.array(fresh)).when(stays, F.array(old)).otherwise(F.array(old, fresh))
    both.select(F.inline(versions)).write.partitionBy(ENDED).parquet(path)
    written = spark.read.schema(current.schema).parquet(path)
    # Ended versions come first: if this stops halfway, the batch can run again on the versions it started from.
    if not written.where(F.col(ENDED) == number).isEmpty():
        _point(spark, name, number, path, known)
    if not written.where(F.col(ENDED) == 0).isEmpty():
        _point(spark, name, 0, path, known)
    spark.catalog.refreshTable(name)


def read_history(spark: SparkSession, name: str) -> DataFrame:
    """All versions, with the batch that ended each as ``valid_to``: null while it holds."""
    return spark.table(name).withColumn("valid_to", F.nullif(F.col(ENDED), F.lit(0))).drop(ENDED)
