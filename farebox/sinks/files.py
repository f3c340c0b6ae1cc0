"""Parquet folder layouts: by date, by range bucket, by load date, or a fixed file count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    replace: str = "touched",
    sort_within: Sequence[str] = (),
) -> None:
    """Write ``df`` as Parquet with one folder per value of ``partition_by``.

    ``replace='touched'`` replaces only the partitions present in ``df`` (dynamic
    overwrite) and leaves the others as they are; ``'all'`` replaces the folder;
    ``'none'`` appends. Rows are rebalanced on the partition columns first:
    each partition value is written by few tasks, and adaptive execution splits
    a value that holds a large share of the rows across several tasks instead
    of one.
    """
    modes = {"touched": "overwrite", "all": "overwrite", "none": "append"}
    if replace not in modes:
        raise ValueError(f"replace must be one of {sorted(modes)}")
    out = df.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    writer = out.write.mode(modes[replace]).partitionBy(*partition_by)
    if replace == "touched":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)


def write_single_file(df: DataFrame, path: str) -> None:
    """Write ``df`` as one Parquet file, replacing the folder.

    The upstream plan stays parallel; only the final write runs in one task,
    so this suits outputs that one writer can handle.
    """
    df.repartition(1).write.mode("overwrite").parquet(path)


def write_even_files(df: DataFrame, path: str, files: int) -> None:
    """Write ``df`` as exactly ``files`` Parquet files of about equal row counts.

    Round-robin repartitioning is deterministic (Spark sorts before it), so a
    retried task after a lost executor rewrites the same rows.
    """
    df.repartition(files).write.mode("overwrite").parquet(path)


def range_bucket(c: str | Column, lo: int, hi: int, step: int) -> Column:
    """Lower bound of the fixed-width range holding ``c``; NULL for NULL, ``lo - step`` outside [lo, hi)."""
    c = F.col(c) if isinstance(c, str) else c
    inside = (c >= F.lit(lo)) & (c < F.lit(hi))
    bucket = F.lit(lo) + F.lit(step) * F.floor((c - F.lit(lo)) / F.lit(step))
    return F.when(inside, bucket.cast("bigint")).when(c.isNotNull(), F.lit(lo - step).cast("bigint"))


def guarded_read(
    spark: SparkSession,
    path: str,
    partition_column: str,
    first: object | None,
    last: object | None,
) -> DataFrame:
    """Read a partitioned Parquet folder only between two partition values, both included.

    A read without both bounds is refused. The bounds are a filter on the
    partition column itself, so Spark lists and reads only the matching folders.
    """
    if first is None or last is None:
        raise ValueError(f"a read of {path} must bound {partition_column} on both sides")
    df = spark.read.parquet(path)
    dtype = df.schema[partition_column].dataType.simpleString()
    return df.where(F.col(partition_column).between(F.lit(first).cast(dtype), F.lit(last).cast(dtype)))
