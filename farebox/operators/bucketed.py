"""Joins of two large tables that are stored in buckets of their keys.

Bucketing pays the shuffle once, when a table is written. Every later join on the
keys then reads matching buckets side by side without moving rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column that spreads a hot key over several buckets.
SHARE = "key_share"


def hot_keys(df: DataFrame, keys: Sequence[str], most_rows: int) -> DataFrame:
    """Keys of ``df`` with more than ``most_rows`` rows; there are at most rows / most_rows of them."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most_rows).select(*keys)


def _marked(df: DataFrame, hot: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """``df`` beside the hot keys, and whether a row has one."""
    names = [f"__hot_{k}" for k in keys]
    same = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]
    flagged = hot.toDF(*names).withColumn("__hot", F.lit(True))
    condition = same[0]
    for c in same[1:]:
        condition &= c
    return df.join(F.broadcast(flagged), condition, "left").drop(*names), F.col("__hot").isNotNull()


def spread_rows(df: DataFrame, hot: DataFrame, keys: Sequence[str], shares: int) -> DataFrame:
    """Deal the rows of every hot key into ``shares`` parts; other rows are part 0."""
    marked, is_hot = _marked(df, hot, keys)
    part = F.when(is_hot, F.monotonically_increasing_id() % shares).otherwise(0).cast("int")
    return marked.withColumn(SHARE, part).drop("__hot")


def repeat_rows(df: DataFrame, hot: DataFrame, keys: Sequence[str], shares: int) -> DataFrame:
    """Repeat the rows of every hot key for each of its ``shares`` parts."""
    marked, is_hot = _marked(df, hot, keys)
    last = F.when(is_hot, shares - 1).otherwise(0)
    return marked.withColumn(SHARE, F.explode(F.sequence(F.lit(0), last))).drop("__hot")


def store_bucketed(df: DataFrame, name: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Store ``df`` as table ``name`` in ``buckets`` files by a hash of ``keys``, each sorted by them."""
    spread = df.repartition(buckets, *keys)
    spread.write.mode("overwrite").format("parquet").bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)
    return df.sparkSession.table(name)
