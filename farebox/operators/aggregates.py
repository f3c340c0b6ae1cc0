"""Counting, distinct and top-k operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row: the number of rows, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_where(df: DataFrame, predicate: Column, name: str = "n") -> DataFrame:
    """One row: the number of rows where ``predicate`` is true."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def distinct_count(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """One row: the exact number of distinct non-NULL values of ``column``.

    Spark plans this as a two-level aggregation (per-partition distinct values,
    then a count), so no single task sees every row.
    """
    return df.agg(F.count_distinct(F.col(column)).alias(name))


def approx_distinct_count(df: DataFrame, column: str, rsd: float = 0.01, name: str = "approx_n") -> DataFrame:
    """One row: a HyperLogLog++ estimate of the distinct non-NULL values.

    The sketch merges per partition, so the estimate does not depend on row
    order or on how the input is split.
    """
    return df.agg(F.approx_count_distinct(F.col(column), rsd).cast("double").alias(name))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct value combinations of ``columns``; NULL counts as a value."""
    return df.select(*columns).distinct()


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must be total), numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so the input is never fully sorted.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias(rank_name), *df.columns)
