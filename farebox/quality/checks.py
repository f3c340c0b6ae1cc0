"""Row checks: each returns the rows (or values) that break a rule."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import strictly_positive
from farebox.operators import bounded_broadcast


def unique_failures(df: DataFrame, columns: Sequence[str], count_name: str = "n") -> DataFrame:
    """Non-NULL key values held by more than one row, with how many rows hold each."""
    keyed = df
    for c in columns:
        keyed = keyed.where(F.col(c).isNotNull())
    return keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def relationship_failures(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no ``parent_column`` value in ``parent``.

    The parent keys are deduplicated and broadcast after a size check, so the
    child side is scanned once without a shuffle.
    """
    keys = bounded_broadcast(parent.select(F.col(parent_column).alias("__parent_key")).distinct())
    child = df.where(F.col(column).isNotNull())
    return child.join(keys, child[column] == keys["__parent_key"], "left_anti")


def accepted_values_failures(
    df: DataFrame, column: str, accepted: Iterable[object], count_name: str = "n"
) -> DataFrame:
    """One row per non-NULL value outside ``accepted``, with its row count."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
    return bad.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def not_strictly_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` is NULL, NaN, zero or negative."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & strictly_positive(c)
    return df.where(~ok)


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Required column names absent from the frame's schema (no data is read)."""
    present = set(df.columns)
    return [c for c in required if c not in present]
