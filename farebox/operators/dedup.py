"""Keep one row per key, chosen by a total order of the other columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] | None = None
) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order``, ascending, NULLs first.

    ``order`` holds column names (ascending, NULLs first) or explicit sort
    Columns; it defaults to every other column in table order, which makes the
    survivor independent of how the input is partitioned; NaN sorts after all
    numbers. Spark plans ``row_number() = 1`` with a partial group limit before
    the shuffle, so a hot key is cut down to one row per input partition before
    it is exchanged.
    """
    order = list(order) if order is not None else [c for c in df.columns if c not in keys]
    sort = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*sort)
    rn = "__farebox_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
