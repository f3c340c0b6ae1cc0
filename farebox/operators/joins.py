"""Dimension joins with a checked broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is ever hinted for broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after proving it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unhinted, so the planner falls back to a shuffle join (and adaptive
    execution may still pick broadcast at runtime from measured sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_dimension_as(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    role: str,
    attributes: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``dim`` on ``fact_key = dim_key``, adding ``attributes`` prefixed by ``role``.

    Joining the same dimension twice under two roles (pickup, dropoff) is the
    reason for the prefix. An inner join drops facts with a NULL or unmatched key.
    """
    renamed = dim.select(
        F.col(dim_key).alias(f"__{role}_key"),
        *[F.col(a).alias(f"{role}_{a}") for a in attributes],
    )
    joined = facts.join(renamed, facts[fact_key] == renamed[f"__{role}_key"], how)
    return joined.drop(f"__{role}_key")
