"""Column-level reshaping: renames, lower-casing and constant columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; raise if two names would collide."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"lower-casing would merge columns: {df.columns}")
    return df.toDF(*lowered)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an explicit map; names not in the frame are an error."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns {missing}")
    return df.withColumnsRenamed(dict(mapping))


def add_constants(df: DataFrame, constants: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Add columns holding one typed literal each: ``{name: (value, type)}``."""
    return df.withColumns({name: F.lit(v).cast(t) for name, (v, t) in constants.items()})
