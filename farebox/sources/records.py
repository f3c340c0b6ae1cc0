"""Schemaless records (JSON lines) as a table with normalised column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farebox.operators import lowercase_columns


def read_records(spark: SparkSession, paths: Sequence[str] | str, schema: StructType | None = None) -> DataFrame:
    """Read JSON-lines records; fields missing from some records read as NULL.

    Column names are lower-cased so that ``Age`` and ``age`` are one column.
    Without a schema, Spark infers one from all records in a single pass.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return lowercase_columns(reader.json(paths))
