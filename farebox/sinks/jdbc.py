"""JDBC sinks: append in batches, or replace a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Rows sent per database round trip.
DEFAULT_BATCH_ROWS = 100_000


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_rows: int = DEFAULT_BATCH_ROWS,
    max_connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` to ``table`` over JDBC; the table is created on first use.

    ``mode='append'`` adds the rows, ``'overwrite'`` replaces the table (with
    ``truncate`` so the database keeps its definition). Each task inserts in
    batches of ``batch_rows``; ``max_connections`` caps the concurrent writers so
    a large cluster cannot overwhelm the database.
    """
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_rows)
        .option("numPartitions", max_connections)
        .mode(mode)
    )
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
