"""CSV file readers: inferred, declared or all-text columns.

Files are read with a header line, no quote character (fields are split on
every comma) and permissive parsing: a field that does not parse becomes NULL,
missing trailing fields are NULL and extra fields are ignored. Gzip files are
decompressed by extension; since gzip cannot be split, each such file is one
task, so large gzip inputs should be repartitioned after reading.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farebox.functions.columns import TIMESTAMP_TEXT
from farebox.sources import delivered

_NO_QUOTE = "\u0000"


def _reader(spark: SparkSession, ts_format: str = TIMESTAMP_TEXT):
    return (
        spark.read.option("header", True)
        .option("quote", _NO_QUOTE)
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", ts_format)
        .option("timestampFormat", ts_format)
    )


def read_csv_inferred(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Headed CSV with column types inferred from the data (one extra pass over the files)."""
    return _reader(spark).option("inferSchema", True).option("preferDate", False).csv(paths)


def read_csv_typed(spark: SparkSession, paths: Sequence[str] | str, schema: StructType) -> DataFrame:
    """Headed CSV bound to a declared schema by each file's header; unparseable cells become NULL.

    Spark's own reader binds a declared schema by position, so files whose columns
    stand in another order would be read wrongly. Here the first line of each file
    names its fields. Every other line that is not empty gives a row.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
        F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz").alias("arrived_at"),
    )
    headers = (
        lines.where("block = 0")
        .groupBy("file_name", "arrived_at")
        .agg(F.min_by("line", "place").alias("header"), F.min("place").alias("header_place"))
    )
    named = lines.join(headers.select("file_name", "header_place"), "file_name").where("place <> header_place")
    data = named.select("file_name", F.lit(2).cast("long").alias("line_no"), "line", "arrived_at")
    return delivered.typed_rows(delivered.parse_delivered_lines(data, schema, headers), schema)


def read_csv_strings(spark: SparkSession, paths: Sequence[str] | str, columns: Sequence[str]) -> DataFrame:
    """Headed CSV with the named columns as text exactly as written; empty fields are NULL."""
    return read_csv_typed(spark, paths, StructType([StructField(c, StringType()) for c in columns]))


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, whatever its case; a missing column is NULL, one of several types is text."""
    types: dict[str, set[str]] = {}
    for t in tables:
        for name, dtype in t.dtypes:
            types.setdefault(name.lower(), set()).add(dtype)
    mixed = {name for name, kinds in types.items() if len(kinds) > 1}
    aligned = [t.withColumns({n: F.col(n).cast("string") for n in t.columns if n.lower() in mixed}) for t in tables]
    out = aligned[0]
    for t in aligned[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
