"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import run_dir

# A word is a run of characters other than the space and the ASCII controls tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Cuts the lineage: later steps, and tasks rerun after a lost executor, read
    the files instead of computing ``df`` again. An aggregate that is stored
    before it is joined also lets Spark broadcast it by its measured size, or
    else split a key with very many rows on the other side among tasks; it does
    neither while the aggregation is part of the join's stage.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: str | Column) -> Column:
    """Text as its UTF-8 bytes; null becomes empty."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col.cast("binary"), F.lit(b""))


def word_count(column: str | Column) -> Column:
    """Number of words in a text; null has none."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.regexp_count(col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
