"""Tables clustered by several columns at once, along a space-filling curve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def curve_position(df: DataFrame, columns: Sequence[str], bits: int = 6) -> Column:
    """Place of a row on a curve that keeps rows alike in any of ``columns`` near each other.

    Each column is cut into up to 2^bits ranges with about equally many rows, so
    skewed columns and stray values take no more room than others. The bits of the
    ranges' numbers are then interleaved. Nulls and NaN come with the smallest and largest values.
    """
    numbers = {c: F.unix_date(c) if t == "date" else F.col(c).cast("double") for c, t in df.select(*columns).dtypes}
    steps = [i / 2**bits for i in range(1, 2**bits)]
    found = df.agg(*[F.percentile_approx(n.cast("double"), steps, 1000).alias(c) for c, n in numbers.items()]).first()
    position = F.lit(0).cast("long")
    for place, (column, number) in enumerate(numbers.items()):
        limits = sorted(set(found[column] or []))
        below = F.filter(F.array(*[F.lit(float(x)) for x in limits]), lambda limit: limit < number) if limits else F.array()
        rank = F.coalesce(F.size(below), F.lit(0))
        for bit in range(bits):
            at = bit * len(columns) + place
            position = position.bitwiseOR(F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1).cast("long"), at))
    # Read as a Gray code, so that from one place to the next only one column's range changes.
    for step in (1, 2, 4, 8, 16, 32):
        position = F.element_at(F.transform(F.array(position), lambda x: x.bitwiseXOR(F.shiftright(x, step))), 1)
    return position


def curve_clustered_table(df: DataFrame, name: str, columns: Sequence[str], files: int) -> DataFrame:
    """Store ``df`` as table ``name`` in ``files`` files along a curve through ``columns``; replaces an earlier table.

    Each file covers a small range of every column, so a filter on any one of them skips
    most files by their Parquet statistics. Rows that are alike in all columns may share several files.
    """
    placed = df.withColumn("__at", curve_position(df, columns)).withColumn("__row", F.monotonically_increasing_id())
    dealt = placed.repartitionByRange(files, "__at", "__row").sortWithinPartitions("__at").drop("__at", "__row")
    dealt.write.mode("overwrite").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)
