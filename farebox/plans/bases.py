"""For-hire base licences: how consistently trips name their affiliated base."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def base_affiliation(fhv: DataFrame) -> DataFrame:
    """Per dispatching base: trips, and how their affiliated base number relates to it.

    ``unaffiliated`` counts trips without an affiliated base; ``other_base``
    those affiliated with a different licence after trimming and upper-casing;
    ``needs_normalising`` those whose text differs from the dispatching base
    only by case or surrounding spaces. A few bases dispatch most trips, so
    the counts are aggregated partially before the shuffle.
    """
    base = F.col("dispatching_base_num")
    aff = F.col("Affiliated_base_number")
    norm = F.upper(F.trim(aff))
    return fhv.groupBy(base).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(aff.isNull()).alias("unaffiliated"),
        F.count_if(aff.isNotNull() & (norm != F.upper(F.trim(base)))).alias("other_base"),
        F.count_if(aff.isNotNull() & (aff != base) & (norm == F.upper(F.trim(base)))).alias("needs_normalising"),
    )
