"""Zone lookup: the typed seed and the zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_zone_seed(raw: DataFrame) -> DataFrame:
    """The lookup read as text, typed: ``locationid`` is the key as a bigint.

    White space around the key is ignored; a key that is not integer text
    fails the job whatever the session's ANSI setting. The other columns are
    kept exactly.
    """
    text = F.regexp_replace("LocationID", r"(?U)^\s+|\s+$", "")
    key = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    checked = F.when(
        text.isNotNull() & key.isNull(),
        F.raise_error(F.concat(F.lit("zone key is not integer text: "), F.col("LocationID"))),
    ).otherwise(key)
    return raw.select(
        checked.alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def zone_dimension(raw: DataFrame) -> DataFrame:
    """Zone dimension: the typed seed with 'Boro' relabelled 'Green' in the service zone."""
    seed = load_zone_seed(raw)
    return seed.withColumn("service_zone", F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")))


def known_zones(dim: DataFrame) -> DataFrame:
    """Zones usable in facts: borough present and not 'Unknown'."""
    return dim.where(F.col("borough") != F.lit("Unknown"))
