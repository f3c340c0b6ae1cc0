"""Raw trips beside the fact rows that stand for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import money
from farebox.operators import bucketed

RAW_KEYS = ("VendorID", "tpep_pickup_datetime")
RAW_VALUES = ("tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount")
FACT_KEYS = ("vendorid", "pickup_datetime")
FACT_VALUES = ("dropoff_datetime", "pickup_locationid", "dropoff_locationid", "total_amount")


def store_trace_tables(
    raw: DataFrame, facts: DataFrame, raw_name: str, fact_name: str, buckets: int, most_rows: int = 1_000_000, shares: int = 16
) -> None:
    """Store raw yellow trips and yellow facts in matching buckets of vendor and pickup time.

    A vendor and pickup time with more than ``most_rows`` raw trips is dealt over
    ``shares`` buckets, with a copy of its one fact in each.
    """
    hot = bucketed.hot_keys(raw, RAW_KEYS, most_rows)
    trips = bucketed.spread_rows(raw.select(*RAW_KEYS, *RAW_VALUES), hot, RAW_KEYS, shares)
    columns = [F.col(c).alias(f"fact_{c}") for c in FACT_VALUES]
    stand_ins = facts.select(*[F.col(f).alias(r) for f, r in zip(FACT_KEYS, RAW_KEYS)], *columns)
    stand_ins = bucketed.repeat_rows(stand_ins, hot, RAW_KEYS, shares)
    bucketed.store_bucketed(trips, raw_name, [*RAW_KEYS, bucketed.SHARE], buckets)
    bucketed.store_bucketed(stand_ins, fact_name, [*RAW_KEYS, bucketed.SHARE], buckets)


def trace_trips(trips: DataFrame, stand_ins: DataFrame) -> DataFrame:
    """Every raw trip with the total of its fact and how they compare: 'same', 'other' or 'no_fact'.

    'other' means that the fact of this vendor and pickup time describes another
    trip. Both tables come from :func:`store_trace_tables`, so the join moves no rows.
    """
    joined = trips.join(stand_ins.withColumn("found", F.lit(True)).hint("merge"), [*RAW_KEYS, bucketed.SHARE], "left")
    same = money("total_amount").eqNullSafe(F.col("fact_total_amount"))
    for value, fact in zip(RAW_VALUES[:3], FACT_VALUES):
        same &= F.col(value).eqNullSafe(F.col(f"fact_{fact}"))
    outcome = F.when(F.col("found").isNull(), "no_fact").when(same, "same").otherwise("other")
    return joined.select(*RAW_KEYS, *RAW_VALUES, "fact_total_amount", outcome.alias("outcome"))
