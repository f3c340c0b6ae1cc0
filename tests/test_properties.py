"""Properties: results do not depend on partitioning, merges are idempotent, marts add up."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.plans import facts, marts, staging, zones
from farebox.schemas import GREEN_TRIPS
from tests.test_models import zone_table

BASE = dt.datetime(2019, 3, 1)

trip = st.tuples(
    st.one_of(st.none(), st.integers(1, 2)),  # vendor, sometimes missing
    st.integers(0, 5),  # minutes after BASE: few values, so keys repeat
    st.one_of(st.none(), st.integers(1, 6)),  # pickup zone id (4 Unknown, 5 NULL borough, 6 absent)
    st.integers(1, 3),  # dropoff zone id
    st.one_of(st.none(), st.integers(0, 3)),  # passengers
    st.one_of(st.none(), st.sampled_from([0.0, 1.25, 2.5, float("nan")])),  # distance
    st.sampled_from([0.0, 4.99, 10.01, -3.3]),  # total amount
)


def to_df(spark, rows):
    full = [
        (v, BASE + dt.timedelta(minutes=m), BASE + dt.timedelta(minutes=m + 9), "N", 1, pu, do, n, d,
         total, 0.5, 0.5, 0.0, 0.0, None, 0.3, total, 1, 1, None)
        for v, m, pu, do, n, d, total in rows
    ]
    return spark.createDataFrame(full, GREEN_TRIPS)


def canon(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(trip, min_size=1, max_size=25), st.integers(1, 5))
def test_staging_and_mart_do_not_depend_on_partitioning(spark, rows, parts):
    raw = to_df(spark, rows)
    one = staging.stage_green(raw.coalesce(1))
    many = staging.stage_green(raw.repartition(parts))
    assert canon(one) == canon(many)
    z = zones.zone_dimension(zone_table(spark))
    empty = staging.stage_yellow(
        raw.limit(0).withColumnsRenamed({"lpep_pickup_datetime": "tpep_pickup_datetime", "lpep_dropoff_datetime": "tpep_dropoff_datetime"}).drop("ehail_fee", "trip_type")
    )
    f = facts.trip_facts(many, empty, z)
    mart = marts.monthly_zone_revenue(f)
    fact_total = f.agg(F.sum("total_amount")).first()[0]
    mart_total = mart.agg(F.sum("revenue_monthly_total_amount")).first()[0]
    assert fact_total == mart_total
    assert f.count() == mart.agg(F.sum("total_monthly_trips")).first()[0] or f.count() == 0


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["a", "b", None]), st.integers(0, 2)), min_size=1, max_size=15))
def test_merge_is_idempotent(spark, rows):
    import tempfile
    import uuid

    from farebox.session import ensure_database
    from farebox.sinks import people

    name = f"{ensure_database(spark, 'farebox_test')}.prop_{uuid.uuid4().hex[:6]}"
    batch = spark.createDataFrame(rows, "id bigint, name string, age int")
    order = [F.col("name").asc_nulls_first(), F.col("age").asc_nulls_first()]
    root = tempfile.mkdtemp(prefix="farebox-prop-")
    first = canon(people.merge_batch(spark, name, batch, "id", order, root))
    second = canon(people.merge_batch(spark, name, batch.repartition(3), "id", order, root))
    assert first == second
    assert len(first) == len({r[0] for r in rows})
