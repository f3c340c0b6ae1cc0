"""Demand, travel times, load accounting and period tables, on hand-made rows with stated results."""

import datetime as dt
import json
import os
import tempfile

import pytest

from farebox import jobs
from farebox.plans import demand, funnel

FACTS = (
    "pickup_locationid bigint, dropoff_locationid bigint, pickup_zone string, dropoff_zone string, "
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
)


def test_quiet_hours_count_as_zero(spark):
    tuesday = dt.datetime(2019, 1, 1, 5)
    times = [tuesday, tuesday + dt.timedelta(days=7), dt.datetime(2019, 12, 29, 23, 59), dt.datetime(2020, 1, 1), None]
    rows = spark.createDataFrame([(1, 1, "a", "a", t, None) for t in times], FACTS)
    got = {(r["weekday"], r["hour"]): (r["trips"], r["mean_trips"]) for r in demand.zone_demand_profile(rows).collect()}
    assert len(got) == 168
    assert {k: v for k, v in got.items() if v[0]} == {(2, 5): (2, 2 / 53), (7, 23): (1, 1 / 52)}


def test_percentiles_lie_between_neighbours(spark):
    start = dt.datetime(2019, 3, 10, 1, 30)
    seconds = [60, 120, 180, 600.5, -5, 0]
    rows = [(1, 2, "a", None, start, start + dt.timedelta(seconds=s)) for s in seconds]
    rows += [(1, 2, "a", None, start, None), (2, 1, None, "a", start, start + dt.timedelta(days=2))]
    got = {r[0]: tuple(r)[2:] for r in demand.zone_travel_times(spark.createDataFrame(rows, FACTS)).collect()}
    assert got[1][:4] == ("a", None, 4, 2.5)
    assert got[1][4] == pytest.approx(3 + 0.7 * (600.5 / 60 - 3))
    assert got[2] == (None, "a", 1, 2880.0, 2880.0)


def test_every_raw_trip_is_accounted_for(spark):
    jan, old = dt.datetime(2019, 1, 3), dt.datetime(2018, 12, 31)
    taxi = [(None, jan), (1, jan), (1, jan), (2, jan), (1, None)]
    green = spark.createDataFrame(taxi, "VendorID long, lpep_pickup_datetime timestamp_ntz")
    staged_schema = "pickup_datetime timestamp_ntz, pickup_locationid long, dropoff_locationid long"
    staged = spark.createDataFrame([(jan, 1, 1), (jan, 1, 9), (None, None, 1)], staged_schema)
    none = spark.createDataFrame([], staged_schema)
    raw = {
        "Green": green,
        "Yellow": green.limit(0).withColumnRenamed("lpep_pickup_datetime", "tpep_pickup_datetime"),
        "FHV": spark.createDataFrame([(jan,), (old,)], "pickup_datetime timestamp_ntz"),
    }
    fhv = spark.createDataFrame([(jan, 1, 2)], staged_schema)
    zones = spark.createDataFrame([(1, "East"), (2, "Unknown")], "locationid long, borough string")
    got = funnel.trip_load_funnel(raw, {"Green": staged, "Yellow": none, "FHV": fhv}, zones).collect()
    month, december = dt.datetime(2019, 1, 1), dt.datetime(2018, 12, 1)
    assert {tuple(r) for r in got} == {
        ("Green", month, 4, 1, 1, 0, 1, 1),
        ("Green", None, 1, 0, 0, 0, 1, 0),
        ("FHV", month, 1, 0, 0, 0, 1, 0),
        ("FHV", december, 1, 0, 0, 1, 0, 0),
    }


def test_period_table_is_replaced_and_ordered(spark, small_root):
    by_year = jobs.monthly_clustered_trips(spark, small_root, "year", ("PULocationID",)).count()
    table = jobs.monthly_clustered_trips(spark, small_root)
    assert table.count() == by_year
    for path in table.inputFiles()[:5]:
        rows = [(r[0] or -1, r[1] or -1) for r in spark.read.parquet(path).select("VendorID", "PULocationID").collect()]
        assert rows == sorted(rows)
    with pytest.raises(ValueError):
        jobs.monthly_clustered_trips(spark, small_root, "week")


def test_records_make_their_own_columns(spark):
    # Made-up people; one record is empty and one brings a new field.
    records = [{"ID": 1, "Name": " Zoë ", "City": "2019-01-01"}, {"ID": 1, "Name": "7", "Badge": 5}, {}]
    path = os.path.join(tempfile.mkdtemp(prefix="farebox-records-"), "people.json")
    with open(path, "w") as f:
        f.writelines(json.dumps(r) + "\n" for r in records)
    table = jobs.ingest_person_records(spark, path, "person_records_test")
    assert table.dtypes == [("id", "bigint"), ("name", "string"), ("age", "bigint"), ("city", "string"), ("occupation", "string"), ("badge", "bigint")]
    assert {tuple(r) for r in table.collect()} == {
        (1, " Zoë ", None, "2019-01-01", None, None), (1, "7", None, None, None, 5), (None,) * 6,
    }
