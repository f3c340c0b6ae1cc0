"""Streams survive stops and restarts and end equal to the batch answer."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from farebox.plans import cleaning, revenue
from farebox.schemas import GREEN_TRIPS
from farebox.sources import read_table
from farebox.streaming import run_hourly_revenue_stream, run_incremental_ingest
from tests.oracle import _norm


def _rows(df):
    return sorted(tuple(_norm(v) if v is not None else None for v in r) for r in df.collect())


def test_hourly_stream_equals_batch_after_restarts(spark, small_root):
    base = tempfile.mkdtemp(prefix="farebox-stream-")
    landing, ckpt, out = (os.path.join(base, p) for p in ("landing", "ckpt", "out"))
    yellow = read_table(spark, small_root, "yellow_trips")
    # Late rows: the last phase holds the earliest pickups, which update old hours.
    phases = [F.col("tpep_pickup_datetime") >= "2019-07-01", F.col("tpep_pickup_datetime") < "2019-07-01"]
    result = None
    for p in phases:
        yellow.where(p).repartition(3).write.mode("append").parquet(landing)
        result = run_hourly_revenue_stream(spark, landing, yellow.schema, ckpt, out, max_files_per_trigger=1)
    yellow.where(F.col("tpep_pickup_datetime").isNull()).write.mode("append").parquet(landing)
    result = run_hourly_revenue_stream(spark, landing, yellow.schema, ckpt, out)
    expected = revenue.hourly_zone_revenue(yellow, "tpep_pickup_datetime")
    assert _rows(result) == _rows(expected)
    # A run with nothing new changes nothing.
    assert _rows(run_hourly_revenue_stream(spark, landing, yellow.schema, ckpt, out)) == _rows(expected)


def _delivery(spark, name, arrived, lines):
    rows = [(name, i + 1, text, arrived) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, arrived_at timestamp_ntz")


def test_incremental_ingest_ignores_repeat_deliveries(spark):
    base = tempfile.mkdtemp(prefix="farebox-ingest-")
    landing, ckpt, out = (os.path.join(base, p) for p in ("landing", "ckpt", "out"))
    header = ",".join(GREEN_TRIPS.fieldNames())

    def trip(vendor, passengers):
        values = [str(vendor), "2019-01-05 10:00:00", "2019-01-05 10:10:00", "N", "1", "7", "8", str(passengers), "1.5"]
        return ",".join(values + ["5.0"] * 8 + ["1", "1", ""])

    first = _delivery(spark, "green_tripdata_2019-01.000.csv.gz", dt.datetime(2019, 2, 1), [header, trip(1, 1), trip(2, 0)])
    repeat = _delivery(spark, "green_tripdata_2019-01.000.csv.gz", dt.datetime(2019, 2, 9), [header, trip(9, 1)])
    second = _delivery(spark, "green_tripdata_2019-02.000.csv.gz", dt.datetime(2019, 3, 1), [header, trip(2, 2)])
    for batch in (first, repeat, second):
        batch.repartition(1).write.mode("append").parquet(landing)
        got = run_incremental_ingest(spark, landing, ckpt, out, GREEN_TRIPS, cleaning.clean_green)
    assert sorted(r["vendor_id"] for r in got.collect()) == [1, 2]
    assert got.columns == cleaning.clean_green(spark.createDataFrame([], GREEN_TRIPS)).columns
    again = run_incremental_ingest(spark, landing, ckpt, out, GREEN_TRIPS, cleaning.clean_green)
    assert again.count() == 2


def test_stream_state_partitions_leave_session_setting_alone(spark, small_root):
    import glob
    import json

    base = tempfile.mkdtemp(prefix="farebox-stream-parts-")
    landing, ckpt, out = (os.path.join(base, p) for p in ("landing", "ckpt", "out"))
    yellow = read_table(spark, small_root, "yellow_trips")
    yellow.write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    run_hourly_revenue_stream(spark, landing, yellow.schema, ckpt, out, state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = sorted(glob.glob(os.path.join(ckpt, "offsets", "[0-9]*")))
    meta = json.loads(open(offsets[0]).read().splitlines()[1])
    assert meta["conf"]["spark.sql.shuffle.partitions"] == "3"


def test_delivery_split_over_files_and_runs_loses_nothing(spark):
    header = ",".join(GREEN_TRIPS.fieldNames())

    def trip(vendor):
        values = [str(vendor), "2019-01-05 10:00:00", "2019-01-05 10:10:00", "N", "1", "7", "8", "1", "1.5"]
        return ",".join(values + ["5.0"] * 8 + ["1", "1", ""])

    whole = _delivery(spark, "green_tripdata_2019-01.000.csv.gz", dt.datetime(2019, 2, 1), [header, *map(trip, range(1, 7))])
    repeat = _delivery(spark, "green_tripdata_2019-01.000.csv.gz", dt.datetime(2019, 2, 9), [header, trip(9)])
    # The header line comes last; the pieces land in two runs.
    pieces = [whole.where("line_no > 4"), whole.where("line_no between 2 and 4"), repeat, whole.where("line_no = 1")]
    for most in (None, 1):
        base = tempfile.mkdtemp(prefix="farebox-ingest-")
        landing, ckpt, out = (os.path.join(base, p) for p in ("landing", "ckpt", "out"))
        for run in (pieces[:2], pieces[2:]):
            for piece in run:
                piece.coalesce(1).write.mode("append").parquet(landing)
            got = run_incremental_ingest(spark, landing, ckpt, out, GREEN_TRIPS, cleaning.clean_green, most)
        assert sorted(r["vendor_id"] for r in got.collect()) == [1, 2, 3, 4, 5, 6]
