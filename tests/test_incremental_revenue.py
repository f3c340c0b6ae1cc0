"""The revenue mart follows arriving files, on hand-made deliveries with stated results."""

import datetime as dt
import tempfile
import uuid

from farebox.schemas import GREEN_TRIPS
from farebox.session import ensure_database
from farebox.streaming import run_incremental_revenue
from farebox.streaming.incremental_ingest import LINE_SCHEMA

HEADER = "VendorID,lpep_pickup_datetime,PULocationID,DOLocationID,total_amount"


def test_only_touched_months_change(spark):
    base = tempfile.mkdtemp(prefix="farebox-revenue-")
    table = f"{ensure_database(spark, 'farebox_test')}.revenue_{uuid.uuid4().hex[:6]}"
    zones = spark.createDataFrame(
        [(1, "East", "A", "x"), (2, "Unknown", "B", "x")], "locationid long, borough string, zone string, service_zone string"
    )

    def arrive(day, name, *trips):
        lines = [(name, i + 1, line, dt.datetime(2020, 1, day)) for i, line in enumerate([HEADER, *trips])]
        if lines[1:]:
            spark.createDataFrame(lines, LINE_SCHEMA).write.mode("append").parquet(f"{base}/landing")
        mart = run_incremental_revenue(
            spark, f"{base}/landing", f"{base}/checkpoint", f"{base}/trips", f"{base}/rejected", zones, table
        )
        return {(r["revenue_month"].month, r["total_monthly_trips"], float(r["revenue_monthly_total_amount"])) for r in mart.collect()}

    first = ("1,2019-01-05 10:00:00,1,1,5.5", "1,2019-02-01 00:00:00,1,1,7", "1,2019-02-02 00:00:00,1,1,many")
    assert arrive(1, "green_tripdata_2019-01.csv", *first) == {(1, 1, 5.5), (2, 1, 7.0)}
    assert [r["reason"] for r in spark.read.parquet(f"{base}/rejected").collect()] == ["bad_value"]
    # A repeat delivery adds nothing; a run without new files changes nothing.
    assert arrive(2, "green_tripdata_2019-01.csv", *first) == {(1, 1, 5.5), (2, 1, 7.0)}
    assert arrive(3, "none") == {(1, 1, 5.5), (2, 1, 7.0)}
    # A late trip joins its month.
    assert arrive(4, "green_tripdata_2019-02.csv", "2,2019-01-31 23:59:59,1,1,-1") == {(1, 2, 4.5), (2, 1, 7.0)}
    assert len(GREEN_TRIPS) == 20
