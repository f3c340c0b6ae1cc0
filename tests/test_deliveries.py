"""Files delivered again with corrections: reference SQL over the tables, and made-up deliveries."""

import datetime as dt
import uuid

import pytest

from farebox.jobs import deliveries as jobs
from farebox.jobs.inputs import DATABASE
from farebox.plans import corrections
from farebox.plans import corrections_sql as ref
from farebox.plans.reference_sql import CSV_BAD_ROWS_QUARANTINE_SQL
from farebox.schemas import YELLOW_TRIPS
from farebox.session import ensure_database, run_dir
from farebox.sinks.deliveries import load_deliveries
from tests.oracle import assert_same_rows, duckdb_rows

CASES = {
    "yellow_corrections_load": ref.YELLOW_CORRECTIONS_LOAD_SQL,
    "file_correction_report": ref.FILE_CORRECTION_REPORT_SQL,
    "warehouse_from_files": ref.WAREHOUSE_FROM_FILES_SQL,
}
LINES = "file_name string, line_no bigint, line string, arrived_at timestamp_ntz"
HEADER = "VendorID,tpep_pickup_datetime,total_amount"
DAYS = [dt.datetime(2019, 2, d) for d in (1, 2, 3)]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, name):
    assert_same_rows(getattr(jobs, name)(spark, root), root, CASES[name])


def test_warehouse_keeps_failing_lines_of_all_services(spark, small_root):
    jobs.warehouse_from_files(spark, small_root)
    kept = {tuple(r) for r in spark.table(f"{DATABASE}.lines_rejected").collect()}
    other = {r for r in kept if not r[0].startswith("yellow")}
    assert other == set(duckdb_rows(small_root, CSV_BAD_ROWS_QUARANTINE_SQL)[1])
    assert spark.table(f"{DATABASE}.fact_fhv_trips").count() > 0


def delivery(spark, file, day, *lines, header=HEADER):
    """A made-up delivery of one file."""
    rows = [(file, i, line, DAYS[day]) for i, line in enumerate([header, *lines], 1)]
    return spark.createDataFrame(rows, LINES)


def loader(spark):
    names = [f"{ensure_database(spark, DATABASE)}.{n}_{uuid.uuid4().hex[:8]}" for n in ("trips", "rejected")]
    ledger = run_dir(spark, "test-ledger")

    def load(lines):
        table = load_deliveries(spark, lines, YELLOW_TRIPS, *names, ledger)
        trips = sorted((r["file_name"], r["VendorID"], r["total_amount"]) for r in table.collect())
        return trips, sorted((r["file_name"], r["line"]) for r in spark.table(names[1]).collect())

    return load


def test_later_deliveries_replace_their_file_whatever_the_order(spark):
    first = delivery(spark, "a", 0, "1,2019-01-01 00:00:00,5", "x,2019-01-01 00:00:00,5")
    other = delivery(spark, "b'", 0, "7,2019-01-01 00:00:00,1", "", "7,2019-01-01 00:00:00,1")
    second = delivery(spark, "a", 1, "3.5,2,2019-01-01 00:00:00", header=" Total_Amount , VENDORID\t,tpep_pickup_datetime")
    load = loader(spark)
    b = [("b'", 7, 1.0), ("b'", 7, 1.0)]
    assert load(first.union(other)) == ([("a", 1, 5.0), *b], [("a", "x,2019-01-01 00:00:00,5")])
    assert load(second) == ([("a", 2, 3.5), *b], [])
    # An older delivery and a repeated one change nothing.
    assert load(first) == load(second) == ([("a", 2, 3.5), *b], [])
    # A correction without a good line leaves the file without trips.
    assert load(delivery(spark, "a", 2, "cut")) == (b, [("a", "cut")])


def test_report_counts_repeats_and_exact_amounts(spark):
    trip = "1,2019-01-01 00:00:00,0.1"
    lines = (
        delivery(spark, "a", 0, trip, trip, "2,2019-01-01 00:00:00,")
        .union(delivery(spark, "a", 1, trip, "2,2019-01-01 00:00:00,", "3,2019-01-01 00:00:00,0.3", "3,2019-01-01 00:00:00,-0"))
        .union(delivery(spark, "a", 2, "cut"))
        .union(delivery(spark, "b", 0, trip))
        .union(delivery(spark, "c", 0, "cut"))
        .union(delivery(spark, "c", 1))
    )
    rows = corrections.correction_report(lines, YELLOW_TRIPS, "total_amount").collect()
    got = sorted((r[0], DAYS.index(r[1]), *r[2:5], str(r[5].normalize())) for r in rows)
    assert got == [("a", 1, 2, 1, 2, "0.2"), ("a", 2, 0, 4, 0, "-0.4"), ("c", 1, 0, 0, 0, "0")]
