"""Moments, hours and pairs of trips: reference SQL over the tables, and hand-made edge cases."""

import datetime as dt
import math
import uuid

import pytest
from pyspark.sql import functions as F

from farebox.jobs import activity as jobs
from farebox.jobs import layouts, people
from farebox.plans import activity, tracing
from farebox.plans import activity_sql as ref
from farebox.plans.reference_sql import FHV_FACTS_SQL
from farebox.sources import read_table
from tests.oracle import assert_same_rows, duckdb_rows

CASES = {
    "trips_under_way": ref.TRIPS_UNDER_WAY_SQL,
    "yellow_before_green": ref.YELLOW_BEFORE_GREEN_SQL,
    "unusual_pickup_hours": ref.UNUSUAL_PICKUP_HOURS_SQL,
    "base_activity_sessions": ref.BASE_ACTIVITY_SESSIONS_SQL,
    "yellow_trip_trace": ref.YELLOW_TRIP_TRACE_SQL,
}


LAYOUT_CASES = {
    "people_history": (people.people_history, ref.PEOPLE_HISTORY_SQL),
    "yellow_search_table": (layouts.yellow_search_table, ref.YELLOW_SEARCH_TABLE_SQL),
}


@pytest.mark.parametrize("folder", ["root", "odd_root"])
@pytest.mark.parametrize("name", sorted(LAYOUT_CASES))
def test_stored_table_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    job, sql = LAYOUT_CASES[name]
    assert_same_rows(job(spark, path), path, sql)


@pytest.mark.parametrize("folder", ["root", "odd_root"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), path, CASES[name])


def test_trace_joins_without_a_shuffle_and_splits_hot_keys(spark, small_root):
    from farebox.jobs import DATABASE

    plain = sorted(map(str, jobs.yellow_trip_trace(spark, small_root, buckets=4).collect()))
    names = [f"{DATABASE}.trace_raw_test", f"{DATABASE}.trace_fact_test"]
    raw = read_table(spark, small_root, "yellow_trips")
    from farebox.jobs.models import trip_facts_plan

    facts = trip_facts_plan(spark, small_root).where("service_type = 'Yellow'")
    tracing.store_trace_tables(raw, facts, *names, buckets=4, most_rows=1, shares=3)
    trace = tracing.trace_trips(*map(spark.table, names))
    assert "Exchange" not in trace._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, trace.collect())) == plain
    assert spark.table(names[0]).where("key_share > 0").count() > 0


def test_trips_count_on_full_minutes_and_across_midnight(spark):
    def at(*t):
        return dt.datetime(2019, 12, 31, *t)

    new_year = dt.datetime(2020, 1, 1)
    rows = [
        (1, at(23, 58, 30), new_year + dt.timedelta(minutes=1)),
        (1, at(10, 0, 0), at(10, 1, 0)), (1, at(10, 0, 1), at(10, 0, 59)), (1, at(10, 0, 0, 1), at(10, 1, 0, 1)),
        (2, at(5), at(5)), (2, at(5), None), (2, at(5), at(4)), (2, at(0), new_year + dt.timedelta(microseconds=1)),
    ]
    facts = spark.createDataFrame(rows, "pickup_locationid long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = sorted(tuple(r) for r in activity.trips_under_way(facts).collect())
    assert got == [(1, at(10, 0), 1), (1, at(10, 1), 1), (1, at(23, 59), 1), (1, new_year, 1)]


def test_planted_peak_is_the_only_unusual_hour(spark):
    monday = dt.datetime(2019, 1, 7, 8)
    rows = [(1, monday + dt.timedelta(weeks=w)) for w in range(51) for _ in range(3 + w % 2)]
    rows += [(1, monday + dt.timedelta(weeks=20))] * 12 + [(2, monday)]
    facts = spark.createDataFrame(rows, "pickup_locationid long, pickup_datetime timestamp_ntz")
    found = activity.unusual_pickup_hours(facts.repartition(5)).where("unusual").collect()
    assert [(r["locationid"], r["pickup_hour"], r["trips"]) for r in found] == [(1, monday + dt.timedelta(weeks=20), 15)]


def test_history_refuses_old_and_keyless_batches_and_repeats_nothing(spark):
    from farebox.jobs import DATABASE
    from farebox.session import ensure_database, run_dir
    from farebox.sinks import history
    from farebox.sinks.people import NullKeyError

    name = f"{ensure_database(spark, DATABASE)}.history_{uuid.uuid4().hex[:6]}"
    folder = run_dir(spark, "history-test")

    def load(number, *rows):
        batch = spark.createDataFrame(rows, "id long, name string")
        history.extend_history(spark, name, batch, number, "id", ["name"], ["name"], folder)
        return sorted(map(tuple, history.read_history(spark, name).collect()), key=str)

    assert load(1, (1, "a"), (2, None)) == [(1, "a", 1, None), (2, None, 1, None)]
    after = load(3, (1, "b"), (2, None), (3, "c"))
    assert after == [(1, "a", 1, 3), (1, "b", 3, None), (2, None, 1, None), (3, "c", 3, None)]
    assert load(3, (1, "b"), (2, None), (3, "c")) == after
    # Every current version ends at once.
    assert load(4, (1, "a"), (2, "x"), (3, "d"))[:3] == [(1, "a", 1, 3), (1, "a", 4, None), (1, "b", 3, 4)]
    with pytest.raises(ValueError):
        load(2, (1, "z"))
    with pytest.raises(NullKeyError):
        load(5, (None, "z"))


def test_search_by_any_column_skips_most_files(spark, root):
    table = layouts.yellow_search_table(spark, root, files=64)
    ranges = table.groupBy(F.input_file_name()).agg(
        *[f(c).alias(f"{n}_{c}") for c in ("pickup_date", "PULocationID", "DOLocationID") for n, f in (("low", F.min), ("high", F.max))]
    ).collect()
    assert len(ranges) == 64
    for column, value in (("pickup_date", dt.date(2019, 6, 5)), ("PULocationID", 50), ("PULocationID", 132), ("DOLocationID", 200)):
        read = sum(r[f"low_{column}"] <= value <= r[f"high_{column}"] for r in ranges)
        assert 0 < read <= 32, (column, value, read)


def test_summaries_lie_within_their_stated_error(spark, root):
    columns, exact = duckdb_rows(root, f"""
        SELECT pickup_locationid, p.period, CAST(date_trunc(p.period, pickup_datetime) AS DATE) AS start, count(*) AS trips,
               count(DISTINCT dispatching_base_num) AS bases,
               list((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7) FILTER (WHERE dropoff_datetime > pickup_datetime) AS minutes
        FROM ({FHV_FACTS_SQL}), (SELECT unnest(['day', 'month', 'year']) AS period) p GROUP BY 1, 2, 3""")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.fhv_zone_summaries(spark, root).collect()}
    assert got.keys() == {r[:3] for r in exact}
    for *key, trips, bases, minutes in exact:
        n, active, median, p90 = got[tuple(key)]
        assert n == trips and abs(active - bases) <= math.ceil(bases * 0.05)
        if not minutes:
            assert median is None and p90 is None
            continue
        for value, below, above in ((median, 0.47, 0.47), (p90, 0.87, 0.07)):
            assert sum(m <= value + 1e-9 for m in minutes) >= below * len(minutes)
            assert sum(m >= value - 1e-9 for m in minutes) >= above * len(minutes)


def land(df, path, parts, number):
    """Append one of ``parts`` hash parts of ``df`` to the files under ``path``."""
    part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    df.where(part == number).repartition(2).write.mode("append").parquet(path)


def test_streams_equal_the_whole_table_in_any_order(spark, small_root):
    from farebox.jobs import DATABASE
    from farebox.jobs.models import stage_green_trips
    from farebox.session import ensure_database, run_dir
    from farebox.streaming.base_sessions import run_base_sessions
    from farebox.streaming.green_staging import run_green_staging

    green, fhv = read_table(spark, small_root, "green_trips"), read_table(spark, small_root, "fhv_trips")
    staged = sorted(map(str, stage_green_trips(spark, small_root).collect()))
    sessions = sorted(map(str, jobs.base_activity_sessions(spark, small_root).collect()))
    for order in ((0, 1, 1), (1, 0)):
        base, table = run_dir(spark, "stream-test"), f"{ensure_database(spark, DATABASE)}.staged_{uuid.uuid4().hex[:6]}"
        for i, number in enumerate(order):
            # The same green trips may arrive twice without an effect.
            land(green, f"{base}/green", 2, number)
            got = run_green_staging(spark, f"{base}/green", green.schema, f"{base}/c1", f"{base}/kept", table)
            if order.index(number) == i:
                land(fhv, f"{base}/fhv", 2, number)
            found = run_base_sessions(spark, f"{base}/fhv", fhv.schema, f"{base}/c2", f"{base}/sessions")
        assert sorted(map(str, got.collect())) == staged
        assert sorted(map(str, found.collect())) == sessions
