"""Staging, facts and revenue on small hand-built trip tables with odd rows."""

import datetime as dt
from decimal import Decimal

from farebox.plans import facts, marts, revenue, staging, zones
from farebox.schemas import GREEN_TRIPS

T = dt.datetime


def green_rows(spark, rows):
    """Green trips from (vendor, pickup, pu, do, passengers, distance, total, payment) tuples."""
    full = []
    for v, p, pu, do, n, d, total, pay in rows:
        full.append(
            (v, p, p + dt.timedelta(minutes=10), "N", 1, pu, do, n, d, 10.0, 0.5, 0.5, 1.0, 0.0, None, 0.3, total, pay, 1, None)
        )
    return spark.createDataFrame(full, GREEN_TRIPS)


def yellow_from_green(df):
    renamed = df.withColumnsRenamed(
        {"lpep_pickup_datetime": "tpep_pickup_datetime", "lpep_dropoff_datetime": "tpep_dropoff_datetime"}
    )
    return renamed.drop("ehail_fee", "trip_type")


def zone_table(spark):
    return spark.createDataFrame(
        [("1", "Airfield", "Airfield", "Airports"), ("2", "Northbank", "Same Name", "Boro Zone"),
         ("3", "Northbank", "Same Name", "Boro Zone"), (" 4 ", "Unknown", "NA", None), ("5", None, "Nowhere", None)],
        "LocationID string, Borough string, Zone string, service_zone string",
    )


def test_dedup_keeps_first_by_remaining_columns_under_any_partitioning(spark):
    rows = [
        (1, T(2019, 1, 5, 8), 1, 2, 2, 3.0, 20.0, 1),
        (1, T(2019, 1, 5, 8), 1, 2, 1, 3.0, 20.0, 1),  # same key: the smaller passenger count sorts first
        (1, T(2019, 1, 5, 8), 1, 2, 1, 3.0, 20.0, 1),  # exact repeat collapses
        (None, T(2019, 1, 5, 8), 1, 2, 1, 3.0, 20.0, 1),  # no vendor: dropped
    ]
    raw = green_rows(spark, rows)
    expected = None
    for n in (1, 3, 7):
        got = staging.stage_green(raw.repartition(n)).collect()
        assert len(got) == 1
        assert got[0]["passenger_count"] == 1
        expected = expected or got
        assert got == expected


def test_staged_columns_and_payment(spark):
    raw = green_rows(spark, [(2, T(2019, 2, 1, 9), 1, 2, 1, float("nan"), 12.345, None)])
    row = staging.stage_green(raw).first()
    assert row["payment_type"] == 0 and row["payment_type_description"] == "EMPTY"
    assert row["trip_distance"] is None
    assert row["total_amount"] == Decimal("12.345000000")
    assert len(row["tripid"]) == 32


def test_yellow_constants(spark):
    raw = yellow_from_green(green_rows(spark, [(1, T(2019, 3, 1), 1, 2, 1, 1.0, 5.0, 6)]))
    row = staging.stage_yellow(raw).first()
    assert row["trip_type"] == 1 and row["ehail_fee"] == Decimal(0)
    assert row["payment_type_description"] == "Voided trip"


def test_same_key_in_both_services_gives_two_facts_with_one_tripid(spark):
    g = green_rows(spark, [(1, T(2019, 4, 1, 7), 1, 2, 1, 1.0, 5.0, 1)])
    y = yellow_from_green(g)
    f = facts.trip_facts(staging.stage_green(g), staging.stage_yellow(y), zones.zone_dimension(zone_table(spark)))
    rows = f.collect()
    assert sorted(r["service_type"] for r in rows) == ["Green", "Yellow"]
    assert len({r["tripid"] for r in rows}) == 1


def test_unknown_absent_null_borough_and_null_zone_ids_drop(spark):
    g = green_rows(
        spark,
        [
            (1, T(2019, 4, 1, 7), 1, 2, 1, 1.0, 5.0, 1),  # kept
            (1, T(2019, 4, 1, 8), 4, 2, 1, 1.0, 5.0, 1),  # Unknown borough
            (1, T(2019, 4, 1, 9), 1, 99, 1, 1.0, 5.0, 1),  # absent from lookup
            (1, T(2019, 4, 1, 10), 5, 2, 1, 1.0, 5.0, 1),  # NULL borough
            (1, T(2019, 4, 1, 11), None, 2, 1, 1.0, 5.0, 1),  # NULL id
        ],
    )
    f = facts.trip_facts(staging.stage_green(g), staging.stage_yellow(yellow_from_green(g.limit(0))), zones.zone_dimension(zone_table(spark)))
    assert f.count() == 1


def test_zone_dimension_relabels_case_sensitively(spark):
    z = spark.createDataFrame([("1", "B", "Z", "Boro Zone"), ("2", "B", "Z", "boro Zone"), ("3", "B", "Z", None)],
                              "LocationID string, Borough string, Zone string, service_zone string")
    got = [r["service_zone"] for r in zones.zone_dimension(z).orderBy("locationid").collect()]
    assert got == ["Green Zone", "boro Zone", None]


def test_monthly_mart_groups_shared_zone_names_and_reconciles(spark):
    g = green_rows(
        spark,
        [
            (1, T(2019, 5, 1, 7), 2, 1, 1, 1.0, 5.25, 1),
            (1, T(2019, 5, 2, 7), 3, 1, 3, 2.0, 4.75, 1),
            (2, T(2019, 6, 2, 7), 3, 1, None, 2.0, 1.0, 1),
        ],
    )
    f = facts.trip_facts(staging.stage_green(g), staging.stage_yellow(yellow_from_green(g.limit(0))), zones.zone_dimension(zone_table(spark)))
    mart = marts.monthly_zone_revenue(f)
    may = mart.where("revenue_month = timestamp_ntz'2019-05-01 00:00:00'").first()
    assert may["revenue_zone"] == "Same Name" and may["total_monthly_trips"] == 2
    assert may["revenue_monthly_total_amount"] == Decimal("10.000000000")
    assert may["revenue_monthly_ehail_fee"] is None
    assert may["avg_monthly_passenger_count"] == 2.0 and may["avg_monthly_trip_distance"] == 1.5
    assert all(r["matches"] for r in marts.fact_mart_reconciliation(f, mart).collect())


def test_hourly_revenue_bounds_and_rounding(spark):
    g = green_rows(
        spark,
        [
            (1, T(2019, 1, 1, 0, 0, 0), 7, 1, 1, 1.0, 100.0, 1),  # exactly the new year: dropped
            (1, T(2019, 1, 1, 0, 0, 1), 7, 1, 1, 1.0, 2.5, 1),
            (2, T(2019, 1, 1, 0, 59, 59), 7, 1, 1, 1.0, 10.49, 1),
            (2, T(2019, 1, 1, 0, 30), None, 1, 1, 1.0, 1.0, 1),  # NULL zone is its own group
        ],
    )
    out = {r["zone"]: r for r in revenue.hourly_zone_revenue(g, "lpep_pickup_datetime").collect()}
    assert out[7]["revenue"] == Decimal(13) and out[7]["number_of_records"] == 2
    assert out[7]["pickup_datetime"] == T(2019, 1, 1, 0)
    assert out[None]["number_of_records"] == 1


def test_fhv_staging_year_bounds(spark):
    from farebox.schemas import FHV_TRIPS

    raw = spark.createDataFrame(
        [("B1", T(2019, 1, 1), None, 1, 2, None, "b1 "), ("B2", T(2020, 1, 1), None, 1, 2, None, None),
         ("B3", T(2018, 12, 31, 23, 59, 59), None, 1, 2, None, None), ("B4", None, None, None, None, "1", None)],
        FHV_TRIPS,
    )
    rows = staging.stage_fhv(raw).collect()
    assert [r["dispatching_base_num"] for r in rows] == ["B1"]
    assert rows[0]["affiliated_base_number"] == "b1 " and rows[0]["pickup_year"] == 2019


def test_cap_rows_only_in_test_run_mode(spark):
    g = green_rows(spark, [(v, T(2019, 1, d, 1), 1, 2, 1, 1.0, 1.0, 1) for v in (2, 1) for d in (3, 1, 2)])
    staged = staging.stage_green(g)
    capped = staging.cap_rows(staged, 2).collect()
    assert [(r["vendorid"], r["pickup_datetime"].day) for r in capped] == [(1, 1), (1, 2)]
    assert staging.cap_rows(staged, 2, enabled=False).count() == 6


def test_zone_seed_rejects_non_integer_keys(spark):
    import pytest

    bad = spark.createDataFrame([("1", "B", "Z", None), ("1.0", "B", "Z", None)],
                                "LocationID string, Borough string, Zone string, service_zone string")
    with pytest.raises(Exception, match="not integer text"):
        zones.load_zone_seed(bad).collect()
    ok = spark.createDataFrame([("\t7\u2003\r\n", "B", "Z", None)], "LocationID string, Borough string, Zone string, service_zone string")
    assert zones.load_zone_seed(ok).first()["locationid"] == 7


def test_side_by_side_matches_join_of_hourly_results(spark, root):
    from farebox.jobs import inputs

    green, yellow = inputs.raw_green(spark, root), inputs.raw_yellow(spark, root)
    joined = revenue.hourly_service_revenue(
        revenue.hourly_zone_revenue(green, "lpep_pickup_datetime"), revenue.hourly_zone_revenue(yellow, "tpep_pickup_datetime")
    )
    single = revenue.hourly_services_side_by_side(green, yellow)
    assert sorted(map(tuple, single.collect())) == sorted(map(tuple, joined.collect()))
