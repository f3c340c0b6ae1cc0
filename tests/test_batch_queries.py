"""Every batch query matches its reference SQL run by DuckDB over the same tables."""

import pytest

from farebox import jobs
from farebox.plans import reference_sql as ref
from tests.oracle import assert_same_rows

CASES = {
    "stage_green_trips": ref.STAGED_GREEN_TRIPS_SQL,
    "stage_yellow_trips": ref.STAGED_YELLOW_TRIPS_SQL,
    "stage_fhv_trips": ref.STAGED_FHV_TRIPS_SQL,
    "staging_test_run": ref.STAGING_TEST_RUN_SQL,
    "seed_load": ref.ZONE_SEED_SQL,
    "zone_dimension": ref.ZONE_DIMENSION_SQL,
    "trip_facts": ref.TRIP_FACTS_SQL,
    "fhv_facts": ref.FHV_FACTS_SQL,
    "monthly_zone_revenue": ref.MONTHLY_ZONE_REVENUE_SQL,
    "fact_mart_reconciliation": ref.FACT_MART_RECONCILIATION_SQL,
    "monthly_trips_by_service": ref.MONTHLY_TRIPS_BY_SERVICE_SQL,
    "hourly_zone_revenue": ref.HOURLY_GREEN_REVENUE_SQL,
    "hourly_service_revenue": ref.HOURLY_SERVICE_REVENUE_SQL,
    "zone_pickup_counts": ref.ZONE_PICKUP_COUNTS_SQL,
    "least_frequent_zones": ref.LEAST_FREQUENT_ZONES_SQL,
    "count_trips": ref.COUNT_TRIPS_SQL,
    "zero_fare_count": ref.ZERO_FARE_COUNT_SQL,
    "count_distinct_pickup_locations": ref.COUNT_DISTINCT_PICKUP_LOCATIONS_SQL,
    "pickup_locations_in_date_range": ref.PICKUP_LOCATIONS_IN_DATE_RANGE_SQL,
    "clean_green_trips": ref.CLEAN_GREEN_TRIPS_SQL,
    "distinct_vendors": ref.DISTINCT_VENDORS_SQL,
    "check_positive_cleaning": ref.CHECK_POSITIVE_CLEANING_SQL,
    "trips_on_day": ref.TRIPS_ON_DAY_SQL,
    "longest_trip": ref.LONGEST_TRIP_SQL,
    "check_not_null_vendor": ref.CHECK_NOT_NULL_VENDOR_SQL,
    "check_unique_tripid": ref.CHECK_UNIQUE_TRIPID_SQL,
    "check_payment_codes": ref.CHECK_PAYMENT_CODES_SQL,
    "check_zone_relationships": ref.CHECK_ZONE_RELATIONSHIPS_SQL,
    "staging_quality_report": ref.STAGING_QUALITY_REPORT_SQL,
    "payment_type_labels": ref.PAYMENT_TYPE_LABELS_SQL,
    "monthly_revenue_by_borough": ref.MONTHLY_REVENUE_BY_BOROUGH_SQL,
    "fhv_base_affiliation": ref.FHV_BASE_AFFILIATION_SQL,
    "zone_skew_report": ref.ZONE_SKEW_REPORT_SQL,
    "trip_timestamp_anomalies": ref.TRIP_TIMESTAMP_ANOMALIES_SQL,
    "fhv_monthly_zone_trips": ref.FHV_MONTHLY_ZONE_TRIPS_SQL,
    "tip_share_by_payment": ref.TIP_SHARE_BY_PAYMENT_SQL,
    "zone_demand_profile": ref.ZONE_DEMAND_PROFILE_SQL,
    "zone_travel_times": ref.ZONE_TRAVEL_TIMES_SQL,
    "trip_load_funnel": ref.TRIP_LOAD_FUNNEL_SQL,
    "build_all_models": ref.BUILD_ALL_MODELS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, name):
    assert_same_rows(getattr(jobs, name)(spark, root), root, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables_match_reference_sql(spark, odd_root, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_root), odd_root, CASES[name])


def test_hourly_yellow_matches(spark, root):
    assert_same_rows(jobs.hourly_zone_revenue(spark, root, "yellow"), root, ref.HOURLY_YELLOW_REVENUE_SQL)


def test_approx_distinct_within_five_percent(spark, root):
    exact = jobs.count_distinct_pickup_locations(spark, root).first()["n"]
    approx = jobs.approx_distinct_pickup_locations(spark, root).first()["approx_n"]
    assert abs(approx - exact) <= 0.05 * exact
