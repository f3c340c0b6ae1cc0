"""Jobs that store tables return, read back, exactly what their reference SQL states."""

import pytest

from farebox import jobs
from farebox.plans import reference_sql as ref
from tests.oracle import assert_same_rows

CASES = {
    "custom_transform_with_checks": ref.CUSTOM_TRANSFORM_WITH_CHECKS_SQL,
    "green_csv_months": ref.GREEN_CSV_MONTHS_SQL,
    "csv_bad_rows_quarantine": ref.CSV_BAD_ROWS_QUARANTINE_SQL,
    "csv_to_database": ref.CSV_TO_DATABASE_SQL,
    "green_etl_fan_out": ref.GREEN_ETL_FAN_OUT_SQL,
    "land_monthly_files_once": ref.LAND_MONTHLY_FILES_ONCE_SQL,
    "rewrite_pickup_days": ref.REWRITE_PICKUP_DAYS_SQL,
    "guarded_partition_scan": ref.GUARDED_PARTITION_SCAN_SQL,
    "partition_by_pickup_day": ref.PARTITION_BY_PICKUP_DAY_SQL,
    "partition_by_location_range": ref.PARTITION_BY_LOCATION_RANGE_SQL,
    "partition_by_load_date": ref.PARTITION_BY_LOAD_DATE_SQL,
    "expire_old_partitions": ref.EXPIRE_OLD_PARTITIONS_SQL,
    "table_replace": ref.TABLE_REPLACE_SQL,
    "table_partition_cluster": ref.TABLE_PARTITION_CLUSTER_SQL,
    "monthly_clustered_trips": ref.MONTHLY_CLUSTERED_TRIPS_SQL,
    "external_table_parquet": ref.EXTERNAL_TABLE_PARQUET_SQL,
    "layout_comparison": ref.LAYOUT_COMPARISON_SQL,
    "list_namespace_tables": ref.LIST_NAMESPACE_TABLES_SQL,
    "people_append_evolve": ref.PEOPLE_APPEND_EVOLVE_SQL,
    "people_merge_upsert": ref.PEOPLE_MERGE_UPSERT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_table_job_matches_reference_sql(spark, root, name):
    assert_same_rows(getattr(jobs, name)(spark, root), root, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_table_job_on_odd_tables(spark, odd_root, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_root), odd_root, CASES[name])


def test_guarded_scan_refuses_unbounded_read(spark, small_root):
    with pytest.raises(ValueError):
        jobs.guarded_partition_scan(spark, small_root, first=None, last=None)


def test_fan_out_twice_leaves_sinks_as_after_one_run(spark, small_root):
    from farebox.session import run_dir

    out = run_dir(spark, "fan-out-test")
    once = sorted(jobs.green_etl_fan_out(spark, small_root, out_dir=out).collect())
    twice = sorted(jobs.green_etl_fan_out(spark, small_root, out_dir=out).collect())
    assert once == twice
    assert sorted(spark.read.parquet(f"{out}/single").collect()) == once


def test_quality_report_can_stop_the_run(spark, root):
    from farebox.quality import QualityError

    report = jobs.staging_quality_report(spark, root).collect()
    failed = [r for r in report if r["status"] == "fail"]
    assert [(r["model"], r["column_name"]) for r in failed] == [("green", "dropoff_locationid")]
    with pytest.raises(QualityError):
        jobs.staging_quality_report(spark, root, stop_on_error=True)


def test_load_for_date_replaces_only_that_date(spark):
    import uuid

    from farebox.session import ensure_database

    name = f"{ensure_database(spark, 'farebox_test')}.loads_{uuid.uuid4().hex[:6]}"
    day1 = spark.createDataFrame([("a", 1)], "file_name string, line_no bigint")
    day2 = spark.createDataFrame([("b", 1)], "file_name string, line_no bigint")
    jobs.load_for_date(day1, name, "2020-01-01")
    jobs.load_for_date(day2, name, "2020-01-02")
    jobs.load_for_date(day2, name, "2020-01-02")
    rows = sorted((r["file_name"], str(r["load_date"])) for r in spark.table(name).collect())
    assert rows == [("a", "2020-01-01"), ("b", "2020-01-02")]


def test_mart_build_leaves_views_and_tables(spark, small_root):
    mart = jobs.monthly_zone_revenue(spark, small_root)
    names = {t.name for t in spark.catalog.listTables(jobs.DATABASE)}
    assert {"dim_zones", "fact_trips", "dm_monthly_zone_revenue"} <= names
    views = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    assert {"stg_green_tripdata", "stg_yellow_tripdata"} <= views
    assert mart.count() == spark.table(f"{jobs.DATABASE}.dm_monthly_zone_revenue").count() > 0
