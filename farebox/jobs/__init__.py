"""Jobs over a folder of trip tables.

Each job takes a SparkSession and the folder holding the tables
(``<root>/<name>.parquet``), builds its plan from the library and returns the
result as a DataFrame. Jobs that store tables write them under the folder
named by ``spark.checkpoint.dir`` and return what they read back.
"""

from farebox.jobs.inputs import DATABASE, store_table
from farebox.jobs.models import (
    stage_green_trips,
    stage_yellow_trips,
    stage_fhv_trips,
    staging_test_run,
    zone_dimension,
    trip_facts_plan,
    fhv_facts_plan,
    trip_facts,
    fhv_facts,
    monthly_zone_revenue,
    fhv_monthly_zone_trips,
    tip_share_by_payment,
    dropoff_zone_flows,
    zone_demand_profile,
    zone_travel_times,
    trip_load_funnel,
    build_all_models,
    fact_mart_reconciliation,
    monthly_trips_by_service,
    monthly_revenue_by_borough,
    fhv_base_affiliation,
    hourly_zone_revenue,
    hourly_service_revenue,
    seed_load,
    zone_pickup_counts,
    least_frequent_zones,
)
from farebox.jobs.checks import (
    check_not_null_vendor,
    check_unique_tripid,
    ACCEPTED_PAYMENT_CODES,
    check_payment_codes,
    check_zone_relationships,
    staging_tests,
    staging_quality_report,
    assert_clean,
    apply_with_checks,
    custom_transform_with_checks,
)
from farebox.jobs.analytics import (
    count_trips,
    zero_fare_count,
    count_distinct_pickup_locations,
    approx_distinct_pickup_locations,
    pickup_locations_in_date_range,
    clean_green_trips,
    distinct_vendors,
    check_positive_cleaning,
    trips_on_day,
    longest_trip,
    payment_type_labels,
    trip_timestamp_anomalies,
    zone_skew_report,
)
from farebox.jobs.ingest import (
    GREEN_MONTHS,
    green_csv_months,
    csv_bad_rows_quarantine,
    csv_to_database,
    green_etl_fan_out,
    land_monthly_files_once,
    CSV_TABLE_OPTIONS,
    scan_csv_groups_inferred,
    scan_csv_inferred,
    scan_fhv_csv_typed,
    scan_fhv_csv_strings,
    fhv_csv_table,
    fhv_csv_to_even_parquet,
)
from farebox.jobs.layouts import (
    rewrite_pickup_days,
    guarded_partition_scan,
    partition_by_pickup_day,
    partition_by_location_range,
    load_partitions,
    load_for_date,
    partition_by_load_date,
    expire_old_partitions,
    table_replace,
    table_partition_cluster,
    monthly_clustered_trips,
    external_table_parquet,
    layout_comparison,
    RAW_TABLES,
    list_namespace_tables,
)
from farebox.jobs.people import (
    ingest_person_records,
    people_age_totals,
    people_append_evolve,
    people_order,
    people_merge_upsert,
)

__all__ = [
    "ACCEPTED_PAYMENT_CODES",
    "CSV_TABLE_OPTIONS",
    "DATABASE",
    "store_table",
    "GREEN_MONTHS",
    "RAW_TABLES",
    "apply_with_checks",
    "approx_distinct_pickup_locations",
    "assert_clean",
    "build_all_models",
    "check_not_null_vendor",
    "check_payment_codes",
    "check_positive_cleaning",
    "check_unique_tripid",
    "check_zone_relationships",
    "clean_green_trips",
    "count_distinct_pickup_locations",
    "count_trips",
    "csv_bad_rows_quarantine",
    "csv_to_database",
    "custom_transform_with_checks",
    "distinct_vendors",
    "dropoff_zone_flows",
    "expire_old_partitions",
    "external_table_parquet",
    "fact_mart_reconciliation",
    "fhv_base_affiliation",
    "fhv_csv_table",
    "fhv_csv_to_even_parquet",
    "fhv_facts",
    "fhv_monthly_zone_trips",
    "fhv_facts_plan",
    "green_csv_months",
    "green_etl_fan_out",
    "guarded_partition_scan",
    "hourly_service_revenue",
    "hourly_zone_revenue",
    "ingest_person_records",
    "land_monthly_files_once",
    "layout_comparison",
    "least_frequent_zones",
    "list_namespace_tables",
    "load_for_date",
    "load_partitions",
    "longest_trip",
    "monthly_clustered_trips",
    "monthly_revenue_by_borough",
    "monthly_trips_by_service",
    "monthly_zone_revenue",
    "partition_by_load_date",
    "partition_by_location_range",
    "partition_by_pickup_day",
    "payment_type_labels",
    "people_age_totals",
    "people_append_evolve",
    "people_merge_upsert",
    "people_order",
    "pickup_locations_in_date_range",
    "rewrite_pickup_days",
    "scan_csv_groups_inferred",
    "scan_csv_inferred",
    "scan_fhv_csv_strings",
    "scan_fhv_csv_typed",
    "seed_load",
    "stage_fhv_trips",
    "stage_green_trips",
    "stage_yellow_trips",
    "staging_quality_report",
    "staging_test_run",
    "staging_tests",
    "table_partition_cluster",
    "table_replace",
    "tip_share_by_payment",
    "trip_facts",
    "trip_facts_plan",
    "trip_load_funnel",
    "trip_timestamp_anomalies",
    "trips_on_day",
    "zero_fare_count",
    "zone_demand_profile",
    "zone_dimension",
    "zone_pickup_counts",
    "zone_skew_report",
    "zone_travel_times",
]
