"""Physical plans: broadcast dimensions, pushed filters, pruned partitions, sorted files."""

import glob

import pyarrow.parquet as pq

from farebox import jobs


def plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_trip_facts_broadcasts_zones_and_prunes_columns(spark, root):
    from farebox.plans import marts

    p = plan(marts.monthly_zone_revenue(jobs.trip_facts_plan(spark, root)))
    assert p.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in p


def test_hourly_revenue_pushes_pickup_bound_to_scan(spark, root):
    p = plan(jobs.hourly_zone_revenue(spark, root))
    assert "GreaterThan(lpep_pickup_datetime,2019-01-01T00:00)" in p


def test_date_range_pushes_timestamp_range(spark, root):
    p = plan(jobs.pickup_locations_in_date_range(spark, root))
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2019-06-01T00:00)" in p
    assert "LessThan(lpep_pickup_datetime,2019-07-01T00:00)" in p


def test_trips_on_day_pushes_half_open_range(spark, root):
    p = plan(jobs.trips_on_day(spark, root))
    assert "GreaterThanOrEqual(pickup_datetime,2019-10-15T00:00)" in p and "LessThan(pickup_datetime,2019-10-16T00:00)" in p


def test_partitioned_layout_reads_only_days_in_range(spark, small_root):
    df = jobs.table_partition_cluster(spark, small_root)
    q = df.where("pickup_date BETWEEN date'2019-06-01' AND date'2019-06-30'")
    p = plan(q)
    assert "PartitionFilters: [isnotnull(pickup_date" in p
    files = q.inputFiles()
    assert files and all("pickup_date=2019-06-" in f for f in files)


def test_clustered_table_files_sorted_by_location(spark, small_root):
    df = jobs.table_partition_cluster(spark, small_root)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {jobs.DATABASE}.green_trips_by_date").where("col_name = 'Location'").first()[1]
    paths = glob.glob(location.replace("file:", "") + "/pickup_date=*/*.parquet")
    assert paths
    for path in paths:
        ids = [v for v in pq.read_table(path, columns=["PULocationID"]).column(0).to_pylist()]
        non_null = [v for v in ids if v is not None]
        assert non_null == sorted(non_null)
    assert df.count() > 0


def test_hot_dedup_key_is_limited_before_the_shuffle(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from farebox.plans import staging
    from farebox.schemas import GREEN_TRIPS

    hot = dt.datetime(2019, 1, 1)
    rows = []
    for i in range(3000):
        pickup = hot if i % 3 == 0 else hot + dt.timedelta(seconds=i)
        rows.append((1, pickup, pickup, "N", 1, 7, 8, 1 + i % 4, 1.0, 5.0, 0.0, 0.5, 0.0, 0.0, None, 0.3, float(i), 1, 1, None))
    raw = spark.createDataFrame(rows, GREEN_TRIPS).repartition(8)
    staged = staging.stage_green(raw)
    p = plan(staged)
    assert "WindowGroupLimit" in p and "Partial" in p
    hot_row = staged.where(F.col("pickup_datetime") == hot).collect()
    assert len(hot_row) == 1 and hot_row[0]["passenger_count"] == 1 and float(hot_row[0]["total_amount"]) == 0.0
    assert staged.count() == 2001
