"""Jobs that store trips in partitioned folders and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.inputs import DATABASE, raw_green, raw_lines, raw_yellow
from farebox.plans import cleaning
from farebox.session import ensure_database, run_dir
from farebox.sinks import files as file_sinks
from farebox.sinks import curve, tables
from farebox.sinks.tables import load_partitions


def _clean_green_folder(spark: SparkSession, root: str, path: str) -> None:
    file_sinks.write_partitioned(cleaning.clean_green(raw_green(spark, root)), path, ["lpep_pickup_date"], replace="all")


def rewrite_pickup_days(
    spark: SparkSession, root: str, first: str = "2019-07-01", last: str = "2019-07-07"
) -> DataFrame:
    """Write cleaned green trips by pickup date, then rewrite the days in [first, last] only."""
    path = f"{run_dir(spark, 'green-by-date')}/trips"
    _clean_green_folder(spark, root, path)
    d = F.col("lpep_pickup_date")
    days = cleaning.clean_green(raw_green(spark, root)).where(
        d.between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    )
    file_sinks.write_partitioned(days, path, ["lpep_pickup_date"], replace="touched")
    return spark.read.parquet(path)


def guarded_partition_scan(
    spark: SparkSession, root: str, first: str | None = "2019-06-01", last: str | None = "2019-06-30"
) -> DataFrame:
    """Cleaned green trips by pickup date, read only with both date bounds given."""
    path = f"{run_dir(spark, 'green-by-date')}/trips"
    _clean_green_folder(spark, root, path)
    return file_sinks.guarded_read(spark, path, "lpep_pickup_date", first, last)


def partition_by_pickup_day(spark: SparkSession, root: str, name: str = "yellow_trips_by_day") -> DataFrame:
    """Yellow trips in a managed table with one partition per pickup date, replacing an earlier load."""
    df = raw_yellow(spark, root).withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    return tables.partitioned_clustered_table(df, f"{ensure_database(spark, DATABASE)}.{name}", "pickup_date")


def partition_by_location_range(
    spark: SparkSession, root: str, lo: int = 0, hi: int = 270, step: int = 10, name: str = "yellow_trips_by_location"
) -> DataFrame:
    """Yellow trips in a managed table by fixed-width pickup location ranges.

    NULL ids have a partition of their own, as do ids outside [lo, hi).
    """
    df = raw_yellow(spark, root).withColumn("location_bucket", file_sinks.range_bucket("PULocationID", lo, hi, step))
    return tables.partitioned_clustered_table(df, f"{ensure_database(spark, DATABASE)}.{name}", "location_bucket")


def _load_date_table(spark: SparkSession, root: str, name: str) -> str:
    full_name = f"{ensure_database(spark, DATABASE)}.{name}"
    lines = raw_lines(spark, root).withColumn("load_date", F.to_date("arrived_at"))
    tables.partitioned_clustered_table(lines, full_name, "load_date")
    return full_name


def load_for_date(df: DataFrame, name: str, load_date: str, column: str = "load_date") -> DataFrame:
    """Load one delivery into table ``name`` under ``load_date``, replacing that date's partition."""
    return load_partitions(df.withColumn(column, F.lit(load_date).cast("date")), name, column)


def partition_by_load_date(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines stored with one partition per load date (the arrival's date).

    All deliveries load in one write, which replaces an earlier table; later ones
    can follow one by one through :func:`load_for_date`.
    """
    return spark.table(_load_date_table(spark, root, "trip_lines_by_load_date"))


def expire_old_partitions(
    spark: SparkSession, root: str, days: int = 3, as_of: str = "2020-01-14"
) -> DataFrame:
    """The load-date table after dropping partitions older than ``as_of - days``."""
    name = _load_date_table(spark, root, "recent_trip_lines")
    tables.expire_partitions(spark, name, "load_date", as_of, days)
    return spark.table(name)


def table_replace(spark: SparkSession, root: str, name: str = "green_trips_table") -> DataFrame:
    """Green trips copied into a managed table, replacing any earlier one of that name."""
    return tables.replace_table(raw_green(spark, root), f"{ensure_database(spark, DATABASE)}.{name}")


def table_partition_cluster(spark: SparkSession, root: str, name: str = "green_trips_by_date") -> DataFrame:
    """Green trips in a managed table partitioned by pickup date, ordered by pickup location."""
    df = raw_green(spark, root).withColumn("pickup_date", F.to_date("lpep_pickup_datetime"))
    return tables.partitioned_clustered_table(df, f"{ensure_database(spark, DATABASE)}.{name}", "pickup_date", "PULocationID")


def monthly_clustered_trips(
    spark: SparkSession,
    root: str,
    grain: str = "month",
    cluster_by: tuple[str, ...] = ("VendorID", "PULocationID"),
    name: str = "yellow_trips_by_period",
) -> DataFrame:
    """Yellow trips in a managed table partitioned by pickup period, ordered by ``cluster_by`` in each file.

    ``grain`` is 'day', 'month' or 'year'; take the coarsest that still prunes
    well, since partitions far below a gigabyte cost more to list than they save.
    """
    day = F.to_date("tpep_pickup_datetime")
    periods = {"day": day, "month": F.trunc(day, "month"), "year": F.trunc(day, "year")}
    if grain not in periods:
        raise ValueError(f"grain must be one of {sorted(periods)}, not {grain!r}")
    df = raw_yellow(spark, root).withColumn("pickup_period", periods[grain])
    return tables.partitioned_clustered_table(df, f"{ensure_database(spark, DATABASE)}.{name}", "pickup_period", *cluster_by)


def yellow_search_table(
    spark: SparkSession, root: str, files: int | None = None, name: str = "yellow_trips_searchable"
) -> DataFrame:
    """Yellow trips in a managed table that a search by pickup date, pickup or dropoff location alone reads in part.

    ``files`` defaults to the number of shuffle partitions; files of some hundred megabytes suit large tables.
    """
    df = raw_yellow(spark, root).withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = ["pickup_date", "PULocationID", "DOLocationID"]
    return curve.curve_clustered_table(df, f"{ensure_database(spark, DATABASE)}.{name}", columns, files)


def external_table_parquet(spark: SparkSession, root: str, name: str = "green_trips_external") -> DataFrame:
    """The green trip Parquet files named as an unmanaged table; nothing is copied."""
    from farebox.sources import table_path

    return tables.external_table(spark, f"{ensure_database(spark, DATABASE)}.{name}", table_path(root, "green_trips"))


def layout_comparison(
    spark: SparkSession, root: str, first: str = "2019-06-01", last: str = "2019-06-30"
) -> DataFrame:
    """Distinct pickup locations in a date range, counted on the plain and the date-partitioned copy.

    The partitioned read filters the partition column, so only folders of
    dates in the range are listed and read; the plain read scans every file.
    """
    plain = table_replace(spark, root)
    partitioned = table_partition_cluster(spark, root)
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    n_plain = plain.where(F.to_date("lpep_pickup_datetime").between(lo, hi)).select("PULocationID").distinct()
    n_part = partitioned.where(F.col("pickup_date").between(lo, hi)).select("PULocationID").distinct()
    return n_plain.agg(F.count(F.lit(1)).alias("n_locations")).select(F.lit("plain").alias("layout"), "n_locations").unionByName(
        n_part.agg(F.count(F.lit(1)).alias("n_locations")).select(F.lit("partitioned").alias("layout"), "n_locations")
    )


RAW_TABLES = ("green_trips", "yellow_trips", "fhv_trips", "taxi_zones", "trip_csv_lines", "person_batches")


def list_namespace_tables(spark: SparkSession, root: str, namespace: str = "trips_raw") -> DataFrame:
    """Register the raw tables in a namespace, list it, and read each table by name.

    One row per table: namespace, table name and row count (counts come from
    Parquet footers, so no table is scanned in full).
    """
    from farebox.sources import table_path

    ensure_database(spark, namespace)
    for t in RAW_TABLES:
        tables.external_table(spark, f"{namespace}.{t}", table_path(root, t))
    previous = spark.catalog.currentDatabase()
    try:
        listed = tables.namespace_tables(spark, namespace).select("tableName").collect()
        # Read each table by its bare name, as a user of the selected namespace would.
        counts = [(namespace, r["tableName"], spark.table(r["tableName"]).count()) for r in listed]
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return spark.createDataFrame(counts, "namespace string, table_name string, rows bigint")
