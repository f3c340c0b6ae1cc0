"""Jobs over delivered CSV data: typed loads, quarantine, exports, landing and CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from farebox import operators as ops
from farebox.jobs.checks import assert_clean
from farebox.jobs.inputs import DATABASE, raw_lines
from farebox.plans import cleaning
from farebox.schemas import FHV_TRIPS, GREEN_TRIPS
from farebox.session import ensure_database, run_dir
from farebox.sinks import files as file_sinks
from farebox.sinks import tables
from farebox.sinks.jdbc import write_jdbc
from farebox.sinks.landing import land_deliveries
from farebox.sources import csv, delivered

log = logging.getLogger(__name__)


GREEN_MONTHS = ("2019-10", "2019-11", "2019-12")


def green_csv_months(spark: SparkSession, root: str, months: tuple[str, ...] = GREEN_MONTHS) -> DataFrame:
    """Green CSV files of ``months`` (earliest deliveries) as one typed table, bound by header name."""
    lines = delivered.earliest_deliveries(delivered.service_lines(raw_lines(spark, root), "green", months))
    return delivered.typed_rows(delivered.parse_delivered_lines(lines, GREEN_TRIPS), GREEN_TRIPS)


def csv_bad_rows_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validate every delivered data line; store good lines typed and failing lines in quarantine.

    Returns the quarantine table read back.
    """
    out = run_dir(spark, "csv-validation")
    lines = delivered.earliest_deliveries(raw_lines(spark, root))
    quarantine = None
    for service, schema in (("green", GREEN_TRIPS), ("fhv", FHV_TRIPS)):
        parsed = delivered.parse_delivered_lines(delivered.service_lines(lines, service), schema)
        delivered.valid_rows(parsed, schema).write.mode("errorifexists").parquet(f"{out}/{service}_trips")
        bad = delivered.quarantined(parsed)
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def _valid_green_lines(spark: SparkSession, root: str, months: tuple[str, ...] | None) -> DataFrame:
    lines = delivered.earliest_deliveries(delivered.service_lines(raw_lines(spark, root), "green", months))
    return delivered.valid_rows(delivered.parse_delivered_lines(lines, GREEN_TRIPS), GREEN_TRIPS)


def csv_to_database(
    spark: SparkSession, root: str, jdbc_url: str | None = None, table: str = "green_taxi_data"
) -> DataFrame:
    """Green CSV rows, lower-cased, as one run appends them to a database table.

    Lines that fail validation are left out. With ``jdbc_url`` the rows are
    appended to ``table`` in batches of 100,000 (created on first use).
    """
    rows = ops.lowercase_columns(_valid_green_lines(spark, root, None))
    if jdbc_url:
        write_jdbc(rows, jdbc_url, table, mode="append")
    return rows


def green_etl_fan_out(
    spark: SparkSession,
    root: str,
    months: tuple[str, ...] = GREEN_MONTHS,
    jdbc_url: str | None = None,
    table: str = "green_taxi",
    out_dir: str | None = None,
) -> DataFrame:
    """Load green CSV months, clean and check once, then export to up to three sinks.

    The parsed lines are checkpointed once to the shared folder, so the
    checks, the quarantine and every sink read them without parsing again.
    Checks run before any write; a failure writes nothing. Then lines that
    fail validation go to ``quarantine`` and the cleaned rows to the sinks:
    the database ``table`` (replaced, when ``jdbc_url`` is given), one Parquet
    file, and a folder partitioned by ``lpep_pickup_date`` in which only touched
    dates are replaced. Returns the partitioned folder read back.
    """
    out_dir = out_dir or run_dir(spark, "green-etl")
    lines = delivered.earliest_deliveries(delivered.service_lines(raw_lines(spark, root), "green", months))
    parsed = delivered.parse_delivered_lines(lines, GREEN_TRIPS).checkpoint(eager=True)
    cleaned = cleaning.clean_green(delivered.valid_rows(parsed, GREEN_TRIPS))
    assert_clean(cleaned)
    delivered.quarantined(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    if jdbc_url:
        write_jdbc(cleaned, jdbc_url, table, mode="overwrite")
    file_sinks.write_single_file(cleaned, f"{out_dir}/single")
    file_sinks.write_partitioned(cleaned, f"{out_dir}/by_date", ["lpep_pickup_date"], replace="touched")
    return spark.read.parquet(f"{out_dir}/by_date")


def land_monthly_files_once(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Land each delivered file once; later deliveries of a landed file are refused."""
    landing = landing or run_dir(spark, "landing")
    return land_deliveries(spark, raw_lines(spark, root), landing)


# Options of CSV files as delivered: a header line, no quoting, permissive parsing.
CSV_TABLE_OPTIONS = {"header": "true", "inferSchema": "true", "quote": "\u0000", "mode": "PERMISSIVE"}


def scan_csv_inferred(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Headed CSV files (plain or gzip) under ``csv_dir`` with inferred column types."""
    return csv.read_csv_inferred(spark, csv_dir)


def scan_csv_groups_inferred(spark: SparkSession, csv_dirs: list[str]) -> DataFrame:
    """Folders of CSV files with different headers as one table, bound by column name.

    Types are inferred per folder; a column inferred differently is text.
    """
    return csv.union_by_name([csv.read_csv_inferred(spark, d) for d in csv_dirs])


def scan_fhv_csv_typed(spark: SparkSession, csv_dir: str) -> DataFrame:
    """For-hire CSV files read with the declared schema; unparseable cells are NULL."""
    return csv.read_csv_typed(spark, csv_dir, FHV_TRIPS).select(*FHV_TRIPS.fieldNames())


def scan_fhv_csv_strings(spark: SparkSession, csv_dir: str) -> DataFrame:
    """For-hire CSV files with every column as text."""
    return csv.read_csv_strings(spark, csv_dir, FHV_TRIPS.fieldNames())


def fhv_csv_table(spark: SparkSession, csv_dir: str, name: str = "fhv_trips_csv") -> DataFrame:
    """The for-hire CSV files named as an unmanaged catalog table, types inferred from the data."""
    table = f"{ensure_database(spark, DATABASE)}.{name}"
    return tables.external_table(spark, table, csv_dir, "csv", CSV_TABLE_OPTIONS, partitioned=True)


def fhv_csv_to_even_parquet(spark: SparkSession, csv_dir: str, out_dir: str, files: int = 6) -> DataFrame:
    """Rewrite the for-hire CSV files as ``files`` even Parquet files, replacing earlier output.

    Logs the number of rows read and returns the written folder read back.
    """
    typed = scan_fhv_csv_typed(spark, csv_dir)
    file_sinks.write_even_files(typed, out_dir, files)
    written = spark.read.parquet(out_dir)
    log.info("rewrote %d for-hire rows into %d files", written.count(), files)
    return written
