"""Jobs over monthly files that may be delivered again with corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs.inputs import DATABASE, raw_lines, raw_yellow_lines, raw_zones, store_table
from farebox.jobs.models import build_models
from farebox.plans import corrections
from farebox.schemas import FHV_TRIPS, GREEN_TRIPS, YELLOW_TRIPS
from farebox.session import ensure_database, quoted, run_dir
from farebox.sinks.deliveries import load_deliveries
from farebox.sources import delivered

YELLOW_TABLE, YELLOW_REJECTED = "yellow_trips_delivered", "yellow_lines_rejected"


def _load_yellow(spark: SparkSession, arrivals: list[DataFrame]) -> DataFrame:
    """Load ``arrivals`` one after the other into a new yellow trip table."""
    trips, rejected = (f"{ensure_database(spark, DATABASE)}.{n}" for n in (YELLOW_TABLE, YELLOW_REJECTED))
    for name in (trips, rejected):
        spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
    ledger = run_dir(spark, "yellow-deliveries")
    for lines in arrivals:
        load_deliveries(spark, lines, YELLOW_TRIPS, trips, rejected, ledger)
    return spark.table(trips).select("file_name", *YELLOW_TRIPS.fieldNames())


def yellow_corrections_load(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips of every file's latest delivery: first deliveries are loaded, then corrected files replaced."""
    lines = raw_yellow_lines(spark, root)
    return _load_yellow(spark, [delivered.earliest_deliveries(lines), lines])


def file_correction_report(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue that each later delivery of a yellow file changed."""
    return corrections.correction_report(raw_yellow_lines(spark, root), YELLOW_TRIPS, "total_amount")


def warehouse_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse from delivered files alone, from text lines to monthly revenue per zone.

    The typed trips of each service, one quarantine table for all failing lines and
    all seven models are stored, replacing earlier ones. Returns the monthly revenue.
    """
    yellow = _load_yellow(spark, [raw_yellow_lines(spark, root)]).drop("file_name")
    rejected = spark.table(f"{DATABASE}.{YELLOW_REJECTED}").select("file_name", "line_no", "line", "reason")
    lines = delivered.earliest_deliveries(raw_lines(spark, root))
    typed = {}
    for service, schema in (("green", GREEN_TRIPS), ("fhv", FHV_TRIPS)):
        parsed = delivered.parse_delivered_lines(delivered.service_lines(lines, service), schema).checkpoint()
        typed[service] = store_table(delivered.valid_rows(parsed, schema), f"{service}_trips_delivered")
        rejected = rejected.union(delivered.quarantined(parsed))
    store_table(rejected, "lines_rejected")
    return build_models(typed["green"], yellow, typed["fhv"], raw_zones(spark, root))["monthly_zone_revenue"]
