"""Readers of the raw tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.session import ensure_database
from farebox.sinks.tables import replace_table
from farebox.sources import read_table

# Catalog database that holds the tables the jobs store.
DATABASE = "farebox"


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the managed table ``<DATABASE>.<name>``, replacing an earlier one; read it back."""
    return replace_table(df, f"{ensure_database(df.sparkSession, DATABASE)}.{name}")


def raw_green(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "green_trips")


def raw_yellow(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "yellow_trips")


def raw_fhv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fhv_trips")


def raw_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxi_zones")


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_csv_lines")


def raw_yellow_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "yellow_csv_lines")


def raw_persons(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_batches")
