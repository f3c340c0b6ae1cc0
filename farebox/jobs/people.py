"""Person record batches: appended with schema growth, or merged by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.inputs import raw_persons, store_table
from farebox.jobs.layouts import DATABASE
from farebox.plans import matching
from farebox.session import ensure_database, quoted, run_dir
from farebox.sinks import history, people
from farebox.sources.records import read_records

# Columns a person table always has, whatever the records hold.
PERSON_COLUMNS = {"id": "bigint", "name": "string", "age": "bigint", "city": "string", "occupation": "string"}


def _batch_numbers(persons: DataFrame) -> list[int]:
    return [r[0] for r in persons.select("batch").distinct().orderBy("batch").collect()]


def _new_table(spark: SparkSession, name: str) -> str:
    """The full name of a person table, with any earlier load taken out of the catalog."""
    full_name = f"{ensure_database(spark, DATABASE)}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {quoted(full_name)}")
    return full_name


def _stored(spark: SparkSession, name: str, persons: DataFrame) -> DataFrame:
    """The stored table with the columns of ``persons``; one that no batch filled is NULL."""
    if not spark.catalog.tableExists(name):
        return persons.limit(0)
    table = spark.table(name)
    return table.select(
        *[F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in persons.schema]
    )


def people_append_evolve(spark: SparkSession, root: str) -> DataFrame:
    """Person batches appended in order to a named table whose schema grows with new columns."""
    persons = raw_persons(spark, root)
    name = _new_table(spark, "people_appended")
    optional = [c for c in persons.columns if c not in ("id", "batch", "loaded_at")]
    for b in _batch_numbers(persons):
        batch = people.drop_all_null_columns(persons.where(F.col("batch") == b), optional)
        people.append_batch(spark, name, batch)
    return _stored(spark, name, persons)


def people_order() -> list:
    """Within one batch, the latest load wins, then the smallest remaining fields, NULLs first."""
    return [
        F.col("loaded_at").desc_nulls_last(),
        F.col("name").asc_nulls_first(),
        F.col("age").asc_nulls_first(),
        F.col("city").asc_nulls_first(),
        F.col("occupation").asc_nulls_first(),
    ]


def people_merge_upsert(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Person batches merged in order by id into a named table; a record replaces the stored one.

    Each monthly batch touches most ids, so by default the table is rewritten
    whole per batch. ``buckets`` splits the table by id hash instead, for
    loads whose batches touch few ids; size it so a bucket holds about a
    gigabyte, since a merge rewrites whole buckets.
    """
    persons = raw_persons(spark, root)
    name = _new_table(spark, "people_merged")
    versions = run_dir(spark, "people-merged")
    for b in _batch_numbers(persons):
        people.merge_batch(spark, name, persons.where(F.col("batch") == b), "id", people_order(), versions, buckets)
    return _stored(spark, name, persons)


def people_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each person record, with the batches from and to which it held."""
    persons = raw_persons(spark, root)
    name, versions = _new_table(spark, "people_history"), run_dir(spark, "people-history")
    values = ["name", "age", "city", "occupation"]
    numbers = _batch_numbers(persons)
    for b in numbers or [1]:
        history.extend_history(spark, name, persons.where(F.col("batch") == b), b, "id", values, people_order(), versions)
    return history.read_history(spark, name)


def people_name_matching(spark: SparkSession, root: str) -> DataFrame:
    """Ids that seem to repeat a person held under a smaller id, with a misspelt or extended name."""
    return matching.match_people(raw_persons(spark, root))


def people_age_totals(spark: SparkSession, root: str) -> DataFrame:
    """Records and summed ages of the person table, loaded by appending and by merging on id."""
    loads = {"append": people_append_evolve(spark, root), "merge": people_merge_upsert(spark, root)}
    totals = [
        table.agg(F.count(F.lit(1)).alias("records"), F.sum("age").alias("total_age")).select(
            F.lit(load).alias("load"), "records", "total_age"
        )
        for load, table in loads.items()
    ]
    return totals[0].union(totals[1])


def ingest_person_records(spark: SparkSession, path: str, name: str = "person_records") -> DataFrame:
    """Load the JSON-lines person records under ``path`` into a table, replacing an earlier load.

    Columns come from the fields of all records, in lower case. The person columns
    are there even if no record has the field; other fields add columns after them.
    """
    records = read_records(spark, path)
    known = [
        (F.col(c) if c in records.columns else F.lit(None)).cast(kind).alias(c) for c, kind in PERSON_COLUMNS.items()
    ]
    return store_table(records.select(*known, *[c for c in records.columns if c not in PERSON_COLUMNS]), name)
