"""Quality jobs: staging checks, the staging suite and checked custom steps."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import strictly_positive
from farebox.jobs.inputs import raw_green, raw_yellow, raw_zones, store_table
from farebox.jobs.models import trip_facts_plan
from farebox.operators import bounded_broadcast
from farebox.plans import cleaning, staging, zones
from farebox.quality import (
    QualityError,
    QualityTest,
    accepted_values_failures,
    enforce,
    missing_columns,
    not_null_failures,
    not_strictly_positive,
    run_suite,
    unique_failures,
)

log = logging.getLogger(__name__)


def check_not_null_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Raw green and yellow rows without a vendor."""
    cols = ["PULocationID", "DOLocationID", "total_amount"]
    g = not_null_failures(raw_green(spark, root), "VendorID").select(
        F.lit("green").alias("service"), F.col("lpep_pickup_datetime").alias("pickup_datetime"), *cols
    )
    y = not_null_failures(raw_yellow(spark, root), "VendorID").select(
        F.lit("yellow").alias("service"), F.col("tpep_pickup_datetime").alias("pickup_datetime"), *cols
    )
    return g.unionByName(y)


def check_unique_tripid(spark: SparkSession, root: str) -> DataFrame:
    """Trip keys held by more than one trip fact row, identified by vendor and pickup time."""
    return unique_failures(trip_facts_plan(spark, root), ["vendorid", "pickup_datetime"])


# Accepted payment codes per staged service.
ACCEPTED_PAYMENT_CODES = {"green": [0, 1, 2, 3, 4, 5], "yellow": [1, 2, 3, 4, 5]}


def _staged_services(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "green": staging.stage_green(raw_green(spark, root)),
        "yellow": staging.stage_yellow(raw_yellow(spark, root)),
    }


def check_payment_codes(spark: SparkSession, root: str) -> DataFrame:
    """Staged payment codes outside each service's accepted values, with row counts."""
    parts = [
        accepted_values_failures(df, "payment_type", ACCEPTED_PAYMENT_CODES[svc]).select(
            F.lit(svc).alias("service"), "payment_type", "n"
        )
        for svc, df in _staged_services(spark, root).items()
    ]
    return parts[0].unionByName(parts[1])


def _zone_flagged(df: DataFrame, zone_keys: DataFrame) -> DataFrame:
    """Staged rows with the matching zone key (or NULL) for pickup and dropoff."""
    return (
        df.select("tripid", "pickup_locationid", "dropoff_locationid", "payment_type")
        .join(zone_keys.withColumnRenamed("__zone", "__pu_zone"), F.col("pickup_locationid") == F.col("__pu_zone"), "left")
        .join(zone_keys.withColumnRenamed("__zone", "__do_zone"), F.col("dropoff_locationid") == F.col("__do_zone"), "left")
    )


def _zone_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct zone ids of the typed lookup (Unknown zones included), broadcast after a size check."""
    lookup = zones.load_zone_seed(raw_zones(spark, root))
    keys = lookup.select(F.col("locationid").alias("__zone")).where(F.col("__zone").isNotNull()).distinct()
    return bounded_broadcast(keys)


def check_zone_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Staged location ids with no row in the zone lookup, per service and column.

    Each staged model is read once: joined to the broadcast zone keys, its two
    location columns are unpivoted and the unmatched ids counted together.
    """
    zone_keys = _zone_keys(spark, root)
    parts = []
    for svc, df in _staged_services(spark, root).items():
        pairs = F.array(
            F.struct(
                F.lit("pickup_locationid").alias("column_name"),
                F.col("pickup_locationid").alias("locationid"),
                F.col("__pu_zone").isNull().alias("missing"),
            ),
            F.struct(
                F.lit("dropoff_locationid").alias("column_name"),
                F.col("dropoff_locationid").alias("locationid"),
                F.col("__do_zone").isNull().alias("missing"),
            ),
        )
        unmatched = (
            _zone_flagged(df, zone_keys)
            .select(F.explode(pairs).alias("p"))
            .select("p.*")
            .where(F.col("locationid").isNotNull() & F.col("missing"))
        )
        parts.append(
            unmatched.groupBy("column_name", "locationid")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(svc).alias("service"), "column_name", "locationid", "n")
        )
    return parts[0].unionByName(parts[1])


def staging_tests(spark: SparkSession, root: str) -> list[QualityTest]:
    """The staging suite: key uniqueness and presence, zone relationships, payment codes.

    Per model, the row-level tests are counted in one pass over the staged
    rows joined to the broadcast zone keys; uniqueness needs its own grouping
    by trip key. The zone lookup keeps its Unknown zones, so those pass.
    """
    zone_keys = _zone_keys(spark, root)
    tests = []
    for svc, df in _staged_services(spark, root).items():
        flagged = _zone_flagged(df, zone_keys)
        bad_payment = F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(ACCEPTED_PAYMENT_CODES[svc])
        tests += [
            QualityTest(svc, "unique", "tripid", unique_failures(df, ["tripid"]), "warn"),
            QualityTest(svc, "not_null", "tripid", severity="warn", failures=F.count_if(F.col("tripid").isNull()), source=flagged),
            QualityTest(
                svc,
                "relationships",
                "pickup_locationid",
                severity="warn",
                failures=F.count_if(F.col("pickup_locationid").isNotNull() & F.col("__pu_zone").isNull()),
                source=flagged,
            ),
            QualityTest(
                svc,
                "relationships",
                "dropoff_locationid",
                severity="error" if svc == "green" else "warn",
                failures=F.count_if(F.col("dropoff_locationid").isNotNull() & F.col("__do_zone").isNull()),
                source=flagged,
            ),
            QualityTest(
                svc,
                "accepted_values",
                "payment_type",
                severity="warn",
                failures=F.count_distinct(F.when(bad_payment, F.col("payment_type"))),
                source=flagged,
            ),
        ]
    return tests


def staging_quality_report(spark: SparkSession, root: str, stop_on_error: bool = False) -> DataFrame:
    """The stored report of a staging test run: each test's failure count, severity and status.

    The run stops with :class:`farebox.quality.QualityError` if an 'error' test
    failed, after every result is logged and stored. The error is passed on with
    ``stop_on_error``; otherwise the report is returned all the same.
    """
    report = store_table(run_suite(spark, staging_tests(spark, root)), "staging_quality_report")
    try:
        enforce(report)
    except QualityError as error:
        if stop_on_error:
            raise
        log.error("%s", error)
    return report


_CLEAN_REQUIRED = ["vendor_id"]


def assert_clean(df: DataFrame) -> list:
    """Stop unless ``df`` has ``vendor_id`` and only strictly positive passengers and distances.

    Returns the distinct vendor ids seen (a handful of values), which are logged.
    """
    missing = missing_columns(df, _CLEAN_REQUIRED)
    if missing:
        raise QualityError(f"cleaned trips lack columns {missing}")
    positive = strictly_positive("passenger_count") & strictly_positive("trip_distance")
    # One pass answers both: every vendor id seen, and whether it has a bad row.
    seen = df.groupBy("vendor_id").agg(F.count_if(~positive).alias("bad")).collect()
    if any(r["bad"] for r in seen):
        raise QualityError("cleaned trips hold non-positive passenger counts or distances")
    vendors = sorted((r["vendor_id"] for r in seen), key=lambda v: (v is None, v))
    log.info("vendor ids seen: %s", vendors)
    return vendors


def apply_with_checks(df: DataFrame, step, checks) -> DataFrame:
    """Apply a user's table-to-table ``step``, then run the user's ``checks`` on its output.

    Each check takes the output and returns its failing rows; any failing row
    stops the run before the output is used.
    """
    out = df.transform(step)
    for check in checks:
        failing = check(out)
        if failing.limit(1).count():
            raise QualityError(f"check {getattr(check, '__name__', check)!r} failed on the step's output")
    return out


def custom_transform_with_checks(spark: SparkSession, root: str) -> DataFrame:
    """Clean green trips as a user-supplied step, checked for positivity and the renamed key."""

    def has_vendor_id(out: DataFrame) -> DataFrame:
        if missing_columns(out, _CLEAN_REQUIRED):
            raise QualityError("the step's output lacks vendor_id")
        return out.limit(0)

    def positive(out: DataFrame) -> DataFrame:
        return not_strictly_positive(out, ["passenger_count", "trip_distance"])

    return apply_with_checks(raw_green(spark, root), cleaning.clean_green, [has_vendor_id, positive])
