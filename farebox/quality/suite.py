"""Run a set of checks and report failures by severity."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

log = logging.getLogger(__name__)

REPORT_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("test_name", StringType()),
        StructField("column_name", StringType()),
        StructField("failures", LongType()),
        StructField("severity", StringType()),
        StructField("status", StringType()),
    ]
)


class QualityError(RuntimeError):
    """Raised when a check of severity 'error' fails; carries the collected report rows."""

    def __init__(self, message: str, rows: list | None = None):
        super().__init__(message)
        self.rows = rows or []


@dataclass(frozen=True, eq=False)
class QualityTest:
    """One test and how to treat a failure.

    Give either ``failing_rows`` (the rows that break the rule; the failure
    count is their number) or ``failures``, an aggregate over ``source`` that
    counts failures. Tests of the second kind that share a source are counted
    in one aggregation, so the source is read once for all of them.
    """

    model: str
    test_name: str
    column_name: str
    failing_rows: DataFrame | None = None
    severity: str = "error"
    failures: Column | None = None
    source: DataFrame | None = None


def _report_row(t: QualityTest, failures: Column) -> Column:
    return F.struct(
        F.lit(t.model).alias("model"),
        F.lit(t.test_name).alias("test_name"),
        F.lit(t.column_name).alias("column_name"),
        failures.cast("bigint").alias("failures"),
        F.lit(t.severity).alias("severity"),
    )


def run_suite(spark: SparkSession, tests: list[QualityTest]) -> DataFrame:
    """The report: one row per test with its failure count, severity and status.

    Row-set tests are counted one aggregation each; aggregate tests are
    counted together per source. The per-test rows are unioned into one small
    frame; every test is reported, whatever the others find.
    """
    if not tests:
        return spark.createDataFrame([], REPORT_SCHEMA)
    parts = []
    shared: dict[int, tuple[DataFrame, list[QualityTest]]] = {}
    for t in tests:
        if t.failures is not None:
            if t.source is None:
                raise ValueError(f"test {t.test_name} on {t.column_name} has a failure count but no source")
            shared.setdefault(id(t.source), (t.source, []))[1].append(t)
        elif t.failing_rows is not None:
            counted = t.failing_rows.agg(F.count(F.lit(1)).alias("n"))
            parts.append(counted.select(_report_row(t, F.col("n")).alias("r")).select("r.*"))
        else:
            raise ValueError(f"test {t.test_name} on {t.column_name} has nothing to count")
    for source, group in shared.values():
        counts = source.agg(*[t.failures.alias(f"c{i}") for i, t in enumerate(group)])
        rows = F.array(*[_report_row(t, F.col(f"c{i}")) for i, t in enumerate(group)])
        parts.append(counts.select(F.explode(rows).alias("r")).select("r.*"))
    report = reduce(DataFrame.unionByName, parts)
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "error", F.lit("fail"))
        .otherwise(F.lit("warn"))
    )
    return report.withColumn("status", status)


def enforce(report: DataFrame) -> list:
    """Log every test's result, then raise if any 'error' test failed.

    Returns the collected report rows (one per test, so the collect is small).
    """
    rows = report.collect()
    for r in rows:
        level = logging.INFO if r["status"] == "pass" else logging.WARNING
        log.log(level, "%s %s(%s): %s failures [%s]", r["model"], r["test_name"], r["column_name"], r["failures"], r["status"])
    failed = [r for r in rows if r["status"] == "fail"]
    if failed:
        names = ", ".join(f"{r['model']}.{r['test_name']}({r['column_name']})" for r in failed)
        raise QualityError(f"quality tests failed: {names}", rows)
    return rows
