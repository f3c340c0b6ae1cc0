"""Checks are seen to pass and to fail; suites report everything before stopping."""

import pytest

from farebox.quality import (
    QualityError,
    QualityTest,
    accepted_values_failures,
    enforce,
    missing_columns,
    not_null_failures,
    relationship_failures,
    run_suite,
    unique_failures,
)


def starter(spark):
    return spark.createDataFrame([(1,), (None,)], "id int")


def test_starter_table_unique_passes_not_null_fails(spark):
    df = starter(spark)
    assert unique_failures(df, ["id"]).count() == 0
    assert not_null_failures(df, "id").count() == 1


def test_relationships_ignore_null_and_flag_absent(spark):
    child = spark.createDataFrame([(1,), (None,), (7,), (7,)], "k bigint")
    parent = spark.createDataFrame([(1,), (2,)], "k bigint")
    assert sorted(r[0] for r in relationship_failures(child, "k", parent, "k").collect()) == [7, 7]


def test_accepted_values_counts_per_value(spark):
    df = spark.createDataFrame([(0,), (6,), (6,), (None,), (1,)], "p bigint")
    assert sorted(tuple(r) for r in accepted_values_failures(df, "p", [1, 2, 3, 4, 5]).collect()) == [(0, 1), (6, 2)]


def test_missing_columns(spark):
    assert missing_columns(starter(spark), ["id", "vendor_id"]) == ["vendor_id"]


def test_suite_warns_then_stops_on_error(spark):
    df = starter(spark)
    warn_only = run_suite(spark, [QualityTest("m", "not_null", "id", not_null_failures(df, "id"), "warn")])
    rows = enforce(warn_only)
    assert rows[0]["status"] == "warn"
    report = run_suite(
        spark,
        [
            QualityTest("m", "unique", "id", unique_failures(df, ["id"]), "warn"),
            QualityTest("m", "not_null", "id", not_null_failures(df, "id"), "error"),
        ],
    )
    with pytest.raises(QualityError) as err:
        enforce(report)
    assert [r["status"] for r in err.value.rows] == ["pass", "fail"]


def test_aggregate_tests_share_one_pass(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, None), (2, 5), (None, 5)], "k int, v int")
    report = run_suite(
        spark,
        [
            QualityTest("m", "not_null", "k", severity="warn", failures=F.count_if(F.col("k").isNull()), source=df),
            QualityTest("m", "not_null", "v", severity="error", failures=F.count_if(F.col("v").isNull()), source=df),
            QualityTest("m", "unique", "v", unique_failures(df, ["v"]), "warn"),
        ],
    )
    got = {(r["column_name"], r["test_name"]): (r["failures"], r["status"]) for r in report.collect()}
    assert got == {("k", "not_null"): (1, "warn"), ("v", "not_null"): (1, "fail"), ("v", "unique"): (1, "warn")}
