"""Reports over trip facts, on hand-made rows with stated results."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.functions.columns import safe_long, surrogate_key
from farebox.plans import marts

JAN, FEB = dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1)


def facts(spark):
    rows = [
        ("a", "Green", dt.datetime(2019, 1, 5, 10), "East", "West", Decimal("10.50"), Decimal("3"), Decimal("1")),
        ("b", "Green", dt.datetime(2019, 1, 31, 23), "East", "West", Decimal("-2.25"), Decimal("3"), Decimal("0")),
        ("c", "Green", dt.datetime(2019, 2, 1), "West", "East", None, None, None),
        ("d", "Green", None, "West", "West", Decimal("4"), Decimal("1"), Decimal("0")),
    ]
    return spark.createDataFrame(
        rows,
        "tripid string, service_type string, pickup_datetime timestamp_ntz, pickup_borough string, "
        "dropoff_borough string, total_amount decimal(38,9), fare_amount decimal(38,9), tip_amount decimal(38,9)",
    ).withColumn("payment_type_description", F.lit("Cash"))


def test_flows_keep_direction_and_months(spark):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in marts.dropoff_zone_flows(facts(spark)).collect()}
    assert got == {
        ("East", "West", JAN): (2, Decimal("8.25")),
        ("West", "East", FEB): (1, None),
        ("West", "West", None): (1, Decimal(4)),
    }


def test_tip_share_has_full_precision(spark):
    shares = {r["revenue_month"]: r["tip_share"] for r in marts.tip_share_by_payment(facts(spark)).collect()}
    assert shares == {JAN: 1 / 6, FEB: None, None: 0.0}


@pytest.mark.parametrize("change", [0, -1, 1])
def test_reconciliation_finds_lost_and_doubled_trips(spark, change):
    per_month = facts(spark).groupBy("service_type", F.trunc("pickup_datetime", "month").cast("timestamp_ntz").alias("revenue_month"))
    mart = per_month.agg(
        (F.count("*") + F.when(F.col("revenue_month") == F.lit(JAN), change).otherwise(0)).alias("total_monthly_trips"),
        F.sum("total_amount").alias("revenue_monthly_total_amount"),
    )
    got = marts.fact_mart_reconciliation(facts(spark), mart).collect()
    assert {r["revenue_month"]: r["matches"] for r in got} == {JAN: change == 0, FEB: True, None: True}
    assert len(got) == 3


def test_trip_keys_do_not_depend_on_the_time_zone(spark):
    # 02:30 does not exist in New York on this day.
    rows = spark.createDataFrame(
        [(1, dt.datetime(2019, 3, 10, 2, 30)), (1, dt.datetime(2019, 3, 10, 3, 30))], "vendor long, at timestamp_ntz"
    )
    keys = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        keys.append([r[0] for r in rows.select(surrogate_key("vendor", "at", types=[None, rows.schema["at"].dataType])).collect()])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert keys[0] == keys[1] and len(set(keys[0])) == 2


def test_large_ids_keep_every_digit(spark):
    row = spark.range(1).select(
        safe_long(F.lit(9007199254740993)), safe_long(F.lit("9007199254740993")), safe_long(F.lit(2.5)), safe_long(F.lit("x"))
    ).first()
    assert tuple(row) == (9007199254740993, 9007199254740993, 3, None)
