"""Column functions on hand-built rows, including NULL, NaN and boundary values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from farebox.functions import (
    duration_hours,
    hour_start,
    money,
    month_start,
    parse_double,
    parse_long,
    parse_timestamp,
    payment_label,
    register_payment_label_function,
    safe_long,
    strictly_positive,
    surrogate_key,
    whole_units,
)


def test_payment_labels(spark):
    df = spark.createDataFrame([(None,), (6,), (9,), (1,), (0,)], "p bigint")
    got = [r[0] for r in df.select(payment_label("p")).collect()]
    assert got == ["EMPTY", "Voided trip", "EMPTY", "Credit card", "EMPTY"]


def test_payment_label_sql_function(spark):
    name = register_payment_label_function(spark)
    assert spark.sql(f"SELECT {name}(CAST(2 AS BIGINT)), {name}(NULL)").first() == ("Cash", "EMPTY")


def test_safe_long_rounds_half_away_and_nulls_bad_values(spark):
    df = spark.createDataFrame([("2.5",), ("-2.5",), ("NaN",), ("x",), ("7",)], "s string")
    assert [r[0] for r in df.select(safe_long("s")).collect()] == [3, -3, None, None, 7]


def test_whole_units_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("2.50"),), (Decimal("10.49"),), (Decimal("-2.50"),)], "d decimal(20,2)")
    assert [r[0] for r in df.select(whole_units("d")).collect()] == [Decimal(3), Decimal(10), Decimal(-3)]


def test_money_is_exact_and_nan_is_null(spark):
    df = spark.createDataFrame([(0.1 + 0.2,), (float("nan"),), (None,), (-0.0,)], "x double")
    got = [r[0] for r in df.select(money("x")).collect()]
    assert got == [Decimal("0.300000000"), None, None, Decimal("0E-9")]


def test_time_grains_ignore_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York (clocks jump to 03:00).
        df = spark.sql("SELECT timestamp_ntz'2019-03-10 02:30:59' AS t")
        row = df.select(hour_start("t").alias("h"), month_start("t").alias("m")).first()
        assert row["h"] == dt.datetime(2019, 3, 10, 2, 0)
        assert row["m"] == dt.datetime(2019, 3, 1)
        assert df.select(hour_start("t")).schema[0].dataType.simpleString() == "timestamp_ntz"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_duration_hours_drops_fractions_and_may_be_negative(spark):
    df = spark.sql(
        "SELECT timestamp_ntz'2019-01-01 10:00:00.900' AS a, timestamp_ntz'2019-01-01 09:00:00.100' AS b"
    )
    assert df.select(duration_hours("a", "b")).first()[0] == -1.0


def test_strictly_positive(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(strictly_positive("x")).collect()] == [True, False, False, False, False]


def test_surrogate_key_separates_null_from_text(spark):
    df = spark.createDataFrame([(1, None), (1, "_null"), (1, "")], "v bigint, s string")
    keys = [r[0] for r in df.select(surrogate_key("v", "s")).collect()]
    assert len(set(keys)) == 3 and all(len(k) == 32 for k in keys)


def test_text_parsers(spark):
    # Made-up cells, the second and third rows deliberately malformed.
    df = spark.createDataFrame(
        [("12", "1e3", "2019-01-31 23:59:59"), ("1.0", "1,5", "2019-02-30 25:61:00"), (" 3", "NaN", "2019-1-1 00:00:00")],
        "i string, d string, t string",
    )
    rows = df.select(parse_long("i"), parse_double("d"), parse_timestamp("t")).collect()
    assert rows[0] == (12, 1000.0, dt.datetime(2019, 1, 31, 23, 59, 59))
    assert rows[1] == (None, None, None)
    assert rows[2] == (None, None, None)


def test_parse_long_rejects_out_of_range(spark):
    df = spark.createDataFrame([("99999999999999999999",)], "i string")
    assert df.select(parse_long("i")).first()[0] is None
    assert df.select(F.lit(1)).count() == 1


def test_time_filters_include_and_exclude_the_edges(spark):
    from farebox.operators import on_dates_between, on_day, strictly_after

    df = spark.sql(
        "SELECT explode(array(timestamp_ntz'2019-06-30 23:59:59', timestamp_ntz'2019-07-01 00:00:00',"
        " timestamp_ntz'2019-06-01 00:00:00', timestamp_ntz'2019-01-01 00:00:00', NULL)) AS t"
    )
    rows = df.select(
        on_dates_between("t", "2019-06-01", "2019-06-30"), on_day("t", "2019-06-30"), strictly_after("t", "2019-01-01 00:00:00")
    ).collect()
    assert [tuple(r) for r in rows] == [
        (True, True, True),
        (False, False, True),
        (True, False, True),
        (False, False, False),
        (None, None, None),
    ]
