"""Scalar column functions.

Time grains work on ``timestamp_ntz`` (wall-clock) values and never consult the
session time zone, so results are the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

# Payment codes and their labels; any other code, or none, is 'EMPTY'.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_LABEL_DEFAULT = "EMPTY"

# Money and distance are exact decimals with nine places.
MONEY_TYPE = "decimal(38,9)"

# Text layout of timestamps inside keys and CSV files.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
_KEY_TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_KEY_NULL = "_null_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payment_label(code: str | Column) -> Column:
    """Label of a raw payment code; unknown codes and NULL give 'EMPTY'."""
    code = _col(code)
    expr = None
    for value, label in PAYMENT_LABELS.items():
        expr = (F.when if expr is None else expr.when)(code == F.lit(value), F.lit(label))
    return expr.otherwise(F.lit(PAYMENT_LABEL_DEFAULT))


def register_payment_label_function(spark: SparkSession, name: str = "payment_type_description") -> str:
    """Register the payment label as a temporary SQL function callable by name."""
    branches = " ".join(f"WHEN {k} THEN '{v}'" for k, v in PAYMENT_LABELS.items())
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(payment_type BIGINT) RETURNS STRING "
        f"RETURN CASE payment_type {branches} ELSE '{PAYMENT_LABEL_DEFAULT}' END"
    )
    return name


def _key_text(c: Column, dtype: DataType | None) -> Column:
    if isinstance(dtype, TimestampNTZType):
        # Written without a time zone: formatting in the session's would merge the hours a clock change skips.
        seconds, micros = F.substring_index(c.cast("string"), ".", 1), F.date_format(c, "SSSSSS")
        text = F.concat_ws(".", seconds, micros)
        text = F.when(c.isNotNull(), text)
    elif isinstance(dtype, TimestampType):
        text = F.date_format(c, _KEY_TIMESTAMP_TEXT)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(_KEY_NULL))


def surrogate_key(*cols: str | Column, types: list[DataType | None] | None = None) -> Column:
    """32-character hex MD5 of the columns as text joined by '-'.

    NULL becomes a sentinel first, since ``concat_ws`` would skip it and let two
    different tuples share a key. Timestamps are written with microseconds so
    distinct instants never share text.
    """
    types = types or [None] * len(cols)
    parts = [_key_text(_col(c), t) for c, t in zip(cols, types)]
    return F.md5(F.concat_ws("-", *parts))


def money(c: str | Column) -> Column:
    """A double as an exact ``decimal(38,9)``, rounded half up; NaN becomes NULL."""
    return _col(c).try_cast(MONEY_TYPE)


def safe_long(c: str | Column) -> Column:
    """To bigint, NULL when the value does not convert.

    Fractional numbers are rounded half away from zero first, so 2.5 gives 3.
    Going through a decimal keeps every digit of large ids.
    """
    return F.round(_col(c).try_cast("decimal(38,18)"), 0).try_cast("bigint")


def whole_units(c: str | Column) -> Column:
    """Round an exact amount half away from zero to a whole number, ``decimal(10,0)``."""
    return _col(c).cast("decimal(10,0)")


def hour_start(c: str | Column) -> Column:
    """The wall-clock timestamp truncated to its hour (``timestamp_ntz``)."""
    c = _col(c)
    return F.to_date(c).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(c))


def month_start(c: str | Column) -> Column:
    """The first instant of the timestamp's calendar month (``timestamp_ntz``)."""
    return F.trunc(F.to_date(_col(c)), "month").cast("timestamp_ntz")


def duration_hours(start: str | Column, end: str | Column) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``, in hours; may be negative."""
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(3600.0)


def strictly_positive(c: str | Column) -> Column:
    """True when the value is a number greater than zero; NULL and NaN are false."""
    c = _col(c)
    return F.coalesce((c > 0) & ~F.isnan(c.cast("double")), F.lit(False))


_INT_TEXT = r"^[+-]?[0-9]+$"
_DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIMESTAMP_TEXT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_long(text: str | Column) -> Column:
    """Integer text (optional sign, digits, in range) to bigint; anything else NULL."""
    text = _col(text)
    return F.when(text.rlike(_INT_TEXT), text.try_cast("bigint"))


def parse_int(text: str | Column) -> Column:
    """Integer text to int; anything else NULL."""
    text = _col(text)
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def parse_double(text: str | Column) -> Column:
    """Decimal text with an optional exponent to double; anything else NULL."""
    text = _col(text)
    return F.when(text.rlike(_DOUBLE_TEXT), text.try_cast("double"))


def parse_timestamp(text: str | Column, fmt: str = TIMESTAMP_TEXT) -> Column:
    """Text in ``fmt`` naming a real wall-clock instant to ``timestamp_ntz``; else NULL."""
    text = _col(text)
    valid = text.rlike(_TIMESTAMP_TEXT_RE) & F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(fmt)))
