"""Time filters written so Spark can push them to the scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def on_dates_between(ts: str | Column, first: str | dt.date, last: str | dt.date) -> Column:
    """The timestamp's calendar date lies in [first, last], both days included.

    Spark rewrites the date test into a timestamp range, so Parquet statistics
    skip row groups outside it; 23:59:59 on the last day is inside.
    """
    return F.to_date(_col(ts)).between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))


def on_day(ts: str | Column, day: str | dt.date) -> Column:
    """The timestamp falls on ``day``: a half-open range from its midnight to the next."""
    start = F.lit(str(day)).cast("date")
    t = _col(ts)
    return (t >= start.cast("timestamp_ntz")) & (t < F.date_add(start, 1).cast("timestamp_ntz"))


def strictly_after(ts: str | Column, instant: str) -> Column:
    """The timestamp is later than ``instant``; the instant itself is excluded."""
    return _col(ts) > F.lit(instant).cast("timestamp_ntz")
