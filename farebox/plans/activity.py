"""What goes on at each moment: trips under way, busy periods, unusual hours, services side by side.

Every timeline is first cut into days, so that a busy zone or base is worked on by
many tasks; what a day needs from the days before it is carried over as one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import hour_start
from farebox.plans.demand import minutes_between

MINUTES_PER_DAY = 24 * 60


def _first_full_minute(time: str) -> Column:
    """Number of the first full minute at or after a wall-clock time, counted from 1970."""
    c = F.col(time)
    days = F.date_diff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    into = F.extract(F.lit("SECOND"), c) > 0
    return days * MINUTES_PER_DAY + F.hour(c) * 60 + F.minute(c) + into.cast("long")


def _minute_time(minute: Column) -> Column:
    """The wall-clock time of a minute counted from 1970."""
    days = F.floor(minute / MINUTES_PER_DAY).cast("int")
    start = F.date_add(F.lit("1970-01-01").cast("date"), days).cast("timestamp_ntz")
    return start + F.make_dt_interval(F.lit(0), F.lit(0), F.pmod(minute, F.lit(MINUTES_PER_DAY)).cast("int"))


def trips_under_way(facts: DataFrame, longest_hours: int = 24) -> DataFrame:
    """Trips under way per pickup location at the first instant of every minute that has any.

    A trip counts from its pickup, included, to its dropoff, excluded. Trips without
    a later dropoff, or longer than ``longest_hours``, are clock errors and left out.

    Each trip adds one where it starts and takes one away where it ends, on every day
    that it touches. Running sums over these changes give the counts, day by day.
    """
    longest = F.make_dt_interval(F.lit(0), F.lit(longest_hours))
    timed = facts.where(
        (F.col("dropoff_datetime") > F.col("pickup_datetime")) & (F.col("dropoff_datetime") <= F.col("pickup_datetime") + longest)
    ).select(
        F.col("pickup_locationid").alias("locationid"),
        _first_full_minute("pickup_datetime").alias("start"),
        _first_full_minute("dropoff_datetime").alias("end"),
    )
    day, end = F.floor(F.col("start") / MINUTES_PER_DAY), F.floor((F.col("end") - 1) / MINUTES_PER_DAY)
    days = timed.where("start < end").withColumn("day", F.explode(F.sequence(day, end)))
    midnight = F.col("day") * MINUTES_PER_DAY
    changes = days.select(
        "locationid",
        "day",
        F.inline(
            F.array(
                F.struct(F.greatest("start", midnight).alias("minute"), F.lit(1).alias("change")),
                F.struct(F.least("end", midnight + MINUTES_PER_DAY).alias("minute"), F.lit(-1).alias("change")),
            )
        ),
    )
    # At most one row per location and minute is left before the days are sorted.
    summed = changes.groupBy("locationid", "day", "minute").agg(F.sum("change").alias("change"))
    timeline = Window.partitionBy("locationid", "day").orderBy("minute")
    counted = summed.select(
        "locationid", "minute", F.sum("change").over(timeline).alias("trips"), F.lead("minute").over(timeline).alias("next")
    ).where("trips > 0")
    minutes = counted.select("locationid", F.explode(F.sequence("minute", F.col("next") - 1)).alias("minute"), "trips")
    return minutes.select("locationid", _minute_time(F.col("minute")).alias("minute"), "trips")


def yellow_before_green(facts: DataFrame) -> DataFrame:
    """For each green trip, the latest strictly earlier yellow pickup at its pickup location.

    Pickups of both services are merged in time order within each location and day;
    the latest yellow pickup of all days before is carried over.
    """
    place = F.col("pickup_locationid")
    pickups = facts.select(
        "vendorid", "pickup_datetime", "pickup_locationid", F.to_date("pickup_datetime").alias("day"), F.col("service_type") == "Green"
    ).toDF("vendorid", "pickup_datetime", "pickup_locationid", "day", "green")
    yellow = pickups.where("NOT green").withColumn("vendorid", F.lit(None).cast("long")).distinct()
    merged = pickups.where("green").unionByName(yellow).withColumn("yellow", F.when(~F.col("green"), F.col("pickup_datetime")))
    days = merged.groupBy("pickup_locationid", "day").agg(F.max("yellow").alias("last"))
    earlier = Window.partitionBy(place).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(place.alias("place"), F.col("day").alias("on"), F.max("last").over(earlier).alias("carried"))
    # Green pickups come before yellow ones of the same instant, which do not count.
    before = Window.partitionBy("pickup_locationid", "day").orderBy("pickup_datetime", F.col("green").desc())
    latest = F.max("yellow").over(before.rowsBetween(Window.unboundedPreceding, -1))
    found = merged.withColumn("latest", latest).where("green")
    joined = found.join(carried, (place == F.col("place")) & F.col("day").eqNullSafe(F.col("on")), "left")
    return joined.select(
        "vendorid", "pickup_datetime", "pickup_locationid", F.coalesce("latest", "carried").alias("previous_yellow_pickup")
    ).withColumn("minutes_since", minutes_between("previous_yellow_pickup", "pickup_datetime"))


def _median(values: Column) -> Column:
    """Median of a non-empty array; the mean of the middle two for an even number."""
    ordered, n = F.sort_array(values), F.size(values)
    low, high = F.floor((n + 1) / 2).cast("int"), F.floor(n / 2).cast("int") + 1
    return (F.element_at(ordered, low) + F.element_at(ordered, high)) / 2.0


def unusual_pickup_hours(facts: DataFrame, year: int = 2019, threshold: float = 8) -> DataFrame:
    """Hours of ``year`` with pickups at a location, marking those far above what is usual.

    Usual is the median over all hours of the year with the same weekday and hour of
    the day, quiet ones included; the spread is the median distance from it. An hour is
    unusual if it exceeds the median by ``threshold`` spreads, or trips if the spread is
    below one. A location has at most 53 such hours of one kind, which are compared in
    one array.
    """
    first, after = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    weekdays = [(first + dt.timedelta(d)).weekday() for d in range((after - first).days)]
    start, end = (F.lit(f"{d} 00:00:00").cast("timestamp_ntz") for d in (first, after))
    hours = (
        facts.where((F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end))
        .groupBy(F.col("pickup_locationid").alias("locationid"), hour_start("pickup_datetime").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    kind = [F.weekday("pickup_hour").alias("weekday"), F.hour("pickup_hour").alias("hour")]
    alike = hours.groupBy("locationid", *kind).agg(F.collect_list(F.struct("pickup_hour", "trips")).alias("busy"))
    days = F.element_at(F.array(*[F.lit(weekdays.count(d)) for d in range(7)]), F.col("weekday") + 1)
    quiet = F.array_repeat(F.lit(0).cast("long"), days - F.size("busy"))
    counted = alike.withColumn("every", F.concat(F.transform("busy", lambda h: h["trips"]), quiet))
    usual = counted.withColumn("expected_trips", _median(F.col("every")))
    spread = usual.withColumn("spread", _median(F.transform("every", lambda n: F.abs(n - F.col("expected_trips")))))
    return spread.select("locationid", F.inline("busy"), "expected_trips", "spread").withColumn(
        "unusual", F.col("trips") - F.col("expected_trips") >= threshold * F.greatest("spread", F.lit(1.0))
    )


def joined_sessions(sessions: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Join periods (session_start, session_end, trips) of the same ``keys`` with at most ``gap_minutes`` between them."""
    timeline = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(timeline.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    starts = sessions.withColumn("reached", reached).withColumn(
        "new", F.when(F.col("session_start") <= F.col("reached") + pause, 0).otherwise(1)
    )
    numbered = starts.withColumn("session", F.sum("new").over(timeline.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("trips").alias("trips")
    ).drop("session")


def base_activity_sessions(staged: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Busy periods of each for-hire base: pickups at most ``gap_minutes`` after the one before.

    Pickups at the same time become one row first, then the periods of each day are
    found, and only those are joined across days: a base with very many trips is
    spread over its days.
    """
    base = "dispatching_base_num"
    times = staged.groupBy(base, F.col("pickup_datetime").alias("session_start")).agg(F.count(F.lit(1)).alias("trips"))
    times = times.select(base, F.to_date("session_start").alias("day"), "session_start", F.col("session_start").alias("session_end"), "trips")
    days = joined_sessions(times, [base, "day"], gap_minutes).drop("day")
    return joined_sessions(days, [base], gap_minutes)
