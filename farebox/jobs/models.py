"""Jobs over the staged models, facts, marts and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import operators as ops
from farebox.functions.columns import safe_long
from farebox.jobs.inputs import raw_fhv, raw_green, raw_yellow, raw_zones, store_table
from farebox.plans import bases, demand, facts, funnel, marts, revenue, staging, zones


def stage_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged green trips, published as the view ``stg_green_tripdata``."""
    df = staging.stage_green(raw_green(spark, root))
    df.createOrReplaceTempView("stg_green_tripdata")
    return df


def stage_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips, published as the view ``stg_yellow_tripdata``."""
    df = staging.stage_yellow(raw_yellow(spark, root))
    df.createOrReplaceTempView("stg_yellow_tripdata")
    return df


def stage_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips of 2019, published as the view ``stg_fhv_tripdata``."""
    df = staging.stage_fhv(raw_fhv(spark, root))
    df.createOrReplaceTempView("stg_fhv_tripdata")
    return df


def staging_test_run(spark: SparkSession, root: str, n: int = 100, test_run: bool = True) -> DataFrame:
    """Staged green trips capped at ``n`` rows when test-run mode is on."""
    return staging.cap_rows(staging.stage_green(raw_green(spark, root)), n, enabled=test_run)


def zone_dimension(spark: SparkSession, root: str, name: str = "dim_zones") -> DataFrame:
    """The zone dimension built from the lookup, stored as a table."""
    return store_table(zones.zone_dimension(raw_zones(spark, root)), name)


def trip_facts_plan(spark: SparkSession, root: str) -> DataFrame:
    """Green and yellow trips with pickup and dropoff zones, as a plan (nothing stored)."""
    return facts.trip_facts(
        staging.stage_green(raw_green(spark, root)),
        staging.stage_yellow(raw_yellow(spark, root)),
        zones.zone_dimension(raw_zones(spark, root)),
    )


def fhv_facts_plan(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips of 2019 with pickup and dropoff zones, as a plan (nothing stored)."""
    return facts.fhv_facts(staging.stage_fhv(raw_fhv(spark, root)), zones.zone_dimension(raw_zones(spark, root)))


def trip_facts(spark: SparkSession, root: str, name: str = "fact_trips") -> DataFrame:
    """Green and yellow trips with pickup and dropoff zones, stored as a table.

    Builds the models in order: the staged views, the zone dimension table,
    then the fact table from them.
    """
    green = stage_green_trips(spark, root)
    yellow = stage_yellow_trips(spark, root)
    return store_table(facts.trip_facts(green, yellow, zone_dimension(spark, root)), name)


def fhv_facts(spark: SparkSession, root: str, name: str = "fact_fhv_trips") -> DataFrame:
    """For-hire trips of 2019 with pickup and dropoff zones, stored as a table."""
    return store_table(facts.fhv_facts(stage_fhv_trips(spark, root), zone_dimension(spark, root)), name)


def monthly_zone_revenue(spark: SparkSession, root: str, name: str = "dm_monthly_zone_revenue") -> DataFrame:
    """Monthly revenue per pickup zone name and service (the flagship mart), stored as a table.

    The staged views, zone dimension and trip fact table are built first; the
    mart is then aggregated from the stored fact table.
    """
    return store_table(marts.monthly_zone_revenue(trip_facts(spark, root)), name)


def fact_mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per service and month: fact and mart trip counts and totals, and whether they agree."""
    facts = trip_facts(spark, root)
    mart = store_table(marts.monthly_zone_revenue(facts), "dm_monthly_zone_revenue")
    return marts.fact_mart_reconciliation(facts, mart)


def monthly_trips_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup month for the green, yellow and for-hire fact tables."""
    return marts.monthly_trips_by_service(trip_facts_plan(spark, root), fhv_facts_plan(spark, root))


def monthly_revenue_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Fares, totals and trips per pickup borough, month and service."""
    return marts.monthly_revenue_by_borough(trip_facts_plan(spark, root))


def fhv_base_affiliation(spark: SparkSession, root: str) -> DataFrame:
    """Per dispatching base: trips, unaffiliated trips, other-base trips and spelling variants."""
    return bases.base_affiliation(raw_fhv(spark, root))


def _hourly(spark: SparkSession, root: str, service: str) -> DataFrame:
    if service == "green":
        return revenue.hourly_zone_revenue(raw_green(spark, root), "lpep_pickup_datetime")
    if service == "yellow":
        return revenue.hourly_zone_revenue(raw_yellow(spark, root), "tpep_pickup_datetime")
    raise ValueError(f"unknown service {service!r}")


def hourly_zone_revenue(spark: SparkSession, root: str, service: str = "green") -> DataFrame:
    """Whole-unit revenue and trip count per pickup location and hour for one service."""
    return _hourly(spark, root, service)


def hourly_service_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Green and yellow hourly revenue side by side where both have the zone-hour."""
    return revenue.hourly_services_side_by_side(raw_green(spark, root), raw_yellow(spark, root))


def seed_load(spark: SparkSession, root: str, name: str = "taxi_zone_lookup") -> DataFrame:
    """The zone lookup typed, with a numeric key, stored as a table replacing an earlier load."""
    return store_table(zones.load_zone_seed(raw_zones(spark, root)), name)


def zone_pickup_counts(spark: SparkSession, root: str) -> DataFrame:
    """For-hire pickups per zone name; the lookup key is text compared as an integer."""
    z = raw_zones(spark, root).select(
        safe_long(F.btrim("LocationID")).alias("locationid"), F.col("Zone").alias("zone")
    )
    trips = raw_fhv(spark, root).select(F.col("PUlocationID").cast("bigint").alias("pu"))
    joined = trips.join(ops.bounded_broadcast(z), F.col("pu") == F.col("locationid"), "inner")
    return joined.groupBy("zone").agg(F.count(F.lit(1)).alias("pick_up_freq"))


def least_frequent_zones(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` zones with the fewest for-hire pickups, ranked from 1."""
    counts = zone_pickup_counts(spark, root)
    order = [F.col("pick_up_freq").asc(), F.col("zone").asc_nulls_first()]
    return ops.ranked_top_k(counts, order, k).select("rank", "zone", "pick_up_freq")


def fhv_monthly_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips per pickup zone name and month, from the for-hire facts."""
    return marts.fhv_monthly_zone_trips(fhv_facts_plan(spark, root))


def tip_share_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Tips as a share of fares per service, month and payment label, from the trip facts."""
    return marts.tip_share_by_payment(trip_facts_plan(spark, root))


def dropoff_zone_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue between boroughs per month, from the trip facts."""
    return marts.dropoff_zone_flows(trip_facts_plan(spark, root))


def zone_demand_profile(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Mean taxi pickups per location, weekday and hour over a year, from the trip facts."""
    return demand.zone_demand_profile(trip_facts_plan(spark, root), year)


def zone_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of travel minutes between locations, from the trip facts."""
    return demand.zone_travel_times(trip_facts_plan(spark, root))


def trip_load_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips per service and month, and how many each step before the fact tables drops."""
    raw = {"Green": raw_green(spark, root), "Yellow": raw_yellow(spark, root), "FHV": raw_fhv(spark, root)}
    stage = {"Green": staging.stage_green, "Yellow": staging.stage_yellow, "FHV": staging.stage_fhv}
    staged = {service: stage[service](df) for service, df in raw.items()}
    return funnel.trip_load_funnel(raw, staged, zones.zone_dimension(raw_zones(spark, root)))


def build_models(green: DataFrame, yellow: DataFrame, for_hire: DataFrame, lookup: DataFrame) -> dict[str, DataFrame]:
    """Build every model from raw trips and the zone lookup, each after those it reads.

    Staged models become views; the dimension, facts and mart become tables that
    replace earlier ones. Returns the stored models by name.
    """
    staged = {
        "stg_green_tripdata": staging.stage_green(green),
        "stg_yellow_tripdata": staging.stage_yellow(yellow),
        "stg_fhv_tripdata": staging.stage_fhv(for_hire),
    }
    for view, df in staged.items():
        df.createOrReplaceTempView(view)
    green, yellow, for_hire = staged.values()
    dimension = store_table(zones.zone_dimension(lookup), "dim_zones")
    trips = store_table(facts.trip_facts(green, yellow, dimension), "fact_trips")
    return {
        "stage_green_trips": green,
        "stage_yellow_trips": yellow,
        "stage_fhv_trips": for_hire,
        "zone_dimension": dimension,
        "trip_facts": trips,
        "fhv_facts": store_table(facts.fhv_facts(for_hire, dimension), "fact_fhv_trips"),
        "monthly_zone_revenue": store_table(marts.monthly_zone_revenue(trips), "dm_monthly_zone_revenue"),
    }


def build_all_models(spark: SparkSession, root: str) -> DataFrame:
    """Build every model once from the raw tables; one row per model with its stored size."""
    models = build_models(raw_green(spark, root), raw_yellow(spark, root), raw_fhv(spark, root), raw_zones(spark, root))
    sizes = [(m, "view" if m.startswith("stage_") else "table", stored.count()) for m, stored in models.items()]
    return spark.createDataFrame(sizes, "model string, materialized string, row_count bigint")
