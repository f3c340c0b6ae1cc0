"""Reference SQL for the batch queries, in the DuckDB dialect.

Each constant states, over the raw tables registered as views under their own
names, what the query of the same name returns. Tests run both and compare the
results; the SQL is written independently of the DataFrame plans.
"""

# Payment code labels as a CASE expression over a column named payment_type.
_PAYMENT_LABEL = (
    "CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
    "WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END"
)


def _money(c: str) -> str:
    return f"TRY_CAST({c} AS DECIMAL(38,9))"


def _is_nan(c: str) -> str:
    # Text test: DuckDB's isnan() misses NaN values with some bit patterns.
    return f"coalesce(lower(CAST({c} AS VARCHAR)) LIKE '%nan%', false)"


def _staged(table: str, prefix: str, rest: list[str], yellow: bool) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in rest)
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    trip_type = "CAST(1 AS BIGINT)" if yellow else "trip_type"
    ehail = "CAST(0 AS DECIMAL(38,9))" if yellow else _money("ehail_fee")
    return f"""
SELECT
  md5(concat_ws('-', coalesce(CAST(VendorID AS VARCHAR), '_null_'),
                     coalesce(strftime({pickup}, '%Y-%m-%d %H:%M:%S.%f'), '_null_'))) AS tripid,
  VendorID AS vendorid, RatecodeID AS ratecodeid,
  PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
  {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime,
  store_and_fwd_flag, passenger_count,
  {_money('trip_distance')} AS trip_distance,
  {trip_type} AS trip_type,
  {_money('fare_amount')} AS fare_amount, {_money('extra')} AS extra, {_money('mta_tax')} AS mta_tax,
  {_money('tip_amount')} AS tip_amount, {_money('tolls_amount')} AS tolls_amount,
  {ehail} AS ehail_fee, {_money('improvement_surcharge')} AS improvement_surcharge,
  {_money('total_amount')} AS total_amount,
  coalesce(payment_type, 0) AS payment_type,
  {_PAYMENT_LABEL} AS payment_type_description
FROM (
  SELECT *, row_number() OVER (PARTITION BY VendorID, {pickup} ORDER BY {order}) AS rn
  FROM {table} WHERE VendorID IS NOT NULL
) WHERE rn = 1"""


_GREEN_REST = [
    "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID", "PULocationID", "DOLocationID",
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "trip_type", "congestion_surcharge",
]
_YELLOW_REST = [
    "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
    "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
]

STAGED_GREEN_TRIPS_SQL = _staged("green_trips", "lpep", _GREEN_REST, yellow=False)
STAGED_YELLOW_TRIPS_SQL = _staged("yellow_trips", "tpep", _YELLOW_REST, yellow=True)

STAGED_FHV_TRIPS_SQL = """
SELECT dispatching_base_num, pickup_datetime, CAST(year(pickup_datetime) AS BIGINT) AS pickup_year,
       dropOff_datetime AS dropoff_datetime,
       CAST(PUlocationID AS BIGINT) AS pickup_locationid, CAST(DOlocationID AS BIGINT) AS dropoff_locationid,
       SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2020-01-01 00:00:00'"""

STAGING_TEST_RUN_SQL = f"SELECT * FROM ({STAGED_GREEN_TRIPS_SQL}) ORDER BY vendorid, pickup_datetime LIMIT 100"

ZONE_SEED_SQL = """
SELECT CAST(trim(LocationID) AS BIGINT) AS locationid, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones"""

ZONE_DIMENSION_SQL = """
SELECT CAST(trim(LocationID) AS BIGINT) AS locationid, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones"""

_STAGED_COLS_FROM_PICKUP = (
    "s.pickup_datetime, s.dropoff_datetime, s.store_and_fwd_flag, s.passenger_count, s.trip_distance, "
    "s.trip_type, s.fare_amount, s.extra, s.mta_tax, s.tip_amount, s.tolls_amount, s.ehail_fee, "
    "s.improvement_surcharge, s.total_amount, s.payment_type, s.payment_type_description"
)

TRIP_FACTS_SQL = f"""
WITH stacked AS (
  SELECT *, 'Green' AS service_type FROM ({STAGED_GREEN_TRIPS_SQL})
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM ({STAGED_YELLOW_TRIPS_SQL})
), dim AS (
  SELECT * FROM ({ZONE_DIMENSION_SQL}) WHERE borough != 'Unknown'
)
SELECT s.tripid, s.vendorid, s.service_type, s.ratecodeid,
       s.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       s.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       {_STAGED_COLS_FROM_PICKUP}
FROM stacked s
JOIN dim pz ON s.pickup_locationid = pz.locationid
JOIN dim dz ON s.dropoff_locationid = dz.locationid"""

FHV_FACTS_SQL = f"""
WITH dim AS (SELECT * FROM ({ZONE_DIMENSION_SQL}) WHERE borough != 'Unknown')
SELECT s.dispatching_base_num, s.pickup_datetime, s.pickup_year, s.dropoff_datetime,
       s.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       s.dropoff_locationid, s.sr_flag, s.affiliated_base_number,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM ({STAGED_FHV_TRIPS_SQL}) s
JOIN dim pz ON s.pickup_locationid = pz.locationid
JOIN dim dz ON s.dropoff_locationid = dz.locationid"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount, sum(ehail_fee) AS revenue_monthly_ehail_fee,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount,
       count(tripid) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count,
       CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM ({TRIP_FACTS_SQL})
GROUP BY 1, 2, 3"""

FACT_MART_RECONCILIATION_SQL = f"""
WITH f AS (
  SELECT service_type, date_trunc('month', pickup_datetime) AS revenue_month,
         count(tripid) AS fact_trips, CAST(sum(total_amount) AS DECIMAL(38,9)) AS fact_total
  FROM ({TRIP_FACTS_SQL}) GROUP BY 1, 2
), m AS (
  SELECT service_type, revenue_month, CAST(sum(total_monthly_trips) AS BIGINT) AS mart_trips,
         CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,9)) AS mart_total
  FROM ({MONTHLY_ZONE_REVENUE_SQL}) GROUP BY 1, 2
)
SELECT coalesce(f.service_type, m.service_type) AS service_type,
       coalesce(f.revenue_month, m.revenue_month) AS revenue_month,
       f.fact_trips, m.mart_trips, f.fact_total, m.mart_total,
       coalesce(f.fact_trips = m.mart_trips
                AND (f.fact_total = m.mart_total OR (f.fact_total IS NULL AND m.mart_total IS NULL)), false) AS matches
FROM f FULL OUTER JOIN m ON f.service_type = m.service_type AND f.revenue_month = m.revenue_month"""

MONTHLY_TRIPS_BY_SERVICE_SQL = f"""
SELECT service_type, date_trunc('month', pickup_datetime) AS trip_month, count(*) AS trips
FROM (SELECT service_type, pickup_datetime FROM ({TRIP_FACTS_SQL})
      UNION ALL SELECT 'FHV', pickup_datetime FROM ({FHV_FACTS_SQL}))
GROUP BY 1, 2"""


def _hourly(table: str, pickup: str) -> str:
    return f"""
SELECT PULocationID AS zone, date_trunc('hour', {pickup}) AS pickup_datetime,
       CAST(sum(TRY_CAST(total_amount AS DECIMAL(20,2))) AS DECIMAL(10,0)) AS revenue,
       count(*) AS number_of_records
FROM {table} WHERE {pickup} > TIMESTAMP '2019-01-01 00:00:00'
GROUP BY 1, 2"""


HOURLY_GREEN_REVENUE_SQL = _hourly("green_trips", "lpep_pickup_datetime")
HOURLY_YELLOW_REVENUE_SQL = _hourly("yellow_trips", "tpep_pickup_datetime")

HOURLY_SERVICE_REVENUE_SQL = f"""
SELECT g.zone, g.pickup_datetime, g.revenue AS green_revenue, g.number_of_records AS green_number_of_records,
       y.revenue AS yellow_revenue, y.number_of_records AS yellow_number_of_records
FROM ({HOURLY_GREEN_REVENUE_SQL}) g
JOIN ({HOURLY_YELLOW_REVENUE_SQL}) y ON g.zone = y.zone AND g.pickup_datetime = y.pickup_datetime"""

ZONE_PICKUP_COUNTS_SQL = """
SELECT z.Zone AS zone, count(*) AS pick_up_freq
FROM fhv_trips t JOIN taxi_zones z ON CAST(t.PUlocationID AS BIGINT) = TRY_CAST(z.LocationID AS BIGINT)
GROUP BY 1"""

LEAST_FREQUENT_ZONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pick_up_freq ASC, zone ASC NULLS FIRST) AS BIGINT) AS rank,
       zone, pick_up_freq
FROM ({ZONE_PICKUP_COUNTS_SQL})
ORDER BY pick_up_freq ASC, zone ASC NULLS FIRST
LIMIT 20"""

COUNT_TRIPS_SQL = "SELECT count(*) AS n FROM green_trips"
ZERO_FARE_COUNT_SQL = "SELECT count(*) FILTER (WHERE fare_amount = 0) AS n FROM green_trips"
COUNT_DISTINCT_PICKUP_LOCATIONS_SQL = "SELECT count(DISTINCT PULocationID) AS n FROM green_trips"

PICKUP_LOCATIONS_IN_DATE_RANGE_SQL = """
SELECT DISTINCT PULocationID FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'"""

CLEAN_GREEN_TRIPS_SQL = """
SELECT VendorID AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
       RatecodeID AS rate_code_id, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge,
       CAST(lpep_pickup_datetime AS DATE) AS lpep_pickup_date
FROM green_trips
WHERE passenger_count > 0 AND trip_distance > 0 AND NOT """ + _is_nan("trip_distance")

DISTINCT_VENDORS_SQL = f"SELECT DISTINCT vendor_id FROM ({CLEAN_GREEN_TRIPS_SQL})"

CHECK_POSITIVE_CLEANING_SQL = f"""
SELECT true AS has_vendor_id,
       CAST(coalesce(sum(CASE WHEN passenger_count > 0 AND trip_distance > 0 AND NOT {_is_nan("trip_distance")}
                              THEN 0 ELSE 1 END), 0) AS BIGINT) AS bad_rows
FROM ({CLEAN_GREEN_TRIPS_SQL})"""

TRIPS_ON_DAY_SQL = """
SELECT count(*) AS num_taxi_trips FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMP '2019-10-15 00:00:00' AND pickup_datetime < TIMESTAMP '2019-10-16 00:00:00'"""

LONGEST_TRIP_SQL = """
SELECT max((floor(epoch(dropOff_datetime)) - floor(epoch(pickup_datetime))) / 3600.0) AS longest_trip
FROM fhv_trips"""

CHECK_NOT_NULL_VENDOR_SQL = """
SELECT 'green' AS service, lpep_pickup_datetime AS pickup_datetime, PULocationID, DOLocationID, total_amount
FROM green_trips WHERE VendorID IS NULL
UNION ALL
SELECT 'yellow', tpep_pickup_datetime, PULocationID, DOLocationID, total_amount
FROM yellow_trips WHERE VendorID IS NULL"""

CHECK_UNIQUE_TRIPID_SQL = f"""
SELECT vendorid, pickup_datetime, count(*) AS n FROM ({TRIP_FACTS_SQL})
WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1"""

CHECK_PAYMENT_CODES_SQL = f"""
SELECT 'green' AS service, payment_type, count(*) AS n FROM ({STAGED_GREEN_TRIPS_SQL})
WHERE payment_type IS NOT NULL AND payment_type NOT IN (0, 1, 2, 3, 4, 5) GROUP BY payment_type
UNION ALL
SELECT 'yellow', payment_type, count(*) FROM ({STAGED_YELLOW_TRIPS_SQL})
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5) GROUP BY payment_type"""


def _relationships(service: str, staged: str, column: str) -> str:
    return f"""
SELECT '{service}' AS service, '{column}' AS column_name, {column} AS locationid, count(*) AS n
FROM ({staged}) s
WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT locationid FROM ({ZONE_SEED_SQL}))
GROUP BY {column}"""


CHECK_ZONE_RELATIONSHIPS_SQL = " UNION ALL ".join(
    _relationships(svc, staged, col)
    for svc, staged in (("green", STAGED_GREEN_TRIPS_SQL), ("yellow", STAGED_YELLOW_TRIPS_SQL))
    for col in ("pickup_locationid", "dropoff_locationid")
)


def _suite(model: str, staged: str, accepted: str) -> str:
    seed = f"(SELECT locationid FROM ({ZONE_SEED_SQL}))"
    do_severity = "error" if model == "green" else "warn"
    return f"""
SELECT '{model}' AS model, 'unique' AS test_name, 'tripid' AS column_name,
       (SELECT count(*) FROM (SELECT tripid FROM ({staged}) WHERE tripid IS NOT NULL
                              GROUP BY tripid HAVING count(*) > 1)) AS failures, 'warn' AS severity
UNION ALL SELECT '{model}', 'not_null', 'tripid',
       (SELECT count(*) FROM ({staged}) WHERE tripid IS NULL), 'warn'
UNION ALL SELECT '{model}', 'relationships', 'pickup_locationid',
       (SELECT count(*) FROM ({staged}) WHERE pickup_locationid IS NOT NULL
          AND pickup_locationid NOT IN {seed}), 'warn'
UNION ALL SELECT '{model}', 'relationships', 'dropoff_locationid',
       (SELECT count(*) FROM ({staged}) WHERE dropoff_locationid IS NOT NULL
          AND dropoff_locationid NOT IN {seed}), '{do_severity}'
UNION ALL SELECT '{model}', 'accepted_values', 'payment_type',
       (SELECT count(DISTINCT payment_type) FROM ({staged}) WHERE payment_type IS NOT NULL
          AND payment_type NOT IN ({accepted})), 'warn'"""


STAGING_QUALITY_REPORT_SQL = f"""
SELECT model, test_name, column_name, CAST(failures AS BIGINT) AS failures, severity,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
FROM ({_suite('green', STAGED_GREEN_TRIPS_SQL, '0, 1, 2, 3, 4, 5')}
      UNION ALL {_suite('yellow', STAGED_YELLOW_TRIPS_SQL, '1, 2, 3, 4, 5')})"""

PAYMENT_TYPE_LABELS_SQL = f"""
SELECT payment_type, {_PAYMENT_LABEL} AS payment_type_description, count(*) AS trips
FROM (SELECT payment_type FROM green_trips UNION ALL SELECT payment_type FROM yellow_trips)
GROUP BY payment_type"""


# ---------------------------------------------------------------- delivered CSV lines

_INT_RE = "[+-]?[0-9]+"
_DOUBLE_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TS_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Declared text types of the green and for-hire CSV columns, in output order.
GREEN_CSV_TYPES = [
    ("VendorID", "bigint"), ("lpep_pickup_datetime", "timestamp"), ("lpep_dropoff_datetime", "timestamp"),
    ("store_and_fwd_flag", "string"), ("RatecodeID", "bigint"), ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"), ("passenger_count", "bigint"), ("trip_distance", "double"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("ehail_fee", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("payment_type", "bigint"), ("trip_type", "bigint"),
    ("congestion_surcharge", "double"),
]
FHV_CSV_TYPES = [
    ("dispatching_base_num", "string"), ("pickup_datetime", "timestamp"), ("dropOff_datetime", "timestamp"),
    ("PUlocationID", "int"), ("DOlocationID", "int"), ("SR_Flag", "string"), ("Affiliated_base_number", "string"),
]


def _typed(text: str, kind: str) -> str:
    if kind == "bigint":
        return f"CASE WHEN regexp_full_match({text}, '{_INT_RE}') THEN TRY_CAST({text} AS BIGINT) END"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({text}, '{_INT_RE}') THEN TRY_CAST({text} AS INTEGER) END"
    if kind == "double":
        return f"CASE WHEN regexp_full_match({text}, '{_DOUBLE_RE}') THEN TRY_CAST({text} AS DOUBLE) END"
    if kind == "timestamp":
        return f"CASE WHEN regexp_full_match({text}, '{_TS_RE}') THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"
    return text


def _parsed_lines(service: str, types, months: list[str] | None = None, by_name: bool = True) -> str:
    month_filter = ""
    if months:
        month_filter = " AND substr(file_name, length('" + service + "_tripdata_') + 1, 7) IN (" + ", ".join(
            f"'{m}'" for m in months
        ) + ")"
    texts, typed, bad = [], [], []
    for i, (name, kind) in enumerate(types):
        idx = f"list_position(header, '{name}')" if by_name else str(i + 1)
        texts.append(f"nullif(fields[{idx}], '') AS t{i}")
        typed.append(f"{_typed(f't{i}', kind)} AS {name}")
        if kind != "string":
            bad.append(f"(t{i} IS NOT NULL AND {_typed(f't{i}', kind)} IS NULL)")
    any_bad = " OR ".join(bad) if bad else "false"
    return f"""
WITH l AS (
  SELECT * FROM trip_csv_lines WHERE file_name LIKE '{service}\\_tripdata\\_%' ESCAPE '\\'{month_filter}
), e AS (
  SELECT l.* FROM l JOIN (SELECT file_name, min(arrived_at) AS arrived_at FROM l GROUP BY 1) f
    ON l.file_name = f.file_name AND l.arrived_at = f.arrived_at
), h AS (
  SELECT file_name, arrived_at, string_split(line, ',') AS header FROM e WHERE line_no = 1
), d AS (
  SELECT e.file_name, e.line_no, e.line, string_split(e.line, ',') AS fields, h.header
  FROM e JOIN h ON e.file_name = h.file_name AND e.arrived_at = h.arrived_at
  WHERE e.line_no > 1 AND e.line <> ''
), t AS (
  SELECT file_name, line_no, line, len(fields) <> len(header) AS short, {", ".join(texts)} FROM d
)
SELECT file_name, line_no, line,
       CASE WHEN short THEN 'field_count' WHEN {any_bad} THEN 'bad_value' END AS reason,
       {", ".join(typed)}
FROM t"""


def _cols(types) -> str:
    return ", ".join(n for n, _ in types)


GREEN_CSV_MONTHS_SQL = f"SELECT {_cols(GREEN_CSV_TYPES)} FROM ({_parsed_lines('green', GREEN_CSV_TYPES, ['2019-10', '2019-11', '2019-12'])})"

CSV_BAD_ROWS_QUARANTINE_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({_parsed_lines('green', GREEN_CSV_TYPES)}) WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, reason FROM ({_parsed_lines('fhv', FHV_CSV_TYPES)}) WHERE reason IS NOT NULL"""

CSV_TO_DATABASE_SQL = (
    "SELECT "
    + ", ".join(f"{n} AS {n.lower()}" for n, _ in GREEN_CSV_TYPES)
    + f" FROM ({_parsed_lines('green', GREEN_CSV_TYPES)}) WHERE reason IS NULL"
)


def _clean_over(source: str) -> str:
    return f"""
SELECT VendorID AS vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
       RatecodeID AS rate_code_id, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge,
       CAST(lpep_pickup_datetime AS DATE) AS lpep_pickup_date
FROM ({source})
WHERE passenger_count > 0 AND trip_distance > 0 AND NOT {_is_nan('trip_distance')}"""


GREEN_ETL_FAN_OUT_SQL = _clean_over(
    f"SELECT * FROM ({_parsed_lines('green', GREEN_CSV_TYPES, ['2019-10', '2019-11', '2019-12'])}) WHERE reason IS NULL"
)
INCREMENTAL_GREEN_INGEST_SQL = _clean_over(_parsed_lines("green", GREEN_CSV_TYPES))

CSV_SCAN_TYPED_SQL = f"SELECT {_cols(FHV_CSV_TYPES)} FROM ({_parsed_lines('fhv', FHV_CSV_TYPES, by_name=False)})"
CSV_SCAN_STRINGS_SQL = f"SELECT {_cols(FHV_CSV_TYPES)} FROM ({_parsed_lines('fhv', [(n, 'string') for n, _ in FHV_CSV_TYPES], by_name=False)})"

LAND_MONTHLY_FILES_ONCE_SQL = """
SELECT file_name, arrived_at, row_number() OVER (PARTITION BY file_name ORDER BY arrived_at) = 1 AS landed,
       count(*) AS lines
FROM trip_csv_lines GROUP BY file_name, arrived_at"""

PARTITION_BY_LOAD_DATE_SQL = """
SELECT file_name, line_no, line, arrived_at, CAST(arrived_at AS DATE) AS load_date FROM trip_csv_lines"""

EXPIRE_OLD_PARTITIONS_SQL = f"""
SELECT * FROM ({PARTITION_BY_LOAD_DATE_SQL}) WHERE load_date >= DATE '2020-01-14' - INTERVAL 3 DAY"""

# ---------------------------------------------------------------- layouts and tables

REWRITE_PICKUP_DAYS_SQL = CLEAN_GREEN_TRIPS_SQL
GUARDED_PARTITION_SCAN_SQL = f"""
SELECT * FROM ({CLEAN_GREEN_TRIPS_SQL}) WHERE lpep_pickup_date BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'"""
PARTITION_BY_PICKUP_DAY_SQL = "SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips"
PARTITION_BY_LOCATION_RANGE_SQL = """
SELECT *, CAST(CASE WHEN PULocationID >= 0 AND PULocationID < 270
                    THEN 0 + 10 * floor((PULocationID - 0) / 10)
                    WHEN PULocationID IS NOT NULL THEN -10 END AS BIGINT) AS location_bucket
FROM yellow_trips"""
TABLE_REPLACE_SQL = "SELECT * FROM green_trips"
EXTERNAL_TABLE_PARQUET_SQL = "SELECT * FROM green_trips"
TABLE_PARTITION_CLUSTER_SQL = "SELECT *, CAST(lpep_pickup_datetime AS DATE) AS pickup_date FROM green_trips"
LAYOUT_COMPARISON_SQL = f"""
SELECT 'plain' AS layout, count(*) AS n_locations FROM ({PICKUP_LOCATIONS_IN_DATE_RANGE_SQL})
UNION ALL
SELECT 'partitioned', count(*) FROM ({PICKUP_LOCATIONS_IN_DATE_RANGE_SQL})"""
LIST_NAMESPACE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT 'trips_raw' AS namespace, '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("green_trips", "yellow_trips", "fhv_trips", "taxi_zones", "trip_csv_lines", "person_batches")
)
CUSTOM_TRANSFORM_WITH_CHECKS_SQL = CLEAN_GREEN_TRIPS_SQL

# ---------------------------------------------------------------- person batches

PEOPLE_APPEND_EVOLVE_SQL = "SELECT id, name, age, city, occupation, batch, loaded_at FROM person_batches"
PEOPLE_MERGE_UPSERT_SQL = """
SELECT id, name, age, city, occupation, batch, loaded_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY batch DESC, loaded_at DESC, name ASC NULLS FIRST, age ASC NULLS FIRST,
             city ASC NULLS FIRST, occupation ASC NULLS FIRST) AS rn
  FROM person_batches
) WHERE rn = 1"""

STREAMING_HOURLY_ZONE_REVENUE_SQL = HOURLY_YELLOW_REVENUE_SQL

MONTHLY_REVENUE_BY_BOROUGH_SQL = f"""
SELECT pickup_borough AS revenue_borough, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(total_amount) AS revenue_monthly_total_amount,
       count(tripid) AS total_monthly_trips
FROM ({TRIP_FACTS_SQL})
GROUP BY 1, 2, 3"""

FHV_BASE_AFFILIATION_SQL = """
SELECT dispatching_base_num, count(*) AS trips,
       count(*) FILTER (WHERE Affiliated_base_number IS NULL) AS unaffiliated,
       count(*) FILTER (WHERE Affiliated_base_number IS NOT NULL
                        AND upper(trim(Affiliated_base_number)) <> upper(trim(dispatching_base_num))) AS other_base,
       count(*) FILTER (WHERE Affiliated_base_number IS NOT NULL AND Affiliated_base_number <> dispatching_base_num
                        AND upper(trim(Affiliated_base_number)) = upper(trim(dispatching_base_num))) AS needs_normalising
FROM fhv_trips
GROUP BY dispatching_base_num"""

ZONE_SKEW_REPORT_SQL = """
WITH c AS (
  SELECT service, pickup_locationid, count(*) AS trips FROM (
    SELECT 'green' AS service, PULocationID AS pickup_locationid FROM green_trips
    UNION ALL SELECT 'yellow', PULocationID FROM yellow_trips
    UNION ALL SELECT 'fhv', CAST(PUlocationID AS BIGINT) FROM fhv_trips
  ) GROUP BY 1, 2
)
SELECT service, pickup_locationid, trips,
       CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY service) AS share,
       CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY service) >= 0.05 AS hot
FROM c"""

TRIP_TIMESTAMP_ANOMALIES_SQL = """
SELECT service, date_trunc('month', pickup_datetime) AS pickup_month, count(*) AS trips,
       count(*) FILTER (WHERE dropoff_datetime IS NULL) AS missing_dropoff,
       count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS dropoff_before_pickup,
       count(*) FILTER (WHERE dropoff_datetime = pickup_datetime) AS zero_duration,
       count(*) FILTER (WHERE dropoff_datetime > pickup_datetime + INTERVAL 1 DAY) AS over_one_day
FROM (
  SELECT 'green' AS service, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime FROM green_trips
  UNION ALL SELECT 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips
  UNION ALL SELECT 'fhv', pickup_datetime, dropOff_datetime FROM fhv_trips
)
GROUP BY 1, 2"""

FHV_MONTHLY_ZONE_TRIPS_SQL = f"""
SELECT pickup_zone, date_trunc('month', pickup_datetime) AS trip_month, count(*) AS trips
FROM ({FHV_FACTS_SQL})
GROUP BY 1, 2"""

TIP_SHARE_BY_PAYMENT_SQL = f"""
SELECT service_type, date_trunc('month', pickup_datetime) AS revenue_month, payment_type_description,
       count(*) AS trips,
       CAST(sum(tip_amount) AS DOUBLE) / NULLIF(CAST(sum(fare_amount) AS DOUBLE), 0) AS tip_share
FROM ({TRIP_FACTS_SQL})
GROUP BY 1, 2, 3"""

DROPOFF_ZONE_FLOWS_SQL = f"""
SELECT pickup_borough, dropoff_borough, date_trunc('month', pickup_datetime) AS revenue_month,
       count(*) AS trips, sum(total_amount) AS revenue
FROM ({TRIP_FACTS_SQL})
GROUP BY 1, 2, 3"""

PEOPLE_AGE_TOTALS_SQL = f"""
SELECT 'append' AS load, count(*) AS records, CAST(sum(age) AS BIGINT) AS total_age FROM person_batches
UNION ALL
SELECT 'merge', count(*), CAST(sum(age) AS BIGINT) FROM ({PEOPLE_MERGE_UPSERT_SQL})"""

ZONE_DEMAND_PROFILE_SQL = f"""
WITH trips AS (
  SELECT pickup_locationid AS locationid, isodow(pickup_datetime) AS weekday, hour(pickup_datetime) AS hour
  FROM ({TRIP_FACTS_SQL}) WHERE year(pickup_datetime) = 2019
), days AS (
  SELECT isodow(d) AS weekday, count(*) AS n
  FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2020-01-01', INTERVAL 1 DAY) t(d) GROUP BY 1
), grid AS (
  SELECT locationid, weekday, n, hour
  FROM (SELECT DISTINCT locationid FROM trips), days, range(24) h(hour)
), counts AS (SELECT locationid, weekday, hour, count(*) AS trips FROM trips GROUP BY ALL)
SELECT g.locationid, g.weekday, g.hour, coalesce(c.trips, 0) AS trips, coalesce(c.trips, 0) / CAST(g.n AS DOUBLE) AS mean_trips
FROM grid g LEFT JOIN counts c USING (locationid, weekday, hour)"""

ZONE_TRAVEL_TIMES_SQL = f"""
WITH timed AS (
  SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS minutes
  FROM ({TRIP_FACTS_SQL}) WHERE dropoff_datetime > pickup_datetime
)
SELECT pickup_locationid, dropoff_locationid, any_value(pickup_zone) AS pickup_zone, any_value(dropoff_zone) AS dropoff_zone,
       count(*) AS trips, quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM timed GROUP BY 1, 2"""


def _funnel(service: str, table: str, pickup: str, facts: str) -> str:
    taxi = service != "FHV"
    key = f"CASE WHEN VendorID IS NOT NULL THEN struct_pack(v := VendorID, p := {pickup}) END"
    repeated = f"count(VendorID) - count(DISTINCT {key})" if taxi else "0"
    return f"""
SELECT '{service}' AS service_type, r.pickup_month, raw_rows, no_vendor, repeated, outside_year,
       raw_rows - no_vendor - repeated - outside_year - coalesce(n, 0) AS unknown_zone, coalesce(n, 0) AS fact_rows
FROM (
  SELECT date_trunc('month', {pickup}) AS pickup_month, count(*) AS raw_rows,
         {'count(*) - count(VendorID)' if taxi else '0'} AS no_vendor, {repeated} AS repeated,
         {'0' if taxi else f'sum(CASE WHEN year({pickup}) = 2019 THEN 0 ELSE 1 END)'} AS outside_year
  FROM {table} GROUP BY 1
) r LEFT JOIN (
  SELECT date_trunc('month', pickup_datetime) AS pickup_month, count(*) AS n FROM ({facts}) GROUP BY 1
) f ON r.pickup_month IS NOT DISTINCT FROM f.pickup_month"""


TRIP_LOAD_FUNNEL_SQL = " UNION ALL ".join(
    [
        _funnel("Green", "green_trips", "lpep_pickup_datetime", f"SELECT * FROM ({TRIP_FACTS_SQL}) WHERE service_type = 'Green'"),
        _funnel("Yellow", "yellow_trips", "tpep_pickup_datetime", f"SELECT * FROM ({TRIP_FACTS_SQL}) WHERE service_type = 'Yellow'"),
        _funnel("FHV", "fhv_trips", "pickup_datetime", FHV_FACTS_SQL),
    ]
)

BUILD_ALL_MODELS_SQL = " UNION ALL ".join(
    f"SELECT '{model}' AS model, '{kind}' AS materialized, count(*) AS row_count FROM ({sql})"
    for model, kind, sql in (
        ("stage_green_trips", "view", STAGED_GREEN_TRIPS_SQL),
        ("stage_yellow_trips", "view", STAGED_YELLOW_TRIPS_SQL),
        ("stage_fhv_trips", "view", STAGED_FHV_TRIPS_SQL),
        ("zone_dimension", "table", ZONE_DIMENSION_SQL),
        ("trip_facts", "table", TRIP_FACTS_SQL),
        ("fhv_facts", "table", FHV_FACTS_SQL),
        ("monthly_zone_revenue", "table", MONTHLY_ZONE_REVENUE_SQL),
    )
)

MONTHLY_CLUSTERED_TRIPS_SQL = "SELECT *, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_period FROM yellow_trips"

INCREMENTAL_MONTHLY_REVENUE_SQL = f"""
WITH green_trips AS (
  SELECT {_cols(GREEN_CSV_TYPES)} FROM ({_parsed_lines('green', GREEN_CSV_TYPES)}) WHERE reason IS NULL
)
SELECT * FROM ({MONTHLY_ZONE_REVENUE_SQL}) WHERE service_type = 'Green'"""
