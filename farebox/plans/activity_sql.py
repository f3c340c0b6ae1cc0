"""Reference SQL, in the DuckDB dialect, for jobs over moments, hours, versions and layouts."""

from farebox.plans.reference_sql import STAGED_FHV_TRIPS_SQL, TRIP_FACTS_SQL

TRIPS_UNDER_WAY_SQL = f"""
WITH t AS (
  SELECT pickup_locationid AS locationid, dropoff_datetime,
         unnest(generate_series(date_trunc('minute', pickup_datetime), dropoff_datetime, INTERVAL 1 MINUTE)) AS minute, pickup_datetime
  FROM ({TRIP_FACTS_SQL})
  WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR
)
SELECT locationid, minute, count(*) AS trips FROM t WHERE minute >= pickup_datetime AND minute < dropoff_datetime GROUP BY 1, 2"""

YELLOW_BEFORE_GREEN_SQL = f"""
WITH f AS (SELECT * FROM ({TRIP_FACTS_SQL})),
y AS (SELECT DISTINCT pickup_locationid, pickup_datetime FROM f WHERE service_type = 'Yellow')
SELECT g.vendorid, g.pickup_datetime, g.pickup_locationid, y.pickup_datetime AS previous_yellow_pickup,
       (epoch_us(g.pickup_datetime) - epoch_us(y.pickup_datetime)) / 6e7 AS minutes_since
FROM (SELECT * FROM f WHERE service_type = 'Green') g
ASOF LEFT JOIN y ON g.pickup_locationid = y.pickup_locationid AND g.pickup_datetime > y.pickup_datetime"""

UNUSUAL_PICKUP_HOURS_SQL = f"""
WITH c AS (
  SELECT pickup_locationid AS locationid, date_trunc('hour', pickup_datetime) AS pickup_hour, count(*) AS trips
  FROM ({TRIP_FACTS_SQL}) WHERE year(pickup_datetime) = 2019 GROUP BY 1, 2
), h AS (
  SELECT z.locationid, g.hour, coalesce(c.trips, 0) AS trips
  FROM (SELECT DISTINCT locationid FROM c) z
  CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2019-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour) g
  LEFT JOIN c ON c.locationid = z.locationid AND c.pickup_hour = g.hour
), m AS (SELECT *, median(trips) OVER (PARTITION BY locationid, isodow(hour), hour(hour)) AS expected_trips FROM h),
s AS (SELECT *, median(abs(trips - expected_trips)) OVER (PARTITION BY locationid, isodow(hour), hour(hour)) AS spread FROM m)
SELECT locationid, hour AS pickup_hour, trips, expected_trips, spread,
       trips - expected_trips >= 8 * greatest(spread, 1) AS unusual
FROM s WHERE trips > 0"""

BASE_ACTIVITY_SESSIONS_SQL = f"""
WITH t AS (
  SELECT dispatching_base_num, pickup_datetime,
         coalesce(pickup_datetime > lag(pickup_datetime) OVER w + INTERVAL 60 MINUTE, true) AS starts
  FROM ({STAGED_FHV_TRIPS_SQL}) WINDOW w AS (PARTITION BY dispatching_base_num ORDER BY pickup_datetime)
), n AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY dispatching_base_num ORDER BY pickup_datetime RANGE UNBOUNDED PRECEDING) AS session FROM t
)
SELECT dispatching_base_num, min(pickup_datetime) AS session_start, max(pickup_datetime) AS session_end, count(*) AS trips
FROM n GROUP BY dispatching_base_num, session"""

YELLOW_TRIP_TRACE_SQL = f"""
SELECT r.VendorID, r.tpep_pickup_datetime, r.tpep_dropoff_datetime, r.PULocationID, r.DOLocationID, r.total_amount,
       f.total_amount AS fact_total_amount,
       CASE WHEN f.tripid IS NULL THEN 'no_fact'
            WHEN r.tpep_dropoff_datetime IS NOT DISTINCT FROM f.dropoff_datetime
             AND r.PULocationID IS NOT DISTINCT FROM f.pickup_locationid AND r.DOLocationID IS NOT DISTINCT FROM f.dropoff_locationid
             AND TRY_CAST(r.total_amount AS DECIMAL(38,9)) IS NOT DISTINCT FROM f.total_amount THEN 'same'
            ELSE 'other' END AS outcome
FROM yellow_trips r
LEFT JOIN (SELECT * FROM ({TRIP_FACTS_SQL}) WHERE service_type = 'Yellow') f
  ON r.VendorID = f.vendorid AND r.tpep_pickup_datetime IS NOT DISTINCT FROM f.pickup_datetime"""


PEOPLE_HISTORY_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, batch ORDER BY loaded_at DESC, name NULLS FIRST, age NULLS FIRST, city NULLS FIRST, occupation NULLS FIRST) AS rn
    FROM person_batches) WHERE rn = 1
), compared AS (
  SELECT *, lag(struct_pack(n := name, a := age, c := city, o := occupation)) OVER (PARTITION BY id ORDER BY batch) AS before,
         row_number() OVER (PARTITION BY id ORDER BY batch) AS nth
  FROM kept
), versions AS (
  SELECT * FROM compared
  WHERE nth = 1 OR before.n IS DISTINCT FROM name OR before.a IS DISTINCT FROM age
     OR before.c IS DISTINCT FROM city OR before.o IS DISTINCT FROM occupation
)
SELECT id, name, age, city, occupation, batch AS valid_from, lead(batch) OVER (PARTITION BY id ORDER BY batch) AS valid_to
FROM versions"""

YELLOW_SEARCH_TABLE_SQL = "SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips"
