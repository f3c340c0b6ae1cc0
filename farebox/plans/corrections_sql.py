"""Reference SQL of the jobs over corrected yellow files."""

from farebox.plans.reference_sql import (
    GREEN_CSV_TYPES,
    MONTHLY_ZONE_REVENUE_SQL,
    _cols,
    _parsed_lines,
    _typed,
)
from farebox.schemas import YELLOW_TRIPS

_KINDS = {"timestamp_ntz": "timestamp"}
_TYPES = [(f.name, _KINDS.get(f.dataType.simpleString(), f.dataType.simpleString())) for f in YELLOW_TRIPS.fields]
_TEXTS = ", ".join(f"nullif(fields[list_position(header, '{n.lower()}')], '') AS t{i}" for i, (n, _) in enumerate(_TYPES))
_VALUES = ", ".join(f"{_typed(f't{i}', kind)} AS {n}" for i, (n, kind) in enumerate(_TYPES))
_GOOD = " AND ".join(f"(t{i} IS NULL OR {_typed(f't{i}', kind)} IS NOT NULL)" for i, (_, kind) in enumerate(_TYPES))
_TOTAL = f"t{[n for n, _ in _TYPES].index('total_amount')}"

# Good trips of every delivery.
DELIVERED_YELLOW_SQL = f"""
SELECT file_name, arrived_at, {_VALUES}, coalesce(TRY_CAST({_TOTAL} AS DECIMAL(38, 9)), 0) AS written
FROM (
  SELECT d.file_name, d.arrived_at, {_TEXTS}
  FROM (SELECT *, string_split(line, ',') AS fields FROM yellow_csv_lines WHERE line_no > 1 AND line <> '') d
  JOIN (SELECT file_name, arrived_at, list_transform(string_split(line, ','), lambda n: lower(trim(n))) AS header
        FROM yellow_csv_lines WHERE line_no = 1) h
    ON d.file_name = h.file_name AND d.arrived_at = h.arrived_at AND len(fields) = len(header)
) WHERE {_GOOD}"""

YELLOW_CORRECTIONS_LOAD_SQL = f"""
SELECT file_name, {_cols(_TYPES)} FROM ({DELIVERED_YELLOW_SQL})
WHERE (file_name, arrived_at) IN (SELECT (file_name, max(arrived_at)) FROM yellow_csv_lines GROUP BY file_name)"""

FILE_CORRECTION_REPORT_SQL = f"""
WITH trips AS ({DELIVERED_YELLOW_SQL}),
steps AS (
  SELECT * FROM (
    SELECT file_name, arrived_at, lag(arrived_at) OVER (PARTITION BY file_name ORDER BY arrived_at) AS earlier
    FROM (SELECT DISTINCT file_name, arrived_at FROM yellow_csv_lines)
  ) WHERE earlier IS NOT NULL
), sides AS (
  SELECT s.file_name, s.arrived_at AS report, 1 AS now, 0 AS before, t.* EXCLUDE (file_name, arrived_at)
  FROM steps s JOIN trips t ON t.file_name = s.file_name AND t.arrived_at = s.arrived_at
  UNION ALL
  SELECT s.file_name, s.arrived_at, 0, 1, t.* EXCLUDE (file_name, arrived_at)
  FROM steps s JOIN trips t ON t.file_name = s.file_name AND t.arrived_at = s.earlier
), counted AS (
  SELECT file_name, report, {_cols(_TYPES)}, sum(now) AS n, sum(before) AS m, sum(written * (now - before)) AS change
  FROM sides GROUP BY ALL
)
SELECT s.file_name, s.arrived_at, coalesce(sum(greatest(n - m, 0)), 0) AS trips_added,
       coalesce(sum(greatest(m - n, 0)), 0) AS trips_removed, coalesce(sum(least(n, m)), 0) AS trips_kept,
       coalesce(sum(change), 0) AS revenue_change
FROM steps s LEFT JOIN counted c ON c.file_name = s.file_name AND c.report = s.arrived_at
GROUP BY 1, 2"""

WAREHOUSE_FROM_FILES_SQL = f"""
WITH green_trips AS (
  SELECT {_cols(GREEN_CSV_TYPES)} FROM ({_parsed_lines('green', GREEN_CSV_TYPES)}) WHERE reason IS NULL
), yellow_trips AS (
  SELECT * EXCLUDE (file_name) FROM ({YELLOW_CORRECTIONS_LOAD_SQL})
)
SELECT * FROM ({MONTHLY_ZONE_REVENUE_SQL})"""
