"""Reference SQL (DuckDB dialect) for :mod:`strata.streaming.silence`."""

from ..plans.manifest_sql import FIRST_DELIVERY

MISSED_DEADLINES_SQL = f"""
WITH {FIRST_DELIVERY.strip()},
landings AS (
  SELECT DISTINCT fs.site_code, r._ingestion_timestamp_utc AS t
  FROM cardio_raw r JOIN file_site fs USING (_source_file) WHERE fs.site_code IS NOT NULL),
counted AS (
  SELECT site_code, t, lead(t) OVER w AS next_landing, row_number() OVER w AS n,
         epoch_us(t) - epoch_us(first_value(t) OVER w) AS span
  FROM landings WINDOW w AS (PARTITION BY site_code ORDER BY t)),
due AS (
  SELECT *, t + to_seconds(CAST((3 * span) // ((n - 1) * 1000000) AS BIGINT)) AS deadline FROM counted WHERE n >= 3)
SELECT site_code, t AS last_landing, deadline, next_landing FROM due
WHERE coalesce(next_landing, (SELECT max(_ingestion_timestamp_utc) FROM cardio_raw)) > deadline
"""
