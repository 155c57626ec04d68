"""Reference SQL (DuckDB dialect) for :mod:`strata.plans.release`."""

from ..presets import CARDIAC
from .manifest_sql import FIRST_DELIVERY
from .records_sql import CHECKED_FIRST_COPIES_SQL

_OTHERS = ", ".join(name for name in CARDIAC.names if name != "age")

ANONYMOUS_RECORDS_SQL = f"""
WITH {FIRST_DELIVERY.strip()},
firsts AS ({CHECKED_FIRST_COPIES_SQL}),
valid AS (
  SELECT c.*, fs.site_code, fs.country, CAST(timezone('UTC', c._ingestion_timestamp_utc) AS DATE) AS landed
  FROM firsts c LEFT JOIN file_site fs USING (_source_file)
  WHERE c._rejection_reason = ''),
choices AS (
  SELECT a, s, m FROM (SELECT unnest([0, 1]) AS a) CROSS JOIN (SELECT unnest([0, 1, 2]) AS s)
  CROSS JOIN (SELECT unnest([0, 1, 2]) AS m)),
coarse AS (
  SELECT c.a, c.s, c.m, {_OTHERS},
    CASE WHEN c.a = 0 THEN CAST(age AS VARCHAR) WHEN age <= 39 THEN 'under_40' WHEN age <= 49 THEN '40_49'
         WHEN age <= 59 THEN '50_59' WHEN age <= 69 THEN '60_69' ELSE '70_plus' END AS age,
    CASE c.s WHEN 0 THEN site_code WHEN 1 THEN country ELSE '*' END AS site,
    CASE c.m WHEN 0 THEN strftime(landed, '%Y-%m') WHEN 1 THEN strftime(landed, '%Y') ELSE '*' END AS month
  FROM valid CROSS JOIN choices c),
grouped AS (SELECT *, count(*) OVER (PARTITION BY a, s, m, age, site, month, sex) AS n FROM coarse),
best AS (
  SELECT a, s, m FROM grouped GROUP BY a, s, m HAVING 100 * count(*) FILTER (WHERE n < 10) <= count(*)
  ORDER BY a + s + m, count(*) FILTER (WHERE n < 10), a, s, m LIMIT 1)
SELECT age, site, month, {_OTHERS} FROM grouped JOIN best USING (a, s, m) WHERE n >= 10
"""
