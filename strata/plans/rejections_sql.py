"""Reference SQL (DuckDB dialect) for :mod:`strata.plans.rejections`."""

from __future__ import annotations

from ..presets import CARDIAC
from .manifest_sql import FIRST_DELIVERY
from .records_sql import CHECKED_FIRST_COPIES_SQL

_FIELDS = ", ".join(f"'{name}'" for name in CARDIAC.names)

# Every cell of every first copy, all combinations of attributes, and the hot ones without a broader hot one.
HOT_SLICES_SQL = f"""
WITH {FIRST_DELIVERY.strip()},
firsts AS ({CHECKED_FIRST_COPIES_SQL}),
cells AS (
  SELECT fs.site_code, fs.sender, f.column_name,
         CAST(date_trunc('month', CAST(timezone('UTC', c._ingestion_timestamp_utc) AS DATE)) AS DATE) AS month,
         regexp_matches(c._rejection_reason, '(^|;)(missing|invalid|out_of_range)_' || f.column_name || ';') AS bad
  FROM firsts c LEFT JOIN file_site fs USING (_source_file)
  CROSS JOIN (SELECT unnest([{_FIELDS}]) AS column_name) f),
slices AS (
  SELECT grouping(site_code) AS g1, grouping(sender) AS g2, grouping(month) AS g3, grouping(column_name) AS g4,
         site_code, sender, month, column_name, count(*) AS cells, count(*) FILTER (WHERE bad) AS rejected
  FROM cells GROUP BY CUBE (site_code, sender, month, column_name)),
whole AS (SELECT count(*) AS cells, count(*) FILTER (WHERE bad) AS rejected FROM cells),
hot AS (
  SELECT s.* FROM slices s, whole w WHERE g1 + g2 + g3 + g4 < 4 AND w.rejected > 0
  AND 100 * s.rejected >= w.rejected AND 2 * s.rejected * w.cells >= 3 * w.rejected * s.cells)
SELECT concat_ws(',', CASE WHEN g1 = 0 THEN 'site_code' END, CASE WHEN g2 = 0 THEN 'sender' END,
                 CASE WHEN g3 = 0 THEN 'month' END, CASE WHEN g4 = 0 THEN 'column_name' END) AS attributes,
       site_code, sender, month, column_name, cells, rejected AS rejected_cells, rejected / cells AS rejected_share
FROM hot h WHERE NOT EXISTS (
  SELECT 1 FROM hot o WHERE o.g1 + o.g2 + o.g3 + o.g4 > h.g1 + h.g2 + h.g3 + h.g4
  AND (o.g1 = 1 OR (h.g1 = 0 AND o.site_code IS NOT DISTINCT FROM h.site_code))
  AND (o.g2 = 1 OR (h.g2 = 0 AND o.sender IS NOT DISTINCT FROM h.sender))
  AND (o.g3 = 1 OR (h.g3 = 0 AND o.month IS NOT DISTINCT FROM h.month))
  AND (o.g4 = 1 OR (h.g4 = 0 AND o.column_name IS NOT DISTINCT FROM h.column_name)))
"""
