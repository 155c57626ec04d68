"""Reference SQL (DuckDB dialect) for the queries of :mod:`strata.plans.monitoring`."""

from ..presets import CARDIAC
from .records_sql import _with


def _damaged(name: str) -> str:
    same = " AND ".join(f"q.{n} = v.{n}" for n in CARDIAC.names if n != name)
    return f"""
SELECT q._source_file, q._ingestion_timestamp_utc, q._source_row_number, '{name}' AS column_name,
       CAST(any_value(q.{name}) AS DOUBLE) AS rejected_value, count(*) AS matches,
       CASE WHEN count(*) = 1 THEN CAST(min(v.{name}) AS DOUBLE) END AS valid_value
FROM checked q JOIN valid v ON {same}
WHERE q._rejection_reason IN ('missing_{name};', 'invalid_{name};', 'out_of_range_{name};')
GROUP BY 1, 2, 3"""


DAMAGED_COPIES_SQL = _with(" UNION ALL ".join(_damaged(n) for n in CARDIAC.names))

_CELLS = " UNION ALL ".join(
    f"SELECT CAST(date_trunc('month', _ingestion_timestamp_utc) AS DATE) AS month, '{n}' AS column_name, "
    f"CAST({n} AS DOUBLE) AS x FROM valid" for n in CARDIAC.names
)
DISTRIBUTION_DRIFT_SQL = _with(f"""
SELECT month, column_name, CAST(max(n) AS BIGINT) AS records, CAST(max(m) AS BIGINT) AS earlier_records,
       max(abs(n_up_to / n - m_up_to / m)) AS distance
FROM (
  SELECT t.month, c.column_name, g.x,
         sum(c.n) FILTER (c.month = t.month) AS n, sum(c.n) FILTER (c.month < t.month) AS m,
         coalesce(sum(c.n) FILTER (c.month = t.month AND c.x <= g.x), 0) AS n_up_to,
         coalesce(sum(c.n) FILTER (c.month < t.month AND c.x <= g.x), 0) AS m_up_to
  FROM (SELECT month, column_name, x, count(*) AS n FROM ({_CELLS}) GROUP BY ALL) c
  JOIN (SELECT DISTINCT column_name, x FROM ({_CELLS})) g USING (column_name)
  CROSS JOIN (SELECT DISTINCT month FROM ({_CELLS})) t
  GROUP BY ALL)
WHERE m > 0 GROUP BY month, column_name""")
