"""Reference SQL (DuckDB dialect) for the delivery reports of :mod:`strata.plans.manifest`."""

FIRST_DELIVERY = """
first_delivery AS (
  SELECT * FROM (
    SELECT *, regexp_extract(file_path, '[^/]*$') AS _source_file,
           row_number() OVER (PARTITION BY regexp_extract(file_path, '[^/]*$')
                              ORDER BY received_at, file_path, site_id NULLS LAST,
                                       declared_rows NULLS LAST, sender) AS _r
    FROM source_files) WHERE _r = 1),
file_site AS (
  SELECT f._source_file, s.site_code, s.country, f.sender FROM first_delivery f LEFT JOIN sites s USING (site_id))
"""

LATE_FILES_SQL = """
WITH first_path AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY received_at,
                 site_id NULLS LAST, declared_rows NULLS LAST) AS _r FROM source_files)
  WHERE _r = 1)
SELECT f.file_path, s.site_code, f.extracted_on, f.received_at,
       CAST(floor((epoch_us(f.received_at) - epoch_us(CAST(f.extracted_on AS TIMESTAMP)))
                  / 86400000000.0) AS INTEGER) AS delay_days
FROM first_path f LEFT JOIN sites s USING (site_id)
WHERE floor((epoch_us(f.received_at) - epoch_us(CAST(f.extracted_on AS TIMESTAMP)))
            / 86400000000.0) > 30
"""

RECONCILIATION_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, regexp_extract(file_path, '[^/]*$') AS _source_file,
           row_number() OVER (PARTITION BY regexp_extract(file_path, '[^/]*$')
                              ORDER BY received_at DESC, file_path, site_id NULLS LAST,
                                       declared_rows NULLS LAST) AS _r
    FROM source_files) WHERE _r = 1),
actual AS (SELECT _source_file, count(DISTINCT _source_row_number) AS actual_rows
           FROM cardio_raw GROUP BY 1)
SELECT a._source_file, CAST(a.actual_rows AS BIGINT) AS actual_rows, l.declared_rows,
       CASE WHEN l._source_file IS NULL THEN 'unlisted'
            WHEN l.declared_rows IS NULL THEN 'undeclared'
            WHEN l.declared_rows = a.actual_rows THEN 'match' ELSE 'mismatch' END AS status
FROM actual a LEFT JOIN latest l USING (_source_file)
"""

MONTHLY_INTAKE_SQL = f"""
WITH {FIRST_DELIVERY.strip()}
SELECT fs.site_code, CAST(date_trunc('month', CAST(timezone('UTC', r._ingestion_timestamp_utc) AS DATE)) AS DATE)
       AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT r._source_file) AS BIGINT) AS files
FROM cardio_raw r LEFT JOIN file_site fs USING (_source_file)
GROUP BY 1, 2
"""


def site_quality_trend_sql(first_copies_sql: str) -> str:
    """Per site and landing month: first copies, rejected ones and their share.

    ``first_copies_sql`` is a query of the first copies with ``_rejection_reason``.
    """
    return f"""
WITH {FIRST_DELIVERY.strip()},
firsts AS ({first_copies_sql})
SELECT fs.site_code,
       CAST(date_trunc('month', CAST(timezone('UTC', c._ingestion_timestamp_utc) AS DATE)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE c._rejection_reason <> '') AS BIGINT) AS rejected,
       count(*) FILTER (WHERE c._rejection_reason <> '') / count(*) AS rejected_share
FROM firsts c LEFT JOIN file_site fs USING (_source_file)
GROUP BY 1, 2
"""


def _site_quality_trend() -> str:
    from .records_sql import CHECKED_FIRST_COPIES_SQL

    return site_quality_trend_sql(CHECKED_FIRST_COPIES_SQL)


SITE_QUALITY_TREND_SQL = _site_quality_trend()
