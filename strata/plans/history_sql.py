"""Reference SQL (DuckDB dialect) for :mod:`strata.plans.history`."""

LANDINGS_AS_KNOWN_SQL = """
WITH landing AS (
  SELECT _source_file, _ingestion_timestamp_utc, count(DISTINCT _source_row_number) AS landed_rows
  FROM cardio_raw GROUP BY ALL),
known AS (
  SELECT l.*, s.*, row_number() OVER (
           PARTITION BY l._source_file, l._ingestion_timestamp_utc
           ORDER BY s.received_at DESC, s.file_path, s.site_id NULLS FIRST,
                    s.declared_rows NULLS FIRST, s.sender NULLS FIRST) AS _r
  FROM landing l LEFT JOIN source_files s
    ON regexp_extract(s.file_path, '[^/]*$') = l._source_file
   AND s.received_at <= l._ingestion_timestamp_utc),
times AS (
  SELECT _source_file, _ingestion_timestamp_utc, count(DISTINCT received_at) AS deliveries
  FROM known GROUP BY ALL)
SELECT _source_file, _ingestion_timestamp_utc, landed_rows, deliveries, received_at, site_id,
       declared_rows, sender,
       (epoch_us(_ingestion_timestamp_utc) - epoch_us(received_at)) // 1000000 AS waiting_seconds
FROM known JOIN times USING (_source_file, _ingestion_timestamp_utc) WHERE _r = 1
"""
