"""Reference SQL (DuckDB dialect) for the native-table queries of :mod:`strata.plans.native`."""

FIRST_EVENT_PER_KEY_SQL = """
SELECT user_id, event_type, min(ts) AS first_ts,
       coalesce(min(event_id) FILTER (WHERE ts = first_ts_all), min(event_id)) AS first_event_id,
       CAST(count(*) AS BIGINT) AS rows
FROM (SELECT *, min(ts) OVER (PARTITION BY user_id, event_type) AS first_ts_all FROM events)
GROUP BY user_id, event_type
"""

EXACT_TEXT_DEDUP_SQL = """
SELECT min(doc_id) AS doc_id, CAST(count(*) AS BIGINT) AS copies FROM documents GROUP BY text
"""

LINEITEM_KEY_UNIQUENESS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT l_orderkey, l_linenumber FROM lineitem))
            AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT l_orderkey, l_linenumber
                                              FROM lineitem)) AS BIGINT) AS violations
FROM lineitem
"""

CUSTOMER_BALANCE_BINS_SQL = """
SELECT c_custkey,
       CASE WHEN c_acctbal >= -1000 AND c_acctbal <= 0 THEN 'negative'
            WHEN c_acctbal > 0 AND c_acctbal <= 5000 THEN 'low'
            WHEN c_acctbal > 5000 AND c_acctbal <= 10000 THEN 'high' END AS balance_band,
       c_acctbal BETWEEN -999.99 AND 9999.99 AS in_range
FROM customer
"""

ORDERS_ROUND_TRIP_SQL = "SELECT * FROM orders"
