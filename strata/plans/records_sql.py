"""Reference SQL (DuckDB dialect) for the record queries.

Each constant states in plain SQL what the matching query in
:mod:`strata.plans.records` returns, over the same tables registered as views
by name.  The typing rule is spelled out independently of Spark's casts:
DuckDB rounds ``TRY_CAST('42.5' AS BIGINT)`` and reads escapes differently,
so every cast is gated by a full-match regular expression.
"""

from __future__ import annotations

from ..presets import CARDIAC

_WS = "' ' || chr(9)"
_NUMBER = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
_PLAIN = r"[ \t]*[+-]?[0-9]+(\.0*)?[ \t]*"
_INF = r"[ \t]*[+-]?(?i:inf|infinity)[ \t]*"


def _whole(c: str) -> str:
    d = f"TRY_CAST(trim({c}, {_WS}) AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({c}, '{_PLAIN}') "
        f"AND TRY_CAST(regexp_extract({c}, '^[ \\t]*([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL "
        f"THEN TRY_CAST(regexp_extract({c}, '^[ \\t]*([+-]?[0-9]+)', 1) AS BIGINT) "
        f"WHEN regexp_full_match({c}, '{_NUMBER}') AND {d} = floor({d}) AND {d} >= -9.223372036854775808e18 AND {d} < 9.223372036854775808e18 "
        f"THEN CAST({d} AS BIGINT) END"
    )


def _decimal(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return (
        f"CASE WHEN regexp_full_match({c}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match({c}, '{_INF}') THEN CASE WHEN starts_with({t}, '-') "
        f"THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END"
    )


def _typed_select(source: str) -> str:
    cols = [
        f"{_decimal(f.name) if f.kind == 'decimal' else _whole(f.name)} AS {f.name}"
        for f in CARDIAC.fields
    ]
    return f"SELECT {', '.join(cols)}, note, _source_file, _ingestion_timestamp_utc, " \
           f"_source_row_number FROM {source}"


def _reason() -> str:
    parts = [f"CASE WHEN {n} IS NULL THEN 'missing_{n};' ELSE '' END" for n in CARDIAC.names]
    parts += [
        f"CASE WHEN {f.name} IS NOT NULL AND {f.name} NOT IN "
        f"({', '.join(str(v) for v in f.allowed)}) THEN 'invalid_{f.name};' ELSE '' END"
        for f in CARDIAC.coded
    ]
    parts += [
        f"CASE WHEN {f.name} IS NOT NULL AND NOT ({f.name} BETWEEN {f.value_range[0]} AND "
        f"{f.value_range[1]}) THEN 'out_of_range_{f.name};' ELSE '' END"
        for f in CARDIAC.ranged
    ]
    return " || ".join(parts)


KEYS = ", ".join(CARDIAC.names)
ORDER = "_source_file, _source_row_number, _ingestion_timestamp_utc"

# Typed raw rows, first copies with reasons, valid first copies.
_CTES = f"""
typed AS ({_typed_select('cardio_raw')}),
checked AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, {_reason()} AS _rejection_reason,
           row_number() OVER (PARTITION BY {KEYS} ORDER BY {ORDER}) AS _rn
    FROM typed) WHERE _rn = 1),
valid AS (SELECT * EXCLUDE (_rejection_reason) FROM checked WHERE _rejection_reason = ''),
gold AS (
  SELECT row_number() OVER (ORDER BY {ORDER}) AS patient_record_id, {KEYS},
    CASE WHEN age >= 0 AND age <= 39 THEN 'under_40' WHEN age > 39 AND age <= 49 THEN '40_49'
         WHEN age > 49 AND age <= 59 THEN '50_59' WHEN age > 59 AND age <= 69 THEN '60_69'
         WHEN age > 69 AND age <= 120 THEN '70_plus' END AS age_group,
    CASE WHEN trestbps >= 0 AND trestbps <= 119 THEN 'normal'
         WHEN trestbps > 119 AND trestbps <= 129 THEN 'elevated'
         WHEN trestbps > 129 AND trestbps <= 139 THEN 'hypertension_stage_1'
         WHEN trestbps > 139 AND trestbps <= 179 THEN 'hypertension_stage_2'
         WHEN trestbps > 179 AND trestbps <= 300 THEN 'hypertensive_crisis' END
      AS blood_pressure_category,
    CASE WHEN chol >= 0 AND chol <= 199 THEN 'desirable'
         WHEN chol > 199 AND chol <= 239 THEN 'borderline_high'
         WHEN chol > 239 AND chol <= 1000 THEN 'high' END AS cholesterol_category,
    CAST(CASE WHEN thalach < 100 THEN 1 ELSE 0 END AS INTEGER) AS low_max_heart_rate,
    CAST((CASE WHEN trestbps >= 140 THEN 1 ELSE 0 END) + (CASE WHEN chol >= 240 THEN 1 ELSE 0 END)
       + (CASE WHEN fbs = 1 THEN 1 ELSE 0 END) + (CASE WHEN exang = 1 THEN 1 ELSE 0 END)
       AS INTEGER) AS risk_factor_count
  FROM valid)
"""


def _with(body: str) -> str:
    return f"WITH {_CTES.strip()}\n{body}"


COERCED_RECORDS_SQL = _with("SELECT * FROM typed")

MISSING_CELLS_SQL = _with(
    "SELECT column_name, missing_cells FROM (SELECT 0 AS k, * FROM (UNPIVOT (SELECT "
    + ", ".join(f"CAST(count(*) FILTER (WHERE {n} IS NULL) AS BIGINT) AS {n}" for n in CARDIAC.names)
    + " FROM typed) ON COLUMNS(*) INTO NAME column_name VALUE missing_cells)) "
    + "UNION ALL SELECT 'total', CAST(sum(" + " + ".join(
        f"CASE WHEN {n} IS NULL THEN 1 ELSE 0 END" for n in CARDIAC.names) + ") AS BIGINT) FROM typed"
)

FIRST_COPIES_SQL = _with("SELECT * EXCLUDE (_rejection_reason) FROM checked")

DUPLICATE_REMOVAL_SQL = _with(
    "SELECT CAST(count(*) AS BIGINT) AS input_rows, "
    "CAST((SELECT count(*) FROM checked) AS BIGINT) AS distinct_records, "
    "CAST(count(*) - (SELECT count(*) FROM checked) AS BIGINT) AS duplicates_removed FROM typed"
)

DUPLICATE_GROUP_SIZES_SQL = _with(
    f"SELECT copies, CAST(count(*) AS BIGINT) AS records FROM "
    f"(SELECT CAST(count(*) AS BIGINT) AS copies FROM typed GROUP BY {KEYS}) GROUP BY copies"
)

REJECTION_REASONS_SQL = _with(
    "SELECT _source_file, _ingestion_timestamp_utc, _source_row_number, _rejection_reason "
    "FROM checked"
)

RULE_VIOLATIONS_SQL = _with(
    "SELECT rule, CAST(count(*) AS BIGINT) AS violations FROM (SELECT unnest("
    "list_filter(string_split(_rejection_reason, ';'), lambda x: x <> '')) AS rule FROM checked) "
    "GROUP BY rule"
)

QUARANTINE_SQL = _with("SELECT * FROM checked WHERE _rejection_reason <> ''")

REASON_MIX_SQL = _with(
    "SELECT _rejection_reason, CAST(count(*) AS BIGINT) AS records, "
    "CAST(length(_rejection_reason) - length(replace(_rejection_reason, ';', '')) AS INTEGER) "
    "AS codes FROM checked WHERE _rejection_reason <> '' GROUP BY _rejection_reason"
)

LABELLED_BINS_SQL = _with(
    "SELECT c._source_file, c._ingestion_timestamp_utc, c._source_row_number, "
    "CASE WHEN age >= 0 AND age <= 39 THEN 'under_40' WHEN age > 39 AND age <= 49 THEN '40_49' "
    "WHEN age > 49 AND age <= 59 THEN '50_59' WHEN age > 59 AND age <= 69 THEN '60_69' "
    "WHEN age > 69 AND age <= 120 THEN '70_plus' END AS age_group, "
    "CASE WHEN trestbps >= 0 AND trestbps <= 119 THEN 'normal' "
    "WHEN trestbps > 119 AND trestbps <= 129 THEN 'elevated' "
    "WHEN trestbps > 129 AND trestbps <= 139 THEN 'hypertension_stage_1' "
    "WHEN trestbps > 139 AND trestbps <= 179 THEN 'hypertension_stage_2' "
    "WHEN trestbps > 179 AND trestbps <= 300 THEN 'hypertensive_crisis' END "
    "AS blood_pressure_category, "
    "CASE WHEN chol >= 0 AND chol <= 199 THEN 'desirable' "
    "WHEN chol > 199 AND chol <= 239 THEN 'borderline_high' "
    "WHEN chol > 239 AND chol <= 1000 THEN 'high' END AS cholesterol_category FROM checked c"
)

THRESHOLD_RISK_SQL = _with(
    "SELECT _source_file, _ingestion_timestamp_utc, _source_row_number, "
    "CAST(CASE WHEN thalach < 100 THEN 1 ELSE 0 END AS INTEGER) AS low_max_heart_rate, "
    "CAST((CASE WHEN trestbps >= 140 THEN 1 ELSE 0 END) + (CASE WHEN chol >= 240 THEN 1 ELSE 0 END)"
    " + (CASE WHEN fbs = 1 THEN 1 ELSE 0 END) + (CASE WHEN exang = 1 THEN 1 ELSE 0 END) AS INTEGER)"
    " AS risk_factor_count FROM checked"
)

RECORD_IDS_SQL = _with(
    f"SELECT _source_file, _ingestion_timestamp_utc, _source_row_number, "
    f"row_number() OVER (ORDER BY {ORDER}) AS patient_record_id FROM valid"
)

GOLD_SUMMARY_SQL = _with(
    "SELECT * FROM (VALUES "
    "('number_of_records', (SELECT CAST(count(*) AS DOUBLE) FROM gold)), "
    "('number_of_features', 13.0), "
    "('target_0_count', (SELECT CAST(count(*) FILTER (WHERE target = 0) AS DOUBLE) FROM gold)), "
    "('target_1_count', (SELECT CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) FROM gold)), "
    "('target_1_percentage', (SELECT round_even(avg(target) * 100, 2) FROM gold)), "
    "('average_age', (SELECT round_even(avg(age), 2) FROM gold)), "
    "('average_cholesterol', (SELECT round_even(avg(chol), 2) FROM gold)), "
    "('average_resting_blood_pressure', (SELECT round_even(avg(trestbps), 2) FROM gold))"
    ") AS t(metric, value)"
)

GOLD_ASSERTIONS_SQL = _with(
    "SELECT 'no_nulls' AS \"check\", column_name, CAST(violations AS BIGINT) AS violations FROM "
    "(UNPIVOT (SELECT " + ", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in
        ["patient_record_id", *CARDIAC.names, "age_group", "blood_pressure_category",
         "cholesterol_category", "low_max_heart_rate", "risk_factor_count"])
    + ", 0 AS _gold_processed_timestamp_utc FROM gold) ON COLUMNS(*) INTO NAME column_name "
    "VALUE violations) "
    "UNION ALL SELECT 'unique_key', 'patient_record_id', "
    "CAST(count(*) - count(DISTINCT patient_record_id) AS BIGINT) FROM gold "
    "UNION ALL SELECT 'domain', 'target', "
    "CAST(count(*) FILTER (WHERE target IS NULL OR target NOT IN (0, 1)) AS BIGINT) FROM gold"
)

COHORT_SUMMARY_SQL = _with(
    "SELECT CAST(count(*) AS BIGINT) AS number_of_records, round(avg(age), 2) AS average_age, "
    "round(avg(chol), 2) AS average_cholesterol, "
    "round(avg(trestbps), 2) AS average_resting_blood_pressure, "
    "round(avg(target) * 100, 2) AS target_1_percentage FROM valid"
)

CODE_PROFILE_SQL = _with(
    "SELECT column_name, CAST(value AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS records FROM "
    "(UNPIVOT (SELECT " + ", ".join(f.name for f in CARDIAC.coded) + " FROM valid) "
    "ON COLUMNS(*) INTO NAME column_name VALUE value) GROUP BY column_name, value"
)

BAND_CROSSTAB_SQL = _with(
    "SELECT age_group, blood_pressure_category, cholesterol_category, "
    "CAST(count(*) AS BIGINT) AS records, "
    "CAST(count(*) FILTER (WHERE target = 1) AS BIGINT) AS positives FROM gold "
    "GROUP BY age_group, blood_pressure_category, cholesterol_category"
)

RISK_BY_AGE_SQL = _with(
    "SELECT age_group, risk_factor_count, CAST(count(*) AS BIGINT) AS records, "
    "avg(target) AS target_1_share, avg(low_max_heart_rate) AS low_max_heart_rate_share "
    "FROM gold GROUP BY age_group, risk_factor_count"
)

CROSS_FILE_DUPLICATES_SQL = _with(
    f"SELECT {KEYS}, CAST(count(DISTINCT _source_file) AS BIGINT) AS files, "
    f"CAST(count(*) AS BIGINT) AS rows, min(_source_file) AS first_file FROM typed "
    f"GROUP BY {KEYS} HAVING count(DISTINCT _source_file) >= 2"
)

COERCION_FAILURES_SQL = _with(
    "SELECT column_name, raw_text, CAST(count(*) AS BIGINT) AS rows FROM ("
    + " UNION ALL ".join(
        f"SELECT '{f.name}' AS column_name, r.{f.name} AS raw_text FROM cardio_raw r "
        f"WHERE r.{f.name} IS NOT NULL AND ("
        f"{_decimal('r.' + f.name) if f.kind == 'decimal' else _whole('r.' + f.name)}) IS NULL"
        for f in CARDIAC.fields
    )
    + ") GROUP BY column_name, raw_text"
)

PER_FILE_SCORECARD_SQL = _with(
    "SELECT b._source_file, CAST(b.n AS BIGINT) AS bronze_rows, "
    "CAST(b.n - coalesce(k.v, 0) - coalesce(k.r, 0) AS BIGINT) AS duplicates_removed, "
    "CAST(coalesce(k.v, 0) AS BIGINT) AS valid_rows, CAST(coalesce(k.r, 0) AS BIGINT) AS rejected_rows, "
    "CASE WHEN coalesce(k.v, 0) + coalesce(k.r, 0) > 0 "
    "THEN coalesce(k.r, 0) / (coalesce(k.v, 0) + coalesce(k.r, 0)) END AS rejected_share "
    "FROM (SELECT _source_file, count(*) AS n FROM typed GROUP BY 1) b LEFT JOIN "
    "(SELECT _source_file, count(*) FILTER (WHERE _rejection_reason = '') AS v, "
    "count(*) FILTER (WHERE _rejection_reason <> '') AS r FROM checked GROUP BY 1) k "
    "USING (_source_file)"
)

SILVER_DROP_INVALID_KEYS_SQL = _with(f"SELECT {KEYS} FROM valid")


# First copies with their reasons, as one self-contained query.
CHECKED_FIRST_COPIES_SQL = _with("SELECT * FROM checked")
