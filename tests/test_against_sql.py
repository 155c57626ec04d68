"""Each record query equals its reference SQL, on the small scale and on odd data."""

import pytest

from compare import assert_same_rows
from strata.plans import (
    bronze,
    bronze_sql,
    manifest,
    monitoring,
    monitoring_sql,
    records,
)
from strata.plans import records_sql as S
from table_folders import data_dir

CASES = [
    (records.coerce_numeric, S.COERCED_RECORDS_SQL),
    (records.missing_profile, S.MISSING_CELLS_SQL),
    (records.dedup_keep_first, S.FIRST_COPIES_SQL),
    (records.duplicate_removal_count, S.DUPLICATE_REMOVAL_SQL),
    (records.duplicate_group_sizes, S.DUPLICATE_GROUP_SIZES_SQL),
    (records.rejection_reasons, S.REJECTION_REASONS_SQL),
    (records.rule_violation_counts, S.RULE_VIOLATIONS_SQL),
    (records.quarantine_frame, S.QUARANTINE_SQL),
    (records.rejection_reason_mix, S.REASON_MIX_SQL),
    (records.labelled_bins, S.LABELLED_BINS_SQL),
    (records.threshold_and_risk, S.THRESHOLD_RISK_SQL),
    (records.surrogate_record_id, S.RECORD_IDS_SQL),
    (records.gold_summary_frame, S.GOLD_SUMMARY_SQL),
    (records.gold_assertion_report, S.GOLD_ASSERTIONS_SQL),
    (records.cohort_summary_wide, S.COHORT_SUMMARY_SQL),
    (records.code_value_profile, S.CODE_PROFILE_SQL),
    (records.band_crosstab, S.BAND_CROSSTAB_SQL),
    (records.risk_by_age_group, S.RISK_BY_AGE_SQL),
    (records.cross_file_duplicates, S.CROSS_FILE_DUPLICATES_SQL),
    (records.coercion_failure_report, S.COERCION_FAILURES_SQL),
    (records.per_file_scorecard, S.PER_FILE_SCORECARD_SQL),
    (monitoring.quarantine_damaged_copies, monitoring_sql.DAMAGED_COPIES_SQL),
    (monitoring.monthly_feature_drift, monitoring_sql.DISTRIBUTION_DRIFT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_record_query_matches_sql(spark, scale, query, sql):
    d = data_dir(scale)
    assert_same_rows(query(spark, d), sql, d, ["cardio_raw"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drop_invalid_keeps_the_valid_record_set(spark, scale):
    d = data_dir(scale)
    got = records.drop_invalid_frame(spark, d).select(*records.CARDIAC.names)
    assert_same_rows(got, S.SILVER_DROP_INVALID_KEYS_SQL, d, ["cardio_raw"])


LINES = [
    (bronze.csv_header_names, bronze_sql.HEADER_NAMES_SQL),
    (bronze.require_columns_report, bronze_sql.MISSING_COLUMNS_SQL),
    (bronze.malformed_line_report, bronze_sql.MALFORMED_LINES_SQL),
    (bronze.landed_dialect_report, bronze_sql.DIALECT_REPORT_SQL),
    (bronze.typed_bronze_scan, bronze_sql.TYPED_POSITIONAL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", LINES, ids=[q.__name__ for q, _ in LINES])
def test_line_query_matches_sql(spark, scale, query, sql):
    d = data_dir(scale)
    assert_same_rows(query(spark, d), sql, d, ["cardio_lines"])
