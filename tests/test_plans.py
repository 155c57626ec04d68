"""Plan shape: built-in expressions only, map-side dedup limits, pushdown and pruning."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from strata.operators.ids import dense_positions
from strata.plans import bronze, manifest, records


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


QUERIES = [
    records.coerce_numeric, records.dedup_keep_first, records.rejection_reasons,
    records.gold_frame, records.per_file_scorecard, records.cross_file_duplicates,
    records.coercion_failure_report, records.approx_distinct_records,
    bronze.malformed_line_report, bronze.lineage_row_number, manifest.monthly_site_intake,
    manifest.per_site_cohort_summary,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_data_path(spark, sf_small, query):
    plan = plan_of(query(spark, sf_small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_dense_ids_do_not_depend_on_exchange_reuse(spark):
    rows = spark.range(300_000).select(F.concat(F.lit("f"), F.lpad("id", 7, "0")).alias("file"), F.lit(1).cast("bigint").alias("row"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = dense_positions(rows.repartition(8), "n", ["file"], F.floor(F.col("row") / 1000), ["row"])
        wrong = numbered.where(F.col("n") != F.substring("file", 2, 7).cast("bigint") + 1).count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert wrong == 0


def test_keep_first_limits_each_key_before_the_shuffle(spark, sf_small):
    plan = plan_of(records.dedup_keep_first(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("query", [
    records.rejection_reasons,
    records.duplicate_removal_count,
    records.duplicate_group_sizes,
    records.cohort_summary_wide,
])
def test_tasks_that_read_hold_no_rows_for_deduplication(spark, sf_small, query):
    tree = plan_of(query(spark, sf_small)).split("\n\n")[0]
    reading = tree.split("Exchange")[-1]
    assert "Scan parquet" in reading
    assert not any(step in reading for step in ("Sort", "Aggregate", "WindowGroupLimit"))


def test_header_filter_reaches_the_scan(spark, sf_small):
    plan = plan_of(bronze.csv_detect_delimiter(spark, sf_small))
    assert "PushedFilters: [IsNotNull(line_number), EqualTo(line_number,1)]" in plan


def test_profiles_read_only_record_columns(spark, sf_small):
    plan = plan_of(records.missing_profile(spark, sf_small))
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "note" not in read and "_source_file" not in read


@pytest.mark.parametrize("query", [manifest.monthly_site_intake, manifest.per_site_cohort_summary,
                                   manifest.quarantine_by_site, manifest.per_site_quality_trend],
                         ids=lambda q: q.__name__)
def test_site_reports_join_small_tables_by_broadcast(spark, sf_small, query):
    plan = plan_of(query(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("query", [records.gold_frame, records.surrogate_record_id], ids=["gold", "ids"])
def test_numbering_does_not_repeat_the_deduplication(spark, sf_small, query):
    """What counts and numbers the valid records reads them as stored, not the landed rows again."""
    files = query(spark, sf_small).inputFiles()
    assert files and not any("cardio_raw" in f for f in files)
