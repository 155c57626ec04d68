"""Record-level queries over a raw snapshot of landed records.

Each public function takes ``(spark, data_dir)``, reads the snapshot table
``cardio_raw`` from that folder and returns a DataFrame.  The ``*_of``
builders underneath take DataFrames, so they run on any Bronze table that
follows the contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contract import RecordContract
from ..functions.coerce import coerce
from ..operators import dedup
from ..operators.assertions import enforce
from ..operators.features import band_columns, flag_columns
from ..operators.metrics import missing_profile as missing_profile_of
from ..operators.metrics import quantiles, summary_long, summary_wide, value_profile
from ..operators.quality import REASON, code_count, reason_codes
from ..presets import CARDIAC
from ..session import read_table, run_time, stored
from . import gold as gold_layer
from . import silver

RAW = "cardio_raw"


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW)


def lineage(contract: RecordContract = CARDIAC) -> list[str]:
    return list(contract.order_columns[:1]) + [contract.order_columns[2], contract.order_columns[1]]


# --- typing and deduplication ------------------------------------------------

def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its 14 record fields typed; other columns unchanged."""
    return silver.typed_records(raw(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells per typed record field, before deduplication, and their total."""
    return missing_profile_of(silver.typed_records(raw(spark, data_dir)), CARDIAC)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest row in source order of every distinct typed record."""
    return silver.first_copies(silver.typed_records(raw(spark, data_dir)))


def duplicate_removal_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows, distinct typed records and the duplicates between them."""
    typed = silver.typed_records(raw(spark, data_dir))
    report = dedup.distinct_key_count(typed, CARDIAC.names)
    return report.select(
        F.col("rows").alias("input_rows"),
        F.col("distinct_keys").alias("distinct_records"),
        F.col("violations").alias("duplicates_removed"),
    )


def duplicate_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct records have 1, 2, 3, ... copies."""
    return dedup.group_sizes(silver.typed_records(raw(spark, data_dir)), CARDIAC.names)


def cross_file_duplicates_of(typed: DataFrame, contract: RecordContract = CARDIAC) -> DataFrame:
    """Records found in two or more files, with the file whose copy is kept.

    Source order starts with the file name, so the kept copy's file is the
    smallest file name of the group.  A partial aggregate per map task keeps a
    hot record from landing in one task.
    """
    file_col = contract.order_columns[0]
    return (
        typed.groupBy(*contract.names)
        .agg(
            F.count_distinct(file_col).alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.min(file_col).alias("first_file"),
        )
        .filter(F.col("files") >= 2)
    )


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_file_duplicates_of(silver.typed_records(raw(spark, data_dir)))


def coercion_failures_of(bronze: DataFrame, contract: RecordContract = CARDIAC) -> DataFrame:
    """``(column_name, raw_text, rows)`` for present texts that type to NULL."""
    failures = F.array_compact(F.array(*[
        F.when(
            F.col(f.name).isNotNull() & coerce(F.col(f.name).cast("string"), f.kind).isNull(),
            F.struct(F.lit(f.name).alias("column_name"),
                     F.col(f.name).cast("string").alias("raw_text")),
        )
        for f in contract.fields
    ]))
    return (
        bronze.select(F.explode(failures).alias("f")).select("f.*")
        .groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("rows"))
    )


def coercion_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return coercion_failures_of(raw(spark, data_dir))


def approx_distinct_records_of(typed: DataFrame, contract: RecordContract = CARDIAC,
                               log_buckets: int = 16) -> DataFrame:
    """HyperLogLog estimate of the distinct record count, no exact shuffle.

    A bit mask of NULL fields is part of the hashed value, because the hash of
    a struct skips NULL fields and would otherwise let ``(NULL, 5)`` and
    ``(5, NULL)`` collide.
    """
    mask = sum(
        (F.when(F.col(n).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, n in
         enumerate(contract.names)),
        F.lit(0),
    )
    value = F.struct(mask.alias("_nulls"), *[F.col(n) for n in contract.names])
    sketch = F.hll_sketch_agg(F.xxhash64(value), log_buckets)
    return typed.agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_distinct"))


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_records_of(silver.typed_records(raw(spark, data_dir)))


# --- rules ---------------------------------------------------------------------

def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.checked_first_copies(raw(spark, data_dir))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage and ordered failure codes of every first copy ('' when valid)."""
    return _checked(spark, data_dir).select(*lineage(), REASON)


def rule_violation_counts_of(checked: DataFrame) -> DataFrame:
    return (
        checked.select(F.explode(reason_codes(F.col(REASON))).alias("rule"))
        .groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    )


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copies failing each rule; a record failing several counts under each."""
    return rule_violation_counts_of(_checked(spark, data_dir))


def silver_valid_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.valid_records(raw(spark, data_dir), run_time())


def quarantine_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.quarantine_records(raw(spark, data_dir))


def rejection_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each complete reason string occurs in the quarantine."""
    return (
        quarantine_frame(spark, data_dir).groupBy(REASON)
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("codes", code_count(F.col(REASON)))
    )


def drop_invalid_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.drop_invalid(raw(spark, data_dir))


# --- features on first copies ----------------------------------------------------

def labelled_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage and the three band labels of every first copy, valid or not."""
    firsts = dedup_keep_first(spark, data_dir)
    return firsts.select(*lineage(), *band_columns(CARDIAC))


def threshold_and_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage, low heart-rate flag and risk-factor count of every first copy."""
    firsts = dedup_keep_first(spark, data_dir)
    return firsts.select(*lineage(), *flag_columns(CARDIAC))


# --- on valid records -------------------------------------------------------------

def stored_silver(spark: SparkSession, data_dir: str, job: str, columns=None) -> DataFrame:
    """The valid records, written once: numbering reads them twice, to count and to number."""
    valid = silver_valid_frame(spark, data_dir)
    return stored(valid.select(*columns) if columns else valid, job)


def surrogate_record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage and the dense id 1..N of every valid record, in source order."""
    with_ids = gold_layer.with_record_ids(stored_silver(spark, data_dir, "numbered-records", lineage()))
    return with_ids.select(*lineage(), CARDIAC.id_column)


def gold_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [*CARDIAC.names, *lineage()]
    return gold_layer.gold_features(stored_silver(spark, data_dir, "gold-records", columns), run_time())


def gold_assertion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold checks; raises after building the report when any check fails."""
    return enforce(gold_layer.assertion_report(gold_frame(spark, data_dir)), "gold assertions")


def gold_summary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_long(gold_frame(spark, data_dir), CARDIAC)


def cohort_summary_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, means and positive share of the distinct valid records, rounded half up."""
    return summary_wide(drop_invalid_frame(spark, data_dir), CARDIAC)


def code_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of every coded field among valid records."""
    return value_profile(silver_valid_frame(spark, data_dir), [f.name for f in CARDIAC.coded])


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the five measured fields among valid records."""
    return quantiles(silver_valid_frame(spark, data_dir), [f.name for f in CARDIAC.ranged])


def band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and positives for every occurring combination of the three bands."""
    label = F.col(CARDIAC.label)
    return gold_frame(spark, data_dir).groupBy(*[b.output for b in CARDIAC.bins]).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(label == CARDIAC.label_codes[1]).alias("positives"),
    )


def risk_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive share and low heart-rate share per age group and risk count."""
    return gold_frame(spark, data_dir).groupBy("age_group", "risk_factor_count").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(CARDIAC.label).alias("target_1_share"),
        F.avg("low_max_heart_rate").alias("low_max_heart_rate_share"),
    )


# --- per file -------------------------------------------------------------------

def per_file_scorecard_of(bronze: DataFrame, contract: RecordContract = CARDIAC) -> DataFrame:
    """Rows, removed duplicates, valid and rejected first copies per source file.

    Both sides are aggregated per file before they meet, so the join is
    between two tables of one row per file, whatever the file sizes.
    """
    file_col = contract.order_columns[0]
    landed = bronze.groupBy(file_col).agg(F.count(F.lit(1)).alias("bronze_rows"))
    kept = silver.checked_first_copies(bronze, contract).groupBy(file_col).agg(
        F.count_if(F.col(REASON) == "").alias("valid_rows"),
        F.count_if(F.col(REASON) != "").alias("rejected_rows"),
    )
    valid = F.coalesce(F.col("valid_rows"), F.lit(0))
    rejected = F.coalesce(F.col("rejected_rows"), F.lit(0))
    return landed.join(kept, file_col, "left").select(
        file_col,
        F.col("bronze_rows").cast("bigint"),
        (F.col("bronze_rows") - valid - rejected).cast("bigint").alias("duplicates_removed"),
        valid.cast("bigint").alias("valid_rows"),
        rejected.cast("bigint").alias("rejected_rows"),
        F.when(valid + rejected > 0, rejected / (valid + rejected)).alias("rejected_share"),
    )


def per_file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_file_scorecard_of(raw(spark, data_dir))
