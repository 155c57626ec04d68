"""Silver funnel and cohort summary of a single patient file given as a DataFrame.

The input carries the 14 record fields as text and ``_source_row_number``; it
is one file, so the source order is the row number alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.metrics import summary_wide
from ..operators.quality import REASON, code_count, split_valid_rejected
from ..presets import CARDIAC
from . import silver


def _single_file(patients: DataFrame) -> DataFrame:
    cols = patients.columns
    out = patients
    if "_source_file" not in cols:
        out = out.withColumn("_source_file", F.lit("stand_in.csv"))
    if "_ingestion_timestamp_utc" not in cols:
        out = out.withColumn("_ingestion_timestamp_utc", F.lit(None).cast("timestamp"))
    return out


def silver_funnel(patients: DataFrame) -> DataFrame:
    """One row: bronze rows, missing cells, duplicates, valid, rejected, multi-reason
    rows and the sum of valid row numbers (which checks that the first copy won).

    Two global aggregates (one before and one after deduplication) give a
    handful of scalars, which are assembled into the report row.
    """
    bronze = _single_file(patients)
    typed = silver.typed_records(bronze)
    before = typed.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        sum((F.count_if(F.col(n).isNull()) for n in CARDIAC.names), F.lit(0)).alias("missing"),
    ).first()
    checked = silver.checked_first_copies(bronze)
    after = checked.agg(
        F.count_if(F.col(REASON) == "").alias("valid_rows"),
        F.count_if(F.col(REASON) != "").alias("rejected_rows"),
        F.count_if(code_count(F.col(REASON)) >= 2).alias("multi_reason_rows"),
        F.coalesce(F.sum(F.when(F.col(REASON) == "", F.col("_source_row_number"))), F.lit(0))
        .alias("valid_row_number_sum"),
    ).first()
    row = (
        before["bronze_rows"],
        before["missing"],
        before["bronze_rows"] - after["valid_rows"] - after["rejected_rows"],
        after["valid_rows"],
        after["rejected_rows"],
        after["multi_reason_rows"],
        after["valid_row_number_sum"],
    )
    return patients.sparkSession.createDataFrame([tuple(int(v) for v in row)], FUNNEL_SCHEMA)


FUNNEL_SCHEMA = (
    "bronze_rows bigint, missing_cells bigint, duplicates_removed bigint, valid_rows bigint, "
    "rejected_rows bigint, multi_reason_rows bigint, valid_row_number_sum bigint"
)


def cohort_summary(patients: DataFrame) -> DataFrame:
    valid, _ = split_valid_rejected(silver.checked_first_copies(_single_file(patients)))
    return summary_wide(valid, CARDIAC)
