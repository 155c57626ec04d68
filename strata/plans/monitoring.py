"""Reports that watch the quality of landed records over time and trace losses.

Each public query takes ``(spark, data_dir)`` and reads the snapshot table
``cardio_raw``; the functions above them take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..contract import RecordContract
from ..functions.text import utc_date
from ..operators.quality import REASON, code_count
from ..operators.typing import fractional_cells
from ..presets import CARDIAC
from ..session import stored
from . import records, silver


#: Fields are dealt to this many groups; a damaged copy agrees with its original outside the failed field's group.
FIELD_GROUPS = 5


def damaged_copies(checked: DataFrame, contract: RecordContract = CARDIAC) -> DataFrame:
    """Rejected records with one failed field that equal a valid record in all others.

    ``checked`` holds first copies with their rejection reason.  The two sides meet
    in the fields outside the failed field's group, so a valid record is keyed once
    per group and not once per field; the other fields are compared after that.
    """
    names = contract.names
    lineage = ["_source_file", "_ingestion_timestamp_utc", "_source_row_number"]
    numbers = [F.col(n).cast("double").alias(n) for n in names]
    outside = [F.xxhash64(F.lit(g), *[n for i, n in enumerate(names) if i % FIELD_GROUPS != g]) for g in range(FIELD_GROUPS)]
    failed = F.regexp_extract(REASON, "^(?:missing|invalid|out_of_range)_(.*);$", 1)
    is_failed = [F.col("column_name") == n for n in names]
    of_failed = lambda values: F.coalesce(*[F.when(here, value) for here, value in zip(is_failed, values)])

    rejected = checked.filter(code_count(F.col(REASON)) == 1).select(*lineage, failed.alias("column_name"), *numbers).select(
        *lineage, "column_name", of_failed([F.col(n) for n in names]).alias("rejected_value"),
        # Blank in the failed field, so that equal keys mean equal other fields.
        *[F.when(here, 0.0).otherwise(F.col(n)).alias(n) for here, n in zip(is_failed, names)],
    )
    key = ["column_name", *names]
    wanted = rejected.select(key).distinct().withColumn(
        "_block", of_failed([outside[i % FIELD_GROUPS] for i in range(len(names))])
    ).alias("wanted")
    valid = checked.filter(F.col(REASON) == "").select(*numbers).select("*", F.explode(F.array(*outside)).alias("_block")).alias("valid")
    equal = F.col("valid._block") == F.col("wanted._block")
    for here, n in zip(is_failed, names):
        equal = equal & (here | (F.col(f"valid.{n}") == F.col(f"wanted.{n}")))
    originals = valid.join(wanted, equal).select(
        "wanted.column_name", *[f"wanted.{n}" for n in names], of_failed([F.col(f"valid.{n}") for n in names]).alias("_value")
    ).groupBy(key).agg(F.count(F.lit(1)).alias("matches"), F.min("_value").alias("_value"))
    return rejected.join(originals, key).select(
        *lineage, "column_name", "rejected_value", "matches",
        F.when(F.col("matches") == 1, F.col("_value")).alias("valid_value"),
    )


def distribution_drift(valid: DataFrame, contract: RecordContract = CARDIAC) -> DataFrame:
    """Largest gap between the distribution functions of a month and of all months before it.

    Records are first counted per month, field and value.  What follows works
    on these counts, whose number depends on the value ranges and not on the
    number of records.
    """
    month = F.trunc(utc_date(F.col("_ingestion_timestamp_utc")), "month").alias("month")
    cells = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).cast("double").alias("value")) for n in contract.names
    ])
    counts = stored(
        valid.select(month, F.inline(cells)).groupBy("month", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows")),
        "value-counts",
    )
    months = counts.groupBy("column_name").agg(F.collect_set("month").alias("months"))
    by_value = counts.groupBy("column_name", "value").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "rows"))).alias("by_month")
    )
    every_month = by_value.join(months, "column_name").select(
        "column_name", "value", "by_month", F.explode("months").alias("month")
    ).withColumn("now", F.coalesce(F.try_element_at("by_month", "month"), F.lit(0)))
    history = Window.partitionBy("column_name", "value").orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1)
    up_to = Window.partitionBy("column_name", "month").orderBy("value")
    whole = Window.partitionBy("column_name", "month")
    sums = every_month.withColumn("before", F.coalesce(F.sum("now").over(history), F.lit(0))).select(
        "month", "column_name",
        F.sum("now").over(up_to).alias("now"), F.sum("now").over(whole).alias("records"),
        F.sum("before").over(up_to).alias("before"), F.sum("before").over(whole).alias("earlier_records"),
    )
    gap = F.abs(F.col("now") / F.col("records") - F.col("before") / F.col("earlier_records"))
    return sums.filter(F.col("earlier_records") > 0).groupBy(
        "month", "column_name", "records", "earlier_records"
    ).agg(F.max(gap).alias("distance"))


# --- (spark, data_dir) entry points ------------------------------------------------------

def strict_typing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional numbers in whole-number fields, per file; what a strict Silver run stops on."""
    return fractional_cells(records.raw(spark, data_dir), CARDIAC)


def quarantine_damaged_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return damaged_copies(stored(silver.checked_first_copies(records.raw(spark, data_dir)), "checked"))


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution_drift(records.silver_valid_frame(spark, data_dir))
