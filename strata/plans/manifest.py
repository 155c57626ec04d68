"""Delivery reports joining landed records to the manifest and the site list.

A file's site is the ``site_id`` of its earliest-received manifest row whose
path has the file's base name.  The file-to-site map has one row per file;
record tables are aggregated per file before they meet it, so a file holding
a large share of all rows never skews a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import base_name, utc_date
from ..operators.quality import REASON, reason_codes
from ..presets import CARDIAC
from ..session import read_table
from . import records, silver

FILE = "_source_file"


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_files")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")


def _earliest_per_file(manifest_df: DataFrame, latest: bool = False, key: str = FILE
                       ) -> DataFrame:
    """One manifest row per base name (or ``key``): the earliest or latest received."""
    order = F.col("received_at").desc() if latest else F.col("received_at").asc()
    w = Window.partitionBy(key).orderBy(order, F.col("file_path"), F.col("site_id").asc_nulls_last(),
                                         F.col("declared_rows").asc_nulls_last(), F.col("sender"))
    return (
        manifest_df.withColumn(FILE, base_name(F.col("file_path")))
        .withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    )


def file_origins(manifest_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """``(_source_file, site_code, country, sender)`` from the earliest delivery of each file."""
    first = _earliest_per_file(manifest_df).select(FILE, "site_id", "sender")
    codes = sites_df.select("site_id", "site_code", "country")
    return first.join(codes, "site_id", "left").select(FILE, "site_code", "country", "sender")


def file_sites(manifest_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """``(_source_file, site_code)`` from the earliest delivery of each file."""
    return file_origins(manifest_df, sites_df).select(FILE, "site_code")


def _with_site(per_file: DataFrame, manifest_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Attach site codes to a table already aggregated per file."""
    return per_file.join(file_sites(manifest_df, sites_df), FILE, "left")


def late_files(manifest_df: DataFrame, sites_df: DataFrame, days: int = 30) -> DataFrame:
    """Files whose first delivery came more than ``days`` days after extraction."""
    first = _earliest_per_file(manifest_df, key="file_path")
    day_micros = 86_400_000_000
    midnight = F.unix_date(F.col("extracted_on")).cast("bigint") * F.lit(day_micros)
    delay = F.floor(
        (F.unix_micros(F.col("received_at")) - midnight) / F.lit(day_micros)
    ).cast("int")
    codes = sites_df.select("site_id", "site_code")
    return (
        first.withColumn("delay_days", delay).filter(F.col("delay_days") > days)
        .join(codes, "site_id", "left")
        .select("file_path", "site_code", "extracted_on", "received_at", "delay_days")
    )


def reconciliation(raw_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Landed row count per file against the count its latest delivery declared."""
    actual = raw_df.groupBy(FILE).agg(
        F.count_distinct("_source_row_number").alias("actual_rows")
    )
    declared = _earliest_per_file(manifest_df, latest=True).select(
        FILE, "declared_rows", F.lit(True).alias("_listed")
    )
    status = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == F.col("actual_rows"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return actual.join(declared, FILE, "left").select(
        FILE, F.col("actual_rows").cast("bigint"), "declared_rows", status.alias("status")
    )


def monthly_intake(raw_df: DataFrame, manifest_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Landed rows and distinct files per site and UTC month of landing."""
    per_file = raw_df.groupBy(
        FILE, F.trunc(utc_date(F.col("_ingestion_timestamp_utc")), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("rows"))
    return _with_site(per_file, manifest_df, sites_df).groupBy("site_code", "month").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_distinct(FILE).alias("files"),
    )


def site_cohort(valid: DataFrame, manifest_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Valid records, positive share and unrounded means per site."""
    means = [(m.name, m.source) for m in CARDIAC.means]
    per_file = valid.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(CARDIAC.label).alias("_label"),
        *[F.sum(src).alias(f"_s_{name}") for name, src in means],
    )
    per_site = _with_site(per_file, manifest_df, sites_df).groupBy("site_code").agg(
        F.sum("_n").alias("_n"), F.sum("_label").alias("_label"),
        *[F.sum(f"_s_{name}").alias(f"_s_{name}") for name, _ in means],
    )
    n = F.col("_n")
    return per_site.select(
        "site_code",
        n.cast("bigint").alias("number_of_records"),
        (F.col("_label") * 100.0 / n).alias("target_1_percentage"),
        *[(F.col(f"_s_{name}") / n).alias(name) for name, _ in means],
    )


def site_violations(quarantine: DataFrame, manifest_df: DataFrame, sites_df: DataFrame
                    ) -> DataFrame:
    """Quarantined records carrying each rule code, per site."""
    per_file = quarantine.select(FILE, F.explode(reason_codes(F.col(REASON))).alias("rule")).groupBy(
        FILE, "rule"
    ).agg(F.count(F.lit(1)).alias("violations"))
    return _with_site(per_file, manifest_df, sites_df).groupBy("site_code", "rule").agg(
        F.sum("violations").cast("bigint").alias("violations")
    )


def site_quality_trend(checked: DataFrame, manifest_df: DataFrame, sites_df: DataFrame
                       ) -> DataFrame:
    """Kept records, rejected records and rejected share per site and landing month.

    ``checked`` holds the first copies with their reasons; counts are taken per
    file and month first, so the site join sees one row per file and month.
    """
    month = F.trunc(utc_date(F.col("_ingestion_timestamp_utc")), "month").alias("month")
    per_file = checked.groupBy(FILE, month).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(REASON) != "").alias("rejected"),
    )
    return _with_site(per_file, manifest_df, sites_df).groupBy("site_code", "month").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("rejected").cast("bigint").alias("rejected"),
    ).withColumn("rejected_share", F.col("rejected") / F.col("records"))


# --- (spark, data_dir) entry points ----------------------------------------------

def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_files(manifest(spark, data_dir), sites(spark, data_dir))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation(records.raw(spark, data_dir), manifest(spark, data_dir))


def monthly_site_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_intake(records.raw(spark, data_dir), manifest(spark, data_dir),
                          sites(spark, data_dir))


def per_site_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = records.silver_valid_frame(spark, data_dir)
    return site_cohort(valid, manifest(spark, data_dir), sites(spark, data_dir))


def quarantine_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    quarantine = silver.quarantine_records(records.raw(spark, data_dir))
    return site_violations(quarantine, manifest(spark, data_dir), sites(spark, data_dir))


def per_site_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected share of first-copy records per sending site and landing month."""
    checked = silver.checked_first_copies(records.raw(spark, data_dir))
    return site_quality_trend(checked, manifest(spark, data_dir), sites(spark, data_dir))
