"""Valid records for outside researchers, in which nobody stands out."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bins import bin_column
from ..functions.text import utc_date
from ..operators.anonymity import Release, anonymise
from ..presets import AGE_GROUP, CARDIAC
from ..session import stored
from . import manifest, records

LADDERS = {
    "age": ["_age", "_age_group"],
    "site": ["_site", "_country", "_any_site"],
    "month": ["_month", "_year", "_any_month"],
}


def anonymous_records(valid: DataFrame, manifest_df: DataFrame, sites_df: DataFrame) -> Release:
    """Age, site and landing month made as coarse as needed; no id, note or lineage stays."""
    landed = utc_date(F.col("_ingestion_timestamp_utc"))
    rows = valid.join(manifest.file_origins(manifest_df, sites_df), manifest.FILE, "left")
    forms = rows.select(
        F.col("age").cast("string").alias("_age"), bin_column(AGE_GROUP).alias("_age_group"),
        F.col("site_code").alias("_site"), F.col("country").alias("_country"), F.lit("*").alias("_any_site"),
        F.date_format(landed, "yyyy-MM").alias("_month"), F.date_format(landed, "yyyy").alias("_year"),
        F.lit("*").alias("_any_month"), *[name for name in CARDIAC.names if name != "age"],
    )
    return anonymise(stored(forms, "release-candidates"), LADDERS, ["sex"])


def anonymised_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that share sex, age, site and month with at least nine others; logs the levels chosen."""
    release = anonymous_records(
        records.silver_valid_frame(spark, data_dir), manifest.manifest(spark, data_dir), manifest.sites(spark, data_dir)
    )
    logging.getLogger(__name__).info(
        "levels %s, %d of %d records left out", release.levels, release.left_out, release.total
    )
    return release.rows
