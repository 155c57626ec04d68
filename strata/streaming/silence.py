"""Alerts for sites that have fallen silent, while files arrive.

A site's landings are the distinct landing times of its files.  From the third on, each landing
sets a deadline for the next one, a multiple of the site's mean gap so far.  The stream comes in
ascending landing time, so its newest row tells the time: once it has passed a deadline the alert
is raised, whether or not the site sends again.  What a batch leaves to the next is one row per
site.  Every batch overwrites its own folders, so a replayed batch neither loses nor repeats an
alert.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans import manifest
from ..session import run_dir
from .landing import BATCH, TIME, _write_batch, record_stream, table_glob

USUAL_GAPS = 3
_STATE = "site_code string, first timestamp, landing timestamp, landings bigint, raised boolean"


class SilentSites:
    """The alert job that keeps its outputs and checkpoint under ``root``.

    ``file_sites`` maps file names to site codes; files without one belong to no site.
    """

    def __init__(self, spark: SparkSession, root: str, file_sites: DataFrame, usual_gaps: int = USUAL_GAPS):
        self.spark = spark
        self.root = root
        self.file_sites = file_sites.where("site_code is not null")
        self.usual_gaps = usual_gaps

    def _deadline(self):
        """The landing's time plus the wait in whole seconds; NULL before the third landing."""
        span = F.unix_micros("landing") - F.unix_micros("first")
        gaps = (F.col("landings") - 1) * 1_000_000
        wait = F.call_function("div", span * self.usual_gaps, gaps)
        return F.when(F.col("landings") >= 3, F.timestamp_micros(F.unix_micros("landing") + wait * 1_000_000))

    def follow(self, known: DataFrame, seen: DataFrame) -> DataFrame:
        """The last landing of every known site and all new ones, each with its deadline and successor."""
        site = Window.partitionBy("site_code")
        newer = (
            seen.join(self.file_sites, manifest.FILE).select("site_code", F.col(TIME).alias("_new")).distinct()
            .join(known, "site_code", "left").where(F.col("landing").isNull() | (F.col("_new") > F.col("landing")))
        )
        counted = newer.select(
            "site_code", F.coalesce("first", F.min("_new").over(site)).alias("first"), F.col("_new").alias("landing"),
            (F.coalesce("landings", F.lit(0)) + F.row_number().over(site.orderBy("_new"))).alias("landings"),
            F.lit(False).alias("raised"),
        )
        now = seen.agg(F.max(TIME).alias("_now"))
        return (
            known.unionByName(counted)
            .withColumns({"next_landing": F.lead("landing").over(site.orderBy("landing")), "deadline": self._deadline()})
            .join(F.broadcast(now)).withColumn("missed", F.coalesce(F.coalesce("next_landing", "_now") > F.col("deadline"), F.lit(False)))
            .drop("_now")
        )

    def process(self, landed: DataFrame, batch_id: int) -> None:
        known = self.spark.createDataFrame([], _STATE)
        if batch_id > 0:
            known = self.spark.read.schema(_STATE).parquet(f"{self.root}/sites/{BATCH}={batch_id - 1}")
        seen = landed.select(manifest.FILE, TIME).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        landings = self.follow(known, seen).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            late = F.col("raised") | F.col("missed")
            named = F.col("landing").alias("last_landing")
            alerts = landings.where(F.col("missed") & ~F.col("raised")).select("site_code", named, "deadline")
            _write_batch(alerts, f"{self.root}/alerts", batch_id)
            back = landings.where(late & F.col("next_landing").isNotNull()).select("site_code", named, "next_landing")
            _write_batch(back, f"{self.root}/returns", batch_id)
            newest = landings.where("next_landing is null").withColumn("raised", late)
            _write_batch(newest.select(*known.columns), f"{self.root}/sites", batch_id)
        finally:
            landings.unpersist()
            seen.unpersist()

    def run(self, source: DataFrame) -> None:
        """Drain the source stream, or go on where a stopped run ended."""
        query = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()

    def raised(self) -> DataFrame:
        """Every missed deadline so far, and the landing that ended the silence, if one has."""
        alerts = self.spark.read.parquet(f"{self.root}/alerts").drop(BATCH)
        back = self.spark.read.parquet(f"{self.root}/returns").drop(BATCH)
        return alerts.join(back, ["site_code", "last_landing"], "left")


def run_silence_alerts(spark: SparkSession, source_path: str, root: str, file_sites: DataFrame,
                       max_files: int | None = None) -> SilentSites:
    """Run (or resume) the job over the landed record files of ``source_path``."""
    job = SilentSites(spark, root, file_sites)
    job.run(record_stream(spark, source_path, spark.read.parquet(source_path).schema, max_files))
    return job


def stream_silent_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the landed snapshot through the job; every deadline that a site missed."""
    sites = manifest.file_sites(manifest.manifest(spark, data_dir), manifest.sites(spark, data_dir))
    return run_silence_alerts(spark, table_glob(data_dir, "cardio_raw"), run_dir(spark, "silent-sites"), sites).raised()
