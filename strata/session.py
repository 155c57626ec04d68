"""Session-level helpers: output folders, run times and table loading."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder); a
    job that writes layers without an explicit path needs one of them set.
    """
    base = spark.conf.get(CHECKPOINT_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach before running this job"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/strata-runs/{job}-{uuid.uuid4().hex[:12]}"


def run_time() -> datetime:
    """One processing time, captured once and shared by every row of a layer."""
    return datetime.now(timezone.utc).replace(microsecond=0)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read from there by every later job."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
