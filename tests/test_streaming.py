"""Continuous jobs: batch size never changes the result, and a resumed run loses
or doubles nothing."""

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from strata.plans import bronze
from strata.presets import CARDIAC
from strata.session import run_dir, run_time
from strata.streaming import csv_ingest


def _land(raw_path: str, parts: int) -> list[str]:
    """Cut the snapshot into files in landing order, oldest file modified first."""
    table = pq.read_table(raw_path).sort_by([("_ingestion_timestamp_utc", "ascending"),
                                             ("_source_file", "ascending"),
                                             ("_source_row_number", "ascending")])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-table.num_rows // parts)
    paths = []
    now = time.time() - 10_000
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (now + i * 10, now + i * 10))
        paths.append(path)
    return paths


def _keys(df):
    return sorted(tuple(r) for r in df.select(*CARDIAC.names).collect())


@pytest.fixture(scope="module")
def landed(sf_small):
    return _land(os.path.join(sf_small, "cardio_raw.parquet"), 6)


def test_landed_csv_stream_takes_each_file_once(spark, sf_small):
    lines = spark.read.parquet(os.path.join(sf_small, "cardio_lines.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    for i, name in enumerate(names):
        lines.filter(lines.file_name == name).toPandas().to_parquet(
            os.path.join(folder, f"lines-{i:03d}.parquet"))
    # The first file lands again later in a second delivery.
    lines.filter(lines.file_name == names[0]).toPandas().to_parquet(
        os.path.join(folder, "lines-zzz.parquet"))
    job = csv_ingest.run_csv_ingest(spark, folder, run_dir(spark, "t-csv-stream"), max_files=1)
    got = spark.read.parquet(job.bronze).drop("batch_id", "_ingestion_timestamp_utc")
    want, _ = bronze.bronze_rows(lines, run_time())
    want = want.drop("_ingestion_timestamp_utc")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
