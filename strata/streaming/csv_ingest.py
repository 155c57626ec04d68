"""Continuous Bronze: ingest landed CSV files (as line tables) when they appear.

Each micro-batch holds whole files.  Files already taken by an earlier batch
(accepted or refused) are skipped, the rest go through the Bronze parser with
the batch's own time as ``_ingestion_timestamp_utc``, and the batch writes its
Bronze rows, its refused files and the names it took into ``batch_id=n``
folders with overwrite, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from ..contract import RecordContract
from ..plans import bronze as bronze_job
from ..presets import CARDIAC
from ..session import run_dir, run_time
from ..sources.landed_lines import FILE
from .landing import BATCH, _read_batches, _write_batch, table_glob


class LandedCsvIngest:
    def __init__(self, spark: SparkSession, root: str, contract: RecordContract = CARDIAC):
        self.spark = spark
        self.root = root
        self.contract = contract

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def refused(self) -> str:
        return f"{self.root}/refused"

    @property
    def taken(self) -> str:
        return f"{self.root}/taken"

    def process(self, lines: DataFrame, batch_id: int) -> None:
        taken = _read_batches(self.spark, self.taken, before=batch_id)
        if taken is not None:
            lines = lines.join(taken.select(FILE), FILE, "left_anti")
        rows, refused = bronze_job.bronze_rows(lines, run_time(), self.contract)
        _write_batch(rows, self.bronze, batch_id)
        _write_batch(refused, self.refused, batch_id)
        _write_batch(lines.select(FILE).distinct(), self.taken, batch_id)

    def run(self, source: DataFrame) -> None:
        query = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()


def line_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream of line-table files; each file holds whole landed CSV files."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_csv_ingest(spark: SparkSession, source_path: str, root: str,
                   max_files: int | None = None) -> LandedCsvIngest:
    job = LandedCsvIngest(spark, root)
    job.run(line_stream(spark, source_path, max_files))
    return job


def stream_landed_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the landed lines through the continuous Bronze job; the Bronze rows."""
    job = run_csv_ingest(spark, table_glob(data_dir, "cardio_lines"),
                         run_dir(spark, "stream-bronze"))
    return spark.read.parquet(job.bronze).drop(BATCH)



