"""What was known, and in force, at an earlier time.

Two histories are kept apart from the current layers.  The manifest tells which
entry of a file was known when it landed.  The record history tells which records
each file held at any time: a file's later deliveries replace earlier ones, and
every record keeps the interval in which its file held it, with its copies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..contract import RecordContract
from ..functions.csvtext import field_at
from ..functions.text import base_name
from ..operators.asof import as_of_join
from ..operators.typing import coerce_record
from ..presets import CARDIAC
from ..session import read_table, stored
from ..sources import landed_lines as L
from .bronze import file_verdicts

SOURCE, LANDED, ROW = "_source_file", "_ingestion_timestamp_utc", "_source_row_number"


# --- manifest ---------------------------------------------------------------------

def landings_as_known(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per landing, with the manifest entry known at its time.

    That is the last entry received by then for the file's base name; of entries
    received at once, the one whose path comes first.  ``deliveries`` counts the
    times at which entries had been received by then.
    """
    landings = raw.groupBy(SOURCE, LANDED).agg(F.count_distinct(ROW).alias("landed_rows"))
    entry = F.struct("file_path", "site_id", "declared_rows", "sender")
    entries = manifest.groupBy(base_name(F.col("file_path")).alias(SOURCE), "received_at").agg(F.min(entry).alias("_entry"))
    number = F.row_number().over(Window.partitionBy(SOURCE).orderBy("received_at")).cast("bigint")
    entries = entries.select(SOURCE, "received_at", number.alias("deliveries"), "_entry.*")
    known = as_of_join(landings, entries, SOURCE, LANDED, "received_at")
    waited = F.floor((F.unix_micros(LANDED) - F.unix_micros("received_at")) / F.lit(1_000_000)).cast("bigint")
    return known.select(
        SOURCE, LANDED, "landed_rows", F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        "received_at", "site_id", "declared_rows", "sender", waited.alias("waiting_seconds"),
    )


# --- records of redelivered files ---------------------------------------------------

def _held_records(lines: DataFrame, contract: RecordContract) -> tuple[DataFrame, DataFrame]:
    """``(records, deliveries)`` of lines ``(file_name, received_at, line_number, line)``.

    ``records`` counts the copies of each typed record in each delivery.  Refused
    deliveries are in neither table.
    """
    # Deliveries are parsed as files of their own; a path holds no line feed.
    received = F.coalesce(F.unix_micros("received_at").cast("string"), F.lit(""))
    named = lines.withColumn(L.FILE, F.concat_ws("\n", L.FILE, received)).drop("received_at")
    accepted = file_verdicts(named, contract).filter("refused IS NULL")
    fields = [field_at(F.col("fields"), F.array_position("clean_names", n)).alias(n) for n in contract.names]
    typed = coerce_record(L.parsed_data_lines(named, accepted).select(L.FILE, *fields), contract)
    counts = typed.groupBy(L.FILE, *contract.names).agg(F.count(F.lit(1)).alias("copies"))
    file_name = F.substring_index(L.FILE, "\n", 1).alias(L.FILE)
    time = F.timestamp_micros(F.substring_index(L.FILE, "\n", -1).try_cast("bigint")).alias("received_at")
    return counts.select(file_name, time, *contract.names, "copies"), accepted.select(file_name, time)


def record_history(lines: DataFrame, contract: RecordContract = CARDIAC) -> DataFrame:
    """Every record of every file with the intervals in which its copies stayed the same.

    ``lines`` holds all deliveries; the first one of a file has a NULL ``received_at``.
    An interval begins with a delivery and ends with the first later one that holds
    the record in other numbers or not at all; it is open while in force.
    """
    counts, accepted = _held_records(lines, contract)
    in_turn = Window.partitionBy(L.FILE).orderBy(F.col("received_at").asc_nulls_first())
    deliveries = accepted.select(
        L.FILE, F.coalesce(F.unix_micros("received_at"), F.lit(-1)).alias("_received"),
        F.row_number().over(in_turn).alias("_turn"), F.lead("received_at").over(in_turn).alias("_next"),
    )
    held = counts.withColumn("_received", F.coalesce(F.unix_micros("received_at"), F.lit(-1)))
    held = held.join(deliveries, [L.FILE, "_received"])
    same_record = Window.partitionBy(L.FILE, *contract.names).orderBy("_turn")
    goes_on = (F.lag("_turn").over(same_record) == F.col("_turn") - 1) & (F.lag("copies").over(same_record) == F.col("copies"))
    runs = held.withColumn("_begins", F.when(goes_on, 0).otherwise(1))
    runs = runs.withColumn("_run", F.sum("_begins").over(same_record))
    return runs.groupBy(L.FILE, *contract.names, "_run").agg(
        F.min("copies").alias("copies"),
        F.min_by("received_at", "_turn").alias("valid_from"),
        F.max_by("_next", "_turn").alias("valid_to"),
    ).drop("_run")


def add_deliveries(history: DataFrame, lines: DataFrame, contract: RecordContract = CARDIAC) -> DataFrame:
    """The history after new deliveries, at most one per file and later than those it knows.

    Only open intervals of the delivered files are compared; all others stay as they are.
    The result is stored as a new version, from which the next load starts.
    """
    counts, accepted = (stored(df, "deliveries") for df in _held_records(lines, contract))
    in_force = history.filter("valid_to IS NULL").join(accepted, L.FILE, "left_semi")
    untouched = history.filter("valid_to IS NOT NULL").unionByName(
        history.filter("valid_to IS NULL").join(accepted, L.FILE, "left_anti")
    )
    both = in_force.select(L.FILE, *contract.names, F.col("copies").alias("_old"), "valid_from").unionByName(
        counts.select(L.FILE, *contract.names, F.col("copies").alias("_new")), allowMissingColumns=True
    )
    # Grouping takes NULL fields as equal, which a join on the fields would not.
    both = both.groupBy(L.FILE, *contract.names).agg(*[F.max(c).alias(c) for c in ("_old", "valid_from", "_new")])
    stays = F.col("_old").eqNullSafe(F.col("_new"))

    def interval(copies: str, begin: str, end):
        return F.struct(F.col(copies).alias("copies"), F.col(begin).alias("valid_from"), end.alias("valid_to"))

    open_end = F.lit(None).cast("timestamp")
    intervals = F.array_compact(F.array(
        F.when(F.col("_old").isNotNull(), interval("_old", "valid_from", F.when(~stays, F.col("received_at")).otherwise(open_end))),
        F.when(F.col("_new").isNotNull() & ~stays, interval("_new", "received_at", open_end)),
    ))
    changed = both.join(accepted, L.FILE).select(L.FILE, *contract.names, F.inline(intervals))
    return stored(untouched.unionByName(changed), "file-history")


def records_in_force(history: DataFrame, at: datetime) -> DataFrame:
    """The records that each file held at a time, with their copies."""
    time = F.lit(at).cast("timestamp")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= time)
    return history.filter(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > time))).drop("valid_from", "valid_to")


# --- (spark, data_dir) entry points ---------------------------------------------------

def landing_manifest_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return landings_as_known(read_table(spark, data_dir, "cardio_raw"), read_table(spark, data_dir, "source_files"))


def all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the first deliveries and of all later ones."""
    first = read_table(spark, data_dir, "cardio_lines").withColumn("received_at", F.lit(None).cast("timestamp"))
    return first.unionByName(read_table(spark, data_dir, "cardio_redeliveries"))


def file_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_history(all_deliveries(spark, data_dir))
