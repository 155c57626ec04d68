"""Silver layer: type, keep the first copy of each record, validate, quarantine.

Order matters and is kept: typing comes before deduplication, so ``42``,
``' 42 '`` and ``42.0`` are the same value and two junk texts in one field are
both NULL; deduplication comes before the rules, so a repeated bad record is
quarantined once.  Hence ``bronze = duplicates + valid + rejected``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contract import RecordContract
from ..operators.assertions import assert_non_empty
from ..operators.dedup import keep_any, keep_first
from ..operators.quality import REASON, add_rejection_reason, split_valid_rejected, valid_expression
from ..operators.typing import (
    FractionalValuesError,
    coerce_record,
    fractional_cells,
    normalize_column_names,
    require_columns,
)
from ..presets import CARDIAC
from ..session import stored
from ..sources.layers import write_layer

SILVER_TIME = "_silver_processed_timestamp_utc"


def typed_records(bronze: DataFrame, contract: RecordContract = CARDIAC) -> DataFrame:
    """Clean the column names, require the record fields and type them."""
    df = normalize_column_names(bronze)
    require_columns(df, contract.names, "bronze")
    return coerce_record(df, contract)


def first_copies(typed: DataFrame, contract: RecordContract = CARDIAC) -> DataFrame:
    """The earliest row in source order of every distinct typed record."""
    return keep_first(typed, contract.names, contract.order_columns)


def checked_first_copies(bronze: DataFrame, contract: RecordContract = CARDIAC) -> DataFrame:
    """First copies with their ``_rejection_reason`` ('' for a valid record).

    The reason depends only on the record fields, which are the deduplication
    key, so it is computed before the shuffle and carried through it.  A filter
    on it then stays above the window: were the reason computed afterwards,
    Spark would push the filter below the window and inline the typing
    expressions into it many times over.
    """
    typed = add_rejection_reason(typed_records(bronze, contract), contract)
    return first_copies(typed, contract)


def valid_records(bronze: DataFrame, run_ts: datetime, contract: RecordContract = CARDIAC
                  ) -> DataFrame:
    valid, _ = split_valid_rejected(checked_first_copies(bronze, contract))
    return valid.withColumn(SILVER_TIME, F.lit(run_ts).cast("timestamp"))


def quarantine_records(bronze: DataFrame, contract: RecordContract = CARDIAC) -> DataFrame:
    _, rejected = split_valid_rejected(checked_first_copies(bronze, contract))
    return rejected


def drop_invalid(bronze: DataFrame, contract: RecordContract = CARDIAC) -> DataFrame:
    """Fixed-schema Silver: any copy per record, rows failing a rule dropped.

    Validity is a function of the key, so it is computed before the
    deduplication and filtered after it (see :func:`checked_first_copies`).
    """
    typed = typed_records(bronze, contract).withColumn("_valid", valid_expression(contract))
    kept = keep_any(typed, contract.names).filter("_valid")
    return kept.select(*contract.names, "_source_file", "_source_row_number")


@dataclass
class SilverRun:
    bronze_rows: int
    missing_cells: int
    duplicates_removed: int
    silver_rows: int
    rejected_rows: int
    silver_columns: int


def run_silver(bronze: DataFrame, silver_path: str, quarantine_path: str, run_ts: datetime,
               contract: RecordContract = CARDIAC, strict: bool = False) -> SilverRun:
    """Build and write Silver and the quarantine, both replacing earlier versions.

    The checked first copies are persisted for the two writes, so the
    deduplication shuffle runs once.  The Bronze row count and NULL profile are an
    aggregate of their own: metrics observed ahead of a shuffle count a map task's
    rows again when the task is repeated after the loss of an executor.
    The quarantine is written even when empty, so a clean rerun leaves no
    stale rejects behind.  With ``strict``, fractional numbers in whole-number
    fields stop the run before anything is written; else they become NULL.
    """
    assert_non_empty(bronze, "bronze")
    if strict:
        report = stored(fractional_cells(bronze, contract), "fractional-cells")
        if not report.isEmpty():
            raise FractionalValuesError(report)
    typed = typed_records(bronze, contract)
    before = typed.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(n).isNull()).alias(n) for n in contract.names],
    ).first()
    checked = first_copies(add_rejection_reason(typed, contract), contract).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        valid, rejected = split_valid_rejected(checked)
        valid = valid.withColumn(SILVER_TIME, F.lit(run_ts).cast("timestamp"))
        silver_rows = write_layer(valid, silver_path, observe="silver_rows")
        rejected_rows = write_layer(rejected, quarantine_path, observe="rejected_rows")
    finally:
        checked.unpersist()
    bronze_rows = int(before["rows"])
    missing_cells = sum(int(before[n]) for n in contract.names)
    return SilverRun(
        bronze_rows=bronze_rows,
        missing_cells=missing_cells,
        duplicates_removed=bronze_rows - silver_rows - rejected_rows,
        silver_rows=silver_rows,
        rejected_rows=rejected_rows,
        silver_columns=len(valid.columns),
    )


__all__ = [
    "REASON", "SILVER_TIME", "typed_records", "first_copies", "checked_first_copies",
    "valid_records", "quarantine_records", "drop_invalid", "run_silver", "SilverRun",
]
