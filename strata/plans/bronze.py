"""Bronze layer from landed CSV lines, and the file-level reports around it.

A file is refused, giving no rows, when it has no data line, lacks a record
column, or has a line with more fields than its header.  Accepted files give
one row per data line: each contract field and extra text column takes its
field text by header name (empty, missing or absent fields are NULL), plus
the base file name, one ingestion time and the data-line number.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contract import RecordContract
from ..functions.coerce import digits_only_int, to_decimal
from ..functions.csvtext import field_at, split_fields
from ..presets import CARDIAC
from ..session import read_table, run_dir, run_time, stored
from ..sources import landed_lines as L
from ..sources.csv_files import file_lines
from ..sources.layers import write_layer

log = logging.getLogger(__name__)

LINES = "cardio_lines"
LOGGED_REFUSALS = 20


class NoRowsError(RuntimeError):
    """No landed file yielded a Bronze row."""


class HeaderCollisionError(ValueError):
    """Two header names of one file clean to the same name."""


def lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES)


# --- per-file dialect -------------------------------------------------------------

def detect_delimiters(lines: DataFrame) -> DataFrame:
    return L.dialects(lines).select(L.FILE, "delimiter")


def header_names(lines: DataFrame, fail_on_collision: bool = True) -> DataFrame:
    """``(file_name, position, raw_name, clean_name)`` for every header field."""
    names = L.dialects(lines).select(
        L.FILE, F.posexplode(F.arrays_zip("raw_names", "clean_names")).alias("pos", "n")
    ).select(
        L.FILE,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("n.raw_names").alias("raw_name"),
        F.col("n.clean_names").alias("clean_name"),
    )
    if fail_on_collision:
        clashes = names.groupBy(L.FILE, "clean_name").count().filter("count > 1").limit(5).collect()
        if clashes:
            detail = ", ".join(f"{r[L.FILE]}:{r['clean_name']}" for r in clashes)
            raise HeaderCollisionError(f"header names clean to the same name: {detail}")
    return names


def missing_columns_report(lines: DataFrame, contract: RecordContract = CARDIAC) -> DataFrame:
    """Files whose cleaned header lacks record fields, listing them in contract order."""
    return L.dialects(lines).select(
        L.FILE, L.missing_required(F.col("clean_names"), contract.names).alias("missing_columns")
    ).filter(F.size("missing_columns") > 0)


def file_verdicts(lines: DataFrame, contract: RecordContract = CARDIAC,
                  delimiter: str | None = None) -> DataFrame:
    """One row per file: dialect, header, data-line count, widest line and refusal.

    The table is stored once, so the data lines are parsed once for these
    statistics whichever jobs read it later.
    """
    dialect = stored(L.dialects(lines, delimiter), "dialects")
    stats = L.file_stats(L.parsed_data_lines(lines, dialect, delimiter))
    lacking = F.size(L.missing_required(F.col("clean_names"), contract.names)) > 0
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint")
    refused = (
        F.when(data_lines == 0, F.lit("no_data"))
        .when(lacking, F.lit("missing_columns"))
        .when(F.col("max_fields") > F.col("header_fields"), F.lit("too_many_fields"))
    )
    verdicts = dialect.join(stats, L.FILE, "left").select(
        *dialect.columns, data_lines.alias("data_lines"), refused.alias("refused")
    )
    return stored(verdicts, "file-verdicts")


def dialect_report(lines: DataFrame, contract: RecordContract = CARDIAC) -> DataFrame:
    """Per file: delimiter, BOM, CRLF, header width, data lines and refusal reason."""
    return file_verdicts(lines, contract).select(
        L.FILE, "delimiter", "has_bom", "crlf", "header_fields", "data_lines", "refused"
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's."""
    return L.parsed_data_lines(lines).filter(F.col("field_count") != F.col("header_fields")).select(
        L.FILE, L.LINE_NO,
        F.col("header_fields").alias("expected_fields"),
        F.col("field_count").alias("found_fields"),
    )


# --- lineage ----------------------------------------------------------------------------

def source_file_lineage(lines: DataFrame) -> DataFrame:
    return L.data_lines(lines).select(L.FILE, L.LINE_NO, L.source_file())


def row_number_lineage(lines: DataFrame) -> DataFrame:
    numbered = L.source_row_numbers(L.data_lines(lines).select(L.FILE, L.LINE_NO))
    return numbered.select(L.FILE, L.LINE_NO, "_source_row_number")


# --- Bronze --------------------------------------------------------------------------

def bronze_rows(lines: DataFrame, run_ts: datetime, contract: RecordContract = CARDIAC,
                delimiter: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(bronze, refused)``: text rows of accepted files and the refused files.

    A given ``delimiter`` replaces detection for every file.
    """
    verdicts = file_verdicts(lines, contract, delimiter)
    refused = verdicts.filter(F.col("refused").isNotNull()).select(L.FILE, "refused")
    accepted = verdicts.filter(F.col("refused").isNull())
    parsed = L.parsed_data_lines(lines, accepted, delimiter)
    columns = [*contract.names, *contract.extra_text_columns]
    values = [
        field_at(F.col("fields"), F.array_position(F.col("clean_names"), c)).alias(c)
        for c in columns
    ]
    numbered = L.source_row_numbers(parsed.select(L.FILE, L.LINE_NO, "fields", "clean_names"))
    bronze = numbered.select(
        *values,
        L.source_file(),
        F.lit(run_ts).cast("timestamp").alias("_ingestion_timestamp_utc"),
        "_source_row_number",
    )
    return bronze, refused


def ingest(lines: DataFrame, bronze_path: str, run_ts: datetime | None = None,
           contract: RecordContract = CARDIAC, delimiter: str | None = None
           ) -> tuple[int, DataFrame]:
    """Write Bronze from landed lines, replacing it; return its row count and the refused files.

    The refused files are a table ``(file_name, refused)``, of which the log
    names the first few.  Fails when no file yields a row.
    """
    bronze, refused = bronze_rows(lines, run_ts or run_time(), contract, delimiter)
    for row in refused.limit(LOGGED_REFUSALS).collect():
        log.warning("refused landed file %s: %s", row[L.FILE], row["refused"])
    rows = write_layer(bronze, bronze_path, observe="bronze_rows")
    if not rows:
        raise NoRowsError("no landed file yielded a Bronze row")
    return rows, refused


def ingest_folder(spark: SparkSession, folder: str, bronze_path: str,
                  run_ts: datetime | None = None, contract: RecordContract = CARDIAC,
                  delimiter: str | None = None) -> tuple[int, DataFrame]:
    """:func:`ingest` for the CSV files at any depth of a folder; fails when it is missing."""
    return ingest(file_lines(spark, folder), bronze_path, run_ts, contract, delimiter)


def typed_positional(lines: DataFrame, contract: RecordContract = CARDIAC) -> DataFrame:
    """Fixed-schema read: ',' always, line 1 skipped, field k binds to record field k.

    A cell is its number only when its whole text is an optional '-' and ASCII
    digits (decimals may add '.' and digits); otherwise NULL.  In ';' files
    every field is therefore NULL.
    """
    data = L.data_lines(lines)
    fields = split_fields(F.col(L.TEXT), F.lit(","))
    typed = [
        digits_only_int(
            F.try_element_at(F.col("_f"), F.lit(i + 1)), allow_fraction=f.kind == "decimal"
        ).alias(f.name)
        for i, f in enumerate(contract.fields)
    ]
    return data.withColumn("_f", fields).select(L.FILE, L.LINE_NO, *typed)


# Cell texts that stand for a missing value.
MISSING_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def column_types(lines: DataFrame) -> DataFrame:
    """Each header field's type, inferred from that file's own cells.

    One row per file and field: filled cells, those among them that are no
    number, and ``bigint``, ``double`` or ``string`` (NULL without filled
    cells).  Cells are counted per file and position before they are shuffled.
    """
    cells = L.parsed_data_lines(lines).select(
        L.FILE, "header_fields", F.posexplode("fields").alias("_at", "_cell")
    ).filter((F.col("_at") < F.col("header_fields")) & ~F.col("_cell").isin(*MISSING_TEXTS))
    plain = F.trim("_cell", F.lit(" \t"))
    whole = plain.rlike(r"^[+-]?[0-9]+\z") & plain.try_cast("bigint").isNotNull()
    counts = cells.groupBy(L.FILE, (F.col("_at") + 1).alias("position")).agg(
        F.count(F.lit(1)).alias("filled"),
        F.count_if(to_decimal(F.col("_cell")).isNull()).alias("texts"),
        F.count_if(~whole).alias("not_whole"),
    )
    filled, texts = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("filled", "texts"))
    names = header_names(lines, fail_on_collision=False)
    return names.join(counts, [L.FILE, "position"], "left").select(
        L.FILE, "position", "clean_name",
        filled.alias("filled_cells"),
        texts.alias("text_cells"),
        F.when(F.col("texts") > 0, "string").when(F.col("not_whole") > 0, "double")
        .when(F.col("filled") > 0, "bigint").alias("inferred_type"),
    )


def typed_cells(lines: DataFrame) -> DataFrame:
    """Every data line of every file, its cells typed by their file's own column types.

    ``cells`` holds one entry per header field, in header order: the clean
    name, and the value under ``whole``, ``decimal`` or ``text`` by the type
    that the column has in that file; a missing cell is NULL in all three.
    """
    types = column_types(lines).groupBy(L.FILE).agg(
        F.sort_array(F.collect_list(F.struct("position", "clean_name", "inferred_type"))).alias("_types")
    )

    def typed(column):
        text = F.try_element_at("fields", column["position"])
        text = F.when(~text.isin(*MISSING_TEXTS), text)
        kind = column["inferred_type"]
        return F.struct(
            column["clean_name"].alias("name"),
            F.when(kind == "bigint", F.trim(text, F.lit(" \t")).try_cast("bigint")).alias("whole"),
            F.when(kind == "double", to_decimal(text)).alias("decimal"),
            F.when(kind == "string", text).alias("text"),
        )

    return L.parsed_data_lines(lines).join(types, L.FILE).select(
        L.FILE, L.LINE_NO, F.transform("_types", typed).alias("cells")
    )


def filled_share(lines: DataFrame, name: str) -> DataFrame:
    """How often a column is filled, per file whose header carries it.

    Header fields count when their clean name is ``name`` once runs of
    underscores are taken as one; spaces and tabs alone do not fill a cell.
    """
    found = header_names(lines, fail_on_collision=False).filter(
        F.regexp_replace("clean_name", "_+", "_") == name
    ).select(L.FILE, "position", "clean_name")
    cell = F.try_element_at("fields", F.col("position"))
    counts = L.parsed_data_lines(lines).join(found, L.FILE).groupBy(L.FILE, "position").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.trim(cell, F.lit(" \t")) != "").alias("filled"),
    )
    data_lines, filled = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("lines", "filled"))
    return found.join(counts, [L.FILE, "position"], "left").select(
        L.FILE, "position", "clean_name",
        data_lines.alias("data_lines"), filled.alias("filled_lines"),
        F.when(F.col("lines") > 0, F.col("filled") / F.col("lines")).alias("filled_share"),
    )


# --- (spark, data_dir) entry points ------------------------------------------------------

def csv_detect_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect_delimiters(lines_table(spark, data_dir))


def csv_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_names(lines_table(spark, data_dir))


def require_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_columns_report(lines_table(spark, data_dir))


def lineage_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_file_lineage(lines_table(spark, data_dir))


def lineage_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_number_lineage(lines_table(spark, data_dir))


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return malformed_lines(lines_table(spark, data_dir))


def landed_dialect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return dialect_report(lines_table(spark, data_dir))


def bronze_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed file into a fresh Bronze layer and load it back."""
    path = f"{run_dir(spark, 'bronze')}/bronze"
    ingest(lines_table(spark, data_dir), path)
    return spark.read.parquet(path)


def typed_bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-schema positional read of every landed file, written as a Bronze layer."""
    path = f"{run_dir(spark, 'typed-bronze')}/bronze"
    write_layer(typed_positional(lines_table(spark, data_dir)), path)
    return spark.read.parquet(path)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files read with their detected delimiters and each file's own column types."""
    return typed_cells(lines_table(spark, data_dir))


def csv_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_types(lines_table(spark, data_dir))


def bronze_visit_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return filled_share(lines_table(spark, data_dir), "visit_date")
