"""Landed CSV files held as a table of lines ``(file_name, line_number, line)``.

Everything here is column expressions plus per-file aggregates, so files of any
size parse in parallel: a file's dialect (delimiter, byte-order mark, header)
comes from its line 1, is gathered into a table of one row per file, and is
joined back to the data lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.csvtext import DELIMITERS, detect_delimiter, split_fields, split_raw
from ..functions.text import BOM, base_name, clean_name, drop_bom, drop_final_cr
from ..operators.ids import DEFAULT_BUCKET, dense_positions

FILE = "file_name"
LINE_NO = "line_number"
LINE = "line"
TEXT = "_text"


def with_text(lines: DataFrame) -> DataFrame:
    """Add ``_text``: the line without a final CR, and without a BOM on line 1."""
    text = drop_final_cr(F.col(LINE))
    return lines.withColumn(TEXT, F.when(F.col(LINE_NO) == 1, drop_bom(text)).otherwise(text))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after line 1 that are not empty once a final CR is dropped."""
    return with_text(lines).filter((F.col(LINE_NO) > 1) & (F.col(TEXT) != ""))


def _choices(delimiter: str | None):
    return (delimiter,) if delimiter else DELIMITERS


def dialects(lines: DataFrame, delimiter: str | None = None) -> DataFrame:
    """One row per file: delimiter, BOM and CRLF flags, raw and clean header names.

    A given ``delimiter`` replaces detection.
    """
    header = with_text(lines).filter(F.col(LINE_NO) == 1)
    found = F.lit(delimiter) if delimiter else detect_delimiter(F.col(TEXT))
    names = split_fields(F.col(TEXT), found, _choices(delimiter))
    return header.select(
        FILE,
        found.alias("delimiter"),
        F.startswith(F.col(LINE), F.lit(BOM)).alias("has_bom"),
        F.endswith(F.col(LINE), F.lit("\r")).alias("crlf"),
        names.alias("raw_names"),
        F.transform(names, clean_name).alias("clean_names"),
    ).withColumn("header_fields", F.size("raw_names").cast("int"))


def parsed_data_lines(lines: DataFrame, dialect: DataFrame | None = None,
                      delimiter: str | None = None) -> DataFrame:
    """Data lines with their file's dialect, unquoted ``fields`` and ``field_count``."""
    dialect = dialects(lines, delimiter) if dialect is None else dialect
    joined = data_lines(lines).join(
        dialect.select(FILE, "delimiter", "clean_names", "header_fields"),
        FILE,
    )
    raw_fields = split_raw(F.col(TEXT), F.col("delimiter"), _choices(delimiter))
    return joined.withColumn("field_count", F.size(raw_fields).cast("int")).withColumn(
        "fields", split_fields(F.col(TEXT), F.col("delimiter"), _choices(delimiter))
    )


def file_stats(parsed: DataFrame) -> DataFrame:
    """Per file with data lines: their count and the widest line's field count."""
    return parsed.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.max("field_count").alias("max_fields"),
    )


def missing_required(clean_names, required) -> F.Column:
    """Array of required names absent from ``clean_names``, in required order."""
    return F.array_compact(F.array(*[
        F.when(~F.array_contains(clean_names, F.lit(r)), F.lit(r)) for r in required
    ]))


def source_row_numbers(data: DataFrame, out: str = "_source_row_number",
                       bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Number each file's data lines 1..N in line order, independent of splits."""
    return dense_positions(
        data, out, prefix_columns=[],
        bucket_expr=F.floor(F.col(LINE_NO) / F.lit(bucket_size)),
        inner_order=[LINE_NO], group_columns=[FILE],
    )


def source_file(path_col: str = FILE) -> F.Column:
    return base_name(F.col(path_col)).alias("_source_file")
