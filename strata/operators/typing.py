"""Column-name normalisation, required-column checks and numeric typing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contract import RecordContract
from ..functions.coerce import coerce, is_fractional
from ..functions.text import clean_name_py


class FractionalValuesError(ValueError):
    """Whole-number fields hold fractional numbers; ``report`` counts them per file and field."""

    def __init__(self, report: DataFrame):
        self.report = report
        shown = report.orderBy("_source_file", "column_name").limit(5).collect()
        found = "; ".join(f"{r['_source_file']} {r['column_name']}: {r['cells']}" for r in shown)
        super().__init__(f"fractional numbers in whole-number fields, first: {found}")


class MissingColumnsError(ValueError):
    """A table lacks required record columns; ``missing`` lists them in contract order."""

    def __init__(self, missing: list[str], where: str = "input"):
        self.missing = missing
        super().__init__(f"{where} lacks required columns: {', '.join(missing)}")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip, lower-case and underscore every column name; fail on a collision."""
    cleaned = [clean_name_py(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, cleaned):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both clean to {new!r}")
        seen[new] = raw
    return df.toDF(*cleaned)


def missing_columns(columns, required) -> list[str]:
    """Required names absent from ``columns``, in required order."""
    have = set(columns)
    return [c for c in required if c not in have]


def require_columns(df: DataFrame, required, where: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise listing every absent required column."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(missing, where)
    return df


def coerce_record(df: DataFrame, contract: RecordContract) -> DataFrame:
    """Type every record field in place; other columns pass through unchanged.

    Already typed numeric columns are typed through their text form, so the
    operator is idempotent.
    """
    require_columns(df, contract.names)
    typed = {
        f.name: coerce(F.col(f.name).cast("string"), f.kind).alias(f.name)
        for f in contract.fields
    }
    return df.select(*[typed.get(c, F.col(c)) for c in df.columns])


def fractional_cells(bronze: DataFrame, contract: RecordContract) -> DataFrame:
    """Per source file and whole-number field: cells that hold a fractional number.

    These cells type to NULL.  Only files and fields that have some are listed,
    with the smallest row number among them.
    """
    cells = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("_text"))
        for f in contract.fields if f.kind == "whole"
    ])
    return (
        normalize_column_names(bronze)
        .select("_source_file", "_source_row_number", F.inline(cells))
        .filter(is_fractional(F.col("_text")))
        .groupBy("_source_file", "column_name")
        .agg(F.count(F.lit(1)).alias("cells"), F.min("_source_row_number").alias("first_row_number"))
    )
