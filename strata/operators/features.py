"""Derived features of the analysis layer: bands, flags and a factor count."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..contract import RecordContract
from ..functions.bins import bin_column, count_holding, flag


def band_columns(contract: RecordContract):
    return [bin_column(b) for b in contract.bins]


def flag_columns(contract: RecordContract):
    cols = [flag(cond).alias(name) for name, cond in contract.flags]
    if contract.score_name:
        cols.append(count_holding(contract.score_terms).alias(contract.score_name))
    return cols


def feature_names(contract: RecordContract) -> list[str]:
    names = [b.output for b in contract.bins] + [n for n, _ in contract.flags]
    if contract.score_name:
        names.append(contract.score_name)
    return names


def add_features(df: DataFrame, contract: RecordContract) -> DataFrame:
    """Append bands, flags and the factor count in one projection."""
    return df.select("*", *band_columns(contract), *flag_columns(contract))
