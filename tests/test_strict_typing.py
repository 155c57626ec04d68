"""Fractional numbers in whole-number fields: the report, and the run that stops on it."""

from decimal import Decimal

import duckdb
import pytest

from brute import NUMBER, RECORD
from strata.functions.coerce import is_fractional
from strata.operators.typing import FractionalValuesError
from strata.plans import monitoring, records, silver
from strata.session import run_dir, run_time
from table_folders import data_dir

WHOLE = [name for name in RECORD if name != "oldpeak"]


def _fractional(text):
    if text is None or not NUMBER.fullmatch(text):
        return False
    number = Decimal(text.strip(" \t"))
    return number != number.to_integral_value()


def test_wholeness_is_judged_on_the_digits(spark):
    texts = ["55.5", " 5e-1 ", "55.00000000000000001", "1e-400", "1e-99999999999", "-.5", "55.0", "1e2", "abc", "inf",
             None, "0e-5", "0.0", "1.50e1", "1.55e1", "1e99999999999", "", "-120e-1", "."]
    df = spark.createDataFrame([(t,) for t in texts], "t string").repartition(1)
    got = {r[0]: r[1] for r in df.select("t", is_fractional(df["t"])).collect()}
    assert {t for t, fractional in got.items() if fractional} == {
        "55.5", " 5e-1 ", "55.00000000000000001", "1e-400", "1e-99999999999", "-.5", "1.55e1"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_plain_python(spark, scale):
    d = data_dir(scale)
    want = {}
    columns = ", ".join(["_source_file", "_source_row_number", *WHOLE])
    for file, number, *cells in duckdb.sql(f"SELECT {columns} FROM '{d}/cardio_raw.parquet'").fetchall():
        for name, text in zip(WHOLE, cells):
            if _fractional(text):
                count, first = want.get((file, name), (0, number))
                want[file, name] = count + 1, min(first, number)
    got = {(r[0], r[1]): (r[2], r[3]) for r in monitoring.strict_typing_report(spark, d).collect()}
    assert got == want


def test_strict_run_stops_before_it_writes(spark, sf_small):
    bronze = records.raw(spark, sf_small).limit(5).withColumn("age", records.F.lit("55.5"))
    root = run_dir(spark, "t-strict")
    with pytest.raises(FractionalValuesError, match="age") as stopped:
        silver.run_silver(bronze, f"{root}/silver", f"{root}/quarantine", run_time(), strict=True)
    assert stopped.value.report.agg({"cells": "sum"}).first()[0] == 5
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{root}/silver")
