"""Silver and Gold rules on rows the tests build, and the layer laws."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from brute import RECORD
from strata.plans import  silver
from strata.presets import CARDIAC

RUN = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
BASE = ["55", "1", "1", "125", "210", "0", "1", "150", "0", "1.0", "1", "0", "2", "1"]
SCHEMA = ", ".join(f"{c} string" for c in RECORD) + \
    ", note string, _source_file string, _ingestion_timestamp_utc timestamp, _source_row_number long"
T0 = dt.datetime(2026, 1, 1)


def record(spark, changes_list, file="f.csv"):
    rows = []
    for i, changes in enumerate(changes_list, start=1):
        vals = dict(zip(RECORD, BASE))
        vals.update(changes)
        rows.append(tuple(vals[c] for c in RECORD) + (vals.get("note"), file, T0, i))
    return spark.createDataFrame(rows, SCHEMA)


def reasons(spark, changes_list):
    checked = silver.checked_first_copies(record(spark, changes_list))
    return [r["_rejection_reason"] for r in checked.orderBy("_source_row_number").collect()]


@pytest.mark.parametrize("column", RECORD)
def test_null_field_gives_only_its_missing_code(spark, column):
    assert reasons(spark, [{column: None}]) == [f"missing_{column};"]


def test_reason_order_and_junk(spark):
    assert reasons(spark, [{"age": "17", "sex": "2", "chol": None}]) == [
        "missing_chol;invalid_sex;out_of_range_age;"]
    assert reasons(spark, [{"age": "abc"}]) == ["missing_age;"]
    assert reasons(spark, [{"age": "55.5"}]) == ["missing_age;"]
    assert reasons(spark, [{"oldpeak": "NaN"}]) == ["missing_oldpeak;"]
    assert reasons(spark, [{"oldpeak": "inf"}]) == ["out_of_range_oldpeak;"]


def test_range_edges_and_code_limits(spark):
    for f in CARDIAC.ranged:
        lo, hi = f.value_range
        fmt = (lambda v: str(v)) if f.kind == "decimal" else (lambda v: str(int(v)))
        step = 0.1 if f.kind == "decimal" else 1
        got = reasons(spark, [{f.name: fmt(lo)}, {f.name: fmt(hi)}, {f.name: fmt(lo - step)},
                              {f.name: fmt(hi + step)}])
        assert got[:2] == ["", ""], f.name
        assert got[2:] == [f"out_of_range_{f.name};"] * 2, f.name
    for f in CARDIAC.coded:
        got = reasons(spark, [{f.name: "-1"}, {f.name: str(max(f.allowed) + 1)}])
        assert got == [f"invalid_{f.name};"] * 2


def test_spellings_of_one_value_are_duplicates_and_first_copy_wins(spark):
    df = record(spark, [{"note": "first"}, {"age": " 55 ", "note": "second"},
                        {"age": "55.0", "note": "third"}])
    firsts = silver.first_copies(silver.typed_records(df)).collect()
    assert len(firsts) == 1 and firsts[0]["note"] == "first"
