"""Damaged copies of valid records, on records made up for the test."""

import datetime as dt

from strata.operators.quality import add_rejection_reason
from strata.plans.monitoring import damaged_copies
from strata.presets import CARDIAC

VALID = dict(age=50, sex=1, cp=2, trestbps=120, chol=230, fbs=0, restecg=1, thalach=150, exang=0, oldpeak=1.5,
             slope=1, ca=0, thal=2, target=1)


def test_a_copy_is_found_whichever_field_failed(spark):
    records = [VALID, {**VALID, "age": 51}]
    records += [{**VALID, n: bad} for n in CARDIAC.names for bad in (None, 999)]
    # Two failed fields, and one failed field besides another that differs.
    records += [{**VALID, "sex": 7, "cp": 9}, {**VALID, "chol": 999, "thal": 3}]
    at = dt.datetime(2026, 1, 1)
    rows = [(*[float(v) if n == "oldpeak" and v is not None else v for n, v in r.items()], "a.csv", at, i) for i, r in enumerate(records)]
    types = ", ".join(f"{n} {'double' if n == 'oldpeak' else 'bigint'}" for n in CARDIAC.names)
    table = spark.createDataFrame(rows, f"{types}, _source_file string, _ingestion_timestamp_utc timestamp, _source_row_number bigint")
    got = {(r.column_name, r.rejected_value): (r.matches, r.valid_value) for r in damaged_copies(add_rejection_reason(table, CARDIAC)).collect()}
    assert got == {
        (n, bad): (2, None) if n == "age" else (1, float(VALID[n])) for n in CARDIAC.names for bad in (None, 999.0)
    }
