"""Approximate queries stay within their stated error bounds."""

import bisect

import pytest

from table_folders import data_dir
from strata.plans import records
from strata.presets import CARDIAC
from strata.session import run_time
from strata.plans import silver


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_estimate_within_two_percent(spark, scale):
    d = data_dir(scale)
    est = records.approx_distinct_records(spark, d).collect()[0]["approx_distinct"]
    exact = records.duplicate_removal_count(spark, d).collect()[0]["distinct_records"]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quartiles_are_values_with_ranks_near_target(spark, scale):
    d = data_dir(scale)
    valid = silver.valid_records(records.raw(spark, d), run_time())
    got = {r["column_name"]: r for r in records.approx_measure_quantiles(spark, d).collect()}
    for f in CARDIAC.ranged:
        values = sorted(float(r[0]) for r in valid.select(f.name).collect())
        n = len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[f.name][col]
            assert v in values
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (f.name, q, v)
