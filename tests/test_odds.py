"""Odds ratios against closed forms and a plain dense fit, on rows made up for the test."""

import math
import os
import random

import numpy as np
import pytest

from strata.operators.odds import NoSingleMaximum, odds_ratios
from strata.plans.classifier import diagnosis_odds_ratios

SCHEMA = "ill long, dose double, age long, kind long"


def made_up_rows(n=900):
    rng, rows = random.Random(3), []
    for _ in range(n):
        dose, age, kind = rng.gauss(2, 1), rng.randint(30, 80), rng.choice([1, 2, 2, 5])
        odds = 0.8 * dose - 0.05 * age + (kind == 5) + 0.5
        rows.append((int(rng.random() < 1 / (1 + math.exp(-odds))), dose, age, kind))
    return rows


def test_one_code_equals_the_fourfold_table(spark):
    a, b, c, d = 40, 25, 13, 61
    rows = [(1, 3)] * a + [(0, 3)] * b + [(1, 0)] * c + [(0, 0)] * d + [(None, 3), (1, None)]
    got = odds_ratios(spark.createDataFrame(rows, "ill long, kind long"), "ill", [], ["kind"]).collect()
    error = math.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    log = math.log(a * d / (b * c))
    assert [(r.column_name, r.value) for r in got] == [("kind", 3)]
    assert list(got[0])[2:] == pytest.approx([math.exp(log), math.exp(log - 1.96 * error), math.exp(log + 1.96 * error)], rel=1e-6)


def test_equals_a_plain_fit_however_rows_are_split(spark):
    rows = made_up_rows()
    x = np.array([[1, r[1], r[2], r[3] == 2, r[3] == 5] for r in rows], float)
    y, w = np.array([r[0] for r in rows]), np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        cov = np.linalg.inv(x.T @ np.diag(p * (1 - p)) @ x)
        w = w + cov @ x.T @ (y - p)
    se = np.sqrt(np.diag(cov))
    want = np.exp(np.array([w, w - 1.96 * se, w + 1.96 * se])).T[1:]
    for parts in (1, 7):
        got = odds_ratios(spark.createDataFrame(rows, SCHEMA).repartition(parts), "ill", ["dose", "age"], ["kind"]).collect()
        assert [(r.column_name, r.value) for r in got] == [("dose", None), ("age", None), ("kind", 2), ("kind", 5)]
        assert np.allclose([list(r)[2:] for r in got], want, rtol=1e-6)


@pytest.mark.parametrize("case", ["separated", "one outcome", "constant", "copy", "empty"])
def test_fails_without_a_single_maximum(spark, case):
    rows = made_up_rows(200)
    change = {
        "separated": lambda r: (int(r[1] > 2), *r[1:]), "one outcome": lambda r: (1, *r[1:]),
        "constant": lambda r: (r[0], 4.0, *r[2:]), "copy": lambda r: (r[0], 2.0 * r[2], *r[2:]),
    }
    changed = [change[case](r) for r in rows] if case in change else []
    with pytest.raises(NoSingleMaximum):
        odds_ratios(spark.createDataFrame(changed, SCHEMA), "ill", ["dose", "age"], ["kind"])


def test_every_clinical_feature_has_its_terms(spark):
    rows = diagnosis_odds_ratios(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    numbers = {r.column_name for r in rows if r.value is None}
    assert numbers == {"age", "trestbps", "chol", "thalach", "oldpeak", "ca"}
    assert {r.column_name for r in rows} - numbers == {"sex", "cp", "fbs", "restecg", "exang", "slope", "thal"}
    assert all(0 < r.ci_low < r.odds_ratio < r.ci_high for r in rows)
