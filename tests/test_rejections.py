"""Hot slices and quality periods against plain versions, on counts made up for the test."""

import datetime as dt
import math
import random
from fractions import Fraction
from itertools import combinations

import pytest

from strata.plans.rejections import ATTRIBUTES, hot_slices, quality_periods

COUNTS = "site_code string, sender string, month date, column_name string, cells long, rejected_cells long"
TREND = "site_code string, month date, records long, rejected long"


def plain_hot_slices(rows):
    total, bad = sum(r[4] for r in rows), sum(r[5] for r in rows)
    hot = {}
    for size in range(1, 5):
        for kept in combinations(range(4), size):
            sums = {}
            for r in rows:
                cells = sums.setdefault(tuple((i, r[i]) for i in kept), [0, 0])
                cells[0] += r[4]
                cells[1] += r[5]
            for key, (n, b) in sums.items():
                if bad and 100 * b >= bad and Fraction(b, n) >= Fraction(3, 2) * Fraction(bad, total):
                    hot[key] = (n, b)
    return {key: v for key, v in hot.items() if not any(set(other) < set(key) for other in hot)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_hot_slices_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    values = [["A", "B", "C", None], ["mail", "api", None], [dt.date(2025, m, 1) for m in (1, 2, 3)], ["age", "sex", "chol"]]
    rows = []
    for _ in range(70):
        key = [rng.choice(v) for v in values]
        n = rng.randint(1, 400)
        often = key[0] is None or (key[1] == "api" and key[3] == "age") or (key[0] == "B" and key[2].month == 2)
        rows.append((*key, n, int(n * rng.uniform(0, 0.6 if often else 0.1))))
    got = {}
    for r in hot_slices(spark.createDataFrame(rows, COUNTS)).collect():
        named = r.attributes.split(",")
        got[tuple((i, r[a]) for i, a in enumerate(ATTRIBUTES) if a in named)] = (r.cells, r.rejected_cells)
    assert got == plain_hot_slices(rows) and got


def test_thresholds_are_exact_for_very_large_counts(spark):
    """A share of 1.5 times the whole is hot, one cell less is not."""
    n = 10**14
    for spare, expected in ((0, {"A"}), (1, set())):
        rows = [("A", None, None, "age", n, 3 * n // 10 - spare), ("B", None, None, "age", n, n // 10 + spare)]
        assert {r.site_code for r in hot_slices(spark.createDataFrame(rows, COUNTS)).collect() if r.attributes == "site_code"} == expected


def test_nothing_is_hot_without_rejections(spark):
    assert hot_slices(spark.createDataFrame([("A", "api", None, "age", 5, 0)], COUNTS)).count() == 0
    assert hot_slices(spark.createDataFrame([], COUNTS)).count() == 0


def cost(n, r):
    return -2 * sum(x * math.log(x / n) for x in (r, n - r) if x)


def cheapest(months):
    """Over every way to cut."""
    best = math.inf
    for size in range(len(months)):
        for cuts in combinations(range(1, len(months)), size):
            ends = [0, *cuts, len(months)]
            parts = [months[a:b] for a, b in zip(ends, ends[1:])]
            best = min(best, 5 * size + sum(cost(sum(m[2] for m in p), sum(m[3] for m in p)) for p in parts))
    return best


def test_periods_are_the_cheapest_way_to_cut(spark):
    rng, rows = random.Random(6), []
    for site in ["A", "B", "C", "D", None]:
        share = 0.1
        for month in sorted(rng.sample(range(24), 10)):
            share = rng.choice([share, share, 0.05, 0.3, 0.0, 1.0])
            n = rng.randint(1, 300)
            rows.append((site, dt.date(2025 + month // 12, month % 12 + 1, 1), n, sum(rng.random() < share for _ in range(n))))
    rows.append(("single", dt.date(2025, 5, 1), 7, 0))
    got = quality_periods(spark.createDataFrame(rows, TREND).repartition(4)).collect()
    for site in {r[0] for r in rows}:
        months = [r for r in rows if r[0] == site]
        periods = sorted((p for p in got if p.site_code == site), key=lambda p: p.first_month)
        inside = [[m for m in months if p.first_month <= m[1] <= p.last_month] for p in periods]
        assert [m for part in inside for m in part] == months
        assert [(p.records, p.rejected_records) for p in periods] == [(sum(m[2] for m in part), sum(m[3] for m in part)) for part in inside]
        total = sum(cost(p.records, p.rejected_records) for p in periods) + 5 * (len(periods) - 1)
        assert total == pytest.approx(cheapest(months), abs=1e-6)
    assert len(got) > 8
    assert quality_periods(spark.createDataFrame([], TREND)).count() == 0
