"""Manifest entries as they were known, and records as they were in force."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute import RECORD, bronze_of, decimal, whole
from compare import assert_same_rows
from strata.operators.asof import as_of_join
from strata.plans import history, history_sql
from table_folders import data_dir

LAST = dt.datetime(9999, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_landings_match_sql(spark, scale):
    d = data_dir(scale)
    assert_same_rows(history.landing_manifest_as_of(spark, d), history_sql.LANDINGS_AS_KNOWN_SQL, d, ["cardio_raw", "source_files"])


def test_later_knowledge_and_repeated_entries_change_nothing(spark, sf_small):
    raw, manifest = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("cardio_raw", "source_files"))
    before = {tuple(r) for r in history.landings_as_known(raw, manifest).collect()}
    late = manifest.withColumn("received_at", F.lit(dt.datetime(2100, 1, 1))).withColumn("sender", F.lit("late"))
    assert {tuple(r) for r in history.landings_as_known(raw, manifest.union(manifest).union(late)).collect()} == before


@pytest.mark.parametrize("period", ["year", "day"])
def test_as_of_join_equals_a_search(spark, period):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(hours=7 * n)
    left = [(k, day(n) if n else None, n) for n in range(0, 90) for k in ("a", "b", None)] + [("a", day(5), 5)]
    right = [(k, day(n), n) for n in range(3, 80, 9) for k in ("a", "c", None)]
    got = as_of_join(spark.createDataFrame(left, "k string, t timestamp, n int"), spark.createDataFrame(right, "k string, seen timestamp, value int"), "k", "t", "seen", period)
    want = [(k, t, n, *max(((s, v) for j, s, v in right if t and j == k and s <= t), default=(None, None))) if k else (k, t, n, None, None) for k, t, n in left]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def typed(row):
    return tuple((decimal if name == "oldpeak" else whole)(row[name]) for name in RECORD)


def expected(lines):
    """Intervals by going through each file's deliveries one after the other."""
    deliveries = {}
    for name, time, number, line in lines:
        deliveries.setdefault((name, time), []).append((name, number, line))
    held = {}
    for (name, time), own in sorted(deliveries.items(), key=lambda x: (x[0][0], x[0][1] is not None, x[0][1] or LAST)):
        rows, refused = bronze_of(own)
        if not refused:
            held.setdefault(name, []).append((time, Counter(typed(r) for r in rows)))
    out = []
    for name, versions in held.items():
        open_ = {}
        for time, counts in versions:
            for record, (n, begin) in list(open_.items()):
                if counts.get(record) != n:
                    out.append((name, *record, n, begin, time))
                    del open_[record]
            for record, n in counts.items():
                open_.setdefault(record, (n, time))
        out += [(name, *record, n, begin, None) for record, (n, begin) in open_.items()]
    return sorted(out, key=str)


def made_up_lines():
    """Deliveries made up for the test: a record that leaves and returns, repeats, and refused files."""
    header = ",".join(RECORD)
    row = lambda age: f"{age},1,0,120,200,0,1,150,0,1.5,1,0,2,1"
    at = [None, *(dt.datetime(2025, month, 1) for month in range(1, 7))]
    files = {
        "landing/a.csv": [[50, 51, 51, "x"], [50, 51], [51, 51], [51, 50, 51], [51, 50, 51], [], [50]],
        "landing/b.csv": [[], [60], [60, 61]],
    }
    return [
        (name, at[i], number + 1, line)
        for name, versions in files.items() for i, ages in enumerate(versions)
        for number, line in enumerate([header, *map(row, ages)])
    ]


SCHEMA = "file_name string, received_at timestamp, line_number long, line string"


def test_history_of_made_up_deliveries(spark):
    lines = made_up_lines()
    table = spark.createDataFrame(lines, SCHEMA)
    want = expected(lines)
    assert sorted(map(tuple, history.record_history(table).collect()), key=str) == want

    grown = history.record_history(table.where("received_at IS NULL"))
    for month in range(1, 7):  # one load after the other
        grown = history.add_deliveries(grown, table.where(F.col("received_at") == dt.datetime(2025, month, 1)))
    assert sorted(map(tuple, grown.collect()), key=str) == want

    at_april = history.records_in_force(grown, dt.datetime(2025, 4, 15))
    assert {(r.file_name, r.age, r.copies) for r in at_april.collect()} == {("landing/a.csv", 51, 2), ("landing/a.csv", 50, 1), ("landing/b.csv", 61, 1), ("landing/b.csv", 60, 1)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_of_the_tables(spark, scale):
    d = data_dir(scale)
    lines = history.all_deliveries(spark, d).select("file_name", "received_at", "line_number", "line")
    got = sorted(map(tuple, history.file_record_history(spark, d).collect()), key=str)
    assert got == expected(map(tuple, lines.collect())) and any(r[-1] for r in got)
