"""Silent sites: the stream equals the batch statement, however it is cut or stopped."""

import datetime as dt
import os
import random
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from strata.session import run_dir
from strata.streaming.silence import run_silence_alerts, stream_silent_sites
from strata.streaming.silence_sql import MISSED_DEADLINES_SQL
from table_folders import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_equals_sql(spark, scale):
    d = data_dir(scale)
    assert_same_rows(stream_silent_sites(spark, d), MISSED_DEADLINES_SQL, d, ["cardio_raw", "source_files", "sites"])


def missed(landings, now):
    out = set()
    for site, times in landings.items():
        for i in range(2, len(times)):
            wait = dt.timedelta(seconds=3 * (times[i] - times[0]) // i // dt.timedelta(seconds=1))
            after = times[i + 1] if i + 1 < len(times) else None
            if (after or now) > times[i] + wait:
                out.add((site, times[i], times[i] + wait, after))
    return out


def test_batches_and_a_stop_change_nothing(spark):
    """Landings made up for the test; one landing time is cut into two files."""
    rng, start = random.Random(5), dt.datetime(2025, 1, 1)
    rows = []
    for site in "ABCDEF":
        at = start
        for _ in range(rng.randint(1, 14)):
            at += dt.timedelta(seconds=rng.choice([1000, 1500, 2001, 2001, 15_000]))
            rows += [(f"{site}{i}.csv", at) for i in range(2)]
    rows.append(("unknown.csv", start + dt.timedelta(days=1)))
    rows.sort(key=lambda r: (r[1], r[0]))
    landings = {s: sorted({t for f, t in rows if f[0] == s}) for s in "ABCDEF"}
    want = missed(landings, rows[-1][1])
    assert any(r[3] is None for r in want) and any(r[3] for r in want)

    sites = spark.createDataFrame([(f"{s}{i}.csv", s) for s in "ABCDEF" for i in range(2)] + [("unknown.csv", None)], "_source_file string, site_code string")
    folder, root, now = tempfile.mkdtemp(prefix="run-", dir="/tmp"), run_dir(spark, "t-silence"), time.time() - 10_000
    cuts = [0, 7, 20, 21, len(rows) - 1, len(rows)]
    raised = []
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(pa.table({"_source_file": [r[0] for r in rows[a:b]], "_ingestion_timestamp_utc": pa.array([r[1] for r in rows[a:b]], pa.timestamp("us", "UTC"))}), path)
        os.utime(path, (now + 10 * i, now + 10 * i))
        if i in (2, 4):
            job = run_silence_alerts(spark, folder, root, sites, max_files=1)
            raised.append([tuple(r) for r in job.raised().collect()])
    assert len(raised[1]) == len(want) and set(raised[1]) == want
    assert {r[:3] for r in raised[0]} <= {r[:3] for r in want}
