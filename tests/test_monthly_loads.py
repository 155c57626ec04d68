"""Monthly loads: ids stay valid, stopped loads resume, and Gold holds what a full run holds."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.plans import silver
from strata.plans.incremental import MonthlyLoads
from strata.presets import CARDIAC
from strata.session import run_dir, run_time

ORDER = ["_ingestion_timestamp_utc", "_source_file", "_source_row_number"]


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_loads_resume_and_leave_earlier_rows_alone(spark, sf_small, monkeypatch):
    raw = spark.read.parquet(os.path.join(sf_small, "cardio_raw.parquet"))
    month = F.trunc(ORDER[0], "month")
    months = [r[0] for r in raw.select(month).distinct().orderBy(month).limit(4).collect()]
    raw = raw.where(month.isin(months))
    loads = MonthlyLoads(spark, run_dir(spark, "t-monthly"))
    typed = loads.typed_by_month(raw)
    loads.load(typed, months[0])
    before = _rows(loads.gold())
    with monkeypatch.context() as stopped:
        stopped.setattr(loads, "load_gold", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.load(typed, months[1])
    loads.load_all(raw)
    gold = _rows(loads.gold())
    assert gold[:len(before)] == before
    loads.load_all(raw)
    assert _rows(loads.gold()) == gold

    typed = silver.add_rejection_reason(silver.typed_records(raw), CARDIAC)
    first = typed.withColumn("n", F.row_number().over(Window.partitionBy(*CARDIAC.names).orderBy(*ORDER)))
    valid = first.where("n = 1").where("_rejection_reason = ''")
    want = valid.select(F.row_number().over(Window.orderBy(*ORDER)).alias("id"),
                        F.trunc(ORDER[0], "month").alias("m"), *CARDIAC.names)
    assert _rows(loads.gold().select("patient_record_id", "load_month", *CARDIAC.names)) == _rows(want)
    full = silver.valid_records(raw, run_time()).select(*CARDIAC.names)
    assert _rows(loads.gold().select(*CARDIAC.names)) == _rows(full)
    rejected = first.where("n = 1").where("_rejection_reason != ''").count()
    assert loads.layer("quarantine").count() == rejected


def test_new_records_are_settled_before_the_loads(spark, sf_small):
    """A record that lands again in later months is no row of theirs, and one loaded earlier is none at all."""
    row = spark.read.parquet(os.path.join(sf_small, "cardio_raw.parquet")).where("age = '55'").limit(1).drop(ORDER[0])
    landed = lambda *days: row.select("*", F.explode(F.array(*[F.lit(d).cast("timestamp") for d in days])).alias(ORDER[0]))
    loads = MonthlyLoads(spark, run_dir(spark, "t-monthly-new"))
    typed = loads.typed_by_month(landed("2026-03-05", "2026-01-09", "2026-02-01"))
    assert [str(r["load_month"]) for r in typed.collect()] == ["2026-01-01"]
    loads.load_all(landed("2026-01-09"))
    loads.load_all(landed("2026-02-01", "2026-03-05"))
    assert [str(m) for m in sorted(loads.finished())] == ["2026-01-01", "2026-02-01", "2026-03-01"]
    assert loads.layer("silver").count() + loads.layer("quarantine").count() == 1
