"""CSV files on storage: BOM and quoting survive a round trip; delimiters are detected."""

import glob
import os
from datetime import datetime

import pytest

from brute import RECORD
from strata.plans import bronze


def test_folder_ingest_takes_a_named_delimiter_and_reports_refusals(spark, tmp_path):
    # Made-up files: one split by '|', which detection does not try, and one without data.
    (tmp_path / "in").mkdir()
    cells = [" 1 "] * len(RECORD)
    (tmp_path / "in" / "a.csv").write_text("|".join(RECORD) + "\n" + "|".join(cells) + "\n")
    (tmp_path / "in" / "b.csv").write_text("\n")
    out = str(tmp_path / "bronze")
    rows, refused = bronze.ingest_folder(spark, str(tmp_path / "in"), out, delimiter="|")
    assert rows == 1 and [r["refused"] for r in refused.collect()] == ["no_data"]
    row = spark.read.parquet(out).first()
    assert [row[c] for c in RECORD] == cells and row["_source_file"] == "a.csv"
    with pytest.raises(bronze.NoRowsError):
        bronze.ingest_folder(spark, str(tmp_path / "in"), out)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        bronze.ingest_folder(spark, str(tmp_path / "missing"), out)
