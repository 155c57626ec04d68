"""The typing rule on odd texts, against a plain-Python statement of it."""

import math

from pyspark.sql import functions as F

from brute import decimal, whole
from strata.functions.coerce import to_decimal, to_whole

# Odd field texts as they arrive in landed files.
TEXTS = [
    None, "", " ", "55", " 55 ", "\t55", "55\t", "+55", "-55", "055", "55.0", "55.", "55.00",
    "55.5", "55.50", ".0", ".5", "0.0", "-0", "1e2", "1E2", "1.5e1", "5.5e1", "1e-3", "1e30",
    "abc", "NA", "n/a", "NULL", "?", "-", "1d", "1,5", "0,3", "５５", "55\n", "\n55",
    "inf", "-inf", "INF", "Infinity", "-Infinity", "nan", "NaN", "9223372036854775807",
    "9223372036854775808", "99999999999999999999", "1.2.3", "+", ".", "e5", "1e", "3.7",
    "55.00000000000000001", "1e-400", "9007199254740993e0", "-12.50e1", "0e99999999999", "1e99999999999",
    "-9223372036854775808.0", "00012.30e2",
]


def test_whole_and_decimal_match_the_rule(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    rows = df.select("t", to_whole(F.col("t")).alias("w"), to_decimal(F.col("t")).alias("d")).collect()
    for r in rows:
        assert r["w"] == whole(r["t"]), r["t"]
        expected = decimal(r["t"])
        if expected is None:
            assert r["d"] is None, r["t"]
        elif math.isinf(expected):
            assert r["d"] == expected, r["t"]
        else:
            assert math.isclose(r["d"], expected, rel_tol=1e-15), r["t"]


def test_typing_is_idempotent(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    once = df.select(to_whole(F.col("t")).alias("w"), to_decimal(F.col("t")).alias("d"))
    twice = once.select(
        to_whole(F.col("w").cast("string")).alias("w"),
        to_decimal(F.col("d").cast("string")).alias("d"),
    )
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_whole_numbers_are_cells_that_spark_would_read_too_leniently(spark):
    """Spark's cast trims line ends and other white space; only spaces and tabs may surround a number."""
    cells = {"7": 7, "-7": -7, "007": 7, "+7": 7, "-0": 0, " 7\t": 7, "7.0": 7, "7e1": 70, "7\n": None, "\r7": None,
             "\x0b7": None, "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "7.5": None, "": None}
    rows = spark.createDataFrame(list(cells.items()), "text string, want bigint")
    assert [(r["text"], r["got"]) for r in rows.select("text", to_whole(F.col("text")).alias("got")).collect()] == list(cells.items())
