"""Quote-aware splitting, delimiter detection and name cleaning."""

from pyspark.sql import functions as F

from brute import clean
from strata.functions.text import clean_name

# Made-up CSV lines with odd quoting.
LINES = [
    "a,b,c", "a,,c", ",a", "a,", "", '"a,b",c', '"a ""quoted"" word",x', '"",x', '""""',
    '"unterminated,field', 'ab"cd,ef', '"a"b"c",d', '"x""', 'a;b,c', ' spaced , fields ',
    '"from reports, ""checked"", ok; later",1', "ключ,значение", '"""a""",b',
]


def test_clean_name(spark):
    names = [" Age ", "Visit  Date", "visit date", "TARGET", "\tNote\t", "age"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = df.select("n", clean_name(F.col("n")).alias("c"),
                    clean_name(clean_name(F.col("n"))).alias("cc")).collect()
    for r in got:
        assert r["c"] == clean(r["n"])
        assert r["cc"] == r["c"]
