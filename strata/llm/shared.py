"""Tables and folders that all executors can see."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import run_dir as shared_folder
from strata.session import stored

__all__ = ["join_groups", "shared_folder", "stored"]

#: Tasks among which the rows of one key are dealt.
SALTS = 16


def join_groups(rows: DataFrame, groups: DataFrame, key: str, deal_by: str) -> DataFrame:
    """Left-join rows to at most one row of `groups` by `key`, where one key may hold most rows.

    The rows of a key are dealt by the hash of `deal_by`; `groups`, which should hold only keys
    that add something, is repeated for each deal. Spark takes its size before that, so it must not
    choose to broadcast it: the driver would hold all repeats.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(deal_by), F.lit(SALTS)).cast("int"))
    repeated = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return dealt.join(repeated.hint("merge"), [key, "_salt"], "left").drop("_salt")


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that no column of `df` has, in any letter case."""
    taken = {name.lower() for name in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name
