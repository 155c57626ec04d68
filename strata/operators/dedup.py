"""Deduplication of records.

Rows are first dealt over the shuffle partitions by key and row, so that the
copies of a frequent record are spread.  Each of these tasks keeps one row (or
one count) per key, and only those are brought together by key: a key that
holds a third of all rows costs one row per task, not a third of the data in
one task.  Without the first step the tasks that read the files would do this
for all rows of a file split, which are many where the files compress well, and
would need memory, or spill, in proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Tasks among which the copies of one record are dealt before they are brought together.
SHARES = 64


def _dealt(df: DataFrame, keys) -> DataFrame:
    """All rows, shuffled by key and by a small hash of the row, so that one task holds a bounded part.

    Whole numbers and times, such as row numbers, tell rows apart and are cheap to read.
    """
    cheap = [F.col(f"`{name}`") for name, kind in df.dtypes if kind in ("int", "bigint", "timestamp")]
    share = F.pmod(F.xxhash64(F.lit(0), *cheap), F.lit(SHARES)).cast("int")
    return df.withColumn("_share", share).repartition(*keys, "_share").drop("_share")


def keep_first(df: DataFrame, keys, order_columns) -> DataFrame:
    """The earliest row of each key group (NULL keys equal), with all its columns."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order_columns])
    return _dealt(df, keys).withColumn("_keep_rank", F.row_number().over(w)).filter("_keep_rank = 1").drop(
        "_keep_rank"
    )


def keep_any(df: DataFrame, keys) -> DataFrame:
    """One arbitrary row per key group; only the key columns are deterministic."""
    return _dealt(df, keys).dropDuplicates(list(keys))


def group_sizes(df: DataFrame, keys) -> DataFrame:
    """Histogram ``(copies, records)`` of key-group sizes."""
    return (
        _dealt(df, keys).groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("copies")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def distinct_key_count(df: DataFrame, keys) -> DataFrame:
    """One row ``(rows, distinct_keys, violations)``; NULL counts as a key value."""
    per_key = _dealt(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
    ).withColumn("violations", F.col("rows") - F.col("distinct_keys"))
