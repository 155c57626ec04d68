"""Dense positions without funnelling rows through one task.

A global ``row_number()`` moves every row into one partition.  Instead rows are
cut into buckets of a bounded number of consecutive order values, each bucket
is counted, the small table of bucket counts gets running offsets, and a row's
position is its bucket offset plus its ``row_number()`` inside the bucket.
Bucket windows hold at most ``bucket_size`` order values, so a single huge file
still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

DEFAULT_BUCKET = 1 << 20


def running_offsets(counts: DataFrame, order_columns, count_col: str, partitions: int | None = None
                    ) -> DataFrame:
    """Add ``_offset``, the sum of ``count_col`` over all earlier rows in order.

    The table is range-partitioned on the order, each range gets its running
    sums in its own task, and the per-range totals (one row per range) get the
    range offsets.  No window runs over the whole table in one task.
    """
    spark = counts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored with its range numbers: drawn a second time, the ranges could differ.
    ranged = stored(
        counts.repartitionByRange(n, *order_columns).withColumn("_range", F.spark_partition_id()),
        "running-offsets",
    )
    before = Window.partitionBy("_range").orderBy(*order_columns).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = ranged.withColumn("_within", F.coalesce(F.sum(count_col).over(before), F.lit(0)))
    totals = ranged.groupBy("_range").agg(F.sum(count_col).alias("_range_rows"))
    # One row per range: bounded by the partition count, safe to broadcast.
    range_offsets = totals.withColumn(
        "_range_offset",
        F.coalesce(
            F.sum("_range_rows").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_range", "_range_offset")
    return (
        within.join(F.broadcast(range_offsets), "_range")
        .withColumn("_offset", (F.col("_range_offset") + F.col("_within")).cast("bigint"))
        .drop("_range", "_within", "_range_offset")
    )


def dense_positions(df: DataFrame, out: str, prefix_columns, bucket_expr, inner_order,
                    group_columns=()) -> DataFrame:
    """Add ``out``, numbering rows 1..N in the order ``(prefix, bucket, inner)``.

    ``bucket_expr`` must not decrease along ``inner_order`` for equal prefix
    values (for instance ``row_number div 2**20``); it bounds the rows that one
    window task sorts.  With ``group_columns`` numbering restarts at 1 in each
    group, and only that group's bucket counts are ordered together.
    """
    group_columns = list(group_columns)
    prefix = [c for c in prefix_columns if c not in group_columns]
    keys = [*group_columns, *prefix, "_bucket"]
    bucketed = df.withColumn("_bucket", bucket_expr)
    counts = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    if group_columns:
        before = Window.partitionBy(*group_columns).orderBy(*prefix, "_bucket").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = counts.withColumn(
            "_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)).cast("bigint")
        )
    else:
        offsets = running_offsets(counts, keys, "_rows")
    inner = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in inner_order])
    return (
        bucketed.join(offsets.drop("_rows"), keys)
        .withColumn(out, (F.col("_offset") + F.row_number().over(inner)).cast("bigint"))
        .drop("_bucket", "_offset")
    )
