"""Joining each row to what was last known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, by: str, left_time: str, right_time: str,
               period: str = "month") -> DataFrame:
    """Every left row with the latest right row of its key that isn't later than it.

    ``right`` holds at most one row per key and time; without a match its columns
    are NULL, as they are for a NULL key or time.  Both sides are merged in time
    order, so no pair of rows is formed that the result lacks.  The merge runs per
    key and ``period`` (a unit of ``date_trunc``), which spreads a key with many
    rows over many tasks; the last right row of each period is carried on to later ones.
    """
    added = [c for c in right.columns if c != by]
    clash = set(added) & set(left.columns)
    if clash:
        raise ValueError(f"both sides have columns {sorted(clash)}")
    keyed = right.filter(F.col(by).isNotNull() & F.col(right_time).isNotNull())
    known = keyed.select(F.col(by).alias("_by"), F.col(right_time).alias("_time"),
                         F.struct(*added).alias("_known"))
    asking = left.select(F.col(by).alias("_by"), F.col(left_time).alias("_time"),
                         F.struct(*left.columns).alias("_row"))
    start = F.date_trunc(period, "_time")

    # At equal times the right row comes first, since it is already known.
    in_time = Window.partitionBy("_by", "_start").orderBy("_time", F.col("_row").isNotNull())
    merged = asking.unionByName(known, allowMissingColumns=True).withColumn("_start", start)
    merged = merged.withColumn("_within", F.last("_known", ignorenulls=True).over(in_time))

    periods = merged.groupBy("_by", "_start").agg(F.max_by("_known", F.when(F.col("_known").isNotNull(), F.col("_time"))).alias("_last"))
    earlier = Window.partitionBy("_by").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select("_by", "_start", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    found = merged.filter("_row IS NOT NULL").join(carried, ["_by", "_start"], "left")
    match = F.when(F.col("_by").isNotNull() & F.col("_time").isNotNull(), F.coalesce("_within", "_before"))
    return found.select("_row.*", match.alias("_match")).select(*left.columns, "_match.*")
