"""Where and when records are rejected: concentrations of rejected values, and periods of even quality.

Both start from counts per file and landing month, so everything behind the first aggregate has
the size of the manifest and not that of the records.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contract import RecordContract
from ..functions.text import utc_date
from ..operators.quality import rule_checks
from ..presets import CARDIAC
from ..session import stored
from . import manifest, records, silver

ATTRIBUTES = ("site_code", "sender", "month", "column_name")


def _landing_month() -> Column:
    return F.trunc(utc_date(F.col("_ingestion_timestamp_utc")), "month").alias("month")


def _field_fails(name: str, contract: RecordContract) -> Column:
    """TRUE when any rule about the field fails."""
    codes = (f"missing_{name}", f"invalid_{name}", f"out_of_range_{name}")
    failed = F.lit(False)
    for code, check in rule_checks(contract):
        if code in codes:
            failed = failed | F.coalesce(check, F.lit(False))
    return failed


def cell_counts(checked: DataFrame, manifest_df: DataFrame, sites_df: DataFrame,
                contract: RecordContract = CARDIAC) -> DataFrame:
    """Cells and rejected cells per site, sender, landing month and record field."""
    per_file = checked.groupBy(manifest.FILE, _landing_month()).agg(
        F.count(F.lit(1)).alias("cells"),
        *[F.count_if(_field_fails(n, contract)).alias(f"_bad_{n}") for n in contract.names],
    )
    fields = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"_bad_{n}").alias("rejected_cells"))
        for n in contract.names
    ])
    origin = manifest.file_origins(manifest_df, sites_df)
    return (
        per_file.join(origin, manifest.FILE, "left")
        .select("site_code", "sender", "month", "cells", F.inline(fields))
        .groupBy(*ATTRIBUTES)
        .agg(F.sum("cells").alias("cells"), F.sum("rejected_cells").alias("rejected_cells"))
    )


def hot_slices(counts: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES,
               least_part: Decimal = Decimal("0.01"), least_lift: Decimal = Decimal("1.5")
               ) -> DataFrame:
    """The broadest slices that hold many of the rejected cells and fail far more often than all cells.

    A slice fixes the values of some attributes, NULL being a value.  It is hot with at least
    ``least_part`` of all rejected cells and a rejected share of ``least_lift`` times the overall
    one.  A hot slice inside a broader hot one is left out.  ``counts`` has one row per combination
    of values, with ``cells`` and ``rejected_cells``.

    Slices of the same attributes don't overlap, so at most ``1 / least_part`` of each kind are hot.
    Nothing is hot in a table without rejected cells.
    """
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    total = counts.agg(F.sum("cells").alias("_cells"), F.sum("rejected_cells").alias("_rejected"))
    # A set bit of `_free` stands for an attribute whose value is left open; the first has the highest bit.
    slices = counts.cube(*attributes).agg(
        F.grouping_id().cast("int").alias("_free"),
        F.sum("cells").cast("bigint").alias("cells"),
        F.sum("rejected_cells").cast("bigint").alias("rejected_cells"),
    ).where(F.col("_free") < 2 ** len(attributes) - 1)
    hot = slices.join(F.broadcast(total), F.col("_rejected") > 0).where(
        (exact("rejected_cells") >= exact("_rejected") * F.lit(least_part))
        & (exact("rejected_cells") * exact("_cells")
           >= exact("_rejected") * exact("cells") * F.lit(least_lift))
    ).drop("_cells", "_rejected")

    bit = {name: 1 << (len(attributes) - 1 - i) for i, name in enumerate(attributes)}
    broader = []
    for size in range(1, len(attributes)):
        for kept in combinations(attributes, size):
            free = sum(bit[name] for name in attributes if name not in kept)
            wider = F.struct(F.lit(free).alias("_wide"), *[
                (F.col(name) if name in kept else F.lit(None)).alias(f"_{name}") for name in attributes
            ])
            # Only slices that fix all the kept attributes, and one more, lie inside.
            inside = (F.col("_free").bitwiseAND(F.lit(free)) == F.col("_free")) & (F.col("_free") != free)
            broader.append(F.when(inside, wider))
    outer = hot.select(
        F.col("_free").alias("_wide"), *[F.col(name).alias(f"_{name}") for name in attributes]
    )
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"w.{c}")) for c in outer.columns]
    covered = (
        hot.select("_free", *attributes, F.inline(F.array_compact(F.array(*broader)))).alias("w")
        .join(outer.alias("o"), same, "left_semi").select("_free", *attributes)
    )
    again = [F.col(f"h.{c}").eqNullSafe(F.col(f"c.{c}")) for c in covered.columns]
    names = F.concat_ws(",", *[
        F.when(F.col("_free").bitwiseAND(F.lit(bit[name])) == 0, F.lit(name)) for name in attributes
    ])
    return hot.alias("h").join(covered.alias("c"), again, "left_anti").select(
        names.alias("attributes"), *attributes, "cells", "rejected_cells",
        (F.col("rejected_cells") / F.col("cells")).alias("rejected_share"),
    )


def _x_log_x(x: Column) -> Column:
    return F.when(x > 0, x * F.ln(x)).otherwise(F.lit(0.0))


def quality_periods(trend: DataFrame, cut_cost: float = 5.0) -> DataFrame:
    """Each site's months, cut into the periods that explain its rejected share best.

    ``trend`` has ``site_code``, ``month``, ``records`` and ``rejected``, one row per site and month
    with records.  A period costs twice the negative log-likelihood of its rejections under one
    share, and every cut costs ``cut_cost``; the cheapest of all ways to cut holds.  It is built up
    month by month: the best way to cut the first i months ends with some period, before which
    the months are cut in their best way.
    """
    by_month = F.array_sort(F.collect_list(F.struct("month", "records", "rejected")))
    sites = trend.groupBy("site_code").agg(by_month.alias("months"))
    sums = F.aggregate(
        "months", F.array(F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("r"))),
        lambda done, m: F.concat(done, F.array(F.struct(
            (F.element_at(done, -1)["n"] + m["records"]).alias("n"),
            (F.element_at(done, -1)["r"] + m["rejected"]).alias("r"),
        ))),
    )

    def cost(begin: Column, end: Column) -> Column:
        n = F.get("sums", end)["n"] - F.get("sums", begin)["n"]
        r = F.get("sums", end)["r"] - F.get("sums", begin)["r"]
        return 2 * (_x_log_x(n) - _x_log_x(r) - _x_log_x(n - r))

    best = F.aggregate(
        F.sequence(F.lit(1), F.size("months")),
        F.array(F.struct(F.lit(-float(cut_cost)).alias("cost"), F.lit(0).alias("begin"))),
        lambda done, end: F.concat(done, F.array(F.array_min(F.transform(
            F.sequence(F.lit(0), end - 1),
            lambda begin: F.struct(
                (F.get(done, begin)["cost"] + cost(begin, end) + F.lit(float(cut_cost))).alias("cost"),
                begin.alias("begin"),
            ),
        )))),
    )
    # The ends of all periods, last first, down to 0.
    ends = F.aggregate(
        "months", F.array(F.size("months")),
        lambda found, _: F.when(F.element_at(found, -1) == 0, found).otherwise(
            F.concat(found, F.array(F.get("best", F.element_at(found, -1))["begin"]))
        ),
    )
    cut = (
        sites.withColumn("sums", sums).withColumn("best", best).withColumn("ends", ends)
        .select("site_code", "months", "sums", "ends", F.explode(F.sequence(F.lit(1), F.size("ends") - 1)).alias("i"))
        .withColumns({"begin": F.get("ends", F.col("i")), "end": F.get("ends", F.col("i") - 1)})
    )
    return cut.select(
        "site_code",
        F.get("months", F.col("begin"))["month"].alias("first_month"),
        F.get("months", F.col("end") - 1)["month"].alias("last_month"),
        (F.get("sums", F.col("end"))["n"] - F.get("sums", F.col("begin"))["n"]).alias("records"),
        (F.get("sums", F.col("end"))["r"] - F.get("sums", F.col("begin"))["r"]).alias("rejected_records"),
    ).withColumn("rejected_share", F.col("rejected_records") / F.col("records"))


def rejection_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of site, channel, month and field whose values fail far more often than the rest."""
    checked = silver.checked_first_copies(records.raw(spark, data_dir))
    counts = cell_counts(checked, manifest.manifest(spark, data_dir), manifest.sites(spark, data_dir))
    return hot_slices(stored(counts, "cell-counts"))


def site_quality_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of even rejected share per site; a new one begins where the quality changed for good."""
    return quality_periods(manifest.per_site_quality_trend(spark, data_dir))
