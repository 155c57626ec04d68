"""Coarser values, so that every row shares its identifying values with enough others.

Each identifying value has a ladder of ever coarser forms, and one level holds for the whole table.
All choices of levels are judged from one count per distinct combination of values, whose number
depends on the values that occur and not on the rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Release:
    """What is released, at which level each value stands, and how many rows were left out.

    ``levels`` is None when no choice leaves out few enough rows; then nothing is released.
    """

    rows: DataFrame
    levels: dict[str, int] | None
    left_out: int
    total: int


def anonymise(rows: DataFrame, ladders: dict[str, list[str]], exact: list[str], least: int = 10,
              most_left_out: Decimal = Decimal("0.01")) -> Release:
    """Rows of which at least ``least`` agree in all identifying values, NULL agreeing with NULL.

    ``ladders`` names, for each value, the columns that hold its forms from finest to coarsest; the
    chosen one takes the value's name and the others go.  ``exact`` columns identify too, but stay
    as they are.  Of the choices that leave out at most the given part of all rows, the one with
    the lowest sum of levels holds, then the fewest rows left out, then the lowest levels in the
    order of ``ladders``.
    """
    values = list(ladders)
    forms = [column for ladder in ladders.values() for column in ladder]
    counts = rows.groupBy(*forms, *exact).agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        choices = F.array(*[
            F.struct(
                *[F.lit(level).alias(f"_level_{v}") for v, level in zip(values, levels)],
                *[F.col(ladders[v][level]).alias(f"_value_{v}") for v, level in zip(values, levels)],
            )
            for levels in product(*[range(len(ladder)) for ladder in ladders.values()])
        ])
        levels = [f"_level_{v}" for v in values]
        groups = counts.select(*exact, "_n", F.inline(choices)).groupBy(
            *levels, *[f"_value_{v}" for v in values], *exact
        ).agg(F.sum("_n").alias("_n"))
        judged = groups.groupBy(*levels).agg(
            F.sum("_n").alias("total"), F.sum(F.when(F.col("_n") < least, F.col("_n")).otherwise(0)).alias("left_out")
        )
        few = F.col("left_out") <= F.col("total").cast("decimal(18,0)") * F.lit(most_left_out)
        best = judged.where(few).orderBy(sum(F.col(c) for c in levels), "left_out", *levels).first()
        total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    finally:
        counts.unpersist()

    chosen = {v: best[f"_level_{v}"] if best else 0 for v in values}
    others = [c for c in rows.columns if c not in forms]
    released = rows.select(*[F.col(ladders[v][level]).alias(v) for v, level in chosen.items()], *others)
    if best is None:
        return Release(released.limit(0), None, total, total)
    identifying = [*values, *exact]
    rare = released.groupBy(*identifying).count().where(F.col("count") < least)
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in identifying]
    return Release(released.alias("r").join(rare.alias("s"), same, "left_anti"), chosen, best["left_out"], total)
