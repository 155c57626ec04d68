"""Labelled bins, comparison conditions and flags as CASE expressions."""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..contract import BinSpec, Condition

_OPS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "==": operator.eq,
}


def labelled_bins(value: Column, edges, labels) -> Column:
    """Label of the right-closed bin holding ``value``.

    Bin i is ``(edges[i], edges[i+1]]`` and the lowest bin includes
    ``edges[0]``.  NULL or a value outside all bins (NaN included, which Spark
    orders above every number) gives NULL: the chain ends without
    ``otherwise`` so NULL never falls into a bin.
    """
    in_domain = (value >= F.lit(edges[0])) & (value <= F.lit(edges[-1]))
    chain = None
    for upper, label in zip(edges[1:], labels):
        cond = in_domain & (value <= F.lit(upper))
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    return chain


def bin_column(spec: BinSpec) -> Column:
    return labelled_bins(F.col(spec.source), spec.edges, spec.labels).alias(spec.output)


def holds(cond: Condition) -> Column:
    """TRUE only when the comparison holds; a NULL input gives FALSE."""
    return F.coalesce(_OPS[cond.op](F.col(cond.source), F.lit(cond.value)), F.lit(False))


def flag(cond: Condition) -> Column:
    """1 when the condition holds, else 0, as INT."""
    return holds(cond).cast("int")


def count_holding(conds) -> Column:
    """How many of the conditions hold, as INT."""
    total = F.lit(0)
    for c in conds:
        total = total + flag(c)
    return total.cast("int")


def in_closed_range(value: Column, low: float, high: float) -> Column:
    """TRUE inside ``[low, high]``, FALSE outside (infinities included), NULL for NULL."""
    return value.between(F.lit(low), F.lit(high))
