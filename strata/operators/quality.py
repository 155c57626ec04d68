"""Row-level quality rules, rejection reasons and the valid/rejected split.

Every rule of the contract is a predicate over typed fields.  All of them are
evaluated in one projection: ``concat_ws`` over ``CASE WHEN failed THEN code``
skips the rules that hold, so the reason string lists every failure in
contract order and is empty for a valid row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..contract import RecordContract

REASON = "_rejection_reason"


def _missing(name: str) -> Column:
    return F.col(name).isNull()


def _invalid(name: str, allowed) -> Column:
    return F.col(name).isNotNull() & ~F.col(name).isin(*allowed)


def _out_of_range(name: str, low, high) -> Column:
    return F.col(name).isNotNull() & ~F.col(name).between(F.lit(low), F.lit(high))


def rule_checks(contract: RecordContract) -> list[tuple[str, Column]]:
    """(code, failed) pairs in reason order: missing, invalid, out of range."""
    checks = [(f"missing_{n}", _missing(n)) for n in contract.names]
    checks += [(f"invalid_{f.name}", _invalid(f.name, f.allowed)) for f in contract.coded]
    checks += [
        (f"out_of_range_{f.name}", _out_of_range(f.name, *f.value_range))
        for f in contract.ranged
    ]
    return checks


def reason_expression(contract: RecordContract) -> Column:
    """Ordered ';'-terminated failure codes, ``''`` when every rule holds."""
    return F.concat_ws(
        "", *[F.when(failed, F.lit(code + ";")) for code, failed in rule_checks(contract)]
    )


def valid_expression(contract: RecordContract) -> Column:
    """TRUE exactly when no rule fails."""
    ok = F.lit(True)
    for _, failed in rule_checks(contract):
        ok = ok & ~failed
    return ok


def add_rejection_reason(df: DataFrame, contract: RecordContract) -> DataFrame:
    return df.withColumn(REASON, reason_expression(contract))


def split_valid_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows lose the reason column; rejected rows keep it."""
    valid = df.filter(F.col(REASON) == "").drop(REASON)
    rejected = df.filter(F.col(REASON) != "")
    return valid, rejected


def filter_valid(df: DataFrame, contract: RecordContract) -> DataFrame:
    """Drop every row that fails a rule, without computing reasons."""
    return df.filter(valid_expression(contract))


def reason_codes(reason: Column) -> Column:
    """Array of the codes in a reason string, without their ';'."""
    return F.filter(F.split(reason, ";"), lambda c: c != "")


def code_count(reason: Column) -> Column:
    """Number of ';'-terminated codes in a reason string, as INT."""
    return F.size(reason_codes(reason)).cast("int")
