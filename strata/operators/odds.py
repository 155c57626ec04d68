"""Odds ratios of a yes/no outcome, each feature with the others held equal.

An unpenalised logistic regression by Newton's method.  In each step every task sums the slope and
the information matrix over its own rows; what reaches the caller has the size of that matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

MOST_VALUES = 100
RESULT = "column_name string, value bigint, odds_ratio double, ci_low double, ci_high double"


class NoSingleMaximum(ValueError):
    """The likelihood has no single finite maximum, so no weights can be given."""


class _Design:
    """The terms: an intercept, standardised numbers, and a 0/1 term per code but the lowest."""

    def __init__(self, label: str, means: dict[str, float], spreads: dict[str, float], values: dict[str, list[int]]):
        self.label, self.means, self.spreads = label, means, spreads
        self.codes = [(name, value) for name, found in values.items() for value in sorted(found)[1:]]
        self.size = 1 + len(means) + len(self.codes)

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        column = {name: batch.column(name).to_numpy() for name in batch.schema.names}
        numbers = [(column[name] - self.means[name]) / self.spreads[name] for name in self.means]
        return np.column_stack([np.ones(len(batch)), *numbers, *[column[name] == value for name, value in self.codes]])

    def sums(self, rows: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood, its slope and the information matrix at the given weights."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + self.size + self.size**2)
            for batch in batches:
                x, y = self.matrix(batch), batch.column(self.label).to_numpy()
                odds = x @ weights
                share = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
                information = (x * (share * (1 - share))[:, None]).T @ x
                total += np.concatenate([[(y * odds - np.logaddexp(0, odds)).sum()], (y - share) @ x, information.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["i", "part"])

        parts = rows.mapInArrow(add, "i int, part double").groupBy("i").agg(F.sum("part").alias("total")).orderBy("i")
        total = np.array([r.total for r in parts.collect()])
        return total[0], total[1 : 1 + self.size], total[1 + self.size :].reshape(self.size, self.size)


def _maximum(design: _Design, rows: DataFrame, most_steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest weights and their covariance."""
    weights, step, reached = np.zeros(design.size), np.zeros(design.size), -np.inf
    for _ in range(most_steps):
        likelihood, slope, information = design.sums(rows, weights)
        if likelihood < reached - 1e-9 * abs(reached):
            step = step / 2
            weights = weights - step
            continue
        if not np.isfinite(information).all() or np.linalg.cond(information) > 1e12:
            break
        covariance = np.linalg.inv(information)
        step = covariance @ slope
        if np.abs(step).max() < 1e-8:
            return weights + step, covariance
        weights, reached = weights + step, likelihood
    raise NoSingleMaximum("some terms determine each other or separate the outcomes completely")


def odds_ratios(rows: DataFrame, label: str, numbers: list[str], codes: list[str]) -> DataFrame:
    """Odds ratio and 95% confidence limits of each term; ``label`` is 0 or 1.

    ``numbers`` enter as they are, and their ratio is that of one unit more.  ``codes`` are whole
    numbers with at most ``MOST_VALUES`` values; each value is compared with the lowest.  Rows with
    a NULL in any of these columns are left out.  Raises :class:`NoSingleMaximum` for an empty
    table, a number that never changes, one single outcome, or terms that determine each other.
    """
    data = stored(
        rows.select(*[F.col(name).cast("double").alias(name) for name in [label, *numbers, *codes]]).dropna(),
        "odds-rows",
    )
    about = data.agg(
        F.count(F.lit(1)).alias("n"), *[F.mean(c).alias(f"mean_{c}") for c in numbers],
        *[F.stddev_pop(c).alias(f"spread_{c}") for c in numbers], *[F.count_distinct(c).alias(f"values_{c}") for c in codes],
    ).first()
    if not about["n"] or not all(about[f"spread_{c}"] for c in numbers):
        raise NoSingleMaximum("there are no rows, or a number is the same in all of them")
    many = [c for c in codes if about[f"values_{c}"] > MOST_VALUES]
    if many:
        raise ValueError(f"too many values for a code: {', '.join(many)}")
    found = data.agg(F.lit(0), *[F.collect_set(c).alias(c) for c in codes]).first()
    design = _Design(label, {c: about[f"mean_{c}"] for c in numbers}, {c: about[f"spread_{c}"] for c in numbers}, {c: found[c] for c in codes})
    weights, covariance = _maximum(design, data)
    terms = [(c, None, about[f"spread_{c}"]) for c in numbers] + [(c, int(value), 1.0) for c, value in design.codes]
    result = []
    for (name, value, unit), weight, error in zip(terms, weights[1:], np.sqrt(np.diag(covariance))[1:]):
        ratios = np.exp(np.array([weight, weight - 1.96 * error, weight + 1.96 * error]) / unit)
        result.append((name, value, *ratios.tolist()))
    return rows.sparkSession.createDataFrame(result, RESULT)
