"""Logistic regression whose fit does not depend on the order in which rows are added up."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_log = logging.getLogger(__name__)

# Sums are kept in whole units of 2^-20: whole numbers add up to the same total
# in any order, unlike doubles. With features below 30, as logarithms of counts
# and hours of a day are, a bigint holds the sums of over 10^10 rows.
UNIT = 1 << 20
# The longest Newton step, in standard deviations of a feature, and the change below which the fit ends.
LONGEST_STEP, TOLERANCE = 3.0, 1e-6


def probability(weights: np.ndarray, features: list[str]) -> Column:
    """Probability of label 1 under ``weights``, the first of which is the constant term."""
    total = F.lit(float(weights[0]))
    for weight, name in zip(weights[1:], features, strict=True):
        total = total + F.lit(float(weight)) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_logistic(rows: DataFrame, features: list[str], label: str, penalty: float = 0.001, max_rounds: int = 50) -> np.ndarray:
    """Weights (constant term first) fitted by Newton's method, one aggregation of ``rows`` a round.

    ``penalty`` weighs the squared weights of standardized features, as ridge
    regression does; a thousandth of it holds the constant term, so that rows
    of one label alone still have a best fit. Without rows all weights are 0.
    The same rows give the same weights bit for bit, however they are
    partitioned. ``rows`` is read in each round, so pass a stored or
    checkpointed table. A fit that has not settled after ``max_rounds`` is logged.
    """
    inputs = [F.lit(1.0), *(F.col(name) for name in features)]
    size = len(inputs)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.round(value * UNIT).cast("bigint")), F.lit(0))

    weights, spread = np.zeros(size), None
    for _ in range(max_rounds):
        scored = rows.select(*features, label, probability(weights, features).alias("_p"))
        sums = scored.agg(
            F.count(F.lit(1)),
            *(total((F.col("_p") - F.col(label)) * x) for x in inputs),
            *(total(F.col("_p") * (1 - F.col("_p")) * inputs[i] * inputs[j]) for i, j in pairs),
        ).first()
        count = sums[0]
        if not count:
            return weights
        gradient = np.array(sums[1:size + 1], float) / UNIT / count
        curvature = np.zeros((size, size))
        for (i, j), value in zip(pairs, sums[size + 1:], strict=True):
            curvature[i, j] = curvature[j, i] = value / UNIT / count
        if spread is None:  # all probabilities are a half in the first round, so the sums hold means and squares
            spread = 4 * np.diag(curvature) - (4 * curvature[0]) ** 2
            spread = np.maximum(spread, 1e-6)
            spread[0] = 1e-3
        step = np.linalg.solve(curvature + np.diag(penalty * spread), gradient + penalty * spread * weights)
        longest = np.abs(step[1:] * np.sqrt(spread[1:])).max(initial=abs(step[0]) / 10)
        weights = weights - step * min(1.0, LONGEST_STEP / max(longest, TOLERANCE))
        if longest < TOLERANCE:
            return weights
    _log.warning("the fit had not settled after %d rounds", max_rounds)
    return weights
