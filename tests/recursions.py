"""Reference implementations of the volatility models, written as explicit daily loops."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import product

import numpy as np


def garch_path(returns, mu, omega, alpha, beta) -> np.ndarray:
    """Return the conditional variance for each day, plus the one-step-ahead forecast."""
    variances = [np.var(returns)]
    for value in returns:
        variances.append(omega + alpha * (value - mu) ** 2 + beta * variances[-1])
    return np.array(variances)


def egarch_path(returns, mu, omega, alpha, beta) -> np.ndarray:
    variances = [np.var(returns)]
    for value in returns:
        shock = abs(value - mu) / math.sqrt(variances[-1]) - math.sqrt(2 / math.pi)
        variances.append(
            math.exp(omega + alpha * shock + beta * math.log(variances[-1]))
        )
    return np.array(variances)


def loglik(variance_fn: Callable, returns, parameters: Sequence[float]) -> float:
    variance = variance_fn(returns, *parameters)[:-1]
    return -0.5 * np.sum(
        np.log(2 * math.pi * variance) + (returns - parameters[0]) ** 2 / variance
    )


def correlation_path(residuals: np.ndarray, a: float, b: float) -> np.ndarray:
    """Return the correlation matrix per day (row of ``residuals``), plus the next day's forecast."""
    q_matrices = [np.cov(residuals.T, bias=True)]
    for z in residuals:
        q_matrices.append(
            (1 - a - b) * q_matrices[0] + a * np.outer(z, z) + b * q_matrices[-1]
        )
    return np.array(
        [q / np.sqrt(np.outer(q.diagonal(), q.diagonal())) for q in q_matrices]
    )


def correlation_loglik(residuals: np.ndarray, a: float, b: float) -> float:
    observations = zip(residuals, correlation_path(residuals, a, b))
    return -0.5 * sum(
        math.log(np.linalg.det(r)) + z @ np.linalg.solve(r, z) for z, r in observations
    )


def neighbours(point: Sequence[float], step_size: float) -> list[np.ndarray]:
    offsets = product((-step_size, 0, step_size), repeat=len(point))
    return [np.add(point, offset) for offset in offsets]
