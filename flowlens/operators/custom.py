"""Plugging a user forecast model into the per-customer model runner.

A user model is a function ``(y, horizon, z) -> (mean, lower, upper)`` over
one customer's residual series (numpy arrays, oldest first); pass it to
:func:`flowlens.operators.forecast.fit_model` with ``model="custom"`` and it
runs per customer in Python workers next to the built-in candidates.
"""

from __future__ import annotations

import numpy as np

SEASON = 12


def seasonal_naive(y: np.ndarray, horizon: int, z: float):
    """Same month of the previous year (the last value while the series is
    shorter than a year); interval from the spread of the seasonal
    differences, widening with the number of years ahead."""
    y = np.asarray(y, dtype=float)
    if len(y) == 0:
        raise ValueError("empty series")
    if len(y) >= SEASON:
        mean = np.array([y[len(y) - SEASON + (h - 1) % SEASON] for h in range(1, horizon + 1)])
        diffs = y[SEASON:] - y[:-SEASON]
    else:
        mean = np.full(horizon, y[-1])
        diffs = np.diff(y)
    sd = float(np.std(diffs, ddof=1)) if len(diffs) > 1 else 0.1 * abs(float(mean[0]))
    years = np.array([(h - 1) // SEASON + 1 for h in range(1, horizon + 1)], dtype=float)
    half = z * sd * np.sqrt(years)
    return mean, mean - half, mean + half
