"""Run parameters of the forecasting engine."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace
from statistics import NormalDist


@dataclass(frozen=True)
class ForecastConfig:
    """Parameters shared by all jobs.

    ``as_of`` replaces "now" everywhere (future-date checks, contracts ending
    soon) so that a run is reproducible.
    """

    horizon: int = 12
    confidence_level: float = 0.95
    date_tolerance_days: int = 2
    outlier_method: str = "mzscore"
    outlier_threshold: float = 3.5
    treatment: str = "median"
    test_size: int = 4
    wmape_threshold: float = 20.0
    min_pattern_confidence: float = 0.7
    as_of: _dt.date = _dt.date(2026, 1, 1)
    backtest_holdout_months: int = 12
    # Keep only each customer's latest months as model input (None: all).
    lookback_max_months: int | None = None
    # Give the models every calendar month between a customer's first and
    # last month, missing ones as zero residual (off: months as present).
    fill_missing_months: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.horizon <= 120:
            raise ValueError("horizon must lie in 1..120")
        if not 0.5 <= self.confidence_level < 1.0:
            raise ValueError("confidence_level must lie in [0.5, 1)")
        if self.date_tolerance_days < 0:
            raise ValueError("date_tolerance_days must be >= 0")
        if self.outlier_method not in ("mzscore", "zscore", "iqr", "iforest"):
            raise ValueError(f"unknown outlier method {self.outlier_method!r}")
        if self.treatment not in ("median", "rolling_median", "capped", "winsorize"):
            raise ValueError(f"unknown treatment {self.treatment!r}")
        if self.test_size < 1:
            raise ValueError("test_size must be >= 1")
        if self.lookback_max_months is not None and self.lookback_max_months < 1:
            raise ValueError("lookback_max_months must be >= 1")

    @property
    def z(self) -> float:
        """Two-sided standard normal quantile for ``confidence_level``."""
        return NormalDist().inv_cdf((1.0 + self.confidence_level) / 2.0)

    def with_(self, **changes) -> "ForecastConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = ForecastConfig()
