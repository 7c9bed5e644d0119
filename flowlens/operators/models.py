"""Numeric forecast models for one short monthly series.

Each function takes a 1-d float array ``y`` (oldest first), a horizon and a
normal quantile ``z``, and returns ``(mean, lower, upper)`` arrays of length
``horizon``, or raises ``ValueError`` when the series is too short.  They
are plain numpy, vectorised over the parameter grid, and run inside Spark
tasks (one customer's series per call) — see
:mod:`flowlens.operators.forecast`.

Fits minimise the in-sample one-step squared error over a coarse grid and
then a finer grid around the best point (smallest error, ties to the earlier
grid point).
"""

from __future__ import annotations

import numpy as np

SEASON = 12

# Minimum series lengths.
MIN_HOLT = 4
MIN_SEASONAL_HOLT = 2 * SEASON
MIN_ARIMA = 6
MIN_SARIMA = 2 * SEASON


def _grid(lo: float, hi: float, n: int) -> np.ndarray:
    return np.linspace(lo, hi, n)


def _refine(best: float, step: float, lo: float, hi: float, n: int = 5) -> np.ndarray:
    return np.clip(np.linspace(best - step, best + step, n), lo, hi)


# --------------------------------------------------------------------------
# naive
# --------------------------------------------------------------------------
def naive(y: np.ndarray, horizon: int, z: float):
    """Mean of the last three values, flat; sigma = their population std
    (10% of |mean| with one value)."""
    if len(y) == 0:
        raise ValueError("empty series")
    last = y[-3:]
    mean = float(np.mean(last))
    sigma = float(np.std(last)) if len(last) > 1 else 0.1 * abs(mean)
    m = np.full(horizon, mean)
    return m, m - z * sigma, m + z * sigma


# --------------------------------------------------------------------------
# Holt-Winters (additive trend, additive 12-month season)
# --------------------------------------------------------------------------
def _holt_sse(y, a, b, g, seasonal):
    """One-step errors of Holt(-Winters) for parameter vectors a, b, g."""
    n = len(y)
    G = a.shape[0]
    if seasonal:
        level = np.full(G, y[:SEASON].mean())
        trend = np.full(G, (y[SEASON : 2 * SEASON].mean() - y[:SEASON].mean()) / SEASON)
        season = np.tile(y[:SEASON] - y[:SEASON].mean(), (G, 1))
        start = SEASON
    else:
        level = np.full(G, y[0])
        trend = np.full(G, y[1] - y[0])
        season = np.zeros((G, SEASON))
        start = 1
    sse = np.zeros(G)
    resid = np.zeros((G, n - start))
    for t in range(start, n):
        s = season[:, t % SEASON]
        pred = level + trend + s
        err = y[t] - pred
        resid[:, t - start] = err
        sse += err * err
        new_level = a * (y[t] - s) + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        if seasonal:
            season[:, t % SEASON] = g * (y[t] - new_level) + (1 - g) * s
        level = new_level
    return sse, level, trend, season, resid


def holt_winters(y: np.ndarray, horizon: int, z: float, seasonal: bool | None = None):
    """Additive Holt-Winters; no season below 24 months.  Interval:
    mean +- z * std(residuals) * sqrt(h)."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < MIN_HOLT:
        raise ValueError(f"holt_winters needs at least {MIN_HOLT} months, got {n}")
    if seasonal is None:
        seasonal = n >= MIN_SEASONAL_HOLT
    coarse = _grid(0.05, 0.95, 7)
    g_coarse = coarse if seasonal else np.array([0.0])
    A, B, Gm = np.meshgrid(coarse, coarse, g_coarse, indexing="ij")
    a, b, g = A.ravel(), B.ravel(), Gm.ravel()
    sse = _holt_sse(y, a, b, g, seasonal)[0]
    i = int(np.argmin(sse))
    step = 0.15
    fa = _refine(a[i], step, 0.01, 0.99)
    fb = _refine(b[i], step, 0.01, 0.99)
    fg = _refine(g[i], step, 0.01, 0.99) if seasonal else np.array([0.0])
    A, B, Gm = np.meshgrid(fa, fb, fg, indexing="ij")
    a2, b2, g2 = np.concatenate([a, A.ravel()]), np.concatenate([b, B.ravel()]), np.concatenate([g, Gm.ravel()])
    sse, level, trend, season, resid = _holt_sse(y, a2, b2, g2, seasonal)
    j = int(np.argmin(sse))
    hs = np.arange(1, horizon + 1)
    mean = level[j] + hs * trend[j] + (season[j, (n + hs - 1) % SEASON] if seasonal else 0.0)
    r = resid[j]
    sd = float(np.std(r, ddof=1)) if len(r) > 1 else 0.0
    half = z * sd * np.sqrt(hs)
    return mean, mean - half, mean + half


# --------------------------------------------------------------------------
# ARIMA(1,1,1) and SARIMA(1,1,1)(1,1,0,12) by conditional sum of squares
# --------------------------------------------------------------------------
def _difference(y: np.ndarray, seasonal: bool) -> np.ndarray:
    w = np.diff(y)
    if seasonal:
        w = w[SEASON:] - w[:-SEASON]
    return w


def _css(w, phi, theta, Phi, seasonal):
    """Innovations e_t of the ARMA part for parameter vectors (missing lags 0)."""
    G = phi.shape[0]
    n = len(w)
    e = np.zeros((G, n))
    for t in range(n):
        ar = np.zeros(G)
        if t >= 1:
            ar += phi * w[t - 1]
        if seasonal and t >= SEASON:
            ar += Phi * w[t - SEASON]
        if seasonal and t >= SEASON + 1:
            ar -= phi * Phi * w[t - SEASON - 1]
        ma = theta * e[:, t - 1] if t >= 1 else 0.0
        e[:, t] = w[t] - ar - ma
    return e


def _arima_forecast(y, w, e_last, phi, theta, Phi, seasonal, horizon):
    """Point forecast of y by the ARMA recursion on w, then integration."""
    w_ext = list(w)
    e_prev = e_last
    for h in range(horizon):
        t = len(w_ext)
        val = phi * w_ext[t - 1] if t >= 1 else 0.0
        if seasonal:
            if t >= SEASON:
                val += Phi * w_ext[t - SEASON]
            if t >= SEASON + 1:
                val -= phi * Phi * w_ext[t - SEASON - 1]
        val += theta * e_prev
        e_prev = 0.0
        w_ext.append(val)
    w_f = np.array(w_ext[len(w) :])
    return _integrate(y, w_f, seasonal)


def _integrate(y, w_f, seasonal):
    hist = list(y)
    out = []
    for wv in w_f:
        t = len(hist)
        if seasonal:
            val = wv + hist[t - 1] + hist[t - SEASON] - hist[t - SEASON - 1]
        else:
            val = wv + hist[t - 1]
        hist.append(val)
        out.append(val)
    return np.array(out)


def _psi_weights(phi, theta, Phi, seasonal, horizon):
    """MA(inf) weights of the whole model (differencing included), by
    pushing a unit shock through the recursions."""
    size = horizon + SEASON + 2
    w = np.zeros(size)
    e = np.zeros(size)
    e[0] = 1.0
    for t in range(size):
        ar = 0.0
        if t >= 1:
            ar += phi * w[t - 1]
        if seasonal and t >= SEASON:
            ar += Phi * w[t - SEASON]
        if seasonal and t >= SEASON + 1:
            ar -= phi * Phi * w[t - SEASON - 1]
        w[t] = ar + e[t] + (theta * e[t - 1] if t >= 1 else 0.0)
    y = np.zeros(size)
    for t in range(size):
        val = w[t]
        if t >= 1:
            val += y[t - 1]
        if seasonal:
            if t >= SEASON:
                val += y[t - SEASON]
            if t >= SEASON + 1:
                val -= y[t - SEASON - 1]
        y[t] = val
    return y[:horizon]


def arima_css(y: np.ndarray, horizon: int, z: float, seasonal: bool = True):
    """SARIMA(1,1,1)(1,1,0,12) (or ARIMA(1,1,1) with ``seasonal=False``)
    fitted by conditional sum of squares over a coarse-to-fine grid."""
    y = np.asarray(y, dtype=float)
    need = MIN_SARIMA if seasonal else MIN_ARIMA
    if len(y) < need:
        raise ValueError(f"{'sarima' if seasonal else 'arima'} needs at least {need} months, got {len(y)}")
    w = _difference(y, seasonal)
    coarse = _grid(-0.9, 0.9, 7)
    P = coarse if seasonal else np.array([0.0])
    A, T, S = np.meshgrid(coarse, coarse, P, indexing="ij")
    phi, theta, Phi = A.ravel(), T.ravel(), S.ravel()
    sse = (_css(w, phi, theta, Phi, seasonal) ** 2).sum(axis=1)
    i = int(np.argmin(sse))
    fp = _refine(phi[i], 0.3, -0.95, 0.95)
    ft = _refine(theta[i], 0.3, -0.95, 0.95)
    fP = _refine(Phi[i], 0.3, -0.95, 0.95) if seasonal else np.array([0.0])
    A, T, S = np.meshgrid(fp, ft, fP, indexing="ij")
    phi2 = np.concatenate([phi, A.ravel()])
    theta2 = np.concatenate([theta, T.ravel()])
    Phi2 = np.concatenate([Phi, S.ravel()])
    e = _css(w, phi2, theta2, Phi2, seasonal)
    sse = (e**2).sum(axis=1)
    j = int(np.argmin(sse))
    p, q, P1 = float(phi2[j]), float(theta2[j]), float(Phi2[j])
    k = 3 if seasonal else 2
    dof = max(len(w) - k, 1)
    sigma2 = float(sse[j]) / dof
    mean = _arima_forecast(y, w, float(e[j, -1]) if len(w) else 0.0, p, q, P1, seasonal, horizon)
    psi = _psi_weights(p, q, P1, seasonal, horizon)
    se = np.sqrt(sigma2 * np.cumsum(psi**2))
    return mean, mean - z * se, mean + z * se


def _lag_polynomial(near: np.ndarray, far: np.ndarray, season: int) -> np.ndarray:
    """Coefficients of (1 - near lags)(1 - seasonal lags), lag 0 first."""
    seasonal = np.zeros(len(far) * season + 1)
    seasonal[0] = 1.0
    if len(far):
        seasonal[season::season] = -far
    return np.convolve(np.concatenate(([1.0], -near)), seasonal)


def sarima(y: np.ndarray, horizon: int, order: tuple[int, ...], seasonal_order: tuple[int, ...]) -> np.ndarray:
    """Point forecast of a SARIMA model of any order, see :func:`sarima_with_error`."""
    return sarima_with_error(y, horizon, order, seasonal_order)[0]


def sarima_with_error(
    y: np.ndarray, horizon: int, order: tuple[int, ...], seasonal_order: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Forecast of a SARIMA model of any order (p, d, q)(P, D, Q, season), and the standard error of each month.

    The conditional sum of squares is lowered one coefficient at a time, over a
    coarse and then ever finer grid inside (-1, 1).
    """
    (p, d, q), (sp, sd, sq, season) = order, seasonal_order
    differences = np.array([1.0])
    for lag in [1] * d + [season] * sd:
        differences = np.convolve(differences, [1.0, *[0.0] * (lag - 1), -1.0])
    steps = np.convolve(y, differences, "valid") if len(y) >= len(differences) else np.array([])
    if len(steps) < 2:
        raise ValueError(f"orders {order} {seasonal_order} need at least {len(differences) + 1} months, got {len(y)}")

    def polynomials(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ar, far_ar, ma, far_ma = np.split(values, np.cumsum([p, sp, q]))
        return _lag_polynomial(ar, far_ar, season), _lag_polynomial(-ma, -far_ma, season)

    def errors(values: np.ndarray) -> np.ndarray:
        ar, ma = polynomials(values)
        left, found = np.convolve(steps, ar)[: len(steps)], np.zeros(len(steps))
        for t in range(len(steps)):
            lags = min(t, len(ma) - 1)
            found[t] = left[t] - ma[1 : lags + 1] @ found[t - lags : t][::-1]
        return found

    values = np.zeros(p + sp + q + sq)
    for width in (0.9, 0.3, 0.1, 0.03):
        for i in range(len(values)):
            tries = np.tile(values, (7, 1))
            tries[:, i] = np.clip(values[i] + np.linspace(-width, width, 7), -0.95, 0.95)
            values = min((values, *tries), key=lambda v: float((errors(v) ** 2).sum()))
    ar, ma = polynomials(values)
    whole = np.convolve(ar, differences)
    series, shocks = list(y), [*np.zeros(len(y) - len(steps)), *errors(values)]
    for _ in range(horizon):
        lags, shock_lags = min(len(series), len(whole) - 1), min(len(shocks), len(ma) - 1)
        value = -(whole[1 : lags + 1] @ np.array(series[::-1][:lags])) + ma[1 : shock_lags + 1] @ np.array(shocks[::-1][:shock_lags])
        series.append(float(value))
        shocks.append(0.0)
    weights = [1.0]  # of past shocks in each month's forecast error
    for j in range(1, horizon):
        lags = min(j, len(whole) - 1)
        weights.append((ma[j] if j < len(ma) else 0.0) - whole[1 : lags + 1] @ np.array(weights[::-1][:lags]))
    variance = float((errors(values) ** 2).sum()) / max(len(steps) - len(values), 1)
    return np.array(series[len(y) :]), np.sqrt(variance * np.cumsum(np.square(weights)))


def without_gaps(series: np.ndarray) -> np.ndarray:
    """Missing months take the mean of the same calendar month, else lie between their neighbours."""
    known = np.flatnonzero(~np.isnan(series))
    filled = np.interp(np.arange(len(series)), known, series[known])
    for t in np.flatnonzero(np.isnan(series)):
        same_month = series[t % SEASON :: SEASON]
        if not np.isnan(same_month).all():
            filled[t] = np.nanmean(same_month)
    return filled


def _fill_forward(x: np.ndarray) -> np.ndarray:
    """Missing regressor values take the last known value of their column
    (0 before the first one)."""
    out = np.array(x, dtype=float, copy=True)
    for c in range(out.shape[1]):
        last = 0.0
        for t in range(out.shape[0]):
            if np.isnan(out[t, c]):
                out[t, c] = last
            else:
                last = out[t, c]
    return out


def sarimax_css(y: np.ndarray, x_hist, x_future, horizon: int, z: float):
    """SARIMA with exogenous regressors: OLS of the differenced series on the
    differenced regressors, SARIMA on the remainder, regressors added back
    with their future values (missing values carry the last known one
    forward).  Without regressors it equals SARIMA."""
    y = np.asarray(y, dtype=float)
    if x_hist is None or np.asarray(x_hist).ndim != 2 or np.asarray(x_hist).shape[1] == 0:
        return arima_css(y, horizon, z, seasonal=True)
    if len(y) < MIN_SARIMA:
        raise ValueError(f"sarimax needs at least {MIN_SARIMA} months, got {len(y)}")
    width = np.asarray(x_hist).shape[1]
    future = np.full((horizon, width), np.nan)
    if x_future is not None and np.asarray(x_future).ndim == 2:
        xf_given = np.asarray(x_future, dtype=float)[:horizon, :width]
        future[: xf_given.shape[0], : xf_given.shape[1]] = xf_given
    both = _fill_forward(np.vstack([np.asarray(x_hist, dtype=float), future]))
    xh, xf = both[: len(y)], both[len(y) :]
    wy = _difference(y, True)
    wx = np.column_stack([_difference(xh[:, c], True) for c in range(width)])
    beta, *_ = np.linalg.lstsq(wx, wy, rcond=None)
    remainder = y - xh @ beta
    mean, lower, upper = arima_css(remainder, horizon, z, seasonal=True)
    effect = xf @ beta
    return mean + effect, lower + effect, upper + effect


def wmape(actual: np.ndarray, forecast: np.ndarray) -> float:
    """100 * sum|y - f| / sum|y|; 100 when the actuals are all zero."""
    denom = float(np.abs(actual).sum())
    if denom == 0:
        return 100.0
    return 100.0 * float(np.abs(actual - forecast).sum()) / denom
