"""Per-series statistical models in NumPy, run on executors by ``applyInPandas``.

Each function takes one short series (a few dozen monthly values) and returns
plain numbers; the Spark jobs in ``meridian.plans.forecasts`` group a table of many
series by its keys and call these inside the grouped Pandas UDF, so the series
are fitted in parallel and only ever travel over Arrow.
"""

from __future__ import annotations

import math

import numpy as np

# ------------------------------------------------------------------ ADF test

# MacKinnon (1994) response-surface coefficients for the p-value of the
# Dickey-Fuller t statistic, regression with a constant, one variable: the
# statistic bounds, the switch point, then the polynomial coefficients (lowest
# order first) for small and for large statistics.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_TAU_SMALLP = [2.1659, 1.4412, 0.038269]
ADF_TAU_LARGEP = [1.7339, 0.93202, -0.12745, -0.010368]

# MacKinnon (2010) critical values, constant only: for 1 %, 5 % and 10 %, the
# coefficients of 1, 1/T, 1/T^2 and 1/T^3.
ADF_CRITICAL = {
    "1%": [-3.43035, -6.5393, -16.786, -79.433],
    "5%": [-2.86154, -2.8903, -4.234, -40.040],
    "10%": [-2.56677, -1.5384, -2.809, 0.0],
}


def _norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_pvalue(stat: float) -> float:
    """Approximate p-value of a constant-only Dickey-Fuller statistic (MacKinnon 1994)."""
    if not math.isfinite(stat):
        return float("nan")
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coef = ADF_TAU_SMALLP if stat <= ADF_TAU_STAR else ADF_TAU_LARGEP
    return _norm_cdf(sum(c * stat ** k for k, c in enumerate(coef)))


def adf_critical_values(nobs: int) -> dict[str, float]:
    return {lvl: sum(c / nobs ** k for k, c in enumerate(coef)) for lvl, coef in ADF_CRITICAL.items()}


def _adf_design(y: np.ndarray, lag: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    dy = np.diff(y)
    rows = range(start, len(dy))
    x = [[1.0, y[t]] + [dy[t - i] for i in range(1, lag + 1)] for t in rows]
    return np.asarray(x, dtype=float), dy[start:]


def _ols(x: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    beta, *_ = np.linalg.lstsq(x, z, rcond=None)
    resid = z - x @ beta
    return beta, resid, float(resid @ resid)


def adf_test(values, max_lag: int | None = None) -> dict:
    """Augmented Dickey-Fuller test with a constant and the lag chosen by AIC.

    Regress dy(t) on 1, y(t-1) and dy(t-1..t-p); the statistic is the t-ratio of
    y(t-1). p runs over 0..max_lag on the common sample that the largest lag allows
    and the best AIC wins; the chosen model is then refitted on all usable points.
    """
    y = np.asarray([v for v in values if v is not None and not math.isnan(v)], dtype=float)
    n = len(y)
    out = {"n_obs": None, "used_lag": None, "statistic": None, "p_value": None,
           "critical_1pct": None, "critical_5pct": None, "critical_10pct": None, "status": "ok"}
    if max_lag is None:
        max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
        max_lag = min(max_lag, n // 2 - 2)
    if n < 6 or max_lag < 0:
        out["status"] = "too_short"
        return out
    best = None
    for p in range(max_lag + 1):
        x, z = _adf_design(y, p, max_lag)
        if len(z) <= x.shape[1]:
            continue
        _, _, ssr = _ols(x, z)
        m = len(z)
        aic = m * math.log(ssr / m) + 2 * x.shape[1] if ssr > 0 else -math.inf
        if best is None or aic < best[0]:
            best = (aic, p)
    if best is None:
        out["status"] = "too_short"
        return out
    p = best[1]
    x, z = _adf_design(y, p, p)
    beta, resid, ssr = _ols(x, z)
    dof = len(z) - x.shape[1]
    if dof <= 0 or ssr <= 0:
        out["status"] = "degenerate"
        return out
    sigma2 = ssr / dof
    cov = sigma2 * np.linalg.pinv(x.T @ x)
    stat = float(beta[1] / math.sqrt(cov[1, 1]))
    crit = adf_critical_values(len(z))
    out.update({"n_obs": len(z), "used_lag": p, "statistic": stat, "p_value": adf_pvalue(stat),
                "critical_1pct": crit["1%"], "critical_5pct": crit["5%"], "critical_10pct": crit["10%"]})
    return out


# ------------------------------------------------------------------ Holt-Winters

def _hw_run(y: np.ndarray, m: int, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray):
    """Additive Holt-Winters recursions for a vector of parameter triples at once; NaN is a missing value.

    Over a missing value the level follows the trend and the season stays as it is.
    """
    # Starting states sit just before the first observation: the first season's mean
    # is moved back by the trend to t = -1, and the season is what is left of the
    # first m values after level and trend (of the next m where the first are missing).
    trend0 = (np.nanmean(y[m:2 * m]) - np.nanmean(y[:m])) / m
    level0 = np.nanmean(y[:m]) - trend0 * (m + 1) / 2.0
    left = y[:2 * m] - (level0 + trend0 * np.arange(1, 2 * m + 1))
    season0 = np.nan_to_num(np.where(np.isnan(left[:m]), left[m:], left[:m]))
    k = len(alpha)
    level = np.full(k, level0)
    trend = np.full(k, trend0)
    season = np.tile(season0, (k, 1))
    fitted = np.empty((k, len(y)))
    for t, obs in enumerate(y):
        s = season[:, t % m]
        fitted[:, t] = level + trend + s
        if np.isnan(obs):
            level = level + trend
            continue
        new_level = alpha * (obs - s) + (1 - alpha) * (level + trend)
        season[:, t % m] = gamma * (obs - level - trend) + (1 - gamma) * s
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return fitted, level, trend, season


def holt_winters(values, period: int = 12, horizon: int = 24, grid: int = 11) -> dict:
    """Additive trend and season, parameters chosen by least one-step squared error.

    ``values`` has one place for each step of time, NaN where nothing was observed, so that a
    gap doesn't shift the seasons. Starting level, trend and season come from the first two
    seasons. alpha, beta and gamma are searched on a grid over [0, 1], then refined on a finer
    grid around the best triple; every candidate runs as one vectorised recursion.
    """
    y = np.asarray(values, dtype=float)
    n = len(y)
    if n < 2 * period or np.isnan(y[:period]).all() or np.isnan(y[period:2 * period]).all():
        return {"status": "too_short", "fitted": [], "forecast": [], "alpha": None, "beta": None, "gamma": None}
    axis = np.linspace(0.0, 1.0, grid)
    a, b, g = (v.ravel() for v in np.meshgrid(axis, axis, axis, indexing="ij"))
    best = None
    for _ in range(2):
        fitted, *_ = _hw_run(y, period, a, b, g)
        sse = np.nansum((fitted - y) ** 2, axis=1)
        i = int(np.argmin(sse))
        best = (a[i], b[i], g[i])
        step = (axis[1] - axis[0]) if len(axis) > 1 else 0.1
        fine = np.linspace(-step, step, 9)
        a, b, g = (np.clip(best[j] + v.ravel(), 0.0, 1.0)
                   for j, v in enumerate(np.meshgrid(fine, fine, fine, indexing="ij")))
        axis = fine
    fitted, level, trend, season = _hw_run(y, period, np.array([best[0]]), np.array([best[1]]), np.array([best[2]]))
    forecast = [float(level[0] + h * trend[0] + season[0, (n + h - 1) % period]) for h in range(1, horizon + 1)]
    return {"status": "ok", "fitted": fitted[0].tolist(), "forecast": forecast,
            "alpha": float(best[0]), "beta": float(best[1]), "gamma": float(best[2])}


# ------------------------------------------------------------------ ARIMA

def _stable(coefs: np.ndarray) -> np.ndarray:
    """For each row c1 ... cp, whether 1 - c1 z - ... - cp z^p has its roots outside the unit circle.

    So it is when all partial autocorrelations that belong to the coefficients lie within (-1, 1).
    """
    left = [c / (1 - 1e-6) ** (i + 1) for i, c in enumerate(np.moveaxis(coefs, -1, 0))]
    good = np.ones(coefs.shape[:-1], bool)
    while left:
        last = left.pop()
        good &= np.abs(last) < 1
        scale = 1 / np.where(good, 1 - last * last, 1.0)
        left = [(c + last * other) * scale for c, other in zip(left, left[::-1])]
    return good


def _css_errors(x: np.ndarray, params: np.ndarray, p: int) -> np.ndarray:
    """One-step errors after the first p values for each row of parameters; earlier errors are 0."""
    k, q, n = len(params), params.shape[1] - p, len(x)
    lags = np.stack([x[p - i:n - i] for i in range(1, p + 1)]) if p else np.zeros((0, n))
    own = x[p:] - params[:, :p] @ lags
    errors = np.zeros((k, q + n - p))
    ma = params[:, p:][:, ::-1]
    for t in range(n - p):
        errors[:, q + t] = own[:, t] - (ma * errors[:, t:t + q]).sum(axis=1)
    return errors[:, q:]


def _css(x: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Sums of squared one-step errors: of each series (a column of ``x``) for each of its trials.

    ``ar`` and ``ma`` have the axes coefficient, series and trial; one that all trials share has a single trial.
    """
    p, total, errors = len(ar), 0.0, [0.0] * len(ma)
    with np.errstate(over="ignore", invalid="ignore"):  # errors of unstable trials grow without end
        for t in range(p, len(x)):
            error = x[t][:, None] - sum(c * x[t - 1 - i][:, None] for i, c in enumerate(ar))
            for c, earlier in zip(ma, errors):
                error = error - c * earlier
            total = total + error * error
            errors = [error, *errors][: len(ma)]
    return total + np.zeros((x.shape[1], 1))


def fit_css_all(x: np.ndarray, p: int, q: int, tolerance: float = 1e-3, max_sweeps: int = 2000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ``x``, a series, the ARMA coefficients of least conditional sum of squares, stationary and invertible.

    From each starting point, every coefficient in turn (and the direction of the last sweep) is
    searched on a line, near and far; all steps of all series are judged at once. A search ends when a
    whole sweep lowers the sum by less than ``tolerance`` of it. Returns ar, ma and the sums.
    """
    reach = np.concatenate([np.linspace(-0.1, 0.1, 41), np.geomspace(1e-4, 0.5, 12), -np.geomspace(1e-4, 0.5, 12)])
    starts = np.zeros((4, p + q))
    for start, (a, b) in zip(starts[1:], ((-0.5, 0.5), (-0.5, -0.5), (0.5, -0.5))):
        start[:p][:1], start[p:][:1] = a, b
    params = np.tile(starts, (len(x), 1))
    series = np.repeat(np.asarray(x, float), len(starts), axis=0).T

    def step(values: np.ndarray, found: np.ndarray, now: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The better of ``now`` and the best trial of each search."""
        at = found.argmin(axis=1)[:, None]
        best = np.take_along_axis(found, at, 1)[:, 0]
        better = best < least
        return np.where(better, np.take_along_axis(values, at, 1)[:, 0], now), np.where(better, best, least)

    least = _css(series, params.T[:p, :, None], params.T[p:, :, None])[:, 0]
    going = np.arange(len(params))
    for _ in range(max_sweeps):
        own, values, now = series[:, going], params[going], least[going]
        came_from, before = values.copy(), now
        for i in range(p + q):
            trials = values[:, i, None] + reach
            part = slice(0, p) if i < p else slice(p, p + q)
            moved = np.repeat(values[:, None, part], len(reach), axis=1)
            moved[:, :, i - part.start] = trials
            ar, ma = values.T[:p, :, None], values.T[p:, :, None]
            varied = np.ascontiguousarray(np.moveaxis(moved, -1, 0))
            found = _css(own, varied, ma) if i < p else _css(own, ar, varied)
            found = np.where(_stable(moved if i < p else -moved), found, np.inf)
            values[:, i], now = step(trials, found, values[:, i], now)
        ahead = np.geomspace(0.1, 30, 25)[:, None]
        along = values[:, None] + ahead * (values - came_from)[:, None]
        by_coefficient = np.ascontiguousarray(np.moveaxis(along, -1, 0))
        found = np.where(_stable(along[..., :p]) & _stable(-along[..., p:]), _css(own, by_coefficient[:p], by_coefficient[p:]), np.inf)
        lengths, now = step(np.tile(ahead[:, 0], (len(going), 1)), found, np.zeros(len(going)), now)
        values += lengths[:, None] * (values - came_from)
        params[going], least[going] = values, now
        going = going[before - now > tolerance * before]
        if not len(going):
            break
    first = least.reshape(len(x), -1).argmin(axis=1) + np.arange(len(x)) * len(starts)
    return params[first, :p], params[first, p:], least[first]


def fit_css(x: np.ndarray, p: int, q: int) -> tuple[np.ndarray, np.ndarray, float]:
    """``fit_css_all`` of one series."""
    ar, ma, css = fit_css_all(np.asarray(x, float)[None], p, q)
    return ar[0], ma[0], float(css[0])


def continue_series(y: np.ndarray, ar: np.ndarray, ma: np.ndarray, d: int, horizon: int) -> np.ndarray:
    """The next ``horizon`` values of ``y`` by an ARIMA recursion without further errors."""
    levels = [np.asarray(y, float)]
    for _ in range(d):
        levels.append(np.diff(levels[-1]))
    x, p, q = levels[-1], len(ar), len(ma)
    values = list(x)
    errors = [0.0] * q + list(_css_errors(x, np.r_[ar, ma][None], p)[0])
    for _ in range(horizon):
        values.append(sum(c * values[-1 - i] for i, c in enumerate(ar)) + sum(c * errors[-1 - j] for j, c in enumerate(ma)))
        errors.append(0.0)
    forecast = np.array(values[len(x):])
    for level in reversed(levels[:-1]):
        forecast = level[-1] + np.cumsum(forecast)
    return forecast


def arima_all(trains: list[np.ndarray], horizons: list[int], p: int, d: int, q: int, together: int = 64) -> list[dict]:
    """ARIMA(p, d, q) without a constant for many series: difference d times, fit by ``fit_css_all``, continue each.

    Series of the same length are fitted ``together``. Each result has ar, ma, css and the forecast.
    """
    lengths: dict[int, list[int]] = {}
    for i, train in enumerate(trains):
        lengths.setdefault(len(train), []).append(i)
    found: list[dict] = [{}] * len(trains)
    for members in lengths.values():
        for first in range(0, len(members), together):
            some = members[first : first + together]
            for i, ar, ma, css in zip(some, *fit_css_all(np.diff([trains[i] for i in some], n=d), p, q)):
                forecast = continue_series(trains[i], ar, ma, d, horizons[i])
                found[i] = {"ar": ar.tolist(), "ma": ma.tolist(), "css": float(css), "forecast": forecast.tolist()}
    return found


def arima(values, p: int = 4, d: int = 2, q: int = 4, horizon: int = 17) -> dict:
    """``arima_all`` of one series; the status says when it is too short for the order."""
    y = np.asarray(values, dtype=float)
    if not fits_order(y, p, d, q):
        return {"status": "too_short", "forecast": [], "ar": [], "ma": []}
    return {"status": "ok", **arima_all([y], [horizon], p, d, q)[0]}


def fits_order(y: np.ndarray, p: int, d: int, q: int) -> bool:
    """Whether a series has enough values, and none missing, to tell the coefficients of an order."""
    return len(y) >= p + d + q + 4 and not np.isnan(np.diff(y, n=d)).any()
