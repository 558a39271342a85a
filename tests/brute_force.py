"""Brute-force reference implementations of the numerical methods, computed pointwise from their definitions."""

import numpy as np


def loess_at(
    values: np.ndarray, position: int, span: int, robustness: np.ndarray
) -> float:
    size = len(values)
    left = min(max(position - span // 2, 0), max(size - span, 0))
    window = np.arange(left, min(left + span, size))
    bandwidth = np.abs(window - position).max() + max(span - size, 0) // 2
    weights = (1 - (np.abs(window - position) / bandwidth) ** 3) ** 3 * robustness[
        window
    ]
    if weights.sum() <= 0:
        return np.nan
    weights /= weights.sum()
    x_mean = weights @ window
    y_mean = weights @ values[window]
    x_variance = weights @ (window - x_mean) ** 2
    if x_variance <= 1e-9:
        return y_mean
    return (
        y_mean
        + (position - x_mean)
        * (weights @ ((window - x_mean) * (values[window] - y_mean)))
        / x_variance
    )


def loess(values: np.ndarray, span: int, robustness: np.ndarray) -> np.ndarray:
    fitted = np.array(
        [
            loess_at(values, position, span, robustness)
            for position in range(len(values))
        ]
    )
    return np.where(np.isnan(fitted), values, fitted)


def stl(
    values: np.ndarray, period: int, spans: tuple[int, int, int], robust: bool = False
):
    """Return the trend and seasonal components of an STL decomposition."""
    size, (seasonal_span, trend_span, low_pass_span) = len(values), spans
    trend, robustness = np.zeros(size), np.ones(size)
    for _ in range(16 if robust else 1):
        for _ in range(2 if robust else 5):
            cycles = np.zeros(size + 2 * period)
            for phase in range(period):
                subseries, weights = (values - trend)[phase::period], robustness[
                    phase::period
                ]
                smoothed = loess(subseries, seasonal_span, weights)
                extrapolated = np.array(
                    [
                        loess_at(subseries, i, seasonal_span, weights)
                        for i in (-1, len(subseries))
                    ]
                )
                before, after = np.where(
                    np.isnan(extrapolated), smoothed[[0, -1]], extrapolated
                )
                cycles[phase::period] = [before, *smoothed, after]
            low_pass = cycles
            for width in (period, period, 3):
                low_pass = np.convolve(low_pass, np.ones(width) / width, "valid")
            seasonal = cycles[period:-period] - loess(
                low_pass, low_pass_span, np.ones(size)
            )
            trend = loess(values - seasonal, trend_span, robustness)
        abs_resid = np.abs(values - trend - seasonal)
        # An exact fit has a median residual of 0, but floating-point rounding leaves an error of a few ULPs.
        cutoff = (
            6 * np.median(abs_resid)
            if np.median(abs_resid) > 64 * np.spacing(np.median(np.abs(values)))
            else 0
        )
        robustness = (
            np.where(abs_resid < cutoff, (1 - (abs_resid / cutoff) ** 2) ** 2, 0)
            if cutoff
            else np.ones(size)
        )
    return trend, seasonal


def mstl(values: np.ndarray, spans: dict[int, tuple[int, int, int]]):
    """Return the trend and a seasonal component for each period shorter than half the series."""
    seasonals = {
        period: np.zeros(len(values)) for period in spans if period < len(values) / 2
    }
    trend = np.full(len(values), np.nan)
    for _ in range(2):
        for period in seasonals:
            other_seasonals = sum(seasonals.values()) - seasonals[period]
            trend, seasonals[period] = stl(
                values - other_seasonals, period, spans[period]
            )
    return trend, seasonals


def holt_winters(
    values: np.ndarray, alpha: float, beta: float, gamma: float
) -> tuple[float, list[float]]:
    """Return the one-step-ahead RMSE from the second year onward and a 24-month forecast."""
    level = values[:12].mean()
    slope, seasonals, errors = (
        (values[12:24].mean() - level) / 12,
        list(values[:12] - level),
        [],
    )
    for value in values[12:]:
        seasonal = seasonals.pop(0)
        errors.append(value - (level + slope + seasonal))
        level, slope = level + slope + alpha * errors[-1], slope + beta * errors[-1]
        seasonals.append(seasonal + gamma * errors[-1])
    return np.sqrt(np.mean(np.square(errors))), [
        level + k * slope + seasonals[(k - 1) % 12] for k in range(1, 25)
    ]


def acf(values: np.ndarray, lag: int) -> float:
    deviation = values - values.mean()
    return deviation[lag:] @ deviation[:-lag] / (deviation @ deviation)


def neighbours(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and distances of each point's k nearest neighbours, breaking ties by lowest index."""
    distances = np.sqrt(sum((axis[:, None] - axis) ** 2 for axis in points.T))
    np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(points) - 1)]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def local_outlier_factor(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    nearest, distances = neighbours(points, k)
    k_distance = distances[:, -1]
    density = 1 / (np.maximum(distances, k_distance[nearest]).mean(axis=1) + 1e-10)
    return k_distance, density[nearest].mean(axis=1) / density
