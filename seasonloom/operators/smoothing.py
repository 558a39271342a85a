"""Additive Holt-Winters smoothing in its error-correction form (Hyndman et al. 2008), fitted per series."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, element_at, get, size

from seasonloom.functions.calendar import Frequency
from seasonloom.operators.forecasting import Model, predict
from seasonloom.operators.series import pack_series
from seasonloom.panel import Panel
from seasonloom.runtime import repartition_by_key

_FIT_FIELDS = ("alpha", "beta", "gamma", "rmse")
_SERIES_PER_BATCH = 32


def build_parameter_grid(steps: int = 10) -> np.ndarray:
    """Build a grid with rows alpha, beta and gamma in multiples of ``1 / steps``, where ``beta <= alpha <= 1 - gamma``."""
    candidates = itertools.product(range(steps + 1), repeat=3)
    alpha, beta, gamma = (
        np.array([(a, b, g) for a, b, g in candidates if b <= a <= steps - g]).T / steps
    )
    # Adjust gamma so the constraint also holds in floating point, where 1 - 0.9 is less than 0.1.
    return np.array(
        [alpha, beta, gamma - np.where(alpha > 1 - gamma, np.spacing(1.0), 0)]
    )


def fit_holt_winters(values: np.ndarray, period: int, grid: np.ndarray) -> np.ndarray:
    """Fit each row of ``values`` with a vectorised grid search that minimises the squared error.

    Returns, per series, the ``_FIT_FIELDS``, the final level and slope, and the next ``period`` seasonal components.
    """
    alpha, beta, gamma = grid
    observations = values.T[:, :, None]
    first_period_mean = observations[:period].mean(axis=0)
    second_period_mean = observations[period : 2 * period].mean(axis=0)
    sse = np.zeros((len(values), grid.shape[1]))
    level = first_period_mean + sse
    slope = (second_period_mean - first_period_mean) / period + sse
    seasonals = observations[:period] - first_period_mean + sse
    # Some parameter combinations are unstable and may overflow on a long series.
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(period, len(observations)):
            error = observations[t] - (level + slope + seasonals[t % period])
            level += slope + alpha * error
            slope += beta * error
            seasonals[t % period] += gamma * error
            sse += error * error
    series_indices = np.arange(len(values))
    best_indices = np.nan_to_num(sse, nan=np.inf).argmin(axis=1)
    grid_results = np.stack(
        [
            np.sqrt(sse / (len(observations) - period)),
            level,
            slope,
            *np.roll(seasonals, -len(observations), axis=0),
        ]
    )
    return np.vstack(
        [grid[:, best_indices], grid_results[:, series_indices, best_indices]]
    ).T


def holt_winters_forecast(
    df: DataFrame, panel: Panel, period: int, horizon: int, frequency: Frequency
) -> DataFrame:
    """Return the ``forecast`` per series and ``step``, with the best ``alpha``, ``beta``, ``gamma`` and their ``rmse``.

    Parameters are searched in increments of 0.1. The first period initialises the level and seasonal components,
    and the second the slope, so series shorter than two periods produce no rows. Observations are indexed by
    position and must be finite.
    """
    grid = build_parameter_grid()
    fit_size = len(_FIT_FIELDS) + 2 + period

    @arrow_udf("array<double>")
    def fit_series(series_values: pa.Array) -> pa.Array:
        lengths = series_values.value_lengths().to_numpy()
        fits = np.empty((len(series_values), fit_size))
        for length in np.unique(lengths):
            same_length_indices = np.flatnonzero(lengths == length)
            for batch_indices in np.split(
                same_length_indices,
                range(_SERIES_PER_BATCH, len(same_length_indices), _SERIES_PER_BATCH),
            ):
                fits[batch_indices] = fit_holt_winters(
                    series_values.take(batch_indices)
                    .flatten()
                    .to_numpy()
                    .reshape(-1, length),
                    period,
                    grid,
                )
        return pa.ListArray.from_arrays(
            np.arange(len(fits) + 1) * fit_size, fits.ravel()
        )

    def forecast(step: Column) -> Column:
        level, slope, seasonal = (
            get("fit", len(_FIT_FIELDS) + offset)
            for offset in (0, 1, 2 + (step - 1) % period)
        )
        return level + step * slope + seasonal

    state = (
        pack_series(repartition_by_key(df, *panel.keys), panel)
        .filter(size(panel.value) >= 2 * period)
        .select(
            *panel.keys,
            element_at(panel.time, -1).alias("last_time"),
            fit_series(panel.value).alias("fit")
        )
        .withColumns(
            {name: get("fit", index) for index, name in enumerate(_FIT_FIELDS)}
        )
    )
    return predict(
        state,
        panel,
        [Model("forecast", forecast)],
        horizon,
        frequency,
        keep=_FIT_FIELDS,
    )
