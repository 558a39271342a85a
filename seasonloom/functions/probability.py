"""Tail probabilities for significance tests.

Spark has no error function or incomplete beta function, so these are implemented as pandas
UDFs. They run on aggregated rows only, one per series and test.
"""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_CONTINUED_FRACTION_DEPTH = 200
# As the degrees of freedom grow, the continued fraction loses precision and the normal approximation improves.
# At this threshold both are accurate to twelve decimal places.
_NORMAL_APPROX_MIN_DOF = 1000


def normal_critical_value(level: float) -> float:
    """Return the two-sided critical z-value for ``level`` percent confidence, to six decimals as in z-tables."""
    return round(NormalDist().inv_cdf(0.5 + level / 200), 6)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(value) for value in values])


def _chi_square_tail(statistic: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Compute the chi-square survival function by recurrence from 0 or 1 dof, adding one term per 2 dof."""
    half_statistic = np.maximum(statistic / 2, np.finfo(float).tiny)
    tail = np.where(
        dof % 2 == 1, [math.erfc(math.sqrt(value)) for value in half_statistic], 0.0
    )
    shape = dof % 2 / 2
    while (active_mask := shape < dof / 2).any():
        tail += active_mask * np.exp(
            shape * np.log(half_statistic) - half_statistic - _log_gamma(shape + 1)
        )
        shape += 1
    return np.minimum(tail, 1.0)


def _incomplete_beta(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the regularized incomplete beta function using the continued fraction in DLMF 8.17.22.

    Applies the symmetry relation where needed for fast convergence.
    """
    use_symmetry = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(use_symmetry, [1 - x, b, a], [x, a, b])
    fraction = np.ones_like(x)
    for depth in range(_CONTINUED_FRACTION_DEPTH, 0, -1):
        m = depth // 2
        numerator = -(a + m) * (a + b + m) if depth % 2 else m * (b - m)
        fraction = 1 + numerator * x / ((a + depth - 1) * (a + depth) * fraction)
    with np.errstate(divide="ignore"):
        log_prefactor = (
            a * np.log(x)
            + b * np.log1p(-x)
            + _log_gamma(a + b)
            - _log_gamma(a)
            - _log_gamma(b)
        )
    result = np.exp(log_prefactor) / (a * fraction)
    return np.where(use_symmetry, 1 - result, result)


def _correlation_tail(r: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Compute two-sided p-values, using Hill's (1970) normal approximation of the t statistic for large ``dof``."""
    with np.errstate(divide="ignore"):
        z = np.sqrt(-(dof - 0.5) * np.log1p(-r * r))
    z += (z**3 + 3 * z) / (48 * (dof - 0.5) ** 2)
    tail = np.array([math.erfc(value / math.sqrt(2)) for value in z])
    low_dof = dof < _NORMAL_APPROX_MIN_DOF
    tail[low_dof] = _incomplete_beta(
        (1 - r[low_dof]) * (1 + r[low_dof]),
        dof[low_dof] / 2,
        np.full(low_dof.sum(), 0.5),
    )
    return tail


def _tail_probability(tail_fn, statistic: Column, dof: Column) -> Column:
    @pandas_udf("double")
    def p_value(statistics: pd.Series, dofs: pd.Series) -> pd.Series:
        is_valid = statistics.notna() & (dofs > 0)
        result = pd.Series(np.nan, index=statistics.index)
        result[is_valid] = tail_fn(
            statistics[is_valid].to_numpy(float), dofs[is_valid].to_numpy(float)
        )
        return result

    return p_value(statistic, dof)


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square ``statistic``. ``dof`` must be an integer."""
    return _tail_probability(_chi_square_tail, statistic, dof)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided t-test p-value of a Pearson correlation ``r`` over ``n`` pairs."""
    return _tail_probability(_correlation_tail, r, n - 2)
