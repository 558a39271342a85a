"""Grouped linear regression that fits all groups at once."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, count, expr, get, inline, struct

# With features scaled to unit length, an eigenvalue this small means they are linearly dependent.
_SINGULAR_TOLERANCE = 1e-12


def _solve_normal_equations(
    cross_products: np.ndarray, penalties: Sequence[float]
) -> pa.Array:
    """Solve the normal equations of each row, given the upper triangle of ``[X y]' [X y]``."""
    n_features = len(penalties)
    row_indices, col_indices = np.triu_indices(n_features, m=n_features + 1)
    moments = np.zeros((len(cross_products), n_features + 1, n_features + 1))
    moments[:, row_indices, col_indices] = moments[:, col_indices, row_indices] = (
        cross_products
    )
    moments[~np.isfinite(cross_products).all(axis=1)] = 0
    gram = moments[:, :n_features, :n_features] + np.diag(penalties)
    norm = np.sqrt(np.diagonal(gram, axis1=1, axis2=2))
    norm = np.where(norm > 0, norm, 1)[:, :, None]
    gram = gram / norm / norm.transpose(0, 2, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > _SINGULAR_TOLERANCE
    projections = eigenvectors.transpose(0, 2, 1) @ (
        moments[:, :n_features, n_features:] / norm
    )
    solution = (
        eigenvectors
        @ (projections / np.where(is_nonzero, eigenvalues, np.inf)[:, :, None])
        / norm
    )
    coefficients = pa.ListArray.from_arrays(
        np.arange(len(cross_products) + 1) * n_features, solution.ravel()
    )
    return pa.StructArray.from_arrays(
        [coefficients, pa.array(is_nonzero.all(axis=1))], ["coefficients", "is_unique"]
    )


def least_squares(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[Column],
    target: Column,
    penalties: Sequence[float] | None = None,
) -> DataFrame:
    """Regress ``target`` on ``features`` per group, returning the row count ``n`` and the ``coefficients``.

    Rows with a null are skipped. If the system is rank-deficient, the minimum-norm solution is returned and
    ``is_unique`` is false. ``penalties`` adds a ridge term per feature. Spark reduces each group to
    its sums of products with an ordinary partial aggregation, so only those sums are sent to Python.
    """
    n_features = len(features)
    penalties = list(penalties or [0.0] * n_features)
    term_cols = [f"term_{index}" for index in range(n_features + 1)]
    terms_struct = struct(
        *(
            column.cast("double").alias(name)
            for name, column in zip(term_cols, [*features, target])
        )
    )
    # Using a generator stops Spark from duplicating the term expressions in the filter and every product.
    design_df = df.select(*keys, inline(array(terms_struct)))
    cross_products_sql = ", ".join(
        f"sum({term_cols[i]} * {term_cols[j]})"
        for i, j in zip(*np.triu_indices(n_features, m=n_features + 1))
    )

    @arrow_udf("coefficients ARRAY<DOUBLE>, is_unique BOOLEAN")
    def solve(sums: pa.Array) -> pa.Array:
        return _solve_normal_equations(
            sums.flatten().to_numpy(zero_copy_only=False).reshape(len(sums), -1),
            penalties,
        )

    sums_df = (
        design_df.dropna(subset=term_cols)
        .groupBy(*keys)
        .agg(count("*").alias("n"), expr(f"array({cross_products_sql}) AS sums"))
    )
    return sums_df.withColumn("fit", solve("sums")).select(*keys, "n", "fit.*")


def linear_prediction(coefficients: Column | str, features: Sequence[Column]) -> Column:
    """Return the fitted value for a row's ``features``, or null if the coefficients are null."""
    return sum(
        get(coefficients, index) * feature for index, feature in enumerate(features)
    )
