"""Standardisation and principal component analysis (PCA) of series features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from seasonloom.functions.numbers import ROUNDING_ERROR


@dataclass(frozen=True)
class FeatureSpace:
    """The row count, means and population covariance of a feature table without missing values."""

    features: tuple[str, ...]
    count: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "FeatureSpace":
        """Aggregate the table into one row of moments, whose size depends only on the number of features."""
        rows, columns = np.triu_indices(len(features))
        means = ", ".join(f"coalesce(avg(`{name}`), 0)" for name in features)
        covars = ", ".join(
            f"coalesce(covar_pop(`{features[i]}`, `{features[j]}`), 0)"
            for i, j in zip(rows, columns)
        )
        count, means, covars = df.selectExpr(
            "count(*)", f"array({means})", f"array({covars})"
        ).first()
        covariance = np.zeros((len(features), len(features)))
        covariance[rows, columns] = covariance[columns, rows] = covars
        return cls(tuple(features), count, np.array(means), covariance)

    @property
    def _factors(self) -> np.ndarray:
        """The reciprocal of each feature's standard deviation, or 0 for a constant feature."""
        stddev = np.sqrt(np.diag(self.covariance))
        return 1 / np.where(
            stddev > ROUNDING_ERROR * np.abs(self.means), stddev, np.inf
        )

    def z_scores(self) -> list[Column]:
        """Scale each feature to mean 0 and population standard deviation 1; a constant feature becomes 0."""
        return [
            (col(name) - mean) * factor if factor else lit(0.0)
            for name, mean, factor in zip(
                self.features, self.means.tolist(), self._factors.tolist()
            )
        ]

    def principal_axes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the principal axes of the z-scores and their explained variance ratios.

        The axes are unit row vectors in descending order of variance. Each is signed so that its
        largest absolute loading is positive.
        """
        variances, axes = np.linalg.eigh(
            self.covariance * np.outer(self._factors, self._factors)
        )
        variances = np.maximum(variances[::-1], 0)
        axes = axes.T[::-1]
        largest_loadings = np.take_along_axis(
            axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
        )
        return axes * np.sign(largest_loadings), variances / (variances.sum() or 1)

    def principal_components(self, n_components: int = 2) -> list[Column]:
        """Return the projections ``pc1..`` followed by the explained variance ratios ``share1..``."""
        axes, ratios = self.principal_axes()
        scores = self.z_scores()
        projections = [
            sum(z * loading for z, loading in zip(scores, axis))
            for axis in axes[:n_components].tolist()
        ]
        return [
            *(
                projection.alias(f"pc{i}")
                for i, projection in enumerate(projections, start=1)
            ),
            *(
                lit(ratio).alias(f"share{i}")
                for i, ratio in enumerate(ratios[:n_components].tolist(), start=1)
            ),
        ]
