"""Principal component analysis (PCA) of the standardized features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hoopframe.columns import TEAM_SEASON
from hoopframe.functions.numeric import dot_product, double_array
from hoopframe.operators.correlation import CorrelationMatrix
from hoopframe.operators.scaling import Scaler
from hoopframe.sources.scratch import create_small_dataframe

MAGNITUDE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PrincipalComponents:
    """Fitted PCA model: one unit vector per row of ``loadings``, with explained variance ratios."""

    scaler: Scaler
    loadings: np.ndarray
    explained_shares: list[float | None]

    @classmethod
    def fit(cls, features: DataFrame, n_components: int) -> PrincipalComponents:
        """Eigendecompose the correlation matrix, making each vector's dominant entry positive."""
        scaler = Scaler.fit(features)
        covariances = CorrelationMatrix.of(features, scaler).values
        eigenvalues, eigenvectors = np.linalg.eigh(covariances)
        loadings = eigenvectors.T[::-1][:n_components].copy()
        for vector in loadings:
            max_abs_index = np.argmax(
                np.abs(vector) >= np.abs(vector).max() - MAGNITUDE_TOLERANCE
            )
            vector *= np.sign(vector[max_abs_index])
        total_variance = np.trace(covariances)
        variances = np.maximum(eigenvalues[::-1][:n_components], 0)
        return cls(
            scaler,
            loadings,
            [
                float(var / total_variance) if total_variance else None
                for var in variances
            ],
        )

    def scores(self, features: DataFrame) -> DataFrame:
        """Project each row onto the components, as columns ``component_1`` and so on."""
        return self.scaler.with_point(features).select(
            *TEAM_SEASON,
            *[
                dot_product("point", double_array(vector)).alias(
                    f"component_{component_no}"
                )
                for component_no, vector in enumerate(self.loadings, start=1)
            ],
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the loadings as a DataFrame with one row per component and feature."""
        rows = [
            (index + 1, feature, loading, self.explained_shares[index])
            for index, vector in enumerate(self.loadings.tolist())
            for feature, loading in zip(self.scaler.features, vector, strict=True)
        ]
        schema = (
            "component_no int, feature string, loading double, explained_share double"
        )
        return create_small_dataframe(spark, rows, schema)
