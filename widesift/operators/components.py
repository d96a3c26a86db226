"""Principal component analysis (PCA) of standardised features, with model persistence."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from widesift.errors import DataError
from widesift.functions.columns import column
from widesift.operators.correlation import pairwise_correlation
from widesift.operators.describe import describe_columns
from widesift.operators.preprocessing import (
    Preprocessor,
    unpack_features,
    compute_imputation_effect,
)
from widesift.sources.storage import join
from widesift.sources.tables import create_local_df, spread, write_tables

_FEATURE_SCHEMA = "position int, feature string, median double, mean double, std double, loadings array<double>"
_COMPONENT_SCHEMA = "component int, eigenvalue double, cumulative_share double"


@dataclass(frozen=True)
class Reduction:
    """A fitted PCA model with its imputation and standardisation parameters.

    ``loadings`` has one column per retained component. ``eigenvalues`` covers all components, in
    descending order.
    """

    preprocessor: Preprocessor
    means: np.ndarray
    stds: np.ndarray
    loadings: np.ndarray
    eigenvalues: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], variance_ratio: float = 0.8
    ) -> "Reduction":
        """Fit PCA, retaining the fewest components that explain ``variance_ratio`` of the variance.

        Constant features are excluded. One scan computes medians, means and standard deviations,
        and another the correlations. Only those statistics are collected to the driver. Each
        component's largest loading is made positive.
        """
        stats_df = compute_imputation_effect(describe_columns(df, features)).filter(
            "std_after > 0"
        )
        stats = {row.feature: row for row in stats_df.collect()}
        if not (names := [name for name in features if name in stats]):
            raise DataError("No feature varies, so there are no components to find")
        preprocessor = Preprocessor({name: stats[name].fill_value for name in names})
        means, stds = np.array(
            [(stats[n].mean_after, stats[n].std_after) for n in names]
        ).T
        if not np.isfinite(stds).all():
            raise DataError(
                "A feature is too large to standardise: its square overflows"
            )

        imputed_df = unpack_features(
            preprocessor.transform(spread(df)).drop("n_filled"), names
        )
        pairs_df = pairwise_correlation(imputed_df, names).select(
            "position_b", "position_a", "corr"
        )
        row_indices, col_indices, values = (
            col.to_numpy() for col in pairs_df.toArrow().columns
        )
        corr_matrix = np.eye(len(names))
        corr_matrix[row_indices, col_indices] = values
        eigenvalues_asc, eigenvectors = np.linalg.eigh(corr_matrix, UPLO="L")
        eigenvalues = np.maximum(eigenvalues_asc[::-1], 0)
        n_components = (
            np.count_nonzero(
                np.round(_cumulative_variance_ratios(eigenvalues), 12) < variance_ratio
            )
            + 1
        )
        loadings = eigenvectors[:, ::-1][:, :n_components]
        signs = np.sign(
            loadings[np.abs(loadings).argmax(axis=0), np.arange(loadings.shape[1])]
        )
        return cls(preprocessor, means, stds, loadings * signs, eigenvalues)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Reduction":
        """Load a model that ``save`` wrote to ``model_dir``."""
        features, components = (
            sorted(spark.read.parquet(join(model_dir, name)).collect())
            for name in ("reduction", "components")
        )
        _, names, medians, *arrays = zip(*features)
        eigenvalues = np.array([row.eigenvalue for row in components])
        return cls(
            Preprocessor(dict(zip(names, medians))), *map(np.array, arrays), eigenvalues
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write ``reduction`` (one row per feature) and ``components`` to ``model_dir``."""
        medians = self.preprocessor.medians
        positions = range(1, len(medians) + 1)
        features = zip(
            positions, medians, medians.values(), self.means, self.stds, self.loadings
        )
        components = zip(
            positions, self.eigenvalues, _cumulative_variance_ratios(self.eigenvalues)
        )
        write_tables(
            model_dir,
            reduction=create_local_df(spark, features, _FEATURE_SCHEMA),
            components=create_local_df(spark, components, _COMPONENT_SCHEMA),
        )

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Project raw rows to ``keep``, ``scores`` and ``residual`` (squared reconstruction error)."""
        means = self.means
        stds = self.stds
        loadings = self.loadings

        @arrow_udf("scores array<double>, residual double")
        def project(features: pa.Array) -> pa.Array:
            standardised = (
                features.flatten().to_numpy().reshape(-1, len(means)) - means
            ) / stds
            scores = standardised @ loadings
            residual = np.square(standardised - scores @ loadings.T).sum(axis=1)
            return pa.StructArray.from_arrays(
                [list(scores), residual], ["scores", "residual"]
            )

        keep_cols = [column(name) for name in keep]
        projected = project(self.preprocessor.filled(df)).alias("_projected")
        return df.select(*keep_cols, projected).select(*keep_cols, "_projected.*")


def _cumulative_variance_ratios(eigenvalues: np.ndarray) -> np.ndarray:
    return np.cumsum(eigenvalues) / eigenvalues.sum()
