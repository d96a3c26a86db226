"""Ridge logistic regression by iteratively reweighted least squares, as a Spark ML estimator.

On a large table, training cost is driven by the number of passes. On unscaled, long-tailed features
MLlib's L-BFGS needs hundreds, while Newton's method reaches the same minimum in about ten. Each
pass is one aggregation: tasks sum the loss, gradient and Hessian over their rows, Spark merges the
partial sums by coefficient, and only the totals are collected. Serialising individual rows to
Python costs more than these sums, so it is done once and each pass reads small, compressed slices
from the cache.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasProbabilityCol,
    HasTol,
    HasWeightCol,
)
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, col, exp, lit, zip_with

from widesift.errors import DataError
from widesift.functions.numbers import double_array
from widesift.learning.vectors import as_array, first_vectors, map_features
from widesift.sources.tables import coalesce_scan

_CENTRING_SAMPLE_ROWS = 101
_HELD_BYTES = 64 << 20
# A 4 MB slice stays in the CPU cache while it is scanned several times within a pass.
_SLICE_CELLS = 500_000
_SLICE_SCHEMA = "n_rows int, nonzero binary, numbers binary"


class LogisticModel(
    Model,
    HasFeaturesCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Adds a vector of the two class probabilities. Properties mirror MLlib's logistic model."""

    slopes = Param(
        Params._dummy(), "slopes", "log odds per unit", TypeConverters.toListFloat
    )
    baseline = Param(
        Params._dummy(), "baseline", "log odds at zero", TypeConverters.toFloat
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    @property
    def coefficients(self) -> DenseVector:
        """Natural log odds per unscaled unit of each feature."""
        return DenseVector(self.getOrDefault(self.slopes))

    @property
    def intercept(self) -> float:
        """Natural log odds when every feature is zero."""
        return self.getOrDefault(self.baseline)

    @property
    def numFeatures(self) -> int:
        """The number of input features."""
        return len(self.coefficients)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coefficients = double_array(self.coefficients.toArray())
        features = as_array(col(self.getFeaturesCol()))
        products = zip_with(features, coefficients, lambda x, c: x * c)
        margin = aggregate(products, lit(self.intercept), lambda acc, x: acc + x)
        output_col = self.getProbabilityCol()
        probabilities = array_to_vector(array(1 - col(output_col), col(output_col)))
        return dataset.withColumn(output_col, 1 / (1 + exp(-margin))).withColumn(
            output_col, probabilities
        )


class RidgeLogistic(
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasWeightCol,
    HasProbabilityCol,
    HasMaxIter,
    HasTol,
):
    """Minimises the weighted sum of log losses plus half the sum of squared coefficients.

    Features are not scaled and the intercept is not penalised. The fit stops when the expected
    relative improvement in the objective falls below ``tol``.
    """

    def __init__(self, **params):
        super().__init__()
        self._setDefault(maxIter=100, tol=1e-9, weightCol="weight")
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        features_col = self.getFeaturesCol()
        extra_cols = [
            col(self.getLabelCol()).cast("double").alias("label"),
            col(self.getWeightCol()).cast("double").alias("weight"),
        ]
        # Centring only shifts the unpenalised intercept and preserves precision for features such as
        # epoch timestamps. Any typical values give the same fit, so a small sample saves a full pass.
        centre = np.median(
            first_vectors(dataset, features_col, _CENTRING_SAMPLE_ROWS), 0
        )
        packed = map_features(
            dataset, features_col, extra_cols, partial(_pack, centre), _SLICE_SCHEMA
        )
        packed.persist()
        try:
            solution = self._minimise(coalesce_scan(packed), centre)
        finally:
            packed.unpersist()
        return LogisticModel(
            featuresCol=self.getFeaturesCol(),
            probabilityCol=self.getProbabilityCol(),
            slopes=solution[:-1].tolist(),
            baseline=float(solution[-1] - centre @ solution[:-1]),
        )

    def _minimise(self, packed: DataFrame, centre: np.ndarray) -> np.ndarray:
        point = np.zeros(len(centre) + 1)
        step = np.zeros(len(centre) + 1)
        best_objective = np.inf
        for _ in range(self.getMaxIter()):
            objective, gradient, hessian = _evaluate_objective(
                packed, centre, point + step
            )
            if not np.isfinite(hessian).all():
                raise DataError(
                    "A feature is too large for a logistic fit: its square overflows"
                )
            if objective > best_objective:
                step /= 2
                continue
            point, best_objective = point + step, objective
            step = _newton_step(gradient, hessian)
            if -gradient @ step <= 2 * self.getTol() * objective:
                point += step
                break
        return point


def _pack(
    centre: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Centre the features and compress each slice of rows into a single row.

    Output is buffered while input is read, since a socket that is full in both directions can stall.
    """
    buffered, rows_per_slice = [], max(_SLICE_CELLS // len(centre), len(centre))
    for batch in batches:
        buffered += [
            _compress(centre, batch.slice(i, rows_per_slice))
            for i in range(0, len(batch), rows_per_slice)
        ]
        if sum(row.nbytes for row in buffered) > _HELD_BYTES:
            yield from buffered
            buffered = []
    yield from buffered


def _compress(centre: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compress the labels, weights and nonzero centred values; zeros take only a bit in a bitmap."""
    design = np.ones((len(batch), len(centre) + 1))
    features = batch["features"].flatten().to_numpy().reshape(-1, len(centre))
    np.subtract(features, centre, out=design[:, :-1])
    nonzero = design != 0
    values = design.take(np.flatnonzero(nonzero))
    payload = np.concatenate(
        [batch["label"].to_numpy(), batch["weight"].to_numpy(), values]
    )
    return pa.RecordBatch.from_pydict(
        {
            "n_rows": pa.array([len(batch)], pa.int32()),
            "nonzero": [np.packbits(nonzero).tobytes()],
            "numbers": [pa.compress(payload, "zstd", asbytes=True)],
        }
    )


def _unpack(
    packed: Iterator[pa.RecordBatch], n_cols: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each slice's design matrix, labels and weights."""
    for batch in packed:
        for n_rows, nonzero, compressed in zip(
            batch["n_rows"].to_pylist(), *batch.columns[1:]
        ):
            indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(nonzero.as_py(), "u1")).view(bool)
            )
            payload = pa.decompress(
                compressed.as_buffer(), 8 * (2 * n_rows + len(indices)), "zstd"
            )
            label, weight, values = np.split(
                np.frombuffer(payload), [n_rows, 2 * n_rows]
            )
            design = np.zeros(n_rows * n_cols)
            design[indices] = values
            yield design.reshape(n_rows, n_cols), label, weight


def _evaluate_objective(
    packed: DataFrame, centre: np.ndarray, point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the objective, gradient and Hessian at ``point``; the intercept comes last."""
    total = vector_to_array(Summarizer.sum(array_to_vector(col("sums"))))
    aggregated = (
        packed.mapInArrow(
            partial(_sum_partition, point), "line int, sums array<double>"
        )
        .groupBy("line")
        .agg(total.alias("sums"))
        .toArrow()
        .sort_by("line")
    )
    *hessian, gradient, loss = aggregated["sums"].to_numpy()
    penalty_mask = np.append(np.ones(len(centre)), 0.0)
    return (
        loss[0] + penalty_mask @ np.square(point) / 2,
        gradient + penalty_mask * point,
        np.array(hessian) + np.diag(penalty_mask),
    )


def _sum_partition(
    point: np.ndarray, packed: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums: the Hessian rows, the gradient, then a row starting with the loss."""
    sums = np.zeros((len(point) + 2, len(point)))
    for design, label, weight in _unpack(packed, len(point)):
        margin = design @ point
        loss_if_0 = np.logaddexp(0, margin)
        loss_if_1 = np.logaddexp(0, -margin)
        sums[-2] += (weight * (np.exp(-loss_if_1) - label)) @ design
        sums[-1, 0] += weight @ np.where(label == 1, loss_if_1, loss_if_0)
        design *= np.sqrt(weight * np.exp(-loss_if_0 - loss_if_1))[:, None]
        sums[:-2] += design.T @ design
    rows = pa.FixedSizeListArray.from_arrays(sums.ravel(), len(point)).cast(
        pa.list_(pa.float64())
    )
    yield pa.RecordBatch.from_pydict(
        {"line": np.arange(len(sums), dtype=np.int32), "sums": rows}
    )


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.diag(hessian))
    # A small damping term stops duplicate large-magnitude features from making the system singular.
    scaled = hessian / np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
    return np.linalg.solve(scaled, -gradient / scale) / scale
