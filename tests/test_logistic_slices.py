"""Tests that a Newton iteration processes rows in small slices regardless of input batch size."""

import tracemalloc

import numpy as np
import pyarrow as pa

from widesift.learning import logistic


def test_newton_iteration_aggregates_all_rows_without_materialising_full_batch():
    rng = np.random.default_rng(1)
    centre = np.arange(300.0)
    design = rng.normal(size=(10_000, 300)) * (rng.random((10_000, 300)) < 0.2)
    label = rng.integers(0, 2, 10_000).astype(float)
    weight = rng.random(10_000)
    features = pa.FixedSizeListArray.from_arrays((design + centre).ravel(), 300)
    batch = pa.record_batch({"features": features, "label": label, "weight": weight})
    packed = list(logistic._pack(centre, iter([batch])))

    tracemalloc.start()
    [result] = logistic._sum_partition(np.zeros(301), iter(packed))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < design.nbytes

    *hessian, gradient, loss = result["sums"].to_pylist()
    design = np.column_stack([design, np.ones(10_000)])
    np.testing.assert_allclose(hessian, design.T * weight / 4 @ design, atol=1e-9)
    np.testing.assert_allclose(gradient, weight * (0.5 - label) @ design, atol=1e-9)
    np.testing.assert_allclose(loss[0], np.log(2) * weight.sum())
