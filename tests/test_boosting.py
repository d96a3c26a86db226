"""Test that histogram boosting matches MLlib's trees, so large tables give the same job results."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import expr

from widesift.learning import classifiers
from widesift.learning.bins import BinnedBlock, pack_blocks
from widesift.learning.boosting import HistogramBoosting
from widesift.learning.examples import as_vectors
from widesift.learning.settings import BOOSTING, Settings

FAST_SETTINGS = Settings(n_rounds=3, boosting_depth=2)


def assert_same_model(df, **params):
    actual, expected = (
        estimator_cls(seed=42, **params).fit(df)
        for estimator_cls in (HistogramBoosting, GBTClassifier)
    )
    probabilities = [
        np.stack(
            model.transform(df.limit(2000)).select("probability").toPandas().probability
        )
        for model in (actual, expected)
    ]
    assert actual.totalNumNodes == expected.totalNumNodes
    np.testing.assert_allclose(*probabilities, rtol=1e-9)
    np.testing.assert_allclose(
        actual.featureImportances.toArray(), expected.featureImportances.toArray()
    )


@pytest.mark.parametrize(
    ("n_rows", "depth", "kind"),
    [
        (10**6, 3, HistogramBoosting),
        (10**3, 3, GBTClassifier),
        (10**6, 8, GBTClassifier),
    ],
)
def test_uses_histogram_boosting_for_large_tables_and_shallow_trees(
    spark, n_rows, depth, kind
):
    assert (
        type(classifiers.CLASSIFIERS[BOOSTING](Settings(boosting_depth=depth), n_rows))
        is kind
    )


def test_sampled_split_thresholds_and_trees_match_mllib(spark):
    df = spark.range(0, 70_000, 1, 3).selectExpr(
        "CAST(array(randn(1), IF(rand(2) < 0.9, 0, randn(3)), floor(5 * rand(4)), 7, 0,"
        " -ceil(rand(5) - 0.2)) AS array<double>) features"
    )
    label = expr("INT(aggregate(features, randn(60), (a, b) -> a + b) > 9)")
    assert_same_model(as_vectors(df.withColumn("label", label)), maxIter=4, maxDepth=3)


@pytest.mark.parametrize("cell", ["id", "1"])
def test_matches_mllib_with_pure_nodes_constant_features_and_empty_partitions(
    spark, cell
):
    df = spark.range(0, 5, 1, 8).selectExpr(
        f"array(DOUBLE({cell})) features", "INT(id > 2) label"
    )
    assert_same_model(as_vectors(df), maxIter=1, maxDepth=3)


def test_sparse_blocks_are_compact_and_produce_complete_histograms():
    rng = np.random.default_rng(2)
    bins = np.where(rng.random((70_000, 20)) < 0.8, 1, rng.integers(0, 3, (70_000, 20)))
    features = pa.FixedSizeListArray.from_arrays(bins.ravel().astype(float), 20)
    batch = pa.record_batch(
        {"features": features, "label": (bins[:, 0] > 0).astype(np.int8)}
    )
    packed = list(
        pack_blocks([np.array([0.5, 1.5])] * 20, iter([batch[:999], batch[999:]]))
    )
    assert len(packed) > 1 and sum(row.nbytes for row in packed) < bins.size / 2

    blocks = [BinnedBlock(**row.to_pylist()[0]) for row in packed]
    histograms = sum(
        block.histogram(block.column(1) < 2, block.signs.astype(int))
        for block in blocks
    )
    selected_bins = bins[bins[:, 1] < 2]
    for histogram, weights in zip(
        histograms, (None, np.where(selected_bins[:, 0] > 0, 1, -1))
    ):
        np.testing.assert_array_equal(
            histogram, [np.bincount(column, weights, 3) for column in selected_bins.T]
        )
