"""Tests that HistogramForest, used for large tables, matches MLlib on equal bootstrap samples."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql.functions import col, rand

from widesift.learning import classifiers, forest
from widesift.learning.bins import find_thresholds
from widesift.learning.examples import as_vectors
from widesift.learning.forest import HistogramForest, bootstrap_draws
from widesift.learning.settings import FOREST, Settings


def predict_probabilities(model, df):
    return np.stack(model.transform(df).select("probability").toPandas().probability)


@pytest.mark.parametrize(
    ("n_rows", "depth", "kind"),
    [
        (10**6, 12, HistogramForest),
        (10**3, 12, RandomForestClassifier),
        (10**6, 13, RandomForestClassifier),
    ],
)
def test_selects_forest_implementation_by_row_count_and_depth(
    spark, n_rows, depth, kind
):
    assert (
        type(classifiers.CLASSIFIERS[FOREST](Settings(forest_depth=depth), n_rows))
        is kind
    )


def test_each_tree_matches_mllib_on_same_bootstrap_sample(spark, output):
    # With only two features, both are split candidates at every node.
    df = spark.range(0, 6000, 1, 12).selectExpr(
        "CAST(array(floor(20 * rand(1)), floor(9 * rand(50))) AS array<double>) features",
        "INT(features[0] + features[1] + 5 * randn(99) > 19) label",
        "IF(label = 1, 2.5D, 0.625D) weight",
        "xxhash64(42, monotonically_increasing_id()) drawn_by",
    )
    vector_df, table = as_vectors(df), df.toArrow()
    HistogramForest(numTrees=2, maxDepth=4, seed=42).fit(vector_df).save(output)
    model = forest.RandomForestClassificationModel.load(output)

    expected = []
    for tree, draws in zip(
        model.trees, bootstrap_draws(table["drawn_by"].to_numpy(), 2)
    ):
        sample = spark.createDataFrame(table.take(np.arange(len(table)).repeat(draws)))
        mllib_tree = DecisionTreeClassifier(maxDepth=4, weightCol="weight").fit(
            as_vectors(sample)
        )
        assert tree.numNodes == mllib_tree.numNodes > 5
        np.testing.assert_allclose(
            *(m.featureImportances.toArray() for m in (tree, mllib_tree))
        )
        expected.append(predict_probabilities(mllib_tree, vector_df))
    np.testing.assert_allclose(
        predict_probabilities(model, vector_df), np.mean(expected, axis=0)
    )


def test_weighted_split_thresholds_match_mllib(spark):
    df = spark.range(0, 30_000, 1, 3).selectExpr(
        "INT(id % 5 = 0) label",
        "array(randn(1) + label) features",
        "0.625D * (1 + 3 * label) w",
    )
    vector_df = as_vectors(df)
    model = RandomForestClassifier(numTrees=1, maxDepth=1, weightCol="w", seed=42).fit(
        vector_df
    )
    [thresholds] = find_thresholds(vector_df, "features", 30_000, 42, col("w"))
    assert float(model.toDebugString.split("<= ")[1].split(")")[0]) in thresholds


def test_constant_features_and_empty_partitions_produce_single_leaf_trees(spark):
    df = spark.range(0, 400, 1, 4).filter("id < 100")
    df = as_vectors(
        df.selectExpr("array(1D) features", "INT(id % 2) label", "1D weight")
    )
    model = HistogramForest(numTrees=3).fit(df)
    assert model.totalNumNodes == 3 and not model.featureImportances.toArray().any()
    with pytest.raises(ValueError, match="one weight each"):
        HistogramForest().fit(df.withColumn("weight", rand(1)))


def test_bootstrap_draws_have_unit_mean_and_are_uncorrelated_across_trees():
    draws = bootstrap_draws(np.arange(100_000), 4)
    np.testing.assert_allclose(draws.mean(axis=1), 1, atol=0.02)
    np.testing.assert_allclose((draws == 0).mean(axis=1), np.exp(-1), atol=0.01)
    np.testing.assert_allclose(np.cov(draws), np.eye(4), atol=0.03)


def test_nodes_sample_sqrt_n_features_uniformly():
    candidates = forest._ForestParams(1, 30, 2, np.ones(2), 42).candidates(0, 0, 20_000)
    assert candidates.shape == (20_000, 6) and np.diff(np.sort(candidates)).all()
    np.testing.assert_allclose(np.bincount(candidates.ravel()), 4000, rtol=0.06)


def test_packed_blocks_use_one_byte_per_cell():
    features = pa.FixedSizeListArray.from_arrays(np.ones(5000 * 300), 300)
    columns = {
        "features": features,
        "label": np.ones(5000, np.int8),
        "lot": np.arange(5000),
    }
    blocks = list(
        forest._pack([np.array([0.5])] * 300, 50, iter([pa.record_batch(columns)]))
    )
    assert (
        len(blocks) > 1
        and 0 <= sum(block.nbytes for block in blocks) - 5000 * 351 < 100
    )
