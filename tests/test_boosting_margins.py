"""Test that boosting caches margins, so later iterations cost no more than earlier ones."""

from tests.test_boosting import assert_same_model
from widesift.learning import boosting
from widesift.learning.examples import as_vectors


def test_boosting_applies_only_recent_trees_and_unpersists_blocks(spark, monkeypatch):
    tree_counts = []
    seen_blocks = set()
    original_grow = boosting._grow

    def grow_spy(blocks, recent_trees, *args):
        tree_counts.append(len(recent_trees))
        seen_blocks.add(blocks)
        return original_grow(blocks, recent_trees, *args)

    monkeypatch.setattr(boosting, "_grow", grow_spy)
    df = spark.range(0, 2000, 1, 2).selectExpr(
        "array(randn(1), randn(20)) features",
        "INT(features[0] + features[1] > randn(40)) label",
    )
    assert_same_model(as_vectors(df), maxIter=10, maxDepth=2)
    assert len(tree_counts) == 10 and max(tree_counts) < 5
    assert not any(blocks.is_cached for blocks in seen_blocks)
