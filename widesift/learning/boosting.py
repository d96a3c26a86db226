"""Gradient-boosted trees for large row counts, as a Spark ML estimator that returns an MLlib model.

Each level of each tree requires a full pass over the data. MLlib caches four bytes per value and
scans every value on each pass. This implementation reads compact ``BinnedBlock``s and uses
histogram subtraction: only the smaller of two sibling nodes is aggregated, and the other is
derived from their parent. Tasks build histograms by feature and bin, Spark merges them, and splits
are selected from the totals.

Residuals are summed as integers, so results do not depend on task completion order.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasProbabilityCol,
    HasSeed,
    HasStepSize,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from widesift.learning.bins import (
    BLOCK_SCHEMA,
    BinnedBlock,
    cache_blocks,
    find_thresholds,
    pack_blocks,
)

# Node ids must fit in one byte.
MAX_DEPTH = 7

_ROOT_NODE = 1
# Maximum number of histograms merged by a single reducer.
_FAN_IN = 100
# Re-cache margins after this many trees, so that a pass never reapplies all earlier trees.
_MAX_RECENT_TREES = 4
# Each re-cache lengthens the lineage, so fits with many iterations re-cache less often.
_MAX_CACHES = 16


@dataclass
class _Tree:
    """A regression tree in which node k has children 2k and 2k + 1.

    ``splits`` maps each internal node to (feature, last left bin, gain), parents first.
    ``totals`` maps each node to (row count, residual sum).
    """

    weight: float
    splits: dict[int, tuple[int, int, float]] = field(default_factory=dict)
    totals: dict[int, tuple[int, float]] = field(default_factory=dict)

    def nodes(self, block: BinnedBlock) -> np.ndarray:
        """Return the leaf node id of each row."""
        node_ids = np.full(len(block.signs), _ROOT_NODE, np.uint8)
        for node, (feature, split_bin, _) in self.splits.items():
            goes_right = (block.column(feature) > split_bin).view(np.uint8)
            node_ids += (node_ids == node).view(np.uint8) * (node_ids + goes_right)
        return node_ids

    def steps(self, block: BinnedBlock) -> np.ndarray:
        """Return this tree's weighted contribution to each row's margin."""
        node_values = np.zeros(max(self.totals) + 1)
        for node, (count, residual_sum) in self.totals.items():
            node_values[node] = residual_sum / count * self.weight
        return node_values.take(self.nodes(block))


class HistogramBoosting(
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasProbabilityCol,
    HasMaxIter,
    HasStepSize,
    HasSeed,
):
    """Fits the same trees as an unweighted ``GBTClassifier`` with the same parameters.

    Ties in gain go to the first split, whereas MLlib's choice depends on floating-point rounding.
    """

    maxDepth = Param(
        Params._dummy(), "maxDepth", "levels of splits", TypeConverters.toInt
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(maxIter=20, maxDepth=5, stepSize=0.1, seed=0)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        if not 1 <= (depth := self.getOrDefault(self.maxDepth)) <= MAX_DEPTH:
            raise ValueError(f"The depth must lie from 1 to {MAX_DEPTH}, not {depth}")
        spark = dataset.sparkSession
        features_col = self.getFeaturesCol()
        label = col(self.getLabelCol()).cast("tinyint").alias("label")
        n_rows = dataset.count()
        thresholds = find_thresholds(dataset, features_col, n_rows, self.getSeed())
        pack_fn = partial(pack_blocks, thresholds)
        n_cells = n_rows * len(thresholds)
        blocks = cache_blocks(
            dataset, features_col, [label], pack_fn, BLOCK_SCHEMA, n_cells
        )
        # Residuals are in [-4, 4], so with this fixed-point unit their sum fits in 63 bits.
        unit = 2.0 ** (n_rows.bit_length() - 60)
        weights = [self.getStepSize() if i else 1.0 for i in range(self.getMaxIter())]
        trees, squares = _boost(blocks, weights, depth, unit)
        model = _to_mllib_model(spark, self.uid, trees, squares, thresholds)
        for param, value in self.extractParamMap().items():
            model.set(model.getParam(param.name), value)
        return model


def _boost(
    blocks: RDD, weights: Sequence[float], depth: int, unit: float
) -> tuple[list[_Tree], np.ndarray]:
    """Fit one tree per weight and return the trees with their sums of squared residuals.

    The cached blocks are unpersisted on exit.
    """
    trees, recent, cached_rdds = [], [], [blocks]
    cache_interval = max(_MAX_RECENT_TREES, math.ceil(len(weights) / _MAX_CACHES))
    try:
        for weight in weights:
            if len(recent) == cache_interval:
                updated_blocks = cached_rdds[-1].map(
                    partial(_update_block_margins, recent)
                )
                cached_rdds.append(
                    updated_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                recent = []
            trees.append(_grow(cached_rdds[-1], recent, weight, depth, unit))
            recent.append(trees[-1])
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
        return trees, _sum_over_blocks(
            cached_rdds[-1], partial(_sum_squared_residuals, trees)
        )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _compute_margins(recent: Sequence[_Tree], block: BinnedBlock) -> np.ndarray | None:
    """Add the recent trees' predictions to the block's margins; ``None`` before the first tree."""
    margins = block.margins
    for tree in recent:
        margins = tree.steps(block) + (0 if margins is None else margins)
    return margins


def _update_block_margins(recent: Sequence[_Tree], parts: tuple) -> tuple:
    signs, common, starts, members, *_ = parts
    return (
        signs,
        common,
        starts,
        members,
        _compute_margins(recent, BinnedBlock(*parts)).tobytes(),
    )


def _sum_over_blocks(
    blocks: RDD, map_fn: Callable[[BinnedBlock], np.ndarray]
) -> np.ndarray:
    reduce_depth = max(math.ceil(math.log(blocks.getNumPartitions(), _FAN_IN)), 1)
    return blocks.map(lambda parts: map_fn(BinnedBlock(*parts))).treeReduce(
        add, reduce_depth
    )


def _grow(
    blocks: RDD, recent: Sequence[_Tree], weight: float, depth: int, unit: float
) -> _Tree:
    """Fit one tree to the residuals of the current ensemble, with one pass per level."""
    tree, nodes_to_scan, histograms = _Tree(weight), [_ROOT_NODE], {}
    for _ in range(depth):
        merged_histograms = _sum_over_blocks(
            blocks, partial(_compute_histograms, recent, tree, nodes_to_scan, unit)
        )
        parent_histograms, histograms, nodes_to_scan = (
            histograms,
            dict(zip(nodes_to_scan, merged_histograms)),
            [],
        )
        if parent_histograms:
            histograms |= {
                node ^ 1: parent_histograms[node // 2] - hist
                for node, hist in histograms.items()
            }
        for node, histogram in histograms.items():
            left = histogram.cumsum(axis=2)
            right = left[:, :, -1:] - left
            node_stats, gains = {node: left[:, 0, -1]}, _variance_gains(
                left, right
            ) * unit**2
            feature, split_bin = map(int, np.unravel_index(gains.argmax(), gains.shape))
            if gains[feature, split_bin] > np.finfo(float).eps:
                tree.splits[node] = feature, split_bin, float(gains[feature, split_bin])
                node_stats |= {
                    2 * node: left[:, feature, split_bin],
                    2 * node + 1: right[:, feature, split_bin],
                }
                nodes_to_scan.append(
                    2 * node
                    + int(right[0, feature, split_bin] < left[0, feature, split_bin])
                )
            tree.totals |= {
                node_id: (int(n), float(total * unit))
                for node_id, (n, total) in node_stats.items()
            }
        if not nodes_to_scan:
            break
    return tree


def _variance_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the variance reduction of each split, or zero if either child is empty."""
    (n_left, sum_left), (n_right, sum_right) = left.astype(float), right.astype(float)
    mean_diff = sum_left / np.maximum(n_left, 1) - sum_right / np.maximum(n_right, 1)
    return n_left * n_right * np.square(mean_diff / (n_left + n_right))


def _compute_residuals(block: BinnedBlock, margins: np.ndarray | None) -> np.ndarray:
    """Return the negative gradient of log loss, for margins that are half the log odds.

    The first tree has no prior margins, so it is fitted directly to the -1/+1 labels.
    """
    if margins is None:
        return block.signs.astype(float)
    with np.errstate(over="ignore"):
        return 4.0 * block.signs / (1 + np.exp(2.0 * block.signs * margins))


def _compute_histograms(
    recent: Sequence[_Tree],
    tree: _Tree,
    nodes: Sequence[int],
    unit: float,
    block: BinnedBlock,
) -> np.ndarray:
    """Build histograms of row counts and quantized residual sums for the given nodes."""
    residuals = _compute_residuals(block, _compute_margins(recent, block))
    quantized_residuals = np.rint(residuals / unit).astype(np.int64)
    node_ids = tree.nodes(block)
    return np.stack(
        [block.histogram(node_ids == node, quantized_residuals) for node in nodes]
    )


def _sum_squared_residuals(trees: Sequence[_Tree], block: BinnedBlock) -> np.ndarray:
    """Sum the squared residuals by tree and node, for the impurities stored in the model."""
    margins = None
    squares = np.zeros((len(trees), 2 << MAX_DEPTH))
    for tree, sum_squares in zip(trees, squares):
        sum_squares += np.bincount(
            tree.nodes(block),
            np.square(_compute_residuals(block, margins)),
            len(sum_squares),
        )
        for node in reversed(tree.splits):
            sum_squares[node] = sum_squares[2 * node] + sum_squares[2 * node + 1]
        margins = tree.steps(block) + (0 if margins is None else margins)
    return squares


def _to_mllib_model(
    spark: SparkSession,
    uid: str,
    trees: Sequence[_Tree],
    squares: np.ndarray,
    thresholds: Sequence[np.ndarray],
) -> GBTClassificationModel:
    """Convert the trees to a native MLlib model for scoring, explanation and persistence."""
    gateway = spark.sparkContext._gateway
    spark_pkg = spark._jvm.org.apache.spark
    tree_pkg = spark_pkg.ml.tree
    tree_model_cls = spark_pkg.ml.regression.DecisionTreeRegressionModel
    leaf_node_cls = tree_pkg.LeafNode
    internal_node_cls = tree_pkg.InternalNode
    split_cls = tree_pkg.ContinuousSplit
    variance_cls = spark_pkg.mllib.tree.impurity.VarianceCalculator
    java_double = gateway.jvm.double

    def to_java_array(element_type, items: Sequence):
        java_array = gateway.new_array(element_type, len(items))
        for i, item in enumerate(items):
            java_array[i] = item
        return java_array

    def build_node(tree: _Tree, sum_squares: np.ndarray, node: int):
        count, residual_sum = tree.totals[node]
        stats = variance_cls(
            to_java_array(
                java_double, [float(count), residual_sum, float(sum_squares[node])]
            ),
            count,
        )
        if node not in tree.splits:
            return leaf_node_cls(residual_sum / count, stats.calculate(), stats)
        feature, split_bin, gain = tree.splits[node]
        children = [
            build_node(tree, sum_squares, child) for child in (2 * node, 2 * node + 1)
        ]
        java_split = split_cls(feature, float(thresholds[feature][split_bin]))
        return internal_node_cls(
            residual_sum / count, stats.calculate(), gain, *children, java_split, stats
        )

    java_trees = [
        tree_model_cls(build_node(*pair, _ROOT_NODE), len(thresholds))
        for pair in zip(trees, squares)
    ]
    model_args = to_java_array(tree_model_cls, java_trees), to_java_array(
        java_double, [tree.weight for tree in trees]
    )
    gbt_model_cls = spark_pkg.ml.classification.GBTClassificationModel
    return GBTClassificationModel(gbt_model_cls(uid, *model_args, len(thresholds), 2))
