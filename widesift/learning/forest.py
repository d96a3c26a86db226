"""A histogram-based random forest estimator for large tables that returns an MLlib model.

MLlib caches one object per row at four bytes per cell, and every partition shuffles a histogram of
doubles for every open node. This implementation uses one byte per cell and grows all trees by one
level per pass: map tasks count rows by node, class, feature and bin, the histograms are shuffled by
tree, and reduce tasks merge them and choose the splits. Only the splits are collected.

Counts are integers, and sampling depends only on the seed and each row's position in its partition,
so results are independent of the number of cores and of task completion order.
"""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasProbabilityCol,
    HasSeed,
    HasWeightCol,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

from widesift.functions.arrow_numbers import to_list_array
from widesift.learning.bins import (
    bins_per_feature,
    cache_blocks,
    find_thresholds,
    to_bins,
)
from widesift.learning.vectors import Batches
from widesift.sources.storage import HadoopPath, join
from widesift.sources.tables import create_local_df, write_tables
from widesift.sources.workspace import resolve_output_folder

# A task holds the histograms for a whole tree level. They double per level: 10 MB at this depth.
MAX_DEPTH = 12

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_BLOCK_SCHEMA = "labels binary, draws binary, bins binary"
# A block of about this many bytes stays in the CPU cache while it is scanned for one tree.
_BLOCK_CELLS = 1_000_000
# On a large table, the number of times a row appears in a bootstrap sample follows Poisson(1).
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
_NODE_DTYPE = np.dtype(
    [
        ("counts", "i8", 2),
        ("gain", "f8"),
        ("feature", "i4"),
        ("last_left", "u1"),
        ("left", "i4"),
    ]
)
_MAX_BIN_INDEX = 255


@dataclass(frozen=True)
class _ForestParams:
    """Parameters shared by all trees in a fit; ``weights`` holds the two class weights."""

    n_trees: int
    n_features: int
    n_bins: int
    weights: np.ndarray
    seed: int

    def candidates(self, tree_id: int, level: int, n_nodes: int) -> np.ndarray:
        """Sample the candidate split features for each open node in a tree level."""
        rng = np.random.default_rng([self.seed, tree_id, level])
        n_candidates = math.ceil(math.sqrt(self.n_features))
        sampled = np.empty((n_candidates, n_nodes), np.intp)
        # Floyd's algorithm for sampling without replacement, vectorised across nodes.
        for i, max_index in enumerate(
            range(self.n_features - n_candidates, self.n_features)
        ):
            indices = rng.integers(0, max_index + 1, n_nodes)
            sampled[i] = np.where(
                (sampled[:i] == indices).any(axis=0), max_index, indices
            )
        return rng.permuted(sampled, axis=0).T.copy()


@dataclass(frozen=True)
class _Tree:
    """A tree's ``nodes`` in level order; ``open`` indexes the nodes that may still be split.

    A right child is stored directly after its left sibling. A leaf is its own left child and routes
    every bin to the left.
    """

    nodes: np.ndarray
    open: np.ndarray


class HistogramForest(
    Estimator, HasFeaturesCol, HasLabelCol, HasWeightCol, HasProbabilityCol, HasSeed
):
    """Fits a random forest classifier with Gini impurity and square-root feature subsets.

    Labels must be 0 and 1, with one weight per class. Binning, splitting and pruning follow MLlib's
    rules, but the same seed gives different bootstrap samples and feature subsets than in MLlib.
    """

    numTrees = Param(Params._dummy(), "numTrees", "trees to grow", TypeConverters.toInt)
    maxDepth = Param(
        Params._dummy(), "maxDepth", "levels of splits", TypeConverters.toInt
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(numTrees=20, maxDepth=5, weightCol="weight", seed=0)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        if not 1 <= (depth := self.getOrDefault(self.maxDepth)) <= MAX_DEPTH:
            raise ValueError(f"The depth must lie from 1 to {MAX_DEPTH}, not {depth}")
        features_col = self.getFeaturesCol()
        seed = self.getSeed()
        label = col(self.getLabelCol()).cast("tinyint").alias("label")
        weight = col(self.getWeightCol()).cast("double")
        classes = sorted(dataset.groupBy(label, weight).count().take(3))
        if [row.label for row in classes] != [0, 1]:
            raise ValueError("The labels must be 0 and 1, with one weight each")
        _, weights, class_counts = zip(*classes)
        thresholds = find_thresholds(
            dataset, features_col, sum(class_counts), seed, weight
        )
        n_trees = self.getOrDefault(self.numTrees)
        n_cells = sum(class_counts) * len(thresholds)
        shape = n_trees, len(thresholds), bins_per_feature(thresholds)
        forest_params = _ForestParams(*shape, np.array(weights), seed % 2**64)

        extra_cols = [
            label,
            xxhash64(lit(seed), monotonically_increasing_id()).alias("lot"),
        ]
        pack = partial(_pack, thresholds, n_trees)
        blocks = cache_blocks(
            dataset, features_col, extra_cols, pack, _BLOCK_SCHEMA, n_cells
        )
        try:
            trees = _grow(blocks, forest_params, depth)
        finally:
            blocks.unpersist()
        model = _to_mllib_model(
            dataset.sparkSession, self.uid, trees, forest_params, thresholds
        )
        for param, value in self.extractParamMap().items():
            model.set(model.getParam(param.name), value)
        return model


def bootstrap_draws(row_seeds: np.ndarray, n_trees: int) -> np.ndarray:
    """Return bootstrap counts per tree and row, using SplitMix64 on the 64-bit ``row_seeds``."""
    increments = np.arange(1, n_trees + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    hashes = row_seeds.view(np.uint64) + increments[:, None]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return _POISSON_CDF.searchsorted(hashes / 2.0**64).astype(np.uint8)


def _pack(thresholds: Sequence[np.ndarray], n_trees: int, batches: Batches) -> Batches:
    """Pack rows into blocks of labels, per-tree bootstrap counts and row-major bin indices."""
    rows_per_block = max(_BLOCK_CELLS // len(thresholds), 1_000)
    for bins, rows in to_bins(thresholds, batches, rows_per_block):
        arrays = {
            "labels": rows["label"].to_numpy(),
            "draws": bootstrap_draws(rows["lot"].to_numpy(), n_trees),
            "bins": bins.T,
        }
        yield pa.RecordBatch.from_pydict(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _grow(blocks: RDD, growth: _ForestParams, max_depth: int) -> list[np.ndarray]:
    """Grow all trees with one pass per level and return each tree's nodes after pruning."""
    sc = blocks.context
    trees = dict.fromkeys(
        range(growth.n_trees), _Tree(_make_leaves(0, 1), np.zeros(1, np.intp))
    )
    for level in range(max_depth):
        if not (
            active_trees := {
                tree_id: tree for tree_id, tree in trees.items() if len(tree.open)
            }
        ):
            break
        broadcast_trees = sc.broadcast(active_trees)

        def run_step(step, partition, broadcast_trees=broadcast_trees, level=level):
            return step(growth, level, broadcast_trees.value, partition)

        histograms = blocks.mapPartitions(partial(run_step, _count))
        by_tree = histograms.partitionBy(min(growth.n_trees, sc.defaultParallelism))
        try:
            trees |= by_tree.mapPartitions(
                partial(run_step, _grow_level)
            ).collectAsMap()
        finally:
            broadcast_trees.destroy()
    return [_prune(tree.nodes, growth.weights) for tree in trees.values()]


def _make_leaves(first_id: int, count: int) -> np.ndarray:
    nodes = np.zeros(count, _NODE_DTYPE)
    nodes["last_left"], nodes["left"] = _MAX_BIN_INDEX, np.arange(
        first_id, first_id + count
    )
    return nodes


def _count(
    growth: _ForestParams,
    level: int,
    trees: Mapping[int, _Tree],
    blocks: Iterable[tuple],
) -> Iterator[tuple[int, bytes]]:
    """Count a partition's sampled rows by open node, class, candidate feature and bin, per tree."""
    decoded_blocks = [
        [np.frombuffer(buffer, np.uint8) for buffer in block] for block in blocks
    ]
    for tree_id, tree in trees.items():
        candidates = growth.candidates(tree_id, level, len(tree.open))
        feature, left = (
            tree.nodes[name].astype(np.intp) for name in ("feature", "left")
        )
        last_left = tree.nodes["last_left"].copy()
        node_to_slot = np.full(len(tree.nodes), -1)
        node_to_slot[tree.open] = np.arange(len(tree.open))
        n_candidates = candidates.shape[1]
        counts = np.zeros(len(tree.open) * 2 * n_candidates * growth.n_bins, np.int32)
        histogram_offsets = np.arange(0, len(counts), growth.n_bins).reshape(
            -1, n_candidates
        )
        for labels, draws, bins in decoded_blocks:
            sample_counts = draws.reshape(growth.n_trees, -1)[tree_id]
            rows = np.flatnonzero(sample_counts > 0)
            row_offsets = rows * growth.n_features
            node_ids = np.zeros_like(rows)
            for _ in range(level):
                node_ids = left.take(node_ids) + (
                    bins.take(row_offsets + feature.take(node_ids))
                    > last_left.take(node_ids)
                )
            slots = node_to_slot.take(node_ids)
            is_open = slots >= 0
            rows = rows[is_open]
            row_offsets = row_offsets[is_open]
            slots = slots[is_open]
            indices = candidates.take(slots, axis=0)
            indices += row_offsets[:, None]
            candidate_bins = bins.take(indices, mode="clip")
            histogram_offsets.take(
                2 * slots + labels.take(rows), axis=0, out=indices, mode="clip"
            )
            indices += candidate_bins
            np.add.at(
                counts,
                indices.reshape(-1),
                sample_counts.take(rows).astype(np.int32).repeat(n_candidates),
            )
        yield tree_id, pa.compress(counts, "zstd", asbytes=True)


def _grow_level(
    growth: _ForestParams,
    level: int,
    trees: Mapping[int, _Tree],
    counted: Iterable[tuple[int, bytes]],
) -> Iterator[tuple[int, _Tree]]:
    """Merge partial histograms incrementally, then grow each of their trees by one level."""
    histograms, candidates = {}, {}
    for tree_id, compressed in counted:
        if tree_id not in histograms:
            candidates[tree_id] = growth.candidates(
                tree_id, level, len(trees[tree_id].open)
            )
            n_nodes, n_candidates = candidates[tree_id].shape
            histograms[tree_id] = np.zeros(
                (n_nodes, 2, n_candidates, growth.n_bins), np.int64
            )
        histogram = histograms[tree_id].reshape(-1)
        histogram += np.frombuffer(
            pa.decompress(compressed, 4 * histogram.size, "zstd"), np.int32
        )
    for tree_id, features in candidates.items():
        yield tree_id, _split_open_nodes(
            trees[tree_id], histograms.pop(tree_id), features, growth.weights
        )


def _split_open_nodes(
    tree: _Tree, counts: np.ndarray, candidates: np.ndarray, weights: np.ndarray
) -> _Tree:
    """Apply the highest-gain split to each open node; ties go to the first candidate."""
    n_nodes, _, _, n_bins = counts.shape
    slots, split_indices = np.nonzero(counts.any(axis=1).reshape(n_nodes, -1))
    cumulative = counts.cumsum(axis=3, out=counts).reshape(n_nodes, 2, -1)
    totals = cumulative[:, :, -1]
    left_counts = cumulative[slots, :, split_indices]
    gains = np.zeros((n_nodes, cumulative.shape[2]))
    gains[slots, split_indices] = _gini_gains(
        left_counts, totals[slots] - left_counts, weights
    )
    slots = np.flatnonzero(gains.any(axis=1))
    split_indices = gains.argmax(axis=1)[slots]

    nodes = tree.nodes.copy()
    parent_ids = tree.open[slots]
    children = _make_leaves(len(nodes), 2 * len(slots))
    children["counts"][::2] = cumulative[slots, :, split_indices]
    children["counts"][1::2] = totals[slots] - cumulative[slots, :, split_indices]
    nodes["counts"][tree.open] = totals
    nodes["gain"][parent_ids] = gains[slots, split_indices]
    nodes["feature"][parent_ids] = candidates[slots, split_indices // n_bins]
    nodes["last_left"][parent_ids] = split_indices % n_bins
    nodes["left"][parent_ids] = children["left"][::2]
    impure_children = np.flatnonzero(children["counts"].all(axis=1))
    return _Tree(np.concatenate([nodes, children]), len(nodes) + impure_children)


def _gini_gains(left: np.ndarray, right: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each split's Gini gain, which is exactly zero if class proportions are unchanged."""
    left = left.astype(float)
    right = right.astype(float)
    determinant = (left[:, 0] * right[:, 1] - left[:, 1] * right[:, 0]) * weights.prod()
    left_weight = left @ weights
    right_weight = right @ weights
    numerator = 2 * np.square(determinant / (left_weight + right_weight))
    return np.divide(
        numerator,
        left_weight * right_weight,
        out=np.zeros_like(determinant),
        where=determinant != 0,
    )


def _prune(nodes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Collapse each subtree whose leaves all predict the same class into a leaf, as MLlib does."""
    left = nodes["left"].tolist()
    is_split = (nodes["gain"] > 0).tolist()
    predictions = (nodes["counts"] * weights).argmax(axis=1).tolist()
    keep_mask = np.ones(len(nodes), bool)
    for node_id in np.flatnonzero(is_split)[::-1].tolist():
        left_id = left[node_id]
        right_id = left[node_id] + 1
        if (
            not (is_split[left_id] or is_split[right_id])
            and predictions[left_id] == predictions[right_id]
        ):
            is_split[node_id] = keep_mask[left_id] = keep_mask[right_id] = False
    pruned = nodes.copy()
    pruned["gain"] *= is_split
    pruned["left"] = (keep_mask.cumsum() - 1)[left]
    return pruned[keep_mask]


def _node_table(
    nodes: np.ndarray, weights: np.ndarray, threshold_matrix: np.ndarray
) -> pa.StructArray:
    """Convert a tree's nodes to MLlib's saved model schema, with -1 for a leaf's unused fields."""
    is_split = nodes["gain"] > 0
    stats = nodes["counts"] * weights
    proportions = stats / stats.sum(axis=1, keepdims=True)
    thresholds = threshold_matrix[
        nodes["feature"][is_split], nodes["last_left"][is_split]
    ]
    offsets = np.append(0, is_split.cumsum()).astype(np.int32)

    def make_struct(**fields) -> pa.StructArray:
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return make_struct(
        id=np.arange(len(nodes), dtype=np.int32),
        prediction=stats.argmax(axis=1).astype(float),
        impurity=1 - np.square(proportions).sum(axis=1),
        impurityStats=to_list_array(stats),
        rawCount=nodes["counts"].sum(axis=1),
        gain=np.where(is_split, nodes["gain"], -1),
        leftChild=np.where(is_split, nodes["left"], -1),
        rightChild=np.where(is_split, nodes["left"] + 1, -1),
        split=make_struct(
            featureIndex=np.where(is_split, nodes["feature"], -1),
            leftCategoriesOrThreshold=pa.ListArray.from_arrays(offsets, thresholds),
            numCategories=np.full(len(nodes), -1, np.int32),
        ),
    )


def _to_mllib_model(
    spark: SparkSession,
    uid: str,
    trees: Sequence[np.ndarray],
    growth: _ForestParams,
    thresholds: Sequence[np.ndarray],
) -> RandomForestClassificationModel:
    """Save the trees in MLlib's format and load them, as there are too many nodes to pass singly."""

    def build_metadata(
        class_name: str, model_uid: str, params: dict, **extra_metadata
    ) -> dict:
        header = {
            "class": f"org.apache.spark.ml.classification.{class_name}",
            "uid": model_uid,
        }
        version = {"timestamp": 0, "sparkVersion": spark.version}
        return (
            header
            | version
            | {"paramMap": params, "defaultParamMap": {}}
            | extra_metadata
        )

    threshold_matrix = np.array(
        [np.pad(edges, (0, growth.n_bins - len(edges))) for edges in thresholds]
    )
    tree_ids = np.arange(len(trees), dtype=np.int32).repeat(
        [len(nodes) for nodes in trees]
    )
    node_data = pa.concat_arrays(
        [_node_table(nodes, growth.weights, threshold_matrix) for nodes in trees]
    )
    build_tree_metadata = partial(build_metadata, "DecisionTreeClassificationModel")
    tree_metadata = [
        (i, json.dumps(build_tree_metadata(f"{uid}_{i}", {})), 1.0)
        for i in range(len(trees))
    ]
    params = {
        "impurity": "gini",
        "featureSubsetStrategy": "sqrt",
        "numTrees": len(trees),
    }
    extra_metadata = {
        "numFeatures": growth.n_features,
        "numClasses": 2,
        "numTrees": len(trees),
    }
    forest_metadata = build_metadata(
        "RandomForestClassificationModel", uid, params, **extra_metadata
    )

    model_dir = resolve_output_folder(spark, None, "forest")
    try:
        write_tables(
            model_dir,
            data=spark.createDataFrame(
                pa.table({"treeID": tree_ids, "nodeData": node_data})
            ),
            treesMetadata=create_local_df(spark, tree_metadata, _TREE_METADATA_SCHEMA),
        )
        HadoopPath(spark, join(model_dir, "metadata", "part-00000")).write_record(
            forest_metadata
        )
        return RandomForestClassificationModel.load(model_dir)
    finally:
        HadoopPath(spark, model_dir).remove()
