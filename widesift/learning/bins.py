"""Feature binning with MLlib's tree split thresholds, and blocks of rows indexed by bin."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode

from widesift.functions.arrow_numbers import buffer_batches
from widesift.learning.vectors import Batches, as_array, get_imputation, map_features
from widesift.operators.cells import PACKED
from widesift.session import wide_rows

N_BINS = 32
BLOCK_SCHEMA = "signs binary, common binary, starts binary, members binary"

_SAMPLE_ROWS = 10_000
_TASK_CELLS = 128_000_000
# Row indices within a block must fit in 16 bits.
_BLOCK_ROWS = 60_000
# Aggregate about this many row indices at a time, so the working set stays in the CPU cache.
_STRIDE = 50_000


def find_thresholds(
    df: DataFrame,
    features_col: str,
    n_rows: int,
    seed: int,
    weight: Column | None = None,
) -> list[np.ndarray]:
    """Compute bin thresholds for each feature in ``features_col``, collecting only value counts.

    The thresholds are quantiles of the same sample that MLlib draws from ``df`` with this seed.
    ``weight`` should have low cardinality and must average 1.
    """
    spark = df.sparkSession
    imputation = get_imputation(df, features_col)
    weight = lit(1.0) if weight is None else weight
    features_df = df.select(
        PACKED if imputation else features_col, weight.alias("weight")
    )
    n_features = len(imputation.places if imputation else features_df.first()[0])
    if (fraction := min(_SAMPLE_ROWS / n_rows, 1.0)) < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sample_rdd = features_df._jdf.javaRDD().sample(False, fraction, sample_seed)
        features_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, features_df._jdf.schema()),
            spark,
        )
    feature_array = imputation.array() if imputation else as_array(F.col(features_col))
    nonzero_df = features_df.select(posexplode(feature_array), "weight").filter(
        "col != 0"
    )
    value_counts = nonzero_df.groupBy(*nonzero_df.columns).count().toArrow()
    sorted_counts = value_counts.sort_by(
        [(key, "ascending") for key in nonzero_df.columns]
    )
    features, values, weights, counts = (
        col.to_numpy() for col in sorted_counts.columns
    )
    offsets = np.searchsorted(features, np.arange(1, n_features))
    thresholds = []
    for feature_values, weighted_counts in zip(
        np.split(values, offsets), np.split(weights * counts, offsets)
    ):
        distinct_values, inverse_indices = np.unique(
            feature_values, return_inverse=True
        )
        distribution = distinct_values, np.bincount(
            inverse_indices, weighted_counts
        ).astype(float)
        thresholds.append(
            _compute_split_points(*distribution, fraction * n_rows, min(N_BINS, n_rows))
        )
    return thresholds


def _compute_split_points(
    values: np.ndarray, counts: np.ndarray, n_expected: float, n_bins: int
) -> np.ndarray:
    """Choose midpoints for roughly equal-frequency bins. Uncounted rows are implicit zeros."""
    if (n_zeros := n_expected - counts.sum()) > np.finfo(
        float
    ).eps * counts.sum() * 100:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts, zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    target_count = stride = n_expected / n_bins
    cumulative_counts = np.cumsum(counts).tolist()
    split_points = []
    for midpoint, count_before, count_after in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(count_before - target_count) < abs(count_after - target_count):
            split_points.append(midpoint)
            target_count += stride
    return np.array(split_points)


def bins_per_feature(thresholds: Sequence[np.ndarray]) -> int:
    """Return the maximum bin count of any feature; a large sample can give ``N_BINS + 1``."""
    return max(map(len, thresholds)) + 1


def to_bins(
    thresholds: Sequence[np.ndarray], batches: Batches, block_size: int
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Yield binned ``features`` and the remaining columns in blocks of up to ``block_size`` rows.

    The bin array has shape (features, rows) and is overwritten by the next block.
    """
    bins = np.empty((len(thresholds), block_size), np.uint8)
    passthrough = []
    n_rows = 0
    for batch in batches:
        while len(batch):
            chunk = batch[: block_size - n_rows]
            batch = batch[block_size - n_rows :]
            row_slice = slice(n_rows, n_rows + len(chunk))
            values = chunk["features"].flatten().to_numpy().reshape(-1, len(thresholds))
            for split_points, feature_values, feature_bins in zip(
                thresholds, np.ascontiguousarray(values.T), bins
            ):
                feature_bins[row_slice] = split_points.searchsorted(feature_values)
            # Copy the rows, since a view would keep the whole batch in memory.
            passthrough.append(
                chunk.drop_columns("features").take(np.arange(len(chunk)))
            )
            if not (n_rows := row_slice.stop % block_size):
                yield bins, pa.Table.from_batches(passthrough)
                passthrough = []
    if n_rows:
        yield bins[:, :n_rows], pa.Table.from_batches(passthrough)


def cache_blocks(
    df: DataFrame,
    features_col: str,
    extra_cols: Sequence[Column],
    pack_fn: Callable[[Batches], Batches],
    schema: str,
    n_cells: int,
) -> RDD:
    """Pack rows into blocks with ``pack_fn`` and cache them as an RDD.

    The task count is the smallest multiple of the default parallelism that fits the data. An RDD
    passes cached blocks to Python without conversion and avoids query planning on each pass.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(n_cells / (n_cores * _TASK_CELLS))
    with wide_rows(df.sparkSession):
        blocks_df = map_features(
            df,
            features_col,
            extra_cols,
            lambda batches: buffer_batches(pack_fn(batches)),
            schema,
            n_tasks,
        )
        return blocks_df.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def pack_blocks(thresholds: Sequence[np.ndarray], batches: Batches) -> Batches:
    """Pack rows with a ``features`` array and a ``label`` into one row per ``BinnedBlock``."""
    for bins, rows in to_bins(thresholds, batches, _BLOCK_ROWS):
        yield _pack(bins, rows["label"].to_numpy(), bins_per_feature(thresholds))


def _pack(bins: np.ndarray, labels: np.ndarray, n_bins: int) -> pa.RecordBatch:
    bin_counts = np.array(
        [np.bincount(feature_bins, minlength=n_bins) for feature_bins in bins]
    )
    most_frequent_bins = bin_counts.argmax(axis=1).astype(np.uint8)
    bin_counts[np.arange(len(bins)), most_frequent_bins] = 0
    row_indices = []
    for feature_bins, most_frequent_bin in zip(bins, most_frequent_bins):
        indices = np.flatnonzero(feature_bins != most_frequent_bin)
        row_indices.append(
            indices[feature_bins[indices].argsort(kind="stable")].astype(np.uint16)
        )
    fields = {
        "signs": (2 * labels - 1).astype(np.int8),
        "common": most_frequent_bins,
        "starts": np.append(0, bin_counts.cumsum()).astype(np.int64),
        "members": np.concatenate(row_indices),
    }
    return pa.RecordBatch.from_pydict(
        {name: [array.tobytes()] for name, array in fields.items()}
    )


class BinnedBlock:
    """A block of rows, stored as label ``signs`` and the row indices in each bin of each feature.

    Each feature's most frequent bin is implicit, as it contains all remaining rows. Other entries
    take two bytes each and are the only ones scanned to build a histogram. ``margins`` holds the
    summed predictions of the trees applied to the cached block so far.
    """

    def __init__(
        self,
        signs: bytes,
        common: bytes,
        starts: bytes,
        members: bytes,
        margins: bytes = b"",
    ):
        self.signs = np.frombuffer(signs, np.int8)
        self.margins = np.frombuffer(margins) if margins else None
        self._common = np.frombuffer(common, np.uint8)
        self._starts = np.frombuffer(starts, np.int64)
        self._members = np.frombuffer(members, np.uint16)
        self._width = (len(self._starts) - 1) // len(self._common)
        self._columns: dict[int, np.ndarray] = {}

    def column(self, feature: int) -> np.ndarray:
        """Return each row's bin index for one feature."""
        if feature not in self._columns:
            offsets = self._starts[feature * self._width :][: self._width + 1]
            bins = np.full(len(self.signs), self._common[feature])
            stored_bins = np.arange(self._width, dtype=np.uint8).repeat(
                np.diff(offsets)
            )
            bins[self._members[offsets[0] : offsets[-1]].astype(np.intp)] = stored_bins
            self._columns[feature] = bins
        return self._columns[feature]

    def histogram(self, row_mask: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Count the rows in ``row_mask`` and sum their integer ``values``, by feature and bin."""
        stats = np.zeros((2, len(self._starts) - 1), np.int64)
        n_selected = np.count_nonzero(row_mask)
        chunk_starts = np.flatnonzero(
            np.diff(self._starts[:-1] // _STRIDE, prepend=-1)
        ).tolist()
        # Indices are always in range; mode="wrap" only avoids the slower bounds check.
        for start, end in pairwise([*chunk_starts, stats.shape[1]]):
            row_indices = self._members[self._starts[start] : self._starts[end]]
            offsets = self._starts[start : end + 1] - self._starts[start]
            if n_selected < len(row_mask):
                positions = np.flatnonzero(row_mask.take(row_indices, mode="wrap"))
                row_indices = row_indices.take(positions, mode="wrap")
                offsets = positions.searchsorted(offsets)
            counts, sums = stats[:, start:end]
            counts[:] = offsets[1:] - offsets[:-1]
            selected_values = values.take(row_indices, mode="wrap")
            sums[counts > 0] = np.add.reduceat(
                selected_values, offsets[:-1][counts > 0]
            )
        stats = stats.reshape(2, -1, self._width)
        totals = np.array([[n_selected], [values @ row_mask]])
        stats[:, np.arange(len(self._common)), self._common] = totals - stats.sum(
            axis=2
        )
        return stats
