"""Preprocessed, labelled training examples with train/validation split and fold assignments."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from widesift.errors import DataError
from widesift.functions.columns import DEFAULT_ROLES, Roles, column, require_columns
from widesift.learning.settings import DEFAULT_SETTINGS, Settings
from widesift.learning.vectors import get_imputation, with_vectors
from widesift.operators.cells import PACKED, ParsedTable, parse_table
from widesift.operators.labels import class_sizes, encode_label, require_both_classes
from widesift.operators.preprocessing import (
    FeatureStats,
    Preprocessor,
    feature_stats_from_counts,
)
from widesift.operators.sampling import (
    IDENTITY_COLUMNS,
    ROW_INDEX,
    SAMPLING_ID,
    RandomOrder,
    Lottery,
    stratified_fold,
    stratified_split,
)
from widesift.session import run_concurrently, wide_rows
from widesift.sources.workspace import checkpoint

# A fit runs hundreds of stages over the same partitions. Below about 8 MB per partition, task
# overhead dominates; above 128 MB, tasks come under memory pressure.
_MIN_PARTITION_CELLS = 1_000_000
_MAX_PARTITION_CELLS = 16_000_000
# Round the partition count up to a multiple of this to avoid a final wave with one straggler task.
_TASKS_PER_WAVE = 8
# Smaller tables are fitted by MLlib, which repeatedly reads the vectors, not the packed values.
_MIN_ROWS_FOR_PACKING = 250_000

FIT_CELLS_SETTING = "spark.widesift.fitCellsPerCore"
_MAX_CONCURRENT_FITS = 5


@dataclass(frozen=True)
class Examples:
    """Training rows with ``label``, ``features`` and optional key, ``subset`` and ``fold`` columns.

    ``facts`` holds the feature statistics used to fit the preprocessor, and is empty if one was
    supplied. Large tables also keep the ``PACKED`` column and derive ``features`` from it lazily.
    """

    rows: DataFrame
    preprocessor: Preprocessor
    n_rows: int
    facts: Sequence[FeatureStats] = ()

    @property
    def fits_at_once(self) -> int:
        """The maximum number of concurrent fits on these rows.

        Each fit caches and repeatedly scans its own copy of the rows (four bytes per cell for tree
        models). Copies spill to disk if they do not all fit in memory. The session setting
        ``spark.widesift.fitCellsPerCore`` (default 64 million) controls the memory budget.
        """
        spark = self.rows.sparkSession
        cells_per_core = int(spark.conf.get(FIT_CELLS_SETTING, "64000000"))
        n_cells = self.n_rows * len(self.preprocessor.features)
        return max(
            1,
            min(
                cells_per_core * spark.sparkContext.defaultParallelism // n_cells,
                _MAX_CONCURRENT_FITS,
            ),
        )

    def split(self) -> tuple[DataFrame, DataFrame]:
        """Return the training rows and the validation rows."""
        return self.rows.filter("subset = 'train'"), self.rows.filter(
            "subset = 'validation'"
        )

    def hold_out(self, fold: int) -> tuple[DataFrame, DataFrame]:
        """Return the training rows and the held-out rows for a cross-validation fold."""
        return self.rows.filter(col("fold") != fold), self.rows.filter(
            col("fold") == fold
        )

    def sample(self, df: DataFrame, size: int) -> DataFrame:
        """Sample and checkpoint exactly ``size`` rows of ``df``, or all rows if it has fewer.

        ``df`` is a subset of these examples. Samples are nested: larger ones contain smaller ones.
        """
        [in_sample] = RandomOrder(df, "sample").samples([size])
        sampled_df = df.filter(in_sample).drop(PACKED)
        return checkpoint(
            repartition_deterministically(
                sampled_df, size, len(self.preprocessor.features)
            )
        )

    def restrict(self, features: list[str]) -> "Examples":
        """Select a subset of features, leaving the rows, split and folds unchanged."""
        restricted = self.preprocessor.restrict(features)
        indices = [
            self.preprocessor.features.index(name) for name in restricted.features
        ]
        if imputation := get_imputation(self.rows):
            restricted_imputation = replace(
                imputation, places=[imputation.places[i] for i in indices]
            )
            return Examples(
                with_vectors(self.rows, restricted_imputation), restricted, self.n_rows
            )
        slicer = VectorSlicer(
            inputCol="all_features", outputCol="features", indices=indices
        )
        sliced_df = slicer.transform(
            self.rows.withColumnRenamed("features", "all_features")
        )
        return Examples(sliced_df.drop("all_features"), restricted, self.n_rows)


def as_vectors(df: DataFrame) -> DataFrame:
    """Convert the preprocessed ``features`` array column to a Spark ML vector column."""
    return df.withColumn("features", array_to_vector(col("features")))


def prepare_examples(
    table: DataFrame,
    roles: Roles = DEFAULT_ROLES,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    split: bool = False,
    folds: bool = False,
    preprocessor: Preprocessor | None = None,
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
) -> Examples:
    """Preprocess a raw table's labelled rows in one shuffle and persist them with ``keep``.

    Unless a preprocessor is supplied, imputation medians are computed over the whole table,
    including unlabelled and held-out rows; labels are not used. Features are read and parsed only
    once, since the parsed values are also persisted until the medians are available.
    """
    roles.require_trainable(table)
    spark = table.sparkSession
    keys = roles.keys(table)
    label = encode_label(table, roles)
    features = preprocessor.features if preprocessor else roles.features(table)
    require_columns(table, features, "saved features")
    sampler = Lottery.for_labels(table, roles, settings.seed)

    def parse_and_profile() -> tuple[ParsedTable, list[FeatureStats]]:
        df_with_ids = sampler.identify(table)
        passthrough_cols = [*keys, roles.target, *IDENTITY_COLUMNS]
        if preprocessor:
            return (
                parse_table(
                    df_with_ids, features, passthrough_cols, store=lambda df: df
                ),
                [],
            )
        with wide_rows(spark):
            parsed = parse_table(df_with_ids, features, passthrough_cols, store=keep)
        return parsed, feature_stats_from_counts(parsed.tally, features)

    def assign_splits() -> tuple[int, dict[str, Column]]:
        entries = sampler.entries
        class_counts = class_sizes(entries.select(label.alias("label")))
        require_both_classes(class_counts, at_least=settings.n_folds if folds else 1)
        assignments = {"label": label}
        if split:
            assignments["subset"] = stratified_split(
                entries, label, settings.validation_share
            )
        if folds:
            assignments["fold"] = stratified_fold(entries, label, settings.n_folds)
        return sum(class_counts.values()), assignments

    (n_rows, assignments), (parsed, feature_stats) = run_concurrently(
        spark, [assign_splits, parse_and_profile]
    )
    fitted = preprocessor or Preprocessor.from_facts(feature_stats)
    if not fitted.features:
        raise DataError("No feature holds a number, so there is nothing to learn from")

    n_partitions = _compute_num_partitions(n_rows, len(fitted.features))
    partitioned_df = sampler.deal(parsed.rows.filter(label.isNotNull()), n_partitions)
    df = partitioned_df.sortWithinPartitions(SAMPLING_ID).withColumns(assignments)
    leading_cols = [*map(column, keys), *assignments]
    imputation = fitted.filling(parsed.names)
    with wide_rows(spark):
        if n_rows >= _MIN_ROWS_FOR_PACKING:
            packed_df = keep(df.select(*leading_cols, SAMPLING_ID, ROW_INDEX, PACKED))
            df = with_vectors(packed_df, imputation).select(
                *leading_cols, "features", SAMPLING_ID, ROW_INDEX, PACKED
            )
        else:
            imputed_df = df.select(
                *leading_cols,
                imputation.array().alias("features"),
                SAMPLING_ID,
                ROW_INDEX,
            )
            df = keep(as_vectors(imputed_df))
    return Examples(df, fitted, n_rows, feature_stats)


def repartition_deterministically(
    df: DataFrame, n_rows: int, n_features: int
) -> DataFrame:
    """Repartition and sort preprocessed rows so that partition contents and order are reproducible.

    Tree ensembles sample by partition and row position, so this makes a fit depend only on the
    data, not on its storage layout or the number of executors.
    """
    return df.repartition(
        _compute_num_partitions(n_rows, n_features), ROW_INDEX
    ).sortWithinPartitions(SAMPLING_ID)


def _compute_num_partitions(n_rows: int, n_features: int) -> int:
    n_cells = n_rows * n_features
    n_waves = math.ceil(n_cells / (_TASKS_PER_WAVE * _MAX_PARTITION_CELLS))
    return min(_TASKS_PER_WAVE * n_waves, math.ceil(n_cells / _MIN_PARTITION_CELLS))
