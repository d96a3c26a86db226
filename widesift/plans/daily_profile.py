"""A persisted profile per day and feature, updated incrementally with each batch of rows."""

from pyspark.sql import DataFrame, SparkSession

from widesift.functions.columns import DEFAULT_ROLES
from widesift.operators.batches import build_range_filters
from widesift.operators.cells import unpivot_numeric
from widesift.operators.describe import merge_moments, compute_moments, with_std
from widesift.operators.merged_table import VersionedTable
from widesift.plans.impressions import (
    DAY,
    DELIVERED_ON,
    select_feature_results,
    with_day,
)
from widesift.sources.deliveries import IncrementalBatch, IngestionLog
from widesift.sources.storage import join
from widesift.sources.tables import TRAIN, table_path
from widesift.sources.workspace import resolve_output_folder

_KEYS = [DAY, "column_name"]
_SCHEMA = (
    f"{DAY} date, column_name string, n_rows bigint, non_null bigint, n bigint, mean double,"
    " scatter double, min_value double, max_value double"
)


class DailyProfile:
    """Moments per impression day and feature. They merge exactly, so no row is read twice."""

    def __init__(self, spark: SparkSession, output: str):
        self._table = VersionedTable(spark, join(output, "daily_profile"), _SCHEMA)
        self._log = IngestionLog(spark, join(output, "deliveries"))

    def merge(self, batch_id: str, batch_df: DataFrame) -> None:
        """Upsert moments for new days and late-arriving rows. Idempotent per ``batch_id``."""

        def merge_profiles(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return merge_moments(existing_df.unionByName(updates_df), _KEYS)

        unpivoted_df = unpivot_numeric(
            with_day(batch_df), DEFAULT_ROLES.features(batch_df), keep=[DAY]
        )
        self._table.merge(
            batch_id, compute_moments(unpivoted_df, _KEYS), merge_profiles
        )

    def catch_up(self, source_path: str, n_batches: int = 3) -> None:
        """Merge the files added to the table at ``source_path`` since the last call.

        Each set of files is merged by delivery day in ``n_batches`` steps, and an interrupted run
        resumes. If a merged file was modified or deleted, its rows cannot be retracted, so the
        profile is rebuilt from the whole table.
        """
        for batch in self._log.due(source_path):
            self._merge_delivery(batch, n_batches)

    def _merge_delivery(self, batch: IncrementalBatch, n_batches: int) -> None:
        if batch.starts_anew:
            self._table.merge(
                f"{batch.number}-reset",
                batch.rows,
                lambda existing_df, _: existing_df.limit(0),
            )
        for name, condition in build_range_filters(
            batch.rows, DELIVERED_ON, n_batches
        ).items():
            self.merge(f"{batch.number}-{name}", batch.rows.filter(condition))

    def read(self) -> DataFrame:
        """Return the stored profile."""
        metrics = ("n_rows", "n", "mean", "std", "min_value", "max_value")
        return select_feature_results(
            with_std(self._table.read()), DAY, "feature", *metrics
        )


def incremental_profile_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bring the stored daily profile up to date with the training table, and return it."""
    profile = DailyProfile(spark, resolve_output_folder(spark, output, "daily-profile"))
    profile.catch_up(table_path(data_dir, TRAIN))
    return profile.read()
