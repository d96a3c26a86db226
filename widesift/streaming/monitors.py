"""Streaming jobs that incrementally update summary tables.

Rows count towards their event-time day or hour however late they arrive, so no monitor uses a
watermark. Spark's state store therefore holds only state bounded by the number of days or features;
state that grows with the row count is stored in Parquet. Each table tracks the batches merged into
it, so a batch replayed after a restart is not counted twice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from widesift.functions.columns import DEFAULT_ROLES, Roles
from widesift.operators.cells import unpivot_numeric
from widesift.operators.describe import compute_moments, with_std
from widesift.operators.files import PATH_COLUMNS, aggregate_footers, parquet_uploads
from widesift.operators.labels import label_counts
from widesift.operators.merged_table import VersionedTable
from widesift.sources.parquet_files import read_footers
from widesift.sources.storage import join
from widesift.sources.tables import write_table

_DAILY_UPLOADS_KEYS = ["feed", "upload_day"]
_DAILY_UPLOADS_SCHEMA = (
    "feed string, upload_day date, n_files bigint, size_bytes bigint, n_unreadable bigint,"
    " n_rows bigint, n_row_groups bigint"
)


@dataclass(frozen=True)
class StreamJob:
    """A stream writer with its sink and checkpoint configured, and a reader for its output."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a query that runs until stopped, with ``every`` as its trigger interval."""
        return self.writer.trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run, then stop and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def create_checkpointed_writer(
    df: DataFrame, output: str, name: str
) -> DataStreamWriter:
    """Create a stream writer with its checkpoint location next to the output table ``name``."""
    return df.writeStream.option(
        "checkpointLocation", join(output, f"{name}_checkpoint")
    )


def monitor_classes(
    df: DataFrame, group_cols: Sequence[str], output: str, roles: Roles = DEFAULT_ROLES
) -> StreamJob:
    """Maintain ``class_counts``: positive, negative, missing and invalid label counts per group."""
    return _upsert_changes(
        label_counts(df, group_cols, roles), group_cols, output, "class_counts"
    )


def monitor_features(df: DataFrame, features: Sequence[str], output: str) -> StreamJob:
    """Maintain ``feature_profile``: counts, mean, standard deviation, min and max per feature."""
    group_cols = ["column_name"]
    profile_df = with_std(compute_moments(unpivot_numeric(df, features), group_cols))
    return _upsert_changes(profile_df, group_cols, output, "feature_profile")


def monitor_uploads(uploads_df: DataFrame, output: str) -> StreamJob:
    """Maintain ``daily_uploads`` per feed, and record each corrupt file once in ``quarantine``."""
    daily_table = VersionedTable(
        uploads_df.sparkSession, join(output, "daily_uploads"), _DAILY_UPLOADS_SCHEMA
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            corrupt_df = batch.filter("status != 'ok'").select(
                "file_id", *PATH_COLUMNS, "modified_at", "error"
            )
            write_table(corrupt_df, join(output, "quarantine"), f"batch={batch_id}")
            daily_table.add(
                batch_id,
                aggregate_footers(batch, _DAILY_UPLOADS_KEYS),
                _DAILY_UPLOADS_KEYS,
            )
        finally:
            batch.unpersist()

    footers_df = read_footers(parquet_uploads(uploads_df))
    with_day_df = footers_df.withColumn("upload_day", to_date("modified_at"))
    return StreamJob(
        create_checkpointed_writer(with_day_df, output, "daily_uploads").foreachBatch(
            write_batch
        ),
        daily_table.read,
    )


def _upsert_changes(
    agg_df: DataFrame, keys: Sequence[str], output: str, name: str
) -> StreamJob:
    """Build a job that upserts the changed groups of a streaming aggregate in each micro-batch."""
    table = VersionedTable(
        agg_df.sparkSession, join(output, name), agg_df.schema.toNullable()
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has_merged(batch_id):
            # A replayed batch must still be evaluated, or its state is never committed.
            updates_df.write.format("noop").mode("append").save()
        table.upsert(batch_id, updates_df, keys)

    writer = (
        create_checkpointed_writer(agg_df, output, name)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return StreamJob(writer, table.read)
