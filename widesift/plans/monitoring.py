"""Streaming jobs that read from a data folder.

Each job processes all available data and returns its output table. Rerunning with the same
``output`` resumes from where the previous run stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from widesift.functions.columns import DEFAULT_ROLES
from widesift.learning.artifacts import Scorer, is_saved
from widesift.learning.settings import DEFAULT_SETTINGS, LOGISTIC, Settings
from widesift.operators.cells import reindex_by_column
from widesift.plans.deployment import fit_scorer
from widesift.plans.impressions import (
    CUSTOMER,
    DAY,
    KEY,
    OFFER,
    select_feature_results,
    with_day,
)
from widesift.sources.tables import EVENTS, TEST, TRAIN, UPLOADS, table_path
from widesift.sources.workspace import resolve_output_folder
from widesift.streaming import monitors
from widesift.streaming.distinct_ids import monitor_distinct_ids
from widesift.streaming.scoring import score_stream
from widesift.streaming.sources import EVENT_SCHEMA, UPLOAD_SCHEMA, stream_table


def stream_file_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit uploads as they arrive, keeping daily counts per feed and a list of corrupt files."""
    uploads = stream_table(spark, table_path(data_dir, UPLOADS), UPLOAD_SCHEMA)
    return monitors.monitor_uploads(
        uploads, resolve_output_folder(spark, output, "upload-watch")
    ).catch_up()


def stream_column_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally profile every feature as training rows arrive."""
    stream_df = stream_table(spark, table_path(data_dir, TRAIN))
    features = DEFAULT_ROLES.features(stream_df)
    job = monitors.monitor_features(
        stream_df, features, resolve_output_folder(spark, output, "feature-watch")
    )
    count_columns = ["n_rows", "non_null", "n"]
    profile = reindex_by_column(job.catch_up(), features, zero=count_columns)
    return select_feature_results(
        profile, "feature", *count_columns, "mean", "std", "min_value", "max_value"
    )


def stream_class_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor class balance and unusable labels per impression day, including late data."""
    stream_df = with_day(stream_table(spark, table_path(data_dir, TRAIN)))
    job = monitors.monitor_classes(
        stream_df, [DAY], resolve_output_folder(spark, output, "class-watch")
    )
    return job.catch_up()


def stream_event_id_uniqueness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor hourly id uniqueness in the event log to detect duplicate deliveries."""
    events = stream_table(spark, table_path(data_dir, EVENTS), EVENT_SCHEMA)
    id_columns = {"n_events": "id_event", "n_customers": CUSTOMER, "n_offers": OFFER}
    job = monitor_distinct_ids(
        events, "shown_at", id_columns, resolve_output_folder(spark, output, "id-watch")
    )
    return job.catch_up().selectExpr("*", "n_events / n_rows AS unique_ratio")


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score test rows as they arrive with a saved logistic model.

    The model is fitted on the training table on the first run and reused on restart, so all stored
    scores come from the same model.
    """
    output = resolve_output_folder(spark, output, "live-scores")
    if not is_saved(output, LOGISTIC):
        fit_scorer(spark, data_dir, LOGISTIC, settings).save(spark, output)
    stream_df = stream_table(spark, table_path(data_dir, TEST))
    return score_stream(
        stream_df, Scorer.load(spark, output, LOGISTIC), [KEY], output
    ).catch_up()
