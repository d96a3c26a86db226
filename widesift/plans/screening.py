"""Feature screening reports: correlations and per-feature ROC AUC."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, row_number

from widesift.functions.columns import NATIVE_NUMERIC_TYPES, columns_of_type
from widesift.operators import auc, correlation
from widesift.operators.cells import reindex_by_column, unpivot_numeric
from widesift.operators.labels import filter_labelled_rows
from widesift.plans.impressions import (
    DAY,
    OFFER,
    select_feature_results,
    interest_scores,
    read_training,
    with_day,
)
from widesift.sources.tables import TRAIN, read_table, spread

GENERAL_INTEREST_COLUMN = "f1"

_MATRIX_COLUMNS = ("col_a", "col_b", "n_pairs", "corr")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of native numeric columns using pairwise-complete rows."""
    return _correlate_numeric_columns(spark, data_dir).select(*_MATRIX_COLUMNS)


def high_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first ten highly correlated pairs of native numeric columns."""
    return correlation.top_pairs(
        correlation.filter_strong_pairs(_correlate_numeric_columns(spark, data_dir))
    )


def wide_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of features, parsing them first to include numbers stored as text."""
    train_df, features = read_training(spark, data_dir)
    return correlation.pairwise_correlation(spread(train_df), features).select(
        *_MATRIX_COLUMNS
    )


def correlated_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group redundant features into connected components of highly correlated pairs."""
    train_df, features = read_training(spark, data_dir)
    pairs_df = correlation.pairwise_correlation(spread(train_df), features)
    return correlation.connected_components(
        correlation.filter_strong_pairs(pairs_df), features
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each feature with the label."""
    train_df, features = read_training(spark, data_dir)
    return select_feature_results(
        correlation.label_correlation(filter_labelled_rows(train_df), features)
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each feature used as a score, as a baseline for models."""
    train_df, features = read_training(spark, data_dir)
    scores_df = unpivot_numeric(
        filter_labelled_rows(train_df), features, keep=["label"]
    )
    auc_df = auc.roc_auc(scores_df, "value", by=["column_name"])
    return select_feature_results(
        reindex_by_column(auc_df, features, zero=["n_positive", "n_negative"])
    )


def auc_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-offer ROC AUC of the general interest score as a click predictor."""
    labelled_df = filter_labelled_rows(read_table(spark, data_dir, TRAIN))
    scores_df = unpivot_numeric(
        labelled_df, [GENERAL_INTEREST_COLUMN], keep=[OFFER, "label"]
    )
    return auc.roc_auc(scores_df.filter("value IS NOT NULL"), "value", by=[OFFER])


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each interest score's daily AUC mean and standard deviation, and flag the best."""
    train_df = read_table(spark, data_dir, TRAIN)
    score_cols = interest_scores(train_df)
    dated_df = with_day(filter_labelled_rows(train_df)).filter(f"{DAY} IS NOT NULL")
    daily_auc_df = auc.roc_auc(
        unpivot_numeric(dated_df, score_cols, [DAY, "label"]),
        "value",
        ["column_name", DAY],
    )
    summary_df = reindex_by_column(
        auc.summarise_aucs(daily_auc_df, ["column_name"]), score_cols, ["n_scores"]
    )
    # The window sees only one row per score. Round so that summation order cannot break a tie.
    rank_window = Window.orderBy(
        F.round("auc_mean", 12).desc(),
        array_position(lit(score_cols), col("column_name")),
    )
    return select_feature_results(
        summary_df.withColumn("place", row_number().over(rank_window)),
        "feature",
        "n_scores AS n_days",
        "auc_mean",
        "auc_std",
        "place = 1 AND n_scores > 0 AS is_best",
    )


def _correlate_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = read_table(spark, data_dir, TRAIN)
    return correlation.pairwise_correlation(
        train_df, columns_of_type(train_df, NATIVE_NUMERIC_TYPES)
    )
