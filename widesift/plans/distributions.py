"""Reports on numeric distributions: overall, by class, by merchant and between tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from widesift.operators import describe
from widesift.operators.cells import reindex_by_column, unpivot_numeric
from widesift.operators.drift import compare_features
from widesift.operators.labels import filter_labelled_rows
from widesift.plans.impressions import TARGET, select_feature_results, read_training
from widesift.sources.tables import TEST, TRANSACTIONS, read_table


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the target and every feature: count, mean, stddev, min, max and exact quartiles."""
    table, features = read_training(spark, data_dir)
    column_names = [TARGET, *features]
    stats = reindex_by_column(
        describe.describe_columns(table, column_names), column_names, zero=["n"]
    )
    return stats.select("column_name", *describe.STATISTICS)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the target and every feature into 30 equal-width bins for plotting."""
    table, features = read_training(spark, data_dir)
    return describe.histogram(unpivot_numeric(table, [TARGET, *features]))


def profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature between clicked and unclicked impressions."""
    table, features = read_training(spark, data_dir)
    stats = describe.describe_columns(
        filter_labelled_rows(table), features, by=["label"]
    )
    return select_feature_results(
        stats, "feature", "label", "n", "missing_pct", "mean", "median", "std"
    )


def train_test_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's training and test profiles to detect drift."""
    table, features = read_training(spark, data_dir)
    return compare_features(table, read_table(spark, data_dir, TEST), features)


def transaction_amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe transaction amounts per merchant with exact quartiles, regardless of group size."""
    group_cols = ["id_merchant"]
    transactions = read_table(spark, data_dir, TRANSACTIONS)
    amounts = transactions.select(
        *group_cols, col("amount").cast("double").alias("value")
    )
    return describe.describe(describe.tally(amounts, group_cols), group_cols).drop(
        "missing_pct"
    )
