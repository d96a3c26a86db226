"""Profiling reports on raw values: target, completeness, cardinality and parse failures."""

from pyspark.sql import DataFrame, SparkSession

from widesift.functions.columns import DEFAULT_ROLES, TEXT_TYPES, columns_of_type
from widesift.operators import profile
from widesift.operators.missing import group_missingness
from widesift.plans.impressions import DAY, TARGET, with_day
from widesift.sources.tables import (
    EVENTS,
    OFFERS,
    TRAIN,
    TRANSACTIONS,
    for_each_table,
    read_table,
)

_COMPLETENESS_COLUMNS = ("column_name", "non_null", "missing_pct", "n_distinct")


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the target's type, its missing count and whether it is mostly numeric."""
    return profile.summarise_target(read_table(spark, data_dir, TRAIN), TARGET)


def target_is_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the target's numeric parse rate over all rows and whether it exceeds 80%."""
    return target_summary(spark, data_dir).selectExpr(
        "try_divide(100D * n_parsed, n_rows) AS parsed_pct", "is_numeric"
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw target value to show class balance and unexpected labels."""
    return profile.value_distribution(read_table(spark, data_dir, TRAIN), TARGET)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent values of the target and of each text feature."""
    train_df = read_table(spark, data_dir, TRAIN)
    return profile.frequent_values(train_df, columns_of_type(train_df, TEXT_TYPES))


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent values in each text column that fail numeric parsing."""
    train_df = read_table(spark, data_dir, TRAIN)
    return profile.parse_failures(train_df, columns_of_type(train_df, TEXT_TYPES))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness and the exact distinct count for each column of the training table."""
    train_df = read_table(spark, data_dir, TRAIN)
    return profile.profile_columns(train_df, train_df.columns).select(
        *_COMPLETENESS_COLUMNS
    )


def numeric_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each text column holds numeric data and, if so, its value range."""
    train_df = read_table(spark, data_dir, TRAIN)
    return profile.profile_columns(
        train_df, columns_of_type(train_df, TEXT_TYPES)
    ).selectExpr(
        "column_name",
        "non_null",
        "n_parsed",
        "is_numeric_text AS is_numeric",
        "text_min AS min_value",
        "text_max AS max_value",
    )


def numeric_text_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of each text column that holds numeric data."""
    numeric_df = numeric_text_columns(spark, data_dir).filter("is_numeric")
    return numeric_df.select("column_name", "min_value", "max_value")


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each column group and profile its first three columns."""
    return profile.profile_groups(read_table(spark, data_dir, TRAIN))


def feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and completeness of each column group, including ids and the target."""
    train_df = read_table(spark, data_dir, TRAIN)
    return group_missingness(train_df, DEFAULT_ROLES.groups(train_df))


def daily_group_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feature group and day to detect upstream outages."""
    train_df = read_table(spark, data_dir, TRAIN)
    groups = DEFAULT_ROLES.feature_groups(train_df)
    return group_missingness(with_day(train_df), groups, by=[DAY]).drop("n_columns")


def side_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event, transaction and offer tables, including numeric column ranges."""

    def profile_table(df: DataFrame) -> DataFrame:
        return profile.profile_columns(df, df.columns).selectExpr(
            *_COMPLETENESS_COLUMNS, "native_min AS min_value", "native_max AS max_value"
        )

    return for_each_table(
        spark, data_dir, (EVENTS, TRANSACTIONS, OFFERS), profile_table
    )
