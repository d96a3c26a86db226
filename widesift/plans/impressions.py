"""Shared readers and helpers for the training table of offer impressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from widesift.functions.columns import (
    DEFAULT_ROLES,
    NATIVE_NUMERIC_TYPES,
    columns_of_type,
    quote,
)
from widesift.functions.times import truncate_to_day
from widesift.sources.tables import TRAIN, read_table

KEY = DEFAULT_ROLES.key
TARGET = DEFAULT_ROLES.target
CUSTOMER = "id2"
OFFER = "id3"
SHOWN_AT = "id4"
DELIVERED_ON = "id5"
DAY = "impression_day"


def read_training(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the training table and the names of its features."""
    df = parquet_scan(spark, data_dir)
    return df, DEFAULT_ROLES.features(df)


def interest_scores(df: DataFrame) -> list[str]:
    """Return the column names in the ``interest_scores`` feature group."""
    return DEFAULT_ROLES.feature_groups(df).get("interest_scores", [])


def with_day(df: DataFrame) -> DataFrame:
    """Add the impression date, based on event time rather than delivery time."""
    return df.withColumn(DAY, truncate_to_day(col(SHOWN_AT)))


def select_feature_results(df: DataFrame, *columns: str) -> DataFrame:
    """Rename ``column_name`` to ``feature`` and select ``columns`` (all by default)."""
    return df.withColumnRenamed("column_name", "feature").selectExpr(
        *(columns or ["*"])
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full training table; later projections and filters are pushed down to the scan."""
    return read_table(spark, data_dir, TRAIN)


def select_by_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "id"
) -> DataFrame:
    """Read only the columns whose names start with ``prefix`` (the id columns by default)."""
    df = parquet_scan(spark, data_dir)
    return df.selectExpr(
        *(quote(name) for name in df.columns if name.startswith(prefix))
    )


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the columns that are stored as integers or floating-point numbers."""
    df = parquet_scan(spark, data_dir)
    return df.selectExpr(*map(quote, columns_of_type(df, NATIVE_NUMERIC_TYPES)))
