"""Profiling reports for checking id columns before using them as join keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from widesift.functions.columns import DEFAULT_ROLES, INTEGRAL_TYPES, columns_of_type
from widesift.operators import identifiers
from widesift.operators.labels import with_label
from widesift.plans.impressions import CUSTOMER, OFFER
from widesift.sources.tables import (
    DATA_TABLES,
    LONG_TABLES,
    OFFERS,
    TRAIN,
    read_tables,
    union_all,
)


def id_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniqueness of each table's id columns to find candidate keys."""
    tables = read_tables(spark, data_dir, DATA_TABLES)
    id_columns = {name: DEFAULT_ROLES.ids(df) for name, df in tables.items()}
    return identifiers.profile_uniqueness(tables, id_columns)


def id_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of rows per integer id to detect duplicate keys and skew."""
    tables = read_tables(spark, data_dir, LONG_TABLES)
    id_columns = {
        name: [
            c
            for c in columns_of_type(df, INTEGRAL_TYPES)
            if DEFAULT_ROLES.role_of(c) == "id"
        ]
        for name, df in tables.items()
    }
    return identifiers.frequency_spectrum(
        identifiers.unpivot_integer_ids(tables, id_columns)
    )


def id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap of customer and offer ids between tables."""
    tables = read_tables(spark, data_dir, DATA_TABLES)
    return union_all(
        identifiers.compute_id_overlap(
            {name: df for name, df in tables.items() if key in df.columns}, key
        )
        for key in (CUSTOMER, OFFER)
    )


def offer_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and customer counts and class balance per offer, including offers never shown."""
    tables = read_tables(spark, data_dir, (TRAIN, OFFERS))
    aggregations = {
        "n_rows": count("*"),
        "n_customers": count_distinct(CUSTOMER),
        "n_labelled": count("label"),
        "n_positive": F.sum("label"),
    }
    # Aggregate first so both sides have one row per offer and hot keys cannot skew the join.
    offer_counts = (
        with_label(tables[TRAIN])
        .groupBy(OFFER)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    catalogue = tables[OFFERS].selectExpr(OFFER, "true AS in_catalog", "industry")
    return (
        catalogue.join(offer_counts, OFFER, "full")
        .fillna({"in_catalog": False, **dict.fromkeys(aggregations, 0)})
        .selectExpr("*", "try_divide(100D * n_positive, n_rows) AS positive_pct")
    )
