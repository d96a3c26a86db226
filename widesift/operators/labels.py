"""Binary label encoding, class balancing and row validation."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, transform, when

from widesift.errors import DataError
from widesift.functions.columns import (
    DEFAULT_ROLES,
    Roles,
    column,
    literal,
    require_columns_absent,
)
from widesift.functions.numbers import (
    array_from_sql,
    binary_label,
    parsed,
    parse_columns_to_array,
)

VALIDATION_COLUMNS = ("label_problem", "n_infinite", "first_infinite")


def encode_label(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> Column:
    """Encode the target as 0 for the negative class, 1 for the positive, and null otherwise."""
    return binary_label(df, roles.target, roles.labels)


def with_label(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Add a ``label`` column computed by ``encode_label``."""
    return df.withColumn("label", encode_label(df, roles))


def filter_labelled_rows(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Add the ``label`` column and drop the rows where it is null."""
    return with_label(df, roles).filter("label IS NOT NULL")


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count of each class present in the data."""
    return dict(df.filter("label IN (0, 1)").groupBy("label").count().collect())


def require_both_classes(class_counts: Mapping[int, int], at_least: int = 1) -> None:
    """Raise ``DataError`` if either class has fewer than ``at_least`` rows."""
    n_negative = class_counts.get(0, 0)
    n_positive = class_counts.get(1, 0)
    if min(n_negative, n_positive) < at_least:
        raise DataError(
            f"Both classes must be present, with at least {at_least} row(s) each;"
            f" found {n_negative} negative and {n_positive} positive"
        )


def balanced_weight(class_counts: Mapping[int, int]) -> Column:
    """Return sample weights that sum to the row count and give each class equal total weight."""
    n_rows = sum(class_counts.values())
    weight = lit(None).cast("double")
    for label, count in class_counts.items():
        weight = when(
            col("label") == label, n_rows / (len(class_counts) * count)
        ).otherwise(weight)
    return weight


def label_counts(
    df: DataFrame, by: Sequence[str], roles: Roles = DEFAULT_ROLES
) -> DataFrame:
    """Count positive, negative, missing and invalid labels per group. Supports streaming."""
    label = encode_label(df, roles)
    target = column(roles.target)
    labels_df = df.select(*by, label.alias("label"), target.alias("target"))
    return labels_df.groupBy(*by).agg(
        expr("count(*) AS n_rows"),
        expr("count_if(label = 1) AS n_positive"),
        expr("count_if(label = 0) AS n_negative"),
        expr("count_if(target IS NULL) AS n_missing"),
        expr("count(target) - count(label) AS n_invalid"),
        expr("100D * count_if(label = 1) / count(*) AS positive_pct"),
    )


def with_validation_errors(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Add the ``VALIDATION_COLUMNS``, which report label errors and infinite feature values."""
    roles.require_trainable(df)
    require_columns_absent(df, VALIDATION_COLUMNS)
    features = roles.features(df)
    target = parsed(df, roles.target)
    label_error = (
        when(column(roles.target).isNull(), "missing")
        .when(target.isNull(), "not_numeric")
        .when(encode_label(df, roles).isNull(), "not_binary")
    )
    infinite_flags = transform(
        parse_columns_to_array(df, features),
        lambda value: F.abs(value).eqNullSafe(math.inf),
    )
    n_infinite = expr("size(array_remove(_infinite, false))")
    first_index = expr("CAST(array_position(_infinite, true) AS INT) - 1")
    first_infinite = get(array_from_sql(map(literal, features)), first_index)
    validation_cols = dict(
        zip(VALIDATION_COLUMNS, (label_error, n_infinite, first_infinite))
    )
    return (
        df.withColumn("_infinite", infinite_flags)
        .withColumns(validation_cols)
        .drop("_infinite")
    )
