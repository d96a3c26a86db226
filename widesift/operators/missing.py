"""Missing-value statistics by feature group and by preprocessing stage."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, transform, when

from widesift.functions.numbers import count_missing, is_finite, parse_columns_to_array
from widesift.sources.tables import create_local_df, union_all

_MASK_BITS = 63
_STAGE_SCHEMA = "stage string, n_features int, n_cells bigint, n_missing bigint, n_incomplete_rows bigint"


def group_missingness(
    df: DataFrame, groups: Mapping[str, Sequence[str]], by: Sequence[str] = ()
) -> DataFrame:
    """Count each feature group's missing values, and the rows where the whole group is missing.

    Each group uses a column-pruned scan, reduced to one count per row.
    """
    per_row_df = union_all(
        df.select(
            *by,
            lit(group).alias("feature_group"),
            lit(len(columns)).alias("n_columns"),
            count_missing(df, columns).alias("absent"),
        )
        for group, columns in groups.items()
    )
    return per_row_df.groupBy(*by, "feature_group", "n_columns").agg(
        expr("count(*) AS n_rows"),
        expr("sum(absent) AS n_missing"),
        expr("100D * sum(absent) / (count(*) * n_columns) AS missing_pct"),
        expr("count_if(absent = n_columns) AS n_blank_rows"),
    )


def missing_by_stage(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count missing values and incomplete rows at the raw, parsed, cleaned and imputed stages.

    All four stages share one scan. A dropped feature is missing in every row, so a row is complete
    after cleaning exactly when its count of finite values equals the number of retained features.
    Rows are therefore grouped by that count, which gives at most ``len(features) + 1`` groups.
    """
    finite_flags = transform(
        parse_columns_to_array(df, features),
        lambda value: when(is_finite(value), 1).otherwise(0),
    )
    # Use one bit per feature so that each group also tracks which features have a finite value.
    masks = {
        f"mask_{start}": f"aggregate(slice(flags, {start + 1}, {_MASK_BITS}), 0L,"
        " (mask, flag) -> 2 * mask + flag)"
        for start in range(0, len(features), _MASK_BITS)
    }
    finite_per_row = expr(" + ".join(["0", *(f"bit_count({name})" for name in masks)]))
    groups = (
        df.select(
            finite_flags.alias("flags"), count_missing(df, features).alias("absent")
        )
        .selectExpr("absent", *(f"{mask} AS {name}" for name, mask in masks.items()))
        .groupBy(finite_per_row.alias("numbers"))
        .agg(
            expr("count(*) AS n_rows"),
            expr("sum(absent) AS n_absent"),
            expr("count_if(absent > 0) AS n_with_absent"),
            *(bit_or(name).alias(name) for name in masks),
        )
        .collect()
    )
    n_rows = sum(group.n_rows for group in groups)
    n_finite = sum(group.n_rows * group.numbers for group in groups)
    n_retained = sum(
        reduce(or_, (group[name] for group in groups), 0).bit_count() for name in masks
    )

    def build_stage_row(stage: str, n_features: int) -> tuple:
        n_incomplete = sum(
            group.n_rows for group in groups if group.numbers < n_features
        )
        return (
            stage,
            n_features,
            n_features * n_rows,
            n_features * n_rows - n_finite,
            n_incomplete,
        )

    n_raw_missing = sum(group.n_absent for group in groups)
    n_raw_incomplete = sum(group.n_with_absent for group in groups)
    stages = [
        ("raw", len(features), len(features) * n_rows, n_raw_missing, n_raw_incomplete),
        build_stage_row("parsed", len(features)),
        build_stage_row("cleaned", n_retained),
        ("imputed", n_retained, n_retained * n_rows, 0, 0),
    ]
    return create_local_df(df.sparkSession, stages, _STAGE_SCHEMA)
