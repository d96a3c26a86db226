"""Column profiles on raw values: completeness, cardinality, frequent values and sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit
from pyspark.sql.types import NumericType

from widesift.functions.columns import (
    DEFAULT_ROLES,
    NATIVE_NUMERIC_TYPES,
    NESTED_TYPES,
    TEXT_TYPES,
    Roles,
    column_types,
    columns_of_type,
    quote,
    type_name,
)
from widesift.functions.numbers import percent
from widesift.functions.sizes import logical_bytes_sql
from widesift.operators.cells import (
    BLOCK_WIDTH,
    reindex_by_column,
    unpivot,
    value_counts,
)
from widesift.operators.ordering import running_totals, top_per_group
from widesift.sources.tables import create_local_df, union_all
from widesift.sources.workspace import checkpoint

NUMERIC_PERCENT = 80

_RAW_VALUE = "coalesce(text, CAST(stored AS STRING)) AS raw_value"


def exceeds_numeric_threshold(count_col: str, total_col: str) -> Column:
    """Test whether a count is strictly more than 80% of a total, using integer arithmetic."""
    return expr(f"100 * {count_col} > {NUMERIC_PERCENT} * {total_col}")


def column_catalogue(table: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """List each column's position, type, role and feature group without scanning the data."""
    group_by_column = {
        name: group
        for group, columns in roles.groups(table).items()
        for name in columns
    }
    rows = [
        (
            name,
            position,
            type_name(data_type),
            roles.role_of(name),
            group_by_column.get(name),
            isinstance(data_type, NATIVE_NUMERIC_TYPES),
        )
        for position, (name, data_type) in enumerate(
            column_types(table).items(), start=1
        )
    ]
    return create_local_df(
        table.sparkSession,
        rows,
        "column_name string, column_position int, type_name string, column_role string,"
        " feature_group string, is_numeric boolean",
    )


def profile_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile columns of any type with one scan and one shuffle of their distinct values.

    Each column gets ``n_rows``, ``non_null``, ``missing_pct``, an exact ``n_distinct`` (null for
    nested types) and ``n_parsed``. ``is_numeric_text`` flags text columns that mostly parse as
    numbers, and ``text_min`` and ``text_max`` give their range. ``native_min`` and ``native_max``
    give the range of columns with a numeric type.
    """
    stats_df = (
        value_counts(table, columns)
        .groupBy("column_name")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(n) FILTER (WHERE is_present) AS non_null"),
            expr("count_if(is_present) AS n_distinct"),
            expr("sum(n) FILTER (WHERE parsed IS NOT NULL) AS n_parsed"),
            expr("min(parsed) AS lowest"),
            expr("max(parsed) AS highest"),
        )
    )

    def has_type(data_types: tuple[type, ...]) -> Column:
        return col("column_name").isin(
            sorted(set(columns_of_type(table, data_types)) & set(columns))
        )

    return (
        reindex_by_column(
            stats_df, columns, zero=["n_rows", "non_null", "n_distinct", "n_parsed"]
        )
        .withColumns(
            {
                "is_numeric_text": has_type(TEXT_TYPES)
                & exceeds_numeric_threshold("n_parsed", "non_null"),
                "is_native": has_type((NumericType,)),
                "is_nested": has_type(NESTED_TYPES),
            }
        )
        .selectExpr(
            "column_name",
            "n_rows",
            "non_null",
            "try_divide(100D * (n_rows - non_null), n_rows) AS missing_pct",
            "IF(is_nested, NULL, n_distinct) AS n_distinct",
            "n_parsed",
            "is_numeric_text",
            "IF(is_numeric_text, lowest, NULL) AS text_min",
            "IF(is_numeric_text, highest, NULL) AS text_max",
            "IF(is_native, lowest, NULL) AS native_min",
            "IF(is_native, highest, NULL) AS native_max",
        )
    )


def profile_groups(
    table: DataFrame, roles: Roles = DEFAULT_ROLES, max_columns: int | None = 3
) -> DataFrame:
    """Report each group's size and profile its first ``max_columns`` columns (all if ``None``)."""
    members = [
        (group, name, len(columns))
        for group, columns in roles.groups(table).items()
        for name in columns[:max_columns]
    ]
    members_df = create_local_df(
        table.sparkSession,
        members,
        "feature_group string, column_name string, n_columns int",
    )
    profile_df = profile_columns(
        table, list(dict.fromkeys(name for _, name, _ in members))
    )
    return members_df.join(profile_df, "column_name").selectExpr(
        *members_df.columns,
        "non_null",
        "missing_pct",
        "n_distinct",
        "text_min AS min_value",
        "text_max AS max_value",
    )


def summarise_target(table: DataFrame, target: str) -> DataFrame:
    """Report the target's completeness and whether it is numeric; empty if the column is absent."""
    data_type = column_types(table).get(target)
    return profile_columns(table, [] if data_type is None else [target]).select(
        lit(type_name(data_type)).alias("type_name"),
        "n_rows",
        expr("n_rows - non_null AS n_missing"),
        "n_parsed",
        exceeds_numeric_threshold("n_parsed", "n_rows").alias("is_numeric"),
    )


def value_distribution(table: DataFrame, column_name: str) -> DataFrame:
    """Count and rank a column's non-missing values. The denominator includes missing values."""
    counts_df = value_counts(table, [column_name]).selectExpr(_RAW_VALUE, "n")
    ranked_df = running_totals(
        counts_df,
        by=[],
        order=[desc("n"), "raw_value"],
        sums={"rows": col("n"), "values": expr("IF(raw_value IS NULL, 0, 1)")},
    )
    return ranked_df.filter("raw_value IS NOT NULL").selectExpr(
        f"raw_value AS {quote(column_name)}",
        "n AS n_rows",
        "100D * n / rows_total AS pct",
        "CAST(values_before + 1 AS INT) AS value_rank",
    )


def frequent_values(
    table: DataFrame, columns: Sequence[str], limit: int = 10
) -> DataFrame:
    """List each column's most frequent non-missing values, breaking ties lexicographically."""
    return frequent_values_from_counts(
        value_counts(table, columns), table.count(), limit
    )


def frequent_values_from_counts(
    counts_df: DataFrame, n_rows: int, limit: int = 10
) -> DataFrame:
    """Like ``frequent_values``, but from the ``value_counts`` of a table with ``n_rows`` rows."""
    non_missing_df = counts_df.filter("is_present")
    top_df = _top_values(
        non_missing_df.selectExpr("column_name", _RAW_VALUE, "n AS n_rows"), limit
    )
    return top_df.withColumn("pct", percent(col("n_rows"), lit(n_rows)))


def parse_failures(
    table: DataFrame, columns: Sequence[str], limit: int = 10
) -> DataFrame:
    """List each column's most frequent unparseable values and its total parse failure count."""
    counts_df = value_counts(table, columns).filter("is_present")
    # The predicate depends on the count, so it is evaluated per distinct value instead of being
    # pushed down to every cell.
    failures_df = checkpoint(
        counts_df.selectExpr(
            "column_name", _RAW_VALUE, "IF(parsed IS NULL, n, 0) AS n_rows"
        ).filter("n_rows > 0")
    )
    totals_df = failures_df.groupBy("column_name").agg(
        F.sum("n_rows").alias("column_failures")
    )
    return _top_values(failures_df, limit).join(totals_df, "column_name")


def _top_values(counts_df: DataFrame, limit: int) -> DataFrame:
    order = [desc("n_rows"), "raw_value"]
    top_df = top_per_group(counts_df, ["column_name"], order, limit, rank="value_rank")
    return top_df.select("column_name", "value_rank", "raw_value", "n_rows")


def logical_sizes(table: DataFrame) -> DataFrame:
    """Compute per-column ``n_rows``, ``total_bytes`` and ``max_bytes``, shuffling only aggregates."""
    size_exprs = {
        name: logical_bytes_sql(quote(name), data_type)
        for name, data_type in column_types(table).items()
    }
    sizes_df = (
        unpivot(table, size_exprs, "BIGINT")
        .groupBy("column_name")
        .agg(
            count("*").alias("n_rows"),
            F.sum("cell").alias("total_bytes"),
            F.max("cell").alias("max_bytes"),
        )
    )
    return reindex_by_column(
        sizes_df, table.columns, zero=["n_rows", "total_bytes", "max_bytes"]
    )


def loaded_size(table: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``total_bytes``, aggregated during column-pruned scans."""
    size_exprs = [
        logical_bytes_sql(quote(name), data_type)
        for name, data_type in column_types(table).items()
    ]
    blocks = (
        size_exprs[start : start + BLOCK_WIDTH]
        for start in range(0, len(size_exprs), BLOCK_WIDTH)
    )
    block_totals_df = union_all(
        table.selectExpr(
            "count(*) AS n_rows", f"sum({' + '.join(block)}) AS total_bytes"
        )
        for block in blocks
    )
    return block_totals_df.selectExpr(
        "max(n_rows) AS n_rows", "sum(total_bytes) AS total_bytes"
    )
