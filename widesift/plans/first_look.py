"""Overview report for one table, in long format: section, subject, metric and value."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from widesift.functions.columns import (
    DEFAULT_ROLES,
    NATIVE_NUMERIC_TYPES,
    NESTED_TYPES,
    Roles,
    columns_of_type,
)
from widesift.functions.numbers import finite
from widesift.operators import correlation
from widesift.operators.cells import value_counts
from widesift.operators.describe import STATISTICS, histogram_from_counts, describe
from widesift.operators.profile import (
    NUMERIC_PERCENT,
    frequent_values_from_counts,
    profile_columns,
)
from widesift.session import run_concurrently
from widesift.sources.tables import (
    JOB_ERRORS,
    TRAIN,
    get_read_failure_reason,
    read_table,
    create_local_df,
    union_all,
    find_unreadable_columns,
    write_tables,
)
from widesift.sources.workspace import checkpoint, resolve_output_folder

COLUMNS_PER_GROUP = 3

_REPORT_SCHEMA = "section string, subject string, metric string, metric_value double"


def write_overview_report(
    table: DataFrame, table_name: str, output: str, roles: Roles = DEFAULT_ROLES
) -> DataFrame:
    """Report a table's shape, target, column groups, ID uniqueness and strong correlations.

    Writes ``report`` and ``skipped_columns`` and returns the report. A column that cannot be
    profiled is listed with the reason, and sections with no applicable columns are omitted.
    """
    nested_reason = "Nested values are counted but not compared"
    skip_reasons = dict.fromkeys(columns_of_type(table, NESTED_TYPES), nested_reason)
    # Counting reads every footer, so file-level corruption fails here.
    n_rows = table.count()
    try:
        report = checkpoint(
            _build_report(table, table_name, n_rows, roles, unreadable=())
        )
    except JOB_ERRORS as error:
        if not get_read_failure_reason(error):
            raise
        unreadable = find_unreadable_columns(table, table.columns)
        report = _build_report(table, table_name, n_rows, roles, unreadable)
        skip_reasons |= unreadable
    skipped_df = create_local_df(
        table.sparkSession, skip_reasons.items(), "column_name string, reason string"
    )
    return write_tables(
        output, report=report.hint("rebalance"), skipped_columns=skipped_df
    )["report"]


def profile_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the overview report for the full training table."""
    table = read_table(spark, data_dir, TRAIN)
    return write_overview_report(
        table, TRAIN, resolve_output_folder(spark, output, "first-look")
    )


def _build_report(
    table: DataFrame,
    table_name: str,
    n_rows: int,
    roles: Roles,
    unreadable: Collection[str],
) -> DataFrame:
    spark = table.sparkSession
    groups = roles.groups(table)
    id_cols = roles.ids(table)
    preview_cols = [
        column
        for group_cols in groups.values()
        for column in group_cols[:COLUMNS_PER_GROUP]
    ]
    profile_cols = [
        column
        for column in dict.fromkeys([*preview_cols, *id_cols])
        if column not in unreadable
    ]
    comparable_df = table.drop(*unreadable, *columns_of_type(table, NESTED_TYPES))

    profile, target_sections, correlation_sections = run_concurrently(
        spark,
        [
            partial(checkpoint, profile_columns(table, profile_cols)),
            partial(_target_sections, comparable_df, roles.target, n_rows),
            partial(_correlation_sections, comparable_df),
        ],
    )
    summary_rows = [
        ("shape", table_name, "n_rows", n_rows),
        ("shape", table_name, "n_columns", len(table.columns)),
        *(
            ("group", group, "n_columns", len(group_cols))
            for group, group_cols in groups.items()
        ),
    ]
    sections = [
        create_local_df(spark, summary_rows, _REPORT_SCHEMA),
        *_column_sections(profile, preview_cols, id_cols),
        *target_sections,
        *correlation_sections,
    ]
    return union_all(sections).filter("metric_value IS NOT NULL")


def _column_sections(
    profile: DataFrame, preview_cols: list[str], id_cols: list[str]
) -> list[DataFrame]:
    stats = profile.selectExpr(
        "*",
        "text_min AS min_value",
        "text_max AS max_value",
        "try_divide(n_distinct, n_rows) AS unique_ratio",
    )
    name = col("column_name")
    column_metrics = ["non_null", "missing_pct", "n_distinct", "min_value", "max_value"]
    id_metrics = ["n_distinct", "unique_ratio"]
    return [
        _build_section(
            "column",
            stats.filter(name.isin(preview_cols)),
            "column_name",
            column_metrics,
        ),
        _build_section(
            "id", stats.filter(name.isin(id_cols)), "column_name", id_metrics
        ),
    ]


def _target_sections(table: DataFrame, target: str, n_rows: int) -> list[DataFrame]:
    """Derive all target metrics from a single value-count aggregation."""
    if target not in table.columns:
        return []
    counts = checkpoint(value_counts(table, [target]))
    n_missing, n_parsed = counts.selectExpr(
        "coalesce(sum(n) FILTER (WHERE NOT is_present), 0)",
        "coalesce(sum(n) FILTER (WHERE parsed IS NOT NULL), 0)",
    ).first()
    missing_count_rows = [("target", target, "n_missing", n_missing)]
    sections = [
        create_local_df(table.sparkSession, missing_count_rows, _REPORT_SCHEMA),
        _build_section(
            "target_value",
            frequent_values_from_counts(counts, n_rows),
            "raw_value",
            ["n_rows", "pct"],
        ),
    ]
    if 100 * n_parsed > NUMERIC_PERCENT * n_rows:
        grouped_by_value = counts.groupBy(
            "column_name", finite(col("parsed")).alias("value")
        )
        numeric_counts = grouped_by_value.agg(F.sum("n").alias("weight"))
        sections += [
            _build_section(
                "target_stats",
                describe(numeric_counts, ["column_name"]),
                "column_name",
                STATISTICS,
            ),
            _build_section(
                "target_histogram",
                histogram_from_counts(numeric_counts),
                "bin_number",
                ["n_rows"],
            ),
        ]
    return sections


def _correlation_sections(table: DataFrame) -> list[DataFrame]:
    numeric_cols = columns_of_type(table, NATIVE_NUMERIC_TYPES)
    if len(numeric_cols) < 2:
        return []
    strong_pairs = correlation.filter_strong_pairs(
        correlation.pairwise_correlation(table, numeric_cols)
    )
    top_pairs = checkpoint(correlation.top_pairs(strong_pairs))
    return [
        _build_section("correlation", top_pairs, "concat(col_a, '|', col_b)", ["corr"])
    ]


def _build_section(
    section_name: str, stats: DataFrame, subject_expr: str, metrics: Sequence[str]
) -> DataFrame:
    return stats.selectExpr(
        f"'{section_name}' AS section",
        f"CAST({subject_expr} AS STRING) AS subject",
        *(f"CAST({metric} AS DOUBLE) AS {metric}" for metric in metrics),
    ).unpivot(["section", "subject"], None, "metric", "metric_value")
