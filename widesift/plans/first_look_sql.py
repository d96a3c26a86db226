"""DuckDB SQL for the ``first_look`` result, built as a union of its section queries."""

from widesift.plans.distributions_sql import HISTOGRAM, NUMERIC_DESCRIBE
from widesift.plans.impressions_sql import columns
from widesift.plans.keys_sql import ID_UNIQUENESS
from widesift.plans.profiling_sql import (
    CLASS_DISTRIBUTION,
    GROUP_PROFILE,
    TARGET_SUMMARY,
)
from widesift.plans.screening_sql import HIGH_CORRELATION_PAIRS

_SHAPE = (
    f"SELECT count(*) AS n_rows, (SELECT count(*) FROM {columns('train_data')}) AS n_columns"
    " FROM train_data"
)
_NUMERIC_TARGET = f"column_name = 'y' AND (SELECT is_numeric FROM ({TARGET_SUMMARY}))"


def _section_sql(
    section: str, source: str, subject: str, metrics: str, where: str = "true"
) -> str:
    metric_names = metrics.split()
    metric_values = ", ".join(f"{name}::DOUBLE" for name in metric_names)
    return f"""
        SELECT DISTINCT '{section}' AS section, ({subject})::VARCHAR AS subject,
            unnest({metric_names}) AS metric, unnest([{metric_values}]) AS metric_value
        FROM ({source}) WHERE {where}"""


_SECTIONS = [
    _section_sql("shape", _SHAPE, "'train_data'", "n_rows n_columns"),
    _section_sql("target", TARGET_SUMMARY, "'y'", "n_missing"),
    _section_sql(
        "target_value", CLASS_DISTRIBUTION, "y", "n_rows pct", "value_rank <= 10"
    ),
    _section_sql(
        "target_stats",
        NUMERIC_DESCRIBE,
        "column_name",
        "n mean std min_value q1 median q3 max_value",
        _NUMERIC_TARGET,
    ),
    _section_sql(
        "target_histogram", HISTOGRAM, "bin_number", "n_rows", _NUMERIC_TARGET
    ),
    _section_sql("group", GROUP_PROFILE, "feature_group", "n_columns"),
    _section_sql(
        "column",
        GROUP_PROFILE,
        "column_name",
        "non_null missing_pct n_distinct min_value max_value",
    ),
    _section_sql(
        "id",
        ID_UNIQUENESS,
        "column_name",
        "n_distinct unique_ratio",
        "table_name = 'train_data'",
    ),
    _section_sql(
        "correlation", HIGH_CORRELATION_PAIRS, "col_a || '|' || col_b", "corr"
    ),
]

FIRST_LOOK = (
    f"SELECT * FROM ({' UNION ALL '.join(_SECTIONS)}) WHERE metric_value IS NOT NULL"
)
