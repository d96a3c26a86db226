"""DuckDB reference queries for the ``profiling`` reports."""

from widesift.plans.impressions_sql import (
    ALL_CELLS,
    GROUP,
    unpivot_sql,
    unpivot_tables_sql,
    parsed,
)

_COMPLETENESS_METRICS = """count(raw) AS non_null, 100 * (count(*) - count(raw)) / count(*) AS missing_pct,
    count(DISTINCT raw) AS n_distinct"""
_IS_NUMERIC_TEXT = "column_type = 'VARCHAR' AND 5 * count(parsed) > 4 * count(raw)"
_TEXT_RANGE = f"""CASE WHEN {_IS_NUMERIC_TEXT} THEN min(parsed) END AS min_value,
    CASE WHEN {_IS_NUMERIC_TEXT} THEN max(parsed) END AS max_value"""
_VALUE_RANK = (
    "row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw)::INT"
)
_DATED_CELLS = unpivot_sql(
    "train_data", "id.*|y|f.*", line="row_number() OVER ()", impression_day="id4::DATE"
)
_MISSING_PER_ROW = f"""(
    SELECT impression_day, {GROUP} AS feature_group, count(*)::INT AS n_columns,
        count(*) - count(raw) AS gaps
    FROM {_DATED_CELLS}
    GROUP BY line, impression_day, feature_group
)"""
_MISSING_TOTALS = """count(*) AS n_rows, sum(gaps)::BIGINT AS n_missing,
    100 * sum(gaps) / sum(n_columns) AS missing_pct,
    count(*) FILTER (gaps = n_columns) AS n_blank_rows"""

TARGET_SUMMARY = f"""
SELECT 'string' AS type_name, count(*) AS n_rows, count(*) - count(y) AS n_missing,
    count({parsed("y")}) AS n_parsed, 5 * n_parsed > 4 * n_rows AS is_numeric
FROM train_data
"""

TARGET_IS_NUMERIC = f"""
SELECT 100 * n_parsed / n_rows AS parsed_pct, is_numeric FROM ({TARGET_SUMMARY})
"""

CLASS_DISTRIBUTION = """
SELECT y, count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM train_data) AS pct,
    row_number() OVER (ORDER BY count(*) DESC, y)::INT AS value_rank
FROM train_data WHERE y IS NOT NULL GROUP BY y
"""

TOP_VALUES = f"""
SELECT column_name, {_VALUE_RANK} AS value_rank, raw AS raw_value, count(*) AS n_rows,
    100 * count(*) / (SELECT count(*) FROM train_data) AS pct
FROM {ALL_CELLS} WHERE column_type = 'VARCHAR' AND raw IS NOT NULL
GROUP BY column_name, raw QUALIFY value_rank <= 10
"""

UNPARSED_VALUES = f"""
SELECT column_name, {_VALUE_RANK} AS value_rank, raw AS raw_value, count(*) AS n_rows,
    sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS column_failures
FROM {ALL_CELLS} WHERE column_type = 'VARCHAR' AND raw IS NOT NULL AND parsed IS NULL
GROUP BY column_name, raw QUALIFY value_rank <= 10
"""

COLUMN_PROFILE = (
    f"SELECT column_name, {_COMPLETENESS_METRICS} FROM {ALL_CELLS} GROUP BY column_name"
)

NUMERIC_TEXT_COLUMNS = f"""
SELECT column_name, count(raw) AS non_null, count(parsed) AS n_parsed,
    {_IS_NUMERIC_TEXT} AS is_numeric, {_TEXT_RANGE}
FROM {ALL_CELLS} WHERE column_type = 'VARCHAR' GROUP BY column_name, column_type
"""

NUMERIC_TEXT_RANGE = f"""
SELECT column_name, min_value, max_value FROM ({NUMERIC_TEXT_COLUMNS}) WHERE is_numeric
"""

GROUP_PROFILE = f"""
SELECT feature_group, column_name, count(*) OVER (PARTITION BY feature_group)::INT AS n_columns,
    {_COMPLETENESS_METRICS}, {_TEXT_RANGE}
FROM (SELECT *, {GROUP} AS feature_group FROM {ALL_CELLS}) WHERE feature_group IS NOT NULL
GROUP BY feature_group, column_name, column_type, position
QUALIFY row_number() OVER (PARTITION BY feature_group ORDER BY position) <= 3
"""

FEATURE_GROUPS = f"SELECT feature_group, n_columns, {_MISSING_TOTALS} FROM {_MISSING_PER_ROW} GROUP BY ALL"

DAILY_GROUP_MISSINGNESS = f"""
SELECT impression_day, feature_group, {_MISSING_TOTALS}
FROM {_MISSING_PER_ROW} WHERE feature_group NOT IN ('ids', 'target') GROUP BY ALL
"""

SIDE_TABLE_PROFILE = f"""
SELECT table_name, column_name, count(raw) AS non_null,
    100 * (count(*) - count(raw)) / count(*) AS missing_pct,
    CASE WHEN column_type NOT SIMILAR TO 'STRUCT.*|.*]' THEN count(DISTINCT raw) END AS n_distinct,
    min(amount) AS min_value, max(amount) AS max_value
FROM (
    SELECT *, CASE WHEN column_type = 'FLOAT' THEN raw::FLOAT::DOUBLE
                   WHEN column_type SIMILAR TO 'INTEGER|BIGINT|DOUBLE|DECIMAL.*' THEN parsed
              END AS amount
    FROM {unpivot_tables_sql(["offer_events", "card_transactions", "offer_metadata"])}
) GROUP BY table_name, column_name, column_type
"""
