"""DuckDB SQL for the ``preparation`` results."""

from widesift.plans.impressions_sql import FEATURE_CELLS, LABEL, unpivot_sql, parsed

_ROW_NUMBER = "row_number() OVER ()"
_ROW_CELLS = unpivot_sql("train_data", "f.*", line=_ROW_NUMBER, id1="id1", y="y")
_MEDIANS = f"""(
    SELECT column_name, position, count(x) AS n, median(x) AS median
    FROM {FEATURE_CELLS} GROUP BY ALL HAVING n > 0
)"""
_IMPUTED_FEATURES = "list(coalesce(x, median) ORDER BY position) AS features"

COERCE_NUMERIC = f"""
SELECT id1, {parsed("y")} AS y_value, list(parsed ORDER BY position) AS features
FROM {_ROW_CELLS} GROUP BY line, id1, y
"""

MISSING_CELLS = f"""
WITH marked AS MATERIALIZED (
    SELECT line, raw, x, median FROM {_ROW_CELLS} LEFT JOIN {_MEDIANS} USING (column_name)
),
per_row AS (
    SELECT stage, count(*) AS width, count(*) FILTER (is_missing) AS gaps
    FROM (
        SELECT 'raw' AS stage, line, raw IS NULL AS is_missing FROM marked
        UNION ALL SELECT 'parsed', line, x IS NULL FROM marked
        UNION ALL SELECT 'cleaned', line, x IS NULL FROM marked WHERE median IS NOT NULL
        UNION ALL
        SELECT 'imputed', line, coalesce(x, median) IS NULL FROM marked WHERE median IS NOT NULL
    ) GROUP BY stage, line
)
SELECT stage, max(width)::INT AS n_features, sum(width)::BIGINT AS n_cells,
    sum(gaps)::BIGINT AS n_missing, count(*) FILTER (gaps > 0) AS n_incomplete_rows
FROM per_row GROUP BY stage
"""

COLUMN_MEDIANS = f"SELECT column_name AS feature, n, median FROM {_MEDIANS}"

SAVED_PREPROCESSOR = f"""
SELECT row_number() OVER (ORDER BY position)::INT AS position, column_name AS feature, median
FROM {_MEDIANS}
"""

IMPUTATION_EFFECT = f"""
SELECT column_name AS feature, median AS fill_value, count(*) - count(x) AS n_filled,
    avg(x) AS mean_before, stddev_samp(x) AS std_before,
    avg(coalesce(x, median)) AS mean_after, stddev_samp(coalesce(x, median)) AS std_after
FROM {FEATURE_CELLS} JOIN {_MEDIANS} USING (column_name) GROUP BY column_name, median
"""

FEATURE_STATUS = f"""
SELECT column_name AS feature, count(x) AS n_numbers,
    CASE WHEN count(x) > 0 THEN 'kept' WHEN count(raw) = 0 THEN 'empty' ELSE 'no_numbers' END
        AS status,
    CASE WHEN count(x) > 0 THEN sum((count(x) > 0)::INT) OVER (ORDER BY position)::INT END
        AS kept_position
FROM {FEATURE_CELLS} GROUP BY column_name, position
"""

PREPARED_TRAINING_ROWS = f"""
SELECT id1, {LABEL} AS label, {_IMPUTED_FEATURES}
FROM {_ROW_CELLS} JOIN {_MEDIANS} USING (column_name, position) GROUP BY line, id1, y
"""

PREPARED_TEST_ROWS = f"""
SELECT id1, {_IMPUTED_FEATURES}, (count(*) - count(x))::INT AS n_filled
FROM {unpivot_sql("test_data", "f.*", line=_ROW_NUMBER, id1="id1")}
JOIN (SELECT column_name, median FROM {_MEDIANS}) USING (column_name) GROUP BY line, id1
"""

INVALID_ROWS = f"""
SELECT id1, y,
    CASE WHEN y IS NULL THEN 'missing'
         WHEN {parsed("y")} IS NULL THEN 'not_numeric'
         WHEN {LABEL} IS NULL THEN 'not_binary' END AS label_problem,
    (count(*) FILTER (isinf(parsed)))::INT AS n_infinite,
    arg_min(column_name, position) FILTER (isinf(parsed)) AS first_infinite
FROM {_ROW_CELLS} GROUP BY line, id1, y HAVING label_problem IS NOT NULL OR n_infinite > 0
"""
