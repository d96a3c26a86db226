"""DuckDB reference queries for the ``screening`` reports."""

from widesift.plans.impressions_sql import LABEL, LABELLED_CELLS, unpivot_sql, columns


def _build_correlation_sql(pattern: str, condition: str) -> str:
    """Build SQL that correlates the selected columns by self-joining each row's unpivoted values."""
    return f"""(
        WITH numbers AS MATERIALIZED (
            SELECT line, position, x - min(x) OVER (PARTITION BY position) AS x
            FROM {unpivot_sql("train_data", pattern, line="row_number() OVER ()")} WHERE {condition}
        ),
        pairs AS (
            SELECT a.position AS position_a, b.position AS position_b,
                count(a.x + b.x) AS n_pairs, corr(a.x, b.x) AS r
            FROM numbers a JOIN numbers b ON a.line = b.line AND a.position < b.position
            GROUP BY ALL
        )
        SELECT position_a, position_b, a.column_name AS col_a, b.column_name AS col_b, n_pairs,
            CASE WHEN isfinite(r) THEN r END AS corr
        FROM pairs JOIN {columns("train_data")} a ON a.position = position_a
        JOIN {columns("train_data")} b ON b.position = position_b
    )"""


def _build_auc_sql(scores_sql: str, group_by: str) -> str:
    """Build SQL for the per-group AUC of ``x``, using the rank sum of the positives."""
    return f"""(
        SELECT {group_by}, count(x) FILTER (label = 1) AS n_positive,
            count(x) FILTER (label = 0) AS n_negative,
            (sum(midrank) FILTER (label = 1 AND x IS NOT NULL) - n_positive * (n_positive + 1) / 2)
                / nullif(n_positive * n_negative, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY x NULLS LAST)
                + (count(*) OVER (PARTITION BY {group_by}, x) - 1) / 2 AS midrank
            FROM {scores_sql}
        ) GROUP BY {group_by}
    )"""


IS_HIGH_CORRELATION = "round(abs(corr), 12) > 0.7"

_NUMERIC_CORRELATIONS = _build_correlation_sql(
    "id.*|y|f.*", "column_type IN ('INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')"
)
_FEATURE_CORRELATIONS = _build_correlation_sql("f.*", "true")
_OFFER_SCORES = unpivot_sql("train_data", "f1", id3="id3", label=LABEL)
_DAILY_SCORES = unpivot_sql(
    "train_data", "f[1-9]|f1[0-2]", shown_on="id4::DATE", label=LABEL
)

CORRELATION_MATRIX = f"SELECT col_a, col_b, n_pairs, corr FROM {_NUMERIC_CORRELATIONS}"

HIGH_CORRELATION_PAIRS = f"""
SELECT row_number() OVER (ORDER BY position_a, position_b)::INT AS pair_rank, col_a, col_b, corr
FROM {_NUMERIC_CORRELATIONS} WHERE {IS_HIGH_CORRELATION} QUALIFY pair_rank <= 10
"""

WIDE_CORRELATION = f"SELECT col_a, col_b, n_pairs, corr FROM {_FEATURE_CORRELATIONS}"

CORRELATED_FEATURE_GROUPS = f"""
WITH RECURSIVE features AS (FROM {columns("train_data")} WHERE column_name LIKE 'f%'),
links AS MATERIALIZED (
    SELECT unnest([col_a, col_b]) AS here, unnest([col_b, col_a]) AS there
    FROM {_FEATURE_CORRELATIONS} WHERE {IS_HIGH_CORRELATION}
),
reached AS (
    SELECT column_name AS feature, column_name AS member FROM features
    UNION
    SELECT feature, there FROM reached JOIN links ON member = here
)
SELECT feature, arg_min(member, position) AS group_leader, count(*)::INT AS group_size,
    (SELECT count(*)::INT FROM links WHERE here = feature) AS n_links
FROM reached JOIN features ON member = column_name GROUP BY feature
"""

TARGET_CORRELATION = f"""
SELECT column_name AS feature, count(x) AS n_pairs,
    CASE WHEN isfinite(corr(x, label)) THEN corr(x, label) END AS corr
FROM {LABELLED_CELLS} GROUP BY column_name
"""

ROC_AUC = f"""
SELECT column_name AS feature, n_positive, n_negative, auc
FROM {_build_auc_sql(LABELLED_CELLS, "column_name")}
"""

AUC_BY_OFFER = "SELECT * FROM " + _build_auc_sql(
    f"{_OFFER_SCORES} WHERE label IS NOT NULL AND x IS NOT NULL", "id3"
)

_DAILY_AUCS = _build_auc_sql(
    f"{_DAILY_SCORES} WHERE label IS NOT NULL AND shown_on IS NOT NULL",
    "column_name, shown_on",
)

SCORE_STABILITY = f"""
SELECT column_name AS feature, count(auc)::INT AS n_days, avg(auc) AS auc_mean,
    stddev_pop(auc) AS auc_std,
    count(auc) > 0 AND row_number() OVER (
        ORDER BY round(avg(auc), 12) DESC NULLS LAST, column_name[2:]::INT
    ) = 1 AS is_best
FROM {_DAILY_AUCS} GROUP BY column_name
"""
