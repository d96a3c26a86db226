"""DuckDB SQL for the ``keys`` results."""

from itertools import permutations

from widesift.plans.impressions_sql import LABEL, unpivot_tables_sql
from widesift.sources.tables import (
    DATA_TABLES,
    EVENTS,
    LONG_TABLES,
    OFFERS,
    TEST,
    TRAIN,
)

ID_UNIQUENESS = f"""
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(raw) AS n_null,
    count(DISTINCT raw) AS n_distinct, n_distinct / n_rows AS unique_ratio,
    n_distinct = n_rows AS is_key
FROM {unpivot_tables_sql(DATA_TABLES, "id.*")} GROUP BY table_name, column_name
"""

ID_FREQUENCIES = f"""
WITH per_id AS (
    SELECT table_name, column_name, raw, count(*) AS rows_per_id,
        sum(count(*)) OVER (PARTITION BY table_name, column_name) AS table_rows
    FROM {unpivot_tables_sql(LONG_TABLES, "id.*")} WHERE column_type IN ('INTEGER', 'BIGINT')
    GROUP BY table_name, column_name, raw
)
SELECT table_name, column_name, rows_per_id, count(*) AS n_ids,
    100 * sum(rows_per_id) / max(table_rows) AS row_pct
FROM per_id WHERE raw IS NOT NULL GROUP BY ALL
"""

ID_OVERLAP = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS column_name, '{from_table}' AS from_table, '{to_table}' AS to_table,
        count(DISTINCT id) AS n_ids, count(DISTINCT id) FILTER (shared) AS n_shared,
        n_shared / nullif(n_ids, 0) AS shared_ratio,
        count(id) FILTER (NOT shared) AS n_rows_unmatched
    FROM (
        SELECT a.{key} AS id, EXISTS (FROM {to_table} b WHERE b.{key} = a.{key}) AS shared
        FROM {from_table} a
    )"""
    for key, tables in {
        "id2": LONG_TABLES,
        "id3": (TRAIN, TEST, EVENTS, OFFERS),
    }.items()
    for from_table, to_table in permutations(tables, 2)
)

OFFER_CLASS_BALANCE = f"""
SELECT id3, listed IS NOT NULL AS in_catalog, industry, count(shown) AS n_rows,
    count(DISTINCT id2) AS n_customers, count(label) AS n_labelled,
    count(*) FILTER (label = 1) AS n_positive, 100 * n_positive / nullif(n_rows, 0) AS positive_pct
FROM (SELECT id3, id2, {LABEL} AS label, true AS shown FROM train_data)
FULL JOIN (SELECT id3, industry, true AS listed FROM offer_metadata) USING (id3)
GROUP BY id3, listed, industry
"""
