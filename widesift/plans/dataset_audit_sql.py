"""DuckDB reference queries for ``dataset_audit``."""

from widesift.plans.impressions_sql import GROUP, unpivot_tables_sql, columns
from widesift.sources.tables import DATA_TABLES

_COLUMNS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM {columns(table)}" for table in DATA_TABLES
)

_SIZES = f"""(
    SELECT table_name, column_name,
        CASE WHEN spelled IS NULL THEN 0
             WHEN column_type = 'VARCHAR' THEN strlen(spelled)
             WHEN column_type = 'BOOLEAN' THEN 1
             WHEN column_type IN ('INTEGER', 'FLOAT', 'DATE') THEN 4
             WHEN column_type LIKE 'DECIMAL%' THEN 16
             ELSE 8 END AS bytes
    FROM {unpivot_tables_sql(DATA_TABLES)} WHERE column_name NOT IN ('device', 'channels')
    UNION ALL
    SELECT 'offer_events', 'device',
        strlen(concat(device.kind, device.app_version)) + 4 * (device.screen_width IS NOT NULL)::INT
    FROM offer_events
    UNION ALL
    SELECT 'offer_metadata', 'channels', coalesce(strlen(array_to_string(channels, '')), 0)
    FROM offer_metadata
)"""

SCHEMA_REPORT = f"""
SELECT table_name, column_name, position::INT AS column_position,
    CASE WHEN column_type LIKE '%[]' THEN 'array'
         WHEN column_type = 'VARCHAR' THEN 'string'
         WHEN column_type = 'INTEGER' THEN 'int'
         ELSE lower(split_part(column_type, '(', 1)) END AS type_name,
    CASE WHEN column_name = 'y' THEN 'target'
         WHEN column_name LIKE 'id%' THEN 'id'
         WHEN column_name LIKE 'f%' THEN 'feature'
         ELSE 'other' END AS column_role,
    {GROUP} AS feature_group,
    column_type IN ('INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') AS is_numeric
FROM ({_COLUMNS})
"""

TABLE_SHAPE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows,"
    f" (SELECT count(*)::INT FROM {columns(table)}) AS n_columns FROM {table}"
    for table in DATA_TABLES
)

COLUMN_SIZES = f"""
SELECT table_name, column_name, sum(bytes)::BIGINT AS total_bytes, max(bytes) AS max_bytes,
    avg(bytes) AS bytes_per_row,
    sum(bytes) / sum(sum(bytes)) OVER (PARTITION BY table_name) AS table_share
FROM {_SIZES} GROUP BY table_name, column_name
"""

SIZE_ESTIMATE = f"""
SELECT table_name, count(*) // count(DISTINCT column_name) AS n_rows,
    sum(bytes) / n_rows AS bytes_per_row, sum(bytes) / 1024 ** 3 AS est_gib
FROM {_SIZES} GROUP BY table_name
"""
