"""DuckDB reference query for the only ``uploads`` result that does not require opening files."""

FILE_INVENTORY = """
WITH newest AS (
    SELECT folder, suffix(file_name, '.parquet') AS is_parquet,
        octet_length(file_bytes) / 1024 ** 2 AS mib
    FROM landing_files
    QUALIFY row_number() OVER (
        PARTITION BY folder, file_name ORDER BY modified_at DESC, file_id DESC
    ) = 1
)
SELECT folder, count(*) FILTER (is_parquet) AS n_files,
    coalesce(sum(mib) FILTER (is_parquet), 0) AS size_mib,
    max(mib) FILTER (is_parquet) AS largest_mib,
    count(*) FILTER (NOT is_parquet) AS n_other
FROM newest GROUP BY folder
"""
