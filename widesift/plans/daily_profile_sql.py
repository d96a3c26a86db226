"""DuckDB reference query for ``daily_profile``, computed over the full table."""

from widesift.plans.impressions_sql import unpivot_sql

DAILY_PROFILE = f"""
SELECT impression_day, column_name AS feature, count(*) AS n_rows, count(x) AS n, avg(x) AS mean,
    stddev_samp(x) AS std, min(x) AS min_value, max(x) AS max_value
FROM {unpivot_sql("train_data", "f.*", impression_day="id4::DATE")} GROUP BY ALL
"""
