"""DuckDB SQL for the output of the ``monitoring`` streams after all input is processed."""

from widesift.plans.impressions_sql import FEATURE_CELLS, LABEL

FEATURE_PROFILE = f"""
SELECT column_name AS feature, count(*) AS n_rows, count(raw) AS non_null, count(x) AS n,
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, max(x) AS max_value
FROM {FEATURE_CELLS} GROUP BY column_name
"""

DAILY_CLASS_COUNTS = f"""
SELECT id4::DATE AS impression_day, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (label = 0) AS n_negative, count(*) - count(y) AS n_missing,
    count(y) - count(label) AS n_invalid, 100 * n_positive / n_rows AS positive_pct
FROM (SELECT id4, y, {LABEL} AS label FROM train_data) GROUP BY impression_day
"""

HOURLY_DISTINCT_IDS = """
SELECT date_trunc('hour', shown_at) AS hour_start, count(*) AS n_rows,
    count(DISTINCT id_event) AS n_events, count(DISTINCT id2) AS n_customers,
    count(DISTINCT id3) AS n_offers, n_events / n_rows AS unique_ratio
FROM offer_events GROUP BY hour_start
"""
