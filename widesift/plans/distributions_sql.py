"""DuckDB reference queries for ``distributions``."""

from widesift.plans.impressions_sql import (
    FEATURE_CELLS,
    LABELLED_CELLS,
    MISSING_PCT,
    unpivot_sql,
)

_NUMBERS = unpivot_sql("train_data", "y|f.*")
_STATISTICS = """count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value"""

NUMERIC_DESCRIBE = (
    f"SELECT column_name, {_STATISTICS} FROM {_NUMBERS} GROUP BY column_name"
)

HISTOGRAM = f"""
WITH numbers AS (SELECT column_name, x FROM {_NUMBERS} WHERE x IS NOT NULL),
spans AS (
    SELECT column_name, if(min(x) = max(x), 0.5, 0) AS margin,
        min(x) - margin AS lo, max(x) + margin AS hi
    FROM numbers GROUP BY column_name
),
filled AS (
    SELECT column_name, least(30, 1 + floor((30 * (x - lo)) / (hi - lo)))::INT AS bin_number,
        count(*) AS n_rows
    FROM numbers JOIN spans USING (column_name) GROUP BY ALL
)
SELECT column_name, bin_number, lo + (bin_number - 1) * (hi - lo) / 30 AS bin_low,
    lo + bin_number * (hi - lo) / 30 AS bin_high, coalesce(n_rows, 0) AS n_rows
FROM (SELECT *, unnest(range(1, 31))::INT AS bin_number FROM spans)
LEFT JOIN filled USING (column_name, bin_number)
"""

PROFILE_BY_CLASS = f"""
SELECT column_name AS feature, label, count(x) AS n, {MISSING_PCT} AS missing_pct,
    avg(x) AS mean, median(x) AS median, stddev_samp(x) AS std
FROM {LABELLED_CELLS} GROUP BY ALL
"""

TRAIN_TEST_COMPARISON = f"""
WITH known AS (
    SELECT column_name, {MISSING_PCT} AS gaps, median(x) AS middle, avg(x) AS centre,
        stddev_samp(x) AS deviation, min(x) AS lo, max(x) AS hi
    FROM {FEATURE_CELLS} GROUP BY column_name
)
SELECT column_name AS feature, gaps AS train_missing_pct, {MISSING_PCT} AS test_missing_pct,
    middle AS train_median, median(x) AS test_median,
    CASE WHEN lo < hi THEN (avg(x) - centre) / deviation END AS mean_shift,
    count(x) FILTER (lo IS NULL OR x < lo OR x > hi) AS n_outside
FROM {unpivot_sql("test_data", "f.*")} JOIN known USING (column_name)
GROUP BY column_name, gaps, middle, centre, deviation, lo, hi
"""

TRANSACTION_AMOUNT_DESCRIBE = f"""
SELECT id_merchant, count(*) AS n_rows, {_STATISTICS}
FROM (SELECT id_merchant, amount::DOUBLE AS x FROM card_transactions) GROUP BY id_merchant
"""
