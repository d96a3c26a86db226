"""DuckDB reference query for the only ``splitting`` result that involves no random sampling."""

from widesift.plans.impressions_sql import LABEL

CLASS_WEIGHTS = f"""
SELECT id1, label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
        AS weight
FROM (SELECT id1, {LABEL} AS label FROM train_data) WHERE label IS NOT NULL
"""
