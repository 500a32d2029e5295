"""DuckDB reference queries for the exact values that :mod:`seqloom.plans.estimates` estimates."""

from seqloom.plans.shared_sql import (
    DATASETS,
    READINGS_CTE,
    VALID_EXAMPLES_CTE,
    mode_routing_cte,
    unpivot_features,
)

SORTED_FEATURE_VALUES = f"""
WITH {VALID_EXAMPLES_CTE}, {mode_routing_cte("whole", *DATASETS)}
SELECT mode, feature, list(x ORDER BY x) AS values
FROM ({unpivot_features("routed", "mode")} UNION ALL SELECT mode, 'length', len(temperature) FROM routed)
GROUP BY mode, feature
"""

STATION_COUNTS = """
SELECT shard, element, count(*) AS row_count, count(DISTINCT id) AS stations,
    count(DISTINCT (id, date)) AS station_days
FROM measurements
WHERE id IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL
    AND qflag IS NULL AND isfinite(value)
GROUP BY shard, element
"""

SEQUENCE_LENGTHS = f"WITH {READINGS_CTE} SELECT id, year, count(*) AS length FROM readings GROUP BY ALL"
