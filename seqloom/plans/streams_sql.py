"""DuckDB SQL reference queries for :mod:`seqloom.plans.streams` once all input is processed."""

from seqloom.plans.sequences_sql import STATION_YEAR_EXAMPLES
from seqloom.plans.shared_sql import (
    DATASETS,
    IS_READING,
    POSITIONS_CTE,
    READINGS_CTE,
    SCALED_UNLESS_TESTING_EXPR,
    VALID_EXAMPLES_CTE,
    map_all_features,
    mode_routing_cte,
    stored_transform_cte,
    unpivot_features,
    with_scale_struct,
)
from seqloom.plans.upkeep_sql import WINNING_REVISIONS

SUMMER_READINGS = f"""
WITH {READINGS_CTE}, {POSITIONS_CTE}
SELECT id, date, latitude, longitude, value / 10 AS temperature, loaded_at
FROM readings JOIN positions USING (id)
"""

CURRENT_EXAMPLES = STATION_YEAR_EXAMPLES

LATEST_REVISIONS = WINNING_REVISIONS

DAILY_LOADS = f"""
SELECT load_day, count(*) AS row_count, count(qflag) AS flagged, count(delay) AS readings,
    count(*) FILTER (delay > 7) AS late_readings, max(delay)::INTEGER AS longest_delay
FROM (
    SELECT loaded_at::DATE AS load_day, qflag, if({IS_READING}, load_day - date, NULL) AS delay
    FROM measurements
)
GROUP BY load_day
"""

MODE_STATISTICS = f"""
WITH {VALID_EXAMPLES_CTE}, {mode_routing_cte("whole", "analysis", *DATASETS)}
SELECT mode, feature, count(*) AS n, favg(x) AS mean, var_pop(x) AS variance
FROM {unpivot_features("routed", "mode")} GROUP BY mode, feature
"""

APPENDED_DATASETS = f"""
WITH {VALID_EXAMPLES_CTE}, {stored_transform_cte("transforms")}, {mode_routing_cte("whole", *DATASETS)}
SELECT mode, example_id, {map_all_features(SCALED_UNLESS_TESTING_EXPR)} FROM {with_scale_struct("routed")}
"""
