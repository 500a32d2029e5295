"""DuckDB reference queries for the closed-form functions in :mod:`seqloom.plans.forecasts`."""

from seqloom.plans.shared_sql import DATASETS, VALID_EXAMPLES_CTE, mode_routing_cte

_CASES_CTE = f"""{VALID_EXAMPLES_CTE}, cases AS (
    SELECT id, mode, unnest(temperature[2:]) AS target,
        unnest(temperature[:len(temperature) - 1]) AS previous, unnest(duration[2:]) AS gap_days
    FROM whole WHERE len(duration) = len(temperature) AND len(temperature) > 1
)"""

PERSISTENCE_BASELINE = f"""
WITH {_CASES_CTE}, {mode_routing_cte("cases", *DATASETS)}
SELECT mode, if(gap_days <= 0, 'same_day', if(gap_days = 1, 'next_day', 'later')) AS gap,
    count(*) AS cases, sqrt(favg((previous - target) ^ 2)) AS rmse,
    favg(abs(previous - target)) AS mae
FROM routed GROUP BY ALL
"""

STATION_FORECAST_MODELS = f"""
WITH {_CASES_CTE}, lines AS (
    SELECT id, count(*) AS training_cases, regr_intercept(target, previous) AS intercept,
        regr_slope(target, previous) AS slope
    FROM cases WHERE contains(mode, 'training') AND id IS NOT NULL
    GROUP BY id HAVING count(DISTINCT previous) > 1
), held_out AS (SELECT * FROM cases WHERE regexp_matches(mode, 'validation|testing'))
SELECT id, training_cases, intercept, slope, count(target) AS held_out_cases,
    sqrt(avg((intercept + slope * previous - target) ^ 2)) AS held_out_rmse
FROM lines LEFT JOIN held_out USING (id) GROUP BY ALL
"""
