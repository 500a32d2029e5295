"""DuckDB reference queries for the functions in :mod:`seqloom.plans.scaling`."""

from seqloom.plans.shared_sql import (
    FEATURES,
    SCALED_EXPR,
    SUMMERS_CTE,
    VALID_EXAMPLES_CTE,
    map_all_features,
    fitted_transform_cte,
    map_feature,
    mode_routing_cte,
    stored_transform_cte,
    unpivot_features,
    with_scale_struct,
)

ZSCORE_FIT = (
    f"WITH {VALID_EXAMPLES_CTE}, {fitted_transform_cte('whole')} SELECT * FROM state"
)

CUTOFF_YEAR_FITS = f"""
WITH {SUMMERS_CTE}, wanted AS (
    SELECT cutoff::INTEGER AS cutoff, unnest({list(FEATURES)}) AS feature
    FROM range(2015, 2020) AS cutoffs(cutoff)
)
SELECT cutoff, wanted.feature, count(x) AS n, favg(x) AS mean, var_pop(x) AS variance
FROM wanted LEFT JOIN {unpivot_features("summers", "year")} AS seen
    ON seen.feature = wanted.feature AND seen.year < cutoff
GROUP BY cutoff, wanted.feature
"""

EXAMPLES_SCALED_BY_STORED_TRANSFORM = f"""
WITH {stored_transform_cte("transforms")}
SELECT example_id, (SELECT max(run) FROM transforms) AS run, {map_all_features(SCALED_EXPR)}
FROM {with_scale_struct("examples")}
"""

PER_COLUMN_TRANSFORMS = f"""
WITH {VALID_EXAMPLES_CTE}, named AS (SELECT * FROM whole WHERE id IS NOT NULL), {fitted_transform_cte("named")}
SELECT example_id, id, latitude::FLOAT AS latitude, {map_feature("longitude", SCALED_EXPR)} AS longitude,
    duration, {map_feature("temperature", SCALED_EXPR)} AS temperature
FROM {with_scale_struct("named")}
"""

SCALED_FEATURE_DRIFT = f"""
WITH {VALID_EXAMPLES_CTE}, {fitted_transform_cte("whole")}, {mode_routing_cte("whole", "validation", "testing")}, scores AS (
    SELECT mode, feature, (x - mean) / if(variance = 0, 1, sqrt(variance)) AS z
    FROM {unpivot_features("routed", "mode")} JOIN state USING (feature)
)
SELECT mode, feature, count(*) AS n, favg(z) AS z_mean, var_pop(z) AS z_variance,
    count(*) FILTER (abs(z) > 3) AS beyond_three
FROM scores GROUP BY mode, feature
"""
