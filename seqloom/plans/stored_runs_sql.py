"""DuckDB SQL reference queries for :mod:`seqloom.plans.stored_runs`."""

from seqloom.plans.shared_sql import (
    FEATURES,
    RECORDS_WITH_SCALES_CTE,
    map_all_features,
    map_feature,
    stored_transform_cte,
    unpivot_features,
    with_scale_struct,
)

_SCALE_ON_READ_EXPR = (
    "if(mode = 'testing', ($x - own.$f_mean) / own.$f_deviation, $x)::FLOAT"
)
_UNSCALED_EXPR = "$x * own.$f_deviation + own.$f_mean"

RUN_CATALOG = f"""
WITH sizes AS (
    SELECT run, count(DISTINCT (mode, file_name)) AS files,
        count(*) FILTER (mode = 'training') AS training,
        count(*) FILTER (mode = 'validation') AS validation,
        count(*) FILTER (mode = 'testing') AS testing
    FROM records GROUP BY run
), fits AS (
    SELECT run, count(*) FILTER (name = 'analysis' AND feature IN {FEATURES}) = 4 AS whole
    FROM transforms GROUP BY run
), runs AS (
    SELECT run, coalesce(files, 0) AS files, coalesce(training, 0) AS training,
        coalesce(validation, 0) AS validation, coalesce(testing, 0) AS testing,
        coalesce(whole, false) AS has_transform
    FROM sizes FULL JOIN fits USING (run)
)
SELECT *, has_transform AND least(training, validation, testing) > 0 AS complete,
    run IS NOT DISTINCT FROM (SELECT max(run) FROM records) AS latest_data,
    run IS NOT DISTINCT FROM (SELECT max(run) FROM transforms) AS latest_transform
FROM runs
"""

RECORDS_SCALED_ON_READ = f"""
WITH {RECORDS_WITH_SCALES_CTE}
SELECT record_id, run, mode, mode = 'testing' AS scaled_on_read, {map_all_features(_SCALE_ON_READ_EXPR)}
FROM with_scales WHERE complete OR mode <> 'testing'
"""

RECORDS_ON_LATEST_TRANSFORM = f"""
WITH {RECORDS_WITH_SCALES_CTE}, {stored_transform_cte("transforms")}
SELECT record_id, run, mode, {map_all_features(f"(({_UNSCALED_EXPR} - s.$f_mean) / s.$f_deviation)::FLOAT")}
FROM {with_scale_struct("with_scales")} WHERE complete AND mode IN ('training', 'validation')
"""

RUN_FEATURE_COMPARISON = f"""
WITH {RECORDS_WITH_SCALES_CTE}, original AS (
    SELECT run, {map_all_features(f"if(mode = 'testing', $x, {_UNSCALED_EXPR})")}
    FROM with_scales WHERE complete
), moments AS (
    SELECT run, feature, count(*) AS n, favg(x) AS mean, var_pop(x) AS variance
    FROM {unpivot_features("original", "run")} WHERE isfinite(x) GROUP BY run, feature
)
SELECT *, lag(run) OVER history AS previous_run, lag(mean) OVER history AS previous_mean
FROM moments WINDOW history AS (PARTITION BY feature ORDER BY run)
"""

SENTINEL_LOSS_AUDIT = f"""
WITH {RECORDS_WITH_SCALES_CTE}, lists AS (
    SELECT run, mode, 'duration' AS feature, {map_feature("duration", _SCALE_ON_READ_EXPR)} AS cells
    FROM with_scales WHERE mode <> 'testing' OR own.duration_mean IS NOT NULL
    UNION ALL
    SELECT run, mode, 'temperature', {map_feature("temperature", _SCALE_ON_READ_EXPR)}
    FROM with_scales WHERE mode <> 'testing' OR own.temperature_mean IS NOT NULL
)
SELECT run, mode, feature, sum(len(cells))::BIGINT AS elements,
    sum(len(list_filter(cells, lambda x: x = -1)))::BIGINT AS lost,
    sum(len(list_filter(cells, lambda x: x = 0)))::BIGINT AS zeros,
    count(*) FILTER (list_contains(cells, -1)) AS records_hit
FROM lists GROUP BY run, mode, feature
"""
