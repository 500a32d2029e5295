"""DuckDB reference queries for the jobs in :mod:`seqloom.plans.datasets`."""

from seqloom.plans.shared_sql import (
    DATASETS,
    LABELLED_SUMMERS_CTE,
    SCALED_EXPR,
    SCALED_UNLESS_TESTING_EXPR,
    VALID_EXAMPLES_CTE,
    map_all_features,
    fitted_transform_cte,
    mode_routing_cte,
    with_scale_struct,
)

PREPROCESSED_DATASETS = f"""
WITH {LABELLED_SUMMERS_CTE}, {fitted_transform_cte("labelled")}, {mode_routing_cte("labelled", *DATASETS)}
SELECT mode, {map_all_features(SCALED_UNLESS_TESTING_EXPR)} FROM {with_scale_struct("routed")}
"""

# Batch assignment depends on the layout of the written files, so it is omitted.
SCALED_TEST_EXAMPLES = f"""
WITH {LABELLED_SUMMERS_CTE}, {fitted_transform_cte("labelled")}
SELECT id, year, {map_all_features("(($x::FLOAT::DOUBLE - s.$f_mean) / s.$f_deviation)::FLOAT")}
FROM {with_scale_struct("labelled")} WHERE mode = 'testing'
"""

MODE_DATASETS = f"""
WITH {VALID_EXAMPLES_CTE}, {fitted_transform_cte("whole")}, {mode_routing_cte("whole", *DATASETS)}
SELECT mode, example_id, {map_all_features(SCALED_UNLESS_TESTING_EXPR)} FROM {with_scale_struct("routed")}
"""


def _backtest(cutoff: int) -> str:
    return f"""(
    WITH {VALID_EXAMPLES_CTE}, dated AS (
        SELECT * REPLACE (if(year(date) < {cutoff}, 'analysis,training', 'validation') AS mode)
        FROM whole WHERE year(date) <= {cutoff}
    ), {fitted_transform_cte("dated")}, {mode_routing_cte("dated", "training", "validation")}
    SELECT mode || '_{cutoff}' AS mode, example_id, {map_all_features(SCALED_EXPR)} FROM {with_scale_struct("routed")}
    )"""


BACKTEST_DATASETS = f"{_backtest(2018)} UNION ALL {_backtest(2019)}"

EXAMPLE_VERDICTS = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_scalar'
        WHEN list_count(duration) < len(duration) OR list_count(temperature) < len(temperature)
            THEN 'null_element'
        WHEN len(list_filter(
            [latitude, longitude] || temperature, lambda x: isfinite(try_cast(x AS FLOAT))
        )) < len(temperature) + 2 THEN 'not_finite'
        WHEN len(duration) <> len(temperature) THEN 'unequal_lengths'
        ELSE 'ok' END AS verdict
    FROM examples
)
SELECT example_id, verdict, {map_all_features("$x::FLOAT")} FROM checked WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT example_id, verdict FROM checked WHERE verdict <> 'ok'
"""

EVENT_SEQUENCE_DATASETS = """
WITH dated AS (
    SELECT user_id, date_trunc('week', ts)::DATE AS week, ts, value FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
), placed AS (
    SELECT user_id, week, value, week < max(week) OVER () AS trained,
        row_number() OVER series AS step,
        coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER series), 0) / 1e6 AS gap
    FROM dated WINDOW series AS (PARTITION BY user_id, week ORDER BY ts, value)
), scored AS (
    SELECT user_id, week, trained, step,
        (gap - avg(gap) FILTER (trained) OVER ())
            / coalesce(nullif(stddev_pop(gap) FILTER (trained) OVER (), 0), 1) AS gap,
        (value - avg(value) FILTER (trained) OVER ())
            / coalesce(nullif(stddev_pop(value) FILTER (trained) OVER (), 0), 1) AS value
    FROM placed
)
SELECT user_id, week, if(trained, 'training', 'validation') AS mode,
    list(gap::FLOAT ORDER BY step) AS duration, list(value::FLOAT ORDER BY step) AS value
FROM scored GROUP BY user_id, week, trained
"""
