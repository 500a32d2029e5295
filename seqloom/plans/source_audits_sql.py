"""DuckDB SQL reference queries for :mod:`seqloom.plans.source_audits`."""

from seqloom.plans.shared_sql import IN_SHARDS, POSITIONS_CTE, READINGS_CTE, STEPS_CTE

SELECTION_FUNNEL = f"""
WITH {POSITIONS_CTE}, checked AS (
    SELECT shard, CASE
        WHEN NOT {IN_SHARDS} THEN 'shard'
        WHEN date IS NULL OR month(date) NOT IN (6, 7, 8) THEN 'season'
        WHEN element IS DISTINCT FROM 'TMAX' THEN 'element'
        WHEN qflag IS NOT NULL THEN 'quality'
        WHEN value IS NULL OR NOT isfinite(value) THEN 'value'
        WHEN latitude IS NULL THEN 'station'
        ELSE 'kept' END AS outcome
    FROM measurements LEFT JOIN positions USING (id)
)
SELECT shard, outcome, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY shard) AS share
FROM checked GROUP BY shard, outcome
"""

UNMATCHED_STATION_IDS = f"""
WITH {POSITIONS_CTE}
SELECT id, CASE
        WHEN id IN (SELECT id FROM stations) THEN 'no_position'
        WHEN translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            IN (SELECT id FROM stations) THEN 'misspelt'
        ELSE 'unlisted' END AS reason,
    count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM measurements ANTI JOIN positions USING (id) WHERE id IS NOT NULL GROUP BY id
"""

CONFLICTING_READINGS = f"""
WITH {READINGS_CTE}
SELECT id, date, count(*) AS readings, count(DISTINCT value) AS distinct_values,
    min(value) / 10 AS lowest, max(value) / 10 AS highest, count(DISTINCT value) > 1 AS conflicting
FROM readings GROUP BY id, date HAVING count(*) > 1
"""

SEQUENCE_COVERAGE = f"""
WITH {STEPS_CTE}, streaks AS (
    SELECT *, count(DISTINCT date) OVER (PARTITION BY id, year, anchor) AS streak FROM (
        SELECT *,
            date - (dense_rank() OVER (PARTITION BY id, year ORDER BY date))::INTEGER AS anchor
        FROM steps
    )
)
SELECT id, year, count(*) AS steps, count(DISTINCT date)::INTEGER AS days,
    min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) / 92 AS coverage,
    max(duration) AS longest_gap, max(streak)::INTEGER AS longest_streak
FROM streaks GROUP BY id, year
"""
