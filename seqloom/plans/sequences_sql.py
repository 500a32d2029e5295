"""DuckDB reference queries for the functions in :mod:`seqloom.plans.sequences`."""

from seqloom.plans.shared_sql import (
    IN_SHARDS,
    IN_SUMMER,
    LABELLED_SUMMERS_CTE,
    POSITIONS_CTE,
    READINGS_CTE,
    STEPS_CTE,
)

STATION_YEAR_EXAMPLES = f"WITH {LABELLED_SUMMERS_CTE} SELECT * FROM labelled"

READING_GAPS = f"WITH {STEPS_CTE} SELECT * FROM steps"

YEARLY_SHARD_SCAN = f"""
SELECT shard, true AS accepted, count(*) AS row_count, count(DISTINCT id) AS stations,
    min(date) AS first_date, max(date) AS last_date,
    count(*) FILTER (year(date)::VARCHAR <> shard) AS misfiled
FROM measurements WHERE {IN_SHARDS} GROUP BY shard
UNION ALL BY NAME
SELECT DISTINCT shard, false AS accepted FROM measurements
WHERE starts_with(shard, '201') AND NOT {IN_SHARDS}
"""

DENSE_SEASON_CALENDAR = f"""
WITH {READINGS_CTE},
highs AS (SELECT id, date, (max(value) / 10)::FLOAT AS high FROM readings GROUP BY id, date),
calendar AS (
    SELECT id, year, make_date(year, 6, 1) + unnest(range(92))::INTEGER AS date
    FROM (SELECT DISTINCT id, year FROM readings)
)
SELECT id, year, list(coalesce(high, -1) ORDER BY date) AS temperature,
    count(high)::INTEGER AS days_present, (count(*) FILTER (high = -1))::INTEGER AS false_holes
FROM calendar LEFT JOIN highs USING (id, date) GROUP BY id, year
"""

MULTI_ELEMENT_EXAMPLES = f"""
WITH {POSITIONS_CTE}, daily AS (
    SELECT id, date,
        coalesce(date - lag(date) OVER (PARTITION BY id, year(date) ORDER BY date), 0) AS gap,
        coalesce(max(value) FILTER (element = 'TMAX') / 10, -1) AS tmax,
        coalesce(max(value) FILTER (element = 'TMIN') / 10, -1) AS tmin,
        coalesce(max(value) FILTER (element = 'PRCP') / 10, -1) AS prcp
    FROM measurements WHERE {IN_SUMMER} AND element IN ('TMAX', 'TMIN', 'PRCP') GROUP BY id, date
)
SELECT id, year(daily.date)::INTEGER AS year, min(daily.date) AS date, latitude, longitude,
    list(gap::INTEGER ORDER BY daily.date) AS duration, list(tmax ORDER BY daily.date) AS tmax,
    list(tmin ORDER BY daily.date) AS tmin, list(prcp ORDER BY daily.date) AS prcp
FROM daily JOIN positions USING (id) GROUP BY id, year(daily.date), latitude, longitude
"""

ALL_ELEMENT_SEQUENCES = """
WITH placed AS (
    SELECT id, element, year(date)::INTEGER AS year, date, value / 10 AS amount,
        row_number() OVER series AS step, coalesce(date - lag(date) OVER series, 0) AS gap
    FROM measurements
    WHERE regexp_full_match(shard, '[0-9]{4}') AND id IS NOT NULL AND date IS NOT NULL
        AND element IS NOT NULL AND qflag IS NULL AND isfinite(value)
    WINDOW series AS (PARTITION BY id, element, year(date) ORDER BY date, value)
)
SELECT id, element, year, min(date) AS date, count(*)::INTEGER AS steps,
    list(gap::INTEGER ORDER BY step) AS duration, list(amount ORDER BY step) AS amount
FROM placed GROUP BY id, element, year
"""
