"""DuckDB SQL reference queries for :mod:`seqloom.plans.upkeep`."""

from seqloom.plans.shared_sql import IS_READING, SUMMERS_CTE

WINNING_REVISIONS = """
SELECT shard, id, date, element, revision_id, issued_at, change, value, qflag FROM revisions
WHERE shard IS NOT NULL AND id IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL
    AND change IN ('upsert', 'delete')
QUALIFY row_number() OVER (
    PARTITION BY shard, id, date, element ORDER BY issued_at DESC, revision_id DESC
) = 1
"""

MERGED_MEASUREMENTS = f"""
WITH winners AS ({WINNING_REVISIONS})
SELECT shard, id, date, element, value, qflag, NULL::BIGINT AS revision_id
FROM measurements ANTI JOIN winners USING (shard, id, date, element)
UNION ALL
SELECT shard, id, date, element, value, qflag, revision_id FROM winners WHERE change = 'upsert'
"""


def _summers_of(table: str) -> str:
    return f"""(
        SELECT id, year(date)::INTEGER AS year, list(date ORDER BY date, value) AS dates,
            list(value ORDER BY date, value) AS tenths
        FROM {table} WHERE {IS_READING} AND id IS NOT NULL GROUP BY id, year(date)
    )"""


REVISED_EXAMPLES = f"""
WITH merged AS ({MERGED_MEASUREMENTS}), changed AS (
    SELECT id, year, coalesce(len(earlier.dates), 0) AS steps_before,
        coalesce(later.dates, []) AS dates, coalesce(later.tenths, []) AS tenths
    FROM {_summers_of("measurements")} AS earlier
    FULL JOIN {_summers_of("merged")} AS later USING (id, year)
    WHERE earlier.dates IS DISTINCT FROM later.dates OR earlier.tenths IS DISTINCT FROM later.tenths
)
SELECT id, year, steps_before, len(dates) AS steps_after,
    list_transform(dates, lambda d, i: (d - dates[greatest(i - 1, 1)])::BIGINT) AS duration,
    list_transform(tenths, lambda x: x / 10) AS temperature
FROM changed
"""

REFRESHED_EXAMPLES = f"""
WITH {SUMMERS_CTE}, loads AS (
    SELECT id, year, avg((loaded_at < TIMESTAMP '2018-07-15')::INTEGER) AS early
    FROM readings GROUP BY id, year
)
SELECT summers.*, CASE early WHEN 1 THEN 'kept' WHEN 0 THEN 'inserted' ELSE 'updated' END AS outcome
FROM summers JOIN loads USING (id, year)
"""
