"""DuckDB SQL reference queries for :mod:`seqloom.plans.splits`."""

from seqloom.plans.shared_sql import LABELLED_SUMMERS_CTE, fingerprints_cte

STATION_HOLDOUT_SPLIT = f"""
WITH {fingerprints_cte("stations")}
SELECT *, if(bucket < 50, 'validation', 'testing') AS holdout FROM fingerprints
"""

RELABEL_EXAMPLES = f"""
WITH {fingerprints_cte("examples")}
SELECT example_id, bucket, examples.mode AS old_mode,
    if(year(date) < 2018, 'analysis,training', if(bucket < 70, 'validation', 'testing')) AS mode
FROM examples LEFT JOIN fingerprints USING (id)
"""

MODE_ROUTING = """
WITH matched AS (
    SELECT example_id, mode AS label, list_filter(
        ['analysis', 'training', 'validation', 'testing'], lambda name: contains(mode, name)
    ) AS names FROM examples
)
SELECT example_id, mode, label, mode <> 'none' AND list_contains(split(label, ','), mode) AS listed
FROM (SELECT *, unnest(if(len(names) > 0, names, ['none'])) AS mode FROM matched)
"""

SPLIT_SUMMARY = f"""
WITH {LABELLED_SUMMERS_CTE}, sized AS (
    SELECT id, replace(mode, 'analysis,', '') AS mode, len(temperature) AS size,
        min(year) OVER (PARTITION BY id) >= 2019 AS unseen
    FROM labelled
)
SELECT mode, count(*) AS examples, count(DISTINCT id) AS stations, sum(size)::BIGINT AS readings,
    min(size) AS shortest, max(size) AS longest, (count(*) + 127) // 128 AS batches,
    count(DISTINCT id) FILTER (unseen) AS unseen_stations
FROM sized GROUP BY mode
"""

SPLIT_LEAKAGE_AUDIT = """
WITH per_id AS (
    SELECT id, count(*) FILTER (contains(mode, 'training')) AS training,
        count(*) FILTER (contains(mode, 'validation')) AS validation,
        count(*) FILTER (contains(mode, 'testing')) AS testing,
        coalesce(list(year(date)) FILTER (contains(mode, 'training')), []) AS trained,
        coalesce(list(year(date)) FILTER (regexp_matches(mode, 'validation|testing')), []) AS held
    FROM examples WHERE id IS NOT NULL AND date IS NOT NULL GROUP BY id
)
SELECT id, training, validation, testing, validation > 0 AND testing > 0 AS both_held_out,
    len(list_intersect(trained, held))::INTEGER AS shared_years,
    coalesce(list_max(trained) > list_min(held), false) AS future_training
FROM per_id WHERE both_held_out OR future_training OR shared_years > 0
"""
