"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These reference queries prioritize readability over scalability and use unpartitioned windows.
"""

from __future__ import annotations

FEATURES = ("latitude", "longitude", "duration", "temperature")
LIST_FEATURES = ("duration", "temperature")

IN_SHARDS = "regexp_full_match(shard, '201[0-9]')"
IN_SUMMER = (
    f"{IN_SHARDS} AND month(date) IN (6, 7, 8) AND qflag IS NULL AND isfinite(value)"
)
IS_READING = f"{IN_SUMMER} AND element = 'TMAX'"

READINGS_CTE = f"""readings AS (
    SELECT *, year(date)::INTEGER AS year FROM measurements WHERE {IS_READING} AND id IS NOT NULL
)"""

POSITIONS_CTE = """positions AS (
    SELECT id, latitude, longitude FROM stations WHERE isfinite(latitude) AND isfinite(longitude)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY latitude, longitude) = 1
)"""

STEPS_CTE = f"""{READINGS_CTE}, {POSITIONS_CTE}, steps AS (
    SELECT id, year, (row_number() OVER summer - 1)::INTEGER AS step, date,
        lag(date) OVER summer AS date_last, coalesce(date - date_last, 0)::INTEGER AS duration,
        latitude, longitude, value / 10 AS temperature
    FROM readings JOIN positions USING (id)
    WINDOW summer AS (PARTITION BY id, year ORDER BY date, value)
)"""

SUMMERS_CTE = f"""{STEPS_CTE}, summers AS (
    SELECT id, year, min(date) AS date, latitude, longitude,
        list(duration::BIGINT ORDER BY step) AS duration,
        list(temperature ORDER BY step) AS temperature
    FROM steps GROUP BY id, year, latitude, longitude
)"""

VALID_EXAMPLES_CTE = """whole AS (
    SELECT * FROM examples
    WHERE isfinite(latitude) AND isfinite(longitude) AND list_count(duration) = len(duration)
        AND len(list_filter(temperature, lambda x: isfinite(x))) = len(temperature)
)"""


def fingerprints_cte(table: str) -> str:
    """Build the ``fingerprints`` CTE: the hash and bucket of each 8-16 byte id in ``table``."""
    modulus = "18446744073709551616::UHUGEINT"
    prime = "11160318154034397263::UHUGEINT"

    def load_uint64(offset: str) -> str:
        hex_bytes = [
            f"substr(hex(id), 2 * ({offset} + {i}) - 1, 2)" for i in range(8, 0, -1)
        ]
        return f"concat('0x', {', '.join(hex_bytes)})::UBIGINT::UHUGEINT"

    def rotate_right(value: str, bits: int) -> str:
        divisor = f"{2**bits}::UHUGEINT"
        multiplier = f"{2 ** (64 - bits)}::UHUGEINT"
        return f"({value} // {divisor} + {value} % {divisor} * {multiplier})"

    return f"""fingerprints AS (
        SELECT id, (h::HUGEINT - if(h >= {2**63}::UHUGEINT, {2**64}, 0))::BIGINT AS fingerprint,
            abs(fingerprint % 100)::INTEGER AS bucket
        FROM (
            SELECT id, xor(q, q // {2**47}::UHUGEINT) * m % {modulus} AS h FROM (
            SELECT id, m, xor(d, xor(p, p // {2**47}::UHUGEINT)) * m % {modulus} AS q FROM (
            SELECT id, m, d, xor(c, d) * m % {modulus} AS p FROM (
            SELECT id, m, ({rotate_right("b", 37)} * m % {modulus} + a) % {modulus} AS c,
                ({rotate_right("a", 25)} + b) % {modulus} * m % {modulus} AS d FROM (
            SELECT id, {prime} + (2 * strlen(id))::UHUGEINT AS m,
                ({load_uint64("0")} + {prime}) % {modulus} AS a, {load_uint64("strlen(id) - 8")} AS b
            FROM (SELECT DISTINCT id FROM {table} WHERE strlen(id) BETWEEN 8 AND 16)))))
        )
    )"""


LABELLED_SUMMERS_CTE = f"""{SUMMERS_CTE}, {fingerprints_cte("stations")}, labelled AS (
    SELECT summers.*,
        if(year < 2019, 'analysis,training', if(bucket < 50, 'validation', 'testing')) AS mode
    FROM summers LEFT JOIN fingerprints USING (id)
)"""


def mode_routing_cte(table: str, *modes: str) -> str:
    """Build the ``routed`` CTE, which emits each row of ``table`` once per mode in its label."""
    selects = [
        f"SELECT * REPLACE ('{mode}' AS mode) FROM {table} WHERE contains({table}.mode, '{mode}')"
        for mode in modes
    ]
    return f"routed AS ({' UNION ALL '.join(selects)})"


def unpivot_features(
    table: str, key_col: str, features: tuple[str, ...] = FEATURES
) -> str:
    """Build a subquery with one (``key_col``, ``feature``, ``x``) row per scalar or list element."""
    selects = [
        f"SELECT {key_col}, '{name}' AS feature, "
        f"{f'unnest({name})' if name in LIST_FEATURES else name}::DOUBLE AS x FROM {table}"
        for name in features
    ]
    return f"({' UNION ALL '.join(selects)})"


def fitted_transform_cte(table: str) -> str:
    """Build the ``state`` CTE: feature moments over the 'analysis' rows of ``table``."""
    return f"""state AS (
        SELECT feature, count(*) AS n, favg(x) AS mean, var_pop(x) AS variance
        FROM {unpivot_features(table, "mode")} WHERE contains(mode, 'analysis') GROUP BY feature
    )"""


def stored_transform_cte(table: str) -> str:
    """Build the ``state`` CTE: the stored 'analysis' transform of the latest run in ``table``."""
    return f"""state AS (
        SELECT * FROM transforms WHERE name = 'analysis' AND run = (SELECT max(run) FROM {table})
    )"""


_SCALE_COLUMNS = ", ".join(
    f"max(mean) FILTER (feature = '{name}') AS {name}_mean, "
    f"max(if(variance = 0, 1, sqrt(variance))) FILTER (feature = '{name}') AS {name}_deviation"
    for name in FEATURES
)

RECORDS_WITH_SCALES_CTE = f"""with_scales AS (
    SELECT records.*, own, coalesce(own.features = 4, false) AS complete
    FROM records LEFT JOIN (
        SELECT run, count(*) FILTER (feature IN {FEATURES}) AS features, {_SCALE_COLUMNS}
        FROM transforms WHERE name = 'analysis' GROUP BY run
    ) AS own USING (run)
)"""


def with_scale_struct(table: str) -> str:
    """Build a subquery adding the scaling parameters in ``state`` to ``table`` as struct ``s``."""
    scales_query = f"SELECT s FROM (SELECT {_SCALE_COLUMNS} FROM state) AS s"
    return f"(SELECT *, ({scales_query}) AS s FROM {table})"


def map_feature(name: str, template: str) -> str:
    """Apply a SQL template to a feature or its elements; ``$x`` is the value, ``$f`` the name."""
    template = template.replace("$f", name)
    if name in LIST_FEATURES:
        return (
            f"list_transform({name}, lambda x: {template.replace('$x', 'x::DOUBLE')})"
        )
    return template.replace("$x", f"{name}::DOUBLE")


def map_all_features(template: str) -> str:
    return ", ".join(f"{map_feature(name, template)} AS {name}" for name in FEATURES)


SCALED_EXPR = "(($x - s.$f_mean) / s.$f_deviation)::FLOAT"
SCALED_UNLESS_TESTING_EXPR = f"if(mode = 'testing', $x::FLOAT, {SCALED_EXPR})"
DATASETS = ("training", "validation", "testing")
