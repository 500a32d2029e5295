"""DuckDB reference queries for the unshuffled jobs in :mod:`seqloom.plans.batches`."""

from seqloom.plans.shared_sql import (
    LIST_FEATURES,
    READINGS_CTE,
    SCALED_EXPR,
    map_all_features,
    stored_transform_cte,
    with_scale_struct,
)

_FILE_ORDER_KEY = "file_name, file_pos, record_id"
_INTERLEAVED_ORDER_KEY = "turn, lane"


def _latest(mode: str) -> str:
    return (
        f"FROM records WHERE mode = '{mode}' AND run = (SELECT max(run) FROM records)"
    )


def _assign_lanes(records_query: str) -> str:
    """Build a query adding ``lane`` and ``turn``. ``free`` holds each lane's next free turn."""
    return f"""WITH RECURSIVE chosen AS ({records_query}), files AS (
        SELECT file_name, count(*) AS size, row_number() OVER (ORDER BY file_name) AS rank
        FROM chosen GROUP BY file_name
    ), queue(rank, free) AS (
        SELECT 1::BIGINT, list_resize([]::BIGINT[], 100, 0)
        UNION ALL
        SELECT rank + 1, list_transform(
            free, lambda turn, i: turn + if(i = list_position(free, list_min(free)), size + 1, 0)
        )
        FROM queue JOIN files USING (rank)
    )
    SELECT chosen.*, list_position(free, list_min(free)) AS lane,
        list_min(free) + row_number() OVER (PARTITION BY file_name ORDER BY {_FILE_ORDER_KEY}) AS turn
    FROM chosen JOIN files USING (file_name) JOIN queue USING (rank)"""


def _batched(records_query: str, order_by: str) -> str:
    """Build the ``batched`` CTE, which adds the batch, slot and batch shape to each record."""
    width_exprs = ", ".join(
        f"(max(len({name})) OVER batches)::INTEGER AS {name}_width"
        for name in LIST_FEATURES
    )
    return f"""batched AS (
        SELECT *, place // 128 AS batch, (place % 128)::INTEGER AS slot,
            (count(*) OVER batches)::INTEGER AS batch_rows, {width_exprs}
        FROM (
            SELECT *, row_number() OVER (PARTITION BY run, mode ORDER BY {order_by}) - 1 AS place
            FROM ({records_query})
        )
        WINDOW batches AS (PARTITION BY run, mode, place // 128)
    )"""


_PADDED_COLUMNS = ", ".join(
    f"list_resize({name}, {name}_width, 0::FLOAT) AS {name}" for name in LIST_FEATURES
)

_PER_FEATURE = " UNION ALL ".join(
    f"SELECT run, mode, batch, slot, '{name}' AS feature, {name} AS cells, batch_rows, "
    f"{name}_width AS batch_width FROM batched"
    for name in LIST_FEATURES
)


def _testing_batches(latest_in: str) -> str:
    return f"""
    WITH {stored_transform_cte(latest_in)}, {_batched(_assign_lanes(_latest("testing")), _INTERLEAVED_ORDER_KEY)}
    SELECT record_id, batch, slot, latitude, longitude, {_PADDED_COLUMNS}
    FROM (SELECT * REPLACE ({map_all_features(SCALED_EXPR)}) FROM {with_scale_struct("batched")})
    """


TESTING_BATCHES = _testing_batches(latest_in="records")

TESTING_BATCHES_ON_LATEST_TRANSFORM = _testing_batches(latest_in="transforms")

_SPARSE_PARTS = ", ".join(
    f"""flatten(list([slot FOR x IN {name} IF x <> -1] ORDER BY slot)) AS {name}_slots,
    flatten(list(
        list_filter(range(len({name})), lambda i: {name}[i + 1] <> -1)::INTEGER[] ORDER BY slot
    )) AS {name}_steps,
    flatten(list(list_filter({name}, lambda x: x <> -1) ORDER BY slot)) AS {name}_values,
    [count(*), max(len({name}))]::INTEGER[] AS {name}_shape""" for name in LIST_FEATURES
)

SPARSE_TESTING_BATCHES = f"""
SELECT batch, list(record_id ORDER BY slot) AS record_id, list(latitude ORDER BY slot) AS latitude,
    list(longitude ORDER BY slot) AS longitude, {_SPARSE_PARTS}
FROM ({TESTING_BATCHES}) GROUP BY batch
"""

TRAINING_FEED_PROGRESS = f"""
WITH {_batched(_latest("training"), _FILE_ORDER_KEY)}
SELECT *, (sum(examples) OVER (ORDER BY epoch, batch))::BIGINT AS examples_so_far
FROM (
    SELECT unnest([0, 1, 2]) AS epoch, batch, batch_rows AS examples FROM batched WHERE slot = 0
)
"""

_ALIGNED_RECORDS = f"FROM ({_assign_lanes(_latest('validation'))}) WHERE len(duration) = len(temperature)"

MODEL_INPUTS = f"""
WITH {_batched(_ALIGNED_RECORDS, _INTERLEAVED_ORDER_KEY)}
SELECT record_id, batch, slot, [latitude, longitude] AS context,
    list_transform(
        range(1, duration_width + 1),
        lambda i: [coalesce(duration[i], 0), coalesce(temperature[i], 0)]
    ) AS sequence,
    len(duration)::INTEGER AS sequence_length
FROM batched
"""

SPARSE_BATCH_ENTRIES = f"""
WITH {_batched(_latest("validation"), _FILE_ORDER_KEY)}, entries AS (
    SELECT batch, feature, slot, unnest(range(batch_width))::INTEGER AS step,
        unnest(list_resize(cells, batch_width, 0::FLOAT)) AS value, batch_rows, batch_width
    FROM ({_PER_FEATURE})
)
SELECT * FROM entries WHERE value <> -1
"""

SPARSE_ENTRIES_WITHOUT_PADDING = f"""
WITH {_batched(_latest("training"), _FILE_ORDER_KEY)}
SELECT batch, feature, slot, unnest(range(len(cells)))::INTEGER AS step, unnest(cells) AS value,
    batch_rows, batch_width
FROM ({_PER_FEATURE})
"""

PADDED_VALIDATION_RECORDS = f"""
WITH {_batched(_latest("validation"), _FILE_ORDER_KEY)}
SELECT batch, slot, record_id, latitude, longitude, {_PADDED_COLUMNS} FROM batched
"""

TEXT_SEQUENCE_BATCHES = f"""
WITH {READINGS_CTE}, listed AS (
    SELECT id, year, row_number() OVER (ORDER BY id, year) - 1 AS place,
        list(coalesce(sflag, '-1') ORDER BY date, coalesce(sflag, '-1')) AS texts
    FROM readings GROUP BY id, year
), padded AS (
    SELECT *, list_resize(texts, width, '') AS cells FROM (
        SELECT *, (max(len(texts)) OVER (PARTITION BY place // 128))::INTEGER AS width FROM listed
    )
)
SELECT id, year, place // 128 AS batch, (place % 128)::INTEGER AS slot, width,
    list_filter(range(width), lambda i: cells[i + 1] <> '-1')::INTEGER[] AS steps,
    list_filter(cells, lambda cell: cell <> '-1') AS flags
FROM padded
"""

BATCH_SHAPES = f"""
WITH {_batched("FROM records", _FILE_ORDER_KEY)}, shapes AS (
    SELECT run, mode, batch, feature, batch_rows, batch_width, sum(len(cells))::BIGINT AS real_cells
    FROM ({_PER_FEATURE}) GROUP BY ALL
)
SELECT *, batch_rows::BIGINT * batch_width - real_cells AS padding_cells,
    padding_cells / nullif(padding_cells + real_cells, 0) AS padding_share
FROM shapes
"""
