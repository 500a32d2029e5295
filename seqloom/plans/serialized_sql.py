"""DuckDB reference query for the record file round trip in :mod:`seqloom.plans.serialized`."""

from seqloom.plans.shared_sql import (
    DATASETS,
    VALID_EXAMPLES_CTE,
    map_all_features,
    fitted_transform_cte,
    mode_routing_cte,
    with_scale_struct,
)

# Values in the testing split are rounded to float on write and scaled only afterwards.
_FEED_SCALING_EXPR = "((if(mode = 'testing', $x::FLOAT::DOUBLE, $x) - s.$f_mean) / s.$f_deviation)::FLOAT"

FED_DATASETS = f"""
WITH {VALID_EXAMPLES_CTE}, {fitted_transform_cte("whole")}, {mode_routing_cte("whole", *DATASETS)}
SELECT mode, example_id, {map_all_features(_FEED_SCALING_EXPR)} FROM {with_scale_struct("routed")}
"""
