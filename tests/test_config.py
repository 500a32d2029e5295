"""Test parsing and validation of feature schemas and configs."""

import json

import pytest

from seqloom.config import (
    BUNDLED_CONFIG_DIR,
    DatasetSpec,
    FeedConfig,
    FeedMode,
    PreprocessingConfig,
)
from seqloom.errors import ConfigError, SchemaError
from seqloom.schema import WEATHER_FEATURES, FeatureSchema
from seqloom.session import create_small_dataframe

SCALAR_FEATURE = {"name": "latitude", "kind": "float32"}


def load_bundled_config(name):
    return json.loads((BUNDLED_CONFIG_DIR / name).read_text())


def test_bracketed_kind_declares_array_feature():
    entries = [SCALAR_FEATURE, {"name": "days", "kind": ["int64"]}]
    schema = FeatureSchema.from_config(entries, {"id": "string"})
    assert [feature.name for feature in schema.contextual] == ["latitude"]
    assert [feature.name for feature in schema.sequential] == ["days"]
    assert schema.types == {
        "id": "string",
        "latitude": "float",
        "days": "array<bigint>",
    }
    assert schema.after_scaling(["days"]).types["days"] == "array<float>"


@pytest.mark.parametrize(
    "entries, complaint",
    [
        ([], "at least one feature"),
        ([{"name": "latitude"}], "needs a name and a kind"),
        ([SCALAR_FEATURE | {"kind": "float16"}], "unknown kind"),
        ([SCALAR_FEATURE | {"transform": "log"}], "unknown transform"),
        ([SCALAR_FEATURE | {"kind": "string", "transform": "z"}], "cannot be scaled"),
        ([SCALAR_FEATURE | {"name": "a.b"}], "not a plain column name"),
        ([SCALAR_FEATURE, SCALAR_FEATURE], "names repeat"),
        ([SCALAR_FEATURE | {"name": "Position"}], "reserved: position"),
    ],
)
def test_rejects_invalid_schema(entries, complaint):
    with pytest.raises(ConfigError, match=complaint):
        FeatureSchema.from_config(entries)


@pytest.mark.parametrize(
    "ddl", ["longitude double", "latitude string", "latitude array<double>"]
)
def test_schema_check_rejects_missing_column_or_type_mismatch(spark, ddl):
    with pytest.raises(SchemaError, match="latitude"):
        FeatureSchema.from_config([SCALAR_FEATURE]).check(
            create_small_dataframe(spark, [], ddl)
        )


@pytest.mark.parametrize(
    "modes, complaint",
    [
        ([{"name": "training", "transform": "analysis"}], "unknown transform"),
        (
            [{"name": "a", "transform": "identity"}, {"name": "b", "transform": "a"}],
            "unknown",
        ),
        ([{"name": "analysis"}, {"name": "analysis"}], "names two"),
        ([{"name": "../analysis"}], "cannot name a mode"),
        ([{"name": "rejected"}], "cannot name a mode"),
        ([{"transform": "identity"}], "lacks 'name'"),
    ],
)
def test_rejects_invalid_modes(modes, complaint):
    with pytest.raises(ConfigError, match=complaint):
        DatasetSpec.from_dict({"data": {"schema": [SCALAR_FEATURE]}, "modes": modes})


def test_bundled_configs_have_matching_schemas():
    preprocessing_config = PreprocessingConfig.load(
        BUNDLED_CONFIG_DIR / "preprocessing.json"
    )
    assert preprocessing_config.datasets.schema == WEATHER_FEATURES
    assert FeedConfig.load(BUNDLED_CONFIG_DIR / "feed.json").schema == WEATHER_FEATURES


def test_missing_query_file_error_includes_filename(tmp_path):
    (tmp_path / "config.json").write_text(
        json.dumps(load_bundled_config("preprocessing.json"))
    )
    with pytest.raises(ConfigError, match="summer_examples.sql does not exist"):
        PreprocessingConfig.load(tmp_path / "config.json")


def test_invalid_json_error_includes_filename(tmp_path):
    (tmp_path / "feed.json").write_text("{")
    with pytest.raises(ConfigError, match="feed.json is not valid JSON"):
        FeedConfig.load(tmp_path / "feed.json")


def test_only_configured_stages_are_enabled():
    assert FeedMode.from_dict({"batch": {"batch_size": 4}}) == FeedMode(batch_size=4)


def test_accepts_data_loader_buffer_and_thread_settings():
    stages = {
        "shuffle_micro": {"buffer_size": 64},
        "interleave": {"cycle_length": 3, "num_parallel_calls": 2},
        "batch": {"batch_size": 4},
        "prefetch": {"buffer_size": 2},
        "repeat": {},
    }
    expected = FeedMode(interleave=3, shuffle_records=True, batch_size=4, endless=True)
    assert FeedMode.from_dict(stages) == expected


@pytest.mark.parametrize(
    "stages, complaint",
    [
        ({}, "lacks 'batch.batch_size'"),
        ({"batch": {"batch_size": 0}}, "positive integer"),
        ({"batch": {"batch_size": 4}, "shuffle": {}}, "unknown stage 'shuffle'"),
    ],
)
def test_rejects_invalid_stages(stages, complaint):
    with pytest.raises(ConfigError, match=complaint):
        FeedMode.from_dict(stages)


def test_records_format_rejects_passthrough_columns():
    config = load_bundled_config("feed.json")
    config["data"] |= {"format": "records", "carry": {"id": "string"}}
    with pytest.raises(ConfigError, match="features only"):
        FeedConfig.from_dict(config)
