"""JSON configuration for the preprocessing job and the training feed.

All validation that does not need data runs at load time, before any job starts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from seqloom.errors import ConfigError, SchemaError
from seqloom.operators.batching import BATCH_SIZE
from seqloom.schema import FeatureSchema
from seqloom.sources.runs import FILE_FORMATS, PARQUET, RECORDS, RUN_NAME_FORMAT

BUNDLED_CONFIG_DIR = Path(__file__).parent / "configs"
IDENTITY_NAME = "identity"
RESERVED_NAMES = (IDENTITY_NAME, "rejected")
DEFAULT_SEED = 42

# Stages that a feed mode can configure, in execution order.
FEED_STAGES = (
    "transform",
    "transformed",
    "shuffle_macro",
    "interleave",
    "shuffle_micro",
    "map",
    "batch",
    "prefetch",
    "repeat",
)


def _load_json(path: Path | str) -> dict[str, Any]:
    try:
        return json.loads(Path(path).read_text())
    except json.JSONDecodeError as error:
        raise ConfigError(f"{path} is not valid JSON: {error}") from error


def _get_config_value(config: Mapping[str, Any], key_path: str) -> Any:
    for key in key_path.split("."):
        if not isinstance(config, Mapping) or key not in config:
            raise ConfigError(f"the configuration lacks {key_path!r}")
        config = config[key]
    return config


def _parse_schema(config: Mapping[str, Any]) -> FeatureSchema:
    return FeatureSchema.from_config(
        _get_config_value(config, "data.schema"), config["data"].get("carry")
    )


def _check_format(file_format: str, schema: FeatureSchema) -> None:
    if file_format not in FILE_FORMATS:
        raise ConfigError(
            f"unknown format {file_format!r}; use one of {', '.join(FILE_FORMATS)}"
        )
    if file_format == RECORDS and schema.carried:
        raise ConfigError(
            "record files hold features only; declare carried columns as features"
        )


@dataclass(frozen=True)
class Mode:
    """A named split of the examples.

    A mode without a ``transform`` is an analysis mode: it is used to fit a transform and writes
    no examples. Other modes write their examples scaled with the transform of the referenced
    analysis mode, or unscaled if ``transform`` is 'identity'.
    """

    name: str
    transform: str | None = None
    shuffle: bool = False


@dataclass(frozen=True)
class DatasetSpec:
    """The schema, modes and options for writing labelled examples as datasets."""

    schema: FeatureSchema
    modes: tuple[Mode, ...]
    strict_labels: bool = False
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        names = [mode.name for mode in self.modes]
        for name in names:
            is_valid = (
                re.fullmatch(r"[^\W_][\w.-]*", name) and name not in RESERVED_NAMES
            )
            if not is_valid or names.count(name) > 1:
                raise ConfigError(f"{name!r} cannot name a mode, or names two")
        known_transforms = {IDENTITY_NAME, *(mode.name for mode in self.analysis_modes)}
        for mode in self.dataset_modes:
            if mode.transform not in known_transforms:
                raise ConfigError(
                    f"mode {mode.name!r} names unknown transform {mode.transform!r}"
                )

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> DatasetSpec:
        """Parse ``data.schema``, ``data.carry``, ``modes``, ``strict_labels`` and ``seed``."""
        modes = [
            Mode(
                _get_config_value(mode, "name"),
                mode.get("transform"),
                mode.get("shuffle", False),
            )
            for mode in _get_config_value(config, "modes")
        ]
        strict = config.get("strict_labels", False)
        seed = config.get("seed", DEFAULT_SEED)
        return cls(_parse_schema(config), tuple(modes), strict, seed)

    @classmethod
    def load(cls, path: Path | str) -> DatasetSpec:
        return cls.from_dict(_load_json(path))

    def check(self, examples: DataFrame) -> None:
        """Validate that ``examples`` has the declared columns and a string ``mode`` column."""
        self.schema.check(examples)
        if ("mode", "string") not in examples.dtypes:
            raise SchemaError(
                "examples need a text column 'mode' that holds their label"
            )

    @property
    def analysis_modes(self) -> list[Mode]:
        """The modes used to fit transforms."""
        return [mode for mode in self.modes if mode.transform is None]

    @property
    def dataset_modes(self) -> list[Mode]:
        """The modes whose examples are written."""
        return [mode for mode in self.modes if mode.transform is not None]


@dataclass(frozen=True)
class PreprocessingConfig:
    """The source query, dataset spec and output location of a preprocessing run.

    ``output`` and ``job_name`` are ``strftime`` templates. In the query, ``{name}`` refers to a
    Parquet table in ``tables``, and ``:name`` binds a value from ``parameters``.
    """

    query: str
    datasets: DatasetSpec
    output: str
    job_name: str = f"preprocessing-{RUN_NAME_FORMAT}"
    tables: Mapping[str, str] = field(default_factory=dict)
    parameters: Mapping[str, Any] = field(default_factory=dict)
    file_format: str = PARQUET

    def __post_init__(self) -> None:
        _check_format(self.file_format, self.datasets.schema)

    @classmethod
    def load(cls, path: Path | str) -> PreprocessingConfig:
        """Load a config and its query file, searching the config directory first, then the CWD."""
        config = _load_json(path)
        query_path = Path(_get_config_value(config, "data.path"))
        query_file = next(
            (
                file
                for file in (Path(path).parent / query_path, query_path)
                if file.is_file()
            ),
            None,
        )
        if query_file is None:
            raise ConfigError(f"the query file {query_path} does not exist")
        return cls(
            query=query_file.read_text(),
            datasets=DatasetSpec.from_dict(config),
            output=_get_config_value(config, "output.path"),
            job_name=config.get("pipeline", config).get("job_name", cls.job_name),
            tables=config["data"].get("tables", {}),
            parameters=config["data"].get("parameters", {}),
            file_format=config["output"].get("format", PARQUET),
        )


@dataclass(frozen=True)
class FeedMode:
    """The input pipeline stages for one mode. Only configured stages are applied.

    A repeating mode either sets ``epochs``, or is ``endless`` and needs a count from the caller.
    """

    transform: str = IDENTITY_NAME
    stored_scaled: bool = False
    shuffle_files: bool = False
    interleave: int | None = None
    shuffle_records: bool = False
    batch_size: int = BATCH_SIZE
    epochs: int | None = None
    endless: bool = False

    def __post_init__(self) -> None:
        for name in ("interleave", "batch_size", "epochs"):
            count = getattr(self, name)
            if count is not None and (not isinstance(count, int) or count < 1):
                raise ConfigError(f"{name} must be a positive integer, got {count!r}")

    @classmethod
    def from_dict(cls, stages: Mapping[str, Any]) -> FeedMode:
        """Parse a mode's stages.

        ``map``, ``prefetch``, buffer sizes and thread counts only apply to single-machine loaders.
        They are accepted but ignored so that such loaders can share the config file.
        """
        if unknown := sorted(stages.keys() - FEED_STAGES):
            raise ConfigError(
                f"unknown stage {unknown[0]!r}; use {', '.join(FEED_STAGES)}"
            )
        interleaved = "interleave" in stages
        repeat_count = stages.get("repeat", {}).get("count")
        return cls(
            transform=stages.get("transform", IDENTITY_NAME),
            stored_scaled=stages.get("transformed", False),
            shuffle_files="shuffle_macro" in stages,
            interleave=(
                _get_config_value(stages, "interleave.cycle_length")
                if interleaved
                else None
            ),
            shuffle_records="shuffle_micro" in stages,
            batch_size=_get_config_value(stages, "batch.batch_size"),
            epochs=repeat_count,
            endless="repeat" in stages and repeat_count is None,
        )


@dataclass(frozen=True)
class FeedConfig:
    """The run location, record schema and per-mode read settings of the feed.

    The transform is loaded from the same run as the data unless ``transform_path`` overrides it.
    """

    path: str
    schema: FeatureSchema
    modes: Mapping[str, FeedMode]
    transform_path: str | None = None
    file_format: str = PARQUET
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        _check_format(self.file_format, self.schema)

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> FeedConfig:
        modes = _get_config_value(config, "data.modes")
        return cls(
            path=_get_config_value(config, "data.path"),
            schema=_parse_schema(config),
            modes={name: FeedMode.from_dict(stages) for name, stages in modes.items()},
            transform_path=config["data"].get("transform_path"),
            file_format=config["data"].get("format", PARQUET),
            seed=config.get("seed", DEFAULT_SEED),
        )

    @classmethod
    def load(cls, path: Path | str) -> FeedConfig:
        return cls.from_dict(_load_json(path))

    def stages(self, mode: str) -> FeedMode:
        """Return the stages for ``mode``, or raise ``ConfigError`` if it is not configured."""
        if mode not in self.modes:
            raise ConfigError(
                f"unknown mode {mode!r}; there are {', '.join(self.modes)}"
            )
        return self.modes[mode]
