"""Feature definitions for examples and their Spark storage types."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import ArrayType, DataType, IntegralType, NumericType, StringType

from seqloom.errors import ConfigError, SchemaError


class FeatureKind(NamedTuple):
    """A kind's storage type, accepted input type, padding value and missing-value sentinel."""

    sql_type: str
    accepts: type[DataType]
    padding: int | str
    missing: int | str


# The three kinds that serialized examples support, with their padding and missing-value sentinels.
FEATURE_KINDS = {
    "float32": FeatureKind("float", NumericType, padding=0, missing=-1),
    "int64": FeatureKind("bigint", IntegralType, padding=0, missing=-1),
    "string": FeatureKind("string", StringType, padding="", missing="-1"),
}

Z_SCORE = "z"

# The writer and the batch feed add these columns and would overwrite any with the same name.
RESERVED_COLUMNS = frozenset(
    "mode verdict status payload checksum file_name file_pos file_rank lane position "
    "epoch batch slot batch_rows".split()
)


@dataclass(frozen=True)
class Feature:
    """A model input: a scalar per example (contextual) or an array of time steps (sequential)."""

    name: str
    kind: str = "float32"
    sequential: bool = False
    transform: str | None = None

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ConfigError(f"feature name {self.name!r} is not a plain column name")
        if self.kind not in FEATURE_KINDS:
            raise ConfigError(f"feature {self.name!r} has unknown kind {self.kind!r}")
        if self.transform not in (None, Z_SCORE):
            raise ConfigError(
                f"feature {self.name!r} has unknown transform {self.transform!r}"
            )
        if self.transform and self.kind == "string":
            raise ConfigError(f"feature {self.name!r} is text and cannot be scaled")

    @classmethod
    def from_config(cls, entry: Mapping[str, Any]) -> Feature:
        """Parse ``{"name", "kind", "transform"}``; a list-valued kind declares a sequence."""
        match entry:
            case {"name": str(name), "kind": str(kind)}:
                return cls(name, kind, False, entry.get("transform"))
            case {"name": str(name), "kind": [str(kind), *_]}:
                return cls(name, kind, True, entry.get("transform"))
        raise ConfigError(f"a feature needs a name and a kind, got {entry!r}")

    @property
    def element_type(self) -> str:
        return FEATURE_KINDS[self.kind].sql_type

    @property
    def sql_type(self) -> str:
        return f"array<{self.element_type}>" if self.sequential else self.element_type

    @property
    def padding(self) -> Column:
        """The value used to pad a sequence to its batch's width."""
        return lit(FEATURE_KINDS[self.kind].padding).cast(self.element_type)

    @property
    def missing(self) -> Column:
        """The sentinel that marks missing values in dense arrays; omitted from sparse ones."""
        return lit(FEATURE_KINDS[self.kind].missing).cast(self.element_type)

    def as_list(self) -> Column:
        """Return the feature as an array column, wrapping a scalar in a single-element array."""
        return col(self.name) if self.sequential else array(self.name)

    def map(self, func: Callable[[Column], Column]) -> Column:
        """Apply ``func`` to the scalar, or to every element of the array."""
        column = col(self.name)
        if self.sequential:
            return F.transform(column, lambda element: func(element))
        return func(column)


@dataclass(frozen=True)
class FeatureSchema:
    """The ordered features of a dataset.

    ``carried`` maps passthrough columns to their Spark types. These are preserved unchanged
    with each example so that a dataset row can be traced back to its source.
    """

    features: tuple[Feature, ...]
    carried: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.features:
            raise ConfigError("a schema needs at least one feature")
        if len(self.types) < len(self.features) + len(self.carried):
            raise ConfigError(f"column names repeat in {[*self.carried, *self.names]}")
        if reserved := sorted(
            RESERVED_COLUMNS.intersection(map(str.lower, self.types))
        ):
            raise ConfigError(f"these column names are reserved: {', '.join(reserved)}")

    @classmethod
    def from_config(
        cls,
        entries: Iterable[Mapping[str, Any]],
        carried: Mapping[str, str] | None = None,
    ) -> FeatureSchema:
        return cls(
            tuple(Feature.from_config(entry) for entry in entries), dict(carried or {})
        )

    def __iter__(self) -> Iterator[Feature]:
        return iter(self.features)

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self]

    @property
    def contextual(self) -> list[Feature]:
        """The features with one value per example."""
        return [feature for feature in self if not feature.sequential]

    @property
    def sequential(self) -> list[Feature]:
        """The features with an array of time steps per example."""
        return [feature for feature in self if feature.sequential]

    @property
    def scaled(self) -> list[Feature]:
        """The features configured for z-score scaling."""
        return [feature for feature in self if feature.transform == Z_SCORE]

    @property
    def types(self) -> dict[str, str]:
        """The Spark type of every stored column, with passthrough columns first."""
        return {**self.carried, **{feature.name: feature.sql_type for feature in self}}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.types.items()
        )

    def carrying(self, **carried: str) -> FeatureSchema:
        """Return a copy with the passthrough columns set to the given names and Spark types."""
        return replace(self, carried=carried)

    def after_scaling(self, names: Iterable[str]) -> FeatureSchema:
        """Return the schema after scaling the named features, which converts integers to floats."""
        names = set(names)
        features = [replace(f, kind="float32") if f.name in names else f for f in self]
        return replace(self, features=tuple(features))

    def check(self, examples: DataFrame) -> None:
        """Raise ``SchemaError`` if a column is missing or a feature has the wrong shape or type."""
        actual_types = {column.name: column.dataType for column in examples.schema}
        if missing_columns := [name for name in self.types if name not in actual_types]:
            raise SchemaError(
                f"declared columns are absent: {', '.join(missing_columns)}"
            )
        for feature in self:
            actual = actual_types[feature.name]
            is_array = isinstance(actual, ArrayType)
            element_type = actual.elementType if is_array else actual
            is_compatible = isinstance(
                element_type, FEATURE_KINDS[feature.kind].accepts
            )
            if is_array != feature.sequential or not is_compatible:
                raise SchemaError(
                    f"{feature.name} is declared {feature.sql_type} but is {actual.simpleString()}"
                )

    def project(self, examples: DataFrame, *extra_cols: str) -> DataFrame:
        """Select ``extra_cols``, followed by the declared columns cast to their storage types."""
        casts = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.types.items()
        ]
        return examples.selectExpr(*(f"`{name}`" for name in extra_cols), *casts)


WEATHER_FEATURES = FeatureSchema(
    (
        Feature("latitude", transform=Z_SCORE),
        Feature("longitude", transform=Z_SCORE),
        Feature("duration", sequential=True, transform=Z_SCORE),
        Feature("temperature", sequential=True, transform=Z_SCORE),
    )
)
