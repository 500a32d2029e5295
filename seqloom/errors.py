"""Exceptions that callers are expected to handle."""


class SeqloomError(Exception):
    """Base class for all seqloom exceptions."""


class ConfigError(SeqloomError):
    """A configuration is incomplete or inconsistent."""


class SchemaError(SeqloomError):
    """A table's schema is incompatible with the declared features."""


class TransformError(SeqloomError):
    """A transform cannot be fitted, or a saved transform is missing a feature."""


class RunNotFoundError(SeqloomError):
    """No completed run exists, or the run does not contain the requested dataset."""


class CorruptFileError(SeqloomError):
    """A record file is cut off or fails a checksum."""


class TrainingError(SeqloomError):
    """A model has no usable training data."""
