"""Prepare and load sequence datasets for model training with Spark."""

import sys

from pyspark import cloudpickle

from seqloom.config import DatasetSpec, FeedConfig, PreprocessingConfig
from seqloom.jobs.feed import Feed, create_dataset
from seqloom.jobs.preprocessing import run_preprocessing
from seqloom.jobs.writer import write_run
from seqloom.schema import Feature, FeatureSchema
from seqloom.session import create_session

__all__ = [
    "DatasetSpec",
    "Feature",
    "FeatureSchema",
    "Feed",
    "FeedConfig",
    "PreprocessingConfig",
    "create_dataset",
    "create_session",
    "run_preprocessing",
    "write_run",
]

# Pickle task helpers by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
