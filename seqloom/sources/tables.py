"""The source tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "measurements": (
        "id string, date date, element string, value double, mflag string, qflag string, "
        "sflag string, obs_time string, shard string, loaded_at timestamp_ntz"
    ),
    "stations": "id string, latitude double, longitude double, elevation double, name string",
    "revisions": (
        "revision_id bigint, issued_at timestamp_ntz, change string, shard string, id string, "
        "date date, element string, value double, qflag string"
    ),
    "examples": (
        "example_id bigint, id string, date date, latitude double, longitude double, "
        "duration array<bigint>, temperature array<double>, mode string"
    ),
    "records": (
        "record_id bigint, run string, mode string, file_name string, file_pos int, "
        "latitude float, longitude float, duration array<float>, temperature array<float>"
    ),
    "transforms": "run string, name string, feature string, mean double, variance double",
    "encoded_records": "payload_id bigint, payload binary",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
}
SCHEMAS["scattered_records"] = SCHEMAS["records"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
