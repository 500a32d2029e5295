"""Building folders of small tables. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from seqloom.schema import WEATHER_FEATURES
from seqloom.sources.tables import SCHEMAS, table_path

STATION = "AAA00000001"
RUN = "2022-01-01-00-00-00"

# Columns that are never null, keyed by table name.
NON_NULL_COLUMNS = {
    "measurements": {"shard", "loaded_at"},
    "stations": {"id"},
    "revisions": {"revision_id", "issued_at"},
    "examples": {"example_id", "duration", "temperature"},
    "encoded_records": {"payload_id"},
    "events": {"event_id"},
}
HOT_KEY_COLUMNS = {
    "measurements": "id",
    "revisions": "id",
    "examples": "id",
    "records": "file_name",
    "events": "user_id",
}
UNIQUE_ID_COLUMNS = {
    "examples": "example_id",
    "records": "record_id",
    "encoded_records": "payload_id",
}


def get_data_dir(scale_factor: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    schema = pq.read_schema(
        table_path(get_data_dir("sf0.001"), table_name)
    ).remove_metadata()
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given rows to their tables, and write all other tables empty."""
    for name in SCHEMAS:
        write_rows(Path(table_path(str(output_dir), name)), name, tables.get(name, []))
    return str(output_dir)


def snapshot_mtimes(directory: object) -> dict[Path, int]:
    """Return the modification time of each file under the directory."""
    files = (path for path in Path(str(directory)).rglob("*") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files}


def make_measurement(day: str, value: float | None, **overrides) -> dict:
    row = {
        "id": STATION,
        "date": date.fromisoformat(day),
        "element": "TMAX",
        "value": value,
    }
    return (
        row | {"shard": day[:4], "loaded_at": datetime.fromisoformat(day)} | overrides
    )


def make_station(
    station_id: str = STATION, latitude: float | None = 59.0, longitude: float = 18.0
) -> dict:
    return {"id": station_id, "latitude": latitude, "longitude": longitude}


def make_revision(
    row_id: int, day: str, value: float | None = None, **overrides
) -> dict:
    metadata = {
        "revision_id": row_id,
        "issued_at": datetime(2021, 1, 1),
        "change": "upsert",
    }
    return make_measurement(day, value) | metadata | overrides


def make_example(
    row_id: int, temperature: list, mode: str = "analysis,training", **overrides
) -> dict:
    duration = [min(step, 1) for step in range(len(temperature))]
    fields = {"duration": duration, "temperature": temperature, "mode": mode}
    return (
        {"example_id": row_id, "date": date(2015, 6, 1)}
        | make_station()
        | fields
        | overrides
    )


def make_record(
    row_id: int, temperature: list, mode: str = "training", **overrides
) -> dict:
    metadata = {
        "record_id": row_id,
        "run": RUN,
        "file_name": "part-0",
        "file_pos": row_id,
    }
    return make_example(row_id, temperature, mode) | metadata | overrides


def transform(run: str = RUN, mean: float = 0.0, variance: float = 1.0) -> list[dict]:
    state = {"run": run, "name": "analysis", "mean": mean, "variance": variance}
    return [state | {"feature": name} for name in WEATHER_FEATURES.names]


def write_dirty_tables(data_dir: str, output_dir: Path) -> str:
    """Copy the tables in random row order, injecting nulls, duplicates and one hot key per table.

    Records are replicated across hundreds of file names, with ties and gaps in ``file_pos``.
    """
    rng = random.Random(7)
    tables = {name: read_rows(data_dir, name) for name in SCHEMAS}
    tables["records"] = [
        row | {"file_name": f"part-{rng.randrange(260)}", "file_pos": rng.randrange(40)}
        for row in tables["records"] * 20
    ]
    for name, rows in tables.items():
        if key := HOT_KEY_COLUMNS.get(name):
            for row in rows[::3]:
                row[key] = rows[0][key]
        if name in NON_NULL_COLUMNS:
            for row in rng.sample(rows, len(rows) // 10):
                row[rng.choice(sorted(row.keys() - NON_NULL_COLUMNS[name]))] = None
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 5)]
        rng.shuffle(rows)
        if key := UNIQUE_ID_COLUMNS.get(name):
            for i, row in enumerate(rows):
                row[key] = 3 * i
    return write_tables(output_dir, **tables)
