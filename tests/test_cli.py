"""End-to-end CLI tests, from configuration to output files."""

import json
from pathlib import Path
from unittest.mock import patch

import pytest

from seqloom.cli import main
from seqloom.config import BUNDLED_CONFIG_DIR
from seqloom.plans import splits_sql, streams, streams_sql
from seqloom.plans.catalog import BATCH_JOBS, STREAM_JOBS
from seqloom.sources.runs import RunFolder
from seqloom.sources.tables import table_path
from tests.comparing import assert_same_rows, run_sql
from tests.sessions import SimulatedCrash
from tests.tables import read_rows, snapshot_mtimes, write_rows


def run(action, **options):
    main(
        ["--action", action, *(f"--{name}={value}" for name, value in options.items())]
    )


def write_configs(base_dir, data_dir, file_format):
    """Copy the bundled configs, overriding paths and file format as a user would."""
    preprocessing_config = json.loads(
        (BUNDLED_CONFIG_DIR / "preprocessing.json").read_text()
    )
    feed_config = json.loads((BUNDLED_CONFIG_DIR / "feed.json").read_text())
    tables = {
        name: table_path(data_dir, name)
        for name in preprocessing_config["data"]["tables"]
    }
    preprocessing_config["data"] |= {
        "path": str(BUNDLED_CONFIG_DIR / preprocessing_config["data"]["path"]),
        "tables": tables,
    }
    preprocessing_config["output"] = {
        "path": f"{base_dir}/{preprocessing_config['output']['path']}",
        "format": file_format,
    }
    feed_config["data"] |= {"path": f"{base_dir}/runs/*", "format": file_format}
    (base_dir / "writing.json").write_text(json.dumps(preprocessing_config))
    (base_dir / "feed.json").write_text(json.dumps(feed_config))
    return base_dir / "writing.json", base_dir / "feed.json"


@pytest.mark.parametrize("file_format", ["parquet", "records"])
def test_preprocess_then_batch_then_train(
    spark, data_dir, tmp_path, capsys, file_format
):
    preprocessing_config, feed_config = write_configs(tmp_path, data_dir, file_format)
    run("preprocessing", config=preprocessing_config)
    assert Path(capsys.readouterr().out.strip(), "_finished.json").exists()

    run(
        "batching",
        config=feed_config,
        mode="training",
        epochs=3,
        output=tmp_path / "batches",
    )
    example_count = (
        spark.read.parquet(f"{tmp_path}/batches")
        .selectExpr("sum(size(latitude))")
        .first()[0]
    )
    summary = run_sql(
        f"FROM ({splits_sql.SPLIT_SUMMARY}) WHERE mode = 'training'", data_dir
    )
    assert example_count == 3 * summary["examples"][0].as_py()

    run("training", config=feed_config, epochs=1, output=tmp_path / "model")
    assert "testing" in capsys.readouterr().out


def test_interrupted_run_is_modified_only_when_resumed(spark, rough_dir, tmp_path):
    preprocessing_config, _ = write_configs(tmp_path, rough_dir, "parquet")
    with patch.object(
        RunFolder, "write_files", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        run("preprocessing", config=preprocessing_config)
    (interrupted_run,) = (tmp_path / "runs").iterdir()
    mtimes_before = snapshot_mtimes(interrupted_run)

    run("preprocessing", config=preprocessing_config)
    assert snapshot_mtimes(interrupted_run) == mtimes_before
    run("preprocessing", config=preprocessing_config, resume=interrupted_run)
    assert mtimes_before.items() < snapshot_mtimes(interrupted_run).items()
    assert len(list(tmp_path.glob("runs/*/_finished.json"))) == 2


def test_builtin_job_writes_result(spark, data_dir, folder):
    run("job", name="split_summary", data=data_dir, result=folder)
    assert_same_rows(
        spark.read.parquet(folder.path), run_sql(splits_sql.SPLIT_SUMMARY, data_dir)
    )


def test_streaming_job_processes_backlog_in_bounded_micro_batches(
    spark, rough_dir, tmp_path, folder
):
    rows = read_rows(rough_dir, "revisions")
    input_dir = tmp_path / "inbox"
    for i in range(2):
        write_rows(input_dir / f"{i}.parquet", "revisions", rows[i::2])
    options = {"data": rough_dir, "inbox": input_dir, "output": folder, "max-bytes": 1}
    run("streaming", name="latest_revisions", **options)
    assert len(list(Path(folder.path).glob("versions/*.json"))) == 2
    result_df = streams.latest_revisions(rough_dir, folder).result()
    assert_same_rows(result_df, run_sql(streams_sql.LATEST_REVISIONS, rough_dir))


def test_list_prints_every_job_with_description(capsys):
    run("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    for name, job in (BATCH_JOBS | STREAM_JOBS).items():
        assert [name, job.__doc__.splitlines()[0]] in lines


@pytest.mark.parametrize(
    "action, options, complaint",
    [
        ("batching", {"config": "feed.json"}, "needs --mode and --output"),
        ("preprocessing", {"config": "absent.json"}, "absent.json"),
        ("job", {"name": "run_catalog", "data": "absent"}, "absent/records.parquet"),
        ("job", {"name": "nothing", "data": "tables"}, "no such job"),
        (
            "job",
            {"name": "run_catalog", "data": "tables", "output": "out"},
            "use --result",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, capsys, action, options, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        run(action, **options)
    assert exc_info.value.code == 1
    assert complaint in capsys.readouterr().err
