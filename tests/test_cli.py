import inspect
import json
from unittest import mock

import pytest

from cirrolake import cli
from cirrolake.plans.silver import read_location
from cirrolake.sources.service import Service
from tests.samples import (
    body,
    daily,
    daily_row,
    make_df,
    land,
    line,
    places,
    raw,
    raw_row,
    response_row,
    responses,
    run_row,
)


@pytest.fixture
def run(lake, tmp_path, capsys):
    """Run a CLI job against the lake. DataFrame options are written to Parquet and passed as paths."""

    def run_job(job: str, *flags: str, status: int = 0, **options):
        argv = [job, "--lake", lake.root, *flags]
        for name, value in options.items():
            if not isinstance(value, str):
                value.write.mode("ignore").parquet(str(tmp_path / name))
                value = str(tmp_path / name)
            argv += [f"--{name.replace('_', '-')}", value]
        assert cli.main(argv) == status
        return json.loads(capsys.readouterr().out or "null")

    return run_job


def test_jobs_run_end_to_end_from_fetch_to_gold(run, tmp_path):
    response_body = body(["2024-01-31", "2024-02-01"])
    responses_path = str(tmp_path / "calls")
    fake_service = Service(
        "https://weather.invalid", transport=lambda url, timeout: (200, response_body)
    )
    options = {"locations": places("alby"), "run_time": "2024-03-01"}
    with mock.patch("cirrolake.jobs.Service", return_value=fake_service):
        run("fetch", url=fake_service.url, output=responses_path, **options)
    assert run("ingest", responses=responses_path, **options) == {
        "load_id": "1709251200.0",
        "rows": 2,
        "files": 1,
    }
    assert (
        run("bronze", **options)["rows"]
        == run("silver")["rows"]
        == run("gold", "--incremental")["rows"]
        == 2
    )
    assert run("sql-path", **options) == {"passed": True, "failed_tests": []}
    assert run("parity")["matched"] == 4
    assert (
        run("backfill", responses=responses_path)["rows"]
        == run("correct", responses=responses_path)["rows"]
        == 2
    )
    assert (
        run(
            "roll-back",
            load_runs=make_df([run_row("1709251200.0", "failed")], "load_runs"),
        )["rows"]
        == 0
    )
    assert run("gold")["rows"] == 0
    assert run("parity", status=1)["only_sql"] == 2


def test_outage_fails_fetch_and_ingest_run_but_records_all_attempts(
    run, lake, tmp_path
):
    failing_service = Service(
        "https://weather.invalid",
        retry_delay_seconds=0,
        transport=lambda url, timeout: (503, ""),
    )
    responses_path = str(tmp_path / "calls")
    options = {"locations": places("alby"), "run_time": "2024-03-01"}
    with mock.patch("cirrolake.jobs.Service", return_value=failing_service):
        report = run(
            "fetch", status=1, url=failing_service.url, output=responses_path, **options
        )
    assert report["failures"] == ["alby from 2024-01-01 to 2024-02-29"]
    fetch_times = [
        row.fetched_at for row in lake.spark.read.parquet(responses_path).collect()
    ]
    assert len(fetch_times) == 3
    assert (
        run(
            "ingest-run",
            status=1,
            responses=responses_path,
            run_time=str(max(fetch_times)),
        )
        == report
    )


def test_future_date_does_not_advance_cursor(run, lake):
    run(
        "stream-cursors",
        arrivals=responses(response_row(1, body(["2024-01-01", "9999-12-31"]))),
    )
    assert str(lake.cursors.read().first().cursor_date) == "2024-01-01"


def test_expire_by_table_path_reports_undeletable_files_as_reclaimable(
    lake, tmp_path, capsys
):
    with mock.patch("cirrolake.sources.folders._made_in_this_run", set()):
        for _ in range(6):
            lake.bronze.replace(raw(raw_row()))
    old_files = lake.bronze.read(1).inputFiles()
    assert (
        cli.main(["expire", "--path", lake.bronze.path, "--run-time", "2999-01-01"])
        == 0
    )
    assert json.loads(capsys.readouterr().out)["pending_bytes"] > 0
    assert (
        cli.main(
            ["reclaimable", "--path", lake.bronze.path, "--output", f"{tmp_path}/list"]
        )
        == 0
    )
    reclaimable_files = [
        row.value for row in lake.spark.read.text(f"{tmp_path}/list").collect()
    ]
    assert reclaimable_files == [file.replace("file://", "file:") for file in old_files]


def test_failed_checks_and_tests_set_exit_status(run, lake, tmp_path):
    landing_dir = str(tmp_path / "elsewhere")
    land(landing_dir, "daily_weather_alby/1.jsonl.gz", line(raw_row(high=999.9)))
    inputs = {"locations": places("alby"), "landing": landing_dir}
    run("medallion", status=1, **inputs)
    run("gold", status=1)
    assert run("bronze", "--no-strict", **inputs)["quarantined_rows"] == 1
    assert run("repair", **inputs)["rows"] == 1
    assert run("sql-path", status=1, **inputs)["failed_tests"] == [
        "silver_temp_max_not_null"
    ]


def test_maintenance_covers_all_existing_tables(run, lake):
    run("gate-loads", raw=raw(raw_row(), raw_row(load=None)), locations=places("alby"))
    reports = run("maintain", keep_days="0", keep_last="1", run_time="2999-01-01")
    assert [report["table"] for report in reports] == [
        lake.bronze.path,
        lake.held_loads.path,
    ]
    assert len(lake.bronze.version_numbers()) == 1 and lake.bronze.read().collect() == [
        raw_row()
    ]


@pytest.mark.parametrize("job", ["stream-cursors", "stream-sessions"])
def test_streaming_job_processes_available_input(run, job):
    assert (
        run(job, arrivals=responses(response_row(1, body(["2024-01-01"]))))["rows"] == 1
    )


@pytest.mark.parametrize("job", ["bronze", "distinct", "silver", "gold", "checks"])
def test_raw_stream_reads_landing_directory_by_default(run, lake, job):
    land(lake.landing, "daily_weather_alby/1.jsonl.gz", line(raw_row()))
    inputs = {
        "locations": places("alby"),
        "load_runs": make_df([run_row("1")], "load_runs"),
    }
    job_params = inspect.signature(cli.JOBS[f"stream-{job}"]).parameters
    assert (
        run(
            f"stream-{job}",
            **{name: inputs[name] for name in inputs.keys() & job_params},
        )["rows"]
        == 1
    )


def test_lay_out_repartitions_large_table_and_restore_reverts_layout(run, lake):
    rows = [daily_row("2024-01-01"), daily_row("2024-02-01")]
    lake.silver.replace(daily(*rows))
    assert [report["rows"] for report in run("lay-out", expected_gib="5000")] == [2]
    assert (
        run("lay-out", expected_gib="5000") == []
        and len(lake.silver.version().folders) == 2
    )
    assert sorted(read_location(lake.silver, "alby").collect()) == rows
    run("restore", table="silver", version="1")
    assert sorted(read_location(lake.silver, "alby").collect()) == rows


def test_sql_reads_restored_table(run, lake, capsys):
    lake.bronze.replace(raw(raw_row(location="before")))
    lake.bronze.replace(raw(raw_row(location="after")))
    run("restore", table="gold", version="1", status=1)
    assert run("restore", table="bronze", version="1")["version"] == 3
    assert (
        cli.main(
            [
                "sql",
                "--lake",
                lake.root,
                "--statement",
                "SELECT upper(location) FROM bronze",
            ]
        )
        == 0
    )
    assert "BEFORE" in capsys.readouterr().out and lake.spark.catalog.dropTempView(
        "bronze"
    )


def test_query_writes_result_to_parquet(spark, data_root, tmp_path):
    output_path = str(tmp_path / "preview")
    assert (
        cli.main(
            [
                "query",
                "gold_preview",
                "--data",
                str(data_root / "sf0.001"),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 5


@pytest.mark.parametrize("command", [*cli.JOBS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert command in capsys.readouterr().out
