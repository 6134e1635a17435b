"""Tests for stream recovery from a failure between a micro-batch's table commits and its checkpoint."""

import os
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet
import pytest

from cirrolake.plans.gold import monthly_summary
from cirrolake.schemas import SILVER_COLUMNS, TEMP_MAX
from cirrolake.sources import landing
from cirrolake.sources.datasets import SCHEMAS, table_path
from cirrolake.sources.replay import replay_table, stream_parquet
from cirrolake.streaming import layers, monitors
from cirrolake.streaming.runner import StreamRunner
from tests.comparison import assert_same_rows
from tests.samples import (
    EARLIER,
    arrow_table,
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
    run_row,
    stopped_before_commit,
)


class FailAfterFirstBatchRunner(StreamRunner):
    """Runner that fails after processing the first micro-batch, so Spark replays it on restart."""

    def run(self, stream, handle, output_mode="append"):
        def handle_then_fail(batch_df, progress):
            handle(batch_df, progress)
            raise RuntimeError("stopped by the test")

        with pytest.raises(Exception, match="stopped by"):
            super().run(stream, handle_then_fail, output_mode)


def run_with_restart(lake, job) -> None:
    """Fail the job, restart it, and assert that another run with no new input commits nothing."""
    checkpoint = lake.checkpoint("test")
    job(FailAfterFirstBatchRunner(checkpoint))
    job(StreamRunner(checkpoint))
    versions = [table.version().number for table in lake.existing_tables().values()]
    job(StreamRunner(checkpoint))
    assert [
        table.version().number for table in lake.existing_tables().values()
    ] == versions


def make_input_stream(lake, table_name: str, *batches: list[tuple]):
    input_dir = Path(lake.root, "arrivals")
    input_dir.mkdir(parents=True)
    for index, rows in enumerate(batches):
        file_path = input_dir / f"{index}.parquet"
        pyarrow.parquet.write_table(arrow_table(rows, SCHEMAS[table_name]), file_path)
        os.utime(file_path, (index + 1, index + 1))
    return stream_parquet(
        lake.spark, str(input_dir), SCHEMAS[table_name], files_per_batch=1
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_rows_exactly_once_across_batches(lake, tmp_path, files):
    rows = [raw_row(load=str(i // 2)) for i in range(60)]
    batches = []
    raw(*rows).repartition(files).write.parquet(
        table_path(str(tmp_path), "weather_raw")
    )
    raw_stream = replay_table(lake.spark, str(tmp_path), "weather_raw")
    StreamRunner(lake.checkpoint("test")).run(
        raw_stream, lambda batch_df, _: batches.append(batch_df.collect())
    )
    assert len(batches) == 3
    assert_same_rows([row for batch in batches for row in batch], rows)


def test_stream_with_trigger_interval_waits_for_new_files(lake):
    land(lake.landing, "daily_weather_alby/1.jsonl.gz", "early")
    seen_lines = []

    def handle_batch(batch_df, progress):
        seen_lines.extend(row.line_text for row in batch_df.collect())
        if "late" in seen_lines:
            raise RuntimeError("stopped by the test")
        land(lake.landing, "daily_weather_brun/2.jsonl.gz", "late")

    line_stream = landing.stream_lines(lake.spark, lake.landing, files_per_batch=10)
    with pytest.raises(Exception, match="stopped by"):
        StreamRunner(lake.checkpoint("test"), interval="100 milliseconds").run(
            line_stream, handle_batch
        )
    assert seen_lines == ["early", "late"]


def test_landed_rows_are_written_to_bronze_or_quarantine_exactly_once(lake):
    for load_id in "12":
        land(
            lake.landing,
            f"daily_weather_alby/{load_id}.jsonl.gz",
            line(raw_row(load=load_id)),
            "made-up junk",
        )

    def run_job(runner):
        line_stream = landing.stream_lines(lake.spark, lake.landing, files_per_batch=1)
        layers.append_bronze(
            line_stream, places("alby"), lake.bronze, lake.bronze_quarantine, runner
        )

    with stopped_before_commit(lake.bronze.path, after=1):
        run_job(StreamRunner(lake.checkpoint("test")))
    run_with_restart(lake, run_job)
    assert_same_rows(lake.bronze.read().select("_dlt_load_id"), [("1",), ("2",)])
    assert lake.bronze_quarantine.row_count() == 2


def test_redelivered_rows_are_deduplicated_across_restart(lake):
    lower_id_row = raw_row(row_id="a")
    upper_id_row = raw_row(row_id="A")
    null_id_row = (*raw_row()[:-1], None)
    raw_stream = make_input_stream(
        lake,
        "weather_raw",
        [lower_id_row, lower_id_row, null_id_row],
        [lower_id_row, upper_id_row, null_id_row],
    )
    run_with_restart(lake, partial(layers.drop_redelivered, raw_stream, lake.bronze))
    assert_same_rows(
        lake.bronze.read(), [lower_id_row, upper_id_row, null_id_row, null_id_row]
    )


def test_late_arriving_older_load_does_not_overwrite_newer_load(lake):
    lake.silver.replace(
        daily(daily_row("2024-01-02", load="5"), daily_row("2024-01-03", load="5"))
    )
    raw_stream = make_input_stream(
        lake,
        "weather_raw",
        [raw_row(high=1.0, load="2", row_id="b"), raw_row(high=99.0, load="3")],
        [
            raw_row(high=2.0, load="1"),
            raw_row(high=3.0, load="2", row_id="a"),
            raw_row("2024-01-02", high=4.0, load="4"),
            raw_row("2024-01-03", high=None, load="5"),
        ],
    )
    run_with_restart(
        lake,
        partial(layers.upsert_silver, raw_stream, lake.silver, lake.silver_quarantine),
    )
    assert [row[TEMP_MAX] for row in lake.silver.read().orderBy("date").collect()] == [
        1.0,
        5.0,
        None,
    ]
    assert lake.silver_quarantine.row_count() == 1
    assert lake.silver.read().columns == SILVER_COLUMNS


def test_gold_aggregates_exclude_superseded_values(any_lake):
    lake = any_lake
    batches = [raw_row(high=50.0), raw_row("2024-02-01")], [raw_row(high=1.0, load="2")]
    raw_stream = make_input_stream(lake, "weather_raw", *batches)

    def run_job(runner):
        layers.refresh_gold(
            raw_stream,
            places("alby"),
            lake.silver,
            lake.gold,
            lake.silver_quarantine,
            runner,
        )

    with stopped_before_commit(lake.gold.path, after=1):
        run_job(StreamRunner(lake.checkpoint("test")))
    run_with_restart(lake, run_job)
    assert_same_rows(
        lake.gold.read(),
        monthly_summary(daily(daily_row(high=1.0), daily_row("2024-02-01"))),
    )


def test_check_counts_accumulate_across_batches(lake):
    raw_stream = make_input_stream(
        lake,
        "weather_raw",
        [raw_row()],
        [raw_row(location="x", rain=-1.0), raw_row(load="?")],
    )
    load_runs_df = make_df([run_row("1")], "load_runs")
    table = lake.check_counts
    run_with_restart(
        lake,
        partial(
            monitors.monitor_checks, raw_stream, load_runs_df, places("alby"), table
        ),
    )
    assert table.read(2).collect() == [(EARLIER.date(), 1, 0, 0, 0, 0, False)]
    assert_same_rows(
        table.read(),
        [(EARLIER.date(), 2, 0, 1, 1, 1, True), (None, 1, 0, 0, 0, 0, False)],
    )


def test_late_response_fills_gap_without_moving_cursor(any_lake):
    lake = any_lake
    response_stream = make_input_stream(
        lake,
        "api_responses",
        [
            response_row(1, body(["2024-01-01", "2024-01-03", "2024-01-05"])),
            response_row(2, None, "down"),
        ],
        [response_row(3, body(["2023-12-31", "2024-01-01", "2024-01-02"]))],
    )
    run_with_restart(
        lake, partial(monitors.track_cursors, response_stream, lake.cursors)
    )
    expected_alby_row = (
        "alby",
        2,
        4,
        date(2024, 1, 1),
        date(2024, 1, 5),
        date(2024, 1, 4),
    )
    assert_same_rows(
        lake.cursors.read(),
        [expected_alby_row, ("down", 1, 0, None, date(2023, 12, 31), None)],
    )


def test_late_response_merges_two_sessions(any_lake):
    lake = any_lake

    def make_timestamp(minutes: float):
        return EARLIER + timedelta(minutes=minutes)

    def make_response(response_id: int, minutes: float, status: int | None):
        return response_row(
            response_id, None, at=make_timestamp(minutes), status=status
        )

    first_batch = [
        make_response(1, 0, 500),
        make_response(3, 20, 200),
        make_response(4, 30.001, None),
    ]
    response_stream = make_input_stream(
        lake,
        "api_responses",
        first_batch,
        [make_response(5, 10, 429), make_response(2, 20, 503)],
    )
    run_with_restart(
        lake, partial(monitors.track_sessions, response_stream, lake.sessions)
    )
    assert_same_rows(
        lake.sessions.read().drop("last_response_id"),
        [
            ("alby", make_timestamp(0), make_timestamp(20), 4, 3, True),
            ("alby", make_timestamp(30.001), make_timestamp(30.001), 1, 1, False),
        ],
    )
