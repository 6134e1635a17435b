import gzip
from pathlib import Path

import pyarrow
import pytest

from cirrolake.operators.evolution import SchemaViolation
from cirrolake.plans.evolving import append_evolving, column_name
from cirrolake.sources import landing
from cirrolake.sources.tables import Progress
from tests.comparison import assert_same_rows
from tests.samples import list_files_recursively, make_df, land, line, raw_row

FILE = "daily_weather_alby/1.jsonl.gz"


def make_landing_lines(*lines: str, path: str = FILE):
    return make_df(
        [(path, line_number, text) for line_number, text in enumerate(lines, 1)],
        "landing_lines",
    )


def test_parses_lines_with_fixed_schema(lake):
    mistyped_line = line(raw_row(row_id="b"), temperature_2m_max="7.5", wind=3)
    land(lake.landing, FILE, line(raw_row()), " ", mistyped_line, line(raw_row())[:-5])
    parsed_df = landing.parse_raw_rows(landing.read_lines(lake.spark, lake.landing))
    expected = [raw_row(), raw_row(high=None, row_id="b"), (None,) * 7]
    assert_same_rows(parsed_df, [(*row, FILE) for row in expected])


def test_read_lines_skips_metadata_backup_and_temp_files(lake):
    land(lake.landing, FILE, "kept")
    for path in [
        "_dlt_loads/1.jsonl.gz",
        f"backup/{FILE}",
        FILE.replace("/", "/old/"),
        f"{FILE}.tmp",
    ]:
        land(lake.landing, path)
        # Corrupt the file so that the read fails if it is ever opened.
        Path(lake.landing, path).write_bytes(b"not gzip")
    assert landing.read_lines(lake.spark, lake.landing).collect() == [(FILE, "kept")]


def test_lists_only_location_folders_when_root_contains_glob_characters(
    spark, tmp_path
):
    root = str(tmp_path / "land[1]{a,b}*")
    for path in (FILE, f"backup/{FILE}", "other/1.jsonl.gz"):
        land(root, path, "kept")
    lines_df = landing.read_lines(spark, root)
    assert len(lines_df.inputFiles()) == 1 and lines_df.collect() == [(FILE, "kept")]


def test_read_lines_raises_for_missing_folder_but_allows_empty_folder(lake):
    with pytest.raises(FileNotFoundError):
        landing.read_lines(lake.spark, lake.landing)
    Path(lake.landing).mkdir(parents=True)
    assert landing.read_lines(lake.spark, lake.landing).isEmpty()


def test_large_files_are_split_and_read_back_under_original_path(spark, tmp_path):
    root = tmp_path / "land ing é"
    lines = [f"line {i}" for i in range(5)]
    assert (
        landing.write_lines(make_landing_lines(*lines), str(root), lines_per_file=2)
        == 3
    )
    assert gzip.decompress((root / FILE).read_bytes()) == b"line 0\nline 1\n"
    assert_same_rows(
        landing.read_lines(spark, str(root)), [(FILE, text) for text in lines]
    )


def test_failed_write_task_leaves_no_partial_file_and_retry_is_idempotent(
    spark, tmp_path
):
    batch = pyarrow.record_batch({"file": [f"0:{FILE}"], "line_text": ["x"]})

    def yield_batch_then_fail():
        yield batch
        raise ConnectionError

    with pytest.raises(ConnectionError):
        list(landing._write_files(tmp_path.as_uri(), yield_batch_then_fail()))
    assert landing.read_lines(spark, str(tmp_path)).isEmpty()
    for _ in range(2):
        list(landing._write_files(tmp_path.as_uri(), iter([batch, batch])))
    assert landing.read_lines(spark, str(tmp_path)).collect() == [(FILE, "x")] * 2


def test_write_lines_prevents_path_traversal(tmp_path):
    unsafe_paths_df = make_landing_lines("x", path="../../out.jsonl.gz").union(
        make_landing_lines("x", path=f"{tmp_path}/out.jsonl.gz")
    )
    root = tmp_path / "deep" / "landing"
    assert landing.write_lines(unsafe_paths_df, str(root)) == 2
    assert list_files_recursively(tmp_path) == list_files_recursively(root)


def test_schema_evolution_adds_columns_and_quarantines_type_mismatches(lake):
    table = lake.bronze
    quarantine = lake.bronze_quarantine
    append_evolving(make_landing_lines(line(raw_row(row_id="a"))), table, quarantine)
    append_evolving(
        make_landing_lines(line(raw_row(row_id="b"), humidity=80, Date="x")),
        table,
        quarantine,
    )
    numeric_note_line = line(raw_row(), station_note=7)
    string_humidity_line = line(raw_row(row_id="d"), humidity="damp")
    with pytest.raises(SchemaViolation, match="humidity"):
        append_evolving(make_landing_lines(string_humidity_line), table, quarantine)
    for _ in range(2):
        append_evolving(
            make_landing_lines(numeric_note_line, string_humidity_line),
            table,
            quarantine,
            False,
            progress=Progress("loader", 3),
        )
    assert_same_rows(
        table.read().select(
            "_dlt_id", "humidity", "humidity__string", column_name("Date")
        ),
        [("a", None, None, None), ("b", 80.0, None, "x"), ("d", None, "damp", None)],
    )
    assert quarantine.read().collect() == [(FILE, numeric_note_line, "station_note")]


def test_appends_line_with_thousands_of_new_fields_alongside_regular_lines(lake):
    wide_line = line(raw_row(row_id="wide"), **{f"field_{i}": i for i in range(2001)})
    append_evolving(
        make_landing_lines(line(raw_row(row_id="usual")), wide_line),
        lake.bronze,
        lake.bronze_quarantine,
    )
    bronze_df = lake.bronze.read()
    assert len(bronze_df.columns) == 7 + 2001
    assert_same_rows(
        bronze_df.select("_dlt_id", "field_2000"), [("usual", None), ("wide", 2000.0)]
    )


def test_strict_mode_appends_nothing_on_type_mismatch(lake):
    land(lake.landing, FILE, line(raw_row()), line(raw_row(), precipitation_sum="0.0"))
    with pytest.raises(SchemaViolation, match="precipitation_sum"):
        append_evolving(
            landing.read_lines(lake.spark, lake.landing),
            lake.bronze,
            lake.bronze_quarantine,
        )
    assert lake.bronze.read().isEmpty() and not list_files_recursively(
        lake.root, "*.parquet"
    )
