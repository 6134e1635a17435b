from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import assert_true, col

from cirrolake.operators.evolution import SchemaViolation
from cirrolake.operators.latest import descending
from cirrolake.schemas import DAY_KEY, SILVER_SCHEMA
from cirrolake.session import overridden
from cirrolake.sources.folders import Folder
from cirrolake.sources.scratch import (
    materialize,
    pinned,
    replace_materialized,
    get_checkpoint_root,
)
from cirrolake.sources.tables import Progress, Table, VersionUnavailable
from tests.comparison import assert_same_rows
from tests.samples import (
    NOW,
    daily,
    daily_row,
    list_files_recursively,
    make_df,
    raw,
    raw_row,
)


def test_reading_missing_table_raises(lake):
    with pytest.raises(VersionUnavailable, match="no table"):
        lake.gold.read()


def test_previous_versions_can_be_read_and_restored(lake):
    first_row = raw_row(load="1")
    second_row = raw_row(load="2")
    lake.bronze.replace(raw(first_row))
    snapshot_df = lake.bronze.read()
    lake.bronze.replace(raw(second_row))
    assert snapshot_df.collect() == lake.bronze.read(1).collect() == [first_row]
    assert lake.bronze.read().collect() == [second_row]
    lake.bronze.restore(1)
    assert lake.bronze.read().collect() == [first_row]


def test_failed_write_leaves_table_unchanged(lake):
    lake.bronze.replace(raw(raw_row()))
    with pytest.raises(Exception, match="midway"):
        lake.bronze.replace(
            lake.spark.range(8).where(assert_true(col("id") < 7, "midway").isNull())
        )
    assert lake.bronze.read().collect() == [raw_row()]


def test_conflicting_commit_on_same_base_version_fails(lake):
    base_version = lake.silver.create(SILVER_SCHEMA)
    lake.silver.commit(base_version, "append", SILVER_SCHEMA, [])
    with pytest.raises(FileExistsError):
        lake.silver.commit(base_version, "append", SILVER_SCHEMA, [])


def test_append_adds_columns_without_rewrite_and_rejects_type_changes(lake):
    lake.bronze.append(make_df([(1,)], "a int"))
    original_files = set(lake.bronze.read().inputFiles())
    lake.bronze.append(make_df([("x", 2)], "b string, a int"))
    with pytest.raises(SchemaViolation):
        lake.bronze.append(make_df([("3",)], "a string"))
    assert_same_rows(lake.bronze.read(), [(1, None), (2, "x")])
    assert original_files < set(lake.bronze.read().inputFiles())


def test_append_is_idempotent_per_writer_and_batch(lake):
    for writer, position in [("one", 0), ("one", 0), ("other", 0)]:
        lake.bronze.append(raw(raw_row()), Progress(writer, position))
    assert lake.bronze.row_count() == 2


def test_merge_rewrites_only_affected_partitions(any_lake):
    table = any_lake.silver
    other_partition_row = daily_row("2020-01-01")
    same_partition_row = daily_row("2024-01-02")
    version_before = table.replace(
        daily(other_partition_row, daily_row(high=1.0), same_partition_row)
    )
    version_after = table.merge(daily(daily_row(high=2.0)), DAY_KEY)
    assert_same_rows(
        table.read(), [other_partition_row, daily_row(high=2.0), same_partition_row]
    )
    unchanged_folders = sorted(set(version_before.folders) & set(version_after.folders))
    assert table.scan(SILVER_SCHEMA, unchanged_folders).collect() == [
        other_partition_row
    ]


def test_merge_does_not_rewrite_insert_only_partitions(any_lake):
    table = any_lake.silver
    table.replace(daily(daily_row("2020-01-01"), daily_row("2024-01-01")))
    batch = [
        daily_row("2020-01-01", high=1.0),
        daily_row("2024-01-02"),
        daily_row("2024-01-01", "brun"),
    ]
    table.merge(daily(*batch), DAY_KEY)
    assert_same_rows(table.read(), [daily_row("2024-01-01"), *batch])
    unchanged_folders = sorted(
        set(table.version(1).folders) & set(table.version(2).folders)
    )
    assert table.scan(SILVER_SCHEMA, unchanged_folders).collect() == [
        daily_row("2024-01-01")
    ]


def test_large_merge_is_split_across_tasks_and_deduplicates_hot_key(lake):
    unique_key_rows = [daily_row(f"2024-01-{day:02}") for day in range(2, 30)]
    hot_key_rows = [daily_row(load=str(load_id)) for load_id in range(100, 400)]
    with (
        mock.patch("cirrolake.sources.tables.ROWS_PER_TASK", 50),
        overridden(
            lake.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ),
    ):
        lake.silver.merge(
            daily(*unique_key_rows, *hot_key_rows),
            DAY_KEY,
            newest_first=descending("ingestion_load_id"),
        )
    assert_same_rows(lake.silver.read(), [*unique_key_rows, hot_key_rows[-1]])
    assert (
        len(lake.silver.version().folders) == 1 < len(lake.silver.read().inputFiles())
    )


def test_versions_are_resolved_without_listing_commits(lake):
    for _ in range(37):
        lake.gold.commit(lake.gold.current(), "append", SILVER_SCHEMA, [])
    for _ in range(21):
        lake.gold.expire_oldest(NOW)
    with mock.patch.object(Folder, "names", side_effect=AssertionError("listed")):
        reopened_table = Table(lake.spark, lake.gold.path)
        assert (
            reopened_table.version().number == 37
            and reopened_table.version_numbers() == list(range(22, 38))
        )


def test_merge_key_must_cover_partition_columns(lake):
    with pytest.raises(ValueError, match="must cover"):
        lake.silver.merge(daily(daily_row()), ["location"])


def test_adopted_files_are_read_but_never_modified(lake, tmp_path):
    external_dir = tmp_path / "old silver 100%"
    daily(daily_row()).write.parquet(str(external_dir))
    original_files = list_files_recursively(external_dir)
    lake.silver.adopt(str(external_dir), SILVER_SCHEMA)
    lake.silver.merge(daily(daily_row("2025-01-01")), DAY_KEY)
    assert_same_rows(lake.silver.read(), [daily_row(), daily_row("2025-01-01")])
    assert list_files_recursively(external_dir) == original_files


def test_only_folders_created_by_current_run_are_deleted(spark, tmp_path):
    existing_folder = Folder(spark, str(tmp_path))
    owned_folder = existing_folder.new_child("own")
    owned_folder.create()
    assert not existing_folder.remove_if_own() and owned_folder.exists()
    assert (
        owned_folder.remove_if_own()
        and not owned_folder.exists()
        and existing_folder.exists()
    )


def test_pinned_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with pinned(raw(raw_row())) as pinned_df:
        file_path = Path(pinned_df.inputFiles()[0].removeprefix("file://"))
        assert (
            file_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file_path.exists()
        )
    assert not file_path.exists()


def test_replace_materialized_deletes_previous_result_and_limits_file_count(spark):
    previous_df = materialize(spark.range(5000))
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "999",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, many_partitions_conf):
        current_df = replace_materialized(
            previous_df, previous_df.distinct(), sized_like=previous_df
        )
    assert (
        current_df.count() == 5000
        and len(current_df.inputFiles()) == spark.sparkContext.defaultParallelism
    )
    assert not Path(previous_df.inputFiles()[0].removeprefix("file://")).exists()


def test_checkpoint_root_has_no_local_fallback_on_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_spark)
