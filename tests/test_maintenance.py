from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, md5, randstr

from cirrolake.maintenance.expiry import expire, get_ledger_table, storage_by_version
from cirrolake.maintenance.policy import RetentionPolicy
from cirrolake.maintenance.upkeep import compact, maintain
from cirrolake.plans.history import summarise_versions
from cirrolake.schemas import SILVER_SCHEMA
from cirrolake.sources.tables import Table, VersionUnavailable
from tests.comparison import assert_same_rows
from tests.samples import (
    EARLIER,
    NOW,
    daily,
    daily_row,
    list_files_recursively,
    stopped_before_commit,
)


@pytest.fixture
def old_table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path), clock=lambda: EARLIER)


def local_file(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def file_sizes(table: Table) -> list[int]:
    return [local_file(uri).stat().st_size for uri in table.read().inputFiles()]


@pytest.mark.parametrize("files", [16, 1], ids=["small_files", "oversized_file"])
def test_compaction_reaches_target_file_size_and_is_idempotent(lake, files):
    df = lake.spark.range(0, 20_000, 1, files).select(
        md5(col("id").cast("string")).alias("text")
    )
    lake.bronze.replace(df)
    report = compact(lake.bronze, target_bytes=200_000)
    assert report.files_before == files and 1 < report.files_after <= 4
    assert (
        sum(file_sizes(lake.bronze)) == report.bytes_after
        and max(file_sizes(lake.bronze)) <= 400_000
    )
    assert_same_rows(lake.bronze.read(), df)
    compact(lake.bronze, target_bytes=200_000)
    assert lake.bronze.version().number == 2


def test_table_below_target_size_is_compacted_to_one_file(lake):
    lake.bronze.replace(
        lake.spark.range(0, 32_000, 1, 32).select(randstr(1500, 1).alias("text"))
    )
    report = compact(lake.bronze)
    assert (report.files_before, report.files_after) == (
        32,
        1,
    ) and report.bytes_after > 40_000_000
    compact(lake.bronze)
    assert (lake.bronze.version().number, lake.bronze.row_count()) == (2, 32_000)


def test_compaction_preserves_partitioning_and_skips_compacted_partitions(lake):
    rows = [daily_row("2020-01-01"), daily_row("2024-01-01"), daily_row("2024-01-02")]
    first_version = lake.silver.append(daily(*rows[:2]))
    lake.silver.append(daily(rows[2]))
    report = compact(lake.silver)
    assert (report.files_before, report.files_after) == (3, 2)
    assert len(set(first_version.folders) & set(lake.silver.version().folders)) == 1
    assert_same_rows(lake.silver.read(), rows)


@pytest.mark.parametrize(
    ("ages_in_days", "survivors"),
    [
        ([15, 14, 13, 12, 11, 10, 9, 8], [4, 5, 6, 7, 8]),
        ([8, 7, 6, 5, 4, 3, 2, 1], [2, 3, 4, 5, 6, 7, 8]),
        ([99, 98], [1, 2]),
    ],
)
def test_version_expires_only_if_past_retention_and_not_in_latest_five(
    spark, tmp_path, ages_in_days, survivors
):
    for age in ages_in_days:
        table = Table(
            spark, str(tmp_path), clock=lambda age=age: NOW - timedelta(days=age)
        )
        table.commit(table.current(), "append", SILVER_SCHEMA, [])
    assert expire(table, NOW).versions_after == survivors
    assert expire(table, NOW).versions_after == survivors


def test_interrupted_maintenance_can_be_rerun_and_keeps_referenced_files(old_table):
    old_table.replace(daily(daily_row("2024-01-01")))
    old_table.replace(daily(daily_row("2024-01-02")))
    old_table.append(daily(daily_row("2024-01-03")))
    with stopped_before_commit(old_table.path):
        maintain([old_table], NOW, RetentionPolicy(keep_last=2))
    assert old_table.row_count() == 2

    (report,) = maintain([old_table], NOW, RetentionPolicy(keep_last=2))
    assert (report.expiry.versions_before, report.expiry.versions_after) == (
        [1, 2, 3, 4],
        [3, 4],
    )
    (entry,) = get_ledger_table(old_table).read().collect()
    assert (entry.version, entry.row_count, entry.expired_at, entry.status) == (
        1,
        1,
        NOW,
        "deleted",
    )
    assert (
        report.expiry.freed_bytes == entry.size_bytes
        and not local_file(entry.path).exists()
    )
    assert_same_rows(
        summarise_versions(old_table).select("version", "row_count"), [(3, 2), (4, 2)]
    )
    with pytest.raises(VersionUnavailable):
        old_table.read(2)


def test_files_from_previous_run_stay_pending_until_deleted_externally(old_table):
    with mock.patch("cirrolake.sources.folders._made_in_this_run", set()):
        old_table.replace(daily(daily_row()))
        old_table.replace(daily(daily_row()))
    files_before = list_files_recursively(old_table.data.path)
    report = expire(old_table, NOW, RetentionPolicy(keep_last=1))
    (entry,) = get_ledger_table(old_table).read().collect()
    file_size = local_file(entry.path).stat().st_size
    assert (
        entry.status == "pending"
        and entry.size_bytes == report.pending_bytes == file_size > report.freed_bytes
    )
    assert list_files_recursively(old_table.data.path) == files_before

    local_file(entry.path).unlink()
    report = expire(old_table, NOW + timedelta(days=1), RetentionPolicy(keep_last=1))
    assert (report.pending_bytes, report.freed_bytes) == (0, file_size)
    assert get_ledger_table(old_table).read().select(
        "expired_at", "status"
    ).collect() == [(NOW, "deleted")]
    assert expire(old_table, NOW, RetentionPolicy(keep_last=1)).uncommitted == []


@pytest.mark.parametrize("after", [0, 1, 2], ids=["creating", "entering", "settling"])
def test_interrupted_expiry_does_not_lose_or_duplicate_ledger_entries(old_table, after):
    for row_count in (1, 2, 3):
        old_table.replace(daily(*[daily_row()] * row_count).coalesce(1))
    with stopped_before_commit(get_ledger_table(old_table).path, after):
        expire(old_table, NOW, RetentionPolicy(keep_last=1))
    expire(old_table, NOW + timedelta(days=1), RetentionPolicy(keep_last=1))
    assert_same_rows(
        storage_by_version(old_table).drop("committed_at", "reclaimable_bytes"),
        [(1, NOW, None, 1, 1), (2, NOW, None, 2, 1), (3, None, 3, 0, 0)],
    )
    assert get_ledger_table(old_table).read().where("status = 'pending'").isEmpty()


def test_expiry_skips_already_expired_commits(old_table):
    for _ in range(9):
        old_table.commit(old_table.current(), "append", SILVER_SCHEMA, [])
    expire(old_table, NOW, RetentionPolicy(keep_last=3))
    with mock.patch.object(
        old_table, "describe", wraps=old_table.describe
    ) as describe_spy:
        expire(old_table, NOW, RetentionPolicy(keep_last=2))
    assert {call.args[0] for call in describe_spy.call_args_list} == {7, 8, 9}


def test_expiry_reports_uncommitted_write_without_deleting_it(old_table):
    old_table.create(SILVER_SCHEMA)
    staged_write = old_table.draft(daily(daily_row()))
    assert len(expire(old_table, NOW).uncommitted) == 1
    old_table.append(staged_write)
    assert old_table.read().collect() == [daily_row()]


def test_retention_policy_must_keep_current_version():
    with pytest.raises(ValueError, match="keep_last"):
        RetentionPolicy(keep_last=0)
