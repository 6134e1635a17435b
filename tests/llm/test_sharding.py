import zlib
from collections import Counter

import pyarrow.parquet
import pytest

from cirrolake.llm.sharding import build_shard_manifest, write_shards
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    TextGenerator,
    documents,
    make_numbered_docs,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.samples import list_files_recursively


def reference_sharding(rows: list[tuple], num_shards: int) -> list[tuple]:
    doc_stats = [
        (doc_id, len(data := (text or "").encode()) + 1, zlib.crc32(data))
        for doc_id, text in rows
    ]
    total_bytes = sum(row[1] for row in doc_stats)
    offset = 0
    slots = Counter()
    shard_bytes = Counter()
    manifest = []
    for doc_id, size, checksum in sorted(
        doc_stats, key=lambda row: (row[0] is not None, row[:2])
    ):
        shard = (2 * offset + size) * num_shards // (2 * total_bytes)
        manifest.append(
            (doc_id, size, checksum, shard, slots[shard], shard_bytes[shard])
        )
        offset, slots[shard], shard_bytes[shard] = (
            offset + size,
            slots[shard] + 1,
            shard_bytes[shard] + size,
        )
    return manifest


@pytest.mark.parametrize("shards", [1, 8, 500])
def test_manifest_matches_cumulative_sum_reference(any_plan, shards):
    generator = TextGenerator(17, "kä 猫 lo")
    rows = [
        (doc_id, generator.text(doc_id % 90))
        for doc_id in generator.chance.sample(range(9000), 400)
    ]
    assert_same_rows(
        build_shard_manifest(documents(rows), shards).drop("text_hash"),
        reference_sharding(rows, shards),
    )


def test_shard_sizes_are_within_one_document_of_target():
    sizes = (
        build_shard_manifest(make_numbered_docs(*["same text"] * 1003), 8)
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert sorted(row.shard for row in sizes) == list(range(8)) and {
        row[1] for row in sizes
    } == {1250, 1260}


def test_assigns_slots_to_edge_case_and_duplicate_rows(as_if_large):
    manifest_df = build_shard_manifest(
        with_conflicting_columns(documents(edge_case_rows())), 8
    )
    assert_same_rows(
        manifest_df.drop("text_hash"), reference_sharding(edge_case_rows(), 8)
    )


def test_written_shards_contain_all_rows_in_slot_order(as_if_large, tmp_path):
    rows = [
        *edge_case_rows()[:-1],
        *[(1000 + i, "some text " * 20) for i in range(200)],
    ]
    write_shards(
        documents(rows),
        build_shard_manifest(documents(rows), 3),
        str(tmp_path / "shards"),
    )
    written_rows = []
    for shard in range(3):
        files = list_files_recursively(
            tmp_path / "shards" / f"shard={shard}", "*.parquet"
        )
        shard_rows = [
            row
            for file in files
            for row in pyarrow.parquet.read_table(file).to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        written_rows += [(row["doc_id"], row["text"]) for row in shard_rows]
    assert_same_rows(written_rows, rows)
