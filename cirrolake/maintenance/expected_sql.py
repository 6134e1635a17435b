"""DuckDB SQL reference implementations of this package's queries, used for expected results in tests."""

COMPACTION_CANDIDATES_SQL = """
SELECT table_name, partition_value, count(*) AS live_files, count(*) FILTER (small) AS small_files,
       (sum(size_bytes) FILTER (small))::BIGINT AS small_bytes,
       (sum(record_count) FILTER (small))::BIGINT AS small_records,
       greatest(ceil(small_bytes / 536870912), 1)::BIGINT AS target_files
FROM (SELECT *, size_bytes < 402653184 AS small FROM data_files)
WHERE added_at IS NOT NULL AND removed_at IS NULL
GROUP BY table_name, partition_value HAVING small_files >= 5
"""

SNAPSHOT_EXPIRY_SQL = """
SELECT *, CASE WHEN committed_at >= TIMESTAMP '2026-12-25 12:00:00' THEN 'keep_recent'
               WHEN recency <= 5 THEN 'keep_last' ELSE 'expire' END AS decision
FROM (
    SELECT snapshot_id, table_name, committed_at, (row_number() OVER (
        PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC))::INTEGER AS recency
    FROM table_snapshots)
"""

EXPIRED_DATA_FILES_SQL = f"""
SELECT file_id, table_name, size_bytes,
       CASE WHEN added_at IS NULL THEN 'orphan' ELSE 'expired' END AS reason
FROM data_files
WHERE added_at IS NULL OR (removed_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ({SNAPSHOT_EXPIRY_SQL}) AS kept
    WHERE decision <> 'expire' AND kept.table_name = data_files.table_name
      AND added_at <= committed_at AND committed_at < removed_at))
"""

SNAPSHOT_ANCESTRY_SQL = f"""
WITH RECURSIVE heads AS (SELECT * FROM ({SNAPSHOT_EXPIRY_SQL}) WHERE recency = 1),
line AS (
    SELECT table_name, snapshot_id, parent_id, [snapshot_id] AS path
    FROM table_snapshots SEMI JOIN heads USING (snapshot_id)
    UNION ALL
    SELECT parent.table_name, parent.snapshot_id, parent.parent_id, list_append(path, parent.snapshot_id)
    FROM line JOIN table_snapshots AS parent
      ON parent.snapshot_id = line.parent_id AND parent.table_name = line.table_name
    WHERE NOT list_contains(path, parent.snapshot_id))
SELECT own.snapshot_id, own.table_name, heads.snapshot_id AS current_snapshot_id,
       path IS NOT NULL AS is_ancestor, (len(path) - 1)::INTEGER AS depth
FROM table_snapshots AS own
JOIN heads ON heads.table_name = own.table_name
LEFT JOIN line ON line.snapshot_id = own.snapshot_id
"""

STORAGE_FOOTPRINT_SQL = f"""
SELECT table_name, count(*) AS file_count,
       sum(if(reason IS NULL AND removed_at IS NULL, size_bytes, 0))::BIGINT AS live_bytes,
       sum(if(reason IS NULL AND removed_at IS NOT NULL, size_bytes, 0))::BIGINT AS retained_bytes,
       sum(if(reason = 'expired', size_bytes, 0))::BIGINT AS expired_bytes,
       sum(if(reason = 'orphan', size_bytes, 0))::BIGINT AS orphan_bytes
FROM data_files LEFT JOIN ({EXPIRED_DATA_FILES_SQL}) USING (file_id, table_name, size_bytes)
GROUP BY table_name
"""

_GROWTH_MEASURES = [
    f"coalesce(sum({value}) FILTER ({condition}), 0)::BIGINT AS {prefix}_{metric}"
    for prefix, condition in [
        ("total", "now"),
        ("added", "now AND NOT was"),
        ("removed", "was AND NOT now"),
    ]
    for metric, value in [
        ("files", "1"),
        ("records", "record_count"),
        ("bytes", "size_bytes"),
    ]
]
_IN_USE_AT = (
    "coalesce(added_at <= {0} AND (removed_at IS NULL OR removed_at > {0}), false)"
)

COMMIT_GROWTH_SQL = f"""
WITH commits AS (
    SELECT *, lag(committed_at) OVER (PARTITION BY table_name ORDER BY committed_at, snapshot_id) AS before
    FROM table_snapshots)
SELECT snapshot_id, table_name, committed_at, {", ".join(_GROWTH_MEASURES)}
FROM (SELECT *, {_IN_USE_AT.format("committed_at")} AS now, {_IN_USE_AT.format("before")} AS was
      FROM commits LEFT JOIN data_files USING (table_name))
GROUP BY ALL
"""
