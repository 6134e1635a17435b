"""Compute the contents of a keyed table after an upsert."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate

import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, pmod, xxhash64

from cirrolake.operators.latest import latest_per_key

# Source tags for rows that share a key, in increasing order of precedence.
_STORED, _REMOVED, _GIVEN = range(3)


def upsert(
    stored: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    replacing: DataFrame | None = None,
) -> DataFrame:
    """Return ``rows`` plus the stored rows whose key is not in ``replacing`` (default: ``rows``).

    Equivalent to ``MERGE ... WHEN MATCHED UPDATE SET * WHEN NOT MATCHED INSERT *``: incoming values
    always overwrite stored ones, even when null. ``rows`` must be unique by key, and no key may be null.
    """
    replaced_keys = (rows if replacing is None else replacing).select(*key)
    unchanged = stored.join(replaced_keys, list(key), "left_anti").select(
        *stored.columns
    )
    return unchanged.unionByName(rows, allowMissingColumns=True)


def upsert_clustered(
    stored: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    replacing: DataFrame | None = None,
    newest_first: Sequence[Column] = (),
    slices: Mapping[str, int] | None = None,
    slice_by: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`upsert`, but cluster the result by the first key column, ready for writing.

    A join would shuffle once to match rows and again to cluster them; here a single hash shuffle
    does both. With ``newest_first``, stored and incoming rows are deduplicated together in that
    order, so incoming rows need not be unique. Ties go to the incoming row.

    ``slices`` maps values of the first key column to their number of dedicated partitions. Unlisted
    values are hashed to one of those partitions. Rows are distributed across a value's partitions by
    the key columns in ``slice_by`` (default: the full key).
    """
    sides = {_STORED: stored, _GIVEN: rows}
    if replacing is not None:
        sides[_REMOVED] = replacing.select(*key)
    tagged = [side.withColumn("_side", lit(tag)) for tag, side in sides.items()]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    if slices:
        # Avoid xxhash64: table layouts bucket by it, so a bucket's rows would fill only some of its partitions.
        clustered = _repartition_by_slice(
            combined, key[0], slices, F.hash(*(slice_by or key))
        )
    else:
        clustered = combined.withColumn("_slice", lit(0)).repartition(key[0])
    deduplicated = latest_per_key(
        clustered, [*key, "_slice"], [*newest_first, desc("_side")]
    )
    return deduplicated.where(col("_side") != _REMOVED).drop("_side", "_slice")


def _repartition_by_slice(
    rows: DataFrame, group_col: str, slices: Mapping[str, int], row_hash: Column
) -> DataFrame:
    """Distribute each group's rows across its partitions by ``row_hash``.

    Partition IDs are assigned explicitly because hash partitioning would put several slices in one task.
    """
    counts = list(slices.values())
    partition_ranges = pyarrow.table(
        {group_col: list(slices), "_slices": counts, "_end": list(accumulate(counts))}
    )
    assigned_id = col("_end") - 1 - pmod(row_hash, col("_slices"))
    partition_id = coalesce(
        assigned_id, pmod(xxhash64(group_col), lit(sum(counts)))
    ).cast("int")
    return (
        rows.join(
            broadcast(rows.sparkSession.createDataFrame(partition_ranges)),
            group_col,
            "left",
        )
        .withColumn("_slice", partition_id)
        .drop("_slices", "_end")
        .repartitionById(sum(counts), "_slice")
    )


def find_overlapping_groups(
    stored: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the groups whose stored and incoming ranges of the last key column overlap.

    Groups are defined by the remaining key columns. For non-overlapping groups, an upsert is
    insert-only. The check shuffles one row per group.
    """
    *group_cols, range_col = key
    combined = stored.select(*group_cols, col(range_col).alias("_old")).unionByName(
        rows.select(*group_cols, col(range_col).alias("_new")), allowMissingColumns=True
    )
    overlap = (F.min("_new") <= F.max("_old")) & (F.min("_old") <= F.max("_new"))
    return (
        combined.groupBy(*group_cols)
        .agg(overlap.alias("_overlap"))
        .where("_overlap")
        .drop("_overlap")
    )
