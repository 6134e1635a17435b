import random
from datetime import date
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    least,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from cirrolake.operators.chains import compute_chain_depths
from cirrolake.operators.components import connected_components
from cirrolake.operators.diff import find_changed_groups, diff_by_key
from cirrolake.operators.evolution import (
    SchemaDiff,
    SchemaViolation,
    evolve_schema,
    schema_diff,
)
from cirrolake.operators.latest import descending, latest_per_key
from cirrolake.operators.lookup import lookup_join
from cirrolake.operators.medians import leave_one_out_median, middle_values
from cirrolake.operators.merge import upsert, upsert_clustered
from cirrolake.operators.scans import with_row_number, with_running_min
from cirrolake.session import overridden
from tests.comparison import assert_same_rows
from tests.samples import make_df

KEYED_SCHEMA = "key string, version string, value double"


@pytest.fixture
def many_slices(spark):
    """Disable AQE coalescing so that small shuffles keep multiple partitions, as large ones would."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_latest_per_key_orders_strings_lexicographically_with_nulls_lowest():
    df = make_df(
        [("a", "10", 1.0), ("a", "9", 2.0), ("a", None, 3.0), ("b", None, 4.0)] * 2,
        KEYED_SCHEMA,
    )
    latest_df = latest_per_key(df, ["key"], descending("version"))
    assert_same_rows(latest_df, [("a", "9", 2.0), ("b", None, 4.0)])


@pytest.mark.parametrize("merged", [upsert, upsert_clustered])
def test_upsert_replaces_matches_inserts_new_rows_and_deletes_only_on_request(merged):
    target_df = make_df([("a", "2", 1.0), ("b", "2", 2.0)], KEYED_SCHEMA)
    source_df = make_df([("b", "1", None), ("c", "1", 3.0)], KEYED_SCHEMA)
    assert_same_rows(
        merged(target_df, source_df, ["key"]),
        [("a", "2", 1.0), ("b", "1", None), ("c", "1", 3.0)],
    )
    assert_same_rows(
        merged(target_df, source_df, ["key"], replacing=target_df), source_df
    )


def test_ordered_upsert_keeps_newer_target_row():
    target_df = make_df([("a", "2", 1.0), ("b", "2", 2.0)], KEYED_SCHEMA)
    source_df = make_df([("a", "1", None), ("b", "2", None)], KEYED_SCHEMA)
    merged_df = upsert_clustered(
        target_df, source_df, ["key"], newest_first=descending("version")
    )
    assert_same_rows(merged_df, [("a", "2", 1.0), ("b", "2", None)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(no_broadcasts, how):
    keys = ["hot"] * 200 + ["cold", "unknown", None]
    skewed_df = make_df(
        [(key, "1", float(i % 50)) for i, key in enumerate(keys)], KEYED_SCHEMA
    )
    lookup_df = make_df(
        [("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4), (None, 5)],
        "key string, found int",
    )
    expected_df = skewed_df.join(lookup_df, ["key"], how)
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how).select(expected_df.columns),
        expected_df,
    )


def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, no_broadcasts, many_slices
):
    skewed_df = spark.range(4000).withColumn("key", least("id", lit(1)))
    partition_counts_df = (
        lookup_join(skewed_df, spark.range(3).toDF("key"), ["key"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 4000 / 3


def test_salted_lookup_distributes_duplicate_rows_across_partitions(
    spark, no_broadcasts, many_slices
):
    duplicates_df = spark.range(0, 4000, 1, 40).select(least("id", lit(1)).alias("key"))
    partition_counts_df = (
        lookup_join(duplicates_df, spark.range(3).toDF("key"), ["key"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 4000 / 3


def test_salted_lookup_distributes_hot_key_when_lookup_table_is_larger(
    spark, no_broadcasts, many_slices
):
    skewed_df = spark.range(6000).withColumn(
        "key", when(col("id") % 3 == 0, col("id")).otherwise(1)
    )
    partition_counts_df = (
        lookup_join(skewed_df, spark.range(50_000).toDF("key"), ["key"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 6000 / 4


def test_salted_lookup_matches_int_and_long_join_keys(spark, no_broadcasts):
    df = spark.range(4000).withColumn("key", lit(1))
    assert lookup_join(df, spark.range(3).toDF("key"), ["key"]).count() == 4000


def test_diff_by_key_uses_null_safe_equality():
    left_df = make_df(
        [("same", None, None), ("other", "1", 1.0), ("left", None, None)], KEYED_SCHEMA
    )
    right_df = make_df(
        [("same", "ignored", None), ("other", "1", None), ("right", None, None)],
        KEYED_SCHEMA,
    )
    assert dict(diff_by_key(left_df, right_df, ["key"], ["value"]).collect()) == {
        "same": "matched",
        "other": "different",
        "left": "only_left",
        "right": "only_right",
    }


def test_find_changed_groups_detects_moved_nulls_and_swapped_values():
    schema = "name string, day int, x double, y double"
    unchanged = [("same", 1, 1.0, None), ("same", 2, 1.0, None), ("grown", 1, 1.0, 1.0)]
    before = [
        ("zero", 1, 0.0, 0.0),
        ("moved", 1, None, 5.0),
        ("swap", 1, 1.0, 1.0),
        ("swap", 2, 2.0, 1.0),
    ]
    after = [
        ("zero", 1, -0.0, 0.0),
        ("moved", 1, 5.0, None),
        ("swap", 1, 2.0, 1.0),
        ("swap", 2, 1.0, 1.0),
    ]
    changed_df = find_changed_groups(
        make_df([*unchanged, *before, ("gone", 1, None, None)], schema),
        make_df([*unchanged, *after, ("grown", 2, None, None)], schema),
        [col("name")],
        ["day", "x", "y"],
    )
    assert_same_rows(changed_df, [("moved",), ("swap",), ("gone",), ("grown",)])


def test_schema_evolution_allows_new_columns_but_rejects_type_changes():
    current_schema, extended_schema, retyped_schema = map(
        StructType.fromDDL, ["a int, b string", "c date, a int", "a string"]
    )
    assert schema_diff(current_schema, extended_schema) == SchemaDiff(
        added=["c"], missing=["b"], retyped=[]
    )
    assert evolve_schema(current_schema, extended_schema).names == ["a", "b", "c"]
    with pytest.raises(SchemaViolation, match="frozen"):
        evolve_schema(current_schema, retyped_schema)
    with pytest.raises(SchemaViolation, match="not allowed"):
        evolve_schema(current_schema, extended_schema, allow_new=False)


def test_partitioned_scans_match_window_functions(many_slices):
    rng = random.Random(2)
    keys = rng.choices(["hot", "a", "b", "c"], [10, 1, 1, 1], k=400)
    values = [rng.choice([None, None, rng.randrange(1000)]) for _ in keys]
    df = make_df(zip(keys, range(400), values), "key string, position int, value int")
    order_by = [desc("position")]
    window = Window.partitionBy("key").orderBy(*order_by)
    numbered_df = with_row_number(df, ["key"], order_by, "number")
    assert_same_rows(numbered_df, df.withColumn("number", row_number().over(window)))
    running_min_df = with_running_min(df, ["key"], order_by, "value", "least")
    assert_same_rows(
        running_min_df, df.withColumn("least", F.min("value").over(window))
    )


@pytest.mark.parametrize("joins", ["spark", "no_broadcasts"])
def test_chain_traversal_stops_at_nulls_out_of_group_parents_and_cycles(request, joins):
    request.getfixturevalue(joins)
    parents = {
        "long": {node: node + 1 if node < 9 else None for node in range(10)} | {10: 3},
        "cycle": {20: 21, 21: 22, 22: 21, 23: 23},
        "cut": {30: 31, 31: 0, 32: None},
        "tiny": {40: 40},
    }
    nodes = [
        (group, *edge) for group, edges in parents.items() for edge in edges.items()
    ]
    start_nodes = [(group, min(edges)) for group, edges in parents.items()]
    depths_df = compute_chain_depths(
        make_df(nodes, "group string, node long, parent long"),
        make_df(start_nodes, "group string, start long"),
    )
    unreachable = {10, 23, 32}
    expected = [
        (node, None if node in unreachable else node % 10) for _, node, _ in nodes
    ]
    assert_same_rows(depths_df.select("node", "depth"), expected)


def test_leave_one_out_median_handles_overlapping_areas():
    rng = random.Random(9)
    patch_values = {
        patch: rng.choices([0.0, 1.0, 2.5, 7.0, patch], k=patch % 3 + 1)
        for patch in range(30)
    }
    area_patches = {
        area: rng.sample(sorted(patch_values), rng.randint(1, 6))
        for area in [*range(130), 1 << 40]
    }
    area_values = {
        area: [value for patch in patches for value in patch_values[patch]]
        for area, patches in area_patches.items()
    }
    readings = [
        (patch, date(2024, 1, 1), value)
        for patch in patch_values
        for value in patch_values[patch]
    ]
    middle_values_df = middle_values(
        make_df(readings, "patch long, date date, value double")
        .groupBy("patch", "date", "value")
        .count(),
        make_df(
            [(area, patch) for area in area_patches for patch in area_patches[area]],
            "area long, patch long",
        ),
    )
    excluded_df = make_df(
        [(area, area_values[area][0]) for area in area_patches], "area long, own double"
    )
    assert_same_rows(
        middle_values_df.join(excluded_df, "area").select(
            "area", leave_one_out_median(col("own"))
        ),
        [
            (area, float(median(remaining)))
            for area, (_, *remaining) in area_values.items()
            if remaining
        ],
    )


def test_connected_components_span_partitions(many_slices):
    nodes = random.Random(3).sample(range(1000), 60)
    groups = [nodes[:40], nodes[40:58], nodes[58:]]
    edges = [pair for group in groups for pair in zip(group, group[1:])]
    components_df = connected_components(
        make_df([*edges, edges[0], (5000, 5000)], "a long, b long")
    )
    actual = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in actual) == sorted(map(sorted, groups))


def test_component_with_high_degree_node_is_labelled_by_min_node_id(no_broadcasts):
    hub_edges = [(9000, node) for node in range(5, 3000)]
    components_df = connected_components(
        make_df([*hub_edges, (9001, 9002)], "a long, b long")
    )
    assert_same_rows(components_df.groupBy("component").count(), [(5, 2996), (9001, 2)])
