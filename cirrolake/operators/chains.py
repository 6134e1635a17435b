"""Traverse parent-pointer chains of arbitrary length from one start node per group."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, stack, struct, when

from cirrolake.operators.lookup import lookup_join
from cirrolake.sources.scratch import materialize, replace_materialized


def compute_chain_depths(nodes: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each node with its group's ``start`` and its ``depth`` from it (null if unreachable).

    ``nodes`` has ``group``, a unique ``node`` and its ``parent``; ``start_nodes`` maps each ``group``
    to its ``start``. A chain ends at a parent that is null, outside the group or already visited.

    Uses pointer doubling: each iteration doubles both the pointer stride and the depth reached.
    Groups are never collected, and the iteration count is logarithmic in the longest chain's length.
    """
    initial_depth = when(col("node") == col("start"), 0).alias("depth")
    state = materialize(
        lookup_join(nodes, start_nodes, ["group"]).select(
            "group", "start", "node", "parent", initial_depth
        )
    )
    stride, has_frontier = 1, True
    while has_frontier:
        observation = Observation()
        frontier_count = count_if(col("depth") == 2 * stride - 1).alias("nodes")
        state = replace_materialized(
            state,
            _pointer_doubling_step(state, stride).observe(observation, frontier_count),
        )
        stride = 2 * stride
        has_frontier = observation.get["nodes"]
    return state.drop("parent")


def _pointer_doubling_step(state: DataFrame, stride: int) -> DataFrame:
    """Point each node at its grandparent and propagate ``depth + stride`` to its former parent."""
    grandparents = state.select(
        "group", col("node").alias("parent"), struct("parent").alias("onward")
    )
    target_node = when(isnotnull("onward") & isnotnull("depth"), col("parent"))
    messages = stack(
        lit(2),
        "node",
        "onward.parent",
        "depth",
        target_node,
        lit(None),
        col("depth") + stride,
    )
    return (
        lookup_join(state, grandparents, ["group", "parent"], "left")
        .select("group", "start", messages.alias("node", "parent", "depth"))
        .dropna(subset="node")
        .groupBy("group", "start", "node")
        .agg(F.max("parent").alias("parent"), F.min("depth").alias("depth"))
    )
