"""Exact k-nearest-neighbour search on the globe, at any density and distance, without a cross join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    log2,
    posexplode,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
)

from cirrolake.functions import sphere
from cirrolake.operators.latest import top_per_key
from cirrolake.operators.lookup import lookup_join
from cirrolake.sources.scratch import materialize

TIE_DECIMAL_PLACES = 6

# Broadcast the probes (eight cells per point) for any grid size used by at most this many query points.
SMALL_POINT_COUNT = 2000

# Distances that agree to TIE_DECIMAL_PLACES are ties, so pad each search radius to include them.
_TIE_MARGIN = sphere.km_to_chord(2 * 10.0**-TIE_DECIMAL_PLACES)


def nearest_neighbours(
    places: DataFrame, id_col: str, k: int, broadcast_limit: int = SMALL_POINT_COUNT
) -> DataFrame:
    """Return each place's ``k`` nearest neighbours as ``position``, ``neighbour`` and ``distance_km``.

    ``places`` has ``latitude``, ``longitude`` and a unique ``id_col``. Ties are broken by ascending ID.
    Places with the same coordinates share one search. Each query point gets an upper bound on its
    search radius and then probes a grid with cells of about that size, which keeps the candidate
    set small in both dense and sparse regions.
    """
    coordinates = places.select(id_col, sphere.spot().alias("spot"))
    # Fetch one extra candidate because the results can include the place itself.
    candidate_limit = k + 1
    eligible = top_per_key(coordinates, ["spot"], [id_col], candidate_limit, "seat")
    with_radius = materialize(
        _with_search_radius(
            eligible.withColumn("point", sphere.spot_to_point("spot")), k
        )
    )

    targets = with_radius.select(
        col(id_col).alias("neighbour"), col("point").alias("other")
    )
    candidates = (
        _join_grid_candidates(
            targets, with_radius.where(col("seat") == 1), broadcast_limit
        )
        .where(sphere.chord_distance("point", "other") <= col("radius"))
        .select(
            "spot",
            "neighbour",
            sphere.distance_km("point", "other").alias("distance_km"),
        )
    )

    order_by = [F.round("distance_km", TIE_DECIMAL_PLACES), "neighbour"]
    top_candidates = (
        top_per_key(candidates, ["spot"], order_by, candidate_limit, "rank")
        .groupBy("spot")
        .agg(
            sort_array(collect_list(struct("rank", "neighbour", "distance_km"))).alias(
                "near"
            )
        )
    )
    neighbours = F.slice(
        F.filter("near", lambda entry: entry["neighbour"] != col(id_col)), 1, k
    )
    return (
        lookup_join(coordinates, materialize(top_candidates), ["spot"])
        .select(id_col, posexplode(neighbours))
        .select(
            id_col,
            (col("pos") + 1).alias("position"),
            "col.neighbour",
            "col.distance_km",
        )
    )


def _join_grid_candidates(
    targets: DataFrame, query_points: DataFrame, broadcast_limit: int
) -> DataFrame:
    """Join each query point to the targets in the cells that cover its search radius, at its own grid size.

    A coarse grid puts all targets into a handful of cells, but few points are isolated enough to need
    one. Their probes are broadcast to avoid shuffling the targets. For commonly used grid sizes,
    targets are shuffled by cell, and dense cells are salted.
    """
    # Safe to collect: edge lengths are powers of two between the tie margin and the globe, so under 40 values.
    points_per_edge = dict(query_points.groupBy("edge").count().collect())

    def build_join_inputs(edges: list[float]) -> tuple[DataFrame, DataFrame]:
        replicated = targets.withColumn(
            "edge", explode(lit(edges).cast("array<double>"))
        )
        cell = explode(sphere.covering_cells("point", "radius", "edge")).alias("cell")
        probes = query_points.where(col("edge").isin(edges)).select(
            "spot", "point", "radius", "edge", cell
        )
        return (
            replicated.withColumn("cell", sphere.point_to_cell("other", "edge")),
            probes,
        )

    indexed, probes = build_join_inputs(
        [edge for edge, count in points_per_edge.items() if count <= broadcast_limit]
    )
    candidates = indexed.join(broadcast(probes), ["edge", "cell"])
    if common_edges := [
        edge for edge, count in points_per_edge.items() if count > broadcast_limit
    ]:
        indexed, probes = build_join_inputs(common_edges)
        candidates = candidates.unionByName(
            lookup_join(indexed, materialize(probes), ["edge", "cell"])
        )
    return candidates


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add a ``radius`` guaranteed to contain ``k`` other points, and a matching grid ``edge`` length.

    Any ``k`` points give a valid upper bound. Adjacent points on a space-filling curve give a tight
    one, and range partitioning on the curve stays balanced at any density.
    """
    partitioned = (
        points.withColumn("curve", sphere.curve_position("point"))
        .repartitionByRange("curve")
        .withColumn("slice", spark_partition_id())
    )
    curve_window = (
        Window.partitionBy("slice").orderBy("curve").rowsBetween(-2 * k, 2 * k)
    )
    chord_distances = transform(
        "beside",
        lambda other: sqrt(
            sum((other[axis] - col("point")[axis]) ** 2 for axis in sphere.AXES)
        ),
    )
    sphere_diameter = lit(2.0)
    radius = (
        coalesce(get(sort_array(chord_distances), k), sphere_diameter) + _TIE_MARGIN
    )
    return (
        partitioned.withColumn("beside", collect_list("point").over(curve_window))
        .select(*points.columns, radius.alias("radius"))
        .withColumn("edge", F.pow(lit(2.0), ceil(log2(2.001 * col("radius")))))
    )
