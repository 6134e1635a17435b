"""Geospatial analytics: distance-based clustering of locations and spatial outlier detection."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from cirrolake.functions import sphere
from cirrolake.operators.components import connected_components
from cirrolake.operators.lookup import lookup_join
from cirrolake.operators.medians import leave_one_out_median, middle_values
from cirrolake.operators.proximity import (
    LEAF_SITES,
    build_sites,
    build_vicinity,
    with_site,
)
from cirrolake.operators.spread import target_task_count
from cirrolake.schemas import TEMP_MAX
from cirrolake.sources.scratch import materialize

_MIN_LINK_DISTANCE_KM = 0.02


def location_groups(
    locations_df: DataFrame, link_km: float = 20.0, leaf_sites: int = LEAF_SITES
) -> DataFrame:
    """Return each location's connected component and ``link_count``, linking pairs within ``link_km``.

    Graph nodes are grid cells small enough that all locations in a cell are linked. This limits
    each node to a few dozen edges, regardless of location density.
    """
    if link_km < _MIN_LINK_DISTANCE_KM:
        raise ValueError(f"link_km must be at least {_MIN_LINK_DISTANCE_KM}")
    cell_size = 0.999 * sphere.km_to_chord(link_km) / math.sqrt(3)
    sites_df = build_sites(locations_df).withColumn(
        "node", sphere.z_order(sphere.point_to_cell("point", cell_size))
    )
    vicinity = build_vicinity(sites_df, link_km, leaf_sites)

    patch_cells_df = (
        vicinity.members.join(sites_df, "site")
        .groupBy("patch", col("node").alias("other_node"))
        .agg(F.sum("places").alias("places"))
    )
    adjacency_df = materialize(
        vicinity.reach.join(materialize(patch_cells_df), "patch")
        .groupBy("site", "other_node")
        .agg(F.sum("places").alias("places"))
        .groupBy("site")
        .agg(
            (F.sum("places") - 1).alias("link_count"),
            collect_set("other_node").alias("blocks"),
        )
        .join(sites_df.select("site", "spot", "node"), "site")
    )
    edges_df = adjacency_df.select(col("node").alias("a"), explode("blocks").alias("b"))
    components_df = connected_components(edges_df)

    location_nodes_df = with_site(
        locations_df, adjacency_df.select("spot", "node", "link_count")
    )
    labelled_df = lookup_join(
        location_nodes_df, components_df, ["node"], "left"
    ).select("location", "link_count", coalesce("component", "node").alias("group"))
    groups_df = labelled_df.groupBy("group").agg(
        F.min("location").alias("group_name"), count("*").alias("group_size")
    )
    result_df = lookup_join(labelled_df, materialize(groups_df), ["group"])
    return result_df.select("location", "group_name", "group_size", "link_count")


def neighbour_outliers(
    daily_df: DataFrame,
    locations_df: DataFrame,
    radius_km: float = 50.0,
    min_neighbours: int = 3,
    tolerance_c: float = 8.0,
    leaf_sites: int = LEAF_SITES,
) -> DataFrame:
    """Find daily maxima more than ``tolerance_c`` from the median of other locations within the radius.

    This avoids a pairwise self-join of readings. Sites with the same neighbourhood share one
    *area*. Values are counted once per area and date, including the location's own, and the
    leave-one-out median is derived from the three middle values.
    """
    sites_df = build_sites(locations_df)
    vicinity = build_vicinity(sites_df, radius_km, leaf_sites)
    reach_df = materialize(vicinity.reach)
    areas_df = materialize(
        _assign_areas(reach_df).join(sites_df.select("site", "spot"), "site")
    )
    site_patches_df = vicinity.members.groupBy("site").agg(
        collect_list("patch").alias("patches")
    )
    location_areas_df = materialize(
        with_site(locations_df, areas_df.join(site_patches_df, "site")).select(
            "location", "area", "patches"
        )
    )
    readings_df = daily_df.dropna(subset=TEMP_MAX).join(location_areas_df, "location")

    temp_max = col(TEMP_MAX)
    patch_values_df = readings_df.select(
        explode("patches").alias("patch"), "date", temp_max.alias("value")
    )
    area_patches_df = reach_df.withColumnRenamed("site", "area").join(
        areas_df, "area", "left_semi"
    )
    num_partitions = target_task_count(daily_df.sparkSession, daily_df.count())
    join_keys = ["area", "date"]
    value_counts_df = (
        patch_values_df.repartition(num_partitions, "patch", "date")
        .groupBy("patch", "date", "value")
        .count()
    )
    middle_values_df = middle_values(value_counts_df, area_patches_df).where(
        col("values") > min_neighbours
    )
    median = leave_one_out_median(temp_max)
    return (
        readings_df.repartition(num_partitions, *join_keys)
        .join(middle_values_df.repartition(num_partitions, *join_keys), join_keys)
        .where(
            (F.abs(temp_max - median) > tolerance_c - 1)
            & (F.abs(F.round(temp_max - median, 2)) > tolerance_c)
        )
        .select(
            "date",
            "location",
            temp_max,
            (col("values") - 1).cast("int").alias("neighbour_count"),
            median.alias("neighbour_median_c"),
            F.round(temp_max - median, 2).alias("deviation_c"),
        )
    )


def _assign_areas(reach_df: DataFrame) -> DataFrame:
    """Set each site's ``area`` to the lowest site ID reaching the same patches, compared by 128-bit hash."""
    digest = struct(*[bit_xor(xxhash64(lit(seed), "patch")) for seed in range(2)])
    digests_df = reach_df.groupBy("site").agg(digest.alias("digest"))
    area_ids_df = digests_df.groupBy("digest").agg(F.min("site").alias("area"))
    return lookup_join(digests_df, area_ids_df, ["digest"]).drop("digest")
