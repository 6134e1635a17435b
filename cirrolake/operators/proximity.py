"""Fixed-radius neighbour search on the globe, without enumerating all pairs in dense areas."""

import itertools
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, monotonically_increasing_id

from cirrolake.functions import sphere
from cirrolake.operators.lookup import lookup_join
from cirrolake.operators.spread import spread
from cirrolake.sources.scratch import materialize

# A cell with at most this many sites is a leaf, and its sites are checked individually.
LEAF_SITES = 64

_PATCH_KINDS = 128


@dataclass(frozen=True)
class Vicinity:
    """Each site's neighbourhood as a union of *patches*: single sites or entire dense cells.

    ``reach`` maps each ``site`` to every ``patch`` in its neighbourhood, and ``members`` maps each
    ``patch`` to every ``site`` it contains. Joining them yields exactly the sites within a site's
    radius, including itself, without duplicates.
    """

    reach: DataFrame
    members: DataFrame


def build_sites(places: DataFrame) -> DataFrame:
    """Return one ``site`` per distinct ``spot``, with its ``point`` and number of ``places``.

    Site IDs are assigned along a space-filling curve, so nearby sites usually get nearby IDs.
    """
    place_counts = places.groupBy(sphere.spot().alias("spot")).agg(
        count("*").alias("places")
    )
    points = place_counts.withColumn("point", sphere.spot_to_point("spot"))
    sorted_points = (
        points.withColumn("curve", sphere.curve_position("point"))
        .orderBy("curve")
        .drop("curve")
    )
    return materialize(sorted_points.withColumn("site", monotonically_increasing_id()))


def with_site(places: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each place to its matching row in ``sites``."""
    return lookup_join(places.withColumn("spot", sphere.spot()), sites, ["spot"])


def _patch_id(first_site_col: str, kind: int) -> Column:
    """Encode a patch ID from its first site and its kind: 0 for a single site, otherwise the grid depth."""
    return (col(first_site_col) * _PATCH_KINDS + kind).alias("patch")


def build_vicinity(
    sites: DataFrame, radius_km: float, leaf_size: int = LEAF_SITES
) -> Vicinity:
    """Build the patches that cover the search radius of each site from :func:`build_sites`.

    Each site probes the few grid cells that intersect its radius. Sites in sparse cells are checked
    individually. A dense cell becomes one patch if it is fully inside the radius and is pruned if it
    is fully outside. Only dense cells that cross the boundary are split into eight subcells for the
    next pass. Typical densities need a single pass.
    """
    radius = sphere.km_to_chord(radius_km)
    edge = 2.001 * radius
    targets = sites.select("site", "point")
    probes = targets.withColumn(
        "cell", explode(sphere.covering_cells("point", radius, edge))
    )
    reach = []
    members = [sites.select(_patch_id("site", 0), "site")]

    for depth in itertools.count(1):
        indexed = targets.withColumn("cell", sphere.point_to_cell("point", edge))
        dense_cells = materialize(
            indexed.groupBy("cell")
            .agg(
                count("*").alias("size"),
                F.min("site").alias("first_site"),
                sphere.bounding_box("point").alias("box"),
            )
            .where(col("size") > leaf_size)
        )
        sparse_cell_sites = lookup_join(
            indexed, dense_cells, ["cell"], "left_anti"
        ).select("cell", col("site").alias("other_site"), col("point").alias("other"))
        neighbours = probes.join(sparse_cell_sites, "cell").where(
            sphere.chord_distance("point", "other") <= radius
        )
        reach.append(neighbours.select("site", _patch_id("other_site", 0)))
        if dense_cells.isEmpty():
            break

        overlaps = materialize(
            lookup_join(probes, dense_cells, ["cell"])
            .where(sphere.min_chord_to_box("point", "box") <= radius)
            .withColumn("inside", sphere.max_chord_to_box("point", "box") <= radius)
            .select("site", "point", "cell", "inside", _patch_id("first_site", depth))
        )
        reach.append(overlaps.where("inside").select("site", "patch"))
        dense_cell_sites = lookup_join(indexed, dense_cells, ["cell"])
        members.append(dense_cell_sites.select(_patch_id("first_site", depth), "site"))
        partial_overlaps = overlaps.where("NOT inside")
        if partial_overlaps.isEmpty():
            break
        subcell = explode(sphere.subcells("cell")).alias("cell")
        probes = spread(partial_overlaps, "site").select("site", "point", subcell)
        targets = materialize(dense_cell_sites.select("site", "point"))
        edge /= 2

    return Vicinity(reduce(DataFrame.union, reach), reduce(DataFrame.union, members))
