"""Finds the areas where listings crowd together, by density clustering on a grid."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.components import connected_components
from staylens.sources.tables import cut

EARTH_RADIUS_M = 6_371_000

# A dense cell is compared with its neighbours by one place of each of its parts.
PARTS_PER_EDGE = 8


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(edge: float) -> Column:
    """The cube of a grid through the whole earth that a point lies in; it has no seam or pole."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return F.struct(*[F.floor(a * EARTH_RADIUS_M / edge).alias(n) for a, n in zip(axes, "xyz")])


def _near(a: DataFrame, b: DataFrame, cells: DataFrame, within: float) -> DataFrame:
    """Pairs of places of neighbouring cells (columns of ``a``, and of ``b`` with b_ before) within a distance."""
    b = b.select([F.col(c).alias(f"b_{c}") for c in b.columns])
    return (a.join(cells, "cell").join(b, "b_cell")
            .where(distance_m(F.col("latitude"), F.col("longitude"), F.col("b_latitude"), F.col("b_longitude")) <= within))


def dense_areas(listings: DataFrame, radius_m: int, least_near: int = 5) -> DataFrame:
    """The role of each listing and its area: (radius_m, listing_id, role, area_id).

    A listing with at least ``least_near`` listings within ``radius_m``, itself included, is ``core``; core
    listings near each other share an area, named by its smallest listing_id. Others near a core
    listing are ``edge`` and take the smallest such area, and the rest are ``single``. Listings without
    coordinates are left out.

    Any two points of a grid cell are near each other. So a cell with enough listings needs no
    comparison within itself, and only the few listings of thin cells are compared with all of their
    surroundings. Two dense cells are first compared by one place of each of their parts, then, if
    these aren't near, by the places of parts close enough to matter.
    """
    edge = 0.999 * radius_m / math.sqrt(3)
    part = edge / PARTS_PER_EDGE
    located = listings.select("listing_id", "latitude", "longitude").where(
        "latitude IS NOT NULL AND longitude IS NOT NULL")
    places = cut(located.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n"), F.min("listing_id").alias("first_id"))
        .select("*", _cell(edge).alias("cell"), _cell(part).alias("part")))

    sizes = places.groupBy("cell").agg(F.sum("n").alias("cell_n"))
    steps = F.sequence(F.lit(-2), F.lit(2))
    around = sizes.select("cell", F.explode(steps).alias("dx"), "cell_n").select("*", F.explode(steps).alias("dy"))
    around = around.select("*", F.explode(steps).alias("dz")).select("cell", F.struct(
        (F.col("cell.x") + F.col("dx")).alias("x"), (F.col("cell.y") + F.col("dy")).alias("y"),
        (F.col("cell.z") + F.col("dz")).alias("z")).alias("b_cell"))
    cells = cut(around.join(sizes.select(F.col("cell").alias("b_cell")), "b_cell").select("cell", "b_cell"))

    sized = places.join(sizes, "cell")
    thin = sized.where(F.col("cell_n") < least_near).drop("cell_n")
    counted = _near(thin, places, cells, radius_m).groupBy(*thin.columns).agg(F.sum("b_n").alias("near"))
    is_core = F.col("near") >= least_near
    core = sized.where(F.col("cell_n") >= least_near).drop("cell_n").unionByName(counted.where(is_core).drop("near"))
    # The core listings of a cell are in one area, so the cell stands for them.
    nodes = core.groupBy("cell").agg(F.min("first_id").alias("node"))
    core = cut(core.join(nodes, "cell"))

    later = cells.where("cell < b_cell")
    samples = core.groupBy("node", "cell", "part").agg(F.min_by(F.struct("latitude", "longitude"), "first_id").alias("at"))
    samples = samples.select("node", "cell", "part", "at.*")
    # Places of two parts lie at most two part diagonals closer than the parts' samples.
    slack = 2 * math.sqrt(3) * part
    compared = cut(_near(samples, samples, later, radius_m + slack).select(
        "node", "b_node", "part", "b_part", (distance_m(F.col("latitude"), F.col("longitude"), F.col("b_latitude"),
                                                        F.col("b_longitude")) <= radius_m).alias("linked")))
    links = compared.where("linked").select("node", "b_node").distinct()
    open_parts = compared.join(links, ["node", "b_node"], "left_anti").select("part", "b_part")
    inside = core.select("part", "node", "latitude", "longitude")
    other = inside.select([F.col(c).alias(f"b_{c}") for c in inside.columns])
    rest = open_parts.join(inside, "part").join(other, "b_part").where(
        distance_m(F.col("latitude"), F.col("longitude"), F.col("b_latitude"), F.col("b_longitude")) <= radius_m)
    areas = connected_components(links.unionByName(rest.select("node", "b_node")).toDF("a", "b"))
    core = core.join(areas, "node", "left").withColumn("area_id", F.coalesce("component", "node"))

    outside = counted.where(~is_core).drop("near")
    edges = (_near(outside, core.select("cell", "latitude", "longitude", "area_id"), cells, radius_m)
             .groupBy("latitude", "longitude").agg(F.min("b_area_id").alias("area_id")))
    roles = core.select("latitude", "longitude", F.lit("core").alias("role"), "area_id").unionByName(
        edges.select("latitude", "longitude", F.lit("edge").alias("role"), "area_id"))
    return located.join(roles, ["latitude", "longitude"], "left").select(
        F.lit(radius_m).alias("radius_m"), "listing_id", F.coalesce("role", F.lit("single")).alias("role"), "area_id")
