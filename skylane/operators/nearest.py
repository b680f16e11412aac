"""The nearest of many places on the globe, found without pairing every point with every place."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.functions import EARTH_RADIUS_MILES, great_circle_miles
from skylane.session import cut_lineage

#: Edges of the cubes that space is cut into, in radii of the globe. The last ones hold all of it between them.
EDGES = (0.05, 0.2, 0.8, 2.0)


def _cube(edge: float, latitude: str, longitude: str) -> list[Column]:
    """The cube of a place on the globe, as three whole numbers."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.floor(c / edge).cast("int") for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_site(points: DataFrame, sites: DataFrame, keys: Sequence[str], point: str, site: str) -> DataFrame:
    """The nearest site with equal ``keys`` of every point: (keys, ``point``, ``site``, miles).

    ``points`` has ``keys``, an id column ``point``, latitude and longitude, and ``sites`` the same with
    ``site``. Of equally near sites the smallest id is taken. Points without coordinates, or without any
    site of their keys, are left out.

    Space is cut into cubes. A point meets the sites of its own cube and the 26 around it, where every
    site within one edge's length lies. If the nearest of them is farther than that, the point goes on to
    the next round with larger cubes.
    """
    left = points.select(*keys, point, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")).dropna(subset=["_lat", "_lon"])
    found = None
    for edge in EDGES:
        spread, cubes = left, ["_x", "_y", "_z"]
        for name, c in zip(cubes, _cube(edge, "_lat", "_lon"), strict=True):
            spread = spread.withColumn(name, F.explode(F.sequence(c - 1, c + 1)))
        dealt = sites.select(*keys, site, "latitude", "longitude", *[
            c.alias(name) for name, c in zip(cubes, _cube(edge, "latitude", "longitude"), strict=True)
        ])
        miles = great_circle_miles(*map(F.col, ("_lat", "_lon", "latitude", "longitude")))
        best = spread.join(dealt, [*keys, *cubes]).groupBy(*keys, point).agg(F.min(F.struct(miles.alias("miles"), site)).alias("_best"))
        certain = 2 * EARTH_RADIUS_MILES * math.asin(edge / 2) * (1 - 1e-9) if edge < 2 else math.inf
        near = cut_lineage(best.where(F.col("_best.miles") <= certain).select(*keys, point, f"_best.{site}", "_best.miles"))
        found = near if found is None else found.unionByName(near)
        left = left.join(near, [*keys, point], "left_anti")
    return found
