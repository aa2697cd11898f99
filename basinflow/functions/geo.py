"""Geometry as column expressions: spherical Mercator and point-in-polygon.

Spark has no spatial types, so boundaries are ``rings: array<array<struct<x, y>>>``
and every operation is written with higher-order array functions, which run
inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Radius of the sphere used by EPSG:3857 (web Mercator), in metres.
EARTH_RADIUS_M = 6378137.0

SUPPORTED_EPSG = (4326, 3857)


def lonlat_to_mercator_x(lon: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.radians(lon)


def lonlat_to_mercator_y(lat: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def mercator_to_lon(x: Column) -> Column:
    return F.degrees(x / F.lit(EARTH_RADIUS_M))


def mercator_to_lat(y: Column) -> Column:
    return F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(EARTH_RADIUS_M))) - F.lit(math.pi / 2))


def transform_rings(rings: Column, source_epsg: Column, target_epsg: int) -> Column:
    """Rings converted from ``source_epsg`` to ``target_epsg``, ring and vertex order kept."""
    if target_epsg not in SUPPORTED_EPSG:
        raise ValueError(f"unsupported coordinate system EPSG:{target_epsg}; use 4326 or 3857")
    if target_epsg == 3857:
        conv = lambda p: F.struct(lonlat_to_mercator_x(p["x"]).alias("x"), lonlat_to_mercator_y(p["y"]).alias("y"))
    else:
        conv = lambda p: F.struct(mercator_to_lon(p["x"]).alias("x"), mercator_to_lat(p["y"]).alias("y"))
    converted = F.transform(rings, lambda ring: F.transform(ring, conv))
    return F.when(source_epsg == F.lit(target_epsg), rings).otherwise(converted)


def inside_edges(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd rule: True when a ray from the point towards +x crosses an odd number of edges.

    ``edges`` are structs with the ends ``a`` and ``b``.  Holes and several outer rings
    are handled by the same count.
    """

    def crosses(e):
        a, b = e["a"], e["b"]
        x_at = a["x"] + (py - a["y"]) * (b["x"] - a["x"]) / F.when(b["y"] != a["y"], b["y"] - a["y"]).otherwise(F.lit(1.0))
        return ((a["y"] > py) != (b["y"] > py)) & (px < x_at)

    return F.size(F.filter(edges, crosses)) % 2 == 1
