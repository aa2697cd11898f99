"""Basin outlines: reprojection and point-in-basin lookup.

Lookup goes through a grid in degrees.  Outlines are cut into the rows of the
grid, and a grid cell is either wholly inside a basin, or on its edge, or not listed.
A point in an inner cell is found by an equality join on the cell alone.  Only
points in edge cells are tested with the even-odd rule, and only against the edges
in their row, which are all that a ray along the row can cross.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinflow.functions.geo import inside_edges, transform_rings
from basinflow.session import checkpoint, small_side

GRID_DEG = 0.1
ROUNDING_DEG = 1e-9  # cells this near to an edge count as on it


def reproject_boundaries(boundaries: DataFrame, target_epsg: int = 4326) -> DataFrame:
    """Every boundary in EPSG:4326 degrees or EPSG:3857 metres; other systems raise."""
    rings = transform_rings(F.col("rings"), F.col("epsg"), int(target_epsg))
    return boundaries.select("huc", F.lit(int(target_epsg)).alias("epsg"), rings.alias("rings"))


def valid_lonlat(lon="longitude", lat="latitude") -> F.Column:
    lon, lat = F.col(lon), F.col(lat)
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & ~F.isnan(lon)
        & ~F.isnan(lat)
        & lon.between(-180.0, 180.0)
        & lat.between(-90.0, 90.0)
    )


def outline_rows(boundaries_4326: DataFrame, grid: float = GRID_DEG) -> DataFrame:
    """The edges of each outline by grid row: huc, gy, edges (two ends, and the range of x within the row)."""
    ends = lambda ring: F.transform(F.slice(ring, 1, F.greatest(F.size(ring) - 1, F.lit(0))), lambda p, i: F.struct(p.alias("a"), F.get(ring, i + 1).alias("b")))
    edges = boundaries_4326.select("huc", F.inline(F.flatten(F.transform("rings", ends))))
    row = lambda y: F.floor(y / grid).cast("bigint")
    rows = edges.withColumn("gy", F.explode(F.sequence(row(F.least("a.y", "b.y")), row(F.greatest("a.y", "b.y")))))

    def x_in_row(end: str) -> F.Column:
        y = F.greatest(F.least(F.col(f"{end}.y"), (F.col("gy") + 1) * grid), F.col("gy") * grid)
        slope = (F.col("b.x") - F.col("a.x")) / F.when(F.col("a.y") != F.col("b.y"), F.col("b.y") - F.col("a.y"))
        return F.coalesce(F.col("a.x") + (y - F.col("a.y")) * slope, F.col(f"{end}.x"))

    reach = F.struct("a", "b", F.least(x_in_row("a"), x_in_row("b")).alias("x0"), F.greatest(x_in_row("a"), x_in_row("b")).alias("x1"))
    return rows.groupBy("huc", "gy").agg(F.collect_list(reach).alias("edges"))


def basin_grid_cells(rows: DataFrame, grid: float = GRID_DEG) -> DataFrame:
    """``(huc, gx, gy, whole)``: the grid cells that a basin covers wholly or in part, from its ``outline_rows``."""
    column = lambda x: F.floor(x / grid).cast("bigint")
    span = F.sequence(column(F.array_min("edges.x0") - ROUNDING_DEG), column(F.array_max("edges.x1") + ROUNDING_DEG))
    cells = rows.select("*", F.explode(span).alias("gx"))
    west = F.col("gx") * grid
    on_edge = F.exists("edges", lambda e: (e["x0"] <= west + grid + ROUNDING_DEG) & (e["x1"] >= west - ROUNDING_DEG))
    inside = inside_edges(F.col("edges"), west + grid / 2, (F.col("gy") + 0.5) * grid)
    return cells.select("huc", "gx", "gy", (~on_edge).alias("whole"), inside.alias("inside")).where("inside OR NOT whole").drop("inside")


def locate_points(points: DataFrame, boundaries: DataFrame, grid: float = GRID_DEG) -> DataFrame:
    """Basin containing each point (smallest huc if several), with a status.

    ``invalid`` for missing or impossible coordinates, ``found`` inside a
    basin, ``none`` otherwise.
    """
    rows = checkpoint(outline_rows(reproject_boundaries(boundaries, 4326), grid))
    valid = points.where(valid_lonlat()).select(
        "point_id",
        F.col("longitude").alias("px"),
        F.col("latitude").alias("py"),
        F.floor(F.col("longitude") / grid).cast("bigint").alias("gx"),
        F.floor(F.col("latitude") / grid).cast("bigint").alias("gy"),
    )
    near = valid.join(small_side(basin_grid_cells(rows, grid)), ["gx", "gy"])
    on_edge = near.where(~F.col("whole")).join(rows, ["huc", "gy"]).where(inside_edges(F.col("edges"), F.col("px"), F.col("py")))
    inside = near.where("whole").select("point_id", "huc").unionByName(on_edge.select("point_id", "huc"))
    hits = inside.groupBy("point_id").agg(F.min("huc").alias("huc"))
    joined = points.select("point_id", valid_lonlat().alias("_ok")).join(hits, "point_id", "left")
    status = F.when(~F.col("_ok"), F.lit("invalid")).when(F.col("huc").isNotNull(), F.lit("found")).otherwise(
        F.lit("none")
    )
    return joined.select("point_id", status.alias("status"), F.when(F.col("_ok"), F.col("huc")).alias("huc"))


def point_features(points: DataFrame) -> DataFrame:
    """GeoJSON Point feature per valid point (values as stored; NULL written as null)."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array("longitude", "latitude").alias("coordinates")).alias("geometry"),
        F.struct("point_id", "name", "country").alias("properties"),
    )
    return points.where(valid_lonlat()).select(
        "point_id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature")
    )


def boundary_features(boundaries: DataFrame) -> DataFrame:
    """GeoJSON feature per basin outline, in its own coordinate system: ``huc, epsg, feature``.

    One ring gives a Polygon, several a MultiPolygon with a polygon per ring, none a null geometry.
    """
    rings = F.transform("rings", lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"])))
    properties = F.struct("huc", "name", "area_km2").alias("properties")

    def feature(geometry):
        parts = F.struct(F.lit("Feature").alias("type"), properties, geometry.alias("geometry"))
        return F.to_json(parts, {"ignoreNullFields": "false"})

    def shape(kind, coordinates):
        return F.struct(F.lit(kind).alias("type"), coordinates.alias("coordinates"))

    text = (
        F.when(F.size("rings") == 1, feature(shape("Polygon", rings)))
        .when(F.size("rings") > 1, feature(shape("MultiPolygon", F.transform(rings, lambda ring: F.array(ring)))))
        .otherwise(feature(F.lit(None).cast("string")))
    )
    return boundaries.select("huc", "epsg", text.alias("feature"))


def feature_documents(features: DataFrame) -> DataFrame:
    """A whole GeoJSON document per feature that names its coordinate system: ``huc, document``."""
    head = F.lit('{"type":"FeatureCollection","crs":{"type":"name","properties":{"name":"urn:ogc:def:crs:EPSG::')
    return features.select("huc", F.concat(head, "epsg", F.lit('"}},"features":['), "feature", F.lit("]}")).alias("document"))
