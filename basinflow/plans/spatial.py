"""Jobs over basin outlines and points: reprojection, lookup, GeoJSON and table writes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinflow.operators import spatial
from basinflow.session import path_exists, work_dir
from basinflow.sources import sinks
from basinflow.sources.tables import POINTS, read_table

log = logging.getLogger(__name__)


def reproject_boundary(spark: SparkSession, root: str, target_epsg: int = 4326) -> DataFrame:
    """Every basin boundary in EPSG:4326 or EPSG:3857."""
    return spatial.reproject_boundaries(read_table(spark, root, "boundaries"), target_epsg)


def locate_points(spark: SparkSession, root: str) -> DataFrame:
    """The basin containing each point, with invalid and outside points flagged."""
    points = read_table(spark, root, "points")
    result = spatial.locate_points(points, read_table(spark, root, "boundaries"))
    return result


def write_geojson(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """GeoJSON Point features of valid points, written one per line; invalid points are counted."""
    points = read_table(spark, root, "points")
    features = spatial.point_features(points)
    out = out_dir or work_dir(spark, "points_geojson")
    sinks.write_lines(features, "feature", out)
    n_invalid = points.where(~spatial.valid_lonlat()).count()
    if n_invalid:
        log.warning("%d points with missing or impossible coordinates left out of %s", n_invalid, out)
    return features


def boundary_geojson(
    spark: SparkSession, root: str, target_epsg: int = 4326, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Every basin outline as a GeoJSON feature in a coordinate system, written as one document per basin."""
    boundaries = read_table(spark, root, "boundaries")
    shapes = spatial.reproject_boundaries(boundaries, target_epsg)
    features = spatial.boundary_features(shapes.join(boundaries.select("huc", "name", "area_km2"), "huc"))
    out = out_dir or work_dir(spark, "boundary_geojson")
    if not overwrite and path_exists(spark, out):
        log.warning("outlines exist at %s; skipped writing (pass overwrite=True to replace them)", out)
    else:
        spatial.feature_documents(features).write.mode("overwrite").partitionBy("huc").text(out)
    return features


def write_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Three writes into one new folder showing the keep-unless-overwrite rule.

    (1) all points, overwrite off; (2) the points with odd ids, overwrite
    off, which is skipped; (3) the odd points with overwrite on.  Each run
    reports its action and the rows read back from the folder.
    """
    out = out_dir or work_dir(spark, "write_table")
    points = read_table(spark, root, "points")
    odd = points.where(F.col("point_id") % 2 == 1)
    rows = []
    for run, (df, overwrite) in enumerate([(points, False), (odd, False), (odd, True)], start=1):
        action = sinks.write_table(df, out, overwrite=overwrite)
        n = spark.read.schema(POINTS).parquet(out).count()
        rows.append((run, action, n))
    return spark.createDataFrame(rows, "run int, action string, n_rows bigint")
