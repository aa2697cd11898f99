"""Flood exposure: how often cells would have flooded, and what floods a given site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinflow.functions import gev
from basinflow.functions.geo import lonlat_to_mercator_x, lonlat_to_mercator_y
from basinflow.functions.nodata import has_data
from basinflow.operators.extremes import with_truncation
from basinflow.operators.raster import basin_grid
from basinflow.session import small_side

TILE_KEY = ["huc", "idx_0", "idx_1"]


def observed_flood_frequency(cells: DataFrame, yearly_maxima: DataFrame) -> DataFrame:
    """Per cell: in how many observed years the basin's runoff exceeded the cell's threshold.

    ``cells`` has ``huc, pos, threshold_runoff, heatmap_pluvial``; cells
    without a threshold are left out.  ``yearly_maxima`` has ``huc, year,
    max_runoff_in``.  A basin's maxima are one short array, with a value per
    observed year, so every cell is handled where it is, without a row per year.
    """
    years = yearly_maxima.groupBy("huc").agg(F.collect_list("max_runoff_in").alias("maxima"))
    joined = cells.where(has_data("threshold_runoff")).join(small_side(years), "huc", "left")
    n_years = F.when(F.col("maxima").isNull(), F.lit(0)).otherwise(F.size("maxima"))
    threshold = F.col("threshold_runoff").cast("double")
    flooded = F.when(F.col("maxima").isNull(), F.lit(0)).otherwise(F.size(F.filter("maxima", lambda m: m > threshold)))
    counted = joined.select("huc", "pos", n_years.alias("n_years"), flooded.alias("flood_years"), "heatmap_pluvial")
    return counted.select(
        "huc",
        "pos",
        "n_years",
        "flood_years",
        F.try_divide(F.col("flood_years").cast("double"), F.col("n_years").cast("double")).alias("observed_chance"),
        F.when(has_data("heatmap_pluvial"), F.col("heatmap_pluvial")).alias("heatmap_pluvial"),
    )


def site_cells(sites: DataFrame, tiles: DataFrame, layer: str) -> DataFrame:
    """The raster cell under each site: ``point_id, huc, pos, value``.

    ``sites`` has ``point_id, huc, longitude, latitude``.  Sites meet the
    extents of their basin's tiles first, and only the tile that contains a
    site is asked for its values.  A site on a shared edge gets the cell with
    the smaller position; a site outside every tile has no row.
    """
    grid = small_side(basin_grid(tiles).select("huc", "tile_rows", "tile_cols", "cols"))
    metres = F.col("crs") == "EPSG:3857"
    x = F.when(metres, lonlat_to_mercator_x(F.col("longitude"))).otherwise(F.col("longitude"))
    y = F.when(metres, lonlat_to_mercator_y(F.col("latitude"))).otherwise(F.col("latitude"))
    west, east, south, north = F.col("long")[0], F.col("long")[1], F.col("lat")[0], F.col("lat")[1]
    placed = (
        sites.join(small_side(tiles.select(*TILE_KEY, "dims", "lat", "long", "crs")), "huc")
        .withColumns({"x": x, "y": y})
        .where(F.col("x").between(west, east) & F.col("y").between(south, north))
    )
    height, width = F.col("dims")[0], F.col("dims")[1]
    a = F.least(F.floor((north - F.col("y")) / (north - south) * height), height - 1)
    b = F.least(F.floor((F.col("x") - west) / (east - west) * width), width - 1)
    placed = placed.select("point_id", *TILE_KEY, width.alias("width"), a.alias("a"), b.alias("b")).join(grid, "huc")
    row = F.col("idx_0").cast("bigint") * F.col("tile_rows") + F.col("a")
    col = F.col("idx_1").cast("bigint") * F.col("tile_cols") + F.col("b")
    local = (F.col("a") * F.col("width") + F.col("b") + 1).cast("int")
    valued = placed.join(tiles.select(*TILE_KEY, F.col(layer).alias("_values")), TILE_KEY).select(
        "point_id", "huc", (row * F.col("cols") + col).cast("bigint").alias("pos"), F.try_element_at("_values", local).alias("value")
    )
    return valued.groupBy("point_id", "huc").agg(F.min(F.struct("pos", "value")).alias("c")).select(
        "point_id", "huc", "c.pos", "c.value"
    )


def site_flood_risk(points: DataFrame, located: DataFrame, tiles: DataFrame, atlas: DataFrame) -> DataFrame:
    """Per point: its basin and cell, the runoff depth that floods the cell and that depth's return period.

    ``located`` is the basin lookup of the points.  Points without a basin,
    a cell, a threshold or an atlas row keep NULL there.
    """
    found = points.select("point_id", "longitude", "latitude").join(
        located.where(F.col("huc").isNotNull()).select("point_id", "huc"), "point_id"
    )
    cells = site_cells(found, tiles, "threshold_runoff").select(
        "point_id", "pos", F.when(has_data("value"), F.col("value")).alias("threshold_runoff")
    )
    params = small_side(with_truncation(atlas).select("huc", "loc", "scale", "shape", "atom_prob", "k"))
    joined = located.join(cells, "point_id", "left").join(params, "huc", "left")
    depth = joined.withColumn("_depth", F.col("threshold_runoff").cast("double"))
    probability = gev.truncated_cdf("_depth", "loc", "scale", "shape", "k")
    period = F.when(F.col("_depth").isNotNull(), gev.return_period(probability, F.col("atom_prob")))
    return depth.select("point_id", "status", "huc", "pos", "threshold_runoff", period.alias("return_period"))
