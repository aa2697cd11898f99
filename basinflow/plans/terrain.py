"""Terrain jobs on the elevation layer of the current tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinflow.layers import FLASH_LAYERS
from basinflow.operators import drainage, features, raster, terrain, validation
from basinflow.session import artifact_dir
from basinflow.sources import sinks
from basinflow.sources.tiles import current_tiles

H = terrain.DEFAULT_SPACING_M
THRESHOLDS = tuple(terrain.STREAM_THRESHOLDS.values())


def slope(spark: SparkSession, root: str, h: float = H) -> DataFrame:
    """Tangent of the steepest downhill slope of every cell."""
    return drainage.cells(drainage.slopes(current_tiles(spark, root), h)).select("huc", "pos", "tan_slope")


def flow_direction(spark: SparkSession, root: str, h: float = H) -> DataFrame:
    """D8 downstream neighbour of every cell (NULL for outlets, pits and flats)."""
    return drainage.cells(drainage.slopes(current_tiles(spark, root), h)).select("huc", "pos", "to_pos")


def _accumulated(spark: SparkSession, root: str, h: float) -> DataFrame:
    return drainage.cells(drainage.accumulation(current_tiles(spark, root), h))


def flow_accumulation(spark: SparkSession, root: str, h: float = H) -> DataFrame:
    """Cells draining through every cell, itself included, and the area."""
    return _accumulated(spark, root, h).select("huc", "pos", "acc", (F.col("acc") * F.lit(h * h)).alias("area_m2"))


def wetness_index(spark: SparkSession, root: str, h: float = H, s_min: float = terrain.MIN_SLOPE) -> DataFrame:
    """Topographic wetness index of every cell."""
    return _accumulated(spark, root, h).select("huc", "pos", terrain.wetness_index(F.col("acc"), F.col("tan_slope"), h, s_min).alias("twi"))


def _streams(spark: SparkSession, root: str, h: float, thresholds: tuple[int, ...], **values: Column) -> DataFrame:
    """``values`` of every cell and threshold; they refer to the cell's columns and to ``stream``."""
    cells = drainage.cells(drainage.streams(current_tiles(spark, root), h, thresholds))
    cells = cells.withColumn("stream", F.explode("streams"))
    return cells.select("huc", "pos", "stream.threshold", *[v.alias(k) for k, v in values.items()])


def nearest_stream(spark: SparkSession, root: str, h: float = H, thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """First downstream stream cell of every cell and the path length to it, per threshold."""
    return _streams(spark, root, h, thresholds, stream_pos=F.col("stream.stream_pos"), path_m=F.col("stream.path_m"))


def elevation_above_stream(spark: SparkSession, root: str, h: float = H, thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """Height of every cell above its nearest downstream stream cell."""
    return _streams(spark, root, h, thresholds, height_m=terrain.height_above(F.col("e"), F.col("stream")))


def distance_to_stream(spark: SparkSession, root: str, h: float = H, thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """Distance along the watercourse from every cell to its nearest stream cell."""
    return _streams(spark, root, h, thresholds, distance_m=F.col("stream.path_m"))


def contributing_area_diff(spark: SparkSession, root: str, h: float = H, thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """Accumulation area of the nearest stream cell minus the cell's own."""
    return _streams(spark, root, h, thresholds, area_diff_m2=terrain.area_difference(F.col("acc"), F.col("stream"), h))


def geoflood_index(spark: SparkSession, root: str, h: float = H, thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """Geomorphic flood index of every cell for the local and nonlocal stream thresholds."""
    e, stream = F.col("e"), F.col("stream")
    return _streams(
        spark, root, h, thresholds,
        gfi=terrain.geoflood_index(e, stream, h), channel_depth_m=terrain.channel_depth(stream, h), travel_time_s=terrain.travel_time(stream, h),
    )


def riverine_flood_index(spark: SparkSession, root: str, h: float = H, thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """100-year riverine flood index of every cell for the local and nonlocal stream thresholds."""
    e, stream = F.col("e"), F.col("stream")
    return _streams(
        spark, root, h, thresholds,
        rfi_100=terrain.riverine_flood_index(e, stream, h), q100_m3s=terrain.discharge_100(stream, h), depth_100_m=terrain.depth_100(stream, h),
    )


def flood_layers(tiles: DataFrame, h: float = H, thresholds: dict[str, int] = terrain.STREAM_THRESHOLDS, size: int = drainage.TILE) -> DataFrame:
    """The nine flash-flood layers from elevation alone, one row per tile of ``size`` cells.

    Layers are made inside the arrays of a tile, so no cell is shuffled.  A cell without
    elevation is NULL in all layers, and one that reaches no stream in those that need one.
    """

    layers = {
        "geofloodindex": lambda cell, stream: terrain.geoflood_index(cell["e"], stream, h),
        "finalelevationstream": lambda cell, stream: terrain.height_above(cell["e"], stream),
        "distancestream": lambda cell, stream: stream["path_m"],
        "finalcontribarea": lambda cell, stream: terrain.area_difference(cell["acc"], stream, h),
    }
    twi = F.transform("cells", lambda cell: terrain.wetness_index(cell["acc"], cell["tan_slope"], h).cast("float"))
    of_streams = [
        F.transform("cells", lambda cell: value(cell, F.get(cell["streams"], i)).cast("float")).alias(f"{name}_{kind}")
        for name, value in layers.items()
        for i, kind in enumerate(thresholds)
    ]
    return drainage.streams(tiles, h, tuple(thresholds.values()), size).select(*drainage.KEY, "dims", twi.alias("twi"), *of_streams)


def make_flood_layers(spark: SparkSession, root: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Turn the elevation of every basin into the nine flash-flood layers and write them as a tile table.

    The table is partitioned by basin, under ``tiles`` in ``out_dir``; ``report`` beside it holds a check of
    types, no-data, zeros and bounds per basin and layer.  An existing table is kept
    unless ``overwrite`` is set.  Returns the written tiles.
    """
    out = out_dir or artifact_dir(spark, root, "flood_layers")
    made = flood_layers(current_tiles(spark, root))
    validation.check_layer_types(made.schema, FLASH_LAYERS)
    written = sinks.write_table(made, f"{out}/tiles", overwrite, ["huc"])
    tiles = spark.read.schema(made.schema).parquet(f"{out}/tiles").select(made.columns)
    cells = features.drop_buffer_cells(raster.explode_tile(tiles, FLASH_LAYERS), FLASH_LAYERS)
    sinks.write_table(validation.validate_cells(cells, FLASH_LAYERS), f"{out}/report", overwrite or written == "written")
    return tiles
