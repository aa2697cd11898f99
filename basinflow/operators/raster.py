"""Raster reshaping: tiles to cells and back, basin grids, extents and map layers.

A tile holds at most 256x256 cells; every layer is a flat row-major array.
Tiles on the last row or column of a basin are smaller.  The basin-wide
position of element ``p`` of tile ``(i, j)`` is::

    row = i * tile_rows + p div dims[1]
    col = j * tile_cols + p mod dims[1]
    pos = row * cols + col

where ``tile_rows, tile_cols`` is the nominal tile size (the dims of tile
(0,0)) and ``cols`` the basin width.  The offset uses the nominal size and
the division this tile's width, which makes edge tiles line up.

Per-basin facts come from one narrow aggregate over tile keys and are
broadcast (size-checked) back onto the tiles, so expanding never shuffles
tile payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinflow.functions.nodata import finite
from basinflow.layers import ALL_LAYERS, FLASH_LAYERS
from basinflow.session import small_side

def _origin() -> F.Column:
    """True on tile (0,0)."""
    return (F.col("idx_0") == 0) & (F.col("idx_1") == 0)


def basin_grid(tiles: DataFrame) -> DataFrame:
    """Per basin: nominal tile size, cell rows and columns, and whether tile (0,0) exists.

    ``rows`` sums ``dims[0]`` over the first tile column and ``cols`` sums
    ``dims[1]`` over the first tile row; a gap there undercounts, so the
    grid is assumed complete.
    """
    return tiles.groupBy("huc").agg(
        F.max(F.when(_origin(), F.col("dims")[0])).alias("tile_rows"),
        F.max(F.when(_origin(), F.col("dims")[1])).alias("tile_cols"),
        F.sum(F.when(F.col("idx_1") == 0, F.col("dims")[0].cast("bigint"))).alias("rows"),
        F.sum(F.when(F.col("idx_0") == 0, F.col("dims")[1].cast("bigint"))).alias("cols"),
        F.max(_origin()).alias("has_origin"),
    )


def basin_dims(tiles: DataFrame) -> DataFrame:
    """``huc, rows, cols`` of every basin."""
    return basin_grid(tiles).select("huc", "rows", "cols")


def tile_sizes(tiles: DataFrame) -> DataFrame:
    """``huc, tile_rows, tile_cols`` for basins that have tile (0,0)."""
    return tiles.where(_origin()).select(
        "huc", F.col("dims")[0].alias("tile_rows"), F.col("dims")[1].alias("tile_cols")
    )


def _n_cells(dims="dims"):
    return F.col(dims)[0] * F.col(dims)[1]


def _zip_elements(layers) -> F.Column:
    """Zip the element index with every layer; short or NULL arrays pad with NULL."""
    n = _n_cells()
    index = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    arrays = [index.alias("p")] + [
        F.coalesce(F.col(name), F.array().cast("array<float>")).alias(name) for name in layers
    ]
    return F.arrays_zip(*arrays)


def explode_tile(tiles: DataFrame, layers=FLASH_LAYERS) -> DataFrame:
    """One row per tile element: key, ``local_pos`` and the listed layers (no basin position)."""
    exploded = tiles.select("huc", "idx_0", "idx_1", F.explode(_zip_elements(layers)).alias("e"))
    return exploded.where(F.col("e.p").isNotNull()).select(
        "huc",
        "idx_0",
        "idx_1",
        F.col("e.p").alias("local_pos"),
        *[F.col(f"e.{name}").alias(name) for name in layers],
    )


def expand_tiles(tiles: DataFrame, layers=ALL_LAYERS, keep=()) -> DataFrame:
    """Tiles to cells with basin-wide ``row, col, pos`` and basin ``rows, cols``.

    ``keep`` names extra tile columns to carry onto every cell (for example
    ``idx_0, idx_1``).  Without tile (0,0) the positions are NULL.
    """
    grid = small_side(basin_grid(tiles).select("huc", "tile_rows", "tile_cols", "rows", "cols"))
    extra = [c for c in keep if c not in ("huc", "idx_0", "idx_1")]
    exploded = (
        tiles.join(grid, "huc", "left")
        .select(
            "huc",
            *extra,
            "idx_0",
            "idx_1",
            F.col("dims")[1].alias("_w"),
            "tile_rows",
            "tile_cols",
            "rows",
            "cols",
            F.explode(_zip_elements(layers)).alias("e"),
        )
        .where(F.col("e.p").isNotNull())
    )
    p = F.col("e.p").cast("bigint")
    row = (F.col("idx_0").cast("bigint") * F.col("tile_rows") + F.floor(p / F.col("_w"))).cast("bigint")
    col = (F.col("idx_1").cast("bigint") * F.col("tile_cols") + p % F.col("_w")).cast("bigint")
    tile_key = [c for c in ("idx_0", "idx_1") if c in keep]
    return exploded.select(
        "huc",
        *tile_key,
        *extra,
        row.alias("row"),
        col.alias("col"),
        (row * F.col("cols") + col).alias("pos"),
        "rows",
        "cols",
        *[F.col(f"e.{name}").alias(name) for name in layers],
    )


def expand_with_tile(tiles: DataFrame, layers=ALL_LAYERS) -> DataFrame:
    """Cells that also carry their tile key and ``local_pos`` (for repacking scores)."""
    grid = small_side(basin_grid(tiles).select("huc", "tile_rows", "tile_cols", "rows", "cols"))
    exploded = (
        tiles.join(grid, "huc", "left")
        .select(
            "huc",
            "idx_0",
            "idx_1",
            "dims",
            "tile_rows",
            "tile_cols",
            "rows",
            "cols",
            F.explode(_zip_elements(layers)).alias("e"),
        )
        .where(F.col("e.p").isNotNull())
    )
    p = F.col("e.p").cast("bigint")
    w = F.col("dims")[1]
    row = F.col("idx_0").cast("bigint") * F.col("tile_rows") + F.floor(p / w)
    col = F.col("idx_1").cast("bigint") * F.col("tile_cols") + p % w
    return exploded.select(
        "huc",
        "idx_0",
        "idx_1",
        "dims",
        F.col("e.p").alias("local_pos"),
        (row * F.col("cols") + col).cast("bigint").alias("pos"),
        "rows",
        "cols",
        *[F.col(f"e.{name}").alias(name) for name in layers],
    )


def pack_tiles(cells: DataFrame, tile_size: int = 64, layers=ALL_LAYERS) -> DataFrame:
    """Cells ``(huc, row, col, rows, cols, layers)`` to tiles of ``tile_size``.

    Edge tiles are clipped to the basin.  Each layer becomes a row-major
    array in which NULL and NaN stay in their slots.  The grouping key is
    the tile, so one group holds at most ``tile_size``² cells.  Cells without a
    position, as in a basin that lacks its first tile, are left out.
    """
    if not 1 <= tile_size <= 256:
        raise ValueError("tile size must be between 1 and 256")
    cells = cells.where(F.col("row").isNotNull() & F.col("col").isNotNull())
    t = F.lit(tile_size).cast("bigint")
    i = F.floor(F.col("row") / t)
    j = F.floor(F.col("col") / t)
    h = F.least(t, F.col("rows") - i * t)
    w = F.least(t, F.col("cols") - j * t)
    local = (F.col("row") - i * t) * w + (F.col("col") - j * t)
    tagged = cells.select(
        "huc",
        i.cast("int").alias("idx_0"),
        j.cast("int").alias("idx_1"),
        h.cast("int").alias("_h"),
        w.cast("int").alias("_w"),
        F.struct(local.cast("int").alias("p"), *[F.col(n).cast("float").alias(n) for n in layers]).alias("c"),
    )
    grouped = tagged.groupBy("huc", "idx_0", "idx_1").agg(
        F.max("_h").alias("_h"), F.max("_w").alias("_w"), F.array_sort(F.collect_list("c")).alias("cs")
    )
    return grouped.select(
        "huc",
        "idx_0",
        "idx_1",
        F.array("_h", "_w").alias("dims"),
        *[F.transform("cs", _field(n)).alias(n) for n in layers],
    )


def _field(name: str):
    """A one-argument lambda for ``transform`` that extracts a struct field."""
    return lambda s: s.getField(name)


def layer_grid(cells: DataFrame, layer: str = "twi") -> DataFrame:
    """One row per basin row: the layer's values in column order, as doubles.

    Groups by ``(huc, row)``, so one group holds a single raster row.  Cells
    without a position are left out.
    """
    grouped = cells.where(F.col("row").isNotNull()).groupBy("huc", "row").agg(
        F.array_sort(F.collect_list(F.struct(F.col("col").alias("c"), F.col(layer).cast("double").alias("v")))).alias(
            "vs"
        )
    )
    return grouped.select("huc", "row", F.transform("vs", lambda s: s["v"]).alias("values"))


def mask_layer(tiles: DataFrame, mask_layer_name: str = "twi", value_layer: str = "elevation") -> DataFrame:
    """Per tile: a 0/1 outline mask from one layer and another layer masked by it.

    The mask is 1 where ``mask_layer_name`` has data.  Masked values are NaN
    where the mask is 0 and the value (as double) where it is 1.  Arrays of
    unequal length raise an error rather than being truncated or padded.
    """
    mask = F.transform(
        F.col(mask_layer_name), lambda v: F.when(v.isNotNull() & ~F.isnan(v), F.lit(1)).otherwise(F.lit(0))
    )
    values = F.col(value_layer).cast("array<double>")
    checked = F.when(
        F.size("mask") == F.size("_v"),
        F.zip_with("mask", "_v", lambda m, v: F.when(m == 0, F.lit(float("nan"))).otherwise(v)),
    ).otherwise(F.raise_error(F.lit("mask and values have unequal lengths")).cast("array<double>"))
    return (
        tiles.select("huc", "idx_0", "idx_1", mask.alias("mask"), values.alias("_v"))
        .select("huc", "idx_0", "idx_1", "mask", checked.alias("masked"))
    )


def mask_arrays(mask, values) -> F.Column:
    """Column form of masking: NaN where ``mask`` is 0; unequal lengths raise."""
    m = F.col(mask) if isinstance(mask, str) else mask
    v = (F.col(values) if isinstance(values, str) else values).cast("array<double>")
    return F.when(
        F.size(m) == F.size(v), F.zip_with(m, v, lambda a, b: F.when(a == 0, F.lit(float("nan"))).otherwise(b))
    ).otherwise(F.raise_error(F.lit("mask and values have unequal lengths")).cast("array<double>"))


def cell_coordinates(tiles: DataFrame) -> DataFrame:
    """Centre of every cell from its tile's outer extent; row 0 is north."""
    grid = small_side(basin_grid(tiles).select("huc", "tile_rows", "tile_cols", "cols"))
    n = _n_cells()
    index = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    exploded = tiles.join(grid, "huc", "left").select(
        "huc", "idx_0", "idx_1", "dims", "lat", "long", "crs", "tile_rows", "tile_cols", "cols",
        F.explode(index).alias("p"),
    )
    a = F.floor(F.col("p") / F.col("dims")[1])
    b = F.col("p") % F.col("dims")[1]
    row = F.col("idx_0").cast("bigint") * F.col("tile_rows") + a
    col = F.col("idx_1").cast("bigint") * F.col("tile_cols") + b
    x = F.col("long")[0] + (b + 0.5) * (F.col("long")[1] - F.col("long")[0]) / F.col("dims")[1]
    y = F.col("lat")[1] - (a + 0.5) * (F.col("lat")[1] - F.col("lat")[0]) / F.col("dims")[0]
    return exploded.select(
        "huc", (row * F.col("cols") + col).cast("bigint").alias("pos"), x.alias("x"), y.alias("y"), "crs"
    )


def basin_bounds(tiles: DataFrame) -> DataFrame:
    """Bounding box, centre and coordinate system of each basin from its tile extents."""
    agg = tiles.groupBy("huc").agg(
        F.min(F.col("long")[0]).alias("min_x"),
        F.max(F.col("long")[1]).alias("max_x"),
        F.min(F.col("lat")[0]).alias("min_y"),
        F.max(F.col("lat")[1]).alias("max_y"),
        F.min("crs").alias("crs"),
    )
    return agg.select(
        "huc",
        "min_x",
        "max_x",
        "min_y",
        "max_y",
        ((F.col("min_x") + F.col("max_x")) / 2).alias("centre_x"),
        ((F.col("min_y") + F.col("max_y")) / 2).alias("centre_y"),
        "crs",
    )


def row_extent(tiles: DataFrame) -> DataFrame:
    """Per basin, over the first tile column: tile rows, latitude range, cell rows, crs."""
    first_col = tiles.where(F.col("idx_1") == 0)
    return first_col.groupBy("huc").agg(
        F.array_sort(F.collect_set("idx_0")).alias("row_choices"),
        F.array(F.min(F.col("lat")[0]), F.max(F.col("lat")[1])).alias("lat_range"),
        F.sum(F.col("dims")[0].cast("bigint")).alias("lat_dim"),
        F.min_by("crs", "idx_0").alias("crs"),
    )


def column_extent(tiles: DataFrame) -> DataFrame:
    """Per basin, over the first tile row: tile columns, longitude range, cell columns, crs."""
    first_row = tiles.where(F.col("idx_0") == 0)
    return first_row.groupBy("huc").agg(
        F.array_sort(F.collect_set("idx_1")).alias("column_choices"),
        F.array(F.min(F.col("long")[0]), F.max(F.col("long")[1])).alias("long_range"),
        F.sum(F.col("dims")[1].cast("bigint")).alias("long_dim"),
        F.min_by("crs", "idx_1").alias("crs"),
    )


def list_basins(tiles: DataFrame) -> DataFrame:
    """Basins whose tiles include tile (0,0), each once."""
    return tiles.where(_origin()).select("huc").distinct()


def basin_catalogue(tiles: DataFrame) -> DataFrame:
    """One row per basin: tile (0,0) presence, row and column extents and crs.

    A single aggregate over the tile keys; the row and column parts use
    conditional aggregates so the table is scanned once.
    """
    in_col = F.col("idx_1") == 0
    in_row = F.col("idx_0") == 0
    return tiles.groupBy("huc").agg(
        F.max(_origin()).alias("has_origin"),
        F.array_sort(F.collect_set(F.when(in_col, F.col("idx_0")))).alias("row_choices"),
        F.array(F.min(F.when(in_col, F.col("lat")[0])), F.max(F.when(in_col, F.col("lat")[1]))).alias("lat_range"),
        F.sum(F.when(in_col, F.col("dims")[0].cast("bigint"))).alias("lat_dim"),
        F.array_sort(F.collect_set(F.when(in_row, F.col("idx_1")))).alias("column_choices"),
        F.array(F.min(F.when(in_row, F.col("long")[0])), F.max(F.when(in_row, F.col("long")[1]))).alias(
            "long_range"
        ),
        F.sum(F.when(in_row, F.col("dims")[1].cast("bigint"))).alias("long_dim"),
        F.min_by(F.when(in_col, F.col("crs")), F.when(in_col, F.col("idx_0"))).alias("crs"),
    )


def render_layer_map(cells: DataFrame, layer: str = "twi", step: int = 4, palette: int = 256) -> DataFrame:
    """Thin a layer to every ``step``-th row and column, normalize per basin and pick colours.

    Invalid values (NULL, NaN, infinite) get no colour.  The per-basin range
    is a map-side partial aggregate broadcast back onto the thinned cells.
    """
    kept = cells.where((F.col("row") % step == 0) & (F.col("col") % step == 0)).select(
        "huc",
        F.floor(F.col("row") / step).cast("int").alias("out_row"),
        F.floor(F.col("col") / step).cast("int").alias("out_col"),
        F.col(layer).cast("double").alias("value"),
    )
    valid = finite("value")
    ranges = kept.where(valid).groupBy("huc").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    joined = kept.join(small_side(ranges), "huc", "left")
    norm = F.when(
        valid & (F.col("_hi") > F.col("_lo")), (F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    )
    out = joined.select("huc", "out_row", "out_col", "value", norm.alias("norm"))
    color = F.least(F.floor(F.col("norm") * palette), F.lit(palette - 1)).cast("int")
    return out.withColumn("color_index", F.when(F.col("norm").isNotNull(), color))


# Colours of the map: position from 0 to 1, then red, green and blue.
PALETTE_STOPS = [
    (0.0, (0.2, 0.2, 0.6)),
    (0.15, (0.0, 0.6, 1.0)),
    (0.25, (0.0, 0.8, 0.4)),
    (0.5, (1.0, 1.0, 0.6)),
    (0.75, (0.5, 0.36, 0.33)),
    (1.0, (1.0, 1.0, 1.0)),
]


def palette_rgba(spark, size: int = 256) -> DataFrame:
    """A terrain-like colour ramp of ``size`` entries: ``color_index`` to an ``rgba`` array, each 0 to 1.

    Join on ``color_index`` (broadcast; the palette has ``size`` rows).
    """
    stops = PALETTE_STOPS
    rows = []
    for k in range(size):
        t = k / max(size - 1, 1)
        for (t0, c0), (t1, c1) in zip(stops, stops[1:]):
            if t0 <= t <= t1:
                f = (t - t0) / (t1 - t0)
                rgb = [a + f * (b - a) for a, b in zip(c0, c1)]
                break
        rows.append((k, [*rgb, 1.0]))
    return spark.createDataFrame(rows, "color_index int, rgba array<double>")


def map_overlay(tiles: DataFrame, layer: str = "heatmap_pluvial", step: int = 4, cell_deg: float = 1 / 3600) -> DataFrame:
    """One coloured, transparent image per basin with the bounds that place it on a web map.

    The layer is put on a regular grid in degrees, every ``step``-th row and
    column is kept, and valid values are stretched over the palette.  Cells
    without a valid value, and basins with a single value, are transparent.
    The image of a basin is one array, row by row from the north-west.
    """
    grid = reproject_raster(tiles, layer, cell_deg)
    half = cell_deg / 2
    bounds = grid.groupBy("huc").agg(
        (F.min("lon") - half).alias("west"),
        (F.min("lat") - half).alias("south"),
        (F.max("lon") + half).alias("east"),
        (F.max("lat") + half).alias("north"),
    )
    thinned = render_layer_map(grid.select("huc", F.col("t_row").alias("row"), F.col("t_col").alias("col"), "value"), "value", step)
    coloured = thinned.join(F.broadcast(palette_rgba(grid.sparkSession)), "color_index", "left")
    clear = F.array(*[F.lit(0.0)] * 4)
    pixel = F.struct("out_row", "out_col", F.coalesce("rgba", clear).alias("rgba"))
    images = coloured.groupBy("huc").agg(
        (F.max("out_row") + 1).alias("height"),
        (F.max("out_col") + 1).alias("width"),
        F.flatten(F.transform(F.array_sort(F.collect_list(pixel)), lambda p: p["rgba"])).alias("rgba"),
    )
    return images.join(small_side(bounds), "huc").select("huc", "height", "width", "west", "south", "east", "north", "rgba")


def reproject_raster(tiles: DataFrame, layer: str = "elevation", cell_deg: float = 1 / 3600) -> DataFrame:
    """Resample each basin's layer onto a regular EPSG:4326 grid by nearest containing cell.

    The target grid is generated per basin from its bounds, each target
    centre is converted to the basin's system and mapped arithmetically to
    the containing source cell, whose value is fetched with an equi-join on
    ``(huc, pos)``.  Both sides are keyed by basin and position, so the join
    is a plain shuffle join that scales with the cell count.
    """
    from basinflow.functions.geo import lonlat_to_mercator_x, lonlat_to_mercator_y, mercator_to_lat, mercator_to_lon

    bounds = basin_bounds(tiles)
    deg = F.col("crs") == "EPSG:3857"
    lon0 = F.when(deg, mercator_to_lon(F.col("min_x"))).otherwise(F.col("min_x"))
    lon1 = F.when(deg, mercator_to_lon(F.col("max_x"))).otherwise(F.col("max_x"))
    lat0 = F.when(deg, mercator_to_lat(F.col("min_y"))).otherwise(F.col("min_y"))
    lat1 = F.when(deg, mercator_to_lat(F.col("max_y"))).otherwise(F.col("max_y"))
    targets = bounds.select(
        "huc",
        "crs",
        lon0.alias("lon0"),
        lat1.alias("lat1"),
        F.ceil((lat1 - lat0) / cell_deg - 1e-6).cast("int").alias("n_rows"),
        F.ceil((lon1 - lon0) / cell_deg - 1e-6).cast("int").alias("n_cols"),
    )
    grid_rows = targets.select(
        "huc", "crs", "lon0", "lat1", "n_cols", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1)).alias("t_row")
    ).where(F.col("n_rows") > 0)
    grid = grid_rows.select(
        "huc", "crs", "lon0", "lat1", "t_row", F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)).alias("t_col")
    ).where(F.col("n_cols") > 0)
    grid = grid.select(
        "huc",
        "crs",
        "t_row",
        "t_col",
        (F.col("lon0") + (F.col("t_col") + 0.5) * cell_deg).alias("lon"),
        (F.col("lat1") - (F.col("t_row") + 0.5) * cell_deg).alias("lat"),
    )
    sx = F.when(F.col("crs") == "EPSG:3857", lonlat_to_mercator_x(F.col("lon"))).otherwise(F.col("lon"))
    sy = F.when(F.col("crs") == "EPSG:3857", lonlat_to_mercator_y(F.col("lat"))).otherwise(F.col("lat"))
    grid = grid.withColumn("sx", sx).withColumn("sy", sy)
    def cell_in_tile(distance: F.Column, length: F.Column, n: F.Column) -> F.Column:
        # A point on the line between two tiles may be rounded out of its own by a hair.
        at = distance / length * n
        return F.floor(F.when(at.between(-1e-6, 0), 0).when(at.between(n, n + 1e-6), n - 1).otherwise(at)).cast("int")

    # Tiles of a basin form a regular grid, so the tile of a point follows from the first tile and the size of a full one.
    geo = tiles.select(
        "huc", "idx_0", "idx_1", "dims",
        F.col("long")[0].alias("x0"), F.col("long")[1].alias("x1"), F.col("lat")[0].alias("y0"), F.col("lat")[1].alias("y1"),
    )
    origin = geo.groupBy("huc").agg(
        F.max(F.struct((-F.col("idx_0")).alias("i"), F.col("y1").alias("y"))).alias("top"),
        F.min(F.struct(F.col("idx_1").alias("i"), F.col("x0").alias("x"))).alias("left"),
        F.max(F.col("y1") - F.col("y0")).alias("tile_h"),
        F.max(F.col("x1") - F.col("x0")).alias("tile_w"),
    )
    placed = grid.join(small_side(origin), "huc").withColumns(
        {
            "idx_0": (F.floor((F.col("top.y") - F.col("sy")) / F.col("tile_h")) - F.col("top.i")).cast("int"),
            "idx_1": (F.floor((F.col("sx") - F.col("left.x")) / F.col("tile_w")) + F.col("left.i")).cast("int"),
        }
    )
    cells = expand_with_tile(tiles.select("huc", "idx_0", "idx_1", "dims", layer), layers=[layer]).select(
        "huc", "idx_0", "idx_1", "local_pos", F.col(layer).cast("double").alias("value")
    )
    located = placed.join(small_side(geo), ["huc", "idx_0", "idx_1"]).select(
        "huc",
        "t_row",
        "t_col",
        "idx_0",
        "idx_1",
        cell_in_tile(F.col("y1") - F.col("sy"), F.col("y1") - F.col("y0"), F.col("dims")[0]).alias("a"),
        cell_in_tile(F.col("sx") - F.col("x0"), F.col("x1") - F.col("x0"), F.col("dims")[1]).alias("b"),
        F.col("dims")[1].alias("w"),
        F.col("dims")[0].alias("h"),
    )
    located = located.where((F.col("a") >= 0) & (F.col("a") < F.col("h")) & (F.col("b") >= 0) & (F.col("b") < F.col("w")))
    located = located.select(
        "huc", "t_row", "t_col", "idx_0", "idx_1", (F.col("a") * F.col("w") + F.col("b")).alias("local_pos")
    )
    valued = located.join(cells, ["huc", "idx_0", "idx_1", "local_pos"], "left")
    # Each target has one tile and one cell at most.
    return grid.select("huc", "t_row", "t_col", "lon", "lat").join(
        valued.select("huc", "t_row", "t_col", "value"), ["huc", "t_row", "t_col"], "left"
    )
