"""Small tables built by the tests (made-up values, shaped like the real tables)."""

from __future__ import annotations

import math

from basinflow.layers import ALL_LAYERS
from basinflow.sources.tables import TILES


def basin_cells(rows: int, cols: int, seed: int = 0):
    """Layer values of a basin as {layer: [[row values]]}, with a few NULL and NaN cells."""
    grid = {}
    for k, name in enumerate(ALL_LAYERS):
        vals = []
        for r in range(rows):
            line = []
            for c in range(cols):
                v = float((r * 31 + c * 7 + k * 13 + seed) % 17) / 4.0
                if name != "elevation" and r + c < 2:
                    v = None  # buffer corner
                elif name == "twi" and (r, c) == (rows - 1, cols - 1):
                    v = float("nan")
                line.append(v)
            vals.append(line)
        grid[name] = vals
    return grid


def tile_rows(huc: str, grid: dict, tile: int, version: int = 1, crs: str = "EPSG:4326", x0=-100.0, y1=40.0, d=0.01):
    """Cut a basin grid into tiles of ``tile`` cells, as tile-table rows."""
    rows = len(grid["elevation"])
    cols = len(grid["elevation"][0])
    out = []
    for i in range(math.ceil(rows / tile)):
        for j in range(math.ceil(cols / tile)):
            h = min(tile, rows - i * tile)
            w = min(tile, cols - j * tile)
            layers = []
            for name in ALL_LAYERS:
                arr = [grid[name][i * tile + a][j * tile + b] for a in range(h) for b in range(w)]
                layers.append(arr)
            lat = [y1 - (i * tile + h) * d, y1 - i * tile * d]
            lon = [x0 + j * tile * d, x0 + (j * tile + w) * d]
            out.append((huc, i, j, version, [h, w], lat, lon, crs, *layers))
    return out


def write_tiles(spark, root: str, rows) -> None:
    spark.createDataFrame(rows, TILES).write.mode("overwrite").parquet(f"{root}/tiles.parquet")
