"""Tile snapshots, expansion, packing and masking on test-built tiles."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from basinflow.layers import ALL_LAYERS
from basinflow.operators import raster
from basinflow.sources.tiles import current_tiles, read_snapshot
from tests.builders import basin_cells, tile_rows, write_tiles


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) < 1e-6


@pytest.fixture()
def tiled(spark, tmp_root):
    g1 = basin_cells(5, 7, seed=1)
    g2 = basin_cells(9, 4, seed=2)
    old = basin_cells(3, 3, seed=3)
    rows = tile_rows("010000000001", g1, 4, version=2)
    rows += [rows[0]]  # an exact copy
    rows += tile_rows("010000000001", old, 2, version=1)  # superseded version
    rows += tile_rows("020000000002", g2, 3, version=1)
    rows += tile_rows("030000000003", g2, 3, version=3)[1:]  # no tile (0,0)
    write_tiles(spark, tmp_root, rows)
    return tmp_root, {"010000000001": g1, "020000000002": g2}


def test_snapshot_keeps_latest_version_and_one_copy(spark, tiled):
    root, _ = tiled
    snap = read_snapshot(spark, root).toPandas()
    a = snap[snap.huc == "010000000001"]
    assert set(a.version) == {2}
    assert len(a) == 4  # 2x2 tiles, the copy counted once
    assert set(snap.resolved_version) == {3}
    v1 = read_snapshot(spark, root, 1).toPandas()
    assert set(v1.huc) == {"010000000001", "020000000002"}
    assert set(v1[v1.huc == "010000000001"].version) == {1}


def test_expand_positions_match_the_grid(spark, tiled):
    root, grids = tiled
    cells = raster.expand_tiles(current_tiles(spark, root), ALL_LAYERS).toPandas()
    for huc, grid in grids.items():
        sub = cells[cells.huc == huc]
        rows, cols = len(grid["elevation"]), len(grid["elevation"][0])
        assert len(sub) == rows * cols
        assert set(sub.pos) == set(range(rows * cols))
        for rec in sub.itertuples():
            r, c = int(rec.row), int(rec.col)
            assert rec.pos == r * cols + c
            for name in ("elevation", "twi", "threshold_runoff"):
                value = getattr(rec, name)
                want = grid[name][r][c]
                assert _same(None if (value != value and want is None) else value, want)
    missing = cells[cells.huc == "030000000003"]
    assert len(missing) > 0 and missing.pos.isna().all()


@pytest.mark.parametrize("size", [2, 3, 64])
def test_pack_then_expand_round_trip(spark, tiled, size):
    root, _ = tiled
    cells = raster.expand_tiles(current_tiles(spark, root), ALL_LAYERS).where(F.col("pos").isNotNull())
    packed = raster.pack_tiles(cells, size)
    again = raster.expand_tiles(packed.withColumn("version", F.lit(1)), ALL_LAYERS)
    cols = ["huc", "pos", *ALL_LAYERS]
    a = sorted(map(tuple, cells.select(*cols).collect()), key=repr)
    b = sorted(map(tuple, again.select(*cols).collect()), key=repr)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        assert all(_same(p, q) for p, q in zip(x[2:], y[2:]))


def test_basin_dims_and_tile_sizes(spark, tiled):
    root, _ = tiled
    tiles = current_tiles(spark, root)
    dims = {r.huc: (r.rows, r.cols) for r in raster.basin_dims(tiles).collect()}
    assert dims["010000000001"] == (5, 7)
    assert dims["020000000002"] == (9, 4)
    sizes = {r.huc: (r.tile_rows, r.tile_cols) for r in raster.tile_sizes(tiles).collect()}
    assert sizes == {"010000000001": (4, 4), "020000000002": (3, 3)}


def test_layer_grid_rows_in_column_order(spark, tiled):
    root, grids = tiled
    cells = raster.expand_tiles(current_tiles(spark, root), ["elevation"])
    got = {(r.huc, r.row): r["values"] for r in raster.layer_grid(cells, "elevation").collect()}
    grid = grids["020000000002"]["elevation"]
    for r, line in enumerate(grid):
        assert got[("020000000002", r)] == pytest.approx(line)


def test_mask_layer_blanks_cells_without_data_in_the_other_layer(spark):
    rows = [("h", 0, 0, [7.5, None, float("nan"), 0.0], [10.0, 20.0, 30.0, None])]
    df = spark.createDataFrame(rows, "huc string, idx_0 int, idx_1 int, twi array<float>, elevation array<float>")
    got = raster.mask_layer(df).first()
    assert got["mask"] == [1, 0, 0, 1]
    assert got.masked[0] == 10.0 and math.isnan(got.masked[1]) and math.isnan(got.masked[2]) and got.masked[3] is None


def test_mask_rejects_unequal_lengths(spark):
    df = spark.createDataFrame([([0, 1], [3, 6, 9])], "m array<int>, v array<int>")
    with pytest.raises(Exception, match="unequal"):
        df.select(raster.mask_arrays("m", "v")).collect()


def test_reprojected_cells_take_the_cell_that_contains_them(spark):
    # A tile of 2 x 3 cells of 0.01 degrees, put on a grid of half that size.
    rows = [("h", 0, 0, [2, 3], [40.0, 40.02], [-100.0, -99.97], "EPSG:4326", [1.0, 2.0, 3.0, 4.0, None, 6.0])]
    schema = "huc string, idx_0 int, idx_1 int, dims array<int>, lat array<double>, long array<double>, crs string, elevation array<float>"
    tiles = spark.createDataFrame(rows, schema)
    got = {(r.t_row, r.t_col): r.value for r in raster.reproject_raster(tiles, cell_deg=0.005).collect()}
    source = [[1.0, 2.0, 3.0], [4.0, None, 6.0]]
    assert got == {(r, c): source[r // 2][c // 2] for r in range(4) for c in range(6)}


def test_map_overlay_colours_valid_cells_and_leaves_others_clear(spark):
    rows = [("h", 0, 0, [1, 3], [40.0, 40.01], [-100.0, -99.97], "EPSG:4326", [1.0, None, 5.0])]
    rows += [("flat", 0, 0, [1, 1], [40.0, 40.01], [-100.0, -99.99], "EPSG:4326", [2.0])]
    schema = "huc string, idx_0 int, idx_1 int, dims array<int>, lat array<double>, long array<double>, crs string, twi array<float>"
    got = {r.huc: r for r in raster.map_overlay(spark.createDataFrame(rows, schema), "twi", 1, 0.01).collect()}
    assert (got["h"].height, got["h"].width) == (1, 3)
    assert got["h"].rgba == pytest.approx([0.2, 0.2, 0.6, 1, 0, 0, 0, 0, 1, 1, 1, 1])
    assert (got["h"].west, got["h"].south, got["h"].east, got["h"].north) == pytest.approx((-100.0, 40.0, -99.97, 40.01))
    assert got["flat"].rgba == [0.0] * 4


def test_cell_coordinates_are_cell_centres(spark, tiled):
    root, _ = tiled
    coords = raster.cell_coordinates(current_tiles(spark, root)).where(F.col("huc") == "020000000002")
    first = coords.where(F.col("pos") == 0).first()
    assert first.x == pytest.approx(-100.0 + 0.005)
    assert first.y == pytest.approx(40.0 - 0.005)


def test_resampling_finds_the_cell_also_in_smaller_edge_tiles(spark, tmp_root):
    grid = basin_cells(7, 6)
    write_tiles(spark, tmp_root, tile_rows("010000000001", grid, 4))
    rows = raster.reproject_raster(current_tiles(spark, tmp_root), "elevation", 0.005).collect()  # half a cell
    assert {(r.t_row, r.t_col): r.value for r in rows} == {(r, c): grid["elevation"][r // 2][c // 2] for r in range(14) for c in range(12)}


def test_thinned_map_keeps_every_second_cell(spark):
    rows = [("h", r, c, float(10 * r + c)) for r in range(5) for c in range(4)]
    cells = spark.createDataFrame(rows, "huc string, row long, col long, twi double")
    got = {(r.out_row, r.out_col): (r.value, r.norm, r.color_index) for r in raster.render_layer_map(cells, "twi", step=2, palette=10).collect()}
    # Kept are rows 0, 2 and 4 and columns 0 and 2, with values from 0 to 42.
    want = {(i, j): 20.0 * i + 2 * j for i in range(3) for j in range(2)}
    assert got == {k: (v, pytest.approx(v / 42), min(int(v / 42 * 10), 9)) for k, v in want.items()}
