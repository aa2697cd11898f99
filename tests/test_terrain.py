"""Terrain layers on a small made-up elevation model, checked against brute force."""

from __future__ import annotations

import math

import pytest

from basinflow.layers import ALL_LAYERS
from basinflow.operators import drainage
from basinflow.plans import terrain as plans
from basinflow.sources.tiles import current_tiles
from tests.builders import basin_cells, tile_rows, write_tiles

ROWS, COLS, H = 9, 11, 30.0


def _dem():
    # A valley draining south towards the middle column, with small bumps.
    return [[2.0 * (ROWS - 1 - r) + abs(c - COLS // 2) + ((r * 7 + c * 3) % 5) / 8.0 for c in range(COLS)]
            for r in range(ROWS)]


@pytest.fixture()
def dem_root(spark, tmp_root):
    grid = basin_cells(ROWS, COLS)
    grid["elevation"] = _dem()
    write_tiles(spark, tmp_root, tile_rows("090000000009", grid, 4))
    return tmp_root


def _brute():
    e = _dem()
    to, slope = {}, {}
    for r in range(ROWS):
        for c in range(COLS):
            best = None
            for dr in (-1, 0, 1):
                for dc in (-1, 0, 1):
                    rr, cc = r + dr, c + dc
                    if (dr, dc) == (0, 0) or not (0 <= rr < ROWS and 0 <= cc < COLS):
                        continue
                    d = H * math.hypot(dr, dc)
                    drop = (e[r][c] - e[rr][cc]) / d
                    key = (drop, -(rr * COLS + cc))
                    if best is None or key > best[0]:
                        best = (key, rr * COLS + cc, d)
            pos = r * COLS + c
            slope[pos] = max(best[0][0], 0.0)
            to[pos] = (best[1], best[2]) if best[0][0] > 0 else None
    acc = {p: 0 for p in to}
    for p in to:
        q = p
        while q is not None:
            acc[q] += 1
            q = to[q][0] if to[q] else None
    return to, slope, acc


@pytest.mark.parametrize("size", [3, 5, 256])  # with small tiles the ways cross many borders
def test_slope_direction_and_accumulation(spark, dem_root, size):
    to, slope, acc = _brute()
    got = {r.pos: r for r in drainage.cells(drainage.accumulation(current_tiles(spark, dem_root), H, size)).collect()}
    assert set(got) == set(to)
    for p, r in got.items():
        assert r.tan_slope == pytest.approx(slope[p], abs=1e-12)
        assert r.to_pos == (to[p][0] if to[p] else None)
    assert {p: r.acc for p, r in got.items()} == acc
    outlets = [p for p in to if to[p] is None]
    assert sum(got[p].acc for p in outlets) == ROWS * COLS


@pytest.mark.parametrize("size", [3, 5, 256])
def test_nearest_stream_against_walk(spark, dem_root, size):
    to, slope, acc = _brute()
    e = [value for line in _dem() for value in line]
    cells = drainage.cells(drainage.streams(current_tiles(spark, dem_root), H, (5, 40), size)).collect()
    got = {(r.pos, s.threshold): s for r in cells for s in r.streams}
    assert len(got) == 2 * ROWS * COLS
    for t in (5, 40):
        for p in to:
            q, dist, want = p, 0.0, (None, None)
            while True:
                if acc[q] >= t:
                    want = (q, dist)
                    break
                if to[q] is None:
                    break
                dist += to[q][1]
                q = to[q][0]
            s = got[(p, t)]
            assert s.stream_pos == want[0], (p, t)
            if want[1] is None:
                assert s.path_m is None and s.stream_e is None
            else:
                assert s.path_m == pytest.approx(want[1], abs=1e-9)
                assert (s.stream_e, s.stream_acc, s.stream_slope) == (e[q], acc[q], pytest.approx(slope[q], abs=1e-12))


def test_jobs_follow_the_walk_downstream(spark, dem_root):
    to, _, acc = _brute()
    e = [value for line in _dem() for value in line]
    least = min(acc[p] for p in to if to[p] is None) + 1  # so that one outlet is reached without a stream
    stream = {}
    for p in to:
        q, dist = p, 0.0
        while acc[q] < least and to[q]:
            q, dist = to[q][0], dist + to[q][1]
        stream[p] = (q, dist) if acc[q] >= least else None
    assert None in stream.values()
    jobs = {
        plans.elevation_above_stream: ("height_m", lambda p, q, dist: e[p] - e[q]),
        plans.distance_to_stream: ("distance_m", lambda p, q, dist: dist),
        plans.contributing_area_diff: ("area_diff_m2", lambda p, q, dist: (acc[q] - acc[p]) * H * H),
    }
    for job, (column, value) in jobs.items():
        got = {r.pos: r[column] for r in job(spark, dem_root, thresholds=(least,)).collect()}
        assert got == {p: pytest.approx(value(p, *s), abs=1e-9) if s else None for p, s in stream.items()}


def test_wetness_index_formula(spark, dem_root):
    _, slope, acc = _brute()
    for r in plans.wetness_index(spark, dem_root, H).collect():
        assert r.twi == pytest.approx(math.log(acc[r.pos] * H / max(slope[r.pos], 0.001)))


def _line_tiles(spark, root, elevation, tile):
    grid = {name: [[None] * len(elevation)] for name in ALL_LAYERS} | {"elevation": [elevation]}
    write_tiles(spark, root, tile_rows("090000000001", grid, tile))
    return current_tiles(spark, root)


@pytest.mark.parametrize(("tile", "size"), [(2, 256), (4, 3)])
def test_flood_layers_of_a_straight_slope(spark, tmp_root, tile, size):
    # Water runs along one line of cells, 10 m apart and 10 m down each; behind a gap lies a single cell.
    tiles = _line_tiles(spark, tmp_root, [50.0, 40.0, 30.0, 20.0, 10.0, float("nan"), 7.0, None], tile)
    rows = sorted(plans.flood_layers(tiles, 10.0, {"local": 2, "nonlocal": 4}, size).collect(), key=lambda r: r.idx_1)
    assert [r.dims for r in rows] == ([[1, 8]] if size == 256 else [[1, 3], [1, 3], [1, 2]])
    layer = lambda name: [x for r in rows for x in r[name]]
    none = None
    assert layer("finalelevationstream_local") == [10, 0, 0, 0, 0, none, none, none]
    assert layer("finalelevationstream_nonlocal") == [30, 20, 10, 0, 0, none, none, none]
    assert layer("distancestream_local") == [10, 0, 0, 0, 0, none, none, none]
    assert layer("distancestream_nonlocal") == [30, 20, 10, 0, 0, none, none, none]
    assert layer("finalcontribarea_local") == [100, 0, 0, 0, 0, none, none, none]
    assert layer("finalcontribarea_nonlocal") == [300, 200, 100, 0, 0, none, none, none]
    near = lambda values: [none if v is none else pytest.approx(v, rel=1e-6) for v in values]
    assert layer("twi") == near([*[math.log(n * 10) for n in (1, 2, 3, 4)], math.log(50 / 0.001), none, math.log(10 / 0.001), none])
    depth = lambda acc: 0.1 * (acc * 1e-4) ** 0.4
    assert layer("geofloodindex_nonlocal") == near([*[math.log(depth(4) / height) for height in (30, 20, 10, 0.01)], math.log(depth(5) / 0.01), none, none, none])


def test_flood_layers_are_written_once_with_a_report(spark, tmp_root, tmp_path):
    _line_tiles(spark, tmp_root, [3.0, 2.0, 1.0], 2)
    out = str(tmp_path / "layers")
    first = plans.make_flood_layers(spark, tmp_root, out)
    assert first.columns == ["huc", "idx_0", "idx_1", "dims", *plans.flood_layers(current_tiles(spark, tmp_root)).columns[4:]]
    assert [r.huc for r in first.collect()] == ["090000000001"] and (tmp_path / "layers/tiles/huc=090000000001").exists()
    report = {(r.layer, r.check): (r.severity, r.n_bad, r.n_total) for r in spark.read.parquet(f"{out}/report").collect()}
    assert report["twi", "nulls"] == ("ok", 0, 3) and report["distancestream_local", "nulls"] == ("error", 3, 3)  # too small for a stream
    _line_tiles(spark, tmp_root, [3.0, 2.0, 9.0], 2)
    spark.catalog.clearCache()
    twi = lambda tiles: tiles.select("twi").first().twi
    kept = twi(first)
    assert twi(plans.make_flood_layers(spark, tmp_root, out)) == kept
    assert twi(plans.make_flood_layers(spark, tmp_root, out, overwrite=True)) != kept


def test_no_tiles_give_no_layers(spark, tmp_root):
    tiles = _line_tiles(spark, tmp_root, [1.0], 2)
    assert plans.flood_layers(tiles.limit(0)).collect() == []
