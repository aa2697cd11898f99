"""Reprojection and point-in-basin lookup on outlines built by the test."""

from __future__ import annotations

import random

import pytest

from basinflow.operators import spatial
from basinflow.sources.tables import BOUNDARIES, POINTS


def _notched(x0, y0, size):
    """A square with its north-east quarter cut out (concave), as a closed ring."""
    h = size / 2
    pts = [(x0, y0), (x0 + size, y0), (x0 + size, y0 + h), (x0 + h, y0 + h), (x0 + h, y0 + size), (x0, y0 + size)]
    return [{"x": x, "y": y} for x, y in pts + [pts[0]]]


def _inside(ring, px, py):
    inside = False
    for a, b in zip(ring, ring[1:]):
        if (a["y"] > py) != (b["y"] > py):
            x = a["x"] + (py - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])
            if px < x:
                inside = not inside
    return inside


@pytest.fixture()
def outlines(spark):
    rows = [
        ("070802081007", "A", "07", 4326, [_notched(-91.8, 41.8, 0.2)], None),
        ("071200040505", "B", "07", 4326, [_notched(-87.95, 41.9, 0.2)], None),
    ]
    b = spark.createDataFrame(rows, BOUNDARIES)
    merc = spatial.reproject_boundaries(b.where("huc = '071200040505'"), 3857)
    merc = merc.selectExpr("huc", "'B' as name", "'07' as region2", "epsg", "rings", "cast(null as double) area_km2")
    return b.where("huc = '070802081007'").unionByName(merc), rows


def test_mercator_golden(spark):
    df = spark.createDataFrame([("h", "n", "07", 4326, [[{"x": -87.8834, "y": 42.0334}]], None)], BOUNDARIES)
    p = spatial.reproject_boundaries(df, 3857).first().rings[0][0]
    assert (p.x, p.y) == pytest.approx((-9783135.337, 5165983.916), abs=1e-3)
    back = spatial.reproject_boundaries(spatial.reproject_boundaries(df, 3857).selectExpr(
        "huc", "'n' name", "'07' region2", "epsg", "rings", "null area_km2"), 4326).first().rings[0][0]
    assert (back.x, back.y) == pytest.approx((-87.8834, 42.0334), abs=1e-9)


def test_unsupported_system_is_an_error(spark):
    df = spark.createDataFrame([("h", "n", "07", 4326, [[{"x": 0.0, "y": 0.0}]], None)], BOUNDARIES)
    with pytest.raises(ValueError):
        spatial.reproject_boundaries(df, 2154)


@pytest.mark.parametrize("grid", [0.1, 0.013])  # with the fine grid most cells lie wholly inside
def test_locate_points_against_brute_force(spark, outlines, grid):
    bounds, raw = outlines
    rng = random.Random(1)
    pts = [(1, "p", "US", 41.89110, -91.69396), (2, "p", "US", 42.0334, -87.8834), (3, None, None, 200.0, 100.0),
           (4, None, None, None, -91.7)]
    for i in range(5, 400):
        pts.append((i, "p", "US", rng.uniform(41.75, 42.15), rng.choice([rng.uniform(-91.85, -91.55), rng.uniform(-88.0, -87.7)])))
    df = spark.createDataFrame(pts, POINTS)
    got = {r.point_id: (r.status, r.huc) for r in spatial.locate_points(df, bounds, grid).collect()}
    assert got[1] == ("found", "070802081007")
    assert got[2] == ("found", "071200040505")
    assert got[3] == ("invalid", None) and got[4] == ("invalid", None)
    for pid, _, _, lat, lon in pts[4:]:
        hits = sorted(h for h, _, _, _, rings, _ in raw if _inside(rings[0], lon, lat))
        assert got[pid] == (("found", hits[0]) if hits else ("none", None)), pid


def test_cells_inside_a_basin_need_no_edges(spark, outlines):
    rows = spatial.outline_rows(spatial.reproject_boundaries(outlines[0]), 0.013)
    cells = spatial.basin_grid_cells(rows, 0.013).collect()
    ring = {h: rings[0] for h, _, _, _, rings, _ in outlines[1]}
    corners = lambda c: [_inside(ring[c.huc], (c.gx + x) * 0.013, (c.gy + y) * 0.013) for x in (0, 1) for y in (0, 1)]
    whole = [c for c in cells if c.whole]
    assert len(whole) > len(cells) / 2 and all(all(corners(c)) for c in whole)


def test_point_features_keep_nulls(spark):
    import json

    df = spark.createDataFrame([(1, None, "US", 10.0, 20.0), (2, "x", None, 95.0, 0.0)], POINTS)
    rows = spatial.point_features(df).collect()
    assert len(rows) == 1
    f = json.loads(rows[0].feature)
    assert f == {"type": "Feature", "geometry": {"type": "Point", "coordinates": [20.0, 10.0]},
                 "properties": {"point_id": 1, "name": None, "country": "US"}}


def test_outline_features_follow_the_number_of_rings(spark):
    import json

    ring = [{"x": 1.0, "y": 2.0}, {"x": 3.0, "y": 2.0}, {"x": 1.0, "y": 2.0}]
    rows = [("001", "Say \"hi\"", "00", 4326, [ring], 1.5), ("002", None, "00", 4326, [ring, ring], None), ("003", "C", "00", 4326, [], None)]
    features = spatial.boundary_features(spark.createDataFrame(rows, BOUNDARIES))
    got = {r.huc: json.loads(r.feature) for r in features.collect()}
    line = [[1.0, 2.0], [3.0, 2.0], [1.0, 2.0]]
    assert got["001"] == {"type": "Feature", "properties": {"huc": "001", "name": 'Say "hi"', "area_km2": 1.5},
                          "geometry": {"type": "Polygon", "coordinates": [line]}}
    assert got["002"]["geometry"] == {"type": "MultiPolygon", "coordinates": [[line], [line]]}
    assert got["002"]["properties"]["name"] is None and got["003"]["geometry"] is None
    document = json.loads(spatial.feature_documents(features.where("huc = '003'")).first().document)
    assert document["crs"]["properties"]["name"].endswith("EPSG::4326") and document["features"] == [got["003"]]
