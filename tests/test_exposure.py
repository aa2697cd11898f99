"""Flood exposure of cells and sites, on rows that the tests build."""

from __future__ import annotations

import pytest

from basinflow.operators import exposure
from basinflow.plans import cells, exposure as jobs, extremes
from tests.conftest import rows_of

TILES = (
    "huc string, idx_0 int, idx_1 int, dims array<int>, lat array<double>, long array<double>, crs string, "
    "threshold_runoff array<float>"
)


def test_flood_years_count_years_above_the_threshold(spark):
    nan = float("nan")
    rows = [("a", 0, 2.0, 0.1), ("a", 1, 3.0, nan), ("a", 2, None, 0.1), ("a", 3, nan, 0.1), ("b", 0, 1.0, None)]
    df = spark.createDataFrame(rows, "huc string, pos bigint, threshold_runoff float, heatmap_pluvial float")
    maxima = spark.createDataFrame([("a", 2001, 2.0), ("a", 2002, 2.5), ("a", 2003, 9.0)], "huc string, year int, max_runoff_in double")
    got = {(r.huc, r.pos): tuple(r)[2:5] for r in exposure.observed_flood_frequency(df, maxima).collect()}
    assert got == {("a", 0): (3, 2, 2 / 3), ("a", 1): (3, 1, 1 / 3), ("b", 0): (0, 0, None)}


def test_flood_years_match_the_reference_sql(spark, sf001):
    import duckdb

    got = jobs.observed_flood_frequency(spark, sf001).toPandas()
    con = duckdb.connect()
    con.register("cells", cells.drop_buffer_cells(spark, sf001).select("huc", "pos", "threshold_runoff").toPandas())
    con.register("maxima", extremes.runoff_annual_maxima(spark, sf001).select("huc", "year", "max_runoff_in").toPandas())
    names = ["huc", "pos", "n_years", "flood_years"]
    assert rows_of(got, names) == rows_of(con.execute(jobs.FLOOD_YEARS_SQL).fetchdf(), names)


def test_sites_find_their_cell_across_tiles(spark):
    # One basin of 2 x 4 cells of 0.01 degrees in two tiles; row 0 is north.
    rows = [
        ("h", 0, 0, [2, 2], [40.0, 40.02], [-100.0, -99.98], "EPSG:4326", [0.5, 1.5, 2.5, 3.5]),
        ("h", 0, 1, [2, 2], [40.0, 40.02], [-99.98, -99.96], "EPSG:4326", [4.5, 5.5, None, 7.5]),
    ]
    tiles = spark.createDataFrame(rows, TILES)
    points = [(1, 40.015, -99.995), (2, 40.005, -99.965), (3, 40.005, -99.975), (4, 41.0, -99.975), (5, 40.0, -99.96), (6, None, 0.0)]
    points = spark.createDataFrame(points, "point_id bigint, latitude double, longitude double")
    located = points.selectExpr("point_id", "if(point_id = 6, 'invalid', 'found') AS status", "if(point_id = 6, null, 'h') AS huc")
    atlas = spark.createDataFrame([("h", 2.0, 0.5, -0.2, 10.0, 0.1)], "huc string, loc double, scale double, shape double, pmp double, atom_prob double")
    got = {r.point_id: r for r in exposure.site_flood_risk(points, located, tiles, atlas).collect()}
    assert {k: (r.pos, r.threshold_runoff) for k, r in got.items()} == {
        1: (0, 0.5), 2: (7, 7.5), 3: (6, None), 4: (None, None), 5: (7, 7.5), 6: (None, None)}
    assert got[3].return_period is None and got[6].status == "invalid"
    assert got[1].return_period == pytest.approx(1 / 0.9, rel=1e-3)
