"""Validation rules on planted faults, tile publishing and table writes (made-up tiles)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basinflow.operators import validation
from basinflow.plans import publish
from basinflow.sources import sinks
from basinflow.sources.tables import BOUNDARIES
from tests.builders import basin_cells, tile_rows, write_tiles


def _faulty_grid(seed, fault=None):
    g = basin_cells(6, 6, seed=seed)
    for name in g:
        if name in ("elevation",):
            continue
        for r in range(6):
            for c in range(6):
                if g[name][r][c] is not None and g[name][r][c] != g[name][r][c]:
                    g[name][r][c] = 1.0  # clear the planted NaN
    if fault == "negative_distance":
        g["distancestream_local"][3][3] = -5.0
    if fault == "many_negative_heights":
        for c in range(6):
            g["finalelevationstream_local"][4][c] = -1.0
    if fault == "high_twi":
        g["twi"][2][2] = 55.0
    if fault == "nan":
        g["twi"][5][5] = float("nan")
    return g


def test_every_rule_fires_on_a_planted_fault(spark):
    from basinflow.layers import DATA_LAYERS
    from basinflow.operators.raster import expand_tiles
    from basinflow.operators.features import drop_buffer_cells

    rows = []
    faults = {"010000000001": None, "010000000002": "negative_distance", "010000000003": "many_negative_heights",
              "010000000004": "high_twi", "010000000005": "nan"}
    for i, (huc, fault) in enumerate(faults.items()):
        rows += tile_rows(huc, _faulty_grid(i, fault), 4)
    from basinflow.sources.tables import TILES

    tiles = spark.createDataFrame(rows, TILES)
    cells = drop_buffer_cells(expand_tiles(tiles, DATA_LAYERS), DATA_LAYERS)
    report = {(r.huc, r.layer, r.check): r for r in validation.validate_cells(cells).collect()}
    assert all(r.severity == "ok" or r.check in ("zeros", "heatmap") for k, r in report.items() if k[0] == "010000000001")
    assert report[("010000000002", "distancestream_local", "bounds")].severity == "error"
    assert report[("010000000003", "finalelevationstream_local", "bounds")].severity == "error"
    assert report[("010000000004", "twi", "bounds")].severity == "warning"
    assert report[("010000000005", "twi", "nulls")].severity == "error"
    with pytest.raises(validation.LayerValidationError):
        validation.raise_on_errors(validation.validate_cells(cells))


def test_layer_type_check_fails_before_checks():
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("twi", T.ArrayType(T.DoubleType()))])
    with pytest.raises(TypeError):
        validation.check_layer_types(schema, ["twi"])


def test_publish_quarantines_and_reruns_identically(spark, tmp_root, tmp_path):
    good = tile_rows("020000000001", _faulty_grid(1), 4, version=2)
    gap = tile_rows("020000000002", _faulty_grid(2), 4, version=2)[1:]  # tile (0,0) missing
    bad = tile_rows("020000000003", _faulty_grid(3, "negative_distance"), 4, version=2)
    old = tile_rows("020000000004", _faulty_grid(4), 4, version=1)
    write_tiles(spark, tmp_root, good + [good[0]] + gap + bad + old)
    out = str(tmp_path / "published")
    first = {r.huc: (r.status, r.n_tiles, r.n_dups) for r in publish.publish_tile_version(spark, tmp_root, 2, out).collect()}
    assert first == {"020000000001": ("published", 4, 1), "020000000002": ("quarantined", 3, 0),
                     "020000000003": ("quarantined", 4, 0)}
    table = publish.published_tiles(spark, publish.published_dir(out))
    assert {r.huc for r in table.select("huc").distinct().collect()} == {"020000000001"}
    assert dict(table.dtypes)["huc"] == "string"
    before = sorted(map(tuple, table.select("huc", "idx_0", "idx_1").collect()))
    again = {r.huc: (r.status, r.n_tiles, r.n_dups) for r in publish.publish_tile_version(spark, tmp_root, 2, out).collect()}
    assert again == first
    assert sorted(map(tuple, publish.published_tiles(spark, publish.published_dir(out)).select(
        "huc", "idx_0", "idx_1").collect())) == before
    bounds = spark.createDataFrame(
        [(h, "n", "02", 4326, [[{"x": 0.0, "y": 0.0}]], None) for h in ("020000000001", "020000000003", "029999999999")],
        BOUNDARIES,
    )
    missing = {r.huc for r in publish.missing_partitions(spark, bounds, publish.published_dir(out)).collect()}
    assert missing == {"020000000003", "029999999999"}


def test_write_table_keeps_existing_output_unless_overwrite(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id bigint, v string")
    odd = df.where(F.col("id") % 2 == 1)
    assert sinks.write_table(df, path) == "written"
    assert sinks.write_table(odd, path) == "skipped"
    assert spark.read.parquet(path).count() == 3
    assert sinks.write_table(odd, path, overwrite=True) == "written"
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a"), (3, "c")]
