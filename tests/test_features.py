"""Labels, crossed features, polynomial terms and the seeded split."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from basinflow.layers import FLASH_LAYERS
from basinflow.operators import features as feat


def test_return_interval_label_is_strictly_above_the_yearly_chance(spark):
    df = spark.createDataFrame([(v,) for v in [0.02, 0.039, 0.04, 0.041, 0.9, 0.0]], "heat double")
    assert [r[0] for r in df.select(feat.return_interval_label("heat", 25)).collect()] == ["0", "0", "0", "1", "1", "0"]
    assert [r[0] for r in df.select(feat.return_interval_label("heat", 2)).collect()] == ["0", "0", "0", "0", "1", "0"]


def test_labels_treat_null_and_nan_as_dry(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (0.5,)], "v float")
    assert [r[0] for r in df.select(feat.return_interval_label("v", 10)).collect()] == ["0", "0", "1"]
    runoff = spark.createDataFrame([(None,), (float("nan"),), (3.9,), (4.0,)], "threshold_runoff float")
    assert [r[0] for r in runoff.select(feat.runoff_label("threshold_runoff", 4)).collect()] == [0, 0, 1, 0]


def test_interactions_and_squares(spark):
    df = spark.createDataFrame([(-3.0, 0.5, 4.0), (2.5, -2.0, 0.0)], "p double, q double, r double")
    out = feat.squares(feat.interactions(df, ["p", "q", "r"]), ["p", "r"]).collect()
    assert [(r["p_q"], r["p_r"], r["q_r"]) for r in out] == [(-1.5, -12.0, 2.0), (-5.0, 0.0, 0.0)]
    assert [(r["p_2"], r["r_2"]) for r in out] == [(9.0, 16.0), (6.25, 0.0)]


def test_crossed_features_propagate_null_and_nan(spark):
    df = spark.createDataFrame([(None, 2.0), (float("nan"), 2.0)], "a float, b float")
    out = feat.interactions(df, ["a", "b"]).collect()
    assert out[0]["a_b"] is None
    assert math.isnan(out[1]["a_b"])


def test_generated_name_collision_is_an_error(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0)], "a float, b float, a_b float")
    with pytest.raises(ValueError, match="collide"):
        feat.interactions(df, ["a", "b"])


def test_nine_layers_gain_45_columns():
    assert len(feat.crossed_names(FLASH_LAYERS)) == 36 + 9


def test_polynomial_term_count_and_names():
    assert len(feat.polynomial_terms([f"x{i}" for i in range(8)], 3)) == 164
    names = [n for n, _ in feat.polynomial_terms(["x", "y", "z"], 2)]
    assert names == ["x", "y", "z", "x^2", "x*y", "x*z", "y^2", "y*z", "z^2"]
    assert "twi^2*geofloodindex_local" in [n for n, _ in feat.polynomial_terms(["twi", "geofloodindex_local"], 3)]


def test_polynomial_values(spark):
    df = spark.createDataFrame([("h", 1, 2.0, 3.0), ("h", 2, None, 1.0)], "huc string, pos bigint, x double, y double")
    got = {r.term: r.value for r in feat.polynomial_expand(df, ["x", "y"], 2).collect()}
    assert got == {"x": 2.0, "y": 3.0, "x^2": 4.0, "x*y": 6.0, "y^2": 9.0}


def test_split_matches_md5_rule_and_ignores_partitioning(spark):
    keys = [("070000000000", p) for p in range(400)]
    df = spark.createDataFrame(keys, "huc string, pos bigint")
    want = {}
    for huc, pos in keys:
        h = int(hashlib.md5(f"1:{huc}:{pos}".encode()).hexdigest()[:8], 16)
        want[(huc, pos)] = "test" if h % 100 >= 95 else "train"
    for parts in (1, 7):
        got = {(r.huc, r.pos): r.part for r in feat.train_test_split(df.repartition(parts), 1).collect()}
        assert got == want
    assert 0 < sum(v == "test" for v in want.values()) < 60


def test_buffer_split_partitions_the_cells(spark):
    rows = [(i, None if i % 3 == 0 else 1.0, None if i % 2 == 0 else float("nan")) for i in range(30)]
    df = spark.createDataFrame(rows, "pos int, a float, b float")
    kept = {r.pos for r in feat.drop_buffer_cells(df, ["a", "b"]).collect()}
    buffer = {r.pos for r in feat.buffer_cells(df, ["a", "b"]).collect()}
    assert kept | buffer == set(range(30)) and not kept & buffer
    assert buffer == {i for i in range(30) if i % 3 == 0}


def test_restore_buffer_cells_nulls_derived_columns(spark):
    rows = [("h", 0, None, None, 0, 0), ("h", 1, 1.0, 2.0, 0, 0)]
    df = spark.createDataFrame(rows, "huc string, pos bigint, a float, heatmap_pluvial float, rows bigint, cols bigint")
    out = {r.pos: r for r in feat.restore_buffer_cells(df, ["a"]).collect()}
    assert out[0].is_buffer and out[0]["a_2"] is None
    assert not out[1].is_buffer and out[1]["a_2"] == 1.0


def test_drop_incomplete(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (None, 1.0)], "a int, b float")
    assert [r.a for r in feat.drop_incomplete(df).collect()] == [1]


def test_fold_is_stable(spark):
    df = spark.createDataFrame([("h", p) for p in range(60)], "huc string, pos bigint")
    folds = [r[0] for r in df.select(feat.fold_of(1, 3)).collect()]
    assert set(folds) == {0, 1, 2}
    again = [r[0] for r in df.repartition(5).orderBy("pos").select(feat.fold_of(1, 3)).collect()]
    assert folds == again


def test_utc_calendar_parts_ignore_the_session_zone(spark):
    import datetime as dt

    from basinflow.functions.time import utc_date, utc_year

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("SELECT TIMESTAMP '2024-12-31 23:30:00 UTC' AS t, TIMESTAMP '1969-12-31 23:59:59 UTC' AS u")
        r = df.select(utc_date("t").alias("d"), utc_year("t").alias("y"), utc_date("u").alias("e")).first()
        assert r.d == dt.date(2024, 12, 31) and r.y == 2024 and r.e == dt.date(1969, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_crossed_features_are_complete_where_no_product_is_undefined(spark):
    inf = float("inf")
    df = spark.createDataFrame([(1.0, 2.0), (inf, 0.0), (0.0, -inf), (inf, inf), (0.0, 0.0), (3e38, 3e38)], "a float, b float")
    products = feat.interaction_columns(["a", "b"]) | feat.square_columns(["a", "b"])
    both = df.withColumns(products)
    assert [r[0] for r in both.select(feat.is_complete(both) == feat.crossed_complete(["a", "b"])).collect()] == [True] * 6
