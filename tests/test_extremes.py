"""Truncated GEV goldens, log-normal truncation and the bounded fit."""

from __future__ import annotations

import numpy as np
import pytest

from basinflow.operators import extremes
from basinflow.sources.tables import ATLAS, FREQUENCY

GOLDEN = ("h1", 2.0, 0.5, -0.2, 10.0, 0.1, "e")


def _tables(spark, depths, params=GOLDEN):
    atlas = spark.createDataFrame([params], ATLAS)
    freq = spark.createDataFrame([(params[0], float(i + 1), d, "s") for i, d in enumerate(depths)], FREQUENCY)
    return freq, atlas


def test_truncation_constant_golden(spark):
    _, atlas = _tables(spark, [])
    assert extremes.gev_truncation(atlas).first().k == pytest.approx(1.000765455, abs=1e-9)


def test_truncation_without_pmp_is_one(spark):
    atlas = spark.createDataFrame([("h", 2.0, 0.5, -0.2, None, 0.1, "e")], ATLAS)
    assert extremes.gev_truncation(atlas).first().k == 1.0


def test_density_probability_and_return_period_goldens(spark):
    freq, atlas = _tables(spark, [2.0, 3.0, 5.0, 10.0, 12.0])
    dens = {r.depth: r.density for r in extremes.gev_density(freq, atlas).collect()}
    prob = {r.depth: r.probability for r in extremes.gev_probability(freq, atlas).collect()}
    per = {r.depth: r.return_period for r in extremes.return_periods(freq, atlas).collect()}
    assert dens[2.0] == pytest.approx(0.736322073, abs=1e-9)
    assert dens[3.0] == pytest.approx(0.220721068, abs=1e-9)
    assert dens[5.0] == pytest.approx(0.017314074, abs=1e-9)
    assert dens[10.0] == pytest.approx(0.000364363, abs=1e-9)
    assert dens[12.0] == pytest.approx(0.000128057, abs=1e-9)
    assert prob[2.0] == pytest.approx(0.368161036, abs=1e-9)
    assert prob[5.0] == pytest.approx(0.981533996, abs=1e-9)
    assert prob[12.0] == pytest.approx(1.000445261, abs=1e-9)
    assert per[2.0] == pytest.approx(1.758535, abs=1e-6)
    assert per[3.0] == pytest.approx(6.573207, abs=1e-6)
    assert per[5.0] == pytest.approx(60.170631, abs=1e-6)
    assert per[10.0] is None
    assert per[12.0] == pytest.approx(-2495.413217, rel=1e-6)


def test_quantile_golden_and_inverse(spark):
    from pyspark.sql import functions as F

    from basinflow.functions import gev

    df = spark.createDataFrame([(0.5,), (0.99,)], "p double")
    k = 1.000765455
    got = df.select(
        gev.truncated_ppf(F.col("p"), F.lit(2.0), F.lit(0.5), F.lit(-0.2), F.lit(k)).alias("q")
    ).collect()
    assert [r.q for r in got] == pytest.approx([2.189546679, 5.682024237], abs=1e-8)
    freq = spark.createDataFrame([("h1", ri, 1.0, "s") for ri in (2.0, 10.0, 100.0)], FREQUENCY)
    atlas = spark.createDataFrame([GOLDEN], ATLAS)
    q = extremes.gev_quantile(freq, atlas).toPandas()
    back = spark.createDataFrame(
        [("h1", float(r.return_interval), float(r.depth), "s") for r in q.itertuples()], FREQUENCY
    )
    probs = {r.return_interval: r.probability for r in extremes.gev_probability(back, atlas).collect()}
    for r in q.itertuples():
        assert probs[r.return_interval] == pytest.approx(r.p, abs=1e-9)
    assert k > 1


def test_lognormal_truncation_golden(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(float((np.log(10.0) - 1.0) / 0.5),)], "z double")
    phi = df.select(extremes.normal_cdf(F.col("z")).alias("p")).first().p
    assert 1.0 / phi == pytest.approx(1.004612610, abs=1e-9)


def test_initial_guess_golden(spark):
    depths = [0.271492, 1.213523, 2.588567, 3.664159, 5.261748, 6.644728, 8.199307]
    intervals = [1.25, 2, 5, 10, 25, 50, 100]
    freq = spark.createDataFrame([("h", float(ri), d, "s") for ri, d in zip(intervals, depths)], FREQUENCY)
    freq = freq.unionByName(freq)  # exact copies count once
    row = extremes.gev_initial_guess(freq).first()
    assert row.a == pytest.approx(1.177886, abs=1e-6)
    assert row.n_intervals == 7
    assert (row.loc_lo, row.loc_hi) == pytest.approx((0.1177886, 1.177886), abs=1e-6)


def test_fit_recovers_planted_parameters(spark):
    depths = [0.271492, 1.213523, 2.588567, 3.664159, 5.261748, 6.644728, 8.199307]
    intervals = [1.25, 2, 5, 10, 25, 50, 100]
    atlas = spark.createDataFrame([("h", 1.0, 1.0, -0.2, 20.0, 0.1, "e")], ATLAS)
    freq = spark.createDataFrame([("h", float(ri), d, "s") for ri, d in zip(intervals, depths)], FREQUENCY)
    row = extremes.fit_gev_curves(freq, atlas).first()
    assert row.error < 1e-6
    assert row.n_intervals == 7


def test_fit_needs_three_intervals(spark):
    atlas = spark.createDataFrame([("h", 1.0, 1.0, -0.2, 20.0, 0.1, "e")], ATLAS)
    freq = spark.createDataFrame([("h", 2.0, 1.0, "s"), ("h", 5.0, 2.0, "s")], FREQUENCY)
    row = extremes.fit_gev_curves(freq, atlas).first()
    assert row.loc is None and row.error is None and row.n_intervals == 2


def test_fit_error_is_the_minimum_of_a_dense_search():
    ri = np.array([2.0, 5.0, 10.0, 25.0, 50.0, 100.0])
    loc, scale, c, pmp, atom = 2.0, 0.5, -0.2, 10.0, 0.1
    params = np.array([[loc, scale, c]])
    k = 1.0 / extremes._cdf_np(np.array([pmp]), params[:, :1], params[:, 1:2], params[:, 2:3])[0, 0]
    p = 1 - 1 / (ri * (1 - atom))
    depth = loc + scale * (1 - (-np.log(p / k)) ** c) / c
    w = np.append(1 / ri[:-1] - 1 / ri[1:], 1 / ri[-1])
    a = float(np.sum(w * depth))
    best, err, at_bound = extremes.fit_basin(ri, depth, pmp, atom, a)
    assert at_bound  # the true loc lies above A, outside the box
    rng = np.random.default_rng(0)
    lo = np.array([0.1 * a, 0.01, -0.5])
    hi = np.array([a, 3.1, 0.0])
    cand = lo + rng.random((200000, 3)) * (hi - lo)
    assert err <= extremes.fit_errors(cand, ri, depth, pmp, atom).min() * 1.01 + 1e-9
