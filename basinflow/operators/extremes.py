"""Extreme-value statistics per basin: truncated GEV, return periods and curve fits.

Observations and frequency tables are joined to the per-basin atlas
parameters (one row per basin, broadcast when its size is proven small) and
evaluated with the column expressions of :mod:`basinflow.functions.gev`.
Only the least-squares fit and the normal distribution function run as
Python on executors: the fit as one ``applyInPandas`` group per basin (a
basin's frequency table holds one row per return interval), the normal
distribution function as an Arrow-batched ``pandas_udf``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basinflow.functions import gev
from basinflow.session import small_side

# Standard search box of the GEV fit, relative to the weighted depth A.
SCALE_BOUNDS = (0.01, 3.1)
SHAPE_BOUNDS = (-0.5, 0.0)
START_SCALE = 0.5
START_SHAPE = -0.4


def frequency_rows(frequency: DataFrame) -> DataFrame:
    """Frequency rows with a depth, exact copies once."""
    return frequency.dropDuplicates(["huc", "return_interval"]).where(F.col("depth").isNotNull())


def with_truncation(atlas: DataFrame) -> DataFrame:
    """Atlas rows with the truncation constant ``k``."""
    return atlas.withColumn("k", gev.truncation_k("pmp", "loc", "scale", "shape"))


def gev_truncation(atlas: DataFrame) -> DataFrame:
    return with_truncation(atlas).select("huc", "k")


def _at_depth(frequency: DataFrame, atlas: DataFrame) -> DataFrame:
    params = small_side(with_truncation(atlas).select("huc", "loc", "scale", "shape", "pmp", "atom_prob", "k"))
    return frequency_rows(frequency).join(params, "huc")


def gev_density(frequency: DataFrame, atlas: DataFrame) -> DataFrame:
    df = _at_depth(frequency, atlas)
    return df.select(
        "huc", "return_interval", "depth", gev.truncated_pdf("depth", "loc", "scale", "shape", "k").alias("density")
    )


def gev_probability(frequency: DataFrame, atlas: DataFrame) -> DataFrame:
    df = _at_depth(frequency, atlas)
    return df.select(
        "huc",
        "return_interval",
        "depth",
        gev.truncated_cdf("depth", "loc", "scale", "shape", "k").alias("probability"),
    )


def return_periods(frequency: DataFrame, atlas: DataFrame) -> DataFrame:
    df = _at_depth(frequency, atlas)
    prob = gev.truncated_cdf("depth", "loc", "scale", "shape", "k")
    return df.select("huc", "return_interval", "depth", gev.return_period(prob, F.col("atom_prob")).alias("return_period"))


def gev_quantile(frequency: DataFrame, atlas: DataFrame) -> DataFrame:
    """Atlas depth at each return interval: Q(p / K) with p = 1 - 1/(RI (1 - a))."""
    params = small_side(with_truncation(atlas).select("huc", "loc", "scale", "shape", "atom_prob", "k"))
    keys = frequency.select("huc", "return_interval").distinct().join(params, "huc")
    p = gev.interval_probability("return_interval", "atom_prob")
    with_p = keys.withColumn("p", p)
    depth = F.when(F.col("p") > 0, gev.truncated_ppf("p", "loc", "scale", "shape", "k"))
    return with_p.select("huc", "return_interval", "p", depth.alias("depth"))


def gev_fit_error(frequency: DataFrame, atlas: DataFrame) -> DataFrame:
    """Relative return-period error of the atlas parameters against the frequency table."""
    rp = return_periods(frequency, atlas)
    term = F.pow((F.col("return_interval") - F.col("return_period")) / F.col("return_interval"), 2)
    return rp.groupBy("huc").agg(
        F.count("*").cast("int").alias("n_intervals"),
        F.when(F.count_if(F.col("return_period").isNull()) == 0, F.sum(term)).alias("error"),
    )


def gev_initial_guess(frequency: DataFrame) -> DataFrame:
    """Weighted depth A, start point and bounds of each basin's fit.

    With ascending intervals y, weights are 1/y_i - 1/y_(i+1) and 1/y_n for
    the last, so they sum to 1/y_1.  A window over one basin's intervals
    supplies the next interval.
    """
    rows = frequency_rows(frequency)
    nxt = F.lead("return_interval").over(Window.partitionBy("huc").orderBy("return_interval"))
    weight = F.when(nxt.isNull(), 1.0 / F.col("return_interval")).otherwise(1.0 / F.col("return_interval") - 1.0 / nxt)
    a = rows.withColumn("w", weight).groupBy("huc").agg(
        F.count("*").cast("int").alias("n_intervals"), F.sum(F.col("w") * F.col("depth")).alias("a")
    )
    return a.select(
        "huc",
        "n_intervals",
        "a",
        (0.8 * F.col("a")).alias("loc0"),
        F.lit(START_SCALE).alias("scale0"),
        F.lit(START_SHAPE).alias("shape0"),
        (0.1 * F.col("a")).alias("loc_lo"),
        F.col("a").alias("loc_hi"),
        F.lit(SCALE_BOUNDS[0]).alias("scale_lo"),
        F.lit(SCALE_BOUNDS[1]).alias("scale_hi"),
        F.lit(SHAPE_BOUNDS[0]).alias("shape_lo"),
        F.lit(SHAPE_BOUNDS[1]).alias("shape_hi"),
    )


def frequency_curve(atlas: DataFrame, n_points: int = 1000, p_lo: float = 1e-100, p_hi: float = 0.999) -> DataFrame:
    """Evenly spaced depths between Q(p_lo/K) and Q(p_hi/K) with density and return period."""
    params = with_truncation(atlas)
    ends = params.select(
        "huc",
        "loc",
        "scale",
        "shape",
        "atom_prob",
        "k",
        gev.truncated_ppf(F.lit(p_lo), "loc", "scale", "shape", "k").alias("lo"),
        gev.truncated_ppf(F.lit(p_hi), "loc", "scale", "shape", "k").alias("hi"),
    )
    pts = ends.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))).alias("i"))
    depth = F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / F.lit(n_points - 1)
    pts = pts.withColumn("depth", depth)
    prob = gev.truncated_cdf("depth", "loc", "scale", "shape", "k")
    return pts.select(
        "huc",
        "i",
        "depth",
        gev.truncated_pdf("depth", "loc", "scale", "shape", "k").alias("density"),
        gev.return_period(prob, F.col("atom_prob")).alias("return_period"),
    )


# ---------------------------------------------------------------- normal law


@F.pandas_udf(T.DoubleType())
def normal_cdf(x: pd.Series) -> pd.Series:
    """Standard normal distribution function, 0.5 * erfc(-x / sqrt 2)."""
    values = x.to_numpy(dtype=float, na_value=np.nan)
    out = np.array([0.5 * math.erfc(-v / math.sqrt(2.0)) if not math.isnan(v) else np.nan for v in values])
    return pd.Series(out)


def lognormal_truncation(frequency: DataFrame, atlas: DataFrame) -> DataFrame:
    """Truncation constant of a log-normal law fitted by moments of log depths.

    mu and sd (n - 1) of ln(depth) over positive depths; basins with fewer
    than two depths give no row; k = 1 / Phi((ln pmp - mu) / sd).
    """
    rows = frequency_rows(frequency).where(F.col("depth") > 0)
    moments = rows.groupBy("huc").agg(
        F.avg(F.log("depth")).alias("mu"), F.stddev_samp(F.log("depth")).alias("sd"), F.count("*").alias("n")
    ).where(F.col("n") >= 2)
    pmp = small_side(atlas.where(F.col("pmp").isNotNull()).select("huc", "pmp"))
    joined = moments.join(pmp, "huc").where(F.col("pmp") > 0)
    z = F.try_divide(F.log("pmp") - F.col("mu"), F.col("sd"))
    return joined.select("huc", "mu", "sd", F.try_divide(F.lit(1.0), normal_cdf(z)).alias("k"))


# ------------------------------------------------------------------ the fit


def _cdf_np(r, loc, scale, c):
    """Untruncated G for parameter columns (m, 1) against depths (n,)."""
    z = (r - loc) / scale
    cz = c * z
    with np.errstate(all="ignore"):
        u = 1.0 - cz
        power = np.where(u > 0, np.exp(-np.exp(np.log1p(-np.where(u > 0, cz, 0.0)) / np.where(c != 0, c, 1.0))), 0.0)
        power = np.where(u > 0, power, np.where(c < 0, 0.0, 1.0))
        gumbel = np.exp(-np.exp(-z))
    return np.where(c == 0, gumbel, power)


def fit_errors(params: np.ndarray, ri: np.ndarray, depth: np.ndarray, pmp: float, atom: float) -> np.ndarray:
    """Error of each parameter row (loc, scale, c) against one basin's table; inf where undefined."""
    loc = params[:, 0:1]
    scale = params[:, 1:2]
    c = params[:, 2:3]
    g_pmp = _cdf_np(np.array([pmp]), loc, scale, c)
    with np.errstate(all="ignore"):
        k = np.where(g_pmp > 0, 1.0 / g_pmp, np.nan)
        prob = k * _cdf_np(depth[None, :], loc, scale, c)
        gap = 1.0 - prob
        t = np.where(np.abs(gap) >= 1e-12, 1.0 / ((1.0 - atom) * gap), np.nan)
        err = np.sum(((ri[None, :] - t) / ri[None, :]) ** 2, axis=1)
    return np.where(np.isfinite(err), err, np.inf)


# Unit moves along the diagonals of the cube, used with the axis moves.
_DIAGONALS = np.array([[a, b, c] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)], dtype=float)


def _spread_starts(grid: np.ndarray, errs: np.ndarray, span: np.ndarray, n: int) -> list[int]:
    """Indices of the ``n`` best grid points that are not next to a better one already chosen."""
    chosen: list[int] = []
    for idx in np.argsort(errs, kind="stable"):
        if not np.isfinite(errs[idx]):
            break
        if all(np.max(np.abs(grid[idx] - grid[j]) / span) > 0.06 for j in chosen):
            chosen.append(int(idx))
        if len(chosen) >= n:
            break
    return chosen or [int(np.argmin(errs))]


def fit_basin(ri: np.ndarray, depth: np.ndarray, pmp: float, atom: float, a: float):
    """Bounded least-squares fit of (loc, scale, c) for one basin.

    A coarse grid over the whole box finds the basins of attraction; a
    compass search from the best grid points, with step halving and
    clipping to the box, refines each.  Deterministic.
    """
    # [0.1A, A], ordered so that a negative A (from negative depths) still gives a box.
    lo = np.array([min(0.1 * a, a), SCALE_BOUNDS[0], SHAPE_BOUNDS[0]])
    hi = np.array([max(0.1 * a, a), SCALE_BOUNDS[1], SHAPE_BOUNDS[1]])
    axes = [np.linspace(lo[0], hi[0], 41), np.linspace(lo[1], hi[1], 41), np.linspace(lo[2], hi[2], 41)]
    grid = np.stack(np.meshgrid(*axes, indexing="ij"), axis=-1).reshape(-1, 3)
    start = np.array([[0.8 * a, START_SCALE, START_SHAPE]])
    grid = np.vstack([start, grid])
    errs = fit_errors(grid, ri, depth, pmp, atom)
    order = _spread_starts(grid, errs, hi - lo, 24)
    best_p, best_e = grid[order[0]].copy(), errs[order[0]]
    span = hi - lo
    for idx in order:
        p = grid[idx].copy()
        e = errs[idx]
        step = span / 40.0
        for _ in range(600):
            moves = np.vstack([np.diag(step), -np.diag(step), _DIAGONALS * step])
            cand = np.clip(p[None, :] + moves, lo, hi)
            ce = fit_errors(cand, ri, depth, pmp, atom)
            j = int(np.argmin(ce))
            if ce[j] < e:
                p, e = cand[j], ce[j]
            else:
                step = step / 2.0
                if np.all(step < span * 1e-10):
                    break
        if e < best_e:
            best_p, best_e = p, e
    tol = span * 1e-9
    at_bound = bool(np.any(np.abs(best_p - lo) <= tol) or np.any(np.abs(best_p - hi) <= tol))
    return best_p, best_e, at_bound


FIT_SCHEMA = T.StructType(
    [
        T.StructField("huc", T.StringType()),
        T.StructField("loc", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("shape", T.DoubleType()),
        T.StructField("error", T.DoubleType()),
        T.StructField("at_bound", T.BooleanType()),
        T.StructField("n_intervals", T.IntegerType()),
    ]
)


FIT_PARTITIONS = 200


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("return_interval")
    huc = pdf["huc"].iloc[0]
    n = len(pdf)
    ri = pdf["return_interval"].to_numpy(float)
    depth = pdf["depth"].to_numpy(float)
    a = float(pdf["a"].iloc[0])
    if n < 3 or not np.isfinite(a) or a == 0:
        return pd.DataFrame([[huc, None, None, None, None, None, n]], columns=[f.name for f in FIT_SCHEMA])
    p, e, at_bound = fit_basin(ri, depth, float(pdf["pmp"].iloc[0]), float(pdf["atom_prob"].iloc[0]), a)
    row = [huc, float(p[0]), float(p[1]), float(p[2]), float(e) if np.isfinite(e) else None, at_bound, n]
    return pd.DataFrame([row], columns=[f.name for f in FIT_SCHEMA])


def fit_gev_curves(frequency: DataFrame, atlas: DataFrame) -> DataFrame:
    """Per basin with a pmp: the bounded parameters minimizing the relative return-period error."""
    params = small_side(atlas.where(F.col("pmp").isNotNull()).select("huc", "pmp", "atom_prob"))
    rows = frequency_rows(frequency).select("huc", "return_interval", "depth").join(params, "huc")
    rows = rows.join(gev_initial_guess(frequency).select("huc", "a"), "huc")
    # Few rows, but half a second of work for each basin: a fixed number of partitions keeps them from sharing a task.
    return rows.repartition(FIT_PARTITIONS, "huc").groupBy("huc").applyInPandas(_fit_group, FIT_SCHEMA)
