"""Extreme-value jobs: truncation, density, probability, quantiles, curves and fits,
plus the observation analyses built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinflow.operators import extremes, observations
from basinflow.session import work_dir
from basinflow.sources.tables import read_table


def _tables(spark: SparkSession, root: str, *names):
    return [read_table(spark, root, n) for n in names]


def gev_truncation(spark: SparkSession, root: str) -> DataFrame:
    """K = 1 / G(pmp) of each basin's GEV distribution."""
    (atlas,) = _tables(spark, root, "atlas")
    return extremes.gev_truncation(atlas)


def lognormal_truncation(spark: SparkSession, root: str) -> DataFrame:
    """Truncation constant of a log-normal law fitted to each basin's frequency table."""
    freq, atlas = _tables(spark, root, "frequency", "atlas")
    return extremes.lognormal_truncation(freq, atlas)


def gev_density(spark: SparkSession, root: str) -> DataFrame:
    """Truncated GEV density at each frequency-table depth."""
    freq, atlas = _tables(spark, root, "frequency", "atlas")
    return extremes.gev_density(freq, atlas)


def gev_probability(spark: SparkSession, root: str) -> DataFrame:
    """Truncated GEV non-exceedance probability at each frequency-table depth."""
    freq, atlas = _tables(spark, root, "frequency", "atlas")
    return extremes.gev_probability(freq, atlas)


def gev_quantile(spark: SparkSession, root: str) -> DataFrame:
    """Atlas depth at each frequency-table return interval."""
    freq, atlas = _tables(spark, root, "frequency", "atlas")
    return extremes.gev_quantile(freq, atlas)


def return_period(spark: SparkSession, root: str) -> DataFrame:
    """Return period of each frequency-table depth under the basin's atlas parameters."""
    freq, atlas = _tables(spark, root, "frequency", "atlas")
    return extremes.return_periods(freq, atlas)


def gev_initial_guess(spark: SparkSession, root: str) -> DataFrame:
    """Weighted depth, start point and bounds of each basin's GEV fit."""
    (freq,) = _tables(spark, root, "frequency")
    return extremes.gev_initial_guess(freq)


def gev_fit_error(spark: SparkSession, root: str) -> DataFrame:
    """Relative return-period error of the atlas parameters per basin."""
    freq, atlas = _tables(spark, root, "frequency", "atlas")
    return extremes.gev_fit_error(freq, atlas)


def frequency_curve(spark: SparkSession, root: str) -> DataFrame:
    """1,000-point frequency curve per basin with density and return period."""
    (atlas,) = _tables(spark, root, "atlas")
    return extremes.frequency_curve(atlas)


def fit_gev_curves(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit GEV parameters per basin, write the parameter table and return it as written."""
    freq, atlas = _tables(spark, root, "frequency", "atlas")
    fitted = extremes.fit_gev_curves(freq, atlas)
    out = out_dir or work_dir(spark, "gev_parameters")
    fitted.write.mode("overwrite").parquet(out)
    return spark.read.schema(extremes.FIT_SCHEMA).parquet(out)


def current_observations(spark: SparkSession, root: str) -> DataFrame:
    """The current observation table (latest version per obs_id) as a batch job."""
    obs, bounds = _tables(spark, root, "observations", "boundaries")
    return observations.current_observations(obs, bounds)


def observation_return_periods(spark: SparkSession, root: str) -> DataFrame:
    """Probability and return period of every current valid observation."""
    obs, bounds, atlas = _tables(spark, root, "observations", "boundaries", "atlas")
    return observations.observation_return_periods(observations.valid_observations(obs, bounds), atlas)


def runoff_annual_maxima(spark: SparkSession, root: str) -> DataFrame:
    """Annual maximum runoff per basin with its return period."""
    obs, bounds, atlas = _tables(spark, root, "observations", "boundaries", "atlas")
    return observations.annual_maxima(observations.valid_observations(obs, bounds), atlas)


def runoff_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of observed runoff per basin."""
    obs, bounds = _tables(spark, root, "observations", "boundaries")
    return observations.runoff_quantiles(observations.valid_observations(obs, bounds))


# DuckDB reference SQL over the input tables (registered as views by name).
# G is the untruncated GEV distribution function with the shape sign of the atlas.

_GEV_CDF = """
CASE WHEN {c} = 0 THEN exp(-exp(-(({r}) - {loc}) / {scale}))
     WHEN 1 - {c} * ((({r}) - {loc}) / {scale}) > 0
          THEN exp(-pow(1 - {c} * ((({r}) - {loc}) / {scale}), 1 / {c}))
     WHEN {c} < 0 THEN 0.0 ELSE 1.0 END"""

TRUNCATION_CONSTANT_SQL = f"""
SELECT huc,
       CASE WHEN pmp IS NULL THEN 1.0
            WHEN {_GEV_CDF.format(r="pmp", loc="loc", scale="scale", c="shape")} > 0
                 THEN 1.0 / ({_GEV_CDF.format(r="pmp", loc="loc", scale="scale", c="shape")})
       END AS k
FROM atlas
"""

RETURN_PERIOD_AT_DEPTH_SQL = f"""
WITH freq AS (
    SELECT DISTINCT ON (huc, return_interval) huc, return_interval, depth
    FROM frequency WHERE depth IS NOT NULL
),
params AS ({TRUNCATION_CONSTANT_SQL.replace("SELECT huc,", "SELECT huc, loc, scale, shape, atom_prob,")}),
prob AS (
    SELECT f.huc, f.return_interval, f.depth, p.atom_prob,
           p.k * ({_GEV_CDF.format(r="f.depth", loc="p.loc", scale="p.scale", c="p.shape")}) AS f
    FROM freq f JOIN params p USING (huc)
)
SELECT huc, return_interval, depth,
       CASE WHEN abs(1 - f) >= 1e-12 THEN 1.0 / ((1 - atom_prob) * (1 - f)) END AS return_period
FROM prob
"""

WEIGHTED_DEPTH_SQL = """
WITH freq AS (
    SELECT DISTINCT ON (huc, return_interval) huc, return_interval, depth
    FROM frequency WHERE depth IS NOT NULL
),
w AS (
    SELECT huc, depth,
           CASE WHEN lead(return_interval) OVER (PARTITION BY huc ORDER BY return_interval) IS NULL
                THEN 1.0 / return_interval
                ELSE 1.0 / return_interval - 1.0 / lead(return_interval) OVER (PARTITION BY huc ORDER BY return_interval)
           END AS weight
    FROM freq
),
a AS (SELECT huc, CAST(count(*) AS INTEGER) AS n_intervals, sum(weight * depth) AS a FROM w GROUP BY huc)
SELECT huc, n_intervals, a, 0.8 * a AS loc0, 0.5 AS scale0, -0.4 AS shape0, 0.1 * a AS loc_lo, a AS loc_hi,
       0.01 AS scale_lo, 3.1 AS scale_hi, -0.5 AS shape_lo, 0.0 AS shape_hi
FROM a
"""

CURRENT_OBSERVATIONS_SQL = """
WITH versions AS (
    SELECT obs_id, count(DISTINCT ingested_at) AS n_versions FROM observations GROUP BY obs_id
),
latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC) = 1
),
inches AS (
    SELECT l.*, CASE lower(trim(unit)) WHEN 'mm' THEN runoff / 25.4 WHEN 'in' THEN runoff END AS runoff_in
    FROM latest l
)
SELECT i.obs_id, i.huc, i.gauge, i.observed_at, i.ingested_at, i.runoff_in,
       coalesce(i.runoff_in >= 0 AND i.huc IN (SELECT huc FROM boundaries), false) AS valid,
       CAST(v.n_versions AS INTEGER) AS n_versions
FROM inches i JOIN versions v USING (obs_id)
"""

ANNUAL_MAXIMA_SQL = f"""
WITH cur AS ({CURRENT_OBSERVATIONS_SQL}),
yearly AS (
    SELECT huc, CAST(year(observed_at) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_obs,
           max(runoff_in) AS max_runoff_in, arg_min(obs_id, struct_pack(r := -runoff_in, o := obs_id)) AS max_obs_id
    FROM cur WHERE valid GROUP BY huc, year(observed_at)
),
params AS ({TRUNCATION_CONSTANT_SQL.replace("SELECT huc,", "SELECT huc, loc, scale, shape, atom_prob,")}),
prob AS (
    SELECT y.*, p.atom_prob,
           p.k * ({_GEV_CDF.format(r="y.max_runoff_in", loc="p.loc", scale="p.scale", c="p.shape")}) AS f
    FROM yearly y LEFT JOIN params p USING (huc)
)
SELECT huc, year, n_obs, max_runoff_in, max_obs_id,
       CASE WHEN abs(1 - f) >= 1e-12 THEN 1.0 / ((1 - atom_prob) * (1 - f)) END AS return_period
FROM prob
"""

_FREQ_WITH_PARAMS = f"""
freq AS (
    SELECT DISTINCT ON (huc, return_interval) huc, return_interval, depth
    FROM frequency WHERE depth IS NOT NULL
),
params AS ({TRUNCATION_CONSTANT_SQL.replace("SELECT huc,", "SELECT huc, loc, scale, shape, atom_prob, pmp,")}),
rows_ AS (SELECT f.*, p.loc, p.scale, p.shape, p.atom_prob, p.k FROM freq f JOIN params p USING (huc))"""

GEV_DENSITY_AT_DEPTH_SQL = f"""
WITH {_FREQ_WITH_PARAMS}
SELECT huc, return_interval, depth,
       k * CASE WHEN shape = 0
                THEN exp(-(depth - loc) / scale) * ({_GEV_CDF.format(r="depth", loc="loc", scale="scale", c="shape")}) / scale
                WHEN 1 - shape * ((depth - loc) / scale) > 0
                THEN pow(1 - shape * ((depth - loc) / scale), 1 / shape - 1)
                     * ({_GEV_CDF.format(r="depth", loc="loc", scale="scale", c="shape")}) / scale
                ELSE 0.0 END AS density
FROM rows_
"""

GEV_PROBABILITY_AT_DEPTH_SQL = f"""
WITH {_FREQ_WITH_PARAMS}
SELECT huc, return_interval, depth, k * ({_GEV_CDF.format(r="depth", loc="loc", scale="scale", c="shape")}) AS probability
FROM rows_
"""

GEV_DEPTH_AT_INTERVAL_SQL = f"""
WITH keys AS (SELECT DISTINCT huc, return_interval FROM frequency),
params AS ({TRUNCATION_CONSTANT_SQL.replace("SELECT huc,", "SELECT huc, loc, scale, shape, atom_prob,")}),
p_ AS (
    SELECT k_.huc, k_.return_interval, p.loc, p.scale, p.shape, p.k,
           1 - 1 / (k_.return_interval * (1 - p.atom_prob)) AS p
    FROM keys k_ JOIN params p USING (huc)
)
SELECT huc, return_interval, p,
       CASE WHEN p > 0 AND p / k > 0 AND p / k < 1 THEN
            CASE WHEN shape = 0 THEN loc - scale * ln(-ln(p / k))
                 ELSE loc + scale * (1 - pow(-ln(p / k), shape)) / shape END
       END AS depth
FROM p_
"""

FIT_ERROR_OF_ATLAS_SQL = f"""
WITH rp AS ({RETURN_PERIOD_AT_DEPTH_SQL})
SELECT huc, CAST(count(*) AS INTEGER) AS n_intervals,
       CASE WHEN count(*) FILTER (WHERE return_period IS NULL) = 0
            THEN sum(pow((return_interval - return_period) / return_interval, 2)) END AS error
FROM rp GROUP BY huc
"""

OBSERVATION_RETURN_PERIOD_SQL = f"""
WITH cur AS ({CURRENT_OBSERVATIONS_SQL}),
params AS ({TRUNCATION_CONSTANT_SQL.replace("SELECT huc,", "SELECT huc, loc, scale, shape, atom_prob,")}),
prob AS (
    SELECT c.obs_id, c.huc, c.runoff_in, p.atom_prob,
           p.k * ({_GEV_CDF.format(r="c.runoff_in", loc="p.loc", scale="p.scale", c="p.shape")}) AS probability
    FROM cur c JOIN params p USING (huc) WHERE c.valid
)
SELECT obs_id, huc, runoff_in, probability,
       CASE WHEN abs(1 - probability) >= 1e-12 THEN 1.0 / ((1 - atom_prob) * (1 - probability)) END AS return_period
FROM prob
"""

FREQUENCY_CURVE_SQL = f"""
WITH params AS ({TRUNCATION_CONSTANT_SQL.replace("SELECT huc,", "SELECT huc, loc, scale, shape, atom_prob,")}),
ends AS (
    SELECT *,
           CASE WHEN 1e-100 / k > 0 AND 1e-100 / k < 1 THEN
                CASE WHEN shape = 0 THEN loc - scale * ln(-ln(1e-100 / k))
                     ELSE loc + scale * (1 - pow(-ln(1e-100 / k), shape)) / shape END END AS lo,
           CASE WHEN 0.999 / k > 0 AND 0.999 / k < 1 THEN
                CASE WHEN shape = 0 THEN loc - scale * ln(-ln(0.999 / k))
                     ELSE loc + scale * (1 - pow(-ln(0.999 / k), shape)) / shape END END AS hi
    FROM params
),
pts AS (
    SELECT *, CAST(i AS INTEGER) AS i_, lo + i * (hi - lo) / 999 AS depth
    FROM ends, range(0, 1000) r(i)
),
vals AS (
    SELECT huc, i_ AS i, depth, atom_prob, k,
           ({_GEV_CDF.format(r="depth", loc="loc", scale="scale", c="shape")}) AS g,
           CASE WHEN shape = 0 THEN exp(-(depth - loc) / scale) / scale
                WHEN 1 - shape * ((depth - loc) / scale) > 0
                THEN pow(1 - shape * ((depth - loc) / scale), 1 / shape - 1) / scale
                ELSE 0.0 END AS gd
    FROM pts
)
SELECT huc, i, depth, k * gd * g AS density,
       CASE WHEN abs(1 - k * g) >= 1e-12 THEN 1.0 / ((1 - atom_prob) * (1 - k * g)) END AS return_period
FROM vals
"""
