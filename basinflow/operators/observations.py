"""Gauge observations: current rows, unit normalization, validity and annual maxima.

A gauge may re-send a row (an exact copy) or correct it later (a new row
with the same ``obs_id`` and a later ``ingested_at``).  The current table
holds, per ``obs_id``, the row with the greatest ``ingested_at``.  Grouping
is by ``obs_id``, never by basin, so the one basin that carries a large
share of all rows does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinflow.functions import gev
from basinflow.functions.time import utc_year
from basinflow.operators.extremes import with_truncation
from basinflow.session import small_side

MM_PER_INCH = 25.4


def runoff_inches(runoff="runoff", unit="unit") -> Column:
    """Runoff in inches: 'mm' divided by 25.4, 'in' as is (unit trimmed, case-blind)."""
    u = F.lower(F.trim(F.col(unit)))
    r = F.col(runoff)
    return F.when(u == "mm", r / MM_PER_INCH).when(u == "in", r)


def latest_per_obs(obs: DataFrame) -> DataFrame:
    """Per obs_id: the row with the greatest ``ingested_at`` and the number of distinct versions."""
    row = F.struct("huc", "gauge", "observed_at", "ingested_at", "runoff", "unit")
    return obs.groupBy("obs_id").agg(
        F.max_by(row, "ingested_at").alias("r"), F.count_distinct("ingested_at").cast("int").alias("n_versions")
    ).select("obs_id", "r.*", "n_versions")


def with_validity(current: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add ``runoff_in`` and ``valid`` (runoff known and non-negative, basin known)."""
    known = small_side(boundaries.select("huc").distinct().withColumn("_known", F.lit(True)))
    joined = current.join(known, "huc", "left")
    runoff_in = runoff_inches()
    return joined.select(
        "obs_id",
        "huc",
        "gauge",
        "observed_at",
        "ingested_at",
        runoff_in.alias("runoff_in"),
        (runoff_in.isNotNull() & (runoff_in >= 0) & F.col("_known").isNotNull()).alias("valid"),
        "n_versions",
    )


def current_observations(obs: DataFrame, boundaries: DataFrame) -> DataFrame:
    """The current observation table: one row per obs_id with ``runoff_in`` and ``valid``."""
    return with_validity(latest_per_obs(obs), boundaries)


def valid_observations(obs: DataFrame, boundaries: DataFrame) -> DataFrame:
    return current_observations(obs, boundaries).where("valid")


def observation_return_periods(current_valid: DataFrame, atlas: DataFrame) -> DataFrame:
    """Probability and return period of each current valid observation from its basin's atlas row."""
    params = small_side(with_truncation(atlas).select("huc", "loc", "scale", "shape", "atom_prob", "k"))
    joined = current_valid.join(params, "huc")
    prob = gev.truncated_cdf("runoff_in", "loc", "scale", "shape", "k")
    return joined.select(
        "obs_id",
        "huc",
        "runoff_in",
        prob.alias("probability"),
        gev.return_period(prob, F.col("atom_prob")).alias("return_period"),
    )


def annual_maxima(current_valid: DataFrame, atlas: DataFrame) -> DataFrame:
    """Per basin and UTC calendar year: count, maximum runoff, its obs_id and return period.

    The aggregate is partial map-side (count, max_by), so the heavily
    observed basin is pre-reduced before the shuffle.
    """
    yearly = current_valid.groupBy("huc", utc_year("observed_at").alias("year")).agg(
        F.count("*").cast("bigint").alias("n_obs"),
        F.min_by(F.struct("runoff_in", "obs_id"), F.struct(-F.col("runoff_in"), F.col("obs_id"))).alias("m"),
    )
    params = small_side(with_truncation(atlas).select("huc", "loc", "scale", "shape", "atom_prob", "k"))
    joined = yearly.select("huc", "year", "n_obs", F.col("m.runoff_in").alias("max_runoff_in"),
                           F.col("m.obs_id").alias("max_obs_id")).join(params, "huc", "left")
    prob = gev.truncated_cdf("max_runoff_in", "loc", "scale", "shape", "k")
    return joined.select(
        "huc",
        F.col("year").cast("int").alias("year"),
        "n_obs",
        "max_runoff_in",
        "max_obs_id",
        gev.return_period(prob, F.col("atom_prob")).alias("return_period"),
    )


def runoff_quantiles(current_valid: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate runoff percentiles per basin with exact counts.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    aggregation bounds what the hot basin sends through the shuffle.
    """
    agg = current_valid.groupBy("huc").agg(
        F.percentile_approx("runoff_in", list(qs), accuracy).alias("vals"), F.count("*").cast("bigint").alias("n")
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select("huc", F.posexplode("vals").alias("i", "value"), "n").select(
        "huc", F.element_at(qarr, F.col("i") + 1).alias("q"), "value", "n"
    )


def alert_threshold(atlas: DataFrame, interval: float = 10.0) -> DataFrame:
    """Per basin: the depth whose return period equals ``interval`` years."""
    params = with_truncation(atlas)
    p = gev.interval_probability(F.lit(float(interval)), F.col("atom_prob"))
    depth = F.when(p > 0, gev.truncated_ppf(p, "loc", "scale", "shape", "k"))
    return params.select("huc", "loc", "scale", "shape", "atom_prob", "k", depth.alias("threshold_depth"))
