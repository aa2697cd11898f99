"""Exposure jobs: observed flood frequency of cells and flood risk of sites."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinflow.operators import exposure, observations, spatial
from basinflow.plans import cells
from basinflow.sources.tables import read_table
from basinflow.sources.tiles import current_tiles

log = logging.getLogger(__name__)


def observed_flood_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each cell would have flooded in the observed years, beside its pluvial heat map."""
    obs, bounds, atlas = (read_table(spark, root, t) for t in ("observations", "boundaries", "atlas"))
    valid = observations.valid_observations(obs, bounds).where(~F.isnan("runoff_in"))
    return exposure.observed_flood_frequency(
        cells.drop_buffer_cells(spark, root), observations.annual_maxima(valid, atlas)
    )


def site_flood_risk(spark: SparkSession, root: str) -> DataFrame:
    """The runoff depth that floods each site and how often it returns; invalid points are reported."""
    points, bounds, atlas = (read_table(spark, root, t) for t in ("points", "boundaries", "atlas"))
    located = spatial.locate_points(points, bounds)
    invalid = points.where(~spatial.valid_lonlat()).count()
    if invalid:
        log.warning("%d points have missing or impossible coordinates", invalid)
    return exposure.site_flood_risk(points, located, current_tiles(spark, root), atlas)


# Flood years of each cell, from a table of current valid observations' yearly maxima and the expanded cells.
FLOOD_YEARS_SQL = """
SELECT c.huc, c.pos, COUNT(m.year)::INT AS n_years,
       COUNT(*) FILTER (WHERE m.max_runoff_in > c.threshold_runoff)::INT AS flood_years
FROM cells c LEFT JOIN maxima m ON m.huc = c.huc
WHERE c.threshold_runoff IS NOT NULL AND NOT isnan(c.threshold_runoff)
GROUP BY c.huc, c.pos
"""
