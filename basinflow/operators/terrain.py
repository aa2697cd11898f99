"""Terrain layers of single cells, as column expressions over what ``drainage`` finds for them.

A cell is a column of type struct, or a row of columns, with ``e``, ``tan_slope`` and ``acc``.  A stream is
an entry of its ``streams``.  So the same formulas serve cell tables and the arrays of tiles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SPACING_M = 30.0
STREAM_THRESHOLDS = {"local": 100, "nonlocal": 1000}
MIN_SLOPE = 0.001

# Geomorphic flood index parameters: channel depth h_r = a * A_r^n with A_r the
# contributing area of the nearest stream cell in km2 (Manfreda et al. 2015 use
# exponents of about 0.3 to 0.5), Manning roughness of the channel, and a floor
# on heights so cells on the stream get a finite index.
GFI_DEPTH_COEF = 0.1
GFI_DEPTH_EXP = 0.4
MANNING_N = 0.035
MIN_HEIGHT_M = 0.01
# 100-year discharge from drainage area, Q100 = c * A^m (m3/s, A in km2), and a
# wide rectangular channel of width w = b * A^beta for the riverine depth.
Q100_COEF = 5.0
Q100_EXP = 0.7
WIDTH_COEF = 3.0
WIDTH_EXP = 0.5


def wetness_index(acc: Column, tan_slope: Column, h: float = DEFAULT_SPACING_M, s_min: float = MIN_SLOPE) -> Column:
    """ln(acc * h / max(tan_slope, s_min))."""
    return F.log(acc * F.lit(h) / F.greatest(tan_slope, F.lit(s_min)))


def height_above(e: Column, stream: Column) -> Column:
    """Height of a cell above its stream cell; NULL without a stream, as in all that follows."""
    return e - stream["stream_e"]


def area_difference(acc: Column, stream: Column, h: float = DEFAULT_SPACING_M) -> Column:
    """Contributing area of the stream cell minus that of the cell itself, in square metres."""
    return ((stream["stream_acc"] - acc) * F.lit(h * h)).cast("double")


def _area_km2(stream: Column, h: float) -> Column:
    return stream["stream_acc"] * F.lit(h * h / 1e6)


def _index(depth: Column, e: Column, stream: Column) -> Column:
    return F.log(depth / F.greatest(height_above(e, stream), F.lit(MIN_HEIGHT_M)))


def channel_depth(stream: Column, h: float = DEFAULT_SPACING_M) -> Column:
    """Depth of the stream's channel from its contributing area."""
    return F.lit(GFI_DEPTH_COEF) * F.pow(_area_km2(stream, h), F.lit(GFI_DEPTH_EXP))


def geoflood_index(e: Column, stream: Column, h: float = DEFAULT_SPACING_M) -> Column:
    """Geomorphic flood index: ln of the stream's depth over the height of the cell above it."""
    return _index(channel_depth(stream, h), e, stream)


def travel_time(stream: Column, h: float = DEFAULT_SPACING_M) -> Column:
    """Seconds to the stream at the Manning velocity of a wide channel with the stream's depth and slope."""
    slope = F.greatest(stream["stream_slope"], F.lit(MIN_SLOPE))
    return stream["path_m"] / (F.pow(channel_depth(stream, h), F.lit(2.0 / 3.0)) * F.sqrt(slope) / F.lit(MANNING_N))


def discharge_100(stream: Column, h: float = DEFAULT_SPACING_M) -> Column:
    """The stream's 100-year discharge from its drainage area."""
    return F.lit(Q100_COEF) * F.pow(_area_km2(stream, h), F.lit(Q100_EXP))


def depth_100(stream: Column, h: float = DEFAULT_SPACING_M) -> Column:
    """Manning's normal depth of that discharge in a wide rectangular channel, (Q n / (w sqrt(S)))^(3/5)."""
    width = F.lit(WIDTH_COEF) * F.pow(_area_km2(stream, h), F.lit(WIDTH_EXP))
    slope = F.sqrt(F.greatest(stream["stream_slope"], F.lit(MIN_SLOPE)))
    return F.pow(discharge_100(stream, h) * F.lit(MANNING_N) / (width * slope), F.lit(0.6))


def riverine_flood_index(e: Column, stream: Column, h: float = DEFAULT_SPACING_M) -> Column:
    """100-year riverine flood index: ln of that depth over the height of the cell above the stream."""
    return _index(depth_100(stream, h), e, stream)
