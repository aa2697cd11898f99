"""No-data tests.  Rasters mark missing cells with NULL (padding) or NaN (masking)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_nodata(c) -> Column:
    """True when the value is NULL or NaN."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def has_data(c) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def all_nodata(columns) -> Column:
    """True when every listed column is NULL or NaN."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & is_nodata(name)
    return cond


def any_nodata(columns) -> Column:
    """True when at least one listed column is NULL or NaN."""
    cond = F.lit(False)
    for name in columns:
        cond = cond | is_nodata(name)
    return cond


def finite(c) -> Column:
    """True when the value is a finite number (not NULL, NaN or infinite)."""
    c = col_of(c)
    return has_data(c) & (F.abs(c) != F.lit(float("inf")))
