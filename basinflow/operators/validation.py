"""Data validation of terrain and label layers, per basin and layer.

All checks of all layers come from one aggregate over the cell table (one
conditional count per layer and rule, partially aggregated on the map side),
unpivoted into report rows ``(huc, layer, check, severity, n_bad, n_total)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basinflow.functions.nodata import has_data, is_nodata
from basinflow.layers import DATA_LAYERS, HEATMAP_LAYERS

ZERO_SHARE_WARNING = 0.5
NEGATIVE_HEIGHT_ERROR_SHARE = 0.01

# Per-layer limits: (warn below, warn above, error on any negative).
BOUNDS = {
    "twi": (-1.0, 40.0, False),
    "geofloodindex": (-1.0, 20.0, False),
    "finalelevationstream": (0.0, 250.0, False),
    "distancestream": (None, 10000.0, True),
    "finalcontribarea": (None, 20000000.0, True),
}


class LayerValidationError(RuntimeError):
    """Raised when a validation report holds rows of severity ``error``."""


def check_layer_types(schema: T.StructType, layers=DATA_LAYERS) -> None:
    """Fail before any check when a layer is missing or not an array of floats."""
    fields = {f.name: f.dataType for f in schema.fields}
    bad = [n for n in layers if fields.get(n) != T.ArrayType(T.FloatType())]
    if bad:
        raise TypeError(f"layers are not arrays of floats: {bad}")


def _rule(layer: str):
    for prefix, rule in BOUNDS.items():
        if layer == prefix or layer.startswith(prefix + "_"):
            return prefix, rule
    return None, None


def validate_cells(cells: DataFrame, layers=DATA_LAYERS) -> DataFrame:
    """Report rows for non-buffer cells: nulls, zeros, heat maps and bounds."""
    aggs = [F.count("*").cast("bigint").alias("n_total")]
    for n in layers:
        v = F.col(n).cast("double")
        aggs += [
            F.count_if(is_nodata(v)).alias(f"{n}__nulls"),
            F.count_if(v == 0).alias(f"{n}__zeros"),
        ]
        if n in HEATMAP_LAYERS:
            aggs.append(F.count_if(has_data(v) & (v > 0)).alias(f"{n}__positive"))
        prefix, rule = _rule(n)
        if rule:
            lo, hi, neg_error = rule
            out = F.lit(False)
            if lo is not None:
                out = out | (v < lo)
            out = out | (v > hi)
            aggs.append(F.count_if(has_data(v) & out).alias(f"{n}__bounds"))
            aggs.append(F.count_if(has_data(v) & (v < 0)).alias(f"{n}__negative"))
    agg = cells.groupBy("huc").agg(*aggs)

    rows = []
    total = F.col("n_total")
    for n in layers:
        nulls = F.col(f"{n}__nulls").cast("bigint")
        rows.append((n, "nulls", nulls, F.when(nulls > 0, "error").otherwise("ok")))
        zeros = F.col(f"{n}__zeros").cast("bigint")
        rows.append((n, "zeros", zeros, F.when(zeros > ZERO_SHARE_WARNING * total, "warning").otherwise("ok")))
        if n in HEATMAP_LAYERS:
            none_pos = F.when(F.col(f"{n}__positive") == 0, 1).otherwise(0).cast("bigint")
            rows.append((n, "heatmap", none_pos, F.when(none_pos == 1, "warning").otherwise("ok")))
        prefix, rule = _rule(n)
        if rule:
            lo, hi, neg_error = rule
            bad = F.col(f"{n}__bounds").cast("bigint")
            neg = F.col(f"{n}__negative")
            if prefix == "finalelevationstream":
                error = neg > NEGATIVE_HEIGHT_ERROR_SHARE * total
            elif neg_error:
                error = neg > 0
            else:
                error = F.lit(False)
            severity = F.when(error, "error").when(bad > 0, "warning").otherwise("ok")
            count = (bad + neg).cast("bigint") if neg_error else bad
            rows.append((n, "bounds", count, severity))
    packed = F.array(
        *[
            F.struct(F.lit(n).alias("layer"), F.lit(c).alias("check"), sev.alias("severity"), bad.alias("n_bad"))
            for n, c, bad, sev in rows
        ]
    )
    return agg.select("huc", "n_total", F.explode(packed).alias("r")).select(
        "huc", "r.layer", "r.check", "r.severity", "r.n_bad", "n_total"
    )


def raise_on_errors(report: DataFrame) -> None:
    """Raise :class:`LayerValidationError` when the report has a row of severity error."""
    bad = report.where(F.col("severity") == "error").limit(20).collect()
    if bad:
        sample = ", ".join(f"{r['huc']}/{r['layer']}/{r['check']}" for r in bad)
        raise LayerValidationError(f"validation errors in: {sample}")
