"""Jobs over the cell table: buffer cells, labels, features, splits and flood counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinflow.functions.nodata import has_data
from basinflow.layers import ALL_LAYERS, BANK_DEPTHS, DATA_LAYERS, FLASH_LAYERS
from basinflow.operators import features, metrics
from basinflow.operators.features import crossed_names
from basinflow.plans.tiles import expand_tiles


def drop_buffer_cells(spark: SparkSession, root: str, layers=DATA_LAYERS) -> DataFrame:
    """Cells with data in at least one listed layer, with all 15 layers."""
    cells = expand_tiles(spark, root, ALL_LAYERS)
    return features.drop_buffer_cells(cells, layers).select("huc", "pos", *ALL_LAYERS)


def buffer_cells(spark: SparkSession, root: str, layers=DATA_LAYERS) -> DataFrame:
    """Cells with no data in any listed layer (the basin's outer buffer)."""
    cells = expand_tiles(spark, root, list(dict.fromkeys(["elevation", *layers])))
    return features.buffer_cells(cells, layers).select("huc", "pos", "elevation")


def build_features(spark: SparkSession, root: str, layers=FLASH_LAYERS, heatmap_col="heatmap_pluvial"):
    """Non-buffer cells with layers, heat map, pairwise products and squares."""
    cells = expand_tiles(spark, root, [*layers, heatmap_col])
    return features.build_features(cells, layers, heatmap_col)


def restore_buffer_cells(spark: SparkSession, root: str, layers=FLASH_LAYERS, heatmap_col="heatmap_pluvial"):
    """Every cell: features where there is data, NULL derived features on buffer cells."""
    cells = expand_tiles(spark, root, [*layers, heatmap_col])
    return features.restore_buffer_cells(cells, layers, heatmap_col).drop("rows", "cols")


def label_by_return_interval(spark: SparkSession, root: str, interval: float = 10.0, heatmap_col="heatmap_pluvial"):
    """String flood label per cell from the pluvial heat map and a return interval."""
    cells = expand_tiles(spark, root, [heatmap_col])
    return cells.select("huc", "pos", features.return_interval_label(heatmap_col, interval).alias("label"))


def label_by_runoff(spark: SparkSession, root: str, runoff: float = 4.0) -> DataFrame:
    """Integer flood label per cell: runoff threshold below the runoff depth."""
    cells = expand_tiles(spark, root, ["threshold_runoff"])
    return cells.select("huc", "pos", features.runoff_label("threshold_runoff", runoff).alias("label"))


def interactions(spark: SparkSession, root: str, layers=FLASH_LAYERS) -> DataFrame:
    """Pairwise products of the layers for every cell."""
    cells = expand_tiles(spark, root, list(layers))
    out = features.interactions(cells, list(layers))
    return out.select("huc", "pos", *features.interaction_columns(list(layers)))


def squares(spark: SparkSession, root: str, layers=FLASH_LAYERS) -> DataFrame:
    """Squares of the layers for every cell."""
    cells = expand_tiles(spark, root, list(layers))
    out = features.squares(cells, list(layers))
    return out.select("huc", "pos", *features.square_columns(list(layers)))


def train_test_split(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """Seeded, partition-independent 95/5 split of all cells."""
    cells = expand_tiles(spark, root, [])
    return cells.select("huc", "pos", features.split_part(seed).alias("part"))


def polynomial_expand(
    spark: SparkSession,
    root: str,
    feature_list=("twi", "geofloodindex_local", "finalelevationstream_local"),
    degree: int = 2,
) -> DataFrame:
    """All monomials of the features up to a degree, one row per cell and term."""
    cells = expand_tiles(spark, root, list(feature_list))
    return features.polynomial_expand(cells, list(feature_list), degree)


def flood_cells_by_return_interval(spark: SparkSession, root: str, interval: float = 10.0) -> DataFrame:
    """Per basin: kept cells, cells flooding at the return interval, and their mean wetness index."""
    cells = features.drop_buffer_cells(expand_tiles(spark, root, DATA_LAYERS), DATA_LAYERS)
    flooded = features.return_interval_label("heatmap_pluvial", interval) == "1"
    return cells.groupBy("huc").agg(
        F.count("*").cast("bigint").alias("n_cells"),
        F.count_if(flooded).cast("bigint").alias("n_flooded"),
        F.avg(F.when(flooded & has_data("twi"), F.col("twi").cast("double"))).alias("mean_twi"),
    )


def flood_area_by_runoff(spark: SparkSession, root: str, depths=BANK_DEPTHS) -> DataFrame:
    """Per basin and whole runoff depth: valid cells, flooded cells and their share.

    One aggregate computes every depth at once (a conditional count per
    depth), then the depths are unpivoted.
    """
    cells = features.drop_buffer_cells(expand_tiles(spark, root, DATA_LAYERS), DATA_LAYERS)
    valid = has_data("threshold_runoff")
    agg = cells.groupBy("huc").agg(
        F.count_if(valid).cast("bigint").alias("n_valid"),
        *[
            F.count_if(valid & (F.col("threshold_runoff").cast("double") < float(d))).cast("bigint").alias(f"d{d}")
            for d in depths
        ],
    )
    pairs = F.array(*[F.struct(F.lit(d).alias("runoff_depth"), F.col(f"d{d}").alias("n_flooded")) for d in depths])
    long = agg.select("huc", "n_valid", F.explode(pairs).alias("x"))
    return long.select(
        "huc",
        "x.runoff_depth",
        "n_valid",
        "x.n_flooded",
        F.when(F.col("n_valid") > 0, F.col("x.n_flooded") / F.col("n_valid")).alias("share"),
    )


def _heatmap_scored_cells(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """Feature-table cells with the heat-map score, the runoff truth, the heat-map label and the part."""
    raw = expand_tiles(spark, root, [*FLASH_LAYERS, "heatmap_pluvial", "threshold_runoff"])
    kept = features.drop_buffer_cells(raw, [*FLASH_LAYERS, "heatmap_pluvial"])
    return kept.select(
        "huc",
        "pos",
        F.col("heatmap_pluvial").cast("double").alias("score"),
        features.runoff_label("threshold_runoff", 4.0).alias("truth"),
        features.return_interval_label("heatmap_pluvial", 10.0).cast("int").alias("pred"),
        features.split_part(seed).alias("part"),
    )


def confusion_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per basin and overall ('*'): heat-map flood label against the runoff flood label."""
    cells = _heatmap_scored_cells(spark, root)
    per_basin = metrics.confusion_counts(cells, "truth", "pred", ["huc"])
    overall = per_basin.agg(*[F.sum(c).cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")]).select(
        F.lit("*").alias("huc"), "tp", "fp", "tn", "fn"
    )
    return metrics.with_rates(per_basin.unionByName(overall))


def _parts(cells: DataFrame) -> DataFrame:
    """Each cell once under its split part and once under 'all'."""
    return cells.select("*", F.explode(F.array(F.col("part"), F.lit("all"))).alias("group")).drop("part")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC area of the pluvial heat map as a score for the runoff label, by part."""
    cells = _heatmap_scored_cells(spark, root).where(has_data("score"))
    out = metrics.roc_auc(_parts(cells), "score", "truth", ["group"])
    return out.withColumnRenamed("group", "part")


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall area of the pluvial heat map as a score for the runoff label, by part."""
    cells = _heatmap_scored_cells(spark, root).where(has_data("score"))
    out = metrics.pr_auc(_parts(cells), "score", "truth", ["group"])
    return out.withColumnRenamed("group", "part")


def layer_quantiles_approx(spark: SparkSession, root: str, qs=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Approximate percentiles of every data layer per basin (non-buffer cells, no-data left out).

    The layers are unpivoted to ``(huc, layer, value)`` and summarized with
    ``percentile_approx`` (a mergeable sketch, so the aggregate is partial
    map-side and one hot basin does not land on one task).
    """
    cells = features.drop_buffer_cells(expand_tiles(spark, root, DATA_LAYERS), DATA_LAYERS)
    pairs = F.array(*[F.struct(F.lit(n).alias("layer"), F.col(n).cast("double").alias("value")) for n in DATA_LAYERS])
    long = cells.select("huc", F.explode(pairs).alias("x")).select("huc", "x.layer", "x.value").where(
        has_data("value")
    )
    agg = long.groupBy("huc", "layer").agg(
        F.percentile_approx("value", list(qs), 10000).alias("vals"), F.count("*").cast("bigint").alias("n")
    )
    return agg.select(
        "huc", "layer", F.posexplode("vals").alias("i", "value"), "n"
    ).select("huc", "layer", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
             "value", "n")


# DuckDB reference SQL over the input tables (registered as views by name).

_CELLS_CTE = """
current_tiles AS (
    SELECT * FROM tiles t
    WHERE t.version = (SELECT max(t2.version) FROM tiles t2 WHERE t2.huc = t.huc)
    QUALIFY row_number() OVER (PARTITION BY huc, idx_0, idx_1 ORDER BY version) = 1
),
elements AS (
    SELECT *, unnest(generate_series(1, dims[1] * dims[2])) AS p FROM current_tiles
),
cells AS (
    SELECT huc, p, twi[p] AS twi, heatmap_pluvial[p] AS heatmap_pluvial, threshold_runoff[p] AS threshold_runoff,
           (twi[p] IS NULL OR isnan(twi[p]))
           AND (geofloodindex_local[p] IS NULL OR isnan(geofloodindex_local[p]))
           AND (geofloodindex_nonlocal[p] IS NULL OR isnan(geofloodindex_nonlocal[p]))
           AND (finalelevationstream_local[p] IS NULL OR isnan(finalelevationstream_local[p]))
           AND (finalelevationstream_nonlocal[p] IS NULL OR isnan(finalelevationstream_nonlocal[p]))
           AND (distancestream_local[p] IS NULL OR isnan(distancestream_local[p]))
           AND (distancestream_nonlocal[p] IS NULL OR isnan(distancestream_nonlocal[p]))
           AND (finalcontribarea_local[p] IS NULL OR isnan(finalcontribarea_local[p]))
           AND (finalcontribarea_nonlocal[p] IS NULL OR isnan(finalcontribarea_nonlocal[p]))
           AND (riverinefloodindex_local[p] IS NULL OR isnan(riverinefloodindex_local[p]))
           AND (riverinefloodindex_nonlocal[p] IS NULL OR isnan(riverinefloodindex_nonlocal[p]))
           AND (heatmap_pluvial[p] IS NULL OR isnan(heatmap_pluvial[p]))
           AND (heatmap_riverine[p] IS NULL OR isnan(heatmap_riverine[p]))
           AND (threshold_runoff[p] IS NULL OR isnan(threshold_runoff[p])) AS is_buffer
    FROM elements
)"""

FLOOD_CELLS_AT_TEN_YEARS_SQL = f"""
WITH {_CELLS_CTE},
kept AS (
    SELECT *, coalesce(NOT isnan(heatmap_pluvial) AND CAST(heatmap_pluvial AS DOUBLE) > 0.1, false) AS flooded
    FROM cells WHERE NOT is_buffer
)
SELECT huc,
       CAST(count(*) AS BIGINT) AS n_cells,
       CAST(count(*) FILTER (WHERE flooded) AS BIGINT) AS n_flooded,
       avg(CAST(twi AS DOUBLE)) FILTER (WHERE flooded AND twi IS NOT NULL AND NOT isnan(twi)) AS mean_twi
FROM kept GROUP BY huc
"""

FLOODED_SHARE_BY_DEPTH_SQL = f"""
WITH {_CELLS_CTE},
valid AS (
    SELECT huc, threshold_runoff, NOT (threshold_runoff IS NULL OR isnan(threshold_runoff)) AS ok
    FROM cells WHERE NOT is_buffer
),
depths AS (SELECT unnest(generate_series(1, 10)) AS d)
SELECT huc, CAST(d AS INTEGER) AS runoff_depth,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE ok AND CAST(threshold_runoff AS DOUBLE) < d) AS BIGINT) AS n_flooded,
       CASE WHEN count(*) FILTER (WHERE ok) > 0
            THEN count(*) FILTER (WHERE ok AND CAST(threshold_runoff AS DOUBLE) < d) / count(*) FILTER (WHERE ok)
       END AS share
FROM valid, depths GROUP BY huc, d
"""

_POSITIONED_CELLS_CTE = """
current_tiles AS (
    SELECT * FROM tiles t
    WHERE t.version = (SELECT max(t2.version) FROM tiles t2 WHERE t2.huc = t.huc)
    QUALIFY row_number() OVER (PARTITION BY huc, idx_0, idx_1 ORDER BY version) = 1
),
grid AS (
    SELECT huc,
           max(CASE WHEN idx_0 = 0 AND idx_1 = 0 THEN dims[1] END) AS tile_rows,
           max(CASE WHEN idx_0 = 0 AND idx_1 = 0 THEN dims[2] END) AS tile_cols,
           sum(CASE WHEN idx_0 = 0 THEN dims[2] END) AS cols,
           sum(CASE WHEN idx_1 = 0 THEN dims[1] END) AS rows
    FROM current_tiles GROUP BY huc
),
elements AS (
    SELECT *, unnest(generate_series(0, dims[1] * dims[2] - 1)) AS p FROM current_tiles
),
cells AS (
    SELECT e.huc,
           CAST(e.idx_0 * g.tile_rows + p // e.dims[2] AS BIGINT) AS row,
           CAST(e.idx_1 * g.tile_cols + p % e.dims[2] AS BIGINT) AS col,
           CAST(g.rows AS BIGINT) AS rows, CAST(g.cols AS BIGINT) AS cols,
           CAST((e.idx_0 * g.tile_rows + p // e.dims[2]) * g.cols + e.idx_1 * g.tile_cols + p % e.dims[2] AS BIGINT)
               AS pos,
           e.elevation[p + 1] AS elevation, e.twi[p + 1] AS twi,
           e.geofloodindex_local[p + 1] AS geofloodindex_local,
           e.geofloodindex_nonlocal[p + 1] AS geofloodindex_nonlocal,
           e.finalelevationstream_local[p + 1] AS finalelevationstream_local,
           e.finalelevationstream_nonlocal[p + 1] AS finalelevationstream_nonlocal,
           e.distancestream_local[p + 1] AS distancestream_local,
           e.distancestream_nonlocal[p + 1] AS distancestream_nonlocal,
           e.finalcontribarea_local[p + 1] AS finalcontribarea_local,
           e.finalcontribarea_nonlocal[p + 1] AS finalcontribarea_nonlocal,
           e.riverinefloodindex_local[p + 1] AS riverinefloodindex_local,
           e.riverinefloodindex_nonlocal[p + 1] AS riverinefloodindex_nonlocal,
           e.heatmap_pluvial[p + 1] AS heatmap_pluvial, e.heatmap_riverine[p + 1] AS heatmap_riverine,
           e.threshold_runoff[p + 1] AS threshold_runoff
    FROM elements e JOIN grid g USING (huc)
)"""


def _all_nodata_sql(layers) -> str:
    return " AND ".join(f"({n} IS NULL OR isnan({n}))" for n in layers)

RUNOFF_LABEL_SQL = f"""
WITH {_POSITIONED_CELLS_CTE}
SELECT huc, pos,
       CASE WHEN threshold_runoff IS NOT NULL AND NOT isnan(threshold_runoff)
                 AND CAST(threshold_runoff AS DOUBLE) < 4 THEN 1 ELSE 0 END AS label
FROM cells
"""

SEEDED_SPLIT_SQL = f"""
WITH {_POSITIONED_CELLS_CTE}
SELECT huc, pos,
       CASE WHEN ('0x' || substr(md5('1:' || huc || ':' || CAST(pos AS VARCHAR)), 1, 8))::UBIGINT % 100 >= 95
            THEN 'test' ELSE 'train' END AS part
FROM cells
"""

BUFFER_CELLS_SQL = f"""
WITH {_POSITIONED_CELLS_CTE}
SELECT huc, pos, elevation FROM cells WHERE {_all_nodata_sql(DATA_LAYERS)}
"""

HEATMAP_CONFUSION_SQL = f"""
WITH {_POSITIONED_CELLS_CTE},
kept AS (
    SELECT huc,
           CASE WHEN threshold_runoff IS NOT NULL AND NOT isnan(threshold_runoff)
                     AND CAST(threshold_runoff AS DOUBLE) < 4 THEN 1 ELSE 0 END AS truth,
           CASE WHEN heatmap_pluvial IS NOT NULL AND NOT isnan(heatmap_pluvial)
                     AND CAST(heatmap_pluvial AS DOUBLE) > 0.1 THEN 1 ELSE 0 END AS pred
    FROM cells WHERE NOT ({_all_nodata_sql([*FLASH_LAYERS, "heatmap_pluvial"])})
),
per_basin AS (
    SELECT huc,
           CAST(count(*) FILTER (WHERE truth = 1 AND pred = 1) AS BIGINT) AS tp,
           CAST(count(*) FILTER (WHERE truth = 0 AND pred = 1) AS BIGINT) AS fp,
           CAST(count(*) FILTER (WHERE truth = 0 AND pred = 0) AS BIGINT) AS tn,
           CAST(count(*) FILTER (WHERE truth = 1 AND pred = 0) AS BIGINT) AS fn
    FROM kept GROUP BY huc
),
counts AS (
    SELECT * FROM per_basin
    UNION ALL
    SELECT '*', sum(tp)::BIGINT, sum(fp)::BIGINT, sum(tn)::BIGINT, sum(fn)::BIGINT FROM per_basin
),
rates AS (
    SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
           CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr
    FROM counts
)
SELECT huc, tp, fp, tn, fn, recall AS tpr, fpr, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM rates
"""

RETURN_INTERVAL_LABEL_SQL = f"""
WITH {_POSITIONED_CELLS_CTE}
SELECT huc, pos,
       CASE WHEN heatmap_pluvial IS NOT NULL AND NOT isnan(heatmap_pluvial)
                 AND CAST(heatmap_pluvial AS DOUBLE) > 0.1 THEN '1' ELSE '0' END AS label
FROM cells
"""

DATA_CELLS_SQL = f"""
WITH {_POSITIONED_CELLS_CTE}
SELECT huc, pos, {", ".join(ALL_LAYERS)} FROM cells WHERE NOT ({_all_nodata_sql(DATA_LAYERS)})
"""

PAIRWISE_PRODUCTS_SQL = f"""
WITH {_POSITIONED_CELLS_CTE}
SELECT huc, pos, {", ".join(
    f"CAST(CAST({a} AS DOUBLE) * CAST({b} AS DOUBLE) AS REAL) AS {a}_{b}"
    for i, a in enumerate(FLASH_LAYERS) for b in FLASH_LAYERS[i + 1:]
)}
FROM cells
"""

LAYER_SQUARES_SQL = f"""
WITH {_POSITIONED_CELLS_CTE}
SELECT huc, pos, {", ".join(f"CAST(CAST({a} AS DOUBLE) * CAST({a} AS DOUBLE) AS REAL) AS {a}_2" for a in FLASH_LAYERS)}
FROM cells
"""

EXPANDED_CELLS_SQL = f"""
WITH {_POSITIONED_CELLS_CTE}
SELECT huc, row, col, pos, rows, cols, {", ".join(ALL_LAYERS)} FROM cells
"""

_DERIVED_SQL = ", ".join(
    [f"CAST(CAST({a} AS DOUBLE) * CAST({b} AS DOUBLE) AS REAL) AS {a}_{b}"
     for i, a in enumerate(FLASH_LAYERS) for b in FLASH_LAYERS[i + 1:]]
    + [f"CAST(CAST({a} AS DOUBLE) * CAST({a} AS DOUBLE) AS REAL) AS {a}_2" for a in FLASH_LAYERS]
)

FEATURE_TABLE_SQL = f"""
WITH {_POSITIONED_CELLS_CTE}
SELECT huc, pos, rows, cols, {", ".join(FLASH_LAYERS)}, heatmap_pluvial, {_DERIVED_SQL}
FROM cells WHERE NOT ({_all_nodata_sql([*FLASH_LAYERS, "heatmap_pluvial"])})
"""

FULL_FEATURE_TABLE_SQL = f"""
WITH {_POSITIONED_CELLS_CTE},
flagged AS (SELECT *, {_all_nodata_sql([*FLASH_LAYERS, "heatmap_pluvial"])} AS is_buffer FROM cells),
derived AS (SELECT huc, pos, is_buffer, {", ".join(FLASH_LAYERS)}, heatmap_pluvial, {_DERIVED_SQL} FROM flagged)
SELECT huc, pos, is_buffer, {", ".join(FLASH_LAYERS)}, heatmap_pluvial,
       {", ".join(f"CASE WHEN NOT is_buffer THEN {n} END AS {n}" for n in crossed_names(FLASH_LAYERS))}
FROM derived
"""

TWI_ROWS_SQL = f"""
WITH {_POSITIONED_CELLS_CTE}
SELECT huc, row, list(CAST(twi AS DOUBLE) ORDER BY col) AS "values" FROM cells GROUP BY huc, row
"""
