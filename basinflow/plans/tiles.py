"""Jobs over the tile table: snapshots, catalogue, expansion and map layers.

Every job takes ``(spark, root)``, where ``root`` is the folder that holds the
input tables, and works on the current tiles (latest version per basin, exact
copies once) unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinflow.layers import ALL_LAYERS, FLASH_LAYERS
from basinflow.operators import raster
from basinflow.sources import tiles as tile_source
from basinflow.sources.tables import read_table


def current(spark: SparkSession, root: str, version="latest") -> DataFrame:
    return tile_source.current_tiles(spark, root, version)


def read_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Every stored tile row, read with a declared schema, with cell and value counts."""
    return tile_source.read_tiles(spark, root)


def read_snapshot(spark: SparkSession, root: str, version="latest") -> DataFrame:
    """The tile table as of a version, with the version each tile came from."""
    return tile_source.read_snapshot(spark, root, version)


def snapshot_changes(spark: SparkSession, root: str, v1=None, v2=None) -> DataFrame:
    """Basins added or rewritten between two versions of the tile table."""
    keys = tile_source.scan_tiles(spark, root).select("huc", "idx_0", "idx_1", "version")
    if v2 is None:
        v2 = tile_source.latest_version(keys)
    if v1 is None:
        v1 = v2 - 1
    if not v1 < v2:
        raise ValueError("v1 must be below v2")

    def as_of(v):
        chosen = tile_source.basin_versions(keys, v)
        tiles = keys.join(chosen, ["huc", "version"], "left_semi")
        return tiles.groupBy("huc").agg(
            F.max("version").alias("version"), F.count_distinct("idx_0", "idx_1").cast("int").alias("n_tiles")
        )

    before = as_of(v1).withColumnsRenamed({"version": "version_from", "n_tiles": "n_tiles_from"})
    after = as_of(v2).withColumnsRenamed({"version": "version_to", "n_tiles": "n_tiles_to"})
    joined = after.join(before, "huc", "left")
    change = (
        F.when(F.col("version_from").isNull(), "added")
        .when(F.col("version_from") != F.col("version_to"), "rewritten")
        .otherwise("unchanged")
    )
    return joined.select(
        "huc",
        "version_from",
        "version_to",
        change.alias("change"),
        F.coalesce("n_tiles_from", F.lit(0)).alias("n_tiles_from"),
        "n_tiles_to",
    )


def read_dataset(spark: SparkSession, root: str, name: str = "flash_data") -> DataFrame:
    """Resolve a named training dataset to its latest version, then read its tile snapshot."""
    ds = resolve_dataset(spark, root, name)
    tiles, _ = tile_source.snapshot_tiles(spark, root, ds["tile_version"])
    tags = F.create_map(*[x for k, v in sorted(ds["tags"].items()) for x in (F.lit(k), F.lit(v))])
    return tiles.select(
        F.lit(ds["version"]).cast("int").alias("dataset_version"),
        F.lit(ds["tile_version"]).cast("int").alias("tile_version"),
        tags.alias("tags"),
        "huc",
        "idx_0",
        "idx_1",
        "version",
    )


def resolve_dataset(spark: SparkSession, root: str, name: str = "flash_data") -> dict:
    """The latest version of a named dataset: version, tile_version and tags.

    Names compare exactly (case and spaces matter); an unknown name raises.
    """
    row = (
        read_table(spark, root, "datasets")
        .where(F.col("name") == F.lit(name))
        .agg(F.max_by(F.struct("version", "tile_version", "tags"), "version").alias("d"))
        .first()
    )
    if row is None or row["d"] is None:
        raise ValueError(f"unknown dataset: {name!r}")
    d = row["d"]
    return {"version": d["version"], "tile_version": d["tile_version"], "tags": dict(d["tags"] or {})}


def dataset_layers(tags: dict) -> list[str]:
    """Layer list of a dataset from its comma-separated ``layers`` tag."""
    return [x.strip() for x in (tags.get("layers") or "").split(",") if x.strip()]


def list_basins(spark: SparkSession, root: str) -> DataFrame:
    """Basins that can be browsed: those whose current tiles include tile (0,0)."""
    return raster.list_basins(current(spark, root))


def row_extent(spark: SparkSession, root: str) -> DataFrame:
    """Per basin: tile rows to choose from, latitude range, cell rows and crs."""
    return raster.row_extent(current(spark, root))


def column_extent(spark: SparkSession, root: str) -> DataFrame:
    """Per basin: tile columns to choose from, longitude range, cell columns and crs."""
    return raster.column_extent(current(spark, root))


def basin_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """One catalogue row per basin with its grid, extents and crs."""
    return raster.basin_catalogue(current(spark, root))


def basin_dims(spark: SparkSession, root: str) -> DataFrame:
    """Cell rows and columns of each basin."""
    return raster.basin_dims(current(spark, root))


def tile_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Nominal tile size of each basin (dims of tile (0,0))."""
    return raster.tile_sizes(current(spark, root))


def basin_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box and centre of each basin from its tile extents."""
    return raster.basin_bounds(current(spark, root))


def expand_tiles(spark: SparkSession, root: str, layers=ALL_LAYERS) -> DataFrame:
    """One row per cell with basin-wide row, column and position, carrying every layer."""
    return raster.expand_tiles(current(spark, root), layers)


def explode_tile(spark: SparkSession, root: str) -> DataFrame:
    """One row per tile element with its position in the tile and the nine flash layers."""
    return raster.explode_tile(current(spark, root), FLASH_LAYERS)


def pack_tiles(spark: SparkSession, root: str, tile_size: int = 64) -> DataFrame:
    """Repack the current cells into tiles of ``tile_size``."""
    return raster.pack_tiles(expand_tiles(spark, root), tile_size)


def layer_grid(spark: SparkSession, root: str, layer: str = "twi") -> DataFrame:
    """One layer of every basin as a dense grid, one row per raster row."""
    return raster.layer_grid(expand_tiles(spark, root, [layer]), layer)


def mask_layer(spark: SparkSession, root: str) -> DataFrame:
    """Elevation masked by the basin outline (cells where twi has data)."""
    return raster.mask_layer(current(spark, root), "twi", "elevation")


def cell_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Centre coordinates of every cell in its tile's coordinate system."""
    return raster.cell_coordinates(current(spark, root))


def render_layer_map(spark: SparkSession, root: str, layer: str = "twi", step: int = 4, palette: int = 256):
    """Thinned, normalized and colour-indexed map layer per basin."""
    return raster.render_layer_map(expand_tiles(spark, root, [layer]), layer, step, palette)


def map_overlay(spark: SparkSession, root: str, layer: str = "heatmap_pluvial", step: int = 4) -> DataFrame:
    """A coloured map image of a layer per basin, with its bounds in degrees."""
    return raster.map_overlay(tile_source.current_tiles(spark, root), layer, step)


def reproject_raster(spark: SparkSession, root: str, layer: str = "elevation", cell_deg: float = 1 / 3600):
    """A layer resampled onto a regular EPSG:4326 grid by nearest containing cell."""
    return raster.reproject_raster(current(spark, root), layer, cell_deg)


# DuckDB reference SQL over the input tables (registered as views by name).
# Lists are 1-based in DuckDB, so dims[1] is the row count of a tile.

CURRENT_TILES_CTE = """
current_tiles AS (
    SELECT * FROM tiles t
    WHERE t.version = (SELECT max(t2.version) FROM tiles t2 WHERE t2.huc = t.huc)
    QUALIFY row_number() OVER (PARTITION BY huc, idx_0, idx_1 ORDER BY version) = 1
)"""

BASINS_WITH_ORIGIN_SQL = f"""
WITH {CURRENT_TILES_CTE}
SELECT DISTINCT huc FROM current_tiles WHERE idx_0 = 0 AND idx_1 = 0
"""

BASIN_DIMS_SQL = f"""
WITH {CURRENT_TILES_CTE}
SELECT huc,
       CAST(sum(CASE WHEN idx_1 = 0 THEN dims[1] END) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN idx_0 = 0 THEN dims[2] END) AS BIGINT) AS cols
FROM current_tiles GROUP BY huc
"""

NOMINAL_TILE_SIZE_SQL = f"""
WITH {CURRENT_TILES_CTE}
SELECT huc, dims[1] AS tile_rows, dims[2] AS tile_cols FROM current_tiles WHERE idx_0 = 0 AND idx_1 = 0
"""

ROW_EXTENT_SQL = f"""
WITH {CURRENT_TILES_CTE}
SELECT huc,
       list_sort(list_distinct(list(idx_0))) AS row_choices,
       [min(lat[1]), max(lat[2])] AS lat_range,
       CAST(sum(dims[1]) AS BIGINT) AS lat_dim,
       arg_min(crs, idx_0) AS crs
FROM current_tiles WHERE idx_1 = 0 GROUP BY huc
"""

COLUMN_EXTENT_SQL = f"""
WITH {CURRENT_TILES_CTE}
SELECT huc,
       list_sort(list_distinct(list(idx_1))) AS column_choices,
       [min(long[1]), max(long[2])] AS long_range,
       CAST(sum(dims[2]) AS BIGINT) AS long_dim,
       arg_min(crs, idx_1) AS crs
FROM current_tiles WHERE idx_0 = 0 GROUP BY huc
"""

BASIN_BOUNDS_SQL = f"""
WITH {CURRENT_TILES_CTE}
SELECT huc, min(long[1]) AS min_x, max(long[2]) AS max_x, min(lat[1]) AS min_y, max(lat[2]) AS max_y,
       (min(long[1]) + max(long[2])) / 2 AS centre_x, (min(lat[1]) + max(lat[2])) / 2 AS centre_y,
       min(crs) AS crs
FROM current_tiles GROUP BY huc
"""

STORED_TILE_COUNTS_SQL = """
SELECT huc, idx_0, idx_1, version, crs, CAST(dims[1] * dims[2] AS BIGINT) AS n_cells,
       CAST(len(twi) AS INTEGER) AS n_values
FROM tiles
"""

LATEST_SNAPSHOT_SQL = f"""
WITH {CURRENT_TILES_CTE}
SELECT huc, idx_0, idx_1, version, dims, (SELECT max(version) FROM tiles) AS resolved_version FROM current_tiles
"""

SNAPSHOT_CHANGES_SQL = """
WITH mx AS (SELECT max(version) AS v2 FROM tiles),
b2 AS (SELECT huc, max(version) AS ver FROM tiles, mx WHERE version <= v2 GROUP BY huc),
b1 AS (SELECT huc, max(version) AS ver FROM tiles, mx WHERE version <= v2 - 1 GROUP BY huc),
n2 AS (SELECT t.huc, count(DISTINCT (t.idx_0, t.idx_1)) AS n FROM tiles t JOIN b2 ON t.huc = b2.huc AND t.version = b2.ver
       GROUP BY t.huc),
n1 AS (SELECT t.huc, count(DISTINCT (t.idx_0, t.idx_1)) AS n FROM tiles t JOIN b1 ON t.huc = b1.huc AND t.version = b1.ver
       GROUP BY t.huc)
SELECT b2.huc, b1.ver AS version_from, b2.ver AS version_to,
       CASE WHEN b1.ver IS NULL THEN 'added' WHEN b1.ver <> b2.ver THEN 'rewritten' ELSE 'unchanged' END AS change,
       CAST(coalesce(n1.n, 0) AS INTEGER) AS n_tiles_from, CAST(n2.n AS INTEGER) AS n_tiles_to
FROM b2 LEFT JOIN b1 USING (huc) LEFT JOIN n1 USING (huc) JOIN n2 USING (huc)
"""

TILE_ELEMENTS_SQL = f"""
WITH {CURRENT_TILES_CTE},
elements AS (SELECT *, unnest(generate_series(0, dims[1] * dims[2] - 1)) AS p FROM current_tiles)
SELECT huc, idx_0, idx_1, CAST(p AS INTEGER) AS local_pos,
       {", ".join(f"{n}[p + 1] AS {n}" for n in FLASH_LAYERS)}
FROM elements
"""

CELL_CENTRES_SQL = f"""
WITH {CURRENT_TILES_CTE},
grid AS (
    SELECT huc,
           max(CASE WHEN idx_0 = 0 AND idx_1 = 0 THEN dims[1] END) AS tile_rows,
           max(CASE WHEN idx_0 = 0 AND idx_1 = 0 THEN dims[2] END) AS tile_cols,
           sum(CASE WHEN idx_0 = 0 THEN dims[2] END) AS cols
    FROM current_tiles GROUP BY huc
),
elements AS (SELECT *, unnest(generate_series(0, dims[1] * dims[2] - 1)) AS p FROM current_tiles)
SELECT e.huc,
       CAST((e.idx_0 * g.tile_rows + p // e.dims[2]) * g.cols + e.idx_1 * g.tile_cols + p % e.dims[2] AS BIGINT) AS pos,
       e.long[1] + (p % e.dims[2] + 0.5) * (e.long[2] - e.long[1]) / e.dims[2] AS x,
       e.lat[2] - (p // e.dims[2] + 0.5) * (e.lat[2] - e.lat[1]) / e.dims[1] AS y,
       e.crs
FROM elements e JOIN grid g USING (huc)
"""

REQUESTED_TILES_SQL = f"""
WITH {CURRENT_TILES_CTE},
parsed AS (
    SELECT trim(json_extract_string(body, '$.huc')) AS huc,
           json_type(body, '$.row') AS rt, json_type(body, '$.column') AS ct, json_type(body, '$.runoff') AS ft,
           json_extract(body, '$.row') AS r, json_extract(body, '$.column') AS c, body
    FROM requests
    WHERE try(json_valid(body)) AND json_type(body) = 'OBJECT' AND json_type(body, '$.huc') = 'VARCHAR'
),
keys AS (
    SELECT DISTINCT huc, CAST(r AS INTEGER) AS idx_0, CAST(c AS INTEGER) AS idx_1
    FROM parsed
    WHERE huc <> '' AND rt IN ('UBIGINT', 'BIGINT') AND ct IN ('UBIGINT', 'BIGINT')
      AND CAST(r AS BIGINT) >= 0 AND CAST(c AS BIGINT) >= 0
      AND (ft IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR (ft = 'VARCHAR' AND TRY_CAST(trim(json_extract_string(body, '$.runoff')) AS DOUBLE) IS NOT NULL))
)
SELECT t.huc, t.idx_0, t.idx_1, t.version, t.dims FROM current_tiles t JOIN keys USING (huc, idx_0, idx_1)
"""

CATALOGUE_SQL = f"""
WITH {CURRENT_TILES_CTE}
SELECT huc,
       bool_or(idx_0 = 0 AND idx_1 = 0) AS has_origin,
       list_sort(list_distinct(list(idx_0) FILTER (WHERE idx_1 = 0))) AS row_choices,
       [min(lat[1]) FILTER (WHERE idx_1 = 0), max(lat[2]) FILTER (WHERE idx_1 = 0)] AS lat_range,
       CAST(sum(dims[1]) FILTER (WHERE idx_1 = 0) AS BIGINT) AS lat_dim,
       list_sort(list_distinct(list(idx_1) FILTER (WHERE idx_0 = 0))) AS column_choices,
       [min(long[1]) FILTER (WHERE idx_0 = 0), max(long[2]) FILTER (WHERE idx_0 = 0)] AS long_range,
       CAST(sum(dims[2]) FILTER (WHERE idx_0 = 0) AS BIGINT) AS long_dim,
       arg_min(crs, idx_0) FILTER (WHERE idx_1 = 0) AS crs
FROM current_tiles GROUP BY huc
"""
