"""Publishing and checking tile tables: validation reports, versioned publishing, manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinflow.layers import ALL_LAYERS, DATA_LAYERS
from basinflow.operators import features as feat
from basinflow.operators import raster, validation
from basinflow.session import artifact_dir, path_exists, small_side, work_dir
from basinflow.sources import sinks
from basinflow.sources.tables import TILES, read_table
from basinflow.sources.tiles import KEY, current_tiles, latest_version, scan_tiles


def validation_report(tiles: DataFrame) -> DataFrame:
    """Validation report over the non-buffer cells of the given tiles."""
    validation.check_layer_types(tiles.schema)
    cells = feat.drop_buffer_cells(raster.expand_tiles(tiles, DATA_LAYERS), DATA_LAYERS)
    return validation.validate_cells(cells)


def validate_layers(
    spark: SparkSession, root: str, report_dir: str | None = None, fail_on_error: bool = False
) -> DataFrame:
    """Validate every basin's current cells and write the full report.

    With ``fail_on_error`` the job raises after writing when any row has
    severity ``error``.
    """
    tiles = current_tiles(spark, root)
    out = report_dir or work_dir(spark, "validation_report")
    validation_report(tiles).write.mode("overwrite").parquet(out)
    report = spark.read.parquet(out)
    if fail_on_error:
        validation.raise_on_errors(report)
    return report


def publish_tile_version(spark: SparkSession, root: str, version=None, out_dir: str | None = None) -> DataFrame:
    """Publish the tiles written at one version.

    Exact copies are collapsed, every basin is checked (complete tile grid,
    layer lengths matching dims, no validation errors), failing basins go to
    a quarantine folder and the rest are written partitioned by basin.  The
    output folder is fixed per version and written with overwrite, so a
    rerun, also after a stop midway, leaves the same tables.
    """
    raw = scan_tiles(spark, root)
    v = int(version) if version is not None else latest_version(raw)
    at_v = raw.where(F.col("version") == v)
    stored = at_v.groupBy("huc").agg(F.count("*").alias("_rows"))
    tiles = at_v.dropDuplicates(KEY)
    n = F.col("dims")[0] * F.col("dims")[1]
    length_ok = F.lit(True)
    for name in ALL_LAYERS:
        length_ok = length_ok & F.coalesce(F.size(name) == n, F.lit(False))
    per_basin = tiles.groupBy("huc").agg(
        F.count("*").cast("int").alias("n_tiles"),
        F.sum(n.cast("bigint")).alias("n_cells"),
        F.max("idx_0").alias("_mi"),
        F.max("idx_1").alias("_mj"),
        F.min(F.least("idx_0", "idx_1")).alias("_min"),
        F.min(length_ok.cast("int")).alias("_len_ok"),
    )
    errors = (
        validation_report(tiles)
        .where(F.col("severity") == "error")
        .select("huc")
        .distinct()
        .withColumn("_invalid", F.lit(True))
    )
    grid_ok = (F.col("_min") >= 0) & (F.col("n_tiles") == (F.col("_mi") + 1) * (F.col("_mj") + 1))
    summary = (
        per_basin.join(stored, "huc")
        .join(errors, "huc", "left")
        .select(
            "huc",
            "n_tiles",
            (F.col("_rows") - F.col("n_tiles")).cast("int").alias("n_dups"),
            "n_cells",
            F.when(grid_ok & (F.col("_len_ok") == 1) & F.col("_invalid").isNull(), F.lit("published"))
            .otherwise(F.lit("quarantined"))
            .alias("status"),
        )
    )
    out = out_dir or artifact_dir(spark, root, "published", f"v{v}")
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    status = small_side(summary.select("huc", "status"))
    # One pass writes both folders: status=published and status=quarantined,
    # each partitioned by basin.
    tiles.join(status, "huc").write.mode("overwrite").partitionBy("status", "huc").parquet(f"{out}/by_status")
    return summary.select("huc", "n_tiles", "n_dups", "n_cells", "status")


def published_dir(out_dir: str) -> str:
    """The published tile table inside a publish output folder."""
    return f"{out_dir}/by_status/status=published"


def quarantine_dir(out_dir: str) -> str:
    """The quarantined tiles inside a publish output folder."""
    return f"{out_dir}/by_status/status=quarantined"


def published_tiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read a published tile table; the basin code stays a 12-character string."""
    return spark.read.schema(TILES).parquet(table_dir)


def missing_partitions(spark: SparkSession, boundaries: DataFrame, table_dir: str) -> DataFrame:
    """Basins of ``boundaries`` whose ``huc=<code>`` folder is absent under ``table_dir``."""
    root = table_dir.rstrip("/")
    folders = sinks.subfolders(spark, root) if path_exists(spark, root) else []
    present = spark.createDataFrame([(f.removeprefix("huc="),) for f in folders if f.startswith("huc=")], "huc string")
    expected = boundaries.select("huc").distinct()
    missing = expected.join(small_side(present), "huc", "left_anti")
    return missing.select("huc", F.concat(F.lit(root + "/huc="), F.col("huc")).alias("expected_path"))


def missing_inputs(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Basins whose tile partition folder is absent from a published tile table.

    Without ``table_dir`` the latest version is published first and its
    table is checked.
    """
    if table_dir is None:
        v = latest_version(scan_tiles(spark, root))
        out = artifact_dir(spark, root, "published", f"v{v}")
        publish_tile_version(spark, root, v, out)
        table_dir = published_dir(out)
    return missing_partitions(spark, read_table(spark, root, "boundaries"), table_dir)
