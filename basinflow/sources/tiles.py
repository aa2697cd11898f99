"""Tile table scans and version snapshots.

The tile table holds one row per tile per written version.  A basin rewritten
at a later version has a complete new set of tiles, so the tiles of a basin as
of version ``v`` are those of its greatest version not above ``v``.  A small
share of tiles is stored twice as exact copies; a snapshot keeps one.

The snapshot is computed without shuffling tile payloads: a narrow pass over
the key columns finds each basin's version (one row per basin, broadcast) and
the locations of surplus copies (a tiny list, broadcast), and the full rows
are filtered against both in one map-side stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinflow.session import fits_broadcast, small_side
from basinflow.sources.tables import TILES, read_table, table_path

KEY = ["huc", "idx_0", "idx_1"]


def scan_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Scan the tile table with its declared schema, one row per stored row."""
    return read_table(spark, root, "tiles")


def read_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Stored tile rows with their cell and value counts (copies kept)."""
    return scan_tiles(spark, root).select(
        "huc",
        "idx_0",
        "idx_1",
        "version",
        "crs",
        (F.col("dims")[0].cast("bigint") * F.col("dims")[1]).alias("n_cells"),
        F.size("twi").alias("n_values"),
    )


def latest_version(tiles: DataFrame) -> int | None:
    """Greatest version present in a tile table."""
    return tiles.agg(F.max("version")).first()[0]


def resolve_version(tiles: DataFrame, version) -> int | None:
    """Turn ``'latest'`` or ``None`` into the greatest stored version."""
    if version is None or version == "latest":
        return latest_version(tiles)
    return int(version)


def basin_versions(keys: DataFrame, version: int) -> DataFrame:
    """``(huc, version)``: each basin's greatest version not above ``version``."""
    return keys.where(F.col("version") <= F.lit(version)).groupBy("huc").agg(F.max("version").alias("version"))


def snapshot_tiles(spark: SparkSession, root: str, version="latest") -> tuple[DataFrame, int | None]:
    """Tiles of every basin as of ``version``, exact copies once.

    Returns the tiles and the resolved version.  Reads the table at
    ``root``; use :func:`snapshot_frame` for an arbitrary tile DataFrame.
    """
    path = table_path(root, "tiles")
    located = (
        spark.read.schema(TILES)
        .parquet(path)
        .withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_row", F.col("_metadata.row_index"))
    )
    keys = located.select(*KEY, "version", "_file", "_row")
    resolved = resolve_version(keys, version)
    if resolved is None:
        return located.where(F.lit(False)).drop("_file", "_row"), None
    chosen = basin_versions(keys, resolved)
    chosen_side = small_side(chosen)
    current_keys = keys.join(chosen_side, ["huc", "version"], "left_semi")
    copies = (
        current_keys.groupBy(*KEY)
        .agg(F.count("*").alias("n"), F.min(F.struct("_file", "_row")).alias("keep"))
        .where(F.col("n") > 1)
        .select(*KEY, "keep")
    )
    surplus = (
        current_keys.join(small_side(copies), KEY)
        .where(F.struct("_file", "_row") != F.col("keep"))
        .select("_file", "_row")
    )
    if fits_broadcast(surplus):
        out = located.join(chosen_side, ["huc", "version"], "left_semi").join(
            F.broadcast(surplus), ["_file", "_row"], "left_anti"
        )
        return out.drop("_file", "_row"), resolved
    # Too many copies to broadcast their locations: collapse them by key.
    out = located.join(chosen_side, ["huc", "version"], "left_semi").drop("_file", "_row")
    return out.dropDuplicates(KEY), resolved


def current_tiles(spark: SparkSession, root: str, version="latest") -> DataFrame:
    """Tiles as of ``version`` (default the latest), exact copies once."""
    return snapshot_tiles(spark, root, version)[0]


def snapshot_frame(tiles: DataFrame, version="latest") -> DataFrame:
    """Snapshot of an arbitrary tile DataFrame (copies collapsed by key)."""
    resolved = resolve_version(tiles, version)
    if resolved is None:
        return tiles.where(F.lit(False))
    chosen = basin_versions(tiles.select("huc", "version"), resolved)
    return tiles.join(small_side(chosen), ["huc", "version"], "left_semi").dropDuplicates(KEY)


def read_snapshot(spark: SparkSession, root: str, version="latest") -> DataFrame:
    """One row per tile of the snapshot: key, version, dims and the resolved version."""
    tiles, resolved = snapshot_tiles(spark, root, version)
    return tiles.select(*KEY, "version", "dims", F.lit(resolved).cast("int").alias("resolved_version"))
