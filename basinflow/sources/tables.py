"""Declared schemas and readers for the input tables.

Every table is read with an explicit schema.  Basin codes are 12-digit strings
whose leading zeros matter; letting Parquet partition discovery infer them
would turn ``071200040505`` into the number ``71200040505``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basinflow.layers import ALL_LAYERS, FLASH_LAYERS

FLOAT_ARRAY = T.ArrayType(T.FloatType())
RINGS = T.ArrayType(
    T.ArrayType(T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))
)
STR_MAP = T.MapType(T.StringType(), T.StringType())

TILES = T.StructType(
    [
        T.StructField("huc", T.StringType()),
        T.StructField("idx_0", T.IntegerType()),
        T.StructField("idx_1", T.IntegerType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("dims", T.ArrayType(T.IntegerType())),
        T.StructField("lat", T.ArrayType(T.DoubleType())),
        T.StructField("long", T.ArrayType(T.DoubleType())),
        T.StructField("crs", T.StringType()),
    ]
    + [T.StructField(name, FLOAT_ARRAY) for name in ALL_LAYERS]
)

BOUNDARIES = T.StructType(
    [
        T.StructField("huc", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("region2", T.StringType()),
        T.StructField("epsg", T.IntegerType()),
        T.StructField("rings", RINGS),
        T.StructField("area_km2", T.DoubleType()),
    ]
)

ATLAS = T.StructType(
    [
        T.StructField("huc", T.StringType()),
        T.StructField("loc", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("shape", T.DoubleType()),
        T.StructField("pmp", T.DoubleType()),
        T.StructField("atom_prob", T.DoubleType()),
        T.StructField("edition", T.StringType()),
    ]
)

FREQUENCY = T.StructType(
    [
        T.StructField("huc", T.StringType()),
        T.StructField("return_interval", T.DoubleType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("source", T.StringType()),
    ]
)

OBSERVATIONS = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("huc", T.StringType()),
        T.StructField("gauge", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("runoff", T.DoubleType()),
        T.StructField("unit", T.StringType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("params", STR_MAP),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("tags", STR_MAP),
    ]
)

REGISTRY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("tags", STR_MAP),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

DATASETS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("tile_version", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("tags", STR_MAP),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

STANDARD_TILES = T.StructType(
    [T.StructField("tile_id", T.LongType()), T.StructField("dims", T.ArrayType(T.IntegerType()))]
    + [T.StructField(name, T.ArrayType(T.FloatType())) for name in FLASH_LAYERS]
)

SCHEMAS = {
    "tiles": TILES,
    "boundaries": BOUNDARIES,
    "atlas": ATLAS,
    "frequency": FREQUENCY,
    "observations": OBSERVATIONS,
    "requests": REQUESTS,
    "points": POINTS,
    "runs": RUNS,
    "registry": REGISTRY,
    "datasets": DATASETS,
    "standard_tiles": STANDARD_TILES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
