"""Sinks: Parquet tables that keep existing output, GeoJSON lines, file manifests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinflow.session import path_exists

log = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str, overwrite: bool = False, partition_by=()) -> str:
    """Write ``df`` as Parquet at ``path``; an existing table is kept unless ``overwrite``.

    Returns ``'written'`` or ``'skipped'``; a skipped write is logged.
    """
    if not overwrite and path_exists(df.sparkSession, path):
        log.warning("table exists at %s; skipped writing (pass overwrite=True to replace it)", path)
        return "skipped"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return "written"


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row (for example one GeoJSON feature per line)."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def _listed(spark: SparkSession, path: str, kind: str) -> list[str]:
    """Names of what lies directly under ``path`` and is a ``kind`` (File or Directory); an error if ``path`` does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(folder) if getattr(s, f"is{kind}")()]


def file_manifest(spark: SparkSession, folder: str, extension: str = ".tif") -> DataFrame:
    """Files that lie directly in ``folder`` and have exactly this extension: name, path.

    The extension, given with its dot, runs from the last dot of a name to its end; a name whose
    only dot comes first has none.  Upper and lower case differ.  Hidden and empty
    files count, subfolders do not.
    """
    names = [n for n in _listed(spark, folder, "File") if n.rfind(".") > 0 and n[n.rfind(".") :] == extension]
    return spark.createDataFrame([(n, f"{folder.rstrip('/')}/{n}") for n in names], "name string, path string")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; an error if ``path`` does not exist."""
    return _listed(spark, path, "Directory")
