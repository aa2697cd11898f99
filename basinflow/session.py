"""Session helpers: shared work folders, checkpointing and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a per-basin (or similarly small) side may have to be
# broadcast.  Per-basin tables hold one short row per watershed; a country has
# on the order of 10^5 watersheds, which stays far below this bound.
BROADCAST_MAX_ROWS = 2_000_000

# Layout version of stored artifacts; artifacts written by another layout are not reused.
ARTIFACT_LAYOUT = "layout-3"


def build_session(master: str = "local[*]", app: str = "basinflow", **conf) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, falls back to a folder under the SQL warehouse, which is
    where the session keeps managed tables, and registers it as the
    checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        ctx_dir = spark.sparkContext.getCheckpointDir()
        if ctx_dir:
            return ctx_dir
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_basinflow_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/basinflow/{job}/{run_id or uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops counting beyond)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven below the bound.

    Beyond the bound the frame is returned unchanged, so the join falls back
    to a shuffle join chosen by the optimizer.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def input_fingerprint(spark: SparkSession, root: str) -> str:
    """A key that changes when a table under ``root`` gets other files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = [(s.getPath().getName(), s.getModificationTime(), fs.getContentSummary(s.getPath()).getLength()) for s in fs.listStatus(path)]
    return hashlib.sha1(repr([root.rstrip("/"), *sorted(tables)]).encode()).hexdigest()[:16]


def artifact_dir(spark: SparkSession, root: str, *parts) -> str:
    """Folder for artifacts (selections, model banks) derived from the tables at ``root``.

    Artifacts are keyed by the input folder, the state of its tables and the
    parts given (for example a dataset version), so jobs that need a fitted
    model reuse the one already trained from the same inputs, and never one
    from tables that have changed since.
    """
    return "/".join([shared_dir(spark), "basinflow", "artifacts", ARTIFACT_LAYOUT, input_fingerprint(spark, root), *[str(p) for p in parts]])
