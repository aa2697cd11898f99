"""Jobs over the run log and the model registry."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from basinflow.operators import registry as reg
from basinflow.session import artifact_dir, checkpoint, path_exists
from basinflow.sources.tables import REGISTRY, read_table


def deployable_models(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every registered model that may be deployed (not riverine)."""
    return reg.deployable_models(read_table(spark, root, "registry"))


def model_bank_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per flood type and depth 1 to 10: latest model, its run status and F1, or missing."""
    return reg.model_bank_coverage(spark, read_table(spark, root, "runs"), read_table(spark, root, "registry"))


def register_best_models(
    spark: SparkSession,
    root: str,
    registry_dir: str | None = None,
    prefix: str = reg.MODEL_PREFIX,
    metric: str = "F1 score",
) -> DataFrame:
    """Register each experiment's best completed run when it differs from the latest version.

    The registry lives in ``registry_dir`` (a Parquet table); when the
    folder has no table yet it starts from the registry under ``root``.
    New versions are appended, so a rerun finds its own versions and
    registers nothing new.  Without ``registry_dir`` the given registry decides,
    and new versions are kept in one folder per input, each appended once.
    """
    if registry_dir is None:
        added = artifact_dir(spark, root, "registry", prefix, metric.replace(" ", "_"))
        decisions, new_rows = reg.register_best_models(read_table(spark, root, "runs"), read_table(spark, root, "registry"), prefix, metric)
        if not path_exists(spark, f"{added}/_SUCCESS"):
            new_rows.write.mode("overwrite").parquet(added)
        return decisions
    try:
        registry = spark.read.schema(REGISTRY).parquet(registry_dir)
        registry.limit(1).count()
        seeded = True
    except AnalysisException:
        registry = read_table(spark, root, "registry")
        seeded = False
    # Freeze the registry as read, so the decisions do not change once the
    # new versions are appended to the same folder.
    registry = checkpoint(registry)
    decisions, new_rows = reg.register_best_models(read_table(spark, root, "runs"), registry, prefix, metric)
    if not seeded:
        registry.write.mode("append").parquet(registry_dir)
    new_rows.write.mode("append").parquet(registry_dir)
    return decisions


# DuckDB reference SQL over the input tables (registered as views by name).

DEPLOYABLE_MODELS_SQL = """
SELECT name, max(version) AS version, arg_max(run_id, version) AS run_id,
       arg_max(registered_at, version) AS registered_at
FROM registry WHERE NOT contains(name, 'Riverine') GROUP BY name
"""

MODEL_BANK_COVERAGE_SQL = """
WITH wanted AS (
    SELECT ft AS flood_type, CAST(d AS INTEGER) AS runoff_depth, 'FloodModel_' || ft || '_' || d AS name
    FROM (VALUES ('Flash'), ('Riverine')) f(ft), range(1, 11) r(d)
),
latest AS (SELECT name, max(version) AS version, arg_max(run_id, version) AS run_id FROM registry GROUP BY name),
runs1 AS (SELECT DISTINCT ON (run_id) run_id, status, metrics['F1 score'] AS f1 FROM runs)
SELECT w.flood_type, w.runoff_depth, w.name, l.version, l.run_id, r.status AS run_status, r.f1,
       CASE WHEN l.version IS NULL THEN 'missing' WHEN r.run_id IS NULL THEN 'orphan' ELSE 'ok' END AS state
FROM wanted w LEFT JOIN latest l USING (name) LEFT JOIN runs1 r ON r.run_id = l.run_id
"""
