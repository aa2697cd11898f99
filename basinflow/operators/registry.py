"""Experiment runs and the model registry as tables.

Runs are logged fits with a status, parameters, metrics and tags; the
registry holds numbered versions of named models, each pointing at a run.
All choices ("best run", "latest version") are aggregates with an explicit
tie-break, computed partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinflow.layers import BANK_DEPTHS
from basinflow.session import small_side

FLOOD_TYPES = ["Flash", "Riverine"]
MODEL_PREFIX = "FloodModel"


def model_name(flood_type: str, depth: int) -> str:
    """Registered name of the model for a flood type and whole runoff depth."""
    return f"{MODEL_PREFIX}_{flood_type}_{depth}"


def unique_runs(runs: DataFrame) -> DataFrame:
    """Runs logged twice count once (rows with one run_id are copies)."""
    return runs.dropDuplicates(["run_id"])


def latest_versions(registry: DataFrame) -> DataFrame:
    """Per model name: its greatest version with that version's run and time."""
    latest = registry.groupBy("name").agg(
        F.max_by(F.struct("version", "run_id", "registered_at", "tags"), "version").alias("l")
    )
    return latest.select("name", "l.version", "l.run_id", "l.registered_at", "l.tags")


def deployable_models(registry: DataFrame, excluded: str = "Riverine") -> DataFrame:
    """Latest version of each model whose name does not contain ``excluded`` (case-sensitive)."""
    kept = registry.where(~F.col("name").contains(excluded))
    return latest_versions(kept).select("name", "version", "run_id", "registered_at")


def best_runs(runs: DataFrame, prefix: str = MODEL_PREFIX, metric: str = "F1 score") -> DataFrame:
    """Per experiment whose name contains ``prefix``: the best completed run by ``metric``.

    A run qualifies when completed with the metric present, not NaN and
    above 0.  The highest value wins; ties go to the smallest run_id.
    """
    value = F.col("metrics")[metric]
    ok = (
        F.col("experiment").contains(prefix)
        & (F.col("status") == "Completed")
        & value.isNotNull()
        & ~F.isnan(value)
        & (value > 0)
    )
    qualified = unique_runs(runs).where(ok).select("experiment", "run_id", "tags", value.alias("metric_value"))
    best = qualified.groupBy("experiment").agg(
        F.min_by(F.struct("run_id", "metric_value", "tags"), F.struct(-F.col("metric_value"), F.col("run_id"))).alias(
            "b"
        )
    )
    return best.select(F.col("experiment").alias("name"), "b.run_id", "b.metric_value", "b.tags")


def register_best_models(
    runs: DataFrame, registry: DataFrame, prefix: str = MODEL_PREFIX, metric: str = "F1 score"
) -> tuple[DataFrame, DataFrame]:
    """Decide, per experiment with a best run, whether to register a new model version.

    Returns ``(decisions, new_versions)``: one decision per experiment
    (``new``, ``promoted`` or ``kept``) and the registry rows to append,
    which copy the run's tags.
    """
    best = best_runs(runs, prefix, metric)
    latest = small_side(
        latest_versions(registry).select("name", F.col("version").alias("latest"), F.col("run_id").alias("latest_run"))
    )
    joined = best.join(latest, "name", "left")
    action = (
        F.when(F.col("latest").isNull(), F.lit("new"))
        .when(F.col("latest_run") != F.col("run_id"), F.lit("promoted"))
        .otherwise(F.lit("kept"))
    )
    version = F.when(F.col("latest").isNull(), F.lit(1)).when(action == "promoted", F.col("latest") + 1).otherwise(
        F.col("latest")
    )
    decided = joined.select(
        "name", "run_id", "metric_value", "tags", action.alias("action"), version.cast("int").alias("version")
    )
    decisions = decided.select("name", "run_id", "metric_value", "action", "version")
    new_rows = decided.where(F.col("action") != "kept").select(
        "name", "version", "run_id", "tags", F.current_timestamp().alias("registered_at")
    )
    return decisions, new_rows


def model_bank_coverage(spark, runs: DataFrame, registry: DataFrame) -> DataFrame:
    """For each flood type and bank depth: latest registered model, its run status and F1."""
    wanted = spark.createDataFrame(
        [(t, d, model_name(t, d)) for t in FLOOD_TYPES for d in BANK_DEPTHS],
        "flood_type string, runoff_depth int, name string",
    )
    latest = latest_versions(registry.join(F.broadcast(wanted.select("name")), "name", "left_semi"))
    run_info = unique_runs(runs).select(
        "run_id", F.col("status").alias("run_status"), F.col("metrics")["F1 score"].alias("f1"), F.lit(True).alias("_run")
    )
    joined = (
        F.broadcast(wanted)
        .join(latest.select("name", "version", "run_id"), "name", "left")
        .join(run_info, "run_id", "left")
    )
    state = (
        F.when(F.col("version").isNull(), F.lit("missing"))
        .when(F.col("_run").isNull(), F.lit("orphan"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "flood_type", "runoff_depth", "name", "version", "run_id", "run_status", "f1", state.alias("state")
    )
