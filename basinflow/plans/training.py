"""Training jobs: training sets, standardization, feature selection, the model bank,
tuning and attributions.

Fitted artifacts (the training table, the feature selection and the model
bank) are written under the shared folder, keyed by the input folder and
the dataset version, so scoring jobs load the bank trained from the same
inputs instead of refitting it.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basinflow.functions import gev
from basinflow.functions.nodata import has_data
from basinflow.layers import BANK_DEPTHS
from basinflow.operators import features as feat
from basinflow.operators import models, selection
from basinflow.operators.raster import expand_tiles
from basinflow.plans.tiles import dataset_layers, resolve_dataset
from basinflow.session import artifact_dir, path_exists, small_side, work_dir
from basinflow.sources.tables import read_table
from basinflow.sources.tiles import snapshot_tiles

KEYS = ["huc", "pos"]
DROP_FROM_FEATURES = ["huc", "pos", "row", "col", "rows", "cols", "label_source", "part"]


def _flood_type(name: str, tags: dict) -> str:
    ft = (tags.get("flood_type") or "").strip().lower()
    return ft or ("riverine" if "riverine" in name else "flash")


def training_columns(layers) -> list[str]:
    """Feature columns of a training table: layers, then pairwise products and squares."""
    return list(layers) + feat.crossed_names(layers)


def dataset_meta(spark: SparkSession, root: str, name: str = "flash_data") -> dict:
    """A dataset's latest version with its layers, flood type, label source and feature names."""
    ds = resolve_dataset(spark, root, name)
    layers = dataset_layers(ds["tags"])
    flood_type = _flood_type(name, ds["tags"])
    source = ds["tags"].get("label") or ("heatmap_riverine" if flood_type == "riverine" else "threshold_runoff")
    return {**ds, "name": name, "layers": layers, "flood_type": flood_type, "label_source": source,
            "features": training_columns(layers)}


def training_set(spark: SparkSession, root: str, name: str = "flash_data") -> tuple[DataFrame, dict]:
    """Cells of a named dataset with label, label source and crossed features (not written)."""
    meta = dataset_meta(spark, root, name)
    layers, flood_type, source = meta["layers"], meta["flood_type"], meta["label_source"]
    tiles, _ = snapshot_tiles(spark, root, meta["tile_version"])
    cells = feat.drop_buffer_cells(expand_tiles(tiles, list(dict.fromkeys([*layers, source]))), layers)
    if flood_type == "riverine":
        v = F.col(source).cast("double")
        label = F.when(has_data(v) & (v > 0.01), F.lit(1)).otherwise(F.lit(0))
    else:
        label = feat.runoff_label(source, 4.0)
    derived = {**feat.interaction_columns(layers), **feat.square_columns(layers)}
    out = cells.select(
        "huc",
        "pos",
        label.alias("label"),
        F.col(source).cast("float").alias("label_source"),
        *[F.col(c).cast("float").alias(c) for c in layers],
        *[e.alias(n) for n, e in derived.items()],
    )
    return out, meta


def _training_schema(feature_names) -> T.StructType:
    return T.StructType(
        [
            T.StructField("huc", T.StringType()),
            T.StructField("pos", T.LongType()),
            T.StructField("label", T.IntegerType()),
            T.StructField("label_source", T.FloatType()),
        ]
        + [T.StructField(f, T.FloatType()) for f in feature_names]
    )


def write_training_set(df: DataFrame, out_dir: str) -> None:
    """Write a training table partitioned by basin."""
    df.write.mode("overwrite").partitionBy("huc").parquet(out_dir)


def read_training_set(spark: SparkSession, path: str, feature_names) -> DataFrame:
    schema = _training_schema(feature_names)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def build_training_set(spark: SparkSession, root: str, name: str = "flash_data", out_dir: str | None = None):
    """Build a named dataset's training table, write it partitioned by basin and return it as written."""
    df, meta = training_set(spark, root, name)
    out = out_dir or work_dir(spark, f"training_{name}")
    write_training_set(df, out)
    return read_training_set(spark, out, meta["features"])


def stored_cells(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, dict]:
    """The layers, labels and ``complete`` of a dataset version's training cells, written once and reused.

    ``complete`` tells whether a cell has a value in every column of the training table.  Crossed
    features follow from the layers, so they are worked out where they are needed.
    """
    meta = dataset_meta(spark, root, name)
    path = artifact_dir(spark, root, "training", name, f"v{meta['version']}")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        df = training_set(spark, root, name)[0].select("huc", "pos", "label", "label_source", *meta["layers"])
        complete = feat.is_complete(df) & feat.crossed_complete(meta["layers"])
        df.withColumn("complete", complete).write.mode("overwrite").parquet(path)
    schema = _training_schema(meta["layers"]).add("complete", T.BooleanType())
    return spark.read.schema(schema).parquet(path), meta


def crossed(cells: DataFrame, layers) -> DataFrame:
    """Training table columns of stored cells."""
    derived = {**feat.interaction_columns(layers), **feat.square_columns(layers)}
    return cells.select("huc", "pos", "label", "label_source", *layers, *[e.alias(n) for n, e in derived.items()])


def training_table(spark: SparkSession, root: str, name: str = "flash_data") -> tuple[DataFrame, dict]:
    """The training table of a dataset version."""
    cells, meta = stored_cells(spark, root, name)
    return crossed(cells, meta["layers"]), meta


def complete_table(spark: SparkSession, root: str, name: str = "flash_data") -> tuple[DataFrame, dict]:
    """The rows of the training table with a value in every column."""
    cells, meta = stored_cells(spark, root, name)
    return crossed(cells.where("complete"), meta["layers"]), meta


def drop_incomplete(spark: SparkSession, root: str, name: str = "flash_data") -> DataFrame:
    """Training rows with a value in every column."""
    return complete_table(spark, root, name)[0]


def project_features(spark: SparkSession, root: str, name: str = "flash_data") -> DataFrame:
    """Label and feature columns only: no key or label source becomes a feature."""
    df = drop_incomplete(spark, root, name)
    return df.select(*[c for c in df.columns if c not in DROP_FROM_FEATURES])


def standardize(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """Training features standardized with the training part's mean and sample deviation."""
    df = drop_incomplete(spark, root, "flash_data")
    names = [c for c in df.columns if c not in DROP_FROM_FEATURES and c != "label"]
    with_part = df.select("huc", "pos", feat.split_part(seed).alias("part"), "label", *names)
    return selection.standardize(with_part, names)


# -------------------------------------------------------------- selection

SELECTION_SCHEMA = "flood_type string, position int, feature string, reg_param double, seed int"
PATH_SCHEMA = "stage string, reg_param double, feature string, coef double"


def _selection_dir(spark, root, meta, top_num, seed, kind="selection"):
    return artifact_dir(spark, root, kind, meta["name"], f"v{meta['version']}", f"top{top_num}_seed{seed}")


def feature_selection(spark: SparkSession, root: str, name: str = "flash_data", top_num: int = 7, seed: int = 1):
    """Select features for a dataset, saving the selection with its seed and the coefficient path."""
    df, meta = complete_table(spark, root, name)
    out = _selection_dir(spark, root, meta, top_num, seed)
    if not path_exists(spark, f"{out}/selection/_SUCCESS"):
        factors = {feature: [layers] for feature, layers in feat.crossed_layers(meta["layers"]).items()}
        result = selection.select_features(df.where(feat.split_part(seed) == "train"), meta["features"], top_num, factors=factors)
        rows = [
            (meta["flood_type"], i + 1, f, result["reg_param"], seed) for i, f in enumerate(result["features"])
        ]
        spark.createDataFrame(result["path"], PATH_SCHEMA).write.mode("overwrite").parquet(f"{out}/path")
        spark.createDataFrame(rows, SELECTION_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{out}/selection")
    return spark.read.schema(SELECTION_SCHEMA).parquet(f"{out}/selection")


def select_features(spark: SparkSession, root: str, name: str = "flash_data", top_num: int = 7, seed: int = 1):
    """Elastic-net feature selection for one flood type, saved with its seed."""
    return feature_selection(spark, root, name, top_num, seed)


def selected_names(spark: SparkSession, root: str, name: str = "flash_data", top_num: int = 7, seed: int = 1):
    rows = feature_selection(spark, root, name, top_num, seed).orderBy("position").collect()
    return [r["feature"] for r in rows]


def select_polynomial_features(
    spark: SparkSession, root: str, degree: int = 3, top_num: int = 7, seed: int = 1
) -> DataFrame:
    """Selection over polynomial terms of the selected flash features."""
    df, meta = training_table(spark, root, "flash_data")
    base = selected_names(spark, root, "flash_data", top_num, seed)
    out = _selection_dir(spark, root, meta, top_num, seed, kind=f"polynomial_selection_d{degree}")
    if not path_exists(spark, f"{out}/_SUCCESS"):
        terms = {term: [(f,) for f in factors] for term, factors in feat.polynomial_terms(base, degree)}
        train = feat.drop_incomplete(df.select("huc", "pos", "label", *base)).where(feat.split_part(seed) == "train")
        result = selection.select_features(train, list(terms), top_num, factors=terms)
        rows = [(t, result["reg_param"], seed) for t in result["features"]]
        spark.createDataFrame(rows, "term string, reg_param double, seed int").coalesce(1).write.mode(
            "overwrite"
        ).parquet(out)
    return spark.read.schema("term string, reg_param double, seed int").parquet(out).select("term", "reg_param")


# ------------------------------------------------------------- model bank

BANK_SUMMARY_SCHEMA = (
    "runoff_depth int, run_id string, n_train bigint, n_test bigint, pos_train bigint, pos_test bigint, "
    "f1_test double, auc_test double, auc_train double, pr_auc_test double"
)
RUNS_SCHEMA = (
    "run_id string, experiment string, status string, started_at timestamp, ended_at timestamp, "
    "params map<string,string>, metrics map<string,double>, tags map<string,string>"
)


def bank_dir(spark: SparkSession, root: str, meta: dict, params: dict | None = None, top_num: int = 7, seed: int = 1) -> str:
    """Folder of a model bank; every setting that changes the models is part of its name."""
    settings = json.dumps({**models.settings(params), "top_num": top_num, "seed": seed}, sort_keys=True)
    key = hashlib.sha1(settings.encode()).hexdigest()[:16]
    return artifact_dir(spark, root, "model_bank", meta["name"], f"v{meta['version']}", key)


def model_path(bank: str, depth: int) -> str:
    """Where the model for one runoff depth is saved."""
    return f"{bank}/models/runoff_{depth}"


def fit_bank(spark: SparkSession, bank: str, meta: dict, cells: DataFrame, features: list[str], label, params: dict, seed: int) -> None:
    """Fit one classifier per runoff depth, and write the models, a run for each, the features and, last, the summary."""
    started = F.current_timestamp()
    fitted = models.train_bank(cells, features, BANK_DEPTHS, params, seed, label=label)
    summaries, runs = [], []
    for depth, (model, summary) in fitted.items():
        run_id = models.new_run_id()
        model.write().overwrite().save(model_path(bank, depth))
        summaries.append({**summary, "run_id": run_id})
        metric_map = {"F1 score": summary["f1_test"], "AUC test": summary["auc_test"], "AUC train": summary["auc_train"], "PR AUC": summary["pr_auc_test"]}
        runs.append(
            (
                run_id,
                f"FloodModel_{meta['flood_type'].capitalize()}_{depth}",
                "Completed",
                {**{k: str(v) for k, v in params.items()}, "features": ",".join(features)},
                {k: float(v) for k, v in metric_map.items() if v is not None},
                {"flood_type": meta["flood_type"], "runoff": str(depth), "seed": str(seed), "dataset_version": str(meta["version"])},
            )
        )
    runs_df = spark.createDataFrame(
        runs, "run_id string, experiment string, status string, params map<string,string>, "
        "metrics map<string,double>, tags map<string,string>"
    ).select("run_id", "experiment", "status", started.alias("started_at"), F.current_timestamp().alias("ended_at"),
             "params", "metrics", "tags")
    runs_df.write.mode("overwrite").parquet(f"{bank}/runs")
    spark.createDataFrame(list(enumerate(features, 1)), "position int, feature string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{bank}/features")
    # The summary is written last: its presence marks a complete bank.
    spark.createDataFrame(
        [tuple(s[c.split()[0]] for c in BANK_SUMMARY_SCHEMA.split(", ")) for s in summaries],
        BANK_SUMMARY_SCHEMA,
    ).coalesce(1).write.mode("overwrite").parquet(f"{bank}/summary")


def yearly_chances(atlas: DataFrame) -> DataFrame:
    """Per basin the yearly chance of more runoff than each whole depth of the bank: huc, chances (by depth, from 1).

    Basins whose distribution is not defined are left out.
    """
    k = gev.truncation_k("pmp", "loc", "scale", "shape")
    below = [gev.truncated_cdf(F.lit(float(d)), "loc", "scale", "shape", k) for d in BANK_DEPTHS]
    chances = F.array(*[F.greatest((1 - F.col("atom_prob")) * (1 - p), F.lit(0.0)) for p in below])
    return atlas.where(k.isNotNull()).select("huc", chances.alias("chances")).where(~F.exists("chances", lambda c: c.isNull()))


def riverine_label(depth: int) -> Column:
    """1 where the river floods the cell in more years than runoff exceeds ``depth`` inches."""
    return (F.col("label_source").cast("double") > F.col("chances")[depth - 1]).cast("int")


def trained_bank(spark: SparkSession, root: str, name: str = "flash_data", params: dict | None = None, top_num: int = 7, seed: int = 1) -> str:
    """The folder of a dataset's model bank, which is trained first if it is absent."""
    params = models.settings(params)
    cells, meta = complete_table(spark, root, name)
    bank = bank_dir(spark, root, meta, params, top_num, seed)
    if not path_exists(spark, f"{bank}/summary/_SUCCESS"):
        label = models.flash_label
        if meta["flood_type"] == "riverine":
            cells, label = cells.join(small_side(yearly_chances(read_table(spark, root, "atlas"))), "huc"), riverine_label
        fit_bank(spark, bank, meta, cells, selected_names(spark, root, name, top_num, seed), label, params, seed)
    return bank


def bank_summary(spark: SparkSession, bank: str) -> DataFrame:
    """Per depth the run, the rows and positives of each part, and how well the model does."""
    return spark.read.schema(BANK_SUMMARY_SCHEMA).parquet(f"{bank}/summary")


def train_model_bank(
    spark: SparkSession, root: str, params: dict | None = None, top_num: int = 7, seed: int = 1
) -> DataFrame:
    """Train one flash classifier per runoff depth 1 to 10, log each fit and save the bank."""
    return bank_summary(spark, trained_bank(spark, root, "flash_data", params, top_num, seed))


_LOADED_BANKS: dict[str, tuple[dict, list[str]]] = {}


def load_bank(
    spark: SparkSession, root: str, name: str = "flash_data", params: dict | None = None, top_num: int = 7, seed: int = 1
) -> tuple[dict[int, PipelineModel], list[str]]:
    """A dataset's model bank (trained first if absent) and its feature list.

    A bank is loaded once per process and reused, like a scoring service
    that loads its models at start-up.
    """
    bank = bank_dir(spark, root, dataset_meta(spark, root, name), params, top_num, seed)
    key = f"{spark.sparkContext.applicationId}:{bank}"
    if key in _LOADED_BANKS:
        return _LOADED_BANKS[key]
    trained_bank(spark, root, name, params, top_num, seed)
    rows = spark.read.schema("position int, feature string").parquet(f"{bank}/features").orderBy("position").collect()
    features = [r["feature"] for r in rows]
    with ThreadPoolExecutor(max_workers=len(BANK_DEPTHS)) as pool:
        models_ = list(pool.map(lambda d: PipelineModel.load(model_path(bank, d)), BANK_DEPTHS))
    loaded = (dict(zip(BANK_DEPTHS, models_)), features)
    _LOADED_BANKS[key] = loaded
    return loaded


def tune_classifier(spark: SparkSession, root: str, seed: int = 1, out_dir: str | None = None) -> DataFrame:
    """Cross-validated grid search per depth; each grid point is logged as a run."""
    cells, _ = complete_table(spark, root, "flash_data")
    rows = models.tune(cells, selected_names(spark, root, "flash_data", 7, seed), BANK_DEPTHS, seed)
    schema = (
        "runoff_depth int, reg_param double, elastic_net_param double, threshold double, mean_f1 double, best boolean"
    )
    result = spark.createDataFrame(
        [(r["runoff_depth"], r["reg_param"], r["elastic_net_param"], r["threshold"], r["mean_f1"], r["best"])
         for r in rows],
        schema,
    )
    runs = result.select(
        F.expr("uuid()").alias("run_id"),
        F.concat(F.lit("FloodModel_Flash_"), F.col("runoff_depth"), F.lit("_tuning")).alias("experiment"),
        F.lit("Completed").alias("status"),
        F.create_map(
            F.lit("regParam"), F.col("reg_param").cast("string"),
            F.lit("elasticNetParam"), F.col("elastic_net_param").cast("string"),
            F.lit("threshold"), F.col("threshold").cast("string"),
        ).alias("params"),
        F.create_map(F.lit("F1 score"), F.col("mean_f1")).alias("metrics"),
        F.create_map(F.lit("runoff"), F.col("runoff_depth").cast("string"), F.lit("seed"), F.lit(str(seed))).alias(
            "tags"
        ),
    )
    runs.write.mode("append").parquet(out_dir or work_dir(spark, "tuning_runs"))
    return result


def shap_local(spark: SparkSession, root: str, depth: int = 4, seed: int = 1) -> DataFrame:
    """Per test cell and feature: additive log-odds attribution of the depth model."""
    bank, features = load_bank(spark, root)
    cells = complete_table(spark, root, "flash_data")[0].withColumn("part", feat.split_part(seed))
    train = cells.where(F.col("part") == "train")
    test = cells.where(F.col("part") == "test")
    return models.linear_attributions(bank[depth], test, features, train)


def shap_global(spark: SparkSession, root: str, depth: int = 4, seed: int = 1) -> DataFrame:
    """Mean absolute attribution per feature over test cells, ranked."""
    from pyspark.sql import Window

    local = shap_local(spark, root, depth, seed)
    imp = local.groupBy("feature").agg(F.avg(F.abs("phi")).alias("importance"))
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc())).cast("int")
    return imp.withColumn("rank", rank)
