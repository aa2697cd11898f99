"""Training jobs on the smallest test tables, with counts worked out in Python, and on planted data."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict
from statistics import mean, stdev

import pytest
from basinflow.operators.features import fold_of
from basinflow.plans import tiles as tile_plans
from basinflow.plans import training
from basinflow.sources.tables import read_table


def _known(values):
    return all(v is not None and not math.isnan(v) for v in values)


def _is_test(r, seed=1):
    return int(hashlib.md5(f"{seed}:{r.huc}:{r.pos}".encode()).hexdigest()[:8], 16) % 100 >= 95


@pytest.fixture(scope="module")
def cells(spark, data_dir):
    """Complete flash training cells."""
    table, _ = training.training_table(spark, f"{data_dir}/sf0.001", "flash_data")
    return [r for r in table.collect() if _known(r[2:])]


def test_dataset_reads_the_tiles_of_its_latest_version(spark, sf001):
    datasets = [d for d in read_table(spark, sf001, "datasets").collect() if d.name == "riverine_data"]
    latest = max(datasets, key=lambda d: d.version)
    stored = {(t.huc, t.idx_0, t.idx_1, t.version) for t in read_table(spark, sf001, "tiles").select("huc", "idx_0", "idx_1", "version").collect()}
    newest = defaultdict(int)
    for huc, _, _, version in stored:
        if version <= latest.tile_version:
            newest[huc] = max(newest[huc], version)
    rows = tile_plans.read_dataset(spark, sf001, "riverine_data").collect()
    assert Counter((r.huc, r.idx_0, r.idx_1, r.version) for r in rows) == Counter(t for t in stored if t[3] == newest[t[0]])
    assert all((r.dataset_version, r.tile_version, r.tags) == (latest.version, latest.tile_version, latest.tags) for r in rows)
    with pytest.raises(ValueError, match="unknown dataset"):
        tile_plans.read_dataset(spark, sf001, "Riverine_data ")


def test_projection_keeps_the_label_and_features_only(spark, sf001, cells):
    projected = training.project_features(spark, sf001)
    assert projected.columns == ["label", *training.dataset_meta(spark, sf001)["features"]] and len(projected.columns) == 55
    assert Counter(r.twi_2 for r in projected.collect()) == Counter(r.twi_2 for r in cells)


def test_features_are_standardized_by_the_training_part(spark, sf001, cells):
    train = [r.twi for r in cells if not _is_test(r)]
    centre, spread = mean(train), stdev(train)
    got = {(r.huc, r.pos): (r.part, r.twi) for r in training.standardize(spark, sf001).select("huc", "pos", "part", "twi").collect()}
    assert got == {(r.huc, r.pos): ("test" if _is_test(r) else "train", pytest.approx((r.twi - centre) / spread, abs=1e-9)) for r in cells}


def test_bank_counts_and_logged_runs(spark, sf001, cells):
    rows = {r.runoff_depth: r for r in training.train_model_bank(spark, sf001).collect()}
    for depth in range(1, 11):
        labels = {part: [r.label_source < depth for r in cells if _is_test(r) == part] for part in (False, True)}
        r = rows.pop(depth)
        assert (r.n_train, r.pos_train, r.n_test, r.pos_test) == (len(labels[False]), sum(labels[False]), len(labels[True]), sum(labels[True]))
        run = spark.read.parquet(f"{training.trained_bank(spark, sf001)}/runs").where(f"run_id = '{r.run_id}'").first()
        assert (run.experiment, run.status, run.tags["runoff"], run.params["threshold"]) == (f"FloodModel_Flash_{depth}", "Completed", str(depth), "0.5")
        assert run.metrics.get("AUC test") == r.auc_test
    assert not rows


def test_global_importance_is_the_mean_attribution(spark, sf001):
    sizes = defaultdict(list)
    for r in training.shap_local(spark, sf001).collect():
        sizes[r.feature].append(abs(r.phi))
    got = sorted(training.shap_global(spark, sf001).collect(), key=lambda r: r["rank"])
    want = sorted(((-mean(v), f) for f, v in sizes.items()))
    assert [(r.feature, r["rank"]) for r in got] == [(f, i) for i, (_, f) in enumerate(want, 1)]
    assert [r.importance for r in got] == pytest.approx([-v for v, _ in want])
