"""Best-run choice and model registration on a run log built by the test (ids are made up)."""

from __future__ import annotations

import datetime as dt

from basinflow.operators import registry as reg
from basinflow.sources.tables import REGISTRY, RUNS

T0 = dt.datetime(2025, 1, 1)


def _run(run_id, exp, status, f1):
    metrics = None if f1 is None else {"F1 score": f1}
    return (run_id, exp, status, T0, T0, {}, metrics, {"flood_type": "flash"})


def test_best_run_ties_and_filters(spark):
    runs = spark.createDataFrame(
        [
            _run("b2", "FloodModel_Flash_1", "Completed", 0.7),
            _run("a1", "FloodModel_Flash_1", "Completed", 0.7),
            _run("a1", "FloodModel_Flash_1", "Completed", 0.7),  # logged twice
            _run("c3", "FloodModel_Flash_1", "Failed", 0.9),
            _run("d4", "FloodModel_Flash_2", "Completed", float("nan")),
            _run("e5", "FloodModel_Flash_2", "Completed", 0.0),
            _run("f6", "floodmodel_flash_3", "Completed", 0.5),
            _run("g7", "FloodModel_Flash_4", "Running", None),
        ],
        RUNS,
    )
    best = {r.name: r.run_id for r in reg.best_runs(runs).collect()}
    assert best == {"FloodModel_Flash_1": "a1"}


def test_registration_actions_and_rerun(spark):
    runs = spark.createDataFrame(
        [_run("a1", "FloodModel_Flash_1", "Completed", 0.7), _run("b2", "FloodModel_Flash_2", "Completed", 0.6),
         _run("c3", "FloodModel_Flash_3", "Completed", 0.6)],
        RUNS,
    )
    registry = spark.createDataFrame(
        [("FloodModel_Flash_2", 1, "zz", {}, T0), ("FloodModel_Flash_3", 1, "x", {}, T0),
         ("FloodModel_Flash_3", 2, "c3", {}, T0)],
        REGISTRY,
    )
    decisions, new_rows = reg.register_best_models(runs, registry)
    got = {r.name: (r.action, r.version) for r in decisions.collect()}
    assert got == {"FloodModel_Flash_1": ("new", 1), "FloodModel_Flash_2": ("promoted", 2),
                   "FloodModel_Flash_3": ("kept", 2)}
    added = new_rows.collect()
    assert {(r.name, r.version, r.run_id) for r in added} == {("FloodModel_Flash_1", 1, "a1"),
                                                               ("FloodModel_Flash_2", 2, "b2")}
    assert all(r.tags == {"flood_type": "flash"} for r in added)
    again, more = reg.register_best_models(runs, registry.unionByName(new_rows))
    assert {r.action for r in again.collect()} == {"kept"}
    assert more.count() == 0


def test_deployable_models_excludes_riverine_case_sensitively(spark):
    registry = spark.createDataFrame(
        [("FloodModel_Flash_1", 1, "a", {}, T0), ("FloodModel_Flash_1", 2, "b", {}, T0),
         ("FloodModel_Riverine_1", 1, "c", {}, T0), ("floodmodel_riverine_1", 1, "d", {}, T0)],
        REGISTRY,
    )
    got = {r.name: (r.version, r.run_id) for r in reg.deployable_models(registry).collect()}
    assert got == {"FloodModel_Flash_1": (2, "b"), "floodmodel_riverine_1": (1, "d")}
