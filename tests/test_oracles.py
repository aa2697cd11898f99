"""Queries compared with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import pytest

from basinflow.layers import ALL_LAYERS, FLASH_LAYERS
from basinflow.operators.features import interaction_names, square_names
from basinflow.plans import cells, extremes, registry, requests, tiles
from tests.conftest import duckdb_result, rows_of

CASES = [
    ("list_basins", tiles.list_basins, tiles.BASINS_WITH_ORIGIN_SQL, ["tiles"], ["huc"]),
    ("basin_dims", tiles.basin_dims, tiles.BASIN_DIMS_SQL, ["tiles"], ["huc", "rows", "cols"]),
    ("tile_sizes", tiles.tile_sizes, tiles.NOMINAL_TILE_SIZE_SQL, ["tiles"], ["huc", "tile_rows", "tile_cols"]),
    ("row_extent", tiles.row_extent, tiles.ROW_EXTENT_SQL, ["tiles"],
     ["huc", "row_choices", "lat_range", "lat_dim", "crs"]),
    ("column_extent", tiles.column_extent, tiles.COLUMN_EXTENT_SQL, ["tiles"],
     ["huc", "column_choices", "long_range", "long_dim", "crs"]),
    ("basin_bounds", tiles.basin_bounds, tiles.BASIN_BOUNDS_SQL, ["tiles"],
     ["huc", "min_x", "max_x", "min_y", "max_y", "centre_x", "centre_y", "crs"]),
    ("flood_cells_by_return_interval", cells.flood_cells_by_return_interval, cells.FLOOD_CELLS_AT_TEN_YEARS_SQL,
     ["tiles"], ["huc", "n_cells", "n_flooded", "mean_twi"]),
    ("flood_area_by_runoff", cells.flood_area_by_runoff, cells.FLOODED_SHARE_BY_DEPTH_SQL, ["tiles"],
     ["huc", "runoff_depth", "n_valid", "n_flooded", "share"]),
    ("gev_truncation", extremes.gev_truncation, extremes.TRUNCATION_CONSTANT_SQL, ["atlas"], ["huc", "k"]),
    ("return_period", extremes.return_period, extremes.RETURN_PERIOD_AT_DEPTH_SQL, ["frequency", "atlas"],
     ["huc", "return_interval", "depth", "return_period"]),
    ("gev_initial_guess", extremes.gev_initial_guess, extremes.WEIGHTED_DEPTH_SQL, ["frequency"],
     ["huc", "n_intervals", "a", "loc0", "loc_lo", "loc_hi"]),
    ("current_observations", extremes.current_observations, extremes.CURRENT_OBSERVATIONS_SQL,
     ["observations", "boundaries"], ["obs_id", "huc", "gauge", "runoff_in", "valid", "n_versions"]),
    ("runoff_annual_maxima", extremes.runoff_annual_maxima, extremes.ANNUAL_MAXIMA_SQL,
     ["observations", "boundaries", "atlas"], ["huc", "year", "n_obs", "max_runoff_in", "max_obs_id", "return_period"]),
    ("gev_density", extremes.gev_density, extremes.GEV_DENSITY_AT_DEPTH_SQL, ["frequency", "atlas"],
     ["huc", "return_interval", "depth", "density"]),
    ("gev_probability", extremes.gev_probability, extremes.GEV_PROBABILITY_AT_DEPTH_SQL, ["frequency", "atlas"],
     ["huc", "return_interval", "depth", "probability"]),
    ("gev_quantile", extremes.gev_quantile, extremes.GEV_DEPTH_AT_INTERVAL_SQL, ["frequency", "atlas"],
     ["huc", "return_interval", "p", "depth"]),
    ("gev_fit_error", extremes.gev_fit_error, extremes.FIT_ERROR_OF_ATLAS_SQL, ["frequency", "atlas"],
     ["huc", "n_intervals", "error"]),
    ("route_runoff", requests.route_runoff, requests.ROUTED_RUNOFF_SQL, ["requests"],
     ["request_id", "runoff", "runoff_depth", "status"]),
    ("label_by_runoff", cells.label_by_runoff, cells.RUNOFF_LABEL_SQL, ["tiles"], ["huc", "pos", "label"]),
    ("train_test_split", cells.train_test_split, cells.SEEDED_SPLIT_SQL, ["tiles"], ["huc", "pos", "part"]),
    ("read_tiles", tiles.read_tiles, tiles.STORED_TILE_COUNTS_SQL, ["tiles"],
     ["huc", "idx_0", "idx_1", "version", "crs", "n_cells", "n_values"]),
    ("read_snapshot", tiles.read_snapshot, tiles.LATEST_SNAPSHOT_SQL, ["tiles"],
     ["huc", "idx_0", "idx_1", "version", "dims", "resolved_version"]),
    ("snapshot_changes", tiles.snapshot_changes, tiles.SNAPSHOT_CHANGES_SQL, ["tiles"],
     ["huc", "version_from", "version_to", "change", "n_tiles_from", "n_tiles_to"]),
    ("observation_return_periods", extremes.observation_return_periods, extremes.OBSERVATION_RETURN_PERIOD_SQL,
     ["observations", "boundaries", "atlas"], ["obs_id", "huc", "runoff_in", "probability", "return_period"]),
    ("model_bank_coverage", registry.model_bank_coverage, registry.MODEL_BANK_COVERAGE_SQL, ["runs", "registry"],
     ["flood_type", "runoff_depth", "name", "version", "run_id", "run_status", "f1", "state"]),
    ("basin_boundary", requests.basin_boundary, requests.REQUESTED_BOUNDARIES_SQL, ["requests", "boundaries"],
     ["huc", "status", "epsg"]),
    ("buffer_cells", cells.buffer_cells, cells.BUFFER_CELLS_SQL, ["tiles"], ["huc", "pos", "elevation"]),
    ("confusion_metrics", cells.confusion_metrics, cells.HEATMAP_CONFUSION_SQL, ["tiles"],
     ["huc", "tp", "fp", "tn", "fn", "tpr", "fpr", "precision", "recall", "f1"]),
    ("label_by_return_interval", cells.label_by_return_interval, cells.RETURN_INTERVAL_LABEL_SQL, ["tiles"],
     ["huc", "pos", "label"]),
    ("drop_buffer_cells", cells.drop_buffer_cells, cells.DATA_CELLS_SQL, ["tiles"], ["huc", "pos", *ALL_LAYERS]),
    ("interactions", cells.interactions, cells.PAIRWISE_PRODUCTS_SQL, ["tiles"],
     ["huc", "pos", *interaction_names(FLASH_LAYERS)]),
    ("squares", cells.squares, cells.LAYER_SQUARES_SQL, ["tiles"], ["huc", "pos", *square_names(FLASH_LAYERS)]),
    ("explode_tile", tiles.explode_tile, tiles.TILE_ELEMENTS_SQL, ["tiles"],
     ["huc", "idx_0", "idx_1", "local_pos", *FLASH_LAYERS]),
    ("cell_coordinates", tiles.cell_coordinates, tiles.CELL_CENTRES_SQL, ["tiles"], ["huc", "pos", "x", "y", "crs"]),
    ("select_tile", requests.select_tile, tiles.REQUESTED_TILES_SQL, ["tiles", "requests"],
     ["huc", "idx_0", "idx_1", "version", "dims"]),
    ("frequency_curve", extremes.frequency_curve, extremes.FREQUENCY_CURVE_SQL, ["atlas"],
     ["huc", "i", "depth", "density", "return_period"]),
    ("expand_tiles", tiles.expand_tiles, cells.EXPANDED_CELLS_SQL, ["tiles"],
     ["huc", "row", "col", "pos", "rows", "cols", *ALL_LAYERS]),
    ("build_features", cells.build_features, cells.FEATURE_TABLE_SQL, ["tiles"],
     ["huc", "pos", "rows", "cols", *FLASH_LAYERS, "heatmap_pluvial", *interaction_names(FLASH_LAYERS),
      *square_names(FLASH_LAYERS)]),
    ("restore_buffer_cells", cells.restore_buffer_cells, cells.FULL_FEATURE_TABLE_SQL, ["tiles"],
     ["huc", "pos", "is_buffer", *FLASH_LAYERS, "heatmap_pluvial", *interaction_names(FLASH_LAYERS),
      *square_names(FLASH_LAYERS)]),
    ("layer_grid", tiles.layer_grid, cells.TWI_ROWS_SQL, ["tiles"], ["huc", "row", "values"]),
    ("basin_catalogue", tiles.basin_catalogue, tiles.CATALOGUE_SQL, ["tiles"],
     ["huc", "has_origin", "row_choices", "lat_range", "lat_dim", "column_choices", "long_range", "long_dim", "crs"]),
    ("deployable_models", registry.deployable_models, registry.DEPLOYABLE_MODELS_SQL, ["registry"],
     ["name", "version", "run_id"]),
    ("top_requested_basins", requests.top_requested_basins, requests.TOP_REQUESTED_BASINS_SQL, ["requests"],
     ["rank", "huc", "n_requests", "share"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,tables,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, job, sql, tables, columns):
    root = f"{data_dir}/{scale}"
    got = job(spark, root).toPandas()
    want = duckdb_result(root, sql, tables)
    assert rows_of(got, columns) == rows_of(want, columns)


def test_flagship_on_odd_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    got = cells.flood_cells_by_return_interval(spark, root).toPandas()
    want = duckdb_result(root, cells.FLOOD_CELLS_AT_TEN_YEARS_SQL, ["tiles"])
    cols = ["huc", "n_cells", "n_flooded", "mean_twi"]
    assert rows_of(got, cols) == rows_of(want, cols)
