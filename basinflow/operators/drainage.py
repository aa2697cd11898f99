"""Slope, flow and streams, worked out tile by tile.

Elevation is cut anew into tiles with a margin of one cell, which is one shuffle
of the layer.  Each tile then knows the steepest way down from every cell and can
follow it inside the tile.  What crosses a border is a small graph: its nodes are
the border cells that water enters, and each leads to the one where the water enters
the next tile.  The graph is solved with joins, and its results go back to the tiles,
which finish their cells by themselves.  So only border cells are ever joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basinflow.operators.raster import basin_grid
from basinflow.session import checkpoint, small_side

TILE = 256  # rows and columns of a tile, unless asked otherwise
KEY = ["huc", "idx_0", "idx_1"]

# Neighbours in the order of their position: of equal drops the first one counts.
OFFSETS = np.array([(r, c) for r in (-1, 0, 1) for c in (-1, 0, 1) if (r, c) != (0, 0)])

CUT = pa.schema({"huc": pa.string(), "idx_0": pa.int32(), "idx_1": pa.int32(), "rows": pa.int64(), "cols": pa.int64(), "size": pa.int32(), "cells": pa.binary()})
ENTERED_TYPE = "huc string, pos long, next long, n long"
STREAM_TYPES = {"stream_pos": "long", "stream_e": "double", "stream_acc": "long", "stream_slope": "double"}
REACHED_TYPE = "huc string, threshold int, pos long, next long, path_m double, " + ", ".join(f"{k} {v}" for k, v in STREAM_TYPES.items())


def cut_with_margin(tiles: DataFrame, size: int = TILE, layer: str = "elevation") -> DataFrame:
    """One layer in tiles of ``size`` cells with a margin of one cell: key, rows and cols of the basin, size, cells.

    Each tile sends every new tile that it touches the part that lies there.
    ``cells`` holds 32-bit floats with NaN where the layer has no data.  Basins without
    tile (0,0) have no positions and are left out.
    """
    grid = small_side(basin_grid(tiles).where("has_origin").select("huc", "tile_rows", "tile_cols", "rows", "cols"))
    n = F.col("height") * F.col("width")
    filled = F.slice(F.concat(F.coalesce(layer, F.array()), F.array_repeat(F.lit(None).cast("float"), F.greatest(n - F.coalesce(F.size(layer), F.lit(0)), F.lit(0)))), 1, n)
    placed = tiles.join(grid, "huc").withColumns({"height": F.col("dims")[0], "width": F.col("dims")[1]}).select(
        "huc", "rows", "cols", "height", "width", filled.alias("values"),
        (F.col("idx_0").cast("long") * F.col("tile_rows")).alias("top"),
        (F.col("idx_1").cast("long") * F.col("tile_cols")).alias("left"),
    )
    touched = lambda start, length, end: F.explode(F.expr(f"sequence(int(greatest({start} - 1, 0) div {size}), int(least({start} + {length}, {end} - 1) div {size}))"))
    placed = placed.where("height > 0 AND width > 0 AND top < rows AND left < cols")
    placed = placed.withColumn("idx_0", touched("top", "height", "rows")).withColumn("idx_1", touched("left", "width", "cols"))
    inside = lambda start, length, idx: (
        F.greatest(F.lit(0), F.col(idx) * size - 1 - F.col(start)).cast("int"),
        F.least(F.col(length), (F.col(idx) + 1) * size + 1 - F.col(start)).cast("int"),
    )
    (r0, r1), (c0, c1) = inside("top", "height", "idx_0"), inside("left", "width", "idx_1")
    lines = F.flatten(F.transform(F.sequence(r0, r1 - 1), lambda r: F.slice("values", r * F.col("width") + c0 + 1, c1 - c0)))
    part = F.struct(
        (F.col("top") + r0 - F.col("idx_0") * size + 1).cast("int").alias("row"),
        (F.col("left") + c0 - F.col("idx_1") * size + 1).cast("int").alias("col"),
        (c1 - c0).alias("width"),
        F.when((r1 - r0 == F.col("height")) & (c1 - c0 == F.col("width")), F.col("values")).otherwise(lines).alias("values"),
    )
    parts = placed.groupBy(*KEY).agg(F.max("rows").alias("rows"), F.max("cols").alias("cols"), F.collect_list(part).alias("parts"))
    return parts.withColumn("size", F.lit(size)).mapInArrow(_assemble, from_arrow_schema(CUT))


def _shape(tile: dict) -> tuple[int, int]:
    return tuple(min(tile["size"], tile[length] - tile[idx] * tile["size"]) for idx, length in (("idx_0", "rows"), ("idx_1", "cols")))


def _assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile, parts in zip(batch.select([*KEY, "rows", "cols", "size"]).to_pylist(), batch["parts"]):
            height, width = _shape(tile)
            cells = np.full((height + 2, width + 2), np.nan, "<f4")
            rows, cols, widths = (parts.values.field(name).to_numpy() for name in ("row", "col", "width"))
            for row, col, part_width, values in zip(rows, cols, widths, parts.values.field("values")):
                block = values.values.to_numpy(zero_copy_only=False).reshape(-1, part_width)
                cells[row : row + len(block), col : col + part_width] = block[: height + 2 - row, : width + 2 - col]
            yield pa.RecordBatch.from_pylist([tile | {"cells": cells.tobytes()}], CUT)


class Flow:
    """The steepest way down from every cell of one tile; arrays hold the cells row by row.

    ``to`` is the next cell if it lies in the tile, and ``beyond`` its position in the
    basin if it lies in another; both are -1 elsewhere.
    """

    def __init__(self, tile: dict, h: float):
        self.huc = tile["huc"]
        self.shape = height, width = _shape(tile)
        around = np.frombuffer(tile["cells"], "<f4").astype(float).reshape(height + 2, width + 2)
        row, col = (x.ravel() for x in np.indices(self.shape))
        self.pos = (tile["idx_0"] * tile["size"] + row) * tile["cols"] + tile["idx_1"] * tile["size"] + col
        self.e = around[1:-1, 1:-1].ravel()
        self.known = ~np.isnan(self.e)
        lengths = h * np.sqrt((OFFSETS**2).sum(axis=1))
        drops = np.stack([(self.e - around[1 + r : 1 + r + height, 1 + c : 1 + c + width].ravel()) / d for (r, c), d in zip(OFFSETS, lengths)])
        drops[np.isnan(drops)] = 0
        steepest = drops.argmax(axis=0)
        self.slope = np.maximum(drops[steepest, np.arange(len(row))], 0)
        flows = self.slope > 0
        to_row, to_col = row + OFFSETS[steepest, 0], col + OFFSETS[steepest, 1]
        inside = (to_row >= 0) & (to_row < height) & (to_col >= 0) & (to_col < width)
        self.step = np.where(flows, lengths[steepest], 0)
        self.to = np.where(flows & inside, to_row * width + to_col, -1)
        self.to_pos = np.where(flows, self.pos + OFFSETS[steepest, 0] * tile["cols"] + OFFSETS[steepest, 1], -1)
        self.beyond = np.where(inside, -1, self.to_pos)
        self.on_border = self.known & ((row == 0) | (row == height - 1) | (col == 0) | (col == width - 1))

    def accumulate(self, entered: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """Cells that drain through each cell, itself included; ``entered`` counts those of other tiles by position."""
        total, to = self.known.astype(float), self.to.copy()
        if entered is not None:
            total[self.cells_at(entered["pos"])] += entered["n"]
        moving = np.flatnonzero(to >= 0)
        while len(moving):  # every round doubles the steps that are taken
            total += np.bincount(to[moving], total[moving], len(total))
            to[moving] = to[to[moving]]
            moving = moving[to[moving] >= 0]
        return total.astype(np.int64)

    def follow(self, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first cell on each cell's way down where it stops or leaves the tile, and the length of the way."""
        halts = stop | (self.to < 0)
        end, length = np.where(halts, np.arange(len(halts)), self.to), np.where(halts, 0, self.step)
        while not halts[end].all():
            length, end = length + length[end], end[end]
        return end, length

    def cells_at(self, pos: np.ndarray) -> np.ndarray:
        """Numbers of the cells at positions that lie in this tile."""
        row = np.searchsorted(self.pos[:: self.shape[1]], pos, side="right") - 1
        return row * self.shape[1] + pos - self.pos[row * self.shape[1]]

    def streams(self, acc: np.ndarray, threshold: int, reached: dict[str, np.ndarray] | None = None) -> dict[str, np.ndarray]:
        """Per cell, the first stream cell on its way down and what is known there; stream_pos is -1 without one.

        ``next`` is where the way leaves the tile before it meets a stream.
        ``reached`` tells what is found from there.
        """
        is_stream = self.known & (acc >= threshold)
        end, path = self.follow(is_stream)
        found = {
            "stream_pos": np.where(is_stream[end], self.pos[end], -1),
            "stream_e": self.e[end],
            "stream_acc": acc[end],
            "stream_slope": self.slope[end],
            "path_m": path,
            "next": np.where(is_stream[end], -1, self.beyond[end]),
        }
        found["path_m"] = path + np.where(found["next"] >= 0, self.step[end], 0)
        if reached is not None:
            chosen = np.flatnonzero(reached["threshold"] == threshold)
            chosen = chosen[np.argsort(reached["pos"][chosen])]
            at = np.searchsorted(reached["pos"][chosen], found["next"])
            hit = np.flatnonzero(np.append(reached["pos"][chosen], -2)[at] == found["next"])
            source = chosen[at[hit]]
            found["path_m"][hit] += reached["path_m"][source]
            for name in STREAM_TYPES:
                found[name][hit] = reached[name][source]
        return found


def _fields(row: pa.Scalar) -> dict[str, np.ndarray]:
    return {f.name: row.values.field(f.name).to_numpy(zero_copy_only=False) for f in row.type.value_type}


def _flows(batches: Iterable[pa.RecordBatch], h: float) -> Iterator[tuple[dict, Flow]]:
    """Each tile with its flow; lists that came with the tile are dictionaries of arrays."""
    for batch in batches:
        for i in range(len(batch)):
            tile = {name: _fields(batch[name][i]) if pa.types.is_list(batch[name].type) else batch[name][i].as_py() for name in batch.schema.names}
            yield tile, Flow(tile, h)


def _nullable(values: np.ndarray) -> pd.Series:
    return pd.Series(values).astype("Int64").mask(values < 0)


def _by_tile(nodes: DataFrame, name: str, grid: DataFrame, neighbours: bool) -> DataFrame:
    """Collect border cells for the tile they lie in, or for those that have them in their margin."""
    nodes = nodes.join(small_side(grid), "huc").withColumns({"row": F.expr("pos div cols"), "col": F.expr("pos % cols")})
    place = lambda column, move: F.floor((F.col(column) + move) / F.col("size")).cast("int")
    moves = [(r, c) for r in (-1, 0, 1) for c in (-1, 0, 1)] if neighbours else [(0, 0)]
    places = F.array_distinct(F.array(*[F.struct(place("row", r).alias("idx_0"), place("col", c).alias("idx_1")) for r, c in moves]))
    fields = [c for c in nodes.columns if c not in ("huc", "row", "col", "cols", "size")]
    sent = nodes.select("huc", F.struct(*fields).alias("node"), F.inline(places))
    return sent.groupBy(*KEY).agg(F.collect_list("node").alias(name))


def _with_lists(tiles: DataFrame, *lists: DataFrame) -> DataFrame:
    for nodes in lists:
        name, kind = nodes.columns[-1], nodes.schema[-1].dataType
        tiles = tiles.join(nodes, KEY, "left").withColumn(name, F.coalesce(name, F.array().cast(kind)))
    return tiles


def _cells(tiles: DataFrame, h: float, more) -> DataFrame:
    """Tiles with ``cells``, an array of structs: pos, e, tan_slope, to_pos, and what ``more`` adds; all are NULL without elevation."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, flow in _flows(batches, h):
            unknown = ~flow.known
            fields = {"pos": pa.array(flow.pos, mask=unknown), "e": pa.array(flow.e, mask=unknown), "tan_slope": pa.array(flow.slope, mask=unknown), "to_pos": pa.array(flow.to_pos, mask=flow.to_pos < 0)}
            fields |= more(tile, flow)
            cells = pa.ListArray.from_arrays(pa.array([0, len(unknown)], pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields)))
            yield pa.RecordBatch.from_arrays([pa.array([tile["huc"]]), *[pa.array([tile[k]], pa.int32()) for k in KEY[1:]], pa.array([list(flow.shape)], pa.list_(pa.int32())), cells], [*KEY, "dims", "cells"])

    one = {"huc": "", "idx_0": 0, "idx_1": 0, "rows": 1, "cols": 1, "size": 1, "cells": np.zeros(9, "<f4").tobytes()}
    sample = next(rows([pa.RecordBatch.from_pylist([one])]))
    return tiles.mapInArrow(rows, from_arrow_schema(sample.schema))


def slopes(tiles: DataFrame, h: float, size: int = TILE) -> DataFrame:
    """Per tile its cells with the steepest slope down and where it leads."""
    return _cells(cut_with_margin(tiles, size), h, lambda tile, flow: {})


def _accumulated(tile: dict, flow: Flow) -> np.ndarray:
    return flow.accumulate(tile.get("entered"))


def _entered(tiles: DataFrame, h: float) -> DataFrame:
    """The border cells that water enters, and how many cells of other tiles drain there: huc, pos, n."""

    def border(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, flow in _flows(batches, h):
            acc, leaves, on_border = flow.accumulate(), flow.beyond >= 0, np.flatnonzero(flow.on_border)
            end, _ = flow.follow(np.zeros(len(acc), bool))
            leads = pd.DataFrame({"huc": flow.huc, "pos": flow.pos[on_border], "next": _nullable(flow.beyond[end[on_border]]), "n": 0})
            arrives = pd.DataFrame({"huc": flow.huc, "pos": flow.beyond[leaves], "next": pd.NA, "n": acc[leaves]})
            yield pa.RecordBatch.from_pandas(pd.concat([leads, arrives.astype(leads.dtypes)]), pa.schema({"huc": pa.string(), "pos": pa.int64(), "next": pa.int64(), "n": pa.int64()}), preserve_index=False)

    nodes = tiles.mapInArrow(border, ENTERED_TYPE).groupBy("huc", "pos").agg(F.max("next").alias("next"), F.sum("n").alias("n"))
    nodes = checkpoint(nodes.where("n > 0"))
    while not nodes.where("next IS NOT NULL").isEmpty():
        # Every node passes what it has on and then looks twice as far ahead.
        passed = nodes.where("next IS NOT NULL").groupBy("huc", F.col("next").alias("pos")).agg(F.sum("n").alias("more"))
        ahead = nodes.select("huc", F.col("pos").alias("next"), F.col("next").alias("after"))
        nodes = nodes.join(passed, ["huc", "pos"], "left").join(ahead, ["huc", "next"], "left")
        nodes = checkpoint(nodes.select("huc", "pos", F.col("after").alias("next"), (F.col("n") + F.coalesce("more", F.lit(0))).alias("n")))
    return nodes.select("huc", "pos", "n")


def _cut_and_entered(tiles: DataFrame, h: float, size: int) -> tuple[DataFrame, DataFrame]:
    cut = checkpoint(cut_with_margin(tiles, size))
    grid = cut.select("huc", "cols", "size").distinct()
    return _with_lists(cut, _by_tile(_entered(cut, h), "entered", grid, neighbours=False)), grid


def accumulation(tiles: DataFrame, h: float, size: int = TILE) -> DataFrame:
    """As ``slopes``, with ``acc``, the number of cells that drain through each cell."""
    cut, _ = _cut_and_entered(tiles, h, size)
    return _cells(cut, h, lambda tile, flow: {"acc": pa.array(_accumulated(tile, flow), mask=~flow.known)})


def _reached(tiles: DataFrame, h: float, thresholds: tuple[int, ...]) -> DataFrame:
    """What is found downstream of each border cell that water enters, where there is a stream."""
    names = REACHED_TYPE.replace(",", "").split()[::2]

    def border(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, flow in _flows(batches, h):
            acc, at = _accumulated(tile, flow), flow.cells_at(tile["entered"]["pos"])
            for threshold in thresholds:
                found = {k: v[at] for k, v in flow.streams(acc, threshold).items()}
                found |= {"huc": np.full(len(at), flow.huc), "threshold": np.full(len(at), threshold, np.int32), "pos": flow.pos[at]}
                positions = ("next", "stream_pos")
                yield pa.RecordBatch.from_arrays([pa.array(found[k], mask=found[k] < 0 if k in positions else None, type=pa.string() if k == "huc" else None) for k in names], names)

    nodes = checkpoint(tiles.mapInArrow(border, REACHED_TYPE))
    found = [*STREAM_TYPES, "next"]
    while not (open_ := nodes.where("next IS NOT NULL")).isEmpty():
        ahead = nodes.select("huc", "threshold", F.col("pos").alias("next"), F.struct("path_m", *found).alias("ahead"))
        moved = open_.drop(*STREAM_TYPES).join(ahead, ["huc", "threshold", "next"]).drop("next")
        moved = moved.select("huc", "threshold", "pos", (F.col("path_m") + F.col("ahead.path_m")).alias("path_m"), *[F.col(f"ahead.{c}").alias(c) for c in found])
        nodes = checkpoint(nodes.where("next IS NULL").unionByName(moved))
    return nodes.where("stream_pos IS NOT NULL").drop("next")


def streams(tiles: DataFrame, h: float, thresholds: tuple[int, ...], size: int = TILE) -> DataFrame:
    """As ``accumulation``, with ``streams``: per threshold the first stream cell on the way down, and the way's length.

    Stream cells are those through which at least ``threshold`` cells drain.  An entry
    holds threshold, stream_pos, stream_e, stream_acc, stream_slope and path_m, all but the first NULL
    where no stream is reached.
    """
    cut, grid = _cut_and_entered(tiles, h, size)
    cut = checkpoint(cut)
    reached = _by_tile(_reached(cut, h, thresholds), "reached", grid, neighbours=True)

    def more(tile: dict, flow: Flow) -> dict[str, pa.Array]:
        acc = _accumulated(tile, flow)
        found = [flow.streams(acc, t, tile.get("reached")) for t in thresholds]
        beside = lambda name: np.stack([f[name] for f in found], axis=1).ravel()
        none = beside("stream_pos") < 0
        fields = {"threshold": pa.array(np.tile(np.array(thresholds, np.int32), len(acc)))}
        fields |= {name: pa.array(beside(name), mask=none) for name in (*STREAM_TYPES, "path_m")}
        offsets = pa.array(np.arange(len(acc) + 1, dtype=np.int32) * len(thresholds))
        return {"acc": pa.array(acc, mask=~flow.known), "streams": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields)))}

    return _cells(_with_lists(cut, reached), h, more)


def cells(tiles: DataFrame) -> DataFrame:
    """One row per cell with elevation, from tiles with ``cells``."""
    return tiles.select("huc", F.inline("cells")).where("pos IS NOT NULL")
