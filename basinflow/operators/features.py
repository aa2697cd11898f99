"""Cell-level labels and features: buffer cells, labels, crossed features, splits.

All of these are narrow column expressions on the cell table, so a chain of
them runs in one whole-stage-codegen stage with no shuffle.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinflow.functions.nodata import all_nodata, any_nodata, has_data
from basinflow.layers import DATA_LAYERS, FLASH_LAYERS


def drop_buffer_cells(cells: DataFrame, layers=DATA_LAYERS) -> DataFrame:
    """Keep cells where at least one listed layer has data."""
    return cells.where(~all_nodata(layers))


def buffer_cells(cells: DataFrame, layers=DATA_LAYERS) -> DataFrame:
    """The complement of :func:`drop_buffer_cells`, duplicates kept (no shuffle)."""
    return cells.where(all_nodata(layers))


def is_complete(df: DataFrame, columns=None) -> Column:
    """True for rows without NULL or NaN in any of ``columns`` (default all)."""
    columns = list(columns or df.columns)
    checks = []
    for name in columns:
        dtype = df.schema[name].dataType.typeName()
        checks.append(any_nodata([name]) if dtype in ("float", "double") else F.col(name).isNull())
    cond = F.lit(False)
    for c in checks:
        cond = cond | c
    return ~cond


def drop_incomplete(df: DataFrame, columns=None) -> DataFrame:
    """Drop rows with NULL or NaN in any of ``columns`` (default all)."""
    return df.where(is_complete(df, columns))


def return_interval_label(value, interval: float = 10.0) -> Column:
    """``'1'`` when the value, as double, is strictly above ``1/interval``; else ``'0'``.

    NULL and NaN give ``'0'``.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    return F.when(has_data(v) & (v > F.lit(1.0 / interval)), F.lit("1")).otherwise(F.lit("0"))


def runoff_label(value="threshold_runoff", runoff: float = 4.0) -> Column:
    """1 when the runoff threshold lies strictly below ``runoff``; else 0 (also NULL, NaN)."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    return F.when(has_data(v) & (v < F.lit(float(runoff))), F.lit(1)).otherwise(F.lit(0))


def label_by_return_interval(
    cells: DataFrame, interval: float = 10.0, heatmap_col: str = "heatmap_pluvial"
) -> DataFrame:
    return cells.withColumn("label", return_interval_label(heatmap_col, interval))


def label_by_runoff(cells: DataFrame, runoff: float = 4.0, column: str = "threshold_runoff") -> DataFrame:
    return cells.withColumn("label", runoff_label(column, runoff))


def interaction_columns(columns) -> dict[str, Column]:
    """``a_b`` = a*b in double, cast to float, for each unordered pair in list order."""
    out = {}
    for i, a in enumerate(columns):
        for b in columns[i + 1 :]:
            out[f"{a}_{b}"] = (F.col(a).cast("double") * F.col(b).cast("double")).cast("float")
    return out


def square_columns(columns) -> dict[str, Column]:
    """``c_2`` = c*c in double, cast to float."""
    return {f"{c}_2": (F.col(c).cast("double") * F.col(c).cast("double")).cast("float") for c in columns}


def crossed_layers(layers) -> dict[str, tuple[str, ...]]:
    """The one or two layers behind each name: the layers themselves, their products and squares."""
    layers = list(layers)
    pairs = [(a, b) for i, a in enumerate(layers) for b in layers[i + 1 :]] + [(c, c) for c in layers]
    return {name: (name,) for name in layers} | dict(zip(crossed_names(layers), pairs))


def crossed_complete(layers) -> Column:
    """True where all products and squares of ``layers``, which have data themselves, have a value.

    Only infinity times 0 has none.
    """
    infinite = reduce(Column.__or__, [F.abs(c) == float("inf") for c in layers])
    return ~(infinite & reduce(Column.__or__, [F.col(c) == 0 for c in layers]))


def _check_names(df: DataFrame, new_names) -> None:
    clash = sorted(set(new_names) & set(df.columns))
    if clash:
        raise ValueError(f"generated feature names collide with existing columns: {clash}")
    if len(set(new_names)) != len(list(new_names)):
        raise ValueError("generated feature names collide with each other")


def interactions(df: DataFrame, columns=FLASH_LAYERS) -> DataFrame:
    """Add pairwise products of ``columns`` (one ``withColumns``, so one projection)."""
    cols = interaction_columns(list(columns))
    _check_names(df, cols)
    return df.withColumns(cols)


def squares(df: DataFrame, columns=FLASH_LAYERS) -> DataFrame:
    """Add the square of each column."""
    cols = square_columns(list(columns))
    _check_names(df, cols)
    return df.withColumns(cols)


def interaction_names(columns) -> list[str]:
    """Names ``a_b`` of the pairwise products, one per unordered pair in list order."""
    columns = list(columns)
    return [f"{a}_{b}" for i, a in enumerate(columns) for b in columns[i + 1 :]]


def square_names(columns) -> list[str]:
    """Names ``c_2`` of the squares."""
    return [f"{c}_2" for c in columns]


def crossed_names(layers) -> list[str]:
    """Names of the products and squares that :func:`build_features` adds, in order."""
    return interaction_names(layers) + square_names(layers)


def build_features(cells: DataFrame, layers=FLASH_LAYERS, heatmap_col: str | None = "heatmap_pluvial") -> DataFrame:
    """Non-buffer cells with layers, heat map, pairwise products and squares.

    The heat map counts when deciding what is a buffer cell, but is never
    crossed.  Nine layers gain 36 products and 9 squares.
    """
    layers = list(layers)
    carried = layers + ([heatmap_col] if heatmap_col else [])
    kept = drop_buffer_cells(cells, carried)
    derived = {**interaction_columns(layers), **square_columns(layers)}
    _check_names(kept.select("huc", "pos", "rows", "cols", *carried), derived)
    return kept.select(
        "huc", "pos", "rows", "cols", *[F.col(c).cast("float").alias(c) for c in carried],
        *[expr.alias(name) for name, expr in derived.items()],
    )


def restore_buffer_cells(
    cells: DataFrame, layers=FLASH_LAYERS, heatmap_col: str | None = "heatmap_pluvial"
) -> DataFrame:
    """Every cell: features for non-buffer cells, NULL derived features for buffer cells.

    Equivalent to appending the buffer cells to :func:`build_features`, done
    as one projection instead of a filter, an except and a union.
    """
    layers = list(layers)
    carried = layers + ([heatmap_col] if heatmap_col else [])
    is_buffer = all_nodata(carried)
    derived = {**interaction_columns(layers), **square_columns(layers)}
    tagged = cells.withColumn("is_buffer", is_buffer)
    return tagged.select(
        "huc",
        "pos",
        "is_buffer",
        "rows",
        "cols",
        *[F.col(c).cast("float").alias(c) for c in carried],
        *[F.when(~F.col("is_buffer"), expr).cast("float").alias(name) for name, expr in derived.items()],
    )


def split_hash(seed, *keys) -> Column:
    """First 8 hex digits of md5('<seed>:<key1>:<key2>...') as an unsigned integer."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_part(seed: int = 1, test_percent: int = 5, keys=("huc", "pos")) -> Column:
    """``'test'`` for about ``test_percent`` % of keys, else ``'train'``; partition independent."""
    return F.when(split_hash(seed, *keys) % 100 >= 100 - test_percent, F.lit("test")).otherwise(F.lit("train"))


def train_test_split(cells: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``part`` ('train' or 'test') from a seeded hash of the cell key."""
    return cells.withColumn("part", split_part(seed))


def fold_of(seed: int = 1, k: int = 3, keys=("huc", "pos")) -> Column:
    """Cross-validation fold of a cell: the seeded key hash modulo ``k``."""
    return (split_hash(seed, *keys) % k).cast("int")


def polynomial_terms(features, degree: int) -> list[tuple[str, list[str]]]:
    """Every monomial of 1 to ``degree`` factors with repetition, as (name, factors).

    Factors keep list order; a repeated factor is written once with ``^k``.
    There are C(n + degree, degree) - 1 terms.
    """
    features = list(features)
    terms = []
    for d in range(1, degree + 1):
        for combo in combinations_with_replacement(range(len(features)), d):
            counts: dict[int, int] = {}
            for idx in combo:
                counts[idx] = counts.get(idx, 0) + 1
            name = "*".join(features[i] + (f"^{k}" if k > 1 else "") for i, k in sorted(counts.items()))
            terms.append((name, [features[i] for i in combo]))
    return terms


def polynomial_columns(features, degree: int) -> dict[str, Column]:
    """Column expression (double product) for every polynomial term."""
    out = {}
    for name, factors in polynomial_terms(features, degree):
        expr = F.lit(1.0)
        for f in factors:
            expr = expr * F.col(f).cast("double")
        out[name] = expr
    return out


def polynomial_expand(cells: DataFrame, features, degree: int = 2, keys=("huc", "pos")) -> DataFrame:
    """Long form of all monomials: one row per cell and term with its value.

    Cells with NULL or NaN in any feature are left out.
    """
    complete = cells.where(~any_nodata(features))
    terms = polynomial_columns(features, degree)
    packed = F.array(*[F.struct(F.lit(n).alias("term"), e.alias("value")) for n, e in terms.items()])
    return complete.select(*keys, F.explode(packed).alias("t")).select(*keys, "t.term", "t.value")
