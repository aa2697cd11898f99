"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by exact integer k-means over metric trees.  Rows lie in
blocks, and each part of a block has a tree of balls, built from the middle out:
anchors are spread over the rows, each takes the rows nearest to it, large anchors
are divided again, and neighbouring ones are joined upward to one ball.  A ball keeps
the sum and number of its rows.  A search starts with all entries and hands down only
those that may still be nearest somewhere in the ball; once one is left, the ball's
sum counts for it without looking at the rows.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from basinflow.session import checkpoint, work_dir

BLOCK_ROWS = 4096  # rows in a tree
LEAF_ROWS = 64  # smaller balls are not divided
LARGEST = 2**50  # components count as at most this after scaling, so that the sum of a block fits into 64 bits
LONG_MAX = 2**63 - 1

TREE_TYPE = "array<struct<balls: binary, order: binary, points: binary>>"
SUM_TYPE = "part int, entry int, position int, total decimal(38,0)"


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose vector is not null and holds neither null nor non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).withColumn("embedding", F.col("embedding").cast("array<double>"))


def _quantise(vectors: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) as integers; short vectors are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(np.clip(out, -LARGEST / scale, LARGEST / scale) * scale).astype(np.int64)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(axis=-1))


class Ball:
    """A ball around some rows, which has either two balls in it or the rows themselves."""

    def __init__(self, centre: np.ndarray, radius: float, n: int, rows: np.ndarray | None = None, inside: tuple[Ball, ...] = ()):
        self.centre, self.radius, self.n, self.rows, self.inside = centre, radius, n, rows, inside


def spread_anchors(points: np.ndarray) -> list[np.ndarray]:
    """Deal points to about sqrt(n) anchors, each of which is the point furthest from those before it.

    A point nearer to its anchor than half the way from there to the new one cannot change.
    """
    owner, distance, anchors = np.zeros(len(points), int), _distance(points, points[0]), [0]
    while len(anchors) ** 2 < len(points) and distance[furthest := int(distance.argmax())] > 0:
        half_way = _distance(points[anchors], points[furthest]) / 2
        may_change = np.flatnonzero(distance > half_way[owner])
        new = _distance(points[may_change], points[furthest])
        nearer = new < distance[may_change]
        owner[may_change[nearer]], distance[may_change[nearer]] = len(anchors), new[nearer]
        anchors.append(furthest)
    return [np.flatnonzero(owner == i) for i in range(len(anchors))]


def join_balls(balls: list[Ball]) -> Ball:
    """Join two balls at a time, first those that make the smallest ball, until one is left."""
    centres, radii, sizes = np.array([b.centre for b in balls]), np.array([b.radius for b in balls]), np.array([float(b.n) for b in balls])

    def joined(i: int) -> tuple[np.ndarray, np.ndarray]:
        centre = (centres[i] * sizes[i] + centres * sizes[:, None]) / (sizes[i] + sizes)[:, None]
        return centre, np.maximum(_distance(centre, centres[i]) + radii[i], _distance(centre, centres) + radii)

    size_of = np.array([joined(i)[1] for i in range(len(balls))])
    np.fill_diagonal(size_of, np.inf)
    for _ in range(len(balls) - 1):
        i, j = divmod(int(size_of.argmin()), len(balls))
        centre, radius = (x[j] for x in joined(i))
        balls[i] = Ball(centre, radius, balls[i].n + balls[j].n, inside=(balls[i], balls[j]))
        centres[i], radii[i], sizes[i] = centre, radius, balls[i].n
        gone = np.isinf(size_of[i])
        gone[j] = True
        size_of[j] = size_of[:, j] = np.inf
        size_of[i] = size_of[:, i] = np.where(gone, np.inf, joined(i)[1])
    return balls[i] if len(balls) > 1 else balls[0]


def build_ball(points: np.ndarray, rows: np.ndarray) -> Ball:
    """The tree of some rows."""
    own = points[rows]
    groups = spread_anchors(own) if len(rows) > LEAF_ROWS else []
    if len(groups) > 1:
        return join_balls([build_ball(points, rows[g]) for g in groups])
    centre = own.mean(axis=0)
    return Ball(centre, _distance(own, centre).max(), len(rows), rows=rows)


def _pack(array: np.ndarray) -> bytes:
    np.save(out := io.BytesIO(), array)
    return out.getvalue()


class Tree:
    """The balls of one part of a block, as arrays; the rows of a ball lie side by side."""

    def __init__(self, balls: np.ndarray, order: np.ndarray, points: np.ndarray):
        self.balls, self.order, self.points = balls, order, points

    @staticmethod
    def build(points: np.ndarray) -> Tree:
        width = points.shape[1]
        kind = [("centre", "f8", (width,)), ("radius", "f8"), ("total", "i8", (width,)), ("start", "i4"), ("end", "i4"), ("inside", "i4")]
        balls, order, found, todo = [], [], 0, [(build_ball(points.astype(float), np.arange(len(points))), 0)]
        # Both balls inside another follow each other; ``inside`` is the number of the first, 0 where there is none.
        while found < len(todo):
            ball, start = todo[found]
            found += 1
            balls.append((ball.centre, ball.radius, np.zeros(width), start, start + ball.n, len(todo) if ball.inside else 0))
            if ball.inside:
                todo += [(ball.inside[0], start), (ball.inside[1], start + ball.inside[0].n)]
            else:
                order.append((start, ball.rows))
        rows = np.concatenate([rows for _, rows in sorted(order, key=lambda x: x[0])])
        tree = Tree(np.array(balls, kind), rows.astype(np.int32), points[rows])
        sums = np.concatenate([np.zeros((1, width), np.int64), tree.points.cumsum(axis=0)])
        tree.balls["total"] = sums[tree.balls["end"]] - sums[tree.balls["start"]]
        return tree

    def pack(self) -> dict[str, bytes]:
        smallest = np.result_type(*map(np.min_scalar_type, (self.points.min(initial=0), self.points.max(initial=0))))
        return {"balls": _pack(self.balls), "order": _pack(self.order), "points": _pack(self.points.astype(smallest))}

    @staticmethod
    def unpack(packed: dict[str, bytes]) -> Tree:
        balls, order, points = (np.load(io.BytesIO(packed[k])) for k in ("balls", "order", "points"))
        return Tree(balls, order, points.astype(np.int64))

    def search(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls that are wholly nearest to one entry, and that entry; all other rows, and theirs."""
        places = entries.astype(float)
        apart = _distance(places[:, None], places)
        # A ball may only lose an entry if rounding cannot have decided.
        slack = 1e-12 * entries.shape[1] * float(max(1, np.abs(places).max(initial=0), np.abs(self.points).max(initial=0))) ** 2
        balls = np.array([0])
        open_ = np.array([[not (entries[:i] == e).all(axis=1).any() for i, e in enumerate(entries)]])  # of equal entries the first wins
        owned, owners, leaves, leaf_open = [], [], [], []
        while len(balls):
            ball = self.balls[balls]
            squares = np.where(open_, ((ball["centre"][:, None] - places) ** 2).sum(axis=2), np.inf)
            best = squares.argmin(axis=1)
            open_ = open_ & (squares - squares.min(axis=1)[:, None] <= 2 * ball["radius"][:, None] * apart[best] + slack)
            one = open_.sum(axis=1) == 1
            leaf = ~one & (ball["inside"] == 0)
            deeper = ~one & ~leaf
            owned.append(balls[one]), owners.append(best[one]), leaves.append(balls[leaf]), leaf_open.append(open_[leaf])
            balls, open_ = (ball["inside"][deeper][:, None] + [0, 1]).ravel(), np.repeat(open_[deeper], 2, axis=0)
        ball = self.balls[np.concatenate(leaves)]
        sizes = ball["end"] - ball["start"]
        rows = np.repeat(ball["start"] - np.concatenate([[0], sizes.cumsum()[:-1]])[: len(sizes)], sizes) + np.arange(sizes.sum())
        return np.concatenate(owned), np.concatenate(owners), rows, self._nearest(rows, np.repeat(np.concatenate(leaf_open), sizes, axis=0), entries)

    def _nearest(self, rows: np.ndarray, open_: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """The nearest of each row's open entries, exactly; ties go to the first."""
        nearest, least = np.full(len(rows), -1), None
        for i, entry in enumerate(entries):
            asked = np.flatnonzero(open_[:, i])
            squares = squared_errors(self.points[rows[asked]], entry)
            least = np.zeros(len(rows), squares.dtype) if least is None else least.astype(np.result_type(least, squares))
            nearer = (nearest[asked] < 0) | (squares < least[asked])
            nearest[asked[nearer]], least[asked[nearer]] = i, squares[nearer]
        return nearest

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Per entry, the sum of the points nearest to it, and in a last column their number."""
        balls, owners, rows, nearest = self.search(entries)
        out = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        ball = self.balls[balls]
        np.add.at(out, owners, np.column_stack([ball["total"], ball["end"] - ball["start"]]))
        np.add.at(out, nearest, np.column_stack([self.points[rows], np.ones(len(rows), np.int64)]))
        return out

    def encode(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of each row, in the rows' first order."""
        balls, owners, rows, nearest = self.search(entries)
        codes = np.zeros(len(self.points), int)
        codes[rows] = nearest
        for ball, owner in zip(self.balls[balls], owners):
            codes[ball["start"] : ball["end"]] = owner
        errors = squared_errors(self.points, entries[codes])
        back = np.argsort(self.order)
        return codes[back], errors[back]


def squared_errors(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points; Python's integers where 64 bits might not do."""
    reach = int(np.abs(a).max(initial=0)) + int(np.abs(b).max(initial=0))
    if reach**2 * max(1, a.shape[1]) > LONG_MAX:
        a, b = a.astype(object), b.astype(object)
    return ((a - b) ** 2).sum(axis=1)


def build_trees(vectors: DataFrame, width: int, parts: int, scale: int) -> DataFrame:
    """Blocks of rows with a tree for each part of their vectors: rows (all other columns), trees.

    Rows are taken as they lie, without a shuffle.  The blocks are written to the shared folder.
    """
    others = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    packed = vectors.select(F.struct(*others).alias("row"), "embedding")
    kind = StructType().add("rows", ArrayType(packed.schema["row"].dataType)).add("trees", StructType.fromDDL(f"trees {TREE_TYPE}")["trees"].dataType)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                points = _quantise(block["embedding"], width, scale)
                trees = [Tree.build(p).pack() for p in np.split(points, parts, axis=1)]
                rows = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), pa.concat_arrays([block["row"]]))
                yield pa.RecordBatch.from_arrays([rows, pa.array([trees])], ["rows", "trees"])

    folder = work_dir(vectors.sparkSession, "trees")
    packed.mapInArrow(blocks, kind).write.parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


def improve(trees: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Replace every entry by the mean of the points nearest to it, rounded down; unused entries stay."""

    def sums(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [np.zeros((len(c), c.shape[1] + 1), object) for c in codebooks]
        for batch in batches:
            for block in batch["trees"]:
                for total, packed, entries in zip(totals, block, codebooks):
                    total += Tree.unpack(packed).sums(entries)
        rows = [(p, e, i, Decimal(int(x))) for p, total in enumerate(totals) for (e, i), x in np.ndenumerate(total) if total[e, -1]]
        yield pd.DataFrame(rows, columns=["part", "entry", "position", "total"])

    found = trees.select("trees").mapInPandas(sums, SUM_TYPE).groupBy("part", "entry", "position").agg(F.sum("total").alias("total"))
    totals = [np.zeros((len(c), c.shape[1] + 1), object) for c in codebooks]
    for r in found.collect():  # one row per component of an entry, whatever the number of vectors
        totals[r.part][r.entry, r.position] = int(r.total)
    return [np.array([[x // t[-1] for x in t[:-1]] if t[-1] else e for e, t in zip(entries, total)], np.int64).reshape(entries.shape) for entries, total in zip(codebooks, totals)]


def encode(trees: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """All rows with their other columns, code (two hex digits a part) and error (squared distances, summed)."""
    row_type = trees.schema["rows"].dataType.elementType
    kind = StructType(list(row_type.fields)).add("code", StringType()).add("error", LongType())

    def codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows = batch["rows"].slice(i, 1).flatten()
                coded = [Tree.unpack(packed).encode(entries) for packed, entries in zip(batch["trees"][i].as_py(), codebooks)]
                numbers = np.column_stack([c for c, _ in coded]).astype(np.uint8)
                errors = [min(int(x), LONG_MAX) for x in sum(e.astype(object) for _, e in coded)]
                yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array([n.tobytes().hex() for n in numbers], pa.string()), pa.array(errors, pa.int64())], kind.names)

    return trees.mapInArrow(codes, kind)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """Compress vectors to one codebook number a part; returns the rows and the codebooks.

    ``vectors`` holds vec_id and embedding.  The rows have all columns but embedding,
    and code and error, which replace columns of these names.  Components count as floor(scale * x).  The codebooks, of at most
    256 entries, start as the vectors of the smallest vec_ids and are improved ``rounds``
    times over all rows.  Vectors that are null or hold null or non-finite components take no
    part.  Shorter vectors, and lengths that ``parts`` does not divide, are filled up with
    zeros.  Rows that repeat count each; among equal vec_ids the smaller vector starts a
    codebook.  Components beyond 2**50 / scale count as that, and errors beyond 64 bits as the
    largest number.  No rows give no rows and empty codebooks.
    """
    vectors = usable(vectors)
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).collect()
    start = _quantise(pa.array([r.embedding for r in first], pa.list_(pa.float64())), width, scale)
    codebooks = np.split(start, parts, axis=1)
    trees = build_trees(vectors, width, parts, scale)
    for _ in range(rounds):
        codebooks = improve(trees, codebooks)
    return encode(trees, codebooks), codebooks


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, with the error that it and all embeddings of its label have."""
    coded, codebooks = compress(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "label", "embedding"))
    coded = checkpoint(coded)
    by_label = coded.groupBy("label").agg(F.sum(F.col("error").cast("decimal(38,0)")).alias("total")).withColumnRenamed("label", "of")
    digits = ",".join(str(x) for entries in codebooks for x in entries.ravel())
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        "code",
        "error",
        F.least("total", F.lit(LONG_MAX)).cast("long").alias("label_error"),
        F.sha2(F.lit(digits), 256).alias("codebooks_sha256"),
    )
