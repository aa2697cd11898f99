"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers and dealt into blocks.  A block keeps, for
each attribute, one bitmap per bit: bit r of the bitmap is the bit of row r.
A query adds the slices of its attributes, weighted by its own bits, with a
carry-save adder.  Products below a cut are left out and their greatest
possible sum is the error bound.  The best rows are then selected from the most
significant slice of the sum downward, and every row that the error bound
leaves open is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384  # rows in a block of the index: bitmaps of 2 KB
QUERY_ROWS = 512  # queries that meet a block in one task
LARGEST = 2**55  # greatest magnitude of a quantised component; what lies beyond counts as this
LOW_BITS = 62  # scores are handed on in two parts, the lower of which has so many bits
SLACK = 0.01  # share of a query's greatest score that left-out products may reach

BLOCK_TYPE = "block int, n int, dims int, ids binary, values binary"
HIT_TYPE = "query_id long, vec_id long, high long, low long"


def quantise(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component as integers of at most ``LARGEST``."""
    within = lambda x: F.greatest(F.least(x, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    return F.transform(vector, lambda x: F.floor(within(F.lit(scale) * x.cast("double"))).cast("long"))


def _usable(vector: Column) -> Column:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    return F.coalesce(~F.exists(vector, bad), F.lit(False))


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per block: sorted ids and the matrix of values, shorter vectors padded with zeros."""
    rows = rows.assign(key=[tuple(v) for v in rows["vector"]]).sort_values(["id", "key"]).drop_duplicates("id")
    dims = max(map(len, rows["vector"]))
    values = np.zeros((len(rows), dims), np.int64)
    for i, v in enumerate(rows["vector"]):
        values[i, : len(v)] = v
    if np.abs(values).max(initial=0) < 2**31:
        values = values.astype(np.int32)
    ids = rows["id"].to_numpy(np.int64)
    return pd.DataFrame(
        {"block": [rows["block"].iloc[0]], "n": [len(rows)], "dims": [dims], "ids": [ids.tobytes()], "values": [values.tobytes()]}
    )


def build_blocks(vectors: DataFrame, rows_per_block: int) -> tuple[DataFrame, int]:
    """Deal (id, vector) rows into blocks of about ``rows_per_block``; also returns the number of blocks."""
    n_blocks = max(1, -(-vectors.count() // rows_per_block))
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block")
    return vectors.select(block, "id", "vector").groupBy("block").applyInPandas(_pack, BLOCK_TYPE), n_blocks


def _unpack(block) -> tuple[np.ndarray, np.ndarray]:
    wide = len(block["values"]) > 4 * block["n"] * block["dims"]
    values = np.frombuffer(block["values"], np.int64 if wide else np.int32)
    return np.frombuffer(block["ids"], np.int64), values.reshape(block["n"], block["dims"])


def inner_products(values: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products with each row; Python's integers where 64 bits might not hold them."""
    largest = int(np.abs(values).max(initial=0)) * int(np.abs(query).max(initial=0)) * len(query)
    return values @ query if largest < 2**63 else values.astype(object) @ query.astype(object)


def _bitmap(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _rows(bitmap: int, n: int) -> np.ndarray:
    raw = np.frombuffer(bitmap.to_bytes((n + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(raw, count=n, bitorder="little"))


def add_slices(columns: list[list[int]]) -> list[int]:
    """Sum of bitmaps given by power of two: one bitmap per bit of the sum, lowest first."""
    total, p = [], 0
    while p < len(columns):
        column = columns[p]
        if len(column) > 1 and p + 1 == len(columns):
            columns.append([])
        while len(column) > 2:
            a, b, c = column.pop(), column.pop(), column.pop()
            ab = a ^ b
            column.append(ab ^ c)
            columns[p + 1].append((a & b) | (ab & c))
        if len(column) == 2:
            a, b = column
            column[:] = [a ^ b]
            columns[p + 1].append(a & b)
        total.append(column[0] if column else 0)
        p += 1
    return total


def at_least(total: list[int], bound: int, rows: int) -> int:
    """Bitmap of the rows whose sum is at least ``bound``."""
    if bound <= 0:
        return rows
    if bound >> len(total):
        return 0
    above, equal = 0, rows
    for p in reversed(range(len(total))):
        if bound >> p & 1:
            equal &= total[p]
        else:
            above |= equal & total[p]
            equal &= ~total[p]
    return above | equal


def kth_sum(total: list[int], k: int, rows: int) -> int:
    """The k-th greatest sum among ``rows``, found from the most significant slice downward."""
    value = 0
    for p in reversed(range(len(total))):
        ones = rows & total[p]
        if (n := ones.bit_count()) >= k:
            rows, value = ones, value | 1 << p
        else:
            k -= n
            rows &= ~total[p]
    return value


class SlicedBlock:
    """The bit slices of one block of vectors."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values, self.all = ids, values.astype(np.int64), (1 << len(ids)) - 1
        low = self.values.min(axis=0)
        shifted = self.values - low
        self.width = max(1, int(shifted.max()).bit_length())
        self.slices = [[_bitmap(shifted[:, d] >> b & 1) for b in range(self.width)] for d in range(values.shape[1])]

    def search(self, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k rows of greatest exact score, ties to the smaller id; the query's own row is left out."""
        rows, own = self.all, np.searchsorted(self.ids, query_id)
        if own < len(self.ids) and self.ids[own] == query_id:
            rows &= ~(1 << int(own))
        sizes = [abs(int(q)) for q in query]
        # products by power of two; a negative weight takes the complement of the slices
        products = [(q_bit + b, d, b) for d, q in enumerate(sizes) for q_bit in range(q.bit_length()) if q >> q_bit & 1 for b in range(self.width)]
        top = max((p for p, _, _ in products), default=0)
        counts = np.bincount([p for p, _, _ in products], minlength=top + 1)
        allowed, error, cut = SLACK * sum(int(n) << p for p, n in enumerate(counts)), 0, 0
        while cut < top and error + (int(counts[cut]) << cut) <= allowed:
            error += int(counts[cut]) << cut
            cut += 1
        columns: list[list[int]] = [[] for _ in range(top - cut + 1)]
        for p, d, b in products:
            if p >= cut:
                bits = self.slices[d][b]
                columns[p - cut].append(bits if query[d] > 0 else self.all ^ bits)
        total = add_slices(columns)
        if rows.bit_count() > k:
            lowest = (kth_sum(total, k, rows) << cut) - error
            rows &= at_least(total, -(-lowest >> cut) if lowest > 0 else 0, self.all)
        found = _rows(rows, len(self.ids))
        scores = inner_products(self.values[found], query)
        best = np.argsort(-scores, kind="stable")[:k]  # ids are in order, so ties go to the smaller
        return self.ids[found][best], scores[best]


def _searcher(k: int):
    def search(key, blocks: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if blocks.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "high": [], "low": []}, dtype="int64")
        ids, values = _unpack(blocks.iloc[0])
        query_ids, query_values = _unpack(queries.iloc[0])
        dims = max(values.shape[1], query_values.shape[1])
        widen = lambda m: np.pad(m, ((0, 0), (0, dims - m.shape[1])))
        block, out = SlicedBlock(ids, widen(values)), []
        for query_id, query in zip(query_ids, widen(query_values).astype(np.int64)):
            found, scores = block.search(query, int(query_id), k)
            parts = {"high": scores >> LOW_BITS, "low": scores & (2**LOW_BITS - 1)}
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": found, **parts}).astype("int64"))
        return pd.concat(out)

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``: query_id, rank, vec_id, score.

    Both tables hold vec_id and embedding; other columns are ignored.  The score
    is the inner product of the quantised vectors, exact, with ties going to the
    smaller vec_id.  A row never finds its own vec_id.  Rows take no part when the
    vec_id or vector is null, or a component is null or not finite.  Ranks are
    exact for components up to ``LARGEST`` after scaling, which greater ones count
    as; a score beyond 64 bits is given as the nearest 64-bit number.  Of rows that repeat a vec_id the smallest
    vector counts, shorter vectors are padded with zeros, and fewer than ``k``
    rows give fewer results.

    Index blocks meet query blocks pair by pair, and a pair is one task's work,
    so memory is bounded by the block sizes whatever the number of rows.
    """
    usable = lambda df: df.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), quantise(F.col("embedding"), scale).alias("vector")
    )
    blocks, n_blocks = build_blocks(usable(vectors), BLOCK_ROWS)
    asked, n_asked = build_blocks(usable(queries), QUERY_ROWS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    blocks = blocks.withColumn("other", every(n_asked)).groupBy("block", "other")
    asked = asked.withColumn("other", every(n_blocks)).groupBy("other", "block")
    hits = blocks.cogroup(asked).applyInPandas(_searcher(k), HIT_TYPE)
    best = Window.partitionBy("query_id").orderBy(F.desc("high"), F.desc("low"), "vec_id")
    half = 2 ** (63 - LOW_BITS)
    score = (
        F.when(F.col("high") >= half, F.lit(2**63 - 1)).when(F.col("high") < -half, F.lit(-(2**63))).otherwise(F.shiftleft("high", LOW_BITS) + F.col("low"))
    )
    return (
        hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", score.alias("score"))
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the greatest inner product for every 20th embedding."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20, scale=64)
