"""Vector codes against plain k-means, on small rows that hold odd cases."""

from __future__ import annotations

import numpy as np
import pytest

from basinflow.llm import codes

TYPE = "vec_id long, embedding array<double>, label string, code double"  # code: an extra column whose name clashes


def plain(rows, parts, entries, rounds, scale):
    """Codes and errors by comparing every row with every entry, in Python's integers."""
    width = -(-max(len(v) for _, v in rows) // parts) * parts
    points = np.array([[int(np.floor(scale * x)) for x in v] + [0] * (width - len(v)) for _, v in rows], object)
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, rows[i][1]))[:entries]
    digits, errors, books = [""] * len(rows), [0] * len(rows), []
    for part in np.split(points, parts, axis=1):
        book = part[first].copy()
        for r in range(rounds + 1):
            squares = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = [min(range(len(book)), key=lambda e: (s[e], e)) for s in squares]
            for e in range(len(book)) if r < rounds else ():
                if own := [i for i, n in enumerate(nearest) if n == e]:
                    book[e] = part[own].sum(axis=0) // len(own)
        digits = [d + f"{n:02x}" for d, n in zip(digits, nearest)]
        errors = [a + s[n] for a, s, n in zip(errors, squares, nearest)]
        books.append(book)
    return sorted(zip(digits, [min(e, codes.LONG_MAX) for e in errors])), books


def compare(spark, rows, odd=(), **settings):
    df = spark.createDataFrame([(i, [float(x) for x in v], "a", 0.5) for i, v in rows] + list(odd), TYPE)
    coded, books = codes.compress(df.repartition(3), **settings)
    want, want_books = plain(rows, **settings)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert sorted((r.code, r.error) for r in coded.collect()) == want
    assert all((a == b).all() for a, b in zip(books, want_books))


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_codes_equal_plain_k_means(spark, spread):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 1, (9, 6))
    vectors = (centres[rng.integers(0, 9, 1500)] + rng.normal(0, spread, (1500, 6))).round(1)  # rounding makes ties
    vectors[500:1000] = vectors[3]  # many copies
    odd = [(-1, None, "a", 0.5), (-2, [None] * 6, "a", 0.5), (-3, [float("nan")] * 6, None, None), (-4, [float("-inf")] * 6, "a", 0.5)]
    compare(spark, list(enumerate(vectors.tolist())), odd, parts=3, entries=5, rounds=4, scale=64)


def test_odd_vectors(spark):
    rows = [(1, [3e6, 1, 2]), (1, [-3e6, 1, 2]), (2, [1]), (None, [5, 5, 5, 5]), (3, []), (4, [3e6, 1, 2.5]), (5, [1e9, 0, 0])]
    compare(spark, rows, parts=2, entries=3, rounds=2, scale=4096)


def test_no_vectors_give_no_codes(spark):
    coded, books = codes.compress(spark.createDataFrame([], TYPE))
    assert coded.collect() == [] and all(len(b) == 0 for b in books)


def test_balls_of_one_entry_are_not_looked_into():
    rng = np.random.default_rng(3)
    centres = np.array([[0, 0], [9000, 0], [0, 9000], [9000, 9000]])
    tree = codes.Tree.build(np.repeat(centres, 500, axis=0) + rng.integers(-99, 99, (2000, 2)))
    balls, _, rows, _ = tree.search(centres)
    assert len(rows) == 0 and len(balls) < 20
