"""Fingerprints against the exact shares of shingles, on small rows that hold odd cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basinflow.llm.fingerprints import LEAST, as_text, containment, fingerprint, merge, similarity

WORDS = [f"w{i}" for i in range(6000)]
PAIRS = [
    ("a b c d e f", "A b  c d e\nf"),  # the same words
    ("a b c d e f g h", "a b c d e f g x"),
    ("a b", "a b c"),
    ("", None),
    ("", "a"),
    ("a a a a a a a", "a a a a a"),
    (" ".join(WORDS[:60]), " ".join(WORDS[20:80])),
]
LARGE = [
    (" ".join(WORDS[:400]), " ".join(WORDS)),  # a passage and the long text that holds it
    (" ".join(WORDS[:3000]), " ".join(WORDS[1000:4000])),
    (" ".join(WORDS[:3000]), " ".join(reversed(WORDS))),
]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def shares(spark, pairs):
    df = spark.createDataFrame([(i, a, b, 0.5) for i, (a, b) in enumerate(pairs)], "i int, a string, b string, kept double")
    df = df.select("i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    rows = df.select("i", similarity(F.col("a"), F.col("b")), containment(F.col("a"), F.col("b")), as_text(F.col("a")) == as_text(F.col("b"))).collect()
    return [tuple(r[1:]) for r in sorted(rows)]


def test_small_texts_are_compared_exactly(spark):
    for (a, b), (near, held, equal) in zip(PAIRS, shares(spark, PAIRS)):
        a, b = shingles(a), shingles(b)
        assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert held == pytest.approx(len(a & b) / len(a) if a else float(not b))
        assert equal == (a == b)


def test_shares_of_large_texts_are_close(spark):
    for (a, b), (near, held, _) in zip(LARGE, shares(spark, LARGE)):
        a, b = shingles(a), shingles(b)
        assert near == pytest.approx(len(a & b) / len(a | b), abs=0.05)
        assert held == pytest.approx(len(a & b) / len(a), abs=0.1)


def test_fingerprints_of_parts_merge_to_that_of_the_whole(spark):
    a, b = " ".join(WORDS[:2000]), " ".join(WORDS[1000:4000])
    df = spark.createDataFrame([(a, b), (a, ""), ("x y", "y z")], "a string, b string")
    parts = df.select(merge(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("merged"), fingerprint(F.col("a")).alias("a"), fingerprint(F.concat_ws(" ", "a", "b")).alias("whole"))
    large, alone, small = parts.collect()
    assert len(set(large.merged) ^ set(large.whole)) <= 4 and len(large.merged) > LEAST  # the shingles across the joint
    assert alone.merged == alone.a and len(small.merged) == 2


def test_no_rows_give_no_fingerprints(spark):
    assert spark.createDataFrame([], "text string").select(fingerprint(F.col("text"))).collect() == []
