"""Spelling groups against brute force, on made-up words that hold odd cases."""

from __future__ import annotations

import random

import pytest

from basinflow.llm import spelling

RANDOM = random.Random(5)
WORDS = sorted({"".join(RANDOM.choices("abé", k=RANDOM.randint(1, 7))) for _ in range(900)} | {"x" * 400, "x" * 401, "x" * 200 + "y" + "x" * 199, "zz"})


def is_near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_minimised_states_read_exactly_their_words():
    words, states = sorted({"tap", "taps", "top", "tops", "", "t"}), {}
    state = spelling.minimise(words, states)
    assert sorted(spelling.endings(list(states), state)) == words
    assert len(states) == 5  # "", "s" or nothing after p, p, a or o or nothing after t, t or nothing


@pytest.mark.parametrize("words_per_state", [4, 2000])
def test_near_words_equal_brute_force(spark, monkeypatch, words_per_state):
    monkeypatch.setattr(spelling, "WORDS_PER_STATE", words_per_state)
    found = [tuple(r) for r in spelling.near_words(spark.createDataFrame([(w,) for w in WORDS], "word string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in WORDS for b in WORDS if is_near(a, b)}


def test_variants_lead_to_the_most_frequent_spelling(spark):
    counts = {"colour": 3, "colours": 6, "coloury": 6, "coloursy": 24, "house": 5, "mouse": 5, "there": 2, "theres": 9, "tree": 50, "alone": 4}
    rows = [(w, n - 1, "x") for w, n in counts.items()] + [(w, 1, "y") for w in counts] + [(None, 9, "x"), ("", 9, "x")]
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.group_variants(spark.createDataFrame(rows, "word string, n long, form string")).collect()}
    assert got == {
        "colour": (3, 2, "colours", 6, "coloursy"),  # a tie with coloury
        "colours": (6, 3, "coloursy", 24, "coloursy"),
        "coloury": (6, 3, "coloursy", 24, "coloursy"),
        "coloursy": (24, 2, None, None, "coloursy"),
        "house": (5, 1, None, None, "house"),
        "mouse": (5, 1, None, None, "mouse"),
        "theres": (9, 0, None, None, "theres"),
        "alone": (4, 0, None, None, "alone"),
    }


def test_no_words_give_no_groups(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
