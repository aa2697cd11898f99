"""Groups of spelling variants: words that differ by one letter, led by the most frequent one.

The vocabulary, as a minimised acceptor, is composed with a transducer that makes
one edit, and with the acceptor again; what the whole accepts are the pairs of near
words.  The composition is dealt out by its initial states.  An edit lies in one
half of a word, so near words have the other half in common, and what was read of
it is a state from which only the half with the edit is left.  Each state is a
small composition by itself.  States that still lead to too many words are divided
again by halves of what is left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinflow.llm.batches import small
from basinflow.session import checkpoint

WORDS_PER_STATE = 2_000  # more words are divided, unless only one place for the edit is left
STATE = ["length", "start", "end", "before", "after"]
PAIR_TYPE = "word string, near string"


def minimise(words: list[str], states: dict[tuple, int]) -> int:
    """The state from which exactly the sorted ``words`` are read.  Each state is (accepts, moves) and stands once in ``states``."""
    path: list[tuple[bool, list]] = [(False, [])]
    read = ""

    def close(depth: int) -> int:
        state = 0
        while len(path) > depth:
            accepts, moves = path.pop()
            state = states.setdefault((accepts, tuple(moves)), len(states))
            if path:
                path[-1][1].append((read[len(path) - 1], state))
        return state

    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(word, read)) if a != b), min(len(word), len(read)))
        close(same + 1)
        path.extend((i == len(word), []) for i in range(same + 1, len(word) + 1))
        if not word:
            path[0] = (True, path[0][1])
        read = word
    return close(0)


def endings(known: list[tuple], state: int) -> Iterator[str]:
    """Everything that is read from a state."""
    todo = [(state, "")]
    while todo:
        state, read = todo.pop()
        accepts, moves = known[state]
        if accepts:
            yield read
        todo.extend((following, read + letter) for letter, following in moves)


def compose(states: dict[tuple, int], left: int, right: int) -> Iterator[tuple[str, str]]:
    """Pairs read from two states that differ by one letter, replaced or added in the second.  A pair may come twice."""
    known = list(states)
    todo = [(left, right, "", "", False)]
    while todo:
        p, q, a, b, edited = todo.pop()
        if edited and p == q:
            yield from ((a + rest, b + rest) for rest in endings(known, p))
            continue
        (p_accepts, p_moves), (q_accepts, q_moves) = known[p], known[q]
        if edited and p_accepts and q_accepts:
            yield a, b
        by_letter = dict(q_moves)
        todo.extend((p2, by_letter[x], a + x, b + x, edited) for x, p2 in p_moves if x in by_letter)
        if not edited:
            todo.extend((p2, q2, a + x, b + y, True) for x, p2 in p_moves for y, q2 in q_moves if x != y)
            todo.extend((p, q2, a, b + y, True) for y, q2 in q_moves)


def _pairs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in small(batches):
        found = []
        for before, after, words, longer in zip(batch["before"], batch["after"], batch["words"], batch["longer"]):
            states: dict[tuple, int] = {}
            left = minimise(sorted(words), states)
            for other in (left, minimise(sorted(longer), states)):
                found.extend((before + a + after, before + b + after) for a, b in set(compose(states, left, other)))
        yield pd.DataFrame(found, columns=["word", "near"])


def _halves(start: Column, end: Column) -> Column:
    middle = F.floor((start + end) / 2).cast("int")
    return F.inline(F.array(F.struct(start.alias("start"), middle.alias("end")), F.struct(middle.alias("start"), end.alias("end"))))


def _states(words: DataFrame) -> DataFrame:
    """Each word in the states that lead to it: what stands before and after the part that may hold the edit, and that part.

    A state is for words of one length and for those with one letter more, which
    ``longer`` marks.
    """
    left_out = F.col("end") + F.col("longer").cast("int")
    return words.select(
        "word", "longer", "length", "start", "end",
        F.expr("left(word, start)").alias("before"),
        F.substr("word", left_out + 1, F.length("word")).alias("after"),
        F.substr("word", F.col("start") + 1, left_out - F.col("start")).alias("part"),
    )


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (word, near) of different words one inserted, deleted or replaced letter apart.

    ``words`` holds ``word``, each once.  A state with more than
    ``WORDS_PER_STATE`` words is divided until one place for the edit is left, when
    the alphabet bounds the number of words.  So no task gets a large group whole.
    """
    length = F.length("word")
    both = F.inline(F.array(*[F.struct(F.lit(more == 1).alias("longer"), (length - more).alias("length")) for more in (0, 1)]))
    words = words.where(F.col("word") != "").select("word", both).select("*", F.lit(0).alias("start"), F.col("length").alias("end"))
    todo, ready = _states(words.select("word", "longer", "length", _halves(F.col("start"), F.col("end")))), []
    while True:
        can_divide = F.col("end") - F.col("start") > 1
        large = checkpoint(todo.where(can_divide).groupBy(*STATE).count().where(F.col("count") > WORDS_PER_STATE).drop("count"))
        if large.isEmpty():
            break
        ready.append(todo.join(large, STATE, "left_anti"))
        todo = todo.join(large, STATE, "left_semi").select("word", "longer", "length", _halves(F.col("start"), F.col("end")))
        todo = checkpoint(_states(todo))
    for states in ready:
        todo = todo.unionByName(states)
    parts = lambda longer: F.collect_list(F.when(F.col("longer") == longer, F.col("part")))
    states = todo.groupBy(*STATE).agg(parts(False).alias("words"), parts(True).alias("longer"))
    states = states.where((F.size("words") > 0) & (F.size("words") + F.size("longer") > 1))
    pairs = states.select("before", "after", "words", "longer").mapInPandas(_pairs, PAIR_TYPE)
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def follow(forms: DataFrame) -> DataFrame:
    """The last word reached from each word: word, root.  ``forms`` holds each word that has a form, and that form.

    Every round doubles the steps that are taken.  Forms are at least twice as
    frequent as their words, so a handful of rounds suffices.
    """
    roots = checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpoint(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Lead each word to its usual spelling: word, n, n_near, form, form_n, root.

    ``words`` holds ``word`` and ``n``, how often it occurs; rows of the same word
    add up, and other columns are ignored.  Words that are null, shorter or rarer than
    asked for take no part.  n_near counts the words one inserted, deleted or replaced
    letter away.  The most frequent of them, ties to the first in code-point order, is the
    form if it is at least twice as frequent as the word, else there is none.  root is
    the word that following forms ends at, the word itself if it has no form.
    """
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    counts = checkpoint(counts)
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    all_words = counts.join(best, "word", "left")
    is_form = -F.col("best.minus_n") >= 2 * F.col("n")
    all_words = checkpoint(
        all_words.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.minus_n")).alias("form_n"))
    )
    roots = follow(all_words.where(F.col("form").isNotNull()))
    return all_words.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
