"""Document fingerprints that stay comparable between short and very long texts.

A fingerprint is the set of all shingle hashes below a fixed share of the hash
range, so its size follows that of the text.  Fingerprints of parts can be merged
into that of the whole, and the share of a note found in a book is estimated from
the two fingerprints alone.  A text with few such hashes keeps its smallest ones,
so that short texts have a fingerprint too.  All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5  # words in a shingle
SHARE = 8  # one shingle hash in so many is kept
LEAST = 64  # so many of the smallest hashes are kept at least
HIGHEST = 2**63 - 1
LIMIT = -(2**63) + 2**64 // SHARE  # hashes are signed


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _shingles(words: Column) -> Column:
    """A hash of each run of words; all words together if there are fewer."""
    first = F.slice(words, 1, F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)))
    return F.transform(first, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, SHINGLE)]))


def fingerprint(text: Column) -> Column:
    """Ascending hashes of the shingles that the fingerprint of a text keeps.

    Words are what stands between white space, in lower case.  Repeated shingles
    count once, so equal texts and texts that repeat themselves are alike.  Null,
    empty and blank texts have an empty fingerprint.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    hashes = _once(F.transform(words, lambda word: F.xxhash64(word)), _shingles)
    return F.filter(F.array_sort(F.array_distinct(hashes)), lambda h, i: (h < LIMIT) | (i < LEAST))


def merge(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together, from theirs; shingles across the joint are not in it."""
    return F.array_sort(F.array_union(*_comparable(a, b)))


def _complete_up_to(kept: Column) -> Column:
    """The hash up to which a fingerprint has every shingle of its text."""
    return F.when(F.size(kept) < LEAST, F.lit(HIGHEST)).otherwise(F.greatest(F.array_max(kept), F.lit(LIMIT)))


def _comparable(a: Column, b: Column) -> tuple[Column, Column]:
    """The hashes of both fingerprints in the range where both are complete."""
    end = F.least(_complete_up_to(a), _complete_up_to(b))
    return F.filter(a, lambda h: h <= end), F.filter(b, lambda h: h <= end)


def _share(a: Column, b: Column, whole: Callable[[Column, Column, Column], Column]) -> Column:
    a_kept, b_kept = _comparable(a, b)
    sizes = F.struct(F.size(a_kept).alias("a"), F.size(b_kept).alias("b"), F.size(F.array_intersect(a_kept, b_kept)).alias("both"))
    share = _once(sizes, lambda n: n["both"] / F.nullif(whole(n["a"], n["b"], n["both"]), F.lit(0)))
    return F.coalesce(share, (F.size(a) == F.size(b)).cast("double"))


def similarity(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of either text that are in both, 0 to 1; two empty fingerprints are alike."""
    return _share(a, b, lambda a, b, both: a + b - both)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of text ``a`` that text ``b`` has too, 0 to 1."""
    return _share(a, b, lambda a, b, both: a)


def as_text(kept: Column) -> Column:
    """A fingerprint as a string, 16 hex digits a hash."""
    return F.array_join(F.transform(kept, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
