"""Token counts by field and line, from one encoding of the whole document.

Fields are joined with line feeds and encoded once, as a model would read them.
Each token covers a span of that text, and spans are matched with the intervals
of fields and lines.  A token that crosses a boundary belongs to the interval
that holds its first byte, so counts add up to the tokens of the document.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST_PART = 400_000  # characters that the encoder sees at once; longer texts are cut where no token can cross


@lru_cache(maxsize=2)
def _encoding(ranks_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder and the number of bytes of each token."""
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks_file.splitlines())}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for piece, rank in ranks.items():
        sizes[rank] = len(piece)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def _parts(text: str) -> Iterator[str]:
    """Cut a very long text in front of a space that follows a letter, or else between matches of the split pattern.

    No token can cross either place.  A single match that is too long stays whole.
    """
    at = 0
    while len(text) - at > LONGEST_PART:
        cut = text.rfind(" ", at + 1, at + LONGEST_PART)
        while cut > at and not text[cut - 1].isalpha():
            cut = text.rfind(" ", at + 1, cut)
        if cut <= at:
            for match in regex.finditer(SPLIT_PATTERN, text, pos=at):
                if cut > at and match.end() > at + LONGEST_PART:
                    break
                if not match[0].isspace():  # white space at the end of a part would be split in another way
                    cut = match.end()
            if cut <= at:
                break
        yield text[at:cut]
        at = cut
    yield text[at:]


def token_starts(text: str, encoding: tiktoken.Encoding, sizes: np.ndarray) -> np.ndarray:
    """Byte position at which each token of the text starts."""
    ids = np.concatenate([encoding.encode_to_numpy(part, disallowed_special=()) for part in _parts(text)])
    ends = np.cumsum(sizes[ids])
    return ends - sizes[ids]


def count_within(starts: np.ndarray, intervals: np.ndarray) -> np.ndarray:
    """Tokens per interval; ``intervals`` holds the sorted byte positions at which they begin, the first at 0."""
    return np.bincount(np.searchsorted(intervals, starts, side="right") - 1, minlength=len(intervals))


def _line_starts(data: bytes) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1])


def count_tokens(documents: DataFrame, ranks_path: str, fields: tuple[str, ...] = ("source", "lang", "text")) -> DataFrame:
    """One row per document: doc_id, n_tokens, field_tokens (in order of ``fields``) and line_tokens.

    ``line_tokens`` counts the tokens of each line of the last field.  The line
    feed that ends a field or line belongs to it.  Null fields count as empty,
    and empty fields and lines have their own count, which may be zero.  Other
    columns are ignored, and repeated rows are counted each.
    """
    with open(ranks_path, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(ranks.value)
        for batch in batches:
            totals, by_field, by_line = [], [], []
            for values in zip(*(batch[f] for f in fields)):
                texts = [v.as_py() or "" for v in values]
                lengths = [len(t.encode()) + 1 for t in texts]
                begins = np.concatenate([[0], np.cumsum(lengths[:-1])]).astype(np.int64)
                starts = token_starts("\n".join(texts), encoding, sizes)
                totals.append(len(starts))
                by_field.append(count_within(starts, begins))
                lines = _line_starts(texts[-1].encode()) + begins[-1]
                by_line.append(count_within(starts[np.searchsorted(starts, begins[-1]) :], lines))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(totals, pa.int64()), int_lists(by_field), int_lists(by_line)],
                ["doc_id", "n_tokens", "field_tokens", "line_tokens"],
            )

    columns = documents.select("doc_id", *[documents[f].cast("string").alias(f) for f in fields])
    return columns.mapInArrow(count, "doc_id long, n_tokens long, field_tokens array<int>, line_tokens array<int>")


def int_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrow lists of integers from one array per row."""
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays).astype(np.int32) if arrays else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document by field and by line of its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), path)
