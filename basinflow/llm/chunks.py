"""Substring dedup by content-defined chunks.

Texts are cut where a gear hash, which rolls over the last bytes, is the least
among its neighbours.  Cuts depend on nothing but the text around them, so an
insertion moves only the chunks next to it.  Cuts are so close that every passage
of 50 words holds a whole chunk.  Chunks are compared by digest, and those that
occur in several documents are seeds: only the windows of 50 words around them
are digested and counted one by one, which gives the exact extent of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from basinflow.llm.batches import small
from basinflow.session import work_dir

LEAST_WORDS = 50  # words that a repeated passage has at least

WINDOW_TYPE = "doc_id long, chunk long, at int, start int, end int, digest long"

GEAR_BYTES = 16  # bytes that the rolling hash looks back; a power of two
GEAR_WORDS = GEAR_BYTES // 2  # words that hold so many bytes at least, with what follows each
GEAR = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)  # one random number for each byte, always the same ones


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at each byte: the sum of the last bytes' numbers, each shifted by its distance."""
    sums, covered = GEAR[data], 1
    while covered < GEAR_BYTES:
        sums[covered:] = sums[covered:] + (sums[:-covered] << np.uint64(covered))
        covered *= 2
    return sums


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the least of each ``width`` neighbouring values, the first of equal ones."""
    places, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = places[:-step], places[step:]
        places, covered = np.where(values[right] < values[left], right, left), covered + step
    return places


class WordWindows:
    """All windows of ``n_words`` words in some texts, none of which reaches from one text into another.

    ``row`` is the text of each window, ``at`` its first word and ``chunk`` the
    digest of the first chunk that lies in it for certain.  Words are what stands
    between blanks and control characters.

    A cut is a word end whose gear hash is the least of some ``width`` neighbours.
    The first and the last ``width`` word ends of a window, after those whose hash
    looks back beyond it, each hold one.  Cuts between these two are the same
    wherever the window's text occurs.
    """

    def __init__(self, texts: list[str | None], n_words: int):
        texts = [t or "" for t in texts]
        self.data = "\n".join(texts).encode("utf-8", "replace")
        values = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff(values > 32, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        characters = np.concatenate([[0], np.cumsum(values & 0xC0 != 0x80)])
        begins = np.cumsum([0, *[len(t) + 1 for t in texts[:-1]]])
        row = np.searchsorted(begins, characters[starts], side="right") - 1
        n = max(0, len(starts) - n_words + 1)
        first = np.flatnonzero(row[:n] == row[n_words - 1 :][:n])
        self.row, self.at = row[first], first - np.searchsorted(row, row[first])
        self.places = starts[first], ends[first + n_words - 1]
        self.start, self.end = (characters[p] - begins[self.row] for p in self.places)
        self.chunk = np.zeros(0, np.int64)
        if len(first):
            width = (n_words - GEAR_WORDS) // 2
            least = sliding_least(gear_hashes(values)[ends - 1], width)
            cuts = np.unique(least)
            bounds = ends[cuts].tolist()
            chunks = np.array([xxh3_64_intdigest(self.data[a:b]) for a, b in zip(bounds, bounds[1:])], np.uint64)
            self.chunk = chunks[np.searchsorted(cuts, least[first + GEAR_WORDS])].view(np.int64)

    def digests(self, chosen: np.ndarray) -> np.ndarray:
        """64-bit digests of the chosen windows; with that of its chunk, 128 bits tell a window from others."""
        spans = zip(*(p[chosen].tolist() for p in self.places))
        return np.array([xxh3_64_intdigest(self.data[a:b]) for a, b in spans], np.uint64).view(np.int64)


def seed_chunks(documents: DataFrame, n_words: int) -> DataFrame:
    """The chunks of each text that windows are known by, neighbours with the same one taken together."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small(batches):
            windows = WordWindows(batch["text"].tolist(), n_words)
            new = np.diff(windows.chunk, prepend=0).astype(bool) | np.diff(windows.row, prepend=-1).astype(bool)
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[windows.row[new]], "chunk": windows.chunk[new]})

    return documents.mapInPandas(find, "doc_id long, chunk long")


def digest_windows(documents: DataFrame, n_words: int) -> DataFrame:
    """Place and digest of the windows of each text whose chunk is among those in its column ``shared``."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small(batches):
            windows = WordWindows(batch["text"].tolist(), n_words)
            # Chunks of the whole batch: one of another text only adds a window to be counted.
            chosen = np.flatnonzero(np.isin(windows.chunk, np.concatenate(batch["shared"].tolist())))
            places = {"chunk": windows.chunk[chosen], "at": windows.at[chosen], "start": windows.start[chosen], "end": windows.end[chosen]}
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[windows.row[chosen]], **places, "digest": windows.digests(chosen)})

    return documents.mapInPandas(digest, WINDOW_TYPE)


def repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of at least ``least_words`` words (10 or more) that occur in more than one document, one row for each occurrence.

    Columns: doc_id; start and end in characters; n_words; first_doc_id, the
    smallest doc_id that holds the passage.  The copy in that document is the one
    to keep.  Every passage of ``least_words`` whole words and more is found, with
    the blanks between them alike.  Where a passage goes on in fewer documents
    than it began in, the longer one has a row of its own, which overlaps the
    other.  Null and empty texts have no passages, and repeats within one document
    alone are not reported.  Rows that repeat a doc_id count as one document, rows
    without a doc_id are left out, other columns are ignored, and an empty table
    gives an empty result.  Texts are read whole, whatever their length.
    """
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    path = work_dir(documents.sparkSession, "chunks")
    seed_chunks(texts, least_words).write.parquet(path)
    known = documents.sparkSession.read.parquet(path)
    shared = known.groupBy("chunk").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    shared = known.join(shared, "chunk").groupBy("doc_id").agg(F.collect_set("chunk").alias("shared"))

    # Equal windows are known by equal chunks, and so are most neighbours: dealt out by chunk, both meet in one task.
    windows = digest_windows(texts.join(shared, "doc_id"), least_words).repartition("chunk")
    alike = Window.partitionBy("chunk", "digest")
    first = F.min(F.struct("doc_id", "at")).over(alike)
    found = windows.select("*", first.alias("first"), F.max("doc_id").over(alike).alias("last_doc_id")).where("first.doc_id < last_doc_id")

    # Windows that overlap are one passage if they lie at the same distance in the first document, too.
    line = ["doc_id", F.col("first.doc_id").alias("first_doc_id"), (F.col("first.at") - F.col("at")).alias("distance")]
    extent = [F.min("start").alias("start"), F.max("end").alias("end"), F.min("at").alias("at"), F.max("last").alias("last")]
    parts = found.withColumn("last", F.col("at")).groupBy("chunk", *line, F.floor(F.col("at") / least_words)).agg(*extent)
    in_order = Window.partitionBy("doc_id", "first_doc_id", "distance").orderBy("at")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("at") - before < least_words, 0).otherwise(1)
    passages = parts.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(in_order))
    n_words = (F.col("last") - F.col("at") + least_words).alias("n_words")
    return passages.groupBy("doc_id", "first_doc_id", "distance", "passage").agg(*extent).select("doc_id", "start", "end", n_words, "first_doc_id")


def drop_repeats(documents: DataFrame) -> DataFrame:
    """Cut repeated passages out of all documents but the first; every row and column stays."""
    later = repeated_passages(documents).where("doc_id <> first_doc_id")
    spans = later.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def keep_before(state, span):
        between = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.concat(state["text"], between).alias("text"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    kept = F.coalesce(F.aggregate("spans", start, keep_before, rest), F.col("text"))
    return documents.join(spans, "doc_id", "left").withColumn("text", kept).select(documents.columns)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that documents share."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
