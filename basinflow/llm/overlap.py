"""N-gram Jaccard join: groups of documents whose word shingles overlap by 80 % or more.

The search follows DivideSkip.  To reach the overlap it needs, a partner must
occur in one of the few inverted lists that are left when a set's longest lists
are put aside.  Only those short lists are built and merged; the shuffle does
the merging.  The long lists are never built: a candidate is looked up in them
by binary search in its own sorted shingles.

Where few sets share a list, they are compared with each other.  Many sets in one
list are mostly copies of one text and would make as many comparisons as there are
pairs, so each of them is compared with one other set only, its hub.  Two sets that do not
both link with the hub can only link with each other if they differ from it in the
same way.  So what each set has beyond the hub, or lacks, makes new lists, which
are searched like the first ones.  A group of near copies therefore costs about as
many comparisons as it has members, and no link is lost.

Most comparisons need no shingles: each set has a short bitmap of the parity of
its hashes, and the bits in which two bitmaps differ are a lower bound for the
shingles in which the sets differ.  Only pairs that pass it are compared in full.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from basinflow.llm.batches import small
from basinflow.session import checkpoint, small_side, work_dir

WORDS = 5  # words in a shingle
SHARE = (80, 100)  # least intersection over union, as a fraction
BUCKETS = 2**22  # counters that estimate how often a shingle occurs
BLOCKS = 64  # parts in which the counters are added up
LONG = 16  # a list that more sets than this share is searched with hubs
HUB_ROUNDS = 3
BAND = 1.3  # hubs are chosen among sets of similar size; sets that link differ by a smaller factor
CHUNK = 2**18  # shingles that are counted at once


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of the whole text.

    Words are separated by ASCII white space and A-Z count as lower case.
    Fewer words than a shingle holds make one shingle; no words make none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    h = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(h))
    if not width:
        return h
    mixed = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + h[i : len(h) - width + 1 + i]
    return np.unique((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB))


def _set_id(found: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxh3_64_intdigest(found.tobytes()))) if len(found) else 0)


def parity(found: np.ndarray) -> bytes:
    """Bitmap of two to four bits a shingle: whether an odd number of hashes falls on each bit."""
    size = max(64, 1 << (2 * len(found) - 1).bit_length())
    return np.packbits(np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.uint8) & 1).tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """At least so many shingles are in only one of the two sets with these bitmaps."""
    x, y = (x, y) if len(x) <= len(y) else (y, x)
    folded = np.bitwise_xor.reduce(np.frombuffer(y, np.uint64).reshape(-1, len(x) // 8), axis=0)
    return int(np.bitwise_count(folded ^ np.frombuffer(x, np.uint64)).sum())


def _needed(n: Column, m: Column) -> Column:
    """Least intersection of two sets of sizes n and m that reaches the share."""
    return F.ceil((n + m) * SHARE[0] / (SHARE[0] + SHARE[1]))


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Set id and size of each document, and at the end how often shingles fell into each bucket."""
    counts, held, size = np.zeros(BUCKETS, np.uint32), [], 0

    def count() -> None:
        buckets, times = np.unique(np.concatenate(held), return_counts=True)
        counts[buckets] += times.astype(np.uint32)

    for batch in small(batches):
        sets = [shingles(t) for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "set_id": list(map(_set_id, sets)), "n": list(map(len, sets)), "block": -1, "counts": None})
        for found in sets:
            held.append((found % np.uint64(BUCKETS)).astype(np.int32))
            size += len(found)
            if size > CHUNK:
                count()
                held, size = [], 0
    if held:
        count()
    if counts.any():
        parts = [zlib.compress(np.minimum(c, 65535).astype(np.uint16).tobytes(), 1) for c in np.split(counts, BLOCKS)]
        yield pd.DataFrame({"doc_id": None, "set_id": 0, "n": 0, "block": range(BLOCKS), "counts": parts})


def _bucket_counts(summary: DataFrame) -> np.ndarray:
    """Add up the counters of all tasks, part by part; the sum has a fixed size."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(zlib.decompress(counts), np.uint16).astype(np.uint32)
        yield pd.DataFrame({"block": list(sums), "counts": [np.minimum(s, 2**24 - 1).tobytes() for s in sums.values()]})

    parts = summary.where("block >= 0").select("block", "counts").repartition(BLOCKS, "block").mapInPandas(add, "block int, counts binary")
    total = np.zeros((BLOCKS, BUCKETS // BLOCKS), np.uint32)
    for row in parts.toLocalIterator():
        total[row["block"]] = np.frombuffer(row["counts"], np.uint32)
    return total.ravel()


def _rarest(found: np.ndarray, n: int, counts: np.ndarray) -> np.ndarray:
    """The rarest of the shingles ``found`` in a set of n: all but so many that no partner can do with the others alone."""
    short = n - -(-n * SHARE[0] // SHARE[1]) + 1
    if short >= len(found):
        return found
    order = counts[(found % np.uint64(BUCKETS)).astype(np.int64)].astype(np.uint64) << np.uint64(40) | found >> np.uint64(24)
    # Shingles that tie with the last one belong to every such list.
    return found[order <= np.partition(order, short - 1)[short - 1]]


def _short_lists(documents: DataFrame, shared: Broadcast) -> DataFrame:
    """Each set with its rarest shingles; ``shared`` holds how often shingles occur."""

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, seen = shared.value, set()
        for batch in small(batches):
            rows = []
            for text in batch["text"]:
                found = shingles(text)
                set_id, n = _set_id(found), len(found)
                if n and set_id not in seen:
                    seen = seen if len(seen) < 500_000 else set()
                    seen.add(set_id)
                    rows.append((set_id, n, parity(found), _rarest(found, n, counts).view(np.int64)))
            yield pd.DataFrame(rows, columns=["set_id", "n", "bits", "shingles"])

    return documents.select("text").mapInPandas(rarest, "set_id long, n int, bits binary, shingles array<long>")


def _shared_entries(lists: DataFrame) -> DataFrame:
    """Entries (shingle, set_id) of all lists that hold more than one set."""
    entries = lists.select(F.explode("shingles").alias("shingle"), "set_id")
    one_list = Window.partitionBy("shingle").orderBy("set_id")
    whole = one_list.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = entries.select(
        "shingle", "set_id", F.lag("set_id").over(one_list).alias("before"), F.first("set_id").over(whole).alias("low"), F.last("set_id").over(whole).alias("high")
    )
    return marked.where("low < high and (before is null or before < set_id)").select("shingle", "set_id")


def connect(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): node and component, its smallest node.

    Alternates between hanging larger neighbours and smaller neighbours of each
    node on its smallest neighbour, until nothing changes.
    """
    edges = checkpoint(links.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low"))
        edges = checkpoint(small.where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _close(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) that can link as far as their bitmaps tell."""

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            differ = np.fromiter(map(least_difference, batch["x"], batch["y"]), np.int64, len(batch))
            yield batch.loc[differ * sum(SHARE) <= (batch["n"] + batch["m"]) * (SHARE[1] - SHARE[0]), ["a", "b"]]

    x = nodes.select(F.col("set_id").alias("a"), "n", F.col("bits").alias("x"))
    y = nodes.select(F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("bits").alias("y"))
    return pairs.select("a", "b").join(x, "a").join(y, "b").mapInPandas(bound, "a long, b long")


def _with_sets(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, folder: str) -> DataFrame:
    """The pairs (a, b) with all shingles of both, x and y; ``pairs`` is a stored table, and sets are written to ``folder``."""

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small(batches, 100):
            yield pd.DataFrame({"set_id": batch["set_id"], "found": [shingles(t).tobytes() for t in batch["text"]]})

    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(nodes.select("set_id", "doc_id"), "set_id")
    texts = documents.join(small_side(needed), "doc_id").select("set_id", "text")
    texts.mapInPandas(full_sets, "set_id long, found binary").write.parquet(f"{folder}/sets")
    sets = documents.sparkSession.read.parquet(f"{folder}/sets")
    with_x = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("found").alias("x")), "a")
    return with_x.join(sets.select(F.col("set_id").alias("b"), F.col("found").alias("y")), "b").select("a", "b", "x", "y")


def _linked(n: int, m: int, common: int) -> bool:
    return common * SHARE[1] >= SHARE[0] * (n + m - common)


def _probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs that link, by all their shingles."""
    for batch in batches:
        keep = []
        for x, y in zip(batch["x"], batch["y"]):
            x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
            common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            keep.append(_linked(len(x), len(y), common))
        yield batch.loc[keep, ["a", "b"]]


def _list_pairs(entries: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that share a list and can link by their sizes, but for two that both link with the hub of the list."""
    x = entries.select("list", F.col("set_id").alias("a"), "n", F.col("outside").alias("x_outside"))
    y = entries.select("list", F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("outside").alias("y_outside"))
    n, m = F.col("n"), F.col("m")
    return x.join(y, "list").where("a < b and (x_outside or y_outside)").where(F.least(n, m) >= _needed(n, m)).select("a", "b")


def _hub_pairs(entries: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each set a of long lists with its hubs b; all sets of similar size in a list have one in common.

    A list elects the set that was in most long lists at first, as the original of a group of edited copies is.  An elected
    set gives way to the one that most of its own lists elect, so that nearly all lists of a group have the same hub.
    """
    band = F.floor(F.log("n") / math.log(BAND))
    sized = entries.join(ranks, "set_id").select("list", "set_id", "count", band.alias("band"))
    # An elected set may be two bands away, so that sets on both sides of a limit elect the same one.
    around = sized.withColumn("band", F.explode(F.sequence(F.col("band") - 2, F.col("band") + 3)))
    elected = around.groupBy("list", "band").agg(F.max_by("set_id", F.struct("count", "set_id")).alias("elected"))
    searched = sized.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    votes = searched.join(elected, ["list", "band"]).groupBy("set_id", "elected").count()
    hubs = votes.groupBy(F.col("set_id").alias("elected")).agg(F.max_by("elected", F.struct("count", "elected")).alias("b"))
    return votes.join(hubs, "elected").where("set_id <> b").select(F.col("set_id").alias("a"), "b").distinct()


def _differences(pairs: DataFrame, shared: Broadcast) -> DataFrame:
    """How each set a differs from its hub b, as entries of new lists, and a row of kind ``link`` if it links with it.

    Take two sets of which one does not link with the hub.  If they link with each other, they

    - share a shingle that the hub has not, among the rarest ones of both (kind ``extra``), or
    - lack the same shingles of the hub.  Then the one that does not link with it lacks (kind ``lacking``) at least
      one of the few shingles that are listed for the other (kind ``missed``).  Which ones are listed is free, so
      these are the most frequent, which the fewest copies lack.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = shared.value
        for batch in small(batches, 100):
            rows, values = [], []
            for a, b, x, y in zip(batch["a"], batch["b"], batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                extra, lacking = np.setdiff1d(x, y, True), np.setdiff1d(y, x, True)
                n, more, less = len(x), len(extra), len(lacking)
                outside = not _linked(n, len(y), n - more)
                found = {"extra": _rarest(extra, n, counts)} if outside else {"link": np.zeros(1, np.uint64), "extra": _rarest(extra, n, counts)}
                if more * SHARE[1] <= n * (SHARE[1] - SHARE[0]):  # else a partner has to share some of the extra ones
                    listed = max(0, less - (more * SHARE[0] + less * SHARE[1]) // sum(SHARE))
                    often = np.argsort(counts[(lacking % np.uint64(BUCKETS)).astype(np.int64)], kind="stable")[less - listed :]
                    found |= {"missed": lacking[often], "lacking": lacking} if outside else {"missed": lacking[often]}
                rows += [(kind, b, a, n, more, less, outside, len(part)) for kind, part in found.items()]
                values += found.values()
            if rows:
                table = pd.DataFrame(rows, columns=["kind", "hub", "set_id", "n", "more", "less", "outside", "size"])
                yield table.loc[table.index.repeat(table.pop("size"))].assign(shingle=np.concatenate(values).view(np.int64))

    return pairs.mapInPandas(compare, "kind string, hub long, set_id long, n int, more int, less int, outside boolean, shingle long")


def _lacking_pairs(differences: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that lack the same shingle of their hub and can link without sharing any that it has not."""
    x = differences.where("kind = 'lacking'").select("hub", "shingle", F.col("set_id").alias("a"), "n", "more", "less")
    y = differences.where("kind = 'missed'").select("hub", "shingle", F.col("set_id").alias("b"), *[F.col(c).alias(f"{c}_b") for c in ("n", "more", "less")])
    apart = F.col("more") + F.col("more_b") + F.abs(F.col("less") - F.col("less_b"))
    possible = apart * sum(SHARE) <= (F.col("n") + F.col("n_b")) * (SHARE[1] - SHARE[0])
    return x.join(y, ["hub", "shingle"]).where("a <> b").where(possible).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def link_documents(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, and component_id.

    Two documents link when their sets of shingles have an intersection of at
    least 80 % of their union, and ``component_id`` is the smallest doc_id that
    can be reached over links.  ``documents`` holds doc_id and text; other
    columns are ignored.  Null texts and texts without words have no shingles
    and link with nothing.  An empty table gives an empty result.

    Equal sets are one node of the search, known by a 64-bit hash, so exact
    copies cost nothing beyond their first.  Intermediate tables are written to
    the shared folder.
    """
    spark, documents = documents.sparkSession, documents.select("doc_id", "text")
    folder = work_dir(spark, "overlap")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    summary = stored(documents.mapInPandas(_summarise, "doc_id long, set_id long, n int, block int, counts binary"), "summary")
    ids = summary.where("block < 0").select("doc_id", "set_id", "n")
    firsts = ids.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    counts = spark.sparkContext.broadcast(_bucket_counts(summary))
    lists = stored(_short_lists(documents, counts), "lists")
    entries = stored(_shared_entries(lists), "entries")
    shared = entries.groupBy("set_id").agg(F.count("*").alias("shared"))
    met = lists.select("set_id", "n", "bits").join(small_side(shared), "set_id").groupBy("set_id").agg(*[F.first(c).alias(c) for c in ("n", "shared", "bits")])
    nodes = stored(met.join(firsts, "set_id"), "nodes")

    entries = entries.join(nodes.select("set_id", "n"), "set_id").select(F.col("shingle").alias("list"), "set_id", "n", F.lit(True).alias("outside"))
    # Tables are stored in each round, so that plans stay small.
    pairs, links, compared = [], [], None
    for step in range(HUB_ROUNDS):
        sizes = entries.groupBy("list").agg(F.count("*").alias("size"), F.max("outside").alias("open"))
        long = small_side(stored(sizes.where(F.col("size") > LONG), f"long{step}"))
        pairs.append(stored(_list_pairs(entries.join(long, "list", "left_anti")).distinct(), f"pairs{step}"))
        searched = stored(entries.join(long.where("open"), "list").select(entries.columns), f"searched{step}")
        ranks = ranks if compared else searched.groupBy("set_id").count()
        hubs = stored(_hub_pairs(searched, ranks), f"hubs{step}")
        if compared:  # sets that were all compared with a hub before need no second search
            fresh = hubs.join(compared, ["a", "b"], "left_anti").select("b").distinct()
            hubs = stored(hubs.join(fresh, "b", "left_semi").select("a", "b"), f"fresh{step}")
        if hubs.isEmpty():
            break
        compared = compared.union(hubs) if compared else hubs
        differences = stored(_differences(_with_sets(hubs, nodes, documents, f"{folder}/round{step}"), counts), f"differences{step}")
        links.append(differences.where("kind = 'link'").select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
        pairs.append(stored(_lacking_pairs(differences).distinct(), f"lacking{step}"))
        entries = differences.where("kind = 'extra'").select(F.xxhash64("hub", "shingle").alias("list"), "set_id", "n", "outside")
    else:
        pairs.append(stored(_list_pairs(entries).distinct(), "pairs"))

    close = stored(_close(reduce(DataFrame.union, pairs).distinct(), nodes), "close")
    links.append(stored(_with_sets(close, nodes, documents, folder).mapInPandas(_probe, "a long, b long"), "links"))
    components = connect(reduce(DataFrame.union, links)).withColumnRenamed("node", "set_id")
    component = F.coalesce("component", "set_id").alias("component")
    linked = firsts.join(components, "set_id", "left").select("set_id", "doc_id", component)
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = linked.join(least, "component").select("set_id", "component_id")
    return ids.join(labels, "set_id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce(F.when(F.col("n") > 0, F.col("component_id")), "doc_id").alias("component_id")
    )


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group of linked documents, with all its columns."""
    others = link_documents(documents).where("doc_id <> component_id").select("doc_id")
    return documents.join(others, "doc_id", "left_anti").select(documents.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_documents(spark.read.parquet(f"{root}/documents.parquet"))
