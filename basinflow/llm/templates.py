"""Benchmark decontamination by templates, which also finds questions with other numbers and names.

Words become tokens of a template: numbers, units after numbers, and names turn
into typed placeholders.  Windows of template tokens are joined by hash with
those of the benchmark.  Windows of one document and item that lie at the same
distance belong together.  They count only if they hold enough words of the item
and every value of the item was replaced by the same value throughout.

A capital at the start of a sentence may make a name or not, so there are two
templates of each text: one takes such words as they are, the other as names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinflow.session import small_side

WINDOW = 6  # words in a window
LEAST_WORDS = 10  # words in matching windows that make a passage
LEAST_SAME = 6  # words of a passage that are the same as in the item, placeholders or not
PLAIN_WORDS = 2  # windows with fewer words that are no placeholders match only with equal values
EQUAL_RUN = 13  # so many equal words in line are a passage whatever was replaced around them

# Marks in front of the words that are placeholders in a template; CAPITAL in one of the two only.
NUMBER, UNIT, NAME, CAPITAL = "\x01", "\x02", "\x03", "\x04"
UNITS = (
    "mm", "cm", "m", "km", "in", "ft", "yd", "mi", "mg", "g", "kg", "t", "oz", "lb", "lbs", "ml", "l", "s", "min", "h", "ms", "kb", "mb", "gb",
    "meters", "metres", "kilometers", "kilometres", "miles", "feet", "inches", "grams", "kilograms", "pounds", "liters", "litres", "seconds",
    "minutes", "hours", "days", "weeks", "months", "years", "degrees", "percent", "dollars", "euros", "cents",
)

# A capital within a sentence makes a name; elsewhere it may.  What stands before is looked at last, which is quicker.
PLACEHOLDERS = (
    (NAME, r"\p{Lu}(?<=[\p{L}\d,;:] .)[\p{L}\p{M}]*"),
    (CAPITAL, r"\p{Lu}(?<![\p{L}\p{M}\p{N}\x03].)[\p{L}\p{M}]*"),
    (UNIT, rf"(?<=\d )(?:{'|'.join(UNITS)})\b"),
    (NUMBER, r"\d+(?:[.,]\d+)*"),
)
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}\x01-\x04](?<!\d[.,](?=\d))[^\p{L}\p{M}\p{N}\x01-\x04]*"  # a point or comma within a number is part of it


def template_words(text: Column) -> Column:
    """Words of a text in lower case, placeholders with their mark in front; a null text has none."""
    for mark, pattern in PLACEHOLDERS:
        text = F.regexp_replace(text, pattern, f"{mark}$0")
    return F.split(F.lower(text), BETWEEN_WORDS)


def windows(texts: DataFrame, key: str) -> DataFrame:
    """Windows of both templates of each text: key, n_words of the text, at, words, templates, and the hash of the words with placeholders left blank.

    ``templates`` holds 0 for the template with capitals as they are, and 1 for
    the one that takes them as names; a window without such words is in both.
    """
    words = texts.select(key, template_words(F.col("text")).alias("words"))
    blank = lambda capital: lambda w: F.xxhash64(F.when(w < CAPITAL, F.left(w, F.lit(1))).when(w < "\x05", capital(w)).otherwise(w))
    plain = F.transform("words", blank(lambda w: F.substr(w, F.lit(2)))).alias("plain")
    named = F.transform("words", blank(lambda w: F.lit(NAME))).alias("named")
    hashed = words.select(key, "words", plain, named)
    # Not a filter on the size, which would be moved below the words and work them out again.
    at = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW))
    part = lambda column, i: F.slice(column, i + 1, WINDOW)
    window = lambda i: F.struct(i.alias("at"), F.xxhash64(part("plain", i)).alias("plain"), F.xxhash64(part("named", i)).alias("named"), part("words", i).alias("words"))
    found = hashed.select(key, F.size("words").alias("n_words"), F.explode(F.transform(at, window)).alias("w")).select(key, "n_words", "w.*")
    one = lambda name, number: F.struct(F.col(name).alias("hash"), F.array(F.lit(number)).alias("templates"))
    both = F.array(F.struct(F.col("plain").alias("hash"), F.array(F.lit(0), F.lit(1)).alias("templates")))
    kinds = F.when(F.col("plain") == F.col("named"), both).otherwise(F.array(one("plain", 0), one("named", 1)))
    return found.select(key, "n_words", "at", "words", F.inline(kinds))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    Columns: doc_id, item_id, first_word and last_word (the passage in the
    document, counted from 0), and replaced, the values of the item that the
    document has changed.  A run of 13 equal words is always found.  So is one
    with other numbers, units and names, if 6 of its words are the same and values
    are replaced alike in all of the passage; stretches of six words with fewer than
    two plain ones count only where their values are the same.  Passages have at
    least 10 words, but items of 6 to 9 words are found where all of their words
    are the same; shorter ones match nothing.  Both tables hold ``text`` beside their id; other columns are
    ignored.  Null and short texts match nothing, and copies of a document or item
    match each.

    The windows of the benchmark are broadcast when they are few enough, so
    documents are only read.
    """
    # What stands around an item's words would make empty words, which a document has only at its own ends.
    ends = r"^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+$"
    known = windows(benchmark.withColumn("text", F.regexp_replace("text", ends, "")), "item_id")
    known = known.select("item_id", F.col("n_words").alias("item_size"), "hash", F.col("at").alias("item_at"), F.col("words").alias("item_words"), F.col("templates").alias("item_templates"))

    # Rows of numbers have the same template everywhere.  Their windows are joined by their values as well.
    is_plain = lambda w: F.when(F.array_contains("item_templates", 0), w >= CAPITAL).otherwise(w >= "\x05")
    known = known.withColumn("by_value", F.size(F.filter("item_words", is_plain)) < PLAIN_WORDS)
    values = lambda words: F.when(F.col("by_value"), F.xxhash64(F.translate(F.array_join(words, " "), NUMBER + UNIT + NAME + CAPITAL, ""))).otherwise(0)
    templates = known.select("hash", "by_value").distinct()
    known = known.withColumn("values", values("item_words")).drop("by_value")
    met = windows(documents, "doc_id").drop("n_words").join(small_side(templates), "hash").withColumn("values", values("words"))
    matches = met.join(small_side(known), ["hash", "values"])

    passage = ["doc_id", "item_id", "item_size", "distance", "template"]
    place = F.sequence(F.col("at"), F.col("at") + WINDOW - 1).alias("place")
    matches = matches.withColumn("template", F.explode(F.array_intersect("templates", "item_templates")))
    matches = matches.withColumn("distance", F.col("at") - F.col("item_at"))
    words = matches.select(*passage, F.inline(F.arrays_zip(place, "item_words", "words"))).distinct()

    marked = F.col("item_words") < "\x05"
    value = lambda word: F.regexp_replace(word, "^[\x01-\x04]", "")
    same = value(F.col("item_words")) == value(F.col("words"))
    slot = F.struct(F.translate("item_words", CAPITAL, NAME).alias("slot"), value(F.col("item_words")).alias("item"), value(F.col("words")).alias("document"))
    passages = words.groupBy(*passage).agg(
        F.count("*").alias("n"),
        F.min("place").alias("first_word"),
        F.max("place").alias("last_word"),
        F.sort_array(F.collect_list(F.when(same, F.col("place")))).alias("same"),
        F.collect_set(F.when(marked, slot)).alias("pairs"),
    )
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["slot"])))
    in_line = F.exists(F.arrays_zip(F.col("same").alias("a"), F.slice("same", EQUAL_RUN, F.size("same") + 1).alias("b")), lambda x: x["b"] - x["a"] == EQUAL_RUN - 1)
    long = (F.col("n") >= LEAST_WORDS) & (F.size("same") >= LEAST_SAME) & (consistent | F.coalesce(in_line, F.lit(False)))
    found = passages.where(long | ((F.col("item_size") < LEAST_WORDS) & (F.size("same") == F.col("item_size"))))
    replaced = F.transform(F.filter("pairs", lambda p: p["item"] != p["document"]), lambda p: F.struct(p["item"].alias("item"), p["document"].alias("document")))
    row = F.struct("first_word", "last_word", replaced.alias("replaced"))
    longest = found.groupBy("doc_id", "item_id", "distance").agg(F.max_by(row, F.struct("n", "template")).alias("row"))
    return longest.select("doc_id", "item_id", "row.*")


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns."""
    leaks = find_leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(documents.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, reworded or not."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
