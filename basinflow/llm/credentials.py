"""Secret scans: credentials by pattern, and strings in sensitive places that do not compress.

Three patterns find assignments, access keys and long hexadecimal strings.  A
fourth kind, ``novel``, is found by compression: a string near a word such as
``key`` or ``auth`` is compressed with zstandard, primed with the code around it
and with a dictionary of identifiers.  Ordinary names repeat what is there and
cost few bytes; random strings cost nearly all they hold.  Short names cost as
much, so strings with few digits also have to be unlike names in their letters:
pairs of letters that identifiers rarely hold, and many changes of case.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinflow.llm.batches import small

KINDS = ("assign", "access", "hex", "novel")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Strings worth measuring, and what has to stand in front of them on the same line.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(r"pass|pwd|secret|token|key|auth|credential|bearer|private|signature", re.IGNORECASE | re.ASCII)
CONTEXT_CHARS = 40  # how far in front of a string a sensitive word counts
AROUND_CHARS = 2_000  # code on either side that primes the compressor
MANY_DIGITS = 3  # names end in one or two at most
UNLIKE_NAMES = 5.7  # bits a character from which letters are not those of a name
UNLIKE_WORDS = 5.3  # the same for strings in small letters only, which have no changes of case
NOVELTY = 0.6  # compressed bytes a character from which a string counts as random; base64 costs 0.75

IDENTIFIERS = """
access account address algorithm application argument array async attribute auth authorization await base64 bearer
boolean buffer bytes cache callback certificate char class client config configuration connection const constructor
content context controller cookie count create credential data database date debug decode default define delete
description destination dictionary document element encode encoding encrypt endpoint environment error event exception
execute export extends factory field file filter float format function generate handler hash header host http https
identifier implements import index initialize input instance integer interface iterator json key kubernetes length
library listener loader local location login manager message method model module name namespace network node null number
object option output package parameter parse passphrase password path permission placeholder port private process
production project property protected protocol provider public query queue random read record refresh register remote
repository request require response result return role schema secret security select send sequence server service session
setting signature size source static status storage stream string struct subscription system table template test text
thread time timeout timestamp token transaction type undefined unique update upload user username utils validate value
variable vector verify version void widget window worker write abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
0123456789 your_api_key_here changeme example xxxxxxxxxxxxxxxxxxxxxxxx
"""

# How often letters follow each other in identifiers; a space stands for either end of a word.
WORDS = [f" {word} " for word in re.findall(r"\b[a-z]{2,18}\b", IDENTIFIERS)]
PAIRS = Counter(pair for word in WORDS for pair in zip(word, word[1:]))
LETTERS = Counter(letter for word in WORDS for letter in word[:-1])
PART = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

Span = tuple[str, int, int]


def _compressed_size(data: bytes, primer: bytes) -> int:
    dictionary = zstandard.ZstdCompressionDict(primer, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return len(zstandard.ZstdCompressor(level=9, dict_data=dictionary, write_content_size=False).compress(data))


def novelty(candidate: str, around: str, identifiers: str = IDENTIFIERS) -> float:
    """Bytes that ``candidate`` adds per character to the compressed size of a line break."""
    primer = (identifiers + identifiers.title() + around).encode("utf-8", "replace")  # names join words with capitals
    size = _compressed_size(b"\n" + candidate.encode(), primer) - _compressed_size(b"\n", primer)
    return size / len(candidate)


def name_bits(candidate: str) -> float:
    """Bits a character that ``candidate`` takes if its parts are spelt like identifiers."""
    bits = 0.0
    for part in PART.findall(candidate):
        bits += 2  # a part begins
        if part.isdecimal():
            bits += math.log2(10) * len(part)
        else:
            word = f" {part.lower()} "
            bits -= sum(math.log2((PAIRS[pair] + 0.3) / (LETTERS[pair[0]] + 0.3 * 27)) for pair in zip(word, word[1:]))
    return bits / len(candidate)


def _may_be_random(candidate: str) -> bool:
    """False for plain numbers and for what is spelt like a name."""
    if len(re.findall("[0-9]", candidate)) >= MANY_DIGITS:
        return not candidate.isdecimal()
    return name_bits(candidate) >= (UNLIKE_WORDS if candidate.islower() else UNLIKE_NAMES)


def _novel(text: str, taken: list[Span]) -> Iterator[Span]:
    """Incompressible strings in sensitive places that no pattern has found."""
    covered = bytearray(len(text))
    for _, start, stop in taken:
        covered[start:stop] = b"\1" * (stop - start)
    seen_to, ahead = 0, CANDIDATE.search(text)
    for end in (m.end() for m in SENSITIVE.finditer(text)):
        # A string may begin after the sensitive word or be separated from it by a few characters.
        while ahead:
            if ahead.start() < max(end, seen_to):  # else it is still the next one, however many words point to it
                ahead = CANDIDATE.search(text, max(end, seen_to))
                continue
            m = ahead
            if m.start() - end > CONTEXT_CHARS or "\n" in text[end : m.start()]:
                break
            start, stop = seen = m.span()
            seen_to = stop
            if 1 in covered[start:stop] or not _may_be_random(m[0]):
                continue
            around = text[max(0, start - AROUND_CHARS) : start] + "\n" + text[stop : stop + AROUND_CHARS]
            if novelty(m[0], around) >= NOVELTY:
                yield ("novel", *seen)


def find_secrets(text: str | None) -> list[Span]:
    """(kind, start, end) of every secret in the whole text, by start and kind; positions in characters."""
    if not text:
        return []
    spans: list[Span] = []
    lower = text.lower()
    # The patterns are slow; a plain search for what each needs rules out nearly every text.
    if any(word in lower for word in KEYWORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if CANDIDATE.search(text):
        spans += list(_novel(text, spans))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None) -> str | None:
    """The text with each secret replaced by ``<KIND>``; overlapping secrets become one."""
    out, at = [], 0
    for kind, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def scan_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``secrets``, an array of kind, start and end.

    ``documents`` holds doc_id and text; other columns are ignored.  Null and
    empty texts hold no secrets, repeated rows are scanned each by itself, and
    texts of any length are scanned whole.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small(batches):
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": found})

    return documents.select("doc_id", "text").mapInPandas(scan, "doc_id long, secrets array<struct<kind string, start int, end int>>")


def redact_documents(documents: DataFrame) -> DataFrame:
    """Replace the secrets in ``text``; every row and other column stays, n_chars follows the text."""
    cleaned = F.pandas_udf(lambda texts: texts.map(redact, na_action="ignore"), "string")
    out = documents.withColumn("text", cleaned("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else out


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in every document.

    Columns: doc_id; n_assign, n_access, n_hex, n_novel; base_sha256, a digest
    of the places found by the three patterns; spans, all places as
    kind:start:end joined by commas.
    """
    found = scan_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", *[count(kind) for kind in KINDS], F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans")
    )
