"""WARC archives: pages are written as records, and records are read back and reassembled.

A payload that an archive already holds is written as a revisit, which names
the record with the payload.  A record longer than a segment is split: the
first part is followed by continuation records, which name their origin and
carry a segment number; the last also carries the total length.  The reader
groups them by origin, puts them in order, checks the length and undoes the
chunked framing of the HTTP response.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinflow.llm.batches import small
from basinflow.session import work_dir

SEGMENT_BYTES = 64 * 1024  # longest block of one record
CHUNK_BYTES = 16 * 1024  # HTTP responses are framed in chunks of this size
RECORDS_PER_FILE = 4_000  # keeps a file small enough to be read by one task
VERSION = "WARC/1.1"
NO_DATE = "1970-01-01T00:00:00Z"  # pages carry no time of their own

RECORD_TYPE = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "origin_id string, segment int, total_bytes long, block binary"
)
PAYLOAD_TYPE = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, complete boolean, payload binary"
)


def digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(lines: dict[str, object]) -> bytes:
    clean = lambda v: str(v).replace("\r", "%0D").replace("\n", "%0A")
    return "".join(f"{k}: {clean(v)}\r\n" for k, v in lines.items()).encode()


def _chunked(payload: bytes) -> bytes:
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def record_uri(page_id: int, url: str, payload_digest: str, copy: int) -> str:
    """Name of a page's record, which ends in the page_id; rows that repeat a page_id get names of their own."""
    content = hashlib.sha1(f"{payload_digest} {url}".encode("utf-8", "replace")).hexdigest()[:16]
    return f"urn:record:{content}:{copy}:{page_id}"


def page_records(page_id: int, url: str, payload: bytes, copy: int = 0, original: tuple[int, str] | None = None) -> Iterator[bytes]:
    """The records of one page, each without the empty lines that end it; ``original`` is the page_id and url that it revisits."""
    found = digest(payload)
    record_id = record_uri(page_id, url, found, copy)
    about = {"WARC-Target-URI": url, "WARC-Date": NO_DATE, "WARC-Payload-Digest": f"sha1:{found}"}
    http = {"Content-Type": "text/html; charset=utf-8"}
    if original is None:
        kind = {"WARC-Type": "response"}
        block = b"HTTP/1.1 200 OK\r\n" + _headers(http | {"Transfer-Encoding": "chunked"}) + b"\r\n" + _chunked(payload)
    else:
        same = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        kind = {"WARC-Type": "revisit", "WARC-Refers-To": f"<{record_uri(*original, found, 0)}>", "WARC-Profile": same}
        block = b"HTTP/1.1 200 OK\r\n" + _headers(http | {"Content-Length": len(payload)}) + b"\r\n"
    starts = range(0, len(block), SEGMENT_BYTES)
    for number, start in enumerate(starts, 1):
        part = block[start : start + SEGMENT_BYTES]
        lines = kind | {"WARC-Record-ID": f"<{record_id}>"} | about if number == 1 else {
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{number}>", "WARC-Date": NO_DATE, "WARC-Segment-Origin-ID": f"<{record_id}>",
        }
        if len(starts) > 1:
            lines["WARC-Segment-Number"] = number
            if number == len(starts):
                lines["WARC-Segment-Total-Length"] = len(block)
        yield VERSION.encode() + b"\r\n" + _headers(lines | {"Content-Length": len(part)}) + b"\r\n" + part


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Write a compressed archive of page_id, url and html to the new folder ``path``.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one
    with the largest page_id is kept as response and the others revisit it; of
    several rows with that page_id, the one with the largest url, and of equal
    rows any one.  Every row has a record of its own, also where a page_id is
    repeated.  Null html is an empty payload and a null url an empty one.  Other
    columns are ignored, rows without a page_id are left out, and an empty table
    writes an empty archive.
    """
    text = lambda column: F.coalesce(column, F.lit("")).alias(column)
    pages = pages.where("page_id is not null").select(F.col("page_id").cast("long"), text("url"), text("html"))
    pages = pages.withColumn("hash", F.unhex(F.sha1("html")))
    row = ["page_id", "url", "hash"]
    hashed = pages.where(F.octet_length("html") >= least_revisit_bytes).groupBy(*row).agg(F.count("*").alias("n"))
    originals = hashed.groupBy("hash").agg(F.max(F.struct("page_id", "url")).alias("original"), F.sum("n").alias("rows")).where("rows > 1")
    known = hashed.join(originals, "hash").select(*row, F.col("original.page_id").alias("original_id"), F.col("original.url").alias("original_url"))

    # Equal rows travel as one, and are told apart by their number afterwards.
    counted = pages.groupBy(*row).agg(F.first("html").alias("html"), F.count("*").alias("n")).join(known, row, "left")
    copies = counted.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)))
    is_original = (F.col("copy") == 0) & (F.col("page_id") == F.col("original_id")) & (F.col("url") == F.col("original_url"))
    revisits = F.col("original_id").isNotNull() & ~is_original

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small(batches):
            rows = zip(batch["page_id"], batch["url"], batch["html"], batch["copy"], batch["original_id"], batch["original_url"], batch["revisits"])
            found = (page_records(i, u, h.encode(), c, (int(o), v) if r else None) for i, u, h, c, o, v, r in rows)
            yield pd.DataFrame({"record": [r for page in found for r in page]})

    # The text writer ends each row with the separator, which is how a record ends.  Casting to string keeps the bytes.
    lines = copies.withColumn("revisits", revisits).mapInPandas(records, "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def _unzipped(content: bytes) -> bytes:
    """The bytes of a file that may be one or many gzip members."""
    out = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out += [member.decompress(content), member.flush()]
        content = member.unused_data
    return b"".join(out) + content


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of an archive, in the order of ``RECORD_TYPE``; reading ends where a record is cut off."""
    at = data.find(b"WARC/")
    while at >= 0:
        head_end = data.find(b"\r\n\r\n", at)
        if head_end < 0:
            return
        fields = _fields(data[at:head_end])
        start, size = head_end + 4, int(fields.get("content-length", 0))
        if start + size > len(data):
            return
        uri = lambda name: fields[name].strip("<>") if name in fields else None
        record_id, total = uri("warc-record-id"), fields.get("warc-segment-total-length")
        segment = fields.get("warc-segment-number")
        yield (
            record_id, fields.get("warc-type"), fields.get("warc-target-uri"), uri("warc-refers-to"), fields.get("warc-payload-digest"),
            uri("warc-segment-origin-id") or record_id, int(segment) if segment else None, int(total) if total else None, data[start : start + size],
        )
        at = data.find(b"WARC/", start + size)


def _dechunk(body: bytes) -> tuple[bytes, bool]:
    """The payload of a chunked body, and whether its end was found."""
    parts, at = [], 0
    while (line_end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:line_end].split(b";")[0], 16)
        except ValueError:
            break
        if not size:
            return b"".join(parts), True
        parts.append(body[line_end + 2 : line_end + 2 + size])
        at = line_end + 2 + size + 2
    return b"".join(parts), False


def read_payload(record_type: str, payload_digest: str | None, block: bytes) -> tuple[str | None, int, bool, bytes | None]:
    """Digest, size, completeness and payload of an HTTP record; a revisit states the size and has no payload."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = _fields(head)
    stated = payload_digest.removeprefix("sha1:") if payload_digest else None
    if record_type == "revisit":
        return stated, int(fields.get("content-length", 0)), True, None
    body, whole = _dechunk(body) if fields.get("transfer-encoding", "").lower() == "chunked" else (body, True)
    found = digest(body)
    return found, len(body), whole and stated in (None, found), body


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response and revisit of the archives in a folder, with its whole payload.

    ``complete`` is false when segments are missing, the total length is wrong,
    the framing breaks off or the digest differs.  Records cut off at the end of
    a file are left out.  Only records in segments are moved between tasks.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def records(in_segments: bool):
        def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names = [field.split()[0] for field in RECORD_TYPE.split(", ")]
            for batch in batches:
                for content in batch["content"]:
                    found = [r for r in parse_records(_unzipped(content)) if (r[6] is not None) == in_segments]
                    yield pd.DataFrame(found, columns=names).astype({"segment": "Int32", "total_bytes": "Int64"})

        return files.mapInPandas(parse, RECORD_TYPE)

    about = ["record_type", "target_uri", "refers_to", "payload_digest"]
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))
    joined = (
        records(True)
        .groupBy("origin_id")
        .agg(*map(first, about), F.max("total_bytes").alias("total_bytes"), parts.alias("parts"))
        .withColumn("block", F.aggregate("parts", F.lit(b""), lambda all, part: F.concat(all, part["block"])))
        .withColumn("in_order", F.transform("parts", lambda p: p["segment"]) == F.sequence(F.lit(1), F.size("parts")))
        .select(F.col("origin_id").alias("record_id"), *about, "block", (F.col("in_order") & (F.octet_length("block") == F.col("total_bytes"))).alias("whole"))
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small(batches):
            read = [read_payload(*row) for row in zip(batch["record_type"], batch["payload_digest"], batch["block"])]
            found = pd.DataFrame(read, columns=["payload_digest", "payload_bytes", "complete", "payload"], index=batch.index)
            found["complete"] &= batch["whole"].fillna(False).astype(bool)
            yield pd.concat([batch[["record_id", "record_type", "target_uri", "refers_to"]], found], axis=1)

    whole = records(False).select("record_id", *about, "block", F.lit(True).alias("whole"))
    return whole.union(joined).where("record_type in ('response', 'revisit')").mapInPandas(decode, PAYLOAD_TYPE)


def archive_index(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and index what the archives hold.

    Columns: page_id, payload_bytes and payload_digest of the full payload,
    record_type (response or revisit), refers_to (the page with the payload) and
    complete.
    """
    path = work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    page = lambda column: F.substring_index(column, ":", -1).cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "complete"
    )
