"""Writing web pages to WARC 1.1 archives and reading them back.

Writing: a page becomes a ``response`` record whose block is an HTTP message with a chunked
body. Blocks longer than ``segment_bytes`` are cut into a first record and
``continuation`` records that name the first one as their origin. A page whose payload an
earlier page (by id) already has becomes a ``revisit`` record that refers to it.

Reading: continuation records are grouped by origin, ordered by segment number, joined and
checked against the announced total length; then the chunked framing is decoded.

Both go through Spark's text source, so any file system works that Spark can reach and no task
holds more than a few records. A record ends where its ``Content-Length`` says, whatever its text
holds, so archives of other writers and of WARC 1.0 can be read too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
DATE = "2024-01-01T00:00:00Z"
SEGMENT_BYTES = 1 << 13
CHUNK_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS = (
    "record_id string, record_type string, page_id bigint, url string, refers_to bigint, digest string, "
    "origin string, segment int, total_bytes bigint, block binary"
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column as 32 upper-case base32 characters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def to_chunks(payload: bytes, chunk_bytes: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP chunked framing."""
    chunks = (payload[a : a + chunk_bytes] for a in range(0, len(payload), chunk_bytes))
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def from_chunks(framed: bytes) -> bytes:
    """The payload of a message in HTTP chunked framing; ValueError where it is cut short."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if framed[at : at + 2] != b"\r\n":
            raise ValueError("chunk is cut short")
        parts.append(framed[end + 2 : at])
        at += 2


def _record(kind: str, name: str, block: bytes, **fields) -> bytes:
    """One record without its closing line breaks; fields that are None are left out."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": DATE}
    head |= {"WARC-" + k.replace("_", "-"): v for k, v in fields.items() if v is not None}
    lines = [f"{k}: {v}" for k, v in head.items()] + [f"Content-Length: {len(block)}"]
    return VERSION + "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def page_records(name: str, url, payload: bytes, digest: str, refers_to, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit of the record ``refers_to``, or a response with its continuations."""
    fields = {"Target_URI": re.sub(r"\s", "%20", url) if url else None, "Payload_Digest": f"sha1:{digest}"}
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        block = f"{http}Content-Length: {len(payload)}\r\n\r\n".encode()
        yield _record("revisit", name, block, Refers_To=f"<{refers_to}>", Profile=REVISIT_PROFILE, **fields)
        return
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + to_chunks(payload)
    if len(block) <= segment_bytes:
        yield _record("response", name, block, **fields)
        return
    starts = list(range(0, len(block), segment_bytes))
    yield _record("response", name, block[:segment_bytes], Segment_Number=1, **fields)
    for number, start in enumerate(starts[1:], 2):
        total = len(block) if start == starts[-1] else None
        part = block[start : start + segment_bytes]
        yield _record(
            "continuation", f"{name}:{number}", part, Segment_Number=number, Segment_Origin_ID=f"<{name}>", Segment_Total_Length=total
        )


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Write a record for every row of ``pages`` to gzip-compressed archives under ``path``.

    Of rows with equal payloads those with the smallest id are responses, the others revisit
    it. NULL html is an empty payload. NULL ids come last and repeated rows are written as
    often as they occur.
    """
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("digest", base32_sha1(F.col("payload")))
    # The row's place in the table keeps the records of repeated ids apart.
    rows = rows.withColumn("name", F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), "row"))
    # Only payloads that occur more than once need a look-up; their first ids are narrow rows.
    first = (
        rows.groupBy("digest", F.length("payload").alias("bytes"))
        .agg(F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "name"))).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.col("digest").alias("_digest"), "bytes", "first")
    )
    decided = rows.join(first, (F.col("digest") == F.col("_digest")) & (F.length("payload") == F.col("bytes")), "left").select(
        "name", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first.page_id")), F.col("first.name")).alias("refers_to")
    )

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                found += page_records(row.name, row.url, row.payload, row.digest, row.refers_to, segment_bytes)
            yield pd.DataFrame({"record": found})

    # Text columns hold any bytes; the separator closes each record.
    text = decided.mapInPandas(records, "record binary").select(F.col("record").cast("string").alias("value"))
    text.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


class RecordReader:
    """Cuts the bytes of an archive, given in pieces, into records."""

    def __init__(self):
        self.pieces: list[bytes] = []
        self.held = 0
        self.needed = 0  # bytes without which the next record isn't whole

    def feed(self, data: bytes) -> Iterator[dict]:
        """Take more bytes; give the records that are whole: header fields with lower-case names, and ``block``."""
        self.pieces.append(data)
        self.held += len(data)
        while self.held and self.held >= self.needed:
            data = b"".join(self.pieces).lstrip(b"\r\n")
            head, end, rest = data.partition(b"\r\n\r\n")
            self.pieces, self.held, self.needed = [data], len(data), 0
            if not end:
                return
            lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
            fields = {name.strip().lower(): value.strip() for name, _, value in lines}
            size = int(fields["content-length"])
            if len(rest) < size:
                self.needed = len(head) + len(end) + size
                return
            yield fields | {"block": rest[:size]}
            self.pieces, self.held = [rest[size:]], len(rest) - size


def _number(pattern: str, text: str | None) -> int | None:
    found = re.search(pattern, text or "")
    return int(found[1]) if found else None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path`` with its main header fields and block.

    Each archive is read by one task from its start on, as is usual for compressed ones. An
    uncompressed archive that Spark would cut into pieces is refused.
    """

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, reader = None, RecordReader()
        for batch in batches:
            rows = []
            for name, start, line in zip(batch["archive"], batch["start"], batch["value"], strict=True):
                if start:
                    raise ValueError(f"{name} is too large to be read without compression")
                if name != archive:
                    archive, reader = name, RecordReader()
                rows += map(_row, reader.feed(line + b"\r\n"))
            frame = pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORDS.split(", ")])
            yield frame.astype({c: "Int64" for c in ("page_id", "refers_to", "segment", "total_bytes")})

    lines = spark.read.option("lineSep", "\r\n").text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("archive"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("value")
    ).mapInPandas(parsed, _RECORDS)


def _row(record: dict) -> tuple:
    """A record as a row of :func:`read_records`."""
    name, refers_to = record["warc-record-id"].strip("<>"), record.get("warc-refers-to")
    return (
        name, record["warc-type"], _number(r"urn:page:(-?\d+)", name), record.get("warc-target-uri"),
        _number(r"urn:page:(-?\d+)", refers_to), record.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        record.get("warc-segment-origin-id", "").strip("<>") or None, _number(r"(\d+)", record.get("warc-segment-number")),
        _number(r"(\d+)", record.get("warc-segment-total-length")), record["block"],
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: page_id, url, record_type, refers_to, payload_bytes, digest, payload.

    The payload of a revisit is NULL and its length the one its HTTP header names. The
    digest of a response is taken from the decoded payload. A response whose segments don't
    add up to the announced length, or whose framing is broken, has a NULL payload.
    """
    records = read_records(spark, path)
    whole = records.where("segment is null").select(
        "page_id", "url", "record_type", "refers_to", "digest", F.array("block").alias("blocks"), F.lit(None).cast("bigint").alias("total_bytes")
    )
    parts = records.where("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("origin")).agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("page_id", "url", "record_type", "refers_to", "digest")],
        F.sort_array(F.collect_list(F.struct("segment", "block")))["block"].alias("blocks"),
        F.coalesce(F.max("total_bytes"), F.lit(-1)).alias("total_bytes"),
    )

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            payloads, sizes = [], []
            for row in batch.itertuples(index=False):
                message = b"".join(row.blocks)
                head, _, body = message.partition(b"\r\n\r\n")
                payload, size = None, _number(r"(?i)content-length: (\d+)", head.decode("latin-1"))
                if row.record_type != "revisit" and (pd.isna(row.total_bytes) or row.total_bytes == len(message)):
                    try:
                        payload = from_chunks(body) if b"Transfer-Encoding: chunked" in head else body
                        size = len(payload)
                    except ValueError:
                        pass
                payloads.append(payload)
                sizes.append(size)
            yield batch.drop(columns=["blocks", "total_bytes"]).assign(payload_bytes=pd.array(sizes, "Int64"), payload=payloads)

    pages = whole.unionByName(parts.select(*whole.columns)).mapInPandas(
        decoded, "page_id bigint, url string, record_type string, refers_to bigint, digest string, payload_bytes bigint, payload binary"
    )
    return pages.withColumn("digest", F.coalesce(base32_sha1(F.col("payload")), F.col("digest")))
