"""Writing pages as WARC archives and reading archives as a table of chunks.

Large payloads are written as segments, each a record of bounded size, and read
as rows of record, chunk number and bytes. Each row carries the digest of the
payload so far, so nothing ever holds a whole payload of an archive in memory.

Archives are gzip files with one record after another. Records end with two line
breaks, which is also how the reader cuts the stream: a payload that contains two
line breaks comes in several pieces, and the record's length tells where it ends.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktrail.llm.arrow import map_rows
from linktrail.session import work_dir

END = "\r\n\r\n"
SEGMENT_CHARS = 1 << 20
CHUNK_BYTES = 1 << 20
MIN_REVISIT_BYTES = 1000
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END

CHUNKS = (
    "record_id string, chunk_no int, type string, refers_to string, stated_digest string, "
    "data binary, bytes_so_far long, digest_so_far string, last boolean"
)


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) under ``path``.

    Of pages with the same payload of at least ``MIN_REVISIT_BYTES`` bytes, the one
    with the largest page_id is stored as a response and the others as revisits of
    it. Null pages are empty; a null url is written as ``about:blank``. Repeated rows
    are written as often as they come.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\s\p{Cntrl}]+", "%20").alias("url"),
        html.alias("html"),
        F.octet_length(html).alias("size"),
        F.sha1(html).alias("digest"),
    )
    large = F.col("size") >= MIN_REVISIT_BYTES
    # Only digests of repeated payloads are looked up, and only ids travel with them.
    latest = (
        rows.where(large)
        .groupBy("digest", "size")
        .agg(F.max("page_id").alias("latest"), F.min("page_id").alias("earliest"))
        .where("latest <> earliest")
        .drop("earliest")
    )
    rows = rows.join(latest, ["digest", "size"], "left")
    revisit = large & (F.col("latest") != F.col("page_id"))
    rows = rows.withColumn("revisit", F.coalesce(revisit, F.lit(False)))
    parts = F.greatest(F.lit(1), F.ceil(F.length("html") / SEGMENT_CHARS)).cast("int")
    rows = rows.withColumn("segments", F.when(F.col("revisit"), 1).otherwise(parts))
    rows = rows.withColumn("segment", F.explode(F.sequence(F.lit(1), "segments")))
    piece = F.expr(f"substring(html, (segment - 1) * {SEGMENT_CHARS} + 1, {SEGMENT_CHARS})")
    body = F.when(F.col("revisit"), "").otherwise(F.when(F.col("segments") == 1, F.col("html")).otherwise(piece))
    block = F.concat(F.when(F.col("segment") == 1, HTTP_HEADER).otherwise(""), body)

    def line(name: str, value, when=None):
        text = F.concat(F.lit(f"\r\n{name}: "), value)
        return text if when is None else F.when(when, text).otherwise("")

    def page_uri(c: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))

    first, split = F.col("segment") == 1, F.col("segments") > 1
    part_uri = F.regexp_replace(page_uri("page_id"), ">", F.concat(F.lit("/"), F.col("segment").cast("string"), F.lit(">")))
    whole_size = (F.col("size") + len(HTTP_HEADER)).cast("string")
    kind = F.when(F.col("revisit"), "revisit").when(first, "response").otherwise("continuation")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        kind,
        line("WARC-Record-ID", F.when(first, page_uri("page_id")).otherwise(part_uri)),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), first),
        line("WARC-Refers-To", page_uri("latest"), F.col("revisit")),
        line("WARC-Segment-Number", F.col("segment").cast("string"), split),
        line("WARC-Segment-Origin-ID", page_uri("page_id"), split & ~first),
        line("WARC-Segment-Total-Length", whole_size, split & (F.col("segment") == F.col("segments"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(END),
        block,
    )
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives under ``path`` as rows of payload chunks.

    ``record_id`` and ``chunk_no`` (from 0) identify a chunk; ``bytes_so_far`` and
    ``digest_so_far`` (SHA-1) cover the payload up to its end, and ``last`` marks the
    row that completes the payload. Segments of one record continue its chunks. A
    record without payload has one empty chunk.
    """
    pieces = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary"))
    return map_rows(pieces, chunk_rows, CHUNKS)


class ByteStream:
    """The bytes behind pieces that were cut at ``END``, read in blocks of known length."""

    def __init__(self, pieces: Iterator[tuple]):
        self.pieces = pieces
        self.held = b""

    def more(self) -> bool:
        """Take in the next piece; False at the end."""
        for (piece,) in self.pieces:
            self.held += bytes(piece) + END.encode()
            return True
        return False

    def header(self) -> str | None:
        """The next header, without the line breaks around it; None at the end."""
        while True:
            self.held = self.held.lstrip(b"\r\n")
            end = self.held.find(END.encode())
            if end >= 0:
                text, self.held = self.held[:end], self.held[end + len(END) :]
                return text.decode("utf-8")
            if not self.more():
                return None

    def block(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in parts of at most ``CHUNK_BYTES``; one empty part if none."""
        first = True
        while size > 0 or first:
            want = min(size, CHUNK_BYTES)
            while len(self.held) < want and self.more():
                pass
            if len(self.held) < want:
                raise ValueError("the archive ends within a record")
            part, self.held = self.held[:want], self.held[want:]
            size, first = size - want, False
            yield part


def chunk_rows(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """Follow the records of one stream and yield the chunks of their payloads."""
    stream = ByteStream(pieces)
    held: tuple | None = None  # the last chunk, until it is known whether its record goes on
    while (header := stream.header()) is not None:
        if not header.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {header[:60]!r}")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header))
        left = int(fields["Content-Length"])
        if fields["WARC-Type"] != "continuation":
            if held:
                yield (*held, True)
                held = None
            sha, size, chunk_no = hashlib.sha1(), 0, 0
            names = ("WARC-Record-ID", "WARC-Type", "WARC-Refers-To", "WARC-Payload-Digest")
            record_id, *about = (fields.get(n) for n in names)
            left -= len(stream.header().encode("utf-8")) + len(END)  # of the reply that holds the page
        for data in stream.block(left):
            if held:
                yield (*held, False)
            sha.update(data)
            size += len(data)
            held = record_id, chunk_no, *about, data, size, sha.hexdigest()
            chunk_no += 1
    if held:
        yield (*held, True)


def archived_pages(chunks: DataFrame) -> DataFrame:
    """One row for each archived page: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest are measured on the payload read; those of a revisit are its
    response's.
    """
    path = work_dir(chunks.sparkSession, "records")

    def page(c: str) -> Column:
        return F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    chunks.where("last").select(
        page("record_id").alias("page_id"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
        F.regexp_replace("stated_digest", "^sha1:", "").alias("stated"),
        "bytes_so_far",
        "digest_so_far",
    ).write.parquet(path)
    records = chunks.sparkSession.read.parquet(path)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    responses = records.where("record_type = 'response'").select(
        "page_id",
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
    known = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "record_type", "refers_to", F.col("stated").alias("payload_digest")
    )
    return responses.unionByName(revisits.join(known, ["refers_to", "payload_digest"]).select(*columns))
