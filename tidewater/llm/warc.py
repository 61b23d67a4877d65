"""Web archives in which every payload is stored once.

Records are text: headers, a blank line, the HTTP message, two line ends. Payloads
are UTF-8, so Spark's text writer puts them out byte for byte, with the two line
ends as its line separator. The digest headers of all pages are shuffled without
their payloads; of equal payloads one page becomes the response and the others
revisit records that refer to it and carry headers only. The list of revisits is then
brought to the pages: broadcast while it is small, else joined by a shuffle.

Archives are read the same way, cut at blank lines, so that no task holds a whole file.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.rows import join_findings, packed, row_key
from tidewater.session import materialize

END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of a string's UTF-8 bytes: five hex digits at a
    time make four base-32 digits, whose alphabet is then exchanged."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column, digest: Column) -> Column:
    """A UUID that depends on the page only, so a task that runs again repeats it."""
    h = F.md5(F.concat_ws(" ", page_id.cast("string"), digest))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _headers(*pairs: tuple[str, Column]) -> Column:
    """Header lines; one whose value is null is left out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in pairs])


def write_archives(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html", records_per_file: int = 20000) -> None:
    """Write one WARC record per row of ``pages`` below ``path``, as gzipped files.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one with
    the largest id is the response and the others are revisits of it. A null payload is
    empty. Rows that repeat an id and payload get equal records. A null id never is the
    response that others refer to, and its record has no page header. Very long payloads
    are stored whole, and an empty table gives no records. ``date`` is the time of
    capture, such as ``2024-01-31T00:00:00Z``.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    digests = materialize(pages.select(*row_key(id_col, payload_col), base32_sha1(payload).alias("digest"),
                                       F.octet_length(payload).cast("long").alias("bytes")), "payload-digests")
    originals = materialize(
        digests.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
        .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1 and original is not null")
        .select("digest", "original"), "original-responses")
    # a stored table has a known size, from which Spark tells whether to broadcast it
    revisits = materialize(digests.join(originals, "digest").where(~F.col("id").eqNullSafe(F.col("original")))
                           .select("id", "text_hash", "original").distinct(), "revisits")

    rows = join_findings(packed(pages, id_col, payload_col), revisits)
    body = F.coalesce(F.col("row")[payload_col], F.lit(""))
    rows = rows.select("id", "original", body.alias("body"), base32_sha1(body).alias("digest"),
                       F.regexp_replace(F.col("row")[url_col], r"[\x00-\x20]", "%20").alias("url"))
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _headers(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length("body"))), F.lit(END))
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "body"))
    record = F.concat(F.lit("WARC/1.1\r\n"), _headers(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", record_id(F.col("id"), F.col("digest"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisit, record_id(F.col("original"), F.col("digest")))),
        ("Page-ID", F.col("id")),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length("block"))), F.lit(END), F.col("block"))
    (rows.withColumn("http", http).withColumn("block", block).select(record.alias("value")).write
     .option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record, one record in memory at a time. Blank lines
    between records are skipped."""
    while version := stream.readline():
        if version == b"\r\n":
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {version[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        content = stream.read(int(headers["content-length"]))
        if stream.read(4) != END.encode():
            raise ValueError(f"record {headers['warc-record-id']} does not end where its length says")
        yield headers, content


FIELDS = pa.schema([("record_id", pa.string()), ("page_id", pa.string()), ("record_type", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to_id", pa.string())])


class _Joined(io.RawIOBase):
    """The bytes of archives that were cut at every ``END``.

    A file whose last payload ends in a line end has a last piece that no ``END`` followed,
    and so gets two blank lines more than it had.
    """

    def __init__(self, pieces: Iterator[bytes]) -> None:
        self.pieces, self.rest = pieces, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self.rest and (piece := next(self.pieces, None)) is not None:
            self.rest = memoryview(piece + END.encode())
        size = min(len(buffer), len(self.rest))
        buffer[:size], self.rest = self.rest[:size], self.rest[size:]
        return size


def _parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(headers: dict[str, str], block: bytes) -> dict[str, object]:
        revisit = headers["warc-type"] == "revisit"
        payload = block.partition(END.encode())[2]
        return {
            "record_id": headers["warc-record-id"], "page_id": headers.get("page-id"),
            "record_type": headers["warc-type"], "payload_bytes": None if revisit else len(payload),
            "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:") if revisit
            else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "refers_to_id": headers.get("warc-refers-to")}

    pieces = (piece.as_py() for batch in batches for piece in batch.column("value"))
    records = (row(*record) for record in parse_archive(io.BufferedReader(_Joined(pieces))))
    while rows := list(islice(records, 5000)):
        yield pa.RecordBatch.from_pylist(rows, schema=FIELDS)


def read_archives(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """One row per record below ``path``: page_id, payload_bytes, payload_digest,
    record_type and refers_to, the page whose response a revisit repeats.

    Sizes and digests of responses are taken from the payloads that are stored, those
    of revisits from the response that they refer to.
    """
    # gzipped files are never split, so a task sees the pieces of a file in their order
    pieces = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary"))
    records = materialize(pieces.mapInArrow(
        _parse_records, "record_id string, page_id string, record_type string, payload_bytes bigint, "
        "payload_digest string, refers_to_id string"), "archive-records").withColumn("page_id", F.col("page_id").cast(id_type))
    originals = records.where("record_type = 'response'").dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"))
    originals = materialize(originals, "archive-responses")
    revisits = records.where("record_type = 'revisit'").join(originals, "refers_to_id", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return records.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast(id_type)).select(columns).unionAll(
        revisits.withColumn("payload_bytes", F.col("full_bytes")).select(columns))
