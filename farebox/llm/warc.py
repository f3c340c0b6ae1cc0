"""WARC archives that store each distinct payload once.

Pages with equal payloads share one ``response`` record; the others become
``revisit`` records that point to it. Archives are written by Spark's text
writer with the record separator as its line separator, so commits, retries
and remote stores work as for any other table.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import stored, utf8

CRLF = "\r\n"
RECORD_END = CRLF * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_SCHEMA = (
    "page_id long, record_type string, target_uri string, payload_digest string, "
    "refers_to_record string, record_id string, payload_bytes long, digest_matches boolean"
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of bytes as 32 upper-case base32 characters."""
    digits = F.sha1(payload)
    # 60, 60 and 40 bits at a time, written in base 32.
    parts = [
        F.lpad(F.conv(F.substring(digits, at, hexes), 16, 32), chars, "0")
        for at, hexes, chars in ((1, 15, 12), (16, 15, 12), (31, 10, 8))
    ]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_urn(page_id: Column) -> Column:
    """A stable record id for a page; null without one."""
    h = F.md5(page_id.cast("string").cast("binary"))
    groups = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(page_id.isNotNull(), F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">")))


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Mark each page as response or revisit of the smallest page with the same payload.

    ``pages`` has page_id, url and html. Returns page_id, url, digest, refers_to
    and html (null on revisits). Only headers are brought together by digest;
    payloads move by page id, so one payload that very many pages share never
    gathers in a task. A page without an id revisits a page with one if it can, and
    is a response otherwise.
    """
    keyed = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        base32_sha1(utf8("html")).alias("digest"),
        F.coalesce(F.col("html"), F.lit("")).alias("html"),
    )
    headers = stored(keyed.drop("html"), "page-headers")
    originals = stored(
        headers.groupBy(F.col("digest").alias("payload")).agg(F.min("page_id").alias("original")), "original-pages"
    )
    same_payload = F.col("digest") == F.col("payload")
    responses = keyed.join(originals, same_payload & F.col("page_id").eqNullSafe(F.col("original")), "left_semi")
    revisits = headers.join(originals, same_payload & ~F.col("page_id").eqNullSafe(F.col("original")))
    return responses.select("page_id", "url", "digest", F.lit(None).cast("long").alias("refers_to"), "html").union(
        revisits.select("page_id", "url", "digest", "original", F.lit(None).cast("string"))
    )


def write_archives(pages: DataFrame, path: str, date: str | None = None, records_per_file: int = 5000) -> None:
    """Write one WARC/1.1 record per page into gzip archives under ``path``.

    ``date`` (ISO 8601, UTC) goes into every header; the default is now. A null
    html is an empty payload, a null url becomes ``urn:page:<id>``, and line
    breaks in a url are dropped. Page ids are expected to be unique: of repeated
    rows each gets its own record. Rows without an id get records with random ids.
    An empty table writes an archive without records.
    """
    resolved = resolve_revisits(pages)
    stamp = F.lit(date) if date else F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    uri = F.coalesce(F.translate("url", CRLF, ""), F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(CRLF * 2),
        F.col("html"),
    )
    block = F.when(F.col("refers_to").isNull(), http).otherwise(F.lit(""))
    header = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(record_urn(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        F.concat(F.lit("WARC-Date: "), stamp),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        # concat_ws leaves out the three lines below where they are null.
        F.concat(F.lit("WARC-Refers-To: "), record_urn(F.col("refers_to"))),
        F.when(F.col("refers_to").isNotNull(), F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.concat(F.lit("X-Page-ID: "), F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    ]
    record = F.concat(F.concat_ws(CRLF, *header), F.lit(CRLF * 2), F.col("block"))
    resolved.withColumn("block", block).select(record.alias("value")).write.option("lineSep", RECORD_END).option(
        "compression", "gzip"
    ).option("maxRecordsPerFile", records_per_file).text(path)


def parse_archive(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of one archive: headers by lower-case name, and the block."""
    while line := archive.readline():
        if line.strip() == b"":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, archive.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record stored in the gzip archives under ``path``.

    payload_bytes and digest_matches are measured on the stored payload and null
    on revisits, which store none. Each task reads whole archives, whose size the
    writer bounds.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for h, block in parse_archive(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())))):
                    digest, size, matches = h["warc-payload-digest"].removeprefix("sha1:"), None, None
                    if h["warc-type"] == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        size = len(payload)
                        matches = base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
                    rows.append(
                        {
                            "page_id": int(h["x-page-id"]) if "x-page-id" in h else None,
                            "record_type": h["warc-type"],
                            "target_uri": h["warc-target-uri"],
                            "payload_digest": digest,
                            "refers_to_record": h.get("warc-refers-to"),
                            "record_id": h["warc-record-id"],
                            "payload_bytes": size,
                            "digest_matches": matches,
                        }
                    )
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=ARROW_RECORDS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, RECORDS_SCHEMA)


ARROW_RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("payload_digest", pa.string()),
        ("refers_to_record", pa.string()),
        ("record_id", pa.string()),
        ("payload_bytes", pa.int64()),
        ("digest_matches", pa.bool_()),
    ]
)


def with_payloads(records: DataFrame) -> DataFrame:
    """Give each revisit the page and payload size of the response it refers to."""
    records = stored(records, "archived-records")
    originals = stored(
        records.where("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), F.max("payload_bytes").alias("original_bytes")),
        "stored-payloads",
    )
    revisit = F.col("record_type") == "revisit"
    return records.join(originals, "payload_digest", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(revisit, F.col("original")).alias("refers_to"),
    )
