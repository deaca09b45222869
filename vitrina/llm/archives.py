"""Web archives (WARC 1.1) in which every larger payload is stored once.

1. Headers (id, address, size and payload digest), not pages, are shuffled by digest to find the first page with each
   payload. That page becomes a ``response`` record; later ones become ``revisit`` records, which refer to it and are
   made from their headers alone.
2. Pages are written where they are read. A bitmap of fixed size holds the ids of the revisits, by hash; only pages
   that it marks are joined with the revisits, to leave those out.
3. Records are written by Spark's text writer: a record ends with two line breaks, which is the line separator given
   to it, so its files are WARC files. Large pages go to files with fewer records, since reading takes a whole file
   at a time. It goes by each record's length, never by its content.
"""

from __future__ import annotations

import datetime
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.tables import likely_in, settled

LEAST_SHARED_BYTES = 100
#: Payloads of up to so many bytes, and records per file: 128 MB at most, unless a single page is larger.
FILES = {1 << 16: 2_000, 1 << 20: 128, 1 << 24: 8, 1 << 31: 1}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])


def headers(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest) of ``pages`` (page_id, url, html); a null html is an empty payload."""
    html = F.coalesce("html", F.lit(""))
    return pages.select("page_id", "url", F.octet_length(html).cast("bigint").alias("payload_bytes"), F.sha2(html.cast("binary"), 256).alias("payload_digest"))


def find_revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """The headers of ``pages`` whose payload an earlier page has, and that page's id as refers_to.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the least page_id is the
    response. Rows that repeat the least page_id, or have none, are no revisits.
    """
    every = settled(headers(pages), "headers")
    shared = (every.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
              .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return settled(every.join(shared, "payload_digest").where("page_id > refers_to"), "revisits")


def as_records(rows: DataFrame) -> DataFrame:
    """The WARC records of rows with header columns, refers_to and html, both null where they don't apply."""
    now = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = lambda *fields: F.concat_ws("\r\n", *fields)  # leaves out fields that are null
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    answer = lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), field("Content-Length", F.col("payload_bytes").cast("string")), F.lit("\r\n"))
    head = lines(
        F.lit("WARC/1.1"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")), field("WARC-Record-ID", F.coalesce(name(F.col("page_id")), F.lit("<urn:page:>"))),
        field("WARC-Date", F.lit(now)), field("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        field("WARC-Refers-To", name(F.col("refers_to"))), F.when(revisit, f"WARC-Profile: {PROFILE}"), F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"))
    return rows.withColumn("block", F.concat(answer, F.coalesce("html", F.lit("")))).select(F.concat(head, "block").alias("value"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_SHARED_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to new WARC files in the new folder ``folder``."""
    revisits = find_revisits(pages, least_bytes)
    known = pages.select("page_id", "url", "html", likely_in(revisits, "page_id").alias("marked"))
    html = F.coalesce("html", F.lit(""))
    known = known.withColumns({"payload_bytes": F.octet_length(html).cast("bigint"), "payload_digest": F.sha2(html.cast("binary"), 256), "refers_to": F.lit(None).cast("bigint")})
    responses = known.where("not marked").union(known.where("marked").join(revisits.select("page_id", "payload_digest"), ["page_id", "payload_digest"], "left_anti").select(known.columns))

    def write(rows: DataFrame, per_file: int) -> None:
        as_records(rows).write.mode("append").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", per_file).text(folder)

    write(revisits.withColumn("html", F.lit(None).cast("string")), max(FILES.values()))
    largest, above = pages.agg(F.max(F.octet_length("html"))).first()[0] or 0, -1
    for most, per_file in FILES.items():
        if above < largest or above < 0:
            write(responses.where(F.col("payload_bytes").between(above + 1, most)), per_file)
        above = most


def records(content: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Header fields, names in lower case, and block of every record of a WARC file."""
    at, whole = 0, memoryview(content)
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, whole[start:at]
        at += 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, url) of every record in ``folder``.

    Length and digest of a response are taken from its payload, and a payload that doesn't match its stored
    digest is an error. The HTTP header of a revisit states the length of the payload it leaves out.
    """
    number = lambda urn: int(urn[10:-1]) if urn and urn != "<urn:page:>" else None

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in records(content.as_py()):
                    answer = bytes(block[:1000])
                    start = answer.index(b"\r\n\r\n") + 4
                    size = int(answer[:start].split(b"Content-Length: ")[1].split(b"\r\n")[0])
                    digest = fields["warc-payload-digest"].removeprefix("sha256:")
                    if fields["warc-type"] == "response" and (len(block) - start != size or hashlib.sha256(block[start:]).hexdigest() != digest):
                        raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
                    rows.append((number(fields["warc-record-id"]), size, digest, fields["warc-type"], number(fields.get("warc-refers-to")), fields.get("warc-target-uri")))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), HEADER, strict=True)], schema=HEADER)

    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary").load(folder)
    return files.where("length > 0").select("content").mapInArrow(over, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string")
