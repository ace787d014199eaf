"""Web archives (WARC 1.1): writing page captures, reading records, assembling transactions."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BinaryType, LongType, MapType, StringType, StructField, StructType

from funnelspark.session import scratch_path

BREAK = "\r\n"
SMALLEST_REVISITED = 100        # bytes; smaller payloads are always stored again
RECORDS_PER_FILE = 6_000
HTTP_HEAD = "HTTP/1.1 200 OK" + BREAK + "Content-Type: text/html; charset=utf-8" + BREAK + "Content-Length: "

RECORD = StructType([
    StructField("record_id", StringType()), StructField("record_type", StringType()),
    StructField("concurrent_to", StringType()), StructField("target_uri", StringType()),
    StructField("refers_to", StringType()), StructField("payload_digest", StringType()),
    StructField("payload_bytes", LongType()), StructField("payload", BinaryType()),
    StructField("fields", MapType(StringType(), StringType()))])


def _record_id(capture: Column, kind: str) -> Column:
    digest = F.md5(F.concat_ws("/", F.lit(kind), capture))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: str | Column, record_id: Column, date: str, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its closing blank lines; headers whose value is null are left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
             F.concat(F.lit("WARC-Record-ID: "), record_id), F.lit(f"WARC-Date: {date}")]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")), F.lit(""), block]
    return F.concat_ws(BREAK, *lines)


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a request, a response and a metadata record for every row (page_id, url, html).

    Pages with equal payloads of at least ``SMALLEST_REVISITED`` bytes are stored once, as
    the response of the smallest page_id; the others become revisit records without a
    payload. Every row is a capture of its own, also where a page_id is repeated or null (it
    then comes last and is left out of the metadata). A null html is an empty payload; white space in a url is written as %20 and a
    null url leaves its header out. Files are gzip-compressed and hold whole records.
    """
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    page = page.withColumn("content", F.concat_ws("/", F.col("page_id").cast("string"), "digest"))
    large = page.where(F.octet_length("html") >= SMALLEST_REVISITED)
    least = F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "content")).alias("first")
    shared = large.groupBy("digest").agg(least, F.count("*").alias("copies")).where("copies > 1")
    shared = large.select("content", "digest").distinct().join(shared, "digest").select(
        "content", F.col("first.page_id").alias("first_page"), F.col("first.content").alias("first_content"))
    copy = F.row_number().over(Window.partitionBy("content").orderBy("content"))
    page = page.withColumn("copy", copy.cast("string")).join(shared, "content", "left")
    again = F.col("first_content").isNotNull() & ((F.col("first_content") != F.col("content")) | (F.col("copy") != "1"))
    key, first = F.concat_ws("/", "content", "copy"), F.concat_ws("/", "first_content", F.lit("1"))
    capture = _record_id(key, "response")
    url = ("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20"))
    head = F.concat(F.lit(HTTP_HEAD), F.octet_length("html").cast("string"), F.lit(BREAK + BREAK))
    response = _record(
        F.when(again, "revisit").otherwise("response"), capture, date,
        [url, ("Content-Type", F.lit("application/http; msgtype=response")),
         ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
         ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
         ("WARC-Refers-To", F.when(again, _record_id(first, "response")))],
        F.when(again, head).otherwise(F.concat(head, F.col("html"))))
    request = _record("request", _record_id(key, "request"), date,
                      [url, ("WARC-Concurrent-To", capture), ("Content-Type", F.lit("application/http; msgtype=request"))],
                      F.lit("GET / HTTP/1.1" + BREAK + BREAK))
    note = F.concat_ws(BREAK, F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
                       F.when(again, F.concat(F.lit("same-as-page: "), F.col("first_page").cast("string"))))
    metadata = _record("metadata", _record_id(key, "metadata"), date,
                       [url, ("WARC-Concurrent-To", capture), ("Content-Type", F.lit("application/warc-fields"))], note)
    (page.select(F.explode(F.array(request, response, metadata)).alias("value")).write
     .option("lineSep", BREAK + BREAK).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _fields(head: bytes) -> dict[str, str]:
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split(BREAK)]
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def _head(stream: IO[bytes]) -> bytes:
    """The next lines up to a blank one, after the blank lines before them; empty at the end."""
    lines: list[bytes] = []
    for line in stream:
        if line := line.rstrip(b"\r\n"):
            lines.append(line)
        elif lines:
            break
    return BREAK.encode().join(lines)


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive file, compressed as a whole or record by record.

    The file is unpacked as it is read, so no more than one record is held at a time.
    """
    stream, gap = gzip.open(io.BytesIO(data)), (BREAK + BREAK).encode()
    while head := _head(stream):
        headers = _fields(head)
        block = stream.read(int(headers["content-length"]))
        kind, payload, size = headers.get("warc-type"), None, None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(gap)
            size = len(payload)
            if kind == "revisit":
                size, payload = int(_fields(http).get("content-length", 0)), None
            else:
                digest = hashlib.sha256(payload).hexdigest()
        yield {"record_id": headers.get("warc-record-id"), "record_type": kind,
               "concurrent_to": headers.get("warc-concurrent-to"), "target_uri": headers.get("warc-target-uri"),
               "refers_to": headers.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": size,
               "payload": payload, "fields": list(_fields(block).items()) if kind == "metadata" else None}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``, with the digest computed from the payload read."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(RECORD)

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in parse_records(content.as_py()):
                    rows.append(record)
                    held += record["payload_bytes"] or 0
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, RECORD)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: its request, response or revisit, and metadata.

    Requests and metadata name the capture they belong to in ``concurrent_to``; the three
    meet by grouping on that identifier. Of several requests or metadata records for one
    capture, the one with the smallest record id is taken. Records without a capture give
    a row whose ``response`` fields are null. Records without the column ``payload`` give
    captures without it, which spares moving the payloads.
    """
    kind = F.col("record_type")
    main = kind.isin("response", "revisit")

    def one(column):
        return F.min(F.when(main, F.col(column))).alias(column)

    kept = ["record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes"]
    kept += [c for c in records.columns if c == "payload"]
    note = F.struct("record_id", F.map_entries("fields").alias("fields"))
    grouped = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        *map(one, kept), F.min(F.when(kind == "request", F.struct("record_id", "target_uri"))).alias("request"),
        F.min(F.when(kind == "metadata", note)).alias("metadata"))
    return grouped.select("capture_id", "request", F.struct(*kept).alias("response"), F.struct(
        F.col("metadata.record_id").alias("record_id"),
        F.map_from_entries("metadata.fields").alias("fields")).alias("metadata"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report how each page was stored."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    stored = assemble_transactions(read_records(spark, path).drop("payload"))
    note = F.col("metadata.fields")
    return stored.select(note["page-id"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
                         "response.record_type", note["same-as-page"].cast("long").alias("refers_to"))
