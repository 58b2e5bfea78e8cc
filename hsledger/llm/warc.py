"""Web archives written and read with Spark's own file writers and readers.

``write_warc`` writes one WARC/1.1 record per page: a *response* with its HTTP
head and payload, or, where an equal payload is already archived, a *revisit*
that keeps only the HTTP head and refers to that response.

``read_chunks`` streams archives back as a table of chunks: rows of record id
and chunk number, each with the digest of the payload so far. The last chunk of
a record carries the digest and size of all of it.

Memory: a writing task holds whole records, one at a time. A reading task holds
an Arrow batch of lines, by default up to 10,000, beside the chunks it puts out.
A payload with many line breaks is thus read in parts, but one without any is a
single line and is held whole.

Files are compressed as a whole, so each is read by one task from its start;
``records_per_file`` bounds their size.

Null payloads count as empty. Null page ids and addresses come back as null.
Pages repeated under one id are records of their own. Line breaks in an address
are percent-encoded. An empty input gives archives without records.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hsledger.sources.tables import shared_dir, table_path

CHUNK_BYTES = 1 << 20
RECORDS_PER_FILE = 20_000
OUTPUT_BYTES = 4 << 20
CRLF = "\r\n"
HEX_32, BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """The payload's SHA-1 in base 32: each ten hexadecimal digits are eight digits of base 32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.upper(F.concat(*parts)), HEX_32, BASE_32)


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, payload, ...) with digest, payload_bytes and refers_to.

    Of equal payloads of at least ``min_bytes`` the page with the largest id is
    archived; the others refer to it.
    """
    marked = pages.withColumn("digest", payload_digest(F.col("payload"))).withColumn("payload_bytes", F.octet_length("payload"))
    shared = (
        marked.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("digest", "payload_bytes")
        .agg(F.max("page_id").alias("archived"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    return marked.join(shared, ["digest", "payload_bytes"], "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("archived")), F.col("archived"))
    )


def _head(*lines: Column) -> Column:
    """Header lines, leaving out null ones, and the blank line after them."""
    return F.concat(F.array_join(F.array_compact(F.array(*lines)), CRLF), F.lit(CRLF + CRLF))


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(page_id.cast("string")), F.lit("")), F.lit(">"))


def write_warc(pages: DataFrame, path: str, min_bytes: int = 0, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Archive ``pages`` (page_id, url, payload as text or binary) in the new folder ``path``."""
    rows = pages.select("page_id", "url", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    is_revisit = F.col("refers_to").isNotNull()
    http = _head(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), _field("Content-Length", F.col("payload_bytes").cast("string")))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    address = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    warc = _head(
        F.lit("WARC/1.1"),
        F.when(is_revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        _field("WARC-Record-ID", _urn(F.col("page_id"))),
        _field("WARC-Date", now),
        _field("WARC-Target-URI", address),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(is_revisit, _field("WARC-Refers-To", _urn(F.col("refers_to")))),
        F.when(is_revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        _field("Content-Length", (F.octet_length("http") + F.when(is_revisit, 0).otherwise(F.col("payload_bytes"))).cast("string")),
    )
    record = F.concat(warc.cast("binary"), F.col("http").cast("binary"), F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")))
    # Two line ends close a record, which is what the writer puts after every row.
    (
        mark_revisits(rows, min_bytes)
        .withColumn("http", http)
        .select(record.cast("string").alias("value"))
        .write.option("lineSep", CRLF * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines if b":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _base_32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def record_chunks(lines: Iterator[bytes], chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Chunks of each record of an archive, given by lines that end in a line feed.

    Yields record_id, chunk_no, is_last, data, bytes_so_far, digest_so_far and the record's header fields.
    """
    for line in lines:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        warc = _fields(list(iter(lambda: next(lines).strip(), b"")))
        left = int(warc["content-length"])
        http: list[bytes] = []
        while left and "application/http" in warc.get("content-type", ""):
            head = next(lines)
            left -= len(head)
            if not head.strip():
                break
            http.append(head)
        warc["http-length"] = _fields(http).get("content-length", str(left))
        number, size, digest, held = 0, 0, hashlib.sha1(), bytearray()
        while left:
            line = next(lines)
            held += memoryview(line)[:left]
            left -= min(left, len(line))
            while len(held) > chunk_bytes:
                data = bytes(memoryview(held)[:chunk_bytes])
                del held[:chunk_bytes]
                digest.update(data)
                size += len(data)
                yield warc["warc-record-id"], number, False, data, size, _base_32(digest), warc
                number += 1
        digest.update(held)
        yield warc["warc-record-id"], number, True, bytes(held), size + len(held), _base_32(digest), warc


CHUNK_SCHEMA = (
    "record_id string, chunk_no long, is_last boolean, data binary, bytes_so_far long, digest_so_far string, "
    "record_type string, target_uri string, refers_to string, declared_digest string, declared_bytes long"
)


def read_chunks(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The archives in ``path`` as a table of chunks; record ids and references are page ids again."""
    names = [f.split()[0] for f in CHUNK_SCHEMA.split(", ")]

    def chunks(batches):
        lines = (line + b"\n" for batch in batches for line in batch.column(0).to_pylist())
        rows, held = [], 0

        def flush():
            return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

        kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
        schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in CHUNK_SCHEMA.split(", ")])
        for record_id, number, last, data, size, digest, warc in record_chunks(lines, chunk_bytes):
            declared = warc.get("warc-payload-digest", "").removeprefix("sha1:")
            more = (warc.get("warc-type"), warc.get("warc-target-uri"), warc.get("warc-refers-to"), declared, int(warc["http-length"]))
            rows.append((record_id, number, last, data, size, digest, *more))
            held += len(data)
            if held >= OUTPUT_BYTES or len(rows) >= 10_000:
                yield flush()
                rows, held = [], 0
        if rows:
            yield flush()

    page = lambda urn: F.url_decode(F.nullif(F.regexp_extract(urn, "^<urn:page:(.*)>$", 1), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(chunks, CHUNK_SCHEMA).withColumns({c: page(F.col(c)) for c in ("record_id", "refers_to")})


def read_records(chunks: DataFrame) -> DataFrame:
    """One row per record of a chunk table, from each record's last chunk.

    Size and digest are those of the whole payload: recomputed for responses, declared for revisits.
    """
    stored = F.col("record_type") == "response"
    return chunks.where("is_last").select(
        F.col("record_id").alias("page_id"),
        F.when(stored, F.col("bytes_so_far")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
        F.when(stored, F.col("digest_so_far")).otherwise(F.col("declared_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each record."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", F.col("html").alias("payload"))
    path = shared_dir(spark, "warc")
    write_warc(pages, path)
    records = read_records(read_chunks(spark, path))
    return records.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
