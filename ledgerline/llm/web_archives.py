"""Web archives with revisit records: store each payload once, refer to it elsewhere.

Only headers (page id, payload digest, payload size) are shuffled to find the
original response of each payload. The archives are then written with fresh
headers: originals with their payload, the others as revisit records that name
the original. Archives are written by Spark's own writer, so they can lie in
any store and a failed task leaves no partial file behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import materialize, new_run_folder

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_ID = "urn:ledgerline:page:"
# Payload bytes that a reading task hands on at once.
READ_BYTES = 4 << 20


def base32_sha1(text):
    """The SHA-1 of a string column's UTF-8 bytes in base 32: 20 bits give 5 hexadecimal or 4 base-32 digits."""
    digest = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Decide for each page whether its record is a response or a revisit.

    Takes page_id, url and html and returns page_id, url, payload, digest,
    n_bytes, record_type and refers_to. Of pages with equal payloads of at
    least ``min_bytes`` bytes the largest page_id is the response. A NULL html is
    an empty payload. Rows that repeat the page_id of a response are responses.
    """
    full = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"))
    full = full.withColumns({"digest": base32_sha1(F.col("payload")), "n_bytes": F.octet_length("payload").cast("long")})
    headers = full.select("page_id", "digest", "n_bytes")
    originals = headers.where(F.col("n_bytes") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    # Written out, so that the join below shuffles both sides and can split a digest that very many pages share.
    originals = materialize(originals.where("n > 1").select("digest", "original"), "originals")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    revisits = headers.select("page_id", "digest").join(originals, "digest").where(revisit).distinct()
    revisits = revisits.select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "original")
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest"))
    return full.join(revisits, same, "left").select(
        "page_id",
        "url",
        "payload",
        "digest",
        "n_bytes",
        F.when(F.col("original").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("original").alias("refers_to"),
    )


def record_name(page: str):
    return F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))


def write_archives(records: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write the rows of ``resolve_revisits`` as gzipped WARC 1.1 files under ``path``."""
    is_revisit = F.col("record_type") == "revisit"
    body = F.concat(F.lit(HTTP_HEAD), F.when(is_revisit, "").otherwise(F.col("payload")))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    fields = [
        ("WARC-Type", F.col("record_type")),
        ("WARC-Record-ID", record_name("page_id")),
        ("WARC-Date", F.lit(captured)),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("Payload-Length", F.col("n_bytes").cast("string")),
        ("WARC-Refers-To", F.when(is_revisit, record_name("refers_to"))),
        ("WARC-Profile", F.when(is_revisit, F.lit(PROFILE))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(body).cast("string")),
    ]
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{key}: "), value) for key, value in fields])
    # A record ends with two line ends; the writer adds the very last character.
    record = F.concat(head, F.lit("\r\n\r\n"), body, F.lit("\r\n\r"))
    records.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\n").text(path)


def parse_records(stream):
    """The headers and block of each record of an open archive."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.partition(b": ")
            fields[key.decode()] = value.decode()
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is cut short")
        yield fields, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back: page_id, url, record_type, refers_to, payload_digest, payload_bytes and payload.

    Every response's payload is checked against its digest; a mismatch stops
    the job. Revisit records have no payload of their own (NULL).
    """
    schema = (
        "page_id long, url string, record_type string, refers_to long, "
        "payload_digest string, payload_bytes long, payload binary"
    )
    names = [c.split()[0] for c in schema.split(", ")]

    def page(value: str | None) -> int | None:
        number = (value or "").removeprefix(f"<{RECORD_ID}").removesuffix(">")
        return int(number) if number else None

    def rows(archive: bytes):
        for fields, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(archive))):
            payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
            ids = page(fields["WARC-Record-ID"]), page(fields.get("WARC-Refers-To"))
            yield ids[0], fields["WARC-Target-URI"], fields["WARC-Type"], ids[1], digest, int(fields["Payload-Length"]), payload

    def parse(batches):
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

        def pack(part):
            columns = zip(*part, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            for archive in batch["content"]:
                part, held = [], 0
                for row in rows(archive.as_py()):
                    part.append(row)
                    held += len(row[-1] or b"") + 200
                    if held > READ_BYTES:
                        yield pack(part)
                        part, held = [], 0
                if part:
                    yield pack(part)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, schema)


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with revisit records, read the archives back and list their records."""
    path = new_run_folder(spark, "archives")
    write_archives(resolve_revisits(spark.read.parquet(f"{data_dir}/pages.parquet")), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
