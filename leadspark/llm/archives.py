"""Web archives in which a repeated payload is stored once.

Headers are grouped by payload digest.  The record with the largest id keeps
the payload as a response; the others become revisit records that refer to
it.  Reading an archive joins the revisits back to their responses.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from .common import read

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, record_type string, refers_to long, url string, "
          "payload_digest string, payload_bytes long, payload binary")
#: Records in one archive file at most; a file is read by one task.
FILE_RECORDS = 10_000
#: Payload bytes that a reading task holds before it passes them on; one longer payload goes alone.
BATCH_BYTES = 4 << 20
SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(sha1) -> F.Column:
    """A digest of 40 hexadecimal digits in base 32: five digits make four signs."""
    def signs(digits):
        number = F.conv(digits, 16, 10).cast("int")
        return F.concat(*(F.substr(F.lit(SIGNS), F.shiftright(number, by).bitwiseAND(31) + 1, F.lit(1))
                          for by in (15, 10, 5, 0)))

    return F.array_join(F.transform(F.array(*(F.substring(sha1, at, 5) for at in range(1, 41, 5))), signs), "")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages with ``payload``, ``payload_digest`` and the id they refer to, if any.

    Only digests that occur under several ids are joined back, so pages with a
    payload of their own need no partner.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    first = (pages.where((F.octet_length("payload") >= min_bytes) & F.col("page_id").isNotNull())
             .groupBy("sha1").agg(F.max("page_id").alias("latest"), F.min("page_id").alias("earliest"))
             .where("latest > earliest").select("sha1", "latest"))
    refers = F.when((F.octet_length("payload") >= min_bytes) & (F.col("page_id") < F.col("latest")), F.col("latest"))
    return (pages.join(first, "sha1", "left").withColumn("refers_to", refers)
            .withColumn("payload_digest", base32(F.col("sha1"))).drop("latest", "sha1"))


def _header(name: str, value) -> F.Column:
    """A header line, or nothing if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END)), F.lit(""))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write one WARC 1.1 record per page into gzipped files under ``path``.

    The files are committed by Spark's text writer, so a lost executor leaves
    no half-written archive; its line feed is the last byte of each record.
    Null HTML is an empty payload; a page without an id is a response that no
    record refers to; line breaks and blanks in URLs are percent-encoded.
    """
    pages = resolve_revisits(pages, min_bytes)
    revisit = F.col("refers_to").isNotNull()
    urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END * 2))
    url = F.col("url")
    for sign, code in (("\r", "%0D"), ("\n", "%0A"), (" ", "%20")):
        url = F.replace(url, F.lit(sign), F.lit(code))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    record = F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit(END),
        _header("WARC-Record-ID", urn(F.col("page_id"))), _header("WARC-Target-URI", url),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _header("WARC-Refers-To", urn(F.col("refers_to"))), _header("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(http) + F.octet_length(body)),
        F.lit(END), http, body, F.lit(END + "\r"))
    pages.select(record.alias("value")).write.option("compression", "gzip").option(
        "maxRecordsPerFile", FILE_RECORDS).text(path)


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed archive, one at a time."""
    while archive.readline():
        head = {}
        while line := archive.readline().removesuffix(END.encode()):
            name, _, value = line.decode().partition(": ")
            head[name] = value
        yield head, archive.read(int(head["Content-Length"]))
        archive.read(len(END) * 2)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record with the full payload, revisits joined to their responses.

    A response's digest and size are computed from its payload as read.  A
    revisit takes those of the response with the id and digest it names; if
    the archives lack that response, its size and payload are null.
    """
    def number(urn):
        return None if urn is None else int(urn.removeprefix("<urn:page:").removesuffix(">"))

    def records(files):
        for batch in files:
            for content in batch["content"]:
                rows, held = [], 0
                for head, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                    digest, payload = head["WARC-Payload-Digest"].removeprefix("sha1:"), None
                    if head["WARC-Type"] == "response":
                        payload = block.partition(END.encode() * 2)[2]
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((number(head.get("WARC-Record-ID")), head["WARC-Type"],
                                 number(head.get("WARC-Refers-To")), head.get("WARC-Target-URI"),
                                 digest, None if payload is None else len(payload), payload))
                    held += len(block)
                    if held >= BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    names = [c.split()[0] for c in RECORD.split(", ")]
    found = spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, RECORD)
    response, revisits = (found.where(F.col("record_type") == kind) for kind in ("response", "revisit"))
    named = revisits.select("refers_to", "payload_digest").distinct()
    originals = response.withColumn("refers_to", F.col("page_id")).join(
        named, ["refers_to", "payload_digest"], "left_semi").dropDuplicates(["refers_to", "payload_digest"]).select(
        "refers_to", "payload_digest", "payload_bytes", "payload")
    return response.unionByName(revisits.drop("payload_bytes", "payload").join(
        originals, ["refers_to", "payload_digest"], "left"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, read them back and describe each page's record."""
    path = run_dir(spark, "archives")
    write_archives(read(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
