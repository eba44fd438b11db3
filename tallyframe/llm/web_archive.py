"""A content-addressed WARC archive: payload bytes once, exact record headers beside them.

Captures of the same bytes are common. The archive stores each distinct payload once under its
SHA-256 digest, and for every capture the exact header block of its WARC 1.1 record. The first
capture of a payload is a ``response`` record, later ones are ``revisit`` records that refer to it.
A join of the two tables gives back every original record byte for byte.
"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import stored
from tallyframe.sources.tables import read_table

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Digits of base 32 as Spark's conv() writes them, and those of RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


class Archive(NamedTuple):
    """``headers``: digest, head (the record up to its payload). ``payloads``: digest, payload."""

    headers: DataFrame
    payloads: DataFrame


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of a binary column. 40 bits are ten hex or eight base32 digits."""
    hex_digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hex_digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)


def _head(written_at: str) -> Column:
    """The record of one capture up to its payload."""
    end = F.lit("\r\n")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", end, end
    )
    # A line end inside a URL would end the header field.
    url = F.replace(F.replace(F.col("url").cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("refers_to").isNotNull()
    name = lambda column: F.concat(F.lit("<urn:x-page:"), column, F.lit(">"))
    field = lambda title, value: F.coalesce(F.concat(F.lit(f"{title}: "), value, end), F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", name(F.coalesce(F.col("page_id").cast("string"), F.lit("none")))),
        field("WARC-Date", F.lit(written_at)),
        field("WARC-Target-URI", url),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        field("WARC-Refers-To", name(F.col("refers_to").cast("string"))),
        field("WARC-Profile", F.when(revisit, IDENTICAL_PAYLOAD)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        field("Content-Length", F.length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))),
        end,
        http,
    )


def write_archive(pages: DataFrame, revisit_from: int = 0, written_at: datetime | None = None) -> Archive:
    """Archive ``pages`` (page_id, url, html). Of the captures with the same payload of at least
    ``revisit_from`` bytes, the one with the smallest page_id is the response.

    A null html is an empty payload, and a null url leaves its header field out. Rows that share
    page_id and html are written alike; one without a page_id is always a response."""
    pages = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    captures = stored(pages.select(
        "page_id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1")
    ))
    payloads = stored(pages.groupBy("digest").agg(F.min("page_id").alias("owner"), F.any_value("payload").alias("payload")))
    again = (F.col("page_id") > F.col("owner")) & (F.col("bytes") >= revisit_from)
    stamp = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    headers = captures.join(payloads.select("digest", "owner"), "digest").withColumn(
        "refers_to", F.when(again, F.col("owner"))
    ).select("digest", _head(stamp).alias("head"))
    return Archive(stored(headers), payloads.select("digest", "payload"))


def _verified(payloads: DataFrame) -> DataFrame:
    """The payloads; one whose bytes do not have the digest it is stored under raises an error."""
    right = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    problem = F.concat(F.lit("damaged payload "), F.hex("digest"))
    return payloads.select(F.when(right, F.col("digest")).otherwise(F.raise_error(problem)).alias("digest"), "payload")


def original_records(archive: Archive) -> DataFrame:
    """``record``: every WARC record as bytes, rebuilt from its header and, for a response, the payload."""
    payload = F.when(F.contains("head", F.lit("\r\nWARC-Type: response\r\n")), F.col("payload")).otherwise(F.lit(b""))
    return archive.headers.join(_verified(archive.payloads), "digest").select(
        F.concat(F.col("head").cast("binary"), payload, F.lit(b"\r\n\r\n")).alias("record")
    )


def capture_index(archive: Archive) -> DataFrame:
    """Per capture, from its header and its payload's bytes: ``page_id``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1), ``record_type`` and ``refers_to``."""
    facts = _verified(archive.payloads).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    number = lambda title: F.expr(
        f"try_cast(regexp_extract(head, '\\\\r\\\\n{title}: <urn:x-page:(-?[0-9]+)>\\\\r', 1) as bigint)"
    )
    return archive.headers.join(stored(facts), "digest").select(
        number("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        F.regexp_extract("head", "\\r\\nWARC-Type: ([a-z]+)\\r", 1).alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of the whole ``pages`` table, read back from its archive."""
    return capture_index(write_archive(read_table(spark, tables_dir, "pages")))
