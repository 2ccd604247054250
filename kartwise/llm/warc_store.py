"""A content-addressed web archive: payloads once by digest, record headers apart.

An archive is a folder with two tables. ``payloads`` has every distinct payload once under its
SHA-256. ``records`` has each capture's WARC header block, byte for byte, and the digest of its
payload. Reading joins the two, and verifies each payload against its digest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwise.config import new_run_dir

END = "\r\n"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 as 32 upper-case base-32 digits: five hex digits make four of them."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _name(page: Column, number: Column) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(":"), number.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured: dt.datetime | None = None) -> None:
    """Write a record for each row (page_id, url, html) under ``path``, which must be new.

    Of records with equal payloads, the one with the smallest page_id (null last) is the response;
    the others are revisits that refer to it and have no block of their own. A null html is an empty
    payload. Line ends in an url are percent-encoded, since a header is one line.
    """
    spark, when = pages.sparkSession, (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captures = pages.select(
        F.monotonically_increasing_id().alias("record_no"), "page_id", "url", F.sha2(payload, 256).alias("digest"),
        sha1_base32(payload).alias("sha1"), F.octet_length(payload).alias("size"),
    )
    captures.write.parquet(f"{path}/captures")
    pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload")).dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")

    captures = spark.read.parquet(f"{path}/captures")
    first = captures.groupBy("digest").agg(F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "record_no")).alias("first"))
    url = F.replace(F.replace(F.coalesce(F.col("url"), F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    response = F.col("record_no") == F.col("first.record_no")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    header = F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(response, "response").otherwise("revisit")),
        line("WARC-Record-ID", _name(F.col("page_id"), F.col("record_no"))),
        line("WARC-Date", F.lit(when)),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(response, "").otherwise(F.concat(
            line("WARC-Refers-To", _name(F.col("first.page_id"), F.col("first.record_no"))),
            F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}"),
        )),
        F.lit(f"Content-Type: text/html; charset=utf-8{END}"),
        line("Content-Length", F.when(response, F.col("size")).otherwise(0).cast("string")),
        F.lit(END),
    )
    captures.join(first, "digest").select("record_no", header.cast("binary").alias("header"), "digest").write.parquet(f"{path}/records")


def header_field(name: str, header: str = "header") -> Column:
    """A field's value from the header block; null when the record has no such field."""
    found = F.regexp_extract(F.col(header).cast("string"), f"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.nullif(found, F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: record_no, header, digest, payload, and the payload's bytes and base-32 SHA-1.

    A revisit gets the payload it refers to. Fails on a payload that doesn't match its digest. Sizes
    and digests are taken beside the stored payload, so a reader that leaves the payload out joins
    short rows only.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.octet_length("payload").cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("payload doesn't match its digest "), F.col("digest"))).cast("bigint")
    )
    stored = stored.select("digest", "payload", sound.alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_sha1"))
    return spark.read.parquet(f"{path}/records").join(stored, "digest")


def record_bytes() -> Column:
    """A record of ``read_archive`` as it stands in a WARC file: header, block, two line ends."""
    block = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit("").cast("binary"))
    return F.concat(F.col("header"), block, F.lit(END + END).cast("binary"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archive back, and report each record."""
    path = new_run_dir(spark, "web-archive")
    write_archive(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    page = lambda field: F.regexp_extract(header_field(field), "^<urn:capture:([^:]*):", 1).try_cast("bigint")
    return read_archive(spark, path).select(
        page("WARC-Record-ID").alias("page_id"), "payload_bytes", F.col("payload_sha1").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
    )
