"""A content-addressed web archive that gives back exact WARC records.

Payloads are stored once per SHA-256 digest, record headers in a table of their
own.  A join on the digest restores each record byte for byte.  Pages that
repeat an earlier payload become revisit records, which hold no payload, so a
payload shared by a third of all pages is stored and joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import shared_dir

#: Payloads of fewer bytes are written in full each time.
MIN_REVISIT_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """One header line; nothing if the value is null.  Line breaks can't end the field."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive (page_id, url, html) under a new folder: tables `headers` and `payloads`.

    The payload is the html in UTF-8; null counts as empty.  Of pages with
    equal payloads of at least `min_revisit_bytes`, the one with the largest
    page_id is the response and the others revisit it.  Repeated rows with that
    id are each a response.  A page without an id or url lacks that header.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    digested = pages.select("page_id", "url", F.sha2(html, 256).alias("digest"), F.sha1(html).alias("sha1"),
                            F.octet_length(html).alias("bytes"), html.alias("payload"))
    (digested.groupBy("digest").agg(F.any_value("payload").alias("payload"))
     .write.parquet(f"{path}/payloads"))
    latest = digested.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("latest"))
    records = digested.drop("payload").join(latest, "digest", "left").withColumn(
        "revisit", (F.col("bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("latest")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    length = F.length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("bytes"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", _page_urn(F.col("page_id"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _field("WARC-Refers-To", F.when(F.col("revisit"), _page_urn(F.col("latest")))),
        _field("WARC-Profile", F.when(F.col("revisit"), _PROFILE)),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", length.cast("string")), F.lit("\r\n"), http)
    records.select(header.alias("header"), F.when(~F.col("revisit"), F.col("digest")).alias("digest")
                   ).write.parquet(f"{path}/headers")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Restore every record of an archive: (header, payload, record).

    record is the whole WARC record without the blank lines that follow it;
    payload is null for revisits.  A stored payload whose digest doesn't match
    its address is an error.
    """
    headers = spark.read.schema("header string, digest string").parquet(f"{path}/headers")
    payloads = spark.read.schema("digest string, payload string").parquet(f"{path}/payloads")
    checked = payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
                                  .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))))
    full = headers.where("digest is not null").join(checked, "digest").select("header", "payload")
    short = headers.where("digest is null").select("header", F.lit(None).cast("string").alias("payload"))
    return full.unionByName(short).withColumn("record", F.concat("header", F.coalesce("payload", F.lit(""))))


def export_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write restored records as WARC files, one per partition."""
    (records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", compression)
     .text(path))


def describe_records(records: DataFrame) -> DataFrame:
    """Read page id, payload size and digest, type and reference from the records themselves.

    Size and digest are taken from the payload, and for revisits from the header.
    """
    field = lambda pattern: F.nullif(F.regexp_extract("header", pattern, 1), F.lit(""))
    return records.select(
        field(r"\r\nWARC-Record-ID: <urn:page:(-?\d+)>").cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload"), F.regexp_extract(
            "header", r"\r\nContent-Length: (\d+)\r\n\r\n$", 1).cast("int")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), field(r"\r\nWARC-Payload-Digest: sha1:(\w+)")).alias("payload_digest"),
        field(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        field(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages in the shared folder, read the records back and describe them."""
    path = shared_dir(pages.sparkSession, "archive")
    write_archive(pages, path)
    return describe_records(read_records(pages.sparkSession, path))
