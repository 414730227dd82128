"""A content-addressed archive of web records.

Payload bytes are stored once under their SHA-256, whatever the number of records that
carry them.  Record headers are stored exactly as written, each with the digest of its
payload, and joins put the original WARC records together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_FROM = 1000  # bytes from which an equal payload is recorded as a revisit
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """A header line; left out when the value is null.  Line breaks in values are escaped."""
    plain = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), plain, F.lit("\r\n")), F.lit(""))


def _record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record_id, F.lit(">"))


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                  payload_column: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row to the new folder ``path``: ``payloads`` and ``headers``.

    Payloads are UTF-8; null counts as empty.  Of the records with one payload of at
    least ``REVISIT_FROM`` bytes, the largest id is the response and others revisit it;
    smaller payloads are always responses.  Rows without an id revisit a response if
    there is one.  ``date`` is the capture time of all records.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"))
    digest = F.sha2("payload", 256).alias("digest")
    rows.select(digest, "payload").dropDuplicates(["digest"]).write.option("compression", "zstd").parquet(f"{path}/payloads")

    facts = rows.select("id", "url", digest, F.sha1("payload").alias("sha1"), F.length("payload").alias("bytes"))
    response = (facts.where(f"bytes >= {REVISIT_FROM} and id is not null")
                .groupBy("digest").agg(F.max("id").alias("response_id")))
    revisit = F.col("response_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("response_id"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_uri(F.coalesce(F.col("id").cast("string"), F.lit("unknown")))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _field("WARC-Refers-To", F.when(revisit, _record_uri(F.col("response_id")))),
        _field("WARC-Profile", F.when(revisit, IDENTICAL)),
        _field("Content-Type", F.lit("text/html; charset=UTF-8")),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit("\r\n"))
    (facts.join(response, "digest", "left").select("digest", header.alias("header"))
     .write.option("compression", "zstd").parquet(f"{path}/headers"))


def header_field(name: str, header: str = "header") -> Column:
    """A field's value in a record header, or null."""
    found = F.regexp_extract(header, rf"(?i)\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(header, payload, payload_bytes, payload_sha1)`` for each record of an archive.

    A revisit comes back with the payload it refers to.  Every stored payload is checked
    against its digest once, and a damaged one fails the job.
    """
    payload = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
    payloads = (spark.read.parquet(f"{path}/payloads").select("digest", payload.alias("payload"))
                .select("digest", "payload", F.length("payload").cast("long").alias("payload_bytes"),
                        F.sha1("payload").alias("payload_sha1")))
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").drop("digest")


def record_number(uri: Column) -> Column:
    """The id in a record's URI."""
    number = F.regexp_extract(uri, "^<urn:record:(-?[0-9]+)>$", 1)
    return F.when(number != "", number.cast("long"))


def export_warc(records: DataFrame, path: str) -> None:
    """Write the rows of ``read_archive`` as gzip-compressed WARC files; revisits have no payload of their own."""
    own = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(F.encode("header", "UTF-8"), own, F.lit(b"\r\n\r\n"))
    records.select(record.cast("string")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)
