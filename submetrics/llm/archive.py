"""A content-addressed web archive: WARC records whose payload bytes are stored once.

An archive is a folder with two tables. ``payloads`` holds each distinct payload under
its SHA-256 digest. ``headers`` holds the exact header bytes of every record, up to and
including the HTTP header, with the digest of the payload that follows. A join puts the
original records together again, and every payload is checked against its digest first.

Of the records with equal payloads, the one with the largest id is a ``response``; the
others are ``revisit`` records that refer to it and carry no payload of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from submetrics.llm.hotkeys import join_facts
from submetrics.llm.inputs import read
from submetrics.sources.storage import reliable_checkpoint, scratch_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: So many records share one copy of a payload when records are put together.
RECORDS_PER_COPY = 10_000


def base32_sha1(data: Column) -> Column:
    """SHA-1 digest in the upper-case base32 letters that WARC headers use."""
    digest = F.sha1(data)
    # Ten hexadecimal digits are eight digits to base 32.
    parts = [F.lpad(F.conv(F.substring(digest, first, 10), 16, 32), 8, "0") for first in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*lines: Column) -> Column:
    """Header lines, each ended by CR LF; null lines are left out."""
    return F.concat(*(F.coalesce(F.concat(line, F.lit("\r\n")), F.lit("")) for line in lines))


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _header(date: str) -> Column:
    """WARC header and HTTP header of a record."""
    revisit = F.col("revisit")
    http = _lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                  _field("Content-Length", F.col("payload_bytes").cast("string")), F.lit(""))
    own_payload = F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    # A line break inside an address would start a header line of its own.
    address = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(_lines(
        F.lit("WARC/1.1"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", address),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, _field("WARC-Refers-To", _record_id(F.col("response_id")))),
        F.when(revisit, _field("WARC-Profile", F.lit(REVISIT_PROFILE))),
        F.lit("Content-Type: application/http; msgtype=response"),
        _field("Content-Length", (F.octet_length(http) + own_payload).cast("string")),
        F.lit("")), http)


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                  payload_column: str = "html", smallest_revisit: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` into a new archive ``folder``.

    Payloads of fewer than ``smallest_revisit`` bytes are always responses. A null
    payload is empty, a null address leaves its header line out, and a null id is
    smaller than any other. Rows that repeat the largest id of equal payloads are all
    responses. Other columns are not read. An empty table gives an empty archive.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("key"))
    (rows.groupBy("key").agg(F.first("payload").alias("payload"), F.max("page_id").alias("response_id"),
                             F.count("*").alias("copies"))
     .write.parquet(f"{folder}/payloads"))
    facts = pages.sparkSession.read.parquet(f"{folder}/payloads").select(
        "key", "response_id", "copies", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    records = join_facts(reliable_checkpoint(rows.drop("payload")), reliable_checkpoint(facts), "key", "copies")
    revisit = ~F.col("page_id").eqNullSafe(F.col("response_id")) & (F.col("payload_bytes") >= smallest_revisit)
    (records.withColumn("revisit", revisit).select(_header(date).alias("header"), "key", "copies")
     .write.parquet(f"{folder}/headers"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Put the records of an archive together again, one row per record.

    Returns ``page_id``, ``record_type`` and ``refers_to`` as read from the header, the
    whole ``payload`` (also of revisits) with its ``payload_bytes`` and
    ``payload_digest``, and ``record``, the record's exact bytes. Records one after the
    other are a valid WARC file. A payload that does not match its digest stops the job.
    """
    # A payload with very many records is copied, so that no task gets all of them.
    copies = F.ceil(F.col("copies") / RECORDS_PER_COPY)
    payload = F.when(F.sha2("payload", 256) == F.col("key"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("The stored payload does not match its digest "), F.col("key"))).cast("binary"))
    payloads = (spark.read.parquet(f"{folder}/payloads").select("key", "copies", payload.alias("payload"))
                .select("key", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
                        base32_sha1(F.col("payload")).alias("payload_digest"),
                        F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)).alias("copy")))
    headers = spark.read.parquet(f"{folder}/headers").withColumn("copy", F.pmod(F.xxhash64("header"), copies))

    def page(name: str) -> Column:
        return F.regexp_extract("header", rf"\r\n{name}: <urn:x-page:(-?\d+)>\r\n", 1).try_cast("long")

    record_type = F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1)
    own_payload = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return (headers.join(payloads, ["key", "copy"])
            .select(page("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
                    record_type.alias("record_type"), page("WARC-Refers-To").alias("refers_to"), "header", "payload")
            .withColumn("record", F.concat(F.col("header").cast("binary"), own_payload, F.lit(b"\r\n\r\n")))
            .drop("header"))


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared scratch folder and list the records read back."""
    target = scratch_path(spark, "web-archive")
    write_archive(read(spark, folder, "pages"), target)
    return read_archive(spark, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
