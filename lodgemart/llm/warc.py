"""A content-addressed archive of web pages as WARC records.

The archive is two tables.  ``payloads`` holds each distinct payload once,
under its SHA-256.  ``headers`` holds the exact header block of every record
(WARC and HTTP lines) and the digest of its payload.  The original records
come back by joining the two; every payload is checked against its digest
when it is read.

Of records with equal payloads of at least ``least_bytes`` bytes, the one with
the smallest page_id is a ``response`` and the others are ``revisit`` records
that refer to it.  NULL pages have an empty payload.  Rows repeated with one
page_id are records of their own, the first of them counting as the smaller.
Control characters in a URL become blanks; a missing URL becomes the page's
record id.  An empty table gives an empty archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.llm.rows import NO_ID, read_table
from lodgemart.session import scratch_folder

CAPTURED = "2025-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEW_LINE = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32: eight groups of five hexadecimal digits, each four characters."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _payload() -> Column:
    return F.encode(F.coalesce("html", F.lit("")), "UTF-8")


def _record_id(page: str, copy: str) -> Column:
    suffix = F.when(F.col(copy) > 1, F.concat(F.lit(":"), F.col(copy).cast("string"))).otherwise("")
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), suffix, F.lit(">"))


def header_block() -> Column:
    """The header lines of a record, up to and with the blank line before its payload."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{NEW_LINE}Content-Type: text/html; charset=utf-8{NEW_LINE}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(NEW_LINE * 2))
    block_bytes = F.length(http) + F.when(F.col("record_type") == "response", F.col("payload_bytes")).otherwise(0)
    record = _record_id("page_id", "copy")
    url = F.coalesce(F.regexp_replace("url", r"\p{Cntrl}", " "), F.regexp_replace(record, "[<>]", ""))
    refers = F.when(F.col("record_type") == "revisit", F.concat(
        F.lit(f"WARC-Profile: {REVISIT_PROFILE}{NEW_LINE}WARC-Refers-To: "), _record_id("first_id", "one"),
        F.lit(NEW_LINE))).otherwise("")
    return F.concat(
        F.lit(f"WARC/1.1{NEW_LINE}WARC-Type: "), "record_type", F.lit(f"{NEW_LINE}WARC-Record-ID: "), record,
        F.lit(f"{NEW_LINE}WARC-Date: {CAPTURED}{NEW_LINE}WARC-Target-URI: "), url,
        F.lit(f"{NEW_LINE}WARC-Payload-Digest: sha1:"), "payload_digest", F.lit(NEW_LINE), refers,
        F.lit(f"Content-Type: application/http; msgtype=response{NEW_LINE}Content-Length: "),
        block_bytes.cast("string"), F.lit(NEW_LINE * 2), http)


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Archive ``pages`` (page_id, url, html) under ``path``, which must not exist yet."""
    spark = pages.sparkSession
    copies = Window.partitionBy("sha256", "page_id").orderBy("url")
    facts = pages.select("page_id", "url", F.sha2(_payload(), 256).alias("sha256"),
                         base32_sha1(_payload()).alias("payload_digest"),
                         F.octet_length(_payload()).cast("long").alias("payload_bytes"))
    facts.withColumn("copy", F.row_number().over(copies)).write.parquet(f"{path}/facts")
    facts = spark.read.parquet(f"{path}/facts")
    facts.groupBy("sha256").agg(F.min("page_id").alias("first_id")).write.parquet(f"{path}/firsts")
    firsts = spark.read.parquet(f"{path}/firsts")

    first = F.col("page_id").eqNullSafe(F.col("first_id")) & (F.col("copy") == 1)
    kind = F.when(first | (F.col("payload_bytes") < least_bytes), "response").otherwise("revisit")
    records = facts.join(firsts, "sha256").withColumns({"record_type": kind, "one": F.lit(1)})
    records.select("page_id", "sha256", header_block().alias("header")).write.parquet(f"{path}/headers")

    known = lambda name: F.coalesce(name, F.lit(NO_ID)).alias("number")
    stored = pages.select(known("page_id"), _payload().alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    once = Window.partitionBy("number", "sha256").orderBy("number")
    (stored.join(firsts.select(known("first_id"), "sha256"), ["number", "sha256"], "left_semi")
     .withColumn("copy", F.row_number().over(once)).where("copy = 1")
     .select("sha256", "payload").write.parquet(f"{path}/payloads"))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """sha256 and payload of everything stored; a payload that doesn't fit its digest raises an error."""
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256"))).cast("binary")
    sound = F.sha2("payload", 256) == F.col("sha256")
    return spark.read.parquet(f"{path}/payloads").withColumn(
        "payload", F.when(sound, F.col("payload")).otherwise(damaged))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """page_id and the bytes of every WARC record, as a WARC file holds them."""
    headers = spark.read.parquet(f"{path}/headers")
    block = F.when(_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(read_payloads(spark, path), "sha256").select(
        "page_id", F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n")).alias("record"))


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)


def describe_archive(spark: SparkSession, path: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of every record, read from the archive."""
    stored = read_payloads(spark, path).select(
        "sha256", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    referred = F.regexp_extract(_field("WARC-Refers-To"), r"<urn:page:(-?\d+)", 1)
    return spark.read.parquet(f"{path}/headers").join(stored, "sha256").select(
        "page_id", "payload_bytes", "payload_digest", _field("WARC-Type").alias("record_type"),
        F.when(referred != "", referred.cast("long")).alias("refers_to"))


def warc_query(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages and describe the records found in the archive."""
    path = f"{scratch_folder(spark, 'warc')}/archive"
    write_archive(read_table(spark, base, "pages"), path)
    return describe_archive(spark, path)


# Everything but the digests in base 32, in plain SQL.
WARC_SQL = """
SELECT page_id,
       octet_length(encode(coalesce(html, ''))) AS payload_bytes,
       CASE WHEN page_id = min(page_id) OVER same THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN page_id > min(page_id) OVER same THEN min(page_id) OVER same END AS refers_to
FROM pages
WINDOW same AS (PARTITION BY coalesce(html, ''))
"""
