"""A content-addressed WARC archive: payloads once, exact record headers beside them."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.staging import ensure_checkpoint_dir
from staylens.sources.tables import read_source

# Smaller payloads are kept as responses even when they repeat.
REVISIT_BYTES = 1000

CRLF = "\r\n"


@dataclass(frozen=True)
class Archive:
    """Where an archive's two tables lie."""

    path: str

    @property
    def headers(self) -> str:
        """One row per record: sha256 of its payload and the exact header block."""
        return f"{self.path}/headers"

    @property
    def payloads(self) -> str:
        """One row per distinct payload: sha256 and the bytes."""
        return f"{self.path}/payloads"


def record_id(page_id: Column) -> Column:
    """A UUID URN that holds the page's 64-bit id in its first and last digits."""
    digits = F.lpad(F.hex(page_id.cast("long")), 16, "0")
    return F.concat(F.lit("<urn:uuid:"), F.substring(digits, 1, 8), F.lit("-"), F.substring(digits, 9, 4),
                    F.lit("-8000-8000-00000000"), F.substring(digits, 13, 4), F.lit(">"))


def page_of(urn: Column) -> Column:
    """The page id inside a record id; NULL for other text."""
    pattern = r"<urn:uuid:([0-9A-F]{8})-([0-9A-F]{4})-8000-8000-00000000([0-9A-F]{4})>"
    digits = F.concat(*[F.regexp_extract(urn, pattern, i) for i in (1, 2, 3)])
    return F.when(digits != "", F.conv(digits, 16, -10).cast("long"))


def header_field(header: Column, name: str) -> Column:
    """One field of a header block; NULL if it is not there."""
    value = F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(value != "", value)


def write_archive(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> Archive:
    """Archive one record per row of ``pages`` (page_id, url, html).

    The payload is the html in UTF-8; NULL counts as empty. Of records with equal
    payloads of at least ``revisit_bytes``, that with the largest page id is the
    response and the others are revisits that refer to it. Line breaks in a URL are
    dropped, as they would end its header field. Payloads don't pass through the
    shuffle that finds repeats; only digests do. A record needs an id, so rows without a
    page id are left out.
    """
    pages = pages.where("page_id IS NOT NULL")
    archive = Archive(path)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    described = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                             F.sha2(payload, 256).alias("sha256"), F.sha1(payload).alias("sha1"),
                             F.length(payload).alias("bytes"))
    holders = described.groupBy("sha256").agg(F.max("page_id").alias("holder"))
    revisits = (F.col("bytes") >= revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("holder"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        F.when(F.col("url") != "", F.concat(F.lit("WARC-Target-URI: "), F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisits, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("holder")))),
        F.when(~revisits, F.lit("Content-Type: text/html; charset=utf-8")),
        F.concat(F.lit("Content-Length: "), F.when(revisits, 0).otherwise(F.col("bytes")).cast("string")),
    ]
    (described.join(holders, "sha256")
     .select("sha256", F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2)).alias("header"))
     .write.parquet(archive.headers))
    keep = holders.select(F.col("holder").alias("page_id"), "sha256")
    (pages.select("page_id", payload.alias("payload"), F.sha2(payload, 256).alias("sha256"))
     .join(keep, ["page_id", "sha256"], "left_semi").dropDuplicates(["sha256"])
     .select("sha256", "payload").write.parquet(archive.payloads))
    return archive


def read_records(spark: SparkSession, archive: Archive) -> DataFrame:
    """Every record: header, payload, its length and its SHA-1 digest.

    A revisit has the payload it refers to. Payloads are hashed again as they are read, and
    one that differs from its address stops the job.
    """
    stored = spark.read.parquet(archive.payloads)
    intact = F.sha2("payload", 256) == F.col("sha256")
    checked = stored.select(
        F.when(intact, F.col("sha256")).otherwise(F.raise_error(
            F.concat(F.lit("damaged payload "), F.col("sha256")))).alias("sha256"),
        "payload", F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"))
    return spark.read.parquet(archive.headers).join(checked, "sha256")


def record_bytes(records: DataFrame) -> DataFrame:
    """The records as they stand in a WARC file: header, content and two line ends."""
    content = F.when(header_field(F.col("header"), "WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.select(F.concat(F.encode("header", "UTF-8"), content, F.lit(b"\r\n\r\n")).alias("record"))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archive back and report each page's record."""
    path = f"{ensure_checkpoint_dir(spark)}/web-archive-{uuid.uuid4().hex}"
    records = read_records(spark, write_archive(read_source(spark, source_dir, "pages"), path))
    header = F.col("header")
    return records.select(
        page_of(header_field(header, "WARC-Record-ID")).alias("page_id"), "payload_bytes", "payload_digest",
        header_field(header, "WARC-Type").alias("record_type"),
        page_of(header_field(header, "WARC-Refers-To")).alias("refers_to"))
