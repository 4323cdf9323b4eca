"""Content-addressed web archive: payload bytes once by digest, exact record headers apart.

An archive is a folder with two tables.  `payloads` holds each distinct payload
once, under its SHA-256.  `headers` holds, for every record, the exact bytes
that stand before its payload in a WARC file, and the digest that leads to it.
Joining them gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads from this many bytes on are given in full by one record only; others revisit it.
REVISIT_FROM = 1000
_LINE = "\r\n"


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per row of `pages` into the new archive `folder`.

    The payload is the text in UTF-8, or the bytes of a binary column; null is an
    empty payload.  Among records with equal payloads of at least REVISIT_FROM
    bytes, the one with the largest id is the response and the others are
    revisits of it; rows that repeat this id are responses too.  A null id is
    smaller than all others.  A null url leaves out the target line, and white
    space in a url is written as %20.  Other columns are not read.
    """
    payload = F.coalesce(F.col(f"`{payload_col}`").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    payloads = rows.groupBy("digest").agg(F.first("payload").alias("payload"))
    payloads.write.option("compression", "zstd").parquet(f"{folder}/payloads")

    rows = rows.select("id", "url", "digest", F.octet_length("payload").alias("bytes"))
    given = rows.groupBy("digest").agg(F.max("id").alias("given"))
    rows = rows.join(given, "digest").withColumn(
        "revisit", (F.col("bytes") >= REVISIT_FROM) & F.col("given").isNotNull() & ~F.col("id").eqNullSafe(F.col("given"))
    )
    headers = rows.select("id", "digest", "revisit", _header(captured_at).alias("header"))
    headers.write.option("compression", "zstd").parquet(f"{folder}/headers")


def _header(captured_at: str) -> Column:
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
        F.col("bytes"),
        F.lit(_LINE * 2),
    )
    length = F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("bytes"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    def record(key: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(key).cast("string"), F.lit("none")), F.lit(">"))

    return F.concat(
        F.concat_ws(
            _LINE,
            F.lit("WARC/1.1"),
            line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
            line("WARC-Record-ID", record("id")),
            line("WARC-Date", F.lit(captured_at)),
            line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
            line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            F.when(F.col("revisit"), line("WARC-Refers-To", record("given"))),
            F.when(F.col("revisit"), line("WARC-Profile", F.lit(profile))),
            line("Content-Type", F.lit("application/http; msgtype=response")),
            line("Content-Length", length),
        ),
        F.lit(_LINE * 2),
        http,
    )


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Stored payloads; reading one whose bytes no longer give its digest is an error."""
    whole = F.sha2("payload", 256) == F.col("digest")
    broken = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    return spark.read.parquet(f"{folder}/payloads").select(
        "digest", F.when(whole, F.col("payload")).otherwise(broken.cast("binary")).alias("payload")
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(id, header, payload, record): every record of the archive, `record` with its original bytes.

    `payload` is the full payload also where the record itself is a revisit.
    """
    rows = spark.read.parquet(f"{folder}/headers").join(_payloads(spark, folder), "digest")
    body = F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload"))
    whole = F.concat(F.encode("header", "UTF-8"), body, F.lit((_LINE * 2).encode()))
    return rows.select("id", "header", "payload", whole.alias("record"))


def write_warc_files(spark: SparkSession, folder: str, target: str) -> None:
    """Write the archive's records as WARC files (gzip) into the new folder `target`."""
    ends = F.substring("record", F.lit(1), F.octet_length("record") - 4).cast("string")
    records = read_records(spark, folder).select(ends.alias("value"))
    records.write.option("lineSep", _LINE * 2).option("compression", "gzip").text(target)


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """(id, payload_bytes, payload_sha1, record_type, refers_to) as the archive itself tells them.

    Type and reference are read from each restored record, size and SHA-1 from
    its full payload.
    """
    head = F.substring("record", F.lit(1), F.octet_length("header")).cast("string")
    refers = F.regexp_extract("head", r"\r\nWARC-Refers-To: <urn:page:([^>]*)>", 1)
    return read_records(spark, folder).withColumn("head", head).select(
        "id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_sha1"),
        F.regexp_extract("head", r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        F.when(refers != "", refers).alias("refers_to"),
    )
