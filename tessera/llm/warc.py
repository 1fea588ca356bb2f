"""Content-addressed archive of WARC records.

An archive is two Parquet tables: ``payloads`` keeps each distinct payload once
under its SHA-256, and ``headers`` keeps the exact header block of every record.
Joining them by digest gives back the original records, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import settle
from tessera.session import work_dir

#: Payloads shorter than this many bytes are never written as revisits.
MIN_REVISIT_BYTES = 100
#: What a revisit record stands for: a payload with the digest of an earlier one.
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _one_line(value: Column) -> Column:
    """Header values can't hold line breaks."""
    return F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), r"[\r\n]+", " ")


def write_archive(pages: DataFrame, record_id: str, url: str, payload: str, date: str,
                  root: str | None = None) -> str:
    """Write one record per row of ``pages`` and return the archive's folder, by
    default a new one below the shared working folder.  ``date`` is the time of capture in
    UTC, such as ``2026-03-01T00:00:00Z``; the same rows and date give the same records.

    ``payload`` is text, kept as UTF-8; null is an empty payload.  Among records
    with equal payloads of at least ``MIN_REVISIT_BYTES``, those with the
    smallest non-null ``record_id`` are responses and the others revisit it;
    rows without an id are always responses."""
    root = root or work_dir(pages.sparkSession, "warc")
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    rows = pages.select(F.col(record_id).alias("record_id"), F.col(url).alias("url"), body.alias("payload"))
    keyed = rows.withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload").cast("long")})

    stored = keyed.groupBy("digest").agg(F.first("payload").alias("payload"))
    stored.write.parquet(f"{root}/payloads")

    light = keyed.drop("payload")
    # written before the join, so that the records of a frequent payload can be split over tasks
    first = settle(light.groupBy("digest").agg(F.min("record_id").alias("first_id")), "first-records")
    revisit = (F.col("bytes") >= MIN_REVISIT_BYTES) & (F.col("record_id") > F.col("first_id"))
    told = F.coalesce(revisit, F.lit(False))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(told, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:record:"), _one_line(F.col("record_id")), F.lit(">"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", _one_line(F.col("url"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(told, F.concat(
            _line("WARC-Refers-To", F.concat(F.lit("<urn:record:"), F.col("first_id").cast("string"), F.lit(">"))),
            _line("WARC-Profile", F.lit(PROFILE)))).otherwise(F.lit("")),
        _line("Content-Length", F.when(told, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n"))
    (light.join(first, "digest").select("record_id", "digest", F.encode(header, "UTF-8").alias("header"))
     .write.parquet(f"{root}/headers"))
    return root


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    """``digest``, ``payload`` and ``payload_bytes``.  Reading fails where the
    stored bytes don't have the digest they are filed under."""
    held = spark.read.parquet(f"{root}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    return held.select(sound.alias("digest"), "payload", F.octet_length("payload").cast("long").alias("payload_bytes"))


def header_field(header: Column, name: str) -> Column:
    """The value of a header line, null where the record has no such line."""
    found = F.regexp_extract(F.decode(header, "UTF-8"), rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def read_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each record's header block and the fields read from it: ``record_type``,
    ``url``, ``digest`` and ``refers_to`` (an id as text)."""
    held = spark.read.parquet(f"{root}/headers").select("record_id", "header")
    named = lambda name: header_field(F.col("header"), name)
    return held.withColumns({
        "record_type": named("WARC-Type"), "url": named("WARC-Target-URI"),
        "digest": F.substring_index(named("WARC-Payload-Digest"), ":", -1),
        "refers_to": F.regexp_extract(named("WARC-Refers-To"), r"<urn:record:(.*)>", 1)})


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """The original records: ``record_id``, ``record_type``, ``url``, the full
    ``payload`` (also of revisits) and ``record``, the exact bytes of a WARC
    record, whose block is empty for revisits."""
    end = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.encode(F.lit(""), "UTF-8"))
    return (read_headers(spark, root).join(read_payloads(spark, root), "digest")
            .select("record_id", "record_type", "url", "refers_to", "digest", "payload",
                    F.concat("header", block, end).alias("record")))
