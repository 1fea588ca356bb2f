"""Text files read whole, one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.text import normalize_line_ends
from tessera.storage import list_files


def read_corpus_files(spark: SparkSession, pattern: str) -> DataFrame:
    """(path, text, n_chars) for every file matched by ``pattern``, read whole
    as UTF-8 with CRLF and lone CR normalised to LF.  File scans skip
    zero-length files, so those in the listing are added with an empty text."""
    source = spark.read.format("binaryFile").load(pattern)
    read = source.select("path", F.decode(F.col("content"), "UTF-8").alias("value"))
    empty = list_files(spark, pattern).filter("size = 0").select("path", F.lit("").alias("value"))
    text = normalize_line_ends(F.col("value"))
    return read.unionByName(empty).select("path", text.alias("text"), F.length(text).cast("bigint").alias("n_chars"))
