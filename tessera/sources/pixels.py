"""One-value-per-line pixel text files, read back into image arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.classes import asset_id_from_name, file_name


def read_pixel_texts(spark: SparkSession, pattern: str, expected: int = 784) -> DataFrame:
    """One row per file matched by ``pattern``: the key from a
    ``<digits>.txt`` name, the non-empty lines (LF or CRLF ends) parsed as
    numbers into 32-bit floats in line order, and ``ok`` or ``bad_size``
    when the count differs from ``expected``."""
    files = spark.read.text(pattern, wholetext=True).withColumn("path", F.input_file_name())
    lines = F.filter(F.split(F.col("value"), r"\r?\n"), lambda s: F.trim(s) != "")
    values = F.transform(lines, lambda s: F.trim(s).cast("double").cast("float"))
    return files.select(
        asset_id_from_name(file_name(F.col("path")), "txt").alias("image_id"),
        F.when(F.size(values) == expected, F.lit("ok")).otherwise(F.lit("bad_size")).alias("status"),
        values.alias("values"))
