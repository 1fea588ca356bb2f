"""Keyed upserts into Parquet tables.

A keyed table is stored partitioned by a hash bucket of its key.  A merge
rewrites only the buckets its updates touch: their new content (the old rows
whose key is not updated, plus the updates) is checkpointed to cut the
lineage back to the files being replaced, then written with dynamic
partition overwrite.  Exact repeats count once, and merging the same update
twice leaves the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

BUCKETS = 64


def _bucket(keys: Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _write(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("key_bucket").parquet(path))


def create_keyed_table(rows: DataFrame, path: str, keys: Sequence[str], buckets: int = BUCKETS) -> None:
    """Write the initial table, one row per key."""
    _write(rows.dropDuplicates(list(keys)).withColumn("key_bucket", _bucket(keys, buckets)), path)


def read_keyed_table(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
           buckets: int = BUCKETS) -> None:
    """Insert new keys and replace existing ones with ``updates`` (one row
    per key after removing exact repeats)."""
    checkpoint_root(spark)
    columns = updates.columns
    fresh = updates.distinct().dropDuplicates(list(keys)).withColumn("key_bucket", _bucket(keys, buckets))
    touched = [r["key_bucket"] for r in fresh.select("key_bucket").distinct().collect()]
    current = spark.read.parquet(path).filter(F.col("key_bucket").isin(touched))
    kept = current.join(fresh.select(*keys), list(keys), "left_anti")
    merged = kept.select(*columns, "key_bucket").unionByName(fresh.select(*columns, "key_bucket"))
    _write(merged.checkpoint(eager=True), path)
