"""Incremental conversion of arriving decoded image files into a keyed
Parquet image table.

The file source's checkpoint assigns every arriving file to exactly one
micro-batch, and each micro-batch writes its rows into its own partition
(``stream_batch=<id>``) with dynamic overwrite: a batch replayed after a
stop rewrites the same partition, so no image is lost or written twice.
Files that cannot be used go to a quarantine with their path and reason,
under the same rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import images as img
from tessera.functions.classes import asset_id_from_name, file_name
from tessera.session import ship_package
from tessera.sources.tables import SCHEMAS

IMAGE_COLUMNS = ["asset_id", "height", "width", "channels", "pixels"]


def _overwrite(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("stream_batch").parquet(path))


def process_image_batch(batch: DataFrame, batch_id: int, table_dir: str, quarantine_dir: str) -> None:
    files = batch.withColumn("asset_id", asset_id_from_name(file_name(F.col("path")))).withColumn(
        "stream_batch", F.lit(int(batch_id))).persist()
    good = files.filter(F.col("asset_id").isNotNull() & (F.col("height") > 0)).select(
        "asset_id", "height", "width", F.col("n_channels").alias("channels"),
        img.rgb_planes(F.col("data"), F.col("height"), F.col("width"), F.col("n_channels")).alias("pixels"),
        "stream_batch")
    reason = (F.when(F.col("asset_id").isNull(), F.lit("bad_name"))
              .when(F.col("height") <= 0, F.lit("unreadable")))
    bad = files.select("path", reason.alias("reason"), "stream_batch").filter(F.col("reason").isNotNull())
    _overwrite(good, table_dir)
    _overwrite(bad, quarantine_dir)
    files.unpersist()


def start_image_ingest(spark: SparkSession, source_dir: str, table_dir: str, quarantine_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the stream over decoded image files arriving as
    Parquet in ``source_dir``."""
    ship_package(spark)
    stream = (spark.readStream.schema(SCHEMAS["galaxy_images"])
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: process_image_batch(df, bid, table_dir, quarantine_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_images(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*IMAGE_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir).select("path", "reason")
