"""Image-folder sources.

``read_image_folders`` reads a tree ``root/<class>/<file>`` with Spark's
image source: only files exactly one level below the root are read, the
parent folder names the class, and decoded pixels come back as channel-major
R,G,B bytes.  Class indexes follow the sorted folder names.
``read_images_by_id`` opens just the files that a table's ids name, and says which
are missing or unreadable.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import images as img
from tessera.functions.classes import asset_id_from_name
from tessera.operators.encoding import label_dictionary
from tessera.session import settings, ship_package, work_dir
from tessera.sinks.tables import write_table
from tessera.storage import file_sizes

#: Parts that the ids are dealt into, so that some of them can be read at a time.
PARTS = 4096
#: What opening a file costs, as bytes read.  Spark's own value, 4 MB, would put 32 small images in a task.
OPEN_COST = 1 << 16


def _decoded_origin(origin: F.Column) -> F.Column:
    """The image source percent-encodes paths; decode them, keeping ``+``."""
    return F.url_decode(F.replace(origin, F.lit("+"), F.lit("%2B")))


def read_image_folders(spark: SparkSession, root: str) -> DataFrame:
    """(label, label_idx, asset_id, height, width, channels, pixels) for every
    decodable image one level below ``root``; loose files in the root are not
    matched by the ``root/*/*`` pattern."""
    ship_package(spark)
    raw = spark.read.format("image").option("dropInvalid", True).load(f"{root.rstrip('/')}/*/*")
    path = _decoded_origin(F.col("image.origin"))
    parts = F.split(path, "/")
    rows = raw.select(
        F.element_at(parts, -2).alias("label"),
        asset_id_from_name(F.element_at(parts, -1), "png").alias("asset_id"),
        F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("channels"),
        img.rgb_planes(F.col("image.data"), F.col("image.height"), F.col("image.width"),
                       F.col("image.nChannels")).alias("pixels"))
    labels = label_dictionary(rows, "label", "label", "label_idx")
    return rows.join(labels, "label")


def read_images_by_id(spark: SparkSession, rows: DataFrame, folder: str, id_col: str = "asset_id",
                      files_at_once: int = 50_000) -> DataFrame:
    """Load ``<folder>/<id>.jpg`` for each distinct non-null id of ``rows``.

    Returns the id, ``status`` and the image: ``height``, ``width``, ``channels`` and
    ``pixels`` (channel-major R,G,B bytes).  The status is ``ok``, ``missing`` without such a
    file, or ``unreadable`` when the file is no image; the image is then null.

    Tasks look the files up by id, and only those are opened; the folder is never
    listed.  Images are decoded ``files_at_once`` at a time, since a Spark scan plans its
    files on the driver, and written below the shared working folder."""
    out, folder = work_dir(spark, "images_by_id"), folder.rstrip("/")
    ids = rows.select(F.col(id_col).cast("bigint")).filter(F.col(id_col).isNotNull()).distinct()
    looked_up = file_sizes(ids.withColumn("name", F.concat(F.col(id_col).cast("string"), F.lit(".jpg"))), folder, "name")
    asked = write_table(looked_up.withColumn("part", F.pmod(F.xxhash64(id_col), F.lit(PARTS))), f"{out}/asked")

    empty = {"height": "int", "width": "int", "channels": "int", "pixels": "binary"}
    status = F.when(F.col("size").isNull(), "missing").otherwise("unreadable")
    asked.filter("size IS NULL OR size = 0").select(
        id_col, status.alias("status"), *[F.lit(None).cast(kind).alias(c) for c, kind in empty.items()]).write.parquet(f"{out}/images")
    # Spark would look up to 10,000 named files up in a task each, which takes longer than decoding them
    few_tasks = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": 4 * spark.sparkContext.defaultParallelism,
                 "spark.sql.files.openCostInBytes": OPEN_COST}
    for first, last in _batches(asked.filter("size > 0").groupBy("part").count().collect(), files_at_once):
        wanted = asked.filter((F.col("size") > 0) & F.col("part").between(first, last)).select("name").collect()
        with settings(spark, few_tasks):
            _decoded(spark, [f"{folder}/{r.name}" for r in wanted], id_col).write.mode("append").parquet(f"{out}/images")
    schema = ", ".join([f"{id_col} bigint", "status string", *map(" ".join, empty.items())])
    return spark.read.schema(schema).parquet(f"{out}/images")


def _batches(sizes: list, most: int) -> Iterator[tuple[int, int]]:
    """First and last of neighbouring parts put together while they hold at most ``most`` rows."""
    held, rows = [], 0
    for part, n in sorted(tuple(r) for r in sizes):
        if held and rows + n > most:
            yield held[0], held[-1]
            held, rows = [], 0
        held.append(part)
        rows += n
    if held:
        yield held[0], held[-1]


def _decoded(spark: SparkSession, paths: list[str], id_col: str) -> DataFrame:
    raw = spark.read.format("image").load(paths)
    name = F.element_at(F.split(_decoded_origin(F.col("image.origin")), "/"), -1)
    readable = F.col("image.height") > 0
    image = {"height": F.col("image.height"), "width": F.col("image.width"), "channels": F.col("image.nChannels")}
    planes = img.rgb_planes(F.col("image.data"), *[F.greatest(column, F.lit(0)) for column in image.values()])
    return raw.select(asset_id_from_name(name).alias(id_col), F.when(readable, "ok").otherwise("unreadable").alias("status"),
                      *[F.when(readable, column).alias(key) for key, column in (image | {"pixels": planes}).items()])
