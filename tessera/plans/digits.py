"""Digit and photo image jobs: record validation, pixel scaling and
quantisation, per-class caps, ordered and shuffled batches, a fixed dense
autoencoder, fixed convolution feature maps, and full-batch softmax steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import images as img
from tessera.models import nn
from tessera.models.distributed import gradient_sums, loss_sum
from tessera.models.scoring import network_column
from tessera.operators import metrics
from tessera.operators.ranking import cap_per_class, ordered_split as split_ordered
from tessera.operators.ranking import ordered_batches as batches_ordered
from tessera.operators.ranking import shuffled_batches as batches_shuffled
from tessera.session import ship_package, work_dir
from tessera.sinks.tables import write_table
from tessera.sources.tables import read_table

DIGIT_SIDE = 28
DIGIT_BYTES = DIGIT_SIDE * DIGIT_SIDE
PHOTO_BYTES = 3 * 32 * 32


def digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_images")


def well_formed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit records holding exactly 28 x 28 bytes."""
    return digits(spark, data_dir).filter(F.octet_length("pixels") == DIGIT_BYTES)


def check_records(df: DataFrame) -> DataFrame:
    """Status of each record: the first failing check of size, label and
    split, else ``ok``."""
    n = F.octet_length("pixels")
    status = (F.when(F.col("pixels").isNull() | (n != DIGIT_BYTES), F.lit("bad_size"))
              .when(F.col("label").isNull() | ~F.col("label").between(0, 9), F.lit("bad_label"))
              .when(F.col("split").isNull() | ~F.col("split").isin("train", "test"), F.lit("bad_split"))
              .otherwise(F.lit("ok")))
    return df.withColumn("status", status).withColumn("n_bytes", n.cast("int"))


def digit_record_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate digit records: good rows are written partitioned by split,
    the others to a quarantine with their status."""
    out = out_dir or work_dir(spark, "digit_record_check")
    checked = check_records(digits(spark, data_dir))
    good = write_table(checked.filter(F.col("status") == "ok"), f"{out}/good", partition_by=["split"])
    bad = write_table(checked.filter(F.col("status") != "ok"), f"{out}/quarantine")
    return good.unionByName(bad).select("image_id", "status", "n_bytes")


DIGIT_RECORD_CHECK_SQL = """
SELECT image_id,
  CASE WHEN pixels IS NULL OR octet_length(pixels) <> 784 THEN 'bad_size'
       WHEN label IS NULL OR label NOT BETWEEN 0 AND 9 THEN 'bad_label'
       WHEN split IS NULL OR split NOT IN ('train', 'test') THEN 'bad_split' ELSE 'ok' END AS status,
  CAST(octet_length(pixels) AS INTEGER) AS n_bytes
FROM digit_images
"""


def per_class_cap(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """At most ``n`` images per label, the lowest image ids first."""
    capped = cap_per_class(digits(spark, data_dir).select("label", "image_id"), ["label"], ["image_id"], n)
    return capped.select("label", F.col("rank").cast("int"), "image_id")


PER_CLASS_CAP_SQL = """
SELECT * FROM (SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY image_id) AS INTEGER) AS rank,
                      image_id FROM digit_images) WHERE rank <= 20
"""


def pixel_unit_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """784-byte digit images as 784 floats in [0, 1]."""
    ship_package(spark)
    return well_formed(spark, data_dir).select("image_id", "split", "label",
                                               img.unit_floats(F.col("pixels")).alias("values"))


def pixel_quantize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-scaled digit pixels turned back into bytes (multiply by 255, truncate)."""
    scaled = pixel_unit_scale(spark, data_dir)
    return scaled.select("image_id", img.quantize(F.col("values")).alias("pixels"))


PIXEL_QUANTIZE_SQL = "SELECT image_id, pixels FROM digit_images WHERE octet_length(pixels) = 784"


def ordered_batches(spark: SparkSession, data_dir: str, size: int = 32, drop_last: bool = False) -> DataFrame:
    """Consecutive batches of training digits in image_id order."""
    rows = well_formed(spark, data_dir).filter(F.col("split") == "train").select("image_id")
    return batches_ordered(rows, ["image_id"], size, drop_last).select("image_id", "position", "batch_id")


ORDERED_BATCHES_SQL = """
SELECT image_id, CAST(row_number() OVER (ORDER BY image_id) - 1 AS BIGINT) AS position,
       CAST((row_number() OVER (ORDER BY image_id) - 1) // 32 AS BIGINT) AS batch_id
FROM digit_images WHERE split = 'train' AND octet_length(pixels) = 784
"""


def shuffled_batches(spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0, epochs: int = 3) -> DataFrame:
    """Training digits assigned to batches in a new seeded order per epoch."""
    rows = well_formed(spark, data_dir).filter(F.col("split") == "train").select("image_id")
    return batches_shuffled(rows, "image_id", size, seed, epochs).select("epoch", "image_id", "batch_id")


def ordered_split(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """The first 80% of photos by image_id train, the rest test."""
    photos = read_table(spark, data_dir, "photo_images").select("image_id")
    return split_ordered(photos, ["image_id"], fraction).select("image_id", "split")


ORDERED_SPLIT_SQL = """
SELECT image_id, CASE WHEN row_number() OVER (ORDER BY image_id) - 1
                           < floor(0.8 * (SELECT count(*) FROM photo_images)) THEN 'train' ELSE 'test' END AS split
FROM photo_images
"""

# A dense 784-26-784 autoencoder: sigmoid bottleneck, tanh reconstruction.
DIGIT_AUTOENCODER = [
    {"type": "dense", "in": DIGIT_BYTES, "out": 26}, {"type": "sigmoid"},
    {"type": "dense", "in": 26, "out": DIGIT_BYTES}, {"type": "tanh"},
]


def fixed_autoencoder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digits with unit-scaled inputs, the fixed autoencoder's latent vector
    and its reconstruction."""
    ship_package(spark)
    params = nn.fixed_params(DIGIT_AUTOENCODER)
    rows = well_formed(spark, data_dir)
    latent = network_column(rows, F.col("pixels"), DIGIT_AUTOENCODER[:2], params, (DIGIT_BYTES,), "bytes")
    decoder = DIGIT_AUTOENCODER[2:]
    decoder_params = {"1.W": params["2.W"], "1.b": params["2.b"]}
    with_latent = rows.withColumn("latent", latent)
    recon = network_column(with_latent, F.col("latent"), decoder, decoder_params, (26,))
    return with_latent.withColumn("recon", recon)


def _dense_sql(n_in: int, n_out: int, layer: int, src: str, activation: str) -> str:
    """One fixed dense layer in SQL list arithmetic; ``activation`` is a
    template with ``{}`` for the unit's pre-activation."""
    unit = (f"(((5 * i + {layer}) % 7) - 3) / 16.0 + list_sum(list_transform(range({n_in}), "
            f"lambda j: ((((7 * i + 3 * j + {layer}) % 11) - 5) / 16.0) * {src}[j + 1]))")
    return f"list_transform(range({n_out}), lambda i: {activation.format(unit)})"


# The fixed autoencoder in SQL list arithmetic; pixels are read through their hex digits.
AUTOENCODER_SQL = f"""
d AS (SELECT image_id, label,
        list_transform(range(784), lambda k: ('0x' || substr(hex(pixels), 2 * k + 1, 2))::INTEGER / 255.0) AS x
      FROM digit_images WHERE octet_length(pixels) = 784),
l AS (SELECT image_id, label, x, {_dense_sql(784, 26, 1, 'x', '1.0 / (1.0 + exp(-({})))')} AS latent FROM d),
r AS (SELECT image_id, label, x, latent, {_dense_sql(26, 784, 2, 'latent', 'tanh({})')} AS recon FROM l)"""

AUTOENCODER_RECONSTRUCT_SQL = f"WITH {AUTOENCODER_SQL} SELECT image_id, label, latent, recon FROM r"

RECONSTRUCTION_ERROR_SQL = f"""
WITH {AUTOENCODER_SQL},
e AS (SELECT label, list_sum(list_transform(range(784), lambda k: (recon[k + 1] - x[k + 1]) ^ 2)) / 784.0 AS err FROM r)
SELECT label, CAST(count(*) AS BIGINT) AS n_rows, avg(err) AS mse FROM e GROUP BY ROLLUP (label)
"""

LATENTS_BY_CLASS_SQL = f"""
WITH {AUTOENCODER_SQL}
SELECT label, CAST(g.dim AS INTEGER) AS dim, image_id, latent[g.dim + 1] AS value
FROM r, range(26) g(dim)
"""


def autoencoder_reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent vector and reconstruction of each digit under a fixed 784-26-784 autoencoder."""
    return fixed_autoencoder_rows(spark, data_dir).select("image_id", "label", "latent", "recon")


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared reconstruction error per label and overall (null label)."""
    rows = fixed_autoencoder_rows(spark, data_dir).withColumn("target", img.unit_doubles(F.col("pixels")))
    return metrics.reconstruction_error(rows, "label", "recon", "target")


def latents_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent vectors in long form: one row per (image, dimension)."""
    rows = fixed_autoencoder_rows(spark, data_dir).select("image_id", "label", "latent")
    return rows.select("label", "image_id", F.posexplode("latent").alias("dim", "value")).select(
        "label", F.col("dim").cast("int"), "image_id", "value")


# A fixed two-convolution photo network: 3 -> 32 -> 32 channels, 3 x 3, padding 1.
PHOTO_CONVS = [
    {"type": "conv", "in": 3, "out": 32}, {"type": "relu"},
    {"type": "conv", "in": 32, "out": 32},
]


def conv_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel outputs of the first two convolutions, before their ReLU,
    for test photos: one row per (image, layer, channel)."""
    ship_package(spark)
    params = nn.fixed_params(PHOTO_CONVS)
    model = spark.sparkContext.broadcast({"spec": PHOTO_CONVS, "params": params})
    photos = read_table(spark, data_dir, "photo_images").filter(
        (F.col("split") == "test") & (F.octet_length("pixels") == PHOTO_BYTES)).select("image_id", "pixels")

    def maps(batches):
        m = model.value
        for pdf in batches:
            for start in range(0, len(pdf), 16):
                part = pdf.iloc[start:start + 16]
                raw = np.frombuffer(b"".join(part["pixels"].tolist()), dtype=np.uint8)
                x = raw.astype(np.float64).reshape(len(part), 3, 32, 32) / 255.0
                _, _, taps = nn.forward(m["spec"], m["params"], x, taps={0, 2})
                ids, layers, channels, values = [], [], [], []
                for layer, idx in ((1, 0), (2, 2)):
                    out = taps[idx]
                    for r, image_id in enumerate(part["image_id"].tolist()):
                        for ch in range(out.shape[1]):
                            ids.append(image_id)
                            layers.append(layer)
                            channels.append(ch)
                            values.append(out[r, ch].reshape(-1))
                yield pd.DataFrame({"image_id": ids, "layer": layers, "channel": channels, "values": values})

    return photos.mapInPandas(maps, "image_id bigint, layer int, channel int, values array<double>")


SOFTMAX_SPEC = [{"type": "dense", "in": DIGIT_BYTES, "out": 10}]


def softmax_full_batch_steps(spark: SparkSession, data_dir: str, rate: float = 0.5, steps: int = 5) -> DataFrame:
    """Full-batch gradient descent of softmax regression on training digits
    from zero weights; one distributed gradient pass per step.  Returns the
    final bias and weights per class and the loss after the last step."""
    rows = well_formed(spark, data_dir).filter(F.col("split") == "train").select("pixels", "label").persist()
    params = {"1.W": np.zeros((10, DIGIT_BYTES)), "1.b": np.zeros(10)}
    for _ in range(steps):
        grads, _, n = gradient_sums(rows, "pixels", "label", SOFTMAX_SPEC, params, (DIGIT_BYTES,), "ce", "bytes")
        params = {k: v - rate * grads[k] / n for k, v in params.items()}
    total, n = loss_sum(rows, "pixels", "label", SOFTMAX_SPEC, params, (DIGIT_BYTES,), "ce", "bytes")
    rows.unpersist()
    loss = total / n if n else float("nan")
    data = [(c, float(params["1.b"][c]), params["1.W"][c].tolist(), loss) for c in range(10)]
    return spark.createDataFrame(data, "class int, bias double, weights array<double>, loss double")
