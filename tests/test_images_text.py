"""Pixel and text functions on hand-made rows: colour order, crop margins,
padding, grey levels, line ends, code points and window edges."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F, types as T

from tessera.functions import images as img


def _image_rows(spark, images):
    rows = [(i, bytearray(a.tobytes()), a.shape[0], a.shape[1], a.shape[2]) for i, a in enumerate(images)]
    return spark.createDataFrame(rows, "asset_id long, data binary, height int, width int, n_channels int")


def test_pure_red_lands_in_the_first_plane(spark):
    bgr = np.zeros((2, 3, 3), dtype=np.uint8)
    bgr[:, :, 2] = 255  # stored B,G,R: red is the last byte of each pixel
    df = _image_rows(spark, [bgr])
    [row] = df.select(img.unit_planes(F.col("data"), F.col("height"), F.col("width"), F.col("n_channels"))
                      .alias("v")).collect()
    planes = np.array(row.v).reshape(3, 2, 3)
    assert (planes[0] == 1).all() and (planes[1:] == 0).all()


def test_center_crop_offsets_and_padding():
    odd = np.arange(35 * 37, dtype=np.int64).reshape(35, 37, 1)
    cut = img.center_crop_array(odd, 24)
    assert cut[0, 0, 0] == odd[6, 6, 0]  # (35 - 24) / 2 = 5.5 and (37 - 24) / 2 = 6.5 round half to even
    small = np.ones((20, 20, 3), dtype=np.uint8)
    padded = img.center_crop_array(small, 24)
    assert padded.shape == (24, 24, 3) and padded[:2].sum() == 0 and padded[2:22, 2:22].all() and padded[22:].sum() == 0


def test_crop_udf_matches_numpy(spark):
    rng = np.random.default_rng(0)
    images = [rng.integers(0, 256, size=s, dtype=np.uint8) for s in [(36, 36, 3), (35, 37, 3), (20, 20, 1)]]
    df = _image_rows(spark, images)
    got = df.select("asset_id", img.center_crop(F.col("data"), F.col("height"), F.col("width"),
                                                F.col("n_channels"), 24, rgb_planes=True).alias("p")).collect()
    for row in got:
        want = img.channel_major(img.bgr_to_rgb(img.center_crop_array(images[row.asset_id], 24))).tobytes()
        assert bytes(row.p) == want


def test_quantize_restores_every_grey_level(spark):
    levels = bytearray(range(256))
    df = spark.createDataFrame([(levels,)], "pixels binary")
    [row] = df.select(img.quantize(img.unit_floats(F.col("pixels"))).alias("q")).collect()
    assert bytes(row.q) == bytes(levels)


# Made-up texts for the test: line ends, an emoji, a dotted capital I and a final sigma.
TEXTS = [(1, ""), (2, "x" * 5), (3, "ab\r\ncd"), (4, "Hello\rWORLD 😀 İ ΟΔΟΣ, the end of a longer line.")]


def test_corpus_files_are_read_whole_with_normalised_line_ends(spark, tmp_path):
    from tessera.sources.text import read_corpus_files
    (tmp_path / "a.txt").write_bytes("one\r\ntwo\rthree ’\U0001F600\n".encode("utf-8"))
    (tmp_path / "b.txt").write_bytes(b"")
    rows = {r.path.rsplit("/", 1)[-1]: r for r in read_corpus_files(spark, str(tmp_path / "*.txt")).collect()}
    assert rows["a.txt"].text == "one\ntwo\nthree ’\U0001F600\n" and rows["a.txt"].n_chars == 17
    assert rows["b.txt"].text == "" and rows["b.txt"].n_chars == 0
