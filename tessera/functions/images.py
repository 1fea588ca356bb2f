"""Pixel-level image functions.

Images travel as raw bytes with their height, width and channel count.
Stored colour images are pixel-interleaved B,G,R (the decoder's order); the
functions here reorder, crop and convert them with NumPy inside Arrow-batched
pandas UDFs, one vectorised array operation per image.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T

from tessera.functions.slices import by_slices


def _hwc(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)


def bgr_to_rgb(image: np.ndarray) -> np.ndarray:
    """Reverse the channel order of a 3-channel HWC image; grey stays as is."""
    return image[:, :, ::-1] if image.shape[2] == 3 else image


def crop_offset(side: int, size: int) -> tuple[int, int, int]:
    """(source start, pad before, pad after) for one axis.

    A side at least ``size`` long is cut at (side - size) / 2 rounded half to
    even; a shorter side is padded with floor((size - side) / 2) zeros before
    and the rest after."""
    if side >= size:
        return int(round((side - size) / 2)), 0, 0
    before = (size - side) // 2
    return 0, before, size - side - before


def center_crop_array(image: np.ndarray, size: int) -> np.ndarray:
    """The central ``size`` x ``size`` region of an HWC image, zero-padded
    where the image is smaller."""
    h, w, c = image.shape
    top, pad_top, pad_bottom = crop_offset(h, size)
    left, pad_left, pad_right = crop_offset(w, size)
    cut = image[top:top + min(size, h), left:left + min(size, w), :]
    if pad_top or pad_bottom or pad_left or pad_right:
        cut = np.pad(cut, ((pad_top, pad_bottom), (pad_left, pad_right), (0, 0)))
    return cut


def channel_major(image: np.ndarray) -> np.ndarray:
    """HWC → CHW."""
    return np.ascontiguousarray(image.transpose(2, 0, 1))


@by_slices(T.BinaryType())
def _rgb_interleaved(data: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series([bgr_to_rgb(_hwc(d, hh, ww, cc)).tobytes()
                      for d, hh, ww, cc in zip(data, h, w, c)])


def rgb_interleaved(data: Column, height: Column, width: Column, channels: Column) -> Column:
    """Stored B,G,R bytes as row-major, pixel-interleaved R,G,B bytes."""
    return _rgb_interleaved(data, height, width, channels)


def _crop_udf(size: int, rgb_planes: bool):
    @by_slices(T.BinaryType())
    def crop(data: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
        out = []
        for d, hh, ww, cc in zip(data, h, w, c):
            image = center_crop_array(_hwc(d, hh, ww, cc), size)
            if rgb_planes:
                image = channel_major(bgr_to_rgb(image))
            out.append(image.tobytes())
        return pd.Series(out)

    return crop


def center_crop(data: Column, height: Column, width: Column, channels: Column, size: int = 24,
                rgb_planes: bool = False) -> Column:
    """Centre crop to ``size`` x ``size``.  By default the bytes stay
    row-major and pixel-interleaved in the stored channel order; with
    ``rgb_planes`` they become channel-major R,G,B planes."""
    return _crop_udf(size, rgb_planes)(data, height, width, channels)


@by_slices(T.BinaryType())
def _rgb_planes(data: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series([channel_major(bgr_to_rgb(_hwc(d, hh, ww, cc))).tobytes()
                      for d, hh, ww, cc in zip(data, h, w, c)])


def rgb_planes(data: Column, height: Column, width: Column, channels: Column) -> Column:
    """Stored B,G,R bytes as channel-major R,G,B bytes (grey stays one plane)."""
    return _rgb_planes(data, height, width, channels)


@by_slices(T.ArrayType(T.FloatType()))
def _unit_planes(data: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series([channel_major(bgr_to_rgb(_hwc(d, hh, ww, cc))).reshape(-1).astype(np.float32) / np.float32(255)
                      for d, hh, ww, cc in zip(data, h, w, c)])


def unit_planes(data: Column, height: Column, width: Column, channels: Column) -> Column:
    """Stored B,G,R bytes as channel-major R,G,B floats in [0, 1]."""
    return _unit_planes(data, height, width, channels)


@by_slices(T.ArrayType(T.FloatType()))
def _unit_floats(pixels: pd.Series) -> pd.Series:
    return pd.Series([np.frombuffer(p, dtype=np.uint8).astype(np.float32) / np.float32(255) for p in pixels])


def unit_floats(pixels: Column) -> Column:
    """Pixel bytes as 32-bit floats byte / 255, in stored order."""
    return _unit_floats(pixels)


@by_slices(T.ArrayType(T.DoubleType()))
def _unit_doubles(pixels: pd.Series) -> pd.Series:
    return pd.Series([np.frombuffer(p, dtype=np.uint8).astype(np.float64) / 255.0 for p in pixels])


def unit_doubles(pixels: Column) -> Column:
    """Pixel bytes as doubles byte / 255, in stored order."""
    return _unit_doubles(pixels)


@by_slices(T.BinaryType())
def _quantize(values: pd.Series) -> pd.Series:
    out = []
    for v in values:
        arr = np.asarray(v, dtype=np.float32)
        out.append(np.clip(np.floor(arr * np.float32(255)), 0, 255).astype(np.uint8).tobytes())
    return pd.Series(out)


def quantize(values: Column) -> Column:
    """Unit floats back to bytes: floor(value * 255) in 32-bit float
    arithmetic, clamped to 0..255."""
    return _quantize(values)
